"""Company scoring on seven dimensions, with a diagnosis of strengths, weaknesses and risks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import first_matching_label, literal
from tallyforge.functions.values import round_for_comparison
from tallyforge.patents.portfolios import COMPANY_KEYS

# Dimension -> its weight in the total score.
WEIGHTS = {
    "qty": 0.15,
    "quality": 0.2,
    "layout": 0.15,
    "commercial": 0.15,
    "rd": 0.1,
    "legal": 0.1,
    "qual": 0.15,
}

# Dimension -> its indicators as (weight, points). Points are capped at 100; legal disputes have negative weights.
INDICATORS = {
    "qty": [
        (0.5, "20 * density"),
        (0.3, "20 * type_count"),
        (0.2, "100 * recent_ratio"),
    ],
    "quality": [
        (0.3, "2 * sum_cited"),
        (0.25, "5 * avg_claims"),
        (0.25, "20 * avg_family"),
        (0.2, "sum_refs"),
    ],
    "layout": [
        (0.3, "5 * subclass_count"),
        (0.25, "20 * industry_count"),
        (0.25, "if(digital, 100, 0)"),
        (0.2, "if(green, 100, 0)"),
    ],
    "commercial": [
        (0.35, "10 * sum_transfer_cnt"),
        (0.3, "10 * sum_license_cnt"),
        (0.35, "10 * sum_pledge_cnt"),
    ],
    "rd": [(0.5, "10 * avg_inventor_cnt"), (0.5, "20 * avg_applicant_cnt")],
    "legal": [
        (0.4, "100 * active_count / patent_count"),
        (0.6, "100"),
        (-0.2, "20 * sum_reexam_cnt"),
        (-0.2, "20 * sum_invalid_cnt"),
        (-0.2, "20 * sum_lawsuit_cnt"),
    ],
    "qual": [
        (0.3, "if(tech_ent IN ('', '0'), 0, 100)"),
        (0.25, "CASE listed WHEN '上市' THEN 100 WHEN '' THEN 0 ELSE 50 END"),
        (
            0.25,
            "CASE ent_scale WHEN '大型' THEN 100 WHEN '中型' THEN 70 WHEN '小型' THEN 50 ELSE 0 END",
        ),
        (
            0.2,
            "CASE WHEN contains(ent_type, '高新技术') THEN 100 WHEN ent_type = '' THEN 0 ELSE 50 END",
        ),
    ],
}

# Minimum score -> grade: strong, good, fair; anything lower is graded "needs improvement".
GRADES = {80: "强", 60: "良好", 40: "一般"}
LOWEST_GRADE = "待提升"
WEAKNESS_THRESHOLD = 40

# Dimension -> (scorecard column, threshold). Values below the threshold are flagged as a risk.
RISKS = {
    "qty": ("recent_ratio", 0.2),
    "layout": ("layout_score", 40),
    "commercial": ("commercial_score", 30),
    "legal": ("legal_score", 50),
}


def score_companies(
    features: DataFrame, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Score `company_features` from 0 to 100 on each dimension and add the weighted sum as `total_score`."""
    with_ratios = features.selectExpr(
        "*",
        "coalesce(patent_count / span_years, 0) AS density",
        "recent_count / patent_count AS recent_ratio",
    )
    score_exprs = [
        " + ".join(
            f"{literal(weight)} * least({points}, 100)" for weight, points in indicators
        )
        + f" AS {dimension}_score"
        for dimension, indicators in INDICATORS.items()
    ]
    total_expr = " + ".join(
        f"{literal(float(weights[dimension]))} * {dimension}_score"
        for dimension in INDICATORS
    )
    scored = with_ratios.selectExpr(
        *COMPANY_KEYS,
        "patent_count",
        "span_years",
        "density",
        "recent_ratio",
        *score_exprs,
    )
    return scored.selectExpr("*", f"{total_expr} AS total_score")


def diagnose_companies(scorecard: DataFrame) -> DataFrame:
    """Return one row per company and dimension, with its grade and flags for strength, weakness and risk.

    The two highest-scoring dimensions are strengths. Dimensions below WEAKNESS_THRESHOLD are weaknesses; if there
    are none, the two lowest-scoring dimensions are flagged instead.
    """

    def build_dimension_struct(dimension: str) -> str:
        risk_expr = (
            f"{round_for_comparison(RISKS[dimension][0])} < {literal(RISKS[dimension][1])}"
            if dimension in RISKS
            else "false"
        )
        score_column = f"{dimension}_score"
        return f"struct(-{round_for_comparison(score_column)} AS negated, '{dimension}' AS dimension, {score_column} AS score, {risk_expr} AS at_risk)"

    min_score_expr = (
        f"least({', '.join(f'{dimension}_score' for dimension in INDICATORS)})"
    )
    ranked = scorecard.selectExpr(
        *COMPANY_KEYS,
        f"{round_for_comparison(min_score_expr)} < {WEAKNESS_THRESHOLD} AS has_weak",
        f"posexplode(sort_array(array({', '.join(map(build_dimension_struct, INDICATORS))}))) AS (place, entry)",
    )
    grade_expr = first_matching_label(
        (
            (f"-entry.negated >= {threshold}", label)
            for threshold, label in GRADES.items()
        ),
        LOWEST_GRADE,
    )
    return ranked.selectExpr(
        *COMPANY_KEYS,
        "entry.dimension",
        "entry.score",
        f"{grade_expr} AS grade",
        "place < 2 AS is_strength",
        f"if(has_weak, -entry.negated < {WEAKNESS_THRESHOLD}, place >= {len(INDICATORS) - 2}) AS is_weakness",
        "entry.at_risk",
    )
