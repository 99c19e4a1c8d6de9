"""Company portfolios: one row per patent, listing its applicants and current holders."""

from datetime import date

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.functions.patterns import extract_all
from tallyforge.functions.text import split_entries
from tallyforge.functions.values import parse_date
from tallyforge.operators.ranking import top_k
from tallyforge.operators.reshape import explode_facets
from tallyforge.patents.corpus import extract_subclasses

# The 25 portfolio columns, mapped to their Chinese headers in vendor exports.
CHINESE_HEADERS = {
    "applicants": "申请人",
    "patentees": "专利权人",
    "ipc_codes": "IPC分类号",
    "strategic": "战略性新兴产业",
    "apply_date": "申请日",
    "patent_type": "专利类型",
    "status": "专利状态",
    "cited": "被引用数量",
    "refs": "引用数量",
    "claims": "权利要求数",
    "family": "同族专利数",
    "applicant_cnt": "申请人数量",
    "inventor_cnt": "发明人数量",
    "license_cnt": "许可次数",
    "transfer_cnt": "转让次数",
    "pledge_cnt": "质押次数",
    "lawsuit_cnt": "诉讼次数",
    "reexam_cnt": "复审次数",
    "invalid_cnt": "无效次数",
    "ent_type": "企业类型",
    "tech_ent": "科技型企业",
    "ent_scale": "企业规模",
    "listed": "上市状态",
    "digital": "数字经济核心产业",
    "green": "绿色低碳技术",
}

COMPANY_KEYS = ["dataset", "enterprise"]
# The same keys, reordered for grouping and joins. Spark sorts by a prefix of the first column, so the
# high-cardinality column goes first.
COMPANY_GROUP_KEYS = ["enterprise", "dataset"]

# Matches a trimmed entry of two or more characters, or a single non-ASCII character.
_COMPANY_NAME = r"[^;\s][^;]*[^;\s]|[^\x00-\x7F]"
_SUM_COLUMNS = [
    "cited",
    "refs",
    "transfer_cnt",
    "license_cnt",
    "pledge_cnt",
    "reexam_cnt",
    "invalid_cnt",
    "lawsuit_cnt",
]
_AVG_COLUMNS = ["claims", "family", "inventor_cnt", "applicant_cnt"]
_FLAGS = ["digital", "green"]
_ATTRIBUTES = ["ent_type", "tech_ent", "ent_scale", "listed"]


def conform_portfolio(source: DataFrame, dataset: str | None = None) -> DataFrame:
    """Rename any Chinese headers to English and fail fast if a required column is missing.

    If given, `dataset` sets the dataset column, for sources that do not have one.
    """
    portfolio = source.withColumnsRenamed(
        {header: column for column, header in CHINESE_HEADERS.items()}
    )
    if dataset is not None:
        portfolio = portfolio.drop("dataset").selectExpr(
            f"{literal(dataset)} AS dataset", "*"
        )
    if missing := [
        column
        for column in ["dataset", *CHINESE_HEADERS]
        if column not in portfolio.columns
    ]:
        raise ValueError(f"the portfolio lacks the columns {', '.join(missing)}")
    return portfolio


def extract_company_names(*columns: str) -> str:
    """Return SQL for the distinct company names across semicolon-delimited columns.

    Single-byte entries are dropped because they are placeholders such as '-'.
    """
    concatenated = f"concat_ws(';', {', '.join(columns)})"
    return f"array_distinct({extract_all(concatenated, _COMPANY_NAME)})"


def _explode_enterprises(portfolios: DataFrame) -> DataFrame:
    names = extract_company_names("applicants", "patentees")
    return portfolios.selectExpr("*", f"explode({names}) AS enterprise")


def _count_distinct_facets(portfolios: DataFrame) -> DataFrame:
    facets = {
        "type": "array(coalesce(patent_type, ''))",
        "subclass": extract_subclasses("ipc_codes"),
        "industry": split_entries("strategic", ";"),
    }
    facet_values = explode_facets(
        _explode_enterprises(portfolios), COMPANY_GROUP_KEYS, facets
    ).distinct()
    return facet_values.groupBy(*COMPANY_GROUP_KEYS).agg(
        *aliased_columns(**{f"{f}_count": f"count_if(facet = '{f}')" for f in facets})
    )


def company_features(portfolios: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the counts, sums, means and attributes used to score each company.

    A patent counts once for every company among its applicants and holders. Null aggregates default to 0.
    """
    as_of_literal = literal(as_of)
    span_expr = f"datediff({as_of_literal}, min(filed_on)) / 365.25D + 0.5D"
    agg_exprs = {
        **{f"sum_{column}": f"coalesce(sum({column}), 0)" for column in _SUM_COLUMNS},
        **{f"avg_{column}": f"coalesce(avg({column}), 0)" for column in _AVG_COLUMNS},
        **{flag: f"count_if({flag} != '') > 0" for flag in _FLAGS},
        **{attribute: f"coalesce(max({attribute}), '')" for attribute in _ATTRIBUTES},
    }
    patents = _explode_enterprises(
        portfolios.selectExpr("*", f"{parse_date('string(apply_date)')} AS filed_on")
    )
    company_stats = patents.groupBy(*COMPANY_GROUP_KEYS).agg(
        *aliased_columns(
            patent_count="count(*)",
            active_count="count_if(status IN ('有效', '审查中'))",
            recent_count=f"count_if(filed_on >= add_months({as_of_literal}, -36))",
            span_years=f"if({span_expr} > 0, {span_expr}, NULL)",
            **agg_exprs,
        )
    )
    base_columns = [
        "patent_count",
        "type_count",
        "active_count",
        "recent_count",
        "span_years",
    ]
    return company_stats.join(
        _count_distinct_facets(portfolios), COMPANY_GROUP_KEYS
    ).selectExpr(
        *COMPANY_KEYS, *base_columns, "subclass_count", "industry_count", *agg_exprs
    )


def subclass_metrics(portfolios: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Compute the patent count (`cnt`) and mean metrics per company and IPC subclass.

    Portfolios have no patent ID, so by default patents with identical metrics are treated as duplicates.
    """
    patents = _explode_enterprises(portfolios).selectExpr(
        *COMPANY_GROUP_KEYS,
        f"explode({extract_subclasses('ipc_codes')}) AS subclass",
        "cited",
        "family",
        "claims",
    )
    return (
        (patents.distinct() if deduplicate else patents)
        .groupBy(*COMPANY_GROUP_KEYS, "subclass")
        .agg(
            *aliased_columns(
                cnt="count(*)",
                avg_cited="avg(cited)",
                avg_family="avg(family)",
                avg_claims="avg(claims)",
            )
        )
    )


def main_subclasses(portfolios: DataFrame, top_n: int = 3) -> DataFrame:
    """Return `subclass_metrics` for each company's `top_n` subclasses by patent count, with the rank as `position`."""
    ranked = top_k(
        subclass_metrics(portfolios), COMPANY_GROUP_KEYS, "cnt DESC, subclass", top_n
    )
    return ranked.selectExpr(
        *COMPANY_KEYS,
        "subclass",
        "position",
        "cnt",
        "avg_cited",
        "avg_family",
        "avg_claims",
    )
