"""What the company evaluation returns, as DuckDB SQL over the input tables. The tests compare the two."""

from tallyforge.functions.duckdb_sql import split_entries, parse_date, parse_integer

PATENT_DEDUP = f"""
    SELECT application_num, filed_on, coalesce(left(ipc_main, 4), '') AS subclass,
           {parse_integer("cited_count")} AS cited, {parse_integer("family_count")} AS family,
           {parse_integer("claims_num")} AS claims, {parse_integer("patent_value_score")} AS value_score,
           applicants_normal_stat AS applicants, country_name_stat_ch AS country
    FROM (SELECT *, {parse_date("application_date")} AS filed_on FROM patent_corpus)
    WHERE year(filed_on) >= 2000
    QUALIFY row_number() OVER (
        PARTITION BY application_num
        ORDER BY filed_on, application_date, ipc_main, cited_count, family_count, claims_num, patent_value_score,
                 applicants_normal_stat, country_name_stat_ch) = 1
"""

_SCOPED = f"""
    SELECT *, unnest(CASE WHEN country = '中国' THEN ['global', 'china'] ELSE ['global'] END) AS scope
    FROM ({PATENT_DEDUP}) WHERE subclass <> ''
"""

APPLICANT_DENSITY = f"""
    SELECT scope, subclass, applicant, count(*) AS density
    FROM (SELECT scope, subclass, unnest({split_entries("applicants", ",")}) AS applicant FROM ({_SCOPED}))
    GROUP BY ALL
"""


def _distribution(column: str) -> str:
    return f"[round(q, 9) FOR q IN quantile_cont({column}::DOUBLE, {[p / 100 for p in range(1, 100)]})]"


INDUSTRY_BENCHMARK = f"""
    WITH filings AS (
        SELECT scope, subclass, count(*) AS patent_count, avg(cited) AS avg_cited, avg(family) AS avg_family,
               avg(claims) AS avg_claims, avg(value_score) AS avg_value,
               {_distribution("cited")} AS cited_dist, {_distribution("family")} AS family_dist,
               {_distribution("claims")} AS claims_dist, {_distribution("value_score")} AS value_dist
        FROM ({_SCOPED}) GROUP BY scope, subclass
    ), applicants AS (
        SELECT scope, subclass, count(*) AS enterprise_count, avg(density) AS avg_density,
               {_distribution("density")} AS density_dist
        FROM ({APPLICANT_DENSITY}) GROUP BY scope, subclass
    )
    SELECT scope, subclass, patent_count, enterprise_count, avg_cited, avg_family, avg_claims, avg_value, avg_density,
           density_dist, cited_dist, family_dist, claims_dist, value_dist
    FROM filings JOIN applicants USING (scope, subclass)
"""

_HOLDINGS = f"""
    SELECT * FROM (
        SELECT *, {parse_date("apply_date")} AS filed_on,
               [left(code, 4) FOR code IN {split_entries("ipc_codes", ";")}] AS subclasses,
               unnest(list_distinct({split_entries("applicants", ";")} || {split_entries("patentees", ";")})) AS enterprise
        FROM patent_portfolios)
    WHERE strlen(enterprise) > 1
"""

_SUMS = ", ".join(
    f"coalesce(sum({column}), 0)::BIGINT AS sum_{column}"
    for column in "cited refs transfer_cnt license_cnt pledge_cnt reexam_cnt invalid_cnt lawsuit_cnt".split()
)
_MEANS = ", ".join(
    f"coalesce(avg({c}), 0) AS avg_{c}"
    for c in "claims family inventor_cnt applicant_cnt".split()
)

ENTERPRISE_FEATURES = f"""
    SELECT dataset, enterprise, count(*) AS patent_count, count(DISTINCT coalesce(patent_type, '')) AS type_count,
           count(*) FILTER (status IN ('有效', '审查中')) AS active_count,
           count(*) FILTER (filed_on >= DATE '2023-04-01') AS recent_count,
           nullif(greatest((DATE '2026-04-01' - min(filed_on)) / 365.25 + 0.5, 0), 0) AS span_years,
           len(list_distinct(flatten(list(subclasses)))) AS subclass_count,
           len(list_distinct(flatten(list({split_entries("strategic", ";")})))) AS industry_count,
           {_SUMS}, {_MEANS},
           bool_or(coalesce(digital, '') <> '') AS digital, bool_or(coalesce(green, '') <> '') AS green,
           max(coalesce(ent_type, '')) AS ent_type, max(coalesce(tech_ent, '')) AS tech_ent,
           max(coalesce(ent_scale, '')) AS ent_scale, max(coalesce(listed, '')) AS listed
    FROM ({_HOLDINGS}) GROUP BY dataset, enterprise
"""

ENTERPRISE_SCORECARD = f"""
    SELECT dataset, enterprise, patent_count, span_years,
           coalesce(patent_count / span_years, 0) AS density, recent_count / patent_count AS recent_ratio,
           0.5 * least(20 * density, 100) + 0.3 * least(20 * type_count, 100) + 20 * recent_ratio AS qty_score,
           0.3 * least(2 * sum_cited, 100) + 0.25 * least(5 * avg_claims, 100) + 0.25 * least(20 * avg_family, 100)
               + 0.2 * least(sum_refs, 100) AS quality_score,
           (0.3 * least(5 * subclass_count, 100) + 0.25 * least(20 * industry_count, 100)
               + 25 * digital::INTEGER + 20 * green::INTEGER)::DOUBLE AS layout_score,
           (0.35 * least(10 * sum_transfer_cnt, 100) + 0.3 * least(10 * sum_license_cnt, 100)
               + 0.35 * least(10 * sum_pledge_cnt, 100))::DOUBLE AS commercial_score,
           0.5 * least(10 * avg_inventor_cnt, 100) + 0.5 * least(20 * avg_applicant_cnt, 100) AS rd_score,
           40 * active_count / patent_count + 60 - 0.2 * least(20 * sum_reexam_cnt, 100)
               - 0.2 * least(20 * sum_invalid_cnt, 100) - 0.2 * least(20 * sum_lawsuit_cnt, 100) AS legal_score,
           (CASE WHEN tech_ent IN ('', '0') THEN 0 ELSE 30 END
               + CASE WHEN listed = '上市' THEN 25 WHEN listed <> '' THEN 12.5 ELSE 0 END
               + CASE ent_scale WHEN '大型' THEN 25 WHEN '中型' THEN 17.5 WHEN '小型' THEN 12.5 ELSE 0 END
               + CASE WHEN ent_type LIKE '%高新技术%' THEN 20 WHEN ent_type <> '' THEN 10 ELSE 0 END
           )::DOUBLE AS qual_score,
           0.2 * quality_score + 0.1 * (rd_score + legal_score)
               + 0.15 * (qty_score + layout_score + commercial_score + qual_score) AS total_score
    FROM ({ENTERPRISE_FEATURES})
"""

ENTERPRISE_DIAGNOSIS = f"""
    WITH scores AS (
        SELECT dataset, enterprise, recent_ratio,
               unnest(['qty', 'quality', 'layout', 'commercial', 'rd', 'legal', 'qual']) AS dimension,
               unnest([qty_score, quality_score, layout_score, commercial_score, rd_score, legal_score, qual_score])
                   AS score
        FROM ({ENTERPRISE_SCORECARD})
    ), ranked AS (
        SELECT *, round(score, 9) AS mark, min(round(score, 9)) OVER (PARTITION BY dataset, enterprise) AS lowest,
               row_number() OVER (PARTITION BY dataset, enterprise ORDER BY round(score, 9) DESC, dimension) AS place
        FROM scores
    )
    SELECT dataset, enterprise, dimension, score,
           CASE WHEN mark >= 80 THEN '强' WHEN mark >= 60 THEN '良好' WHEN mark >= 40 THEN '一般' ELSE '待提升' END AS grade,
           place <= 2 AS is_strength, mark < 40 OR (lowest >= 40 AND place >= 6) AS is_weakness,
           CASE dimension WHEN 'legal' THEN mark < 50 WHEN 'layout' THEN mark < 40 WHEN 'commercial' THEN mark < 30
               WHEN 'qty' THEN round(recent_ratio, 9) < 0.2 ELSE false END AS at_risk
    FROM ranked
"""

ENTERPRISE_TOP_SUBCLASSES = f"""
    SELECT dataset, enterprise, subclass,
           (row_number() OVER (PARTITION BY dataset, enterprise ORDER BY count(*) DESC, subclass))::INTEGER AS position,
           count(*) AS cnt, avg(cited) AS avg_cited, avg(family) AS avg_family, avg(claims) AS avg_claims
    FROM (SELECT DISTINCT dataset, enterprise, unnest(subclasses) AS subclass, cited, family, claims FROM ({_HOLDINGS}))
    GROUP BY dataset, enterprise, subclass
    QUALIFY position <= 3
"""


def _weighted_percentile(value: str, distribution: str) -> str:
    step = f"list_position([round(coalesce({value}, 0), 9) <= point FOR point IN {distribution}], true)"
    return f"sum(cnt * CASE WHEN {distribution} IS NULL THEN 0 ELSE coalesce({step} / 99 * 100, 100) END) / sum(cnt)"


ENTERPRISE_INDUSTRY_RANK = f"""
    WITH placed AS (
        SELECT dataset, enterprise, scope, arg_min(subclass, position) AS main_subclass,
               list(subclass ORDER BY position) AS top_subclasses, list(cnt ORDER BY position) AS top_counts,
               {_weighted_percentile("cnt / span_years", "density_dist")} AS pct_density,
               {_weighted_percentile("own.avg_cited", "cited_dist")} AS pct_cited,
               {_weighted_percentile("own.avg_family", "family_dist")} AS pct_family
        FROM ({ENTERPRISE_TOP_SUBCLASSES}) own
        JOIN ({ENTERPRISE_FEATURES}) USING (dataset, enterprise)
        JOIN ({INDUSTRY_BENCHMARK}) USING (subclass)
        GROUP BY dataset, enterprise, scope
    )
    SELECT *, (pct_density + pct_cited + pct_family) / 3 AS pct_composite,
           CASE WHEN round(pct_composite, 9) >= 90 THEN '行业领先' WHEN round(pct_composite, 9) >= 70 THEN '行业优秀'
                WHEN round(pct_composite, 9) >= 50 THEN '行业中上' WHEN round(pct_composite, 9) >= 30 THEN '行业平均'
                WHEN round(pct_composite, 9) >= 10 THEN '行业落后' ELSE '行业底部' END AS level
    FROM placed
"""

PATENT_EVALUATION_RUN = f"""
    SELECT dataset, level, coalesce(rank_rows, 0) AS rank_rows, enterprise_count, avg_score, max_score
    FROM (SELECT dataset, count(*) AS enterprise_count, avg(total_score) AS avg_score, max(total_score) AS max_score
          FROM ({ENTERPRISE_SCORECARD}) GROUP BY dataset)
    LEFT JOIN (SELECT dataset, level, count(*) AS rank_rows FROM ({ENTERPRISE_INDUSTRY_RANK}) GROUP BY ALL)
    USING (dataset)
"""
