"""What the landscape analyses return, as DuckDB SQL over the input tables. The tests compare the two."""

from tallyforge.functions.duckdb_sql import (
    split_entries,
    non_blank,
    parse_date,
    parse_integer,
)

FILINGS = rf"""
    SELECT *, CASE WHEN {non_blank("family_id")} IS NULL THEN application_num ELSE family_id END AS family,
           {parse_date("application_date")} AS filed_on, {split_entries("applicants_normal_stat", ",")} AS applicants,
           {split_entries("ipc_codes", ";")} AS codes, [left(code, 4) FOR code IN {split_entries("ipc_codes", ";")}] AS subclasses,
           {non_blank("country_name_stat_ch")} AS country,
           nullif(regexp_extract(ipc_main, '^[A-H]\d\d'), '') AS ipc_class,
           lower(coalesce(title, '') || chr(10) || coalesce(abstract, '')) AS wording
    FROM patent_corpus
"""

_EFFECTS = """[CASE WHEN wording ~ '(?s).*(lower cost|降低成本).*' THEN 'cost' END,
    CASE WHEN wording ~ '(?s).*(higher strength|提高强度).*' THEN 'strength' END,
    CASE WHEN wording LIKE '%longer life%' THEN 'life' END, CASE WHEN wording LIKE '%less energy%' THEN 'energy' END]"""

_RAW_COLUMNS = """application_num application_date ipc_main cited_count family_count claims_num patent_value_score
    applicants_normal_stat country_name_stat_ch province city family_id priority_date patent_type legal_status
    maintained_years ipc_codes inventors title abstract""".split()

PATENT_FAMILIES = f"""
    SELECT family, min(least(filed_on, {parse_date("priority_date")})) OVER members AS first_date,
           count(DISTINCT application_num) OVER members AS filing_count, application_num, patent_type, title
    FROM ({FILINGS})
    WINDOW members AS (PARTITION BY family)
    QUALIFY row_number() OVER (
        PARTITION BY family
        ORDER BY patent_type IS DISTINCT FROM '发明', list_count([{", ".join(map(non_blank, _RAW_COLUMNS))}]) DESC,
                 {", ".join(_RAW_COLUMNS)}) = 1
"""

PATENT_QUALITY_CHECKS = rf"""
    WITH filings AS ({FILINGS}), items AS (
        SELECT 'repeated_application' AS check_name, count(*) > 1 AS fails FROM filings GROUP BY application_num
        UNION ALL SELECT 'repeated_family', count(DISTINCT application_num) > 1 FROM filings GROUP BY family
        UNION ALL SELECT 'name_variants', count(DISTINCT name) > 1
                  FROM (SELECT unnest(applicants) AS name FROM filings) GROUP BY lower(name)
        UNION ALL SELECT 'missing_title', {non_blank("title")} IS NULL FROM filings
        UNION ALL SELECT 'missing_country', country IS NULL FROM filings
        UNION ALL SELECT 'missing_applicant', len(applicants) = 0 FROM filings
        UNION ALL SELECT 'bad_date', filed_on IS NULL FROM filings
        UNION ALL SELECT 'bad_code', NOT regexp_full_match(coalesce(ipc_main, ''), '[A-H]\d\d[A-Z]\d{{1,4}}/\d{{2,6}}')
                  FROM filings
    )
    SELECT check_name, count(fails) AS checked, count(*) FILTER (fails) AS failed
    FROM (SELECT unnest(['repeated_application', 'repeated_family', 'name_variants', 'missing_title', 'missing_country',
                         'missing_applicant', 'bad_date', 'bad_code']) AS check_name)
    LEFT JOIN items USING (check_name)
    GROUP BY check_name
"""

TECHNOLOGY_INDEX = f"""
    WITH filings AS (SELECT *, [left(code, 3) FOR code IN codes] AS classes FROM ({FILINGS})), labels AS (
        SELECT application_num, 'branch' AS facet, unnest([
            CASE WHEN classes && ['D01', 'C08'] OR regexp_matches(wording, 'precursor|原丝') THEN 'upstream' END,
            CASE WHEN classes && ['B29'] OR regexp_matches(wording, 'prepreg|成型') THEN 'midstream' END,
            CASE WHEN classes && ['H01', 'A61'] OR regexp_matches(wording, 'implant|电池') THEN 'downstream' END])
                AS label
        FROM filings
        UNION SELECT application_num, 'effect', unnest({_EFFECTS}) FROM filings
        UNION SELECT application_num, 'applicant_type', unnest([
            CASE WHEN regexp_matches(lower(name), '公司| ltd| inc') THEN 'company'
                 WHEN regexp_matches(lower(name), '大学|university') THEN 'university'
                 WHEN regexp_matches(lower(name), '研究院|institute') THEN 'institute' ELSE 'individual' END
            FOR name IN applicants]) FROM filings
        UNION SELECT application_num, 'country',
            CASE WHEN lower(country) IN ('中国', 'china', 'cn') THEN 'CN' WHEN lower(country) IN ('美国', 'us') THEN 'US'
                 WHEN lower(country) IN ('日本', 'jp') THEN 'JP' WHEN lower(country) IN ('德国', 'de') THEN 'DE'
                 WHEN lower(country) IN ('韩国', 'kr') THEN 'KR' END FROM filings
    )
    SELECT * FROM labels WHERE label IS NOT NULL
"""

PATENT_SEARCH = f"""
    SELECT application_num,
           list_sort(list_distinct(flatten(list([k FOR k IN ['fibre', 'precursor', '纤维'] IF contains(wording, k)]))))
               AS keywords,
           min(filed_on) AS filed_on
    FROM ({FILINGS})
    WHERE regexp_matches(wording, 'fibre|precursor|纤维') AND NOT regexp_matches(wording, 'dental|implant')
      AND [left(code, 3) FOR code IN codes] && ['D01', 'C08']
      AND regexp_matches(lower(applicants_normal_stat), '公司|ltd|inc')
    GROUP BY application_num
"""

COOCCURRENCE_NETWORK = f"""
    WITH lists AS (
        SELECT application_num, unnest(['applicant', 'subclass']) AS network, unnest([applicants, subclasses]) AS nodes
        FROM ({FILINGS})
    ), edges AS (
        SELECT network, node_a, node_b, count(DISTINCT application_num) AS weight
        FROM (SELECT *, unnest(nodes) AS node_b FROM (SELECT *, unnest(nodes) AS node_a FROM lists))
        WHERE node_a <> node_b GROUP BY ALL
    )
    SELECT *, (sum(weight) OVER (PARTITION BY network, node_a))::BIGINT AS degree_a,
           (sum(weight) OVER (PARTITION BY network, node_b))::BIGINT AS degree_b
    FROM edges QUALIFY node_a < node_b
"""

PATENT_TRANSFER_FLOWS = f"""
    WITH sources AS (
        SELECT *, unnest(applied) AS source
        FROM (SELECT dataset, list_distinct({split_entries("applicants", ";")}) AS applied,
                     list_distinct({split_entries("patentees", ";")}) AS holding FROM patent_portfolios)
    )
    SELECT dataset, source, target, count(*) AS patents,
           count(*) / sum(count(*)) OVER (PARTITION BY dataset, source) AS source_share
    FROM (SELECT *, unnest(holding) AS target FROM sources)
    WHERE strlen(source) > 1 AND strlen(target) > 1
      AND NOT list_contains(holding, source) AND NOT list_contains(applied, target)
    GROUP BY dataset, source, target
"""

GEOGRAPHIC_FUNNEL = f"""
    WITH places AS (
        SELECT ['city', 'province', 'country', 'world'][bit_count(grouping(country, province, city)) + 1] AS level,
               3 - bit_count(grouping(country, province, city)) AS depth, country, province, city,
               count(DISTINCT family) AS families,
               count(DISTINCT family) FILTER (legal_status = '有效') AS valid_families,
               count(DISTINCT family) FILTER (patent_type = '发明') AS invention_families
        FROM (SELECT * REPLACE ({non_blank("province")} AS province, {non_blank("city")} AS city) FROM ({FILINGS}))
        GROUP BY ROLLUP (country, province, city)
    ), named AS (
        SELECT *, [country, province, city] AS place FROM places WHERE list_count([country, province, city]) = depth
    )
    SELECT child.* EXCLUDE (depth, place), child.families / parent.families AS parent_share
    FROM named child
    LEFT JOIN named parent ON parent.depth = child.depth - 1
        AND parent.place[:parent.depth] = child.place[:child.depth - 1]
"""

REGIONAL_PROFILES = f"""
    WITH placed AS (
        SELECT *, [country, {non_blank("province")}, {non_blank("city")}][:depth] AS place
        FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM ({FILINGS}))
        WHERE list_count(place) = depth
    ), labels AS (
        SELECT place, family, 'applicant' AS facet, unnest(applicants) AS label FROM placed
        UNION SELECT place, family, 'subclass', unnest(subclasses) FROM placed
        UNION SELECT place, family, 'patent_type', {non_blank("patent_type")} FROM placed
        UNION SELECT place, family, 'legal_status', {non_blank("legal_status")} FROM placed
    )
    SELECT ['world', 'country', 'province', 'city'][len(place) + 1] AS level,
           place[1] AS country, place[2] AS province, place[3] AS city, facet,
           (row_number() OVER (PARTITION BY place, facet ORDER BY count(*) DESC, label))::INTEGER AS position,
           label, count(*) AS families
    FROM labels WHERE label NOTNULL GROUP BY place, facet, label
    QUALIFY position <= 20
"""

APPLICANT_CONCENTRATION = f"""
    WITH mentions AS (SELECT country, family, unnest(applicants) AS applicant FROM ({FILINGS})), counts AS (
        SELECT country, applicant, count(DISTINCT family) AS families FROM mentions WHERE country NOTNULL GROUP BY ALL
        UNION ALL SELECT NULL, applicant, count(DISTINCT family) FROM mentions GROUP BY applicant
    ), ranked AS (
        SELECT *, (row_number() OVER (PARTITION BY country ORDER BY families DESC, applicant))::INTEGER AS position,
               families / sum(families) OVER (PARTITION BY country) AS share
        FROM counts
    )
    SELECT country, applicant, position, families, share, sum(share) FILTER (position <= 3) OVER market AS cr3,
           sum(share) FILTER (position <= 5) OVER market AS cr5, sum(share) FILTER (position <= 10) OVER market AS cr10
    FROM ranked WHERE position <= 20 WINDOW market AS (PARTITION BY country)
"""

APPLICANT_PROFILES = f"""
    WITH mentions AS (SELECT *, unnest(applicants) AS applicant FROM ({FILINGS})), filings AS (
        SELECT applicant, count(*) FILTER (legal_status = '有效') > 0 AS is_valid,
               count(*) FILTER (patent_type = '发明') > 0 AS is_invention,
               max({parse_integer("cited_count")}) AS cited, max({parse_integer("family_count")}) AS family_size,
               min(filed_on) AS first_day, max(filed_on) AS last_day
        FROM mentions GROUP BY applicant, application_num
    ), fields AS (
        SELECT applicant, list(subclass ORDER BY subclass) AS new_fields
        FROM (SELECT applicant, subclass FROM (SELECT *, unnest(subclasses) AS subclass FROM mentions)
              GROUP BY ALL HAVING min(filed_on) >= DATE '2023-01-01')
        GROUP BY applicant
    ), people AS (
        SELECT applicant, inventor AS core_inventor
        FROM (SELECT *, unnest({split_entries("inventors", ";")}) AS inventor FROM mentions) GROUP BY applicant, inventor
        QUALIFY row_number() OVER (PARTITION BY applicant ORDER BY count(DISTINCT application_num) DESC, inventor) = 1
    )
    SELECT applicant, count(*) AS filings, avg(is_valid::INTEGER) AS valid_share,
           avg(is_invention::INTEGER) AS invention_share, coalesce(sum(cited), 0)::BIGINT AS total_cited,
           avg(family_size) AS avg_family, year(min(first_day))::INTEGER AS first_year,
           year(max(last_day))::INTEGER AS last_year, coalesce(any_value(new_fields), []) AS new_fields,
           any_value(core_inventor) AS core_inventor
    FROM filings LEFT JOIN fields USING (applicant) LEFT JOIN people USING (applicant)
    GROUP BY applicant
"""

TECHNOLOGY_EFFECT_MATRIX = f"""
    SELECT ipc_class, effect, period, count(DISTINCT family) AS families
    FROM (SELECT ipc_class, unnest({_EFFECTS}) AS effect, (year(filed_on) // 5 * 5)::INTEGER AS period, family
          FROM ({FILINGS}))
    WHERE ipc_class NOTNULL AND effect NOTNULL AND period NOTNULL
    GROUP BY CUBE (ipc_class, effect, period) HAVING count(*) > 0
"""


def _min_max_scale(column: str) -> str:
    return f"coalesce(({column} - min({column}) OVER ()) / nullif(max({column}) OVER () - min({column}) OVER (), 0), 0)"


PATENT_VALUE_TIERS = f"""
    WITH filings AS (
        SELECT application_num, min(country) AS country,
               max({parse_integer("cited_count")})::BIGINT AS cited,
               max({parse_integer("family_count")})::BIGINT AS members,
               max({parse_integer("maintained_years")})::BIGINT AS kept,
               max({parse_integer("claims_num")})::BIGINT AS claims,
               max(CASE WHEN legal_status = '有效' THEN 15 ELSE 0 END)
                   + max(CASE WHEN patent_type = '发明' THEN 10 ELSE 0 END)
                   + max(10 * least(len([a FOR a IN applicants IF regexp_matches(lower(a), '公司| ltd| inc')]), 1))
                       AS flags
        FROM ({FILINGS}) GROUP BY application_num
    ), scored AS (
        SELECT *, 20 * {_min_max_scale("cited")} + 15 * ({_min_max_scale("members")} + {_min_max_scale("kept")} + {_min_max_scale("claims")})
                      + flags AS score
        FROM filings
    )
    SELECT application_num, score,
           (1 + 5 * (rank() OVER (ORDER BY round(score, 9) DESC) - 1) // count(*) OVER ())::INTEGER AS tier, country
    FROM scored
"""

VALUE_TIERS_BY_COUNTRY = f"SELECT country, tier, count(*) AS filings FROM ({PATENT_VALUE_TIERS}) GROUP BY ALL"

TECHNOLOGY_GAPS = f"""
    WITH filings AS (SELECT family, subclasses, {non_blank("province")} AS province FROM ({FILINGS})),
    coded AS (SELECT *, unnest(subclasses) AS subclass FROM filings),
    hot AS (
        SELECT subclass, (row_number() OVER (ORDER BY count(DISTINCT family) DESC, subclass))::INTEGER AS world_rank,
               count(DISTINCT family) AS world_families
        FROM coded GROUP BY subclass QUALIFY world_rank <= 10
    ), grid AS (
        SELECT province, count(DISTINCT family) AS total, unnest((SELECT list(subclass) FROM hot)) AS subclass
        FROM filings WHERE province NOTNULL GROUP BY province
    )
    SELECT province, subclass, world_rank, world_families, coalesce(families, 0) AS local_families,
           local_families / total / (world_families / everything) AS share_ratio, round(share_ratio, 9) < 1 AS is_gap
    FROM (SELECT *, (SELECT count(DISTINCT family) FROM filings) AS everything FROM grid) JOIN hot USING (subclass)
    LEFT JOIN (SELECT province, subclass, count(DISTINCT family) AS families FROM coded GROUP BY ALL)
    USING (province, subclass)
"""
