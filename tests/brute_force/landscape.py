"""Reference implementations of patent landscape queries that are hard to express in SQL."""

import itertools
import math
import re
import statistics
from collections import Counter, defaultdict

from tallyforge.landscape import duckdb_sql
from tests.brute_force.reading import (
    read_csv_dicts,
    split_and_trim,
    files,
    group_by,
    parse_date,
    trim,
)
from tests.support.compare import to_tuples

BRANCHES = {"upstream": "D01|C08", "midstream": "B29", "downstream": "H01|A61"}
BRANCH_KEYWORDS = {
    "upstream": "precursor|原丝",
    "midstream": "prepreg|成型",
    "downstream": "implant|电池",
}
EFFECTS = {
    "cost": "lower cost|降低成本",
    "strength": "higher strength|提高强度",
    "life": "longer life",
    "energy": "less energy",
}
COUNTRIES = {
    "CN": "中国|china|cn",
    "US": "美国|us",
    "JP": "日本|jp",
    "DE": "德国|de",
    "KR": "韩国|kr",
}


def _family_key(row):
    return row.family_id if trim(row.family_id) else row.application_num


def _applicants(row):
    return split_and_trim(row.applicants_normal_stat, ",")


def _make_applicant_resolver(data):
    parents = defaultdict(set)
    for row in data.entity_aliases:
        name, parent = trim(row.alias_name).lower(), trim(row.parent_name).lower()
        if name and parent and name != parent:
            parents[name].add(parent)

    def resolve(name):
        path = [name]
        while path[-1] in parents:
            if (parent := min(parents[path[-1]])) in path:
                return name, None, "cycle"
            path.append(parent)
        return path[-1], len(path) - 1, "resolved" if len(path) > 1 else "unmapped"

    return resolve


def _owners(row, resolve):
    return {resolve(name.lower())[0] for name in _applicants(row)}


def _subclasses(row):
    return {code[:4] for code in split_and_trim(row.ipc_codes, ";")}


def _group_families_by(rows, get_keys):
    families = defaultdict(set)
    for row in rows:
        for key in get_keys(row):
            families[key].add(_family_key(row))
    return families


def applicant_resolution(data):
    resolve = _make_applicant_resolver(data)
    applicant_families = defaultdict(set)
    owner_families = defaultdict(set)
    for row in data.patent_corpus:
        for name in map(str.lower, _applicants(row)):
            applicant_families[name].add(_family_key(row))
            owner_families[resolve(name)[0]].add(_family_key(row))
    return [
        (
            name,
            *resolve(name),
            len(applicant_families[name]),
            len(owner_families[resolve(name)[0]]),
        )
        for name in applicant_families
    ]


def inventor_affiliations(data):
    resolve = _make_applicant_resolver(data)
    filings = defaultdict(list)
    for row in data.patent_corpus:
        for inventor, organisation in itertools.product(
            split_and_trim(row.inventors, ";"), _owners(row, resolve) or [None]
        ):
            filings[inventor.lower(), organisation].append(row)
    for key, rows in filings.items():
        years = [
            filing_date.year
            for row in rows
            if (filing_date := parse_date(row.application_date))
        ]
        yield *key, len(set(map(_family_key, rows))), min(years, default=None), max(
            years, default=None
        )


def landscape_dataset_build(data):
    resolve = _make_applicant_resolver(data)
    rows_by_family = group_by(data.patent_corpus, _family_key)
    for family, first_date, filing_count, app_num, _, title in to_tuples(
        data.sql(duckdb_sql.PATENT_FAMILIES)
    ):
        rows = rows_by_family[family]
        texts = [
            (text or "").lower() for row in rows for text in (row.title, row.abstract)
        ]
        codes = [code for row in rows for code in split_and_trim(row.ipc_codes, ";")]
        country_names = [trim(row.country_name_stat_ch).lower() for row in rows]
        owners = {resolve(name.lower())[0] for row in rows for name in _applicants(row)}
        countries = {
            code
            for code, pattern in COUNTRIES.items()
            for name in country_names
            if re.fullmatch(pattern, name)
        }
        branches = {
            name
            for name, prefixes in BRANCHES.items()
            for code in codes
            if re.match(prefixes, code)
        }
        branches |= {
            name
            for name, pattern in BRANCH_KEYWORDS.items()
            for text in texts
            if re.search(pattern, text)
        }
        effects = {
            name
            for name, pattern in EFFECTS.items()
            for text in texts
            if re.search(pattern, text)
        }
        yield family, first_date, filing_count, app_num, title, *map(
            sorted, (owners, countries, branches, effects)
        )


def collaboration_centrality(data):
    joint_filings = {
        (a, b, row.application_num)
        for row in data.patent_corpus
        for a, b in itertools.permutations(set(_applicants(row)), 2)
    }
    adjacency = defaultdict(Counter)
    for a, b, _ in joint_filings:
        adjacency[a][b] += 1
    weighted_degree = {name: neighbors.total() for name, neighbors in adjacency.items()}
    pagerank = {name: 1 / len(adjacency) for name in adjacency}
    for _ in range(20):
        pagerank = {
            name: 0.15 / len(adjacency)
            + 0.85
            * sum(
                pagerank[node] * weight / weighted_degree[node]
                for node, weight in neighbors.items()
            )
            for name, neighbors in adjacency.items()
        }
    return [
        (name, len(adjacency[name]), weighted_degree[name], pagerank[name])
        for name in adjacency
    ]


def filing_lifecycle(data):
    valid_rows = [
        r
        for r in data.patent_corpus
        if parse_date(r.application_date)
        and re.match("[A-H][0-9][0-9]", r.ipc_main or "")
    ]
    for ipc_class, rows in group_by(valid_rows, lambda row: row.ipc_main[:3]).items():
        by_year = group_by(rows, lambda row: parse_date(row.application_date).year)
        years = range(min(by_year), max(by_year) + 1)
        counts = [len(set(map(_family_key, by_year[year]))) for year in years]
        peak = max(counts)
        for i, (year, count) in enumerate(zip(years, counts)):
            is_turning_point = (
                0 < i < len(years) - 1
                and (count - counts[i - 1]) * (count - counts[i + 1]) > 0
            )
            stages = {
                "emerging": i == 0,
                "declining": max(counts[i:]) < 0.6 * peak,
                "mature": max(counts[: i + 1]) >= 0.8 * peak,
                "growth": max(counts[: i + 1]) >= 0.25 * peak,
            }
            applicant_count = len(
                {name for row in by_year[year] for name in _applicants(row)}
            )
            stage = next(
                (stage for stage, reached in stages.items() if reached), "emerging"
            )
            yield ipc_class, year, count, applicant_count, (
                count - counts[i - 1] if i else None
            ), is_turning_point, stage


def policy_intensity(data):
    columns = ("title", "country", "issued_on", "policy_type")
    distinct_rows = {
        tuple(map(row.get, columns))
        for file in files(data, "report", "policies.csv")
        for row in read_csv_dicts(file)
    }
    policies = [
        (trim(c), parse_date(date).year, kind)
        for _, c, date, kind in distinct_rows
        if trim(c) and parse_date(date)
    ]
    policy_counts = Counter(policy[:2] for policy in policies)
    filings = defaultdict(set)
    for row in data.patent_corpus:
        if filing_date := parse_date(row.application_date):
            filings[trim(row.country_name_stat_ch), filing_date.year].add(
                row.application_num
            )
    for (country, year, kind), count in Counter(policies).items():
        policy_years = [y for c, y in policy_counts if c == country]
        xs, ys = zip(
            *(
                (policy_counts[country, y], len(filings[country, y]))
                for y in range(min(policy_years), max(policy_years) + 1)
            )
        )
        correlation = (
            statistics.correlation(xs, ys)
            if len(set(xs)) > 1 and len(set(ys)) > 1
            else None
        )
        yield country, year, kind, count, policy_counts[country, year], len(
            filings[country, year]
        ), correlation


def classification_backfill(data):
    def normalize_ipc(code):
        cleaned = re.sub(
            "[a-z]",
            lambda match: match[0].upper(),
            re.sub(r"\s", "", code or "", flags=re.ASCII),
        )
        return (
            cleaned
            if re.fullmatch(r"[A-H]\d{2}[A-Z]\d{1,4}/\d{2,6}", cleaned, re.ASCII)
            else None
        )

    def iter_code_sources(rows):
        yield "given", [
            row.ipc_main for row in rows if normalize_ipc(row.ipc_main) == row.ipc_main
        ]
        yield "cleaned", [normalize_ipc(row.ipc_main) for row in rows]
        yield "list", [
            next(
                filter(None, map(normalize_ipc, split_and_trim(row.ipc_codes, ";"))),
                None,
            )
            for row in rows
        ]

    def coalesce_codes(sources):
        return next(
            ((min(filter(None, codes)), name) for name, codes in sources if any(codes)),
            (None, "missing"),
        )

    applications = group_by(data.patent_corpus, lambda row: row.application_num)
    families = group_by(data.patent_corpus, _family_key)
    direct_codes = {
        app_num: coalesce_codes(iter_code_sources(rows))[0]
        for app_num, rows in applications.items()
    }
    for app_num, rows in applications.items():
        family_codes = [
            direct_codes[member.application_num]
            for row in rows
            for member in families[_family_key(row)]
        ]
        yield app_num, *coalesce_codes(
            [*iter_code_sources(rows), ("family", family_codes)]
        )


def _matching_studies(row):
    def matches_text(pattern):
        return any(
            re.search(pattern, (text or "").lower())
            for text in (row.title, row.abstract)
        )

    def has_ipc_prefix(prefix):
        return any(
            code.startswith(prefix) for code in split_and_trim(row.ipc_codes, ";")
        )

    university_match = re.search(
        "大学|university", (row.applicants_normal_stat or "").lower()
    )
    study_matches = {
        "battery": matches_text("battery|electrode|anode|电池")
        or has_ipc_prefix("H01"),
        "resin": matches_text("resin|epoxy|polymer|树脂")
        and matches_text("curing|hardener|prepreg|固化")
        and not matches_text("dental"),
        "moulding": has_ipc_prefix("B29")
        and (
            university_match or re.search("bra|tha|lel", (row.inventors or "").lower())
        ),
    }
    return [
        (study, row.application_num) for study in study_matches if study_matches[study]
    ]


def patent_search_strategies(data):
    hits = _group_families_by(data.patent_corpus, _matching_studies)
    study_counts = Counter(app_num for _, app_num in hits)
    return [
        (study, app_num, min(families), study_counts[app_num])
        for (study, app_num), families in hits.items()
    ]


def patent_search_quality(data):
    hits = {*_group_families_by(data.patent_corpus, _matching_studies)}
    hits |= {
        ("fibre", app_num)
        for app_num, *_ in to_tuples(data.sql(duckdb_sql.PATENT_SEARCH))
    }
    corpus_app_nums = {row.application_num for row in data.patent_corpus}
    labels = sorted(data.relevance_labels, key=lambda row: row.label_id)
    valid_labels = [
        row for row in labels if None not in (row.application_num, row.relevant)
    ]
    for study in ("fibre", "battery", "resin", "moulding"):
        relevance = {
            row.application_num: row.relevant
            for row in valid_labels
            if row.study == study
        }
        confusion_matrix = Counter(
            ((study, app_num) in hits, relevance[app_num])
            for app_num in relevance.keys() & corpus_app_nums
        )
        tp, fp, fn, tn = (
            confusion_matrix[cell]
            for cell in itertools.product((True, False), repeat=2)
        )
        scores = [tp / (tp + errors) if tp + errors else None for errors in (fp, fn)]
        hit_count = sum(name == study for name, _ in hits)
        unknown_count = len(relevance.keys() - corpus_app_nums)
        yield study, hit_count, unknown_count, tp, fp, fn, tn, *scores, all(
            (score or 0) >= 0.85 for score in scores
        )


def patent_risk_watch(data):
    resolve = _make_applicant_resolver(data)
    markets = defaultdict(list)
    top_tier = {
        app_num
        for app_num, _, tier, _ in to_tuples(data.sql(duckdb_sql.PATENT_VALUE_TIERS))
        if tier == 1
    }
    for row in data.patent_corpus:
        for subclass in (
            _subclasses(row)
            if row.legal_status == "有效" and trim(row.country_name_stat_ch)
            else ()
        ):
            markets[trim(row.country_name_stat_ch), subclass].append(row)

    def get_expiry_year(row):
        filing_date = parse_date(row.application_date)
        return (
            filing_date.year + {"实用新型": 10, "外观设计": 15}.get(row.patent_type, 20)
            if filing_date
            else 0
        )

    for market, rows in markets.items():
        families, owner_families = group_by(
            rows, _family_key
        ).values(), _group_families_by(rows, lambda row: _owners(row, resolve))
        top_owner = min(
            owner_families,
            key=lambda owner: (-len(owner_families[owner]), owner),
            default=None,
        )
        top_tier_count = sum(
            any(row.application_num in top_tier for row in family)
            for family in families
        )
        expiring_count = sum(
            2026 <= max(map(get_expiry_year, family)) <= 2028 for family in families
        )
        yield *market, len(
            families
        ), top_tier_count, expiring_count, top_owner, top_owner and len(
            owner_families[top_owner]
        ) / len(
            families
        )


def class_period_density(data):
    def get_cube_keys(row):
        filing_date = parse_date(row.application_date)
        subclasses = _subclasses(row)
        return (
            itertools.product([*subclasses, None], [filing_date.year // 5 * 5, None])
            if filing_date and subclasses
            else ()
        )

    cube = _group_families_by(data.patent_corpus, get_cube_keys)
    for subclass, period in itertools.product(
        *({key[axis] for key in cube} - {None} for axis in (0, 1))
    ):
        counts = [
            len(cube[key])
            for key in ((subclass, period), (subclass, None), (None, period))
        ]
        yield subclass, period, *counts, counts[0] / counts[2]


def regional_maintenance_years(data):
    regions = defaultdict(lambda: defaultdict(list))
    for row in data.patent_corpus:
        path = list(
            itertools.takewhile(
                bool, map(trim, (row.country_name_stat_ch, row.province, row.city))
            )
        )
        years = (
            [int(row.maintained_years)]
            if re.fullmatch("[+-]?[0-9]+", row.maintained_years or "")
            else []
        )
        for depth in range(len(path) + 1):
            regions[tuple(path[:depth])][_family_key(row)] += [
                value for value in years if 0 <= value < 2**31
            ]
    for region, families in regions.items():
        durations = [max(years) for years in families.values() if years]
        summary = (
            (
                statistics.mean(durations),
                statistics.mean(years >= 10 for years in durations),
            )
            if durations
            else (None, None)
        )
        level = ("world", "country", "province", "city")[len(region)]
        for bucket in Counter(
            max(years, default=None) for years in families.values()
        ).items():
            yield level, *(*region, None, None, None)[:3], *bucket, *summary


def origin_market_flows(data):
    flows, filings = Counter(), defaultdict(list)
    for row, (code, pattern) in itertools.product(
        data.patent_corpus, COUNTRIES.items()
    ):
        if re.fullmatch(pattern, trim(row.country_name_stat_ch).lower()):
            filing_date = parse_date(row.application_date)
            filings[_family_key(row)].append(
                (filing_date is None, filing_date, row.application_num, code)
            )
    for rows in filings.values():
        flows.update({(min(rows)[-1], code) for *_, code in rows})
    for (origin, market), count in flows.items():
        market_total = sum(
            n for (_, destination), n in flows.items() if destination == market
        )
        yield origin, market, count, count / flows[origin, origin], count / market_total


def applicant_rivals(data):
    resolve = _make_applicant_resolver(data)
    portfolios = defaultdict(dict)

    def get_owner_group_pairs(row):
        return itertools.product(
            _owners(row, resolve),
            [code.split("/")[0] for code in split_and_trim(row.ipc_codes, ";")],
        )

    for (owner, group), families in _group_families_by(
        data.patent_corpus, get_owner_group_pairs
    ).items():
        portfolios[owner][group] = len(families)
    co_owner_pairs = {
        pair
        for row in data.patent_corpus
        for pair in itertools.permutations(_owners(row, resolve), 2)
    }
    norms = {
        owner: math.hypot(*counts.values()) for owner, counts in portfolios.items()
    }
    for owner, vector in portfolios.items():
        candidates = [
            (
                -round(
                    sum(vector[key] * rival_vector[key] for key in shared_groups)
                    / norms[owner]
                    / norms[rival],
                    9,
                ),
                rival,
                len(shared_groups),
            )
            for rival, rival_vector in portfolios.items()
            if rival != owner and (shared_groups := vector.keys() & rival_vector.keys())
        ]
        for position, (neg_similarity, rival, count) in enumerate(
            sorted(candidates)[:5], 1
        ):
            yield owner, position, rival, -neg_similarity, count, (
                owner,
                rival,
            ) in co_owner_pairs


def inventor_teams(data):
    resolve = _make_applicant_resolver(data)
    families = _group_families_by(
        data.patent_corpus,
        lambda row: itertools.product(
            _owners(row, resolve), split_and_trim(row.inventors, ";")
        ),
    )
    teams = {member: frozenset([member]) for member in families}
    for row in data.patent_corpus:
        for owner in _owners(row, resolve):
            merged_team = frozenset().union(
                *(teams[owner, name] for name in split_and_trim(row.inventors, ";"))
            )
            teams.update(dict.fromkeys(merged_team, merged_team))
    for team in set(teams.values()):
        lead, family_count = min(team, key=lambda m: (-len(families[m]), m))[1], len(
            set().union(*map(families.get, team))
        )
        yield from (
            (*member, len(families[member]), lead, len(team), family_count)
            for member in team
        )
