"""Tests for patent landscape studies, custom taxonomies and topic modeling."""

from collections import Counter
from itertools import batched, islice, product
from random import Random

from tallyforge.landscape import duckdb_sql, queries, retrieval, topics
from tallyforge.landscape.strategies import (
    applicant,
    code,
    inventor,
    keyword,
    deduplicate_hits,
)
from tallyforge.operators import buckets
from tallyforge.sources.saved import load
from tests.brute_force import landscape as brute_force
from tests.brute_force.reading import group_by
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.metrics import recorded_stages
from tests.support.tables import make_df, write_tables


def test_study_saves_analyses_for_retrieved_filings_only(spark, odd, tmp_path):
    matched_ids = set(odd.sql(duckdb_sql.PATENT_SEARCH)["application_num"].to_pylist())
    study = write_tables(
        tmp_path / "study",
        patent_corpus=[
            row for row in odd.patent_corpus if row.application_num in matched_ids
        ],
    )
    control_columns = {
        "patent_families": 2,
        "geographic_funnel": 4,
        "applicant_concentration": 3,
        "technology_effect_matrix": 3,
    }
    control_columns |= {
        "applicant_profiles": 1,
        "patent_value_tiers": 2,
        "cooccurrence_network": 3,
    }
    expected_tables = {
        name: to_tuples(study.sql(getattr(duckdb_sql, name.upper())))
        for name in control_columns
    }
    expected_tables["filing_lifecycle"], control_columns["filing_lifecycle"] = (
        list(brute_force.filing_lifecycle(study)),
        2,
    )

    no_match_overview = queries.landscape_study_run(
        spark, odd.path, str(tmp_path / "out"), keywords=["no such word"]
    )
    assert_same_rows(
        no_match_overview,
        [(name, int(name == "geographic_funnel"), 0) for name in expected_tables],
    )
    overview = queries.landscape_study_run(spark, odd.path, str(tmp_path / "out"))
    assert_same_rows(
        overview,
        [
            (name, len(rows), sum(row[control_columns[name]] for row in rows))
            for name, rows in expected_tables.items()
        ],
    )
    assert matched_ids
    for name, rows in expected_tables.items():
        assert_same_rows(load(spark, tmp_path / "out" / name), rows)


def test_searches_and_taxonomies_are_configurable(spark):
    corpus = make_df(
        spark,
        "patent_corpus",
        [
            {"application_num": "1", "title": "O'Ring Seal"},
            {"application_num": "2", "ipc_codes": "F16J"},
        ],
    )
    assert_same_rows(
        retrieval.search_filings(corpus, retrieval.Search(keywords=["o'RING"])),
        [("1", ["o'ring"], None)],
    )
    assert_same_rows(
        retrieval.search_filings(corpus, retrieval.Search(classes=["F16"])),
        [("2", [], None)],
    )
    taxonomy = retrieval.Taxonomy(
        {"seals": retrieval.Branch(["F16J"], ["SEAL"])}, {}, {}, {}
    )
    assert_same_rows(
        retrieval.index_filings(corpus, taxonomy),
        [("1", "branch", "seals"), ("2", "branch", "seals")],
    )


def test_lifecycle_stages_are_monotonic(spark, data):
    stages = ["emerging", "growth", "mature", "declining"]
    for yearly_rows in group_by(
        sorted(to_tuples(queries.filing_lifecycle(spark, data.path))),
        lambda row: row[0],
    ).values():
        stage_indices = [stages.index(row[6]) for row in yearly_rows]
        peak_index = max(
            range(len(yearly_rows)), key=lambda index: yearly_rows[index][2]
        )
        assert stage_indices == sorted(stage_indices) and stage_indices[0] == 0
        assert peak_index == 0 or stage_indices[peak_index] in (1, 2)


def _equal_pair_fraction(groups) -> float:
    equal_pairs = sum(n * (n - 1) for group in groups for n in Counter(group).values())
    return equal_pairs / sum(len(group) * (len(group) - 1) for group in groups)


def test_unsupervised_topics_correlate_with_ipc_classes(spark, data_folder):
    data = data_folder("sf0.01")
    ipc_classes = {
        row.application_num: (row.ipc_main or "")[:3] for row in data.patent_corpus
    }
    filings_by_stage = group_by(
        queries.topic_evolution(spark, data.path).collect(), lambda row: row.stage
    )
    large_stages = [
        filings for filings in filings_by_stage.values() if len(filings) >= 500
    ]
    assert large_stages
    for filings in large_stages:
        classes_by_topic = [
            [ipc_classes[row.application_num] for row in rows]
            for rows in group_by(filings, lambda row: row.topic).values()
        ]
        assert _equal_pair_fraction(classes_by_topic) >= 1.5 * _equal_pair_fraction(
            [sum(classes_by_topic, [])]
        )


def test_stage_topics_count_each_filing_once_and_use_best_seed_label(
    spark, data_folder, tmp_path
):
    assignments = queries.topic_evolution(
        spark, data_folder("sf0.01").path, tmp_path
    ).collect()
    summaries = queries.stage_topics(
        spark, "the corpus is not read again", tmp_path
    ).collect()
    assert len({(row.stage, row.topic) for row in summaries}) == len(summaries) > 0
    filing_counts = Counter()
    for row in summaries:
        filing_counts[row.stage, row.topic] += row.filings
        match_counts = {
            label: len({word.lower() for word in words} & set(row.top_terms))
            for label, words in queries.SEED_WORDS.items()
        }
        best_label = min(match_counts, key=lambda label: (-match_counts[label], label))
        assert row.label == (best_label if match_counts[best_label] else None)
    assert filing_counts == Counter((row.stage, row.topic) for row in assignments)


def test_topics_are_linked_and_labelled_and_stop_word_only_abstracts_are_retained(
    spark,
):
    rng = Random(3)
    vocabularies = [["resin", "epoxy", "curing"], ["anode", "cathode", "电池"]]
    rows = [
        (
            f"n{n}",
            f"{2012 + n % 2 * 8}-01-01",
            " ".join(rng.choices(vocabularies[n // 2 % 2] + ["the"], k=12)),
        )
        for n in range(200)
    ]
    rows += [
        ("stop", "2001-01-01", "The of"),
        ("n0", "2025-01-01", "later copy"),
        ("short", "2020-01-01", "a 1 b"),
        ("undated", "", "resin"),
    ]
    corpus = spark.createDataFrame(
        rows, "application_num STRING, application_date STRING, abstract STRING"
    )
    assignments = topics.assign_topics(
        corpus, topics.TopicSettings(topics=2, terms_per_topic=3)
    )

    filings = {row.application_num: row for row in assignments.collect()}
    assert filings.keys() == {"stop", *(f"n{n}" for n in range(200))}
    assert all(0 < row.weight <= 1 for row in filings.values())
    assert (
        filings["stop"].stage,
        filings["stop"].top_terms,
        filings["n0"].stage,
        filings["n0"].previous_topic,
    ) == (1, [], 2, None)
    assert all(
        set(filings[f"n{n}"].top_terms) == set(vocabularies[n // 2 % 2])
        for n in range(200)
    )
    assert (filings["n1"].previous_topic, filings["n3"].previous_topic) == (
        filings["n0"].topic,
        filings["n2"].topic,
    )
    summaries = topics.describe_topics(
        assignments, {"resins": ["Resin", "epoxy"], "cells": ["anode", "curing"]}
    )
    expected = [
        (1, 1, None),
        *((stage, 50, label) for stage in (2, 3) for label in ("resins", "cells")),
    ]
    assert_same_rows(summaries.select("stage", "filings", "label"), expected)


def test_topic_model_includes_rare_terms_in_large_vocabulary(spark):
    words = [
        "".join(letters)
        for letters in islice(product("abcdefghijklmnopq", repeat=4), 70_000)
    ]
    abstracts = [" ".join(batch * 2) for batch in batched(words, 1000)] + [
        "anode cathode"
    ]
    rows = [
        (f"n{number}", "2020-01-01", abstract)
        for number, abstract in enumerate(abstracts)
    ]
    corpus = spark.createDataFrame(
        rows, "application_num STRING, application_date STRING, abstract STRING"
    )
    assignments = topics.assign_topics(
        corpus, topics.TopicSettings(topics=4, iterations=2)
    ).collect()
    weights = {row.application_num: row.weight for row in assignments}
    assert (
        len(weights) == len(rows) and min(weights.values()) > 1 / 4
    ), "a filing that took no part has equal shares"
    assert weights["n70"] > 0.3


def test_search_strategies_compose_and_hits_are_deduplicated(spark):
    rows = [{"application_num": "1", "title": "Seal", "inventors": "Ann Lo"}]
    rows += [{"application_num": "2", "ipc_codes": "F16J"}]
    studies = {
        "seals": keyword("SEAL") | code("F16"),
        "others": ~(inventor("lo") | applicant("acme")),
    }
    deduplicated = deduplicate_hits(
        make_df(spark, "patent_corpus", rows * 2), studies
    ).select("application_num", "hits.study")
    assert_same_rows(deduplicated, [("1", ["seals"]), ("2", ["others", "seals"])])


def test_applicant_rivals_match_brute_force_across_many_tiles(
    spark, data_folder, monkeypatch
):
    monkeypatch.setattr(buckets, "TILE_ROWS", 8)
    data = data_folder("sf0.01")
    assert_same_rows(
        queries.applicant_rivals(spark, data.path), brute_force.applicant_rivals(data)
    )


def _make_filings(portfolios) -> list[dict]:
    return [
        {
            "application_num": str(number),
            "applicants_normal_stat": applicants,
            "ipc_codes": ";".join(ipc_groups),
        }
        for number, (applicants, ipc_groups) in enumerate(portfolios)
    ]


def test_applicant_rivals_do_not_shuffle_a_portfolio_copy_per_ipc_group(
    spark, tmp_path
):
    rng = Random(5)
    ipc_groups = [f"G06F{number}/00" for number in range(900)]
    filings = _make_filings(
        (f"firm {number}", rng.sample(ipc_groups, 400)) for number in range(60)
    )
    data = write_tables(tmp_path, patent_corpus=filings, entity_aliases=[])
    with recorded_stages(spark) as stages:
        assert_same_rows(
            queries.applicant_rivals(spark, data.path),
            brute_force.applicant_rivals(data),
        )
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 300 * 60 * 400


def test_applicant_rivals_match_brute_force_with_ties_in_rare_and_common_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "TILE_ROWS", 6)
    monkeypatch.setattr(buckets, "LANES", 1)
    rng = Random(7)
    ipc_groups = [f"G06F{number}/00" for number in range(300)]
    weights = [1 / rank for rank in range(1, len(ipc_groups) + 1)]
    applicants = (
        ",".join(f"firm {rng.randrange(500)}" for _ in range(1 + (number % 9 == 0)))
        for number in range(900)
    )
    filings = _make_filings(
        (names, rng.choices(ipc_groups, weights, k=rng.randint(1, 3)))
        for names in applicants
    )
    data = write_tables(tmp_path, patent_corpus=filings, entity_aliases=[])
    assert_same_rows(
        queries.applicant_rivals(spark, data.path), brute_force.applicant_rivals(data)
    )


def test_risk_watch_saves_high_value_barriers(spark, odd, tmp_path):
    risks = queries.patent_risk_watch(
        spark, odd.path, tmp_path, warn_from=1, warn_until=0
    )
    barriers = (
        load(spark, tmp_path / "high_value_barriers")
        .select("country", "subclass")
        .distinct()
    )
    assert_same_rows(
        barriers,
        risks.where("high_value_families > 0 AND expiring_families = 0").select(
            barriers.columns
        ),
    )
    assert barriers.count()
