"""Check source mixing against a reference budget redistribution loop and the entropy balancing conditions."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tallyforge.llm import mixing, queries, recipe
from tallyforge.llm import rows as narrow_rows
from tallyforge.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.corpora import (
    documents,
    get_test_data_dir,
    read_test_rows,
    make_edge_case_documents,
)
from tests.support.compare import assert_same_rows


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def redistribute_budget(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            s: (budget - sum(capped.values())) * weight / (sum(uncapped.values()) or 1)
            for s, weight in uncapped.items()
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source, share in shares.items()
            if share > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_balanced(plan, rows, config):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sources = sorted(sizes, key=lambda source: (source is None, source))
    by_name = isinstance(config.weights, dict)
    weights = {
        s: config.weights.get(s, 0) if by_name else config.weights[i % 3]
        for i, s in enumerate(sources)
    }
    targets = redistribute_budget(
        sizes, weights, config.total_share * sizes.total(), config.max_copies
    )
    assert_same_rows(
        [row[:4] for row in plan],
        [(i, count_words(text), sizes[s], targets[s]) for i, text, s in rows],
    )
    for row in plan:
        assert row.taken == row.copies * row.size and math.floor(
            row.rate
        ) <= row.copies <= math.ceil(row.rate)
        assert row.copies <= config.max_copies
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            targets[source], rel=2e-6
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-200 < row.rate < config.max_copies
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_training_mix_meets_source_targets_on_sample_data(spark):
    result_df = queries.source_mix(spark, get_test_data_dir())
    schema_prefix = result_df.schema[:5].simpleString()
    assert (
        schema_prefix
        == "struct<doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint>"
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_test_rows("documents")
    ]
    assert_balanced(result_df.collect(), rows, recipe.TRAINING_MIX)
    source_totals = result_df.groupBy("source", "target").sum("taken").collect()
    assert all(
        abs(sampled_words / target - 1) < 0.02
        for _, target, sampled_words in source_totals
    )


def test_edge_cases_and_skew_with_and_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_DRAWS_PER_BLOCK", 16)
    rng = random.Random(1)
    rows = [(doc_id, "same size here", "hot") for doc_id in range(100, 600)]
    rows += [
        (n, "w " * rng.randint(1, 300), rng.choice(["é", "Z", "unlisted"]))
        for n in range(600, 900)
    ]
    rows += [(*row, None) for row in make_edge_case_documents(0)] + [(50, "", "blank")]
    config = MixConfig(
        {"hot": 1, "é": 3, "Z": 20, None: 2, "blank": 1}, total_share=0.5, max_copies=3
    )
    docs = documents(spark, rows)
    plan = plan_mix(docs, config).collect()
    assert_balanced(plan, rows, config)
    monkeypatch.setattr(narrow_rows, "BROADCAST_LIMIT_BYTES", -1)
    mixed_df = mix_documents(docs.repartition(5), config)
    assert mixed_df.columns == docs.columns
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan for _ in range(row.copies)],
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_documents(documents(spark, []), recipe.TRAINING_MIX).isEmpty()
    with pytest.raises(ValueError):
        MixConfig([1, -1])
