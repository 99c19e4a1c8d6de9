"""Compare the suffix array and line deduplication with quadratic reference implementations."""

import os
import random

import pytest

from tallyforge.llm import queries, suffix_array
from tallyforge.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import documents, make_edge_case_documents, prose
from tests.support.compare import assert_same_rows


def shared(left: list, right: list) -> int:
    return len(os.path.commonprefix([left, right]))


def remove_duplicate_lines(rows, min_chars):
    seen_suffixes, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = text.split("\n") if text else [], set()
        for start in range(len(lines)):
            length = max(
                (shared(lines[start:], suffix) for suffix in seen_suffixes), default=0
            )
            if len("".join(lines[start : start + length])) >= min_chars:
                removed.update(range(start, start + length))
            seen_suffixes.append(lines[start:])
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id] = (
            doc_id,
            deduped_text if removed else text,
            len(lines),
            len(removed),
        )
    return [results[doc_id] for doc_id, _ in rows]


def test_suffix_order_and_lcp_match_reference(spark):
    rng = random.Random(1)
    sequences = [rng.choices(range(3), k=rng.randint(1, 14)) for _ in range(40)]
    sequences += [[0] * 13, [0, 1] * 6, *sequences[:5]]
    rows = [
        ((doc, 0), pos, 0, len(seq), value)
        for doc, seq in enumerate(sequences)
        for pos, value in enumerate(seq)
    ]
    schema = (
        "doc STRUCT<id: LONG, version: LONG>, pos INT, start INT, stop INT, value INT"
    )
    elements_df = spark.createDataFrame(rows, schema)
    suffixes = sorted((sequences[doc][pos:], doc, pos) for (doc, _), pos, *_ in rows)
    expected = [
        (d, p, slot, shared(s, suffixes[slot - 1][0]) if slot else 0)
        for slot, (s, d, p) in enumerate(suffixes)
    ]
    result_df = suffix_array.compute_lcp(suffix_array.sort_suffixes(elements_df))
    assert_same_rows(result_df.select("doc.id", "pos", "slot", "lcp"), expected)


def test_removes_later_occurrences_of_maximal_repeated_runs(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "BLOCK_SLOTS", 12)
    rng = random.Random(2)
    line_pool = [
        prose(seed, num_words) for seed, num_words in enumerate([1, 1, 2, 5, 9, 60])
    ] + [""]

    def generate_lines(doc_id):
        count = rng.randint(1, 12)
        return [
            rng.choice(line_pool) if rng.random() < 0.9 else f"own {doc_id} {index}"
            for index in range(count)
        ]

    rows = [
        (doc_id * 10**6 - 5, "\n".join(generate_lines(doc_id))) for doc_id in range(150)
    ]
    rows += [
        (1, "\n".join([line_pool[4]] * 15)),
        (2, rows[7][1]),
        rows[9],
        *make_edge_case_documents(10),
    ]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)).drop("runs"),
        remove_duplicate_lines(rows, 100),
    )


def test_query_removes_short_boilerplate_between_unique_lines(spark, tmp_path):
    # The pages and the boilerplate notice are synthetic.
    notice = "Subscribe to our newsletter for more stories."
    rows = [
        (n, f"title {n}\n{notice}\nopening {n}\n\nending {n}\nTop") for n in range(300)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    deduped_rows = [
        (n, f"title {n}\nopening {n}\n\nending {n}", 6, 2) for n in range(1, 300)
    ]
    assert_same_rows(
        queries.repeated_line_removal(spark, str(tmp_path)).drop("runs"),
        [(*rows[0], 6, 0), *deduped_rows],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "short\nlines"), (2, "short\nlines")]], ids=["empty", "clean"]
)
def test_nothing_to_remove(spark, rows):
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)),
        [(*row, 2, 0, []) for row in rows],
    )
