"""Compare the prefix-filtered join with a brute-force scan of every window at every position."""

import hashlib
import random

import pytest

from tallyforge.llm import bloom, queries
from tallyforge.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    documents,
    get_test_data_dir,
    read_test_rows,
    make_edge_case_documents,
    prose,
    words_of,
)
from tests.support.compare import assert_same_rows


def find_expected_overlaps(rows, items, config=OverlapConfig()):
    windows = {}
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(
            max(len(words) - config.window_words + 1, 1) if words else 0
        ):
            windows.setdefault(
                tuple(words[start : start + config.window_words]), set()
            ).add(item_id)
    lengths = set(map(len, windows))

    def meets_containment(span, window):
        width = min(config.shingle_words, len(window))
        shingle_matches = [
            span[i : i + width] == window[i : i + width]
            for i in range(len(window) - width + 1)
        ]
        return len(span) == len(window) and sum(
            shingle_matches
        ) >= config.min_containment * len(shingle_matches)

    for doc_id, words in ((doc_id, tuple(words_of(text))) for doc_id, text in rows):
        covered, item_ids = set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            span = words[start : start + length]
            exact = config.min_containment == 1
            for window in (
                {span} & windows.keys()
                if exact
                else (w for w in windows if meets_containment(span, w))
            ):
                covered.update(range(start, start + length))
                item_ids |= windows[window]
        yield doc_id, len(words), len(covered), sorted(
            map(str, item_ids - {None})
        ), bool(covered) and 20 * len(covered) >= len(words)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING").selectExpr(
        "*", "1 AS words", "2 AS item"
    )


def test_benchmark_overlap_matches_reference_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_test_rows("documents")]
    overlaps = find_expected_overlaps(
        rows, [tuple(row.values()) for row in read_test_rows("benchmark")]
    )
    expected = [
        (
            *row,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *row, ids, contaminated in overlaps
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, get_test_data_dir()), expected)


def test_handles_edge_case_items_and_documents(spark):
    item_words = prose(50, 30).split()
    long_doc_words = make_edge_case_documents(0)[6][1].split()
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[5:25])),
        (10, "Only"),
        (3, "two, WORDS"),
        (4, ""),
        (5, None),
    ]
    items += [
        (None, "中文"),
        (6, " ".join(long_doc_words[-20:])),
        (7, "no " * 15),
        items[0],
    ]
    texts = [
        " ".join(item_words[:12]),
        " ".join(item_words[12:]).upper(),
        "only two words only",
        "no " * 40,
        "two",
        "words",
    ]
    texts += [
        f"{prose(60, num_filler_words)} {'-'.join(item_words[:13])}"
        for num_filler_words in (247, 248)
    ]
    rows = [*enumerate(texts, 100), (100, "only"), *make_edge_case_documents(0)]
    docs = documents(spark, rows)
    expected = list(find_expected_overlaps(rows, items))
    assert_same_rows(
        find_contamination(docs, benchmark(spark, items)).drop("spans"), expected
    )
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row, overlap in zip(rows, expected) if not overlap[-1]],
    )


def test_partial_containment_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    rng = random.Random(1)
    config = OverlapConfig(window_words=7, shingle_words=2, min_containment=0.5)
    rows, items = (
        [(n, " ".join(rng.choices("abcde", k=n % 30 + 4))) for n in range(count)]
        for count in (90, 8)
    )
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), config
    )
    assert_same_rows(
        result_df.drop("spans"), find_expected_overlaps(rows, items, config)
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "an item")]), ([(1, "a text")], [])]
)
def test_empty_tables(spark, rows, items):
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(result_df.drop("spans"), find_expected_overlaps(rows, items))
