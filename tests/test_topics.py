"""Tests that topic modeling is independent of the input file layout."""

from random import Random

import pyarrow.parquet as pq

from tallyforge.landscape import queries, topics
from tallyforge.sources.tables import read_table
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.tables import to_arrow, write_tables


def test_stage_topics_are_independent_of_input_file_count(spark, tmp_path):
    rng = Random(4)
    themes = list(queries.SEED_WORDS.values())
    abstracts = (
        rng.choices(rng.choice(themes), k=10) + rng.choices(sum(themes, []), k=2)
        for _ in range(150)
    )
    filings = [
        {
            "application_num": str(number),
            "application_date": "2020-01-01",
            "abstract": " ".join(words),
        }
        for number, words in enumerate(abstracts)
    ]
    baseline_data = write_tables(tmp_path / "whole", patent_corpus=filings)
    folder = tmp_path / "parts" / "patent_corpus.parquet"
    num_files = spark.sparkContext.defaultParallelism + 1
    folder.mkdir(parents=True)
    for part in range(num_files):
        pq.write_table(
            to_arrow("patent_corpus", filings[part::num_files]),
            folder / f"part-{part}.parquet",
        )
    expected = to_tuples(queries.stage_topics(spark, baseline_data.path))
    assert len(expected) > 1
    assert_same_rows(queries.stage_topics(spark, str(folder.parent)), expected)


def test_partition_count_scales_with_filing_count_not_file_count(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "patent_corpus.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    folder.mkdir()
    for number in range(5 * parallelism):
        filing = {
            "application_num": str(number),
            "application_date": "2020-01-01",
            "abstract": "carbon fibre",
        }
        pq.write_table(
            to_arrow("patent_corpus", [filing]), folder / f"part-{number}.parquet"
        )
    corpus = read_table(spark, str(tmp_path), "patent_corpus")
    assert (
        topics._tokenize_filings(corpus, topics.TopicSettings()).rdd.getNumPartitions()
        == parallelism
    )
    monkeypatch.setattr(topics, "FILINGS_PER_TASK", 2)
    documents = topics._tokenize_filings(corpus, topics.TopicSettings())
    assert (documents.rdd.getNumPartitions(), documents.count()) == (
        3 * parallelism,
        5 * parallelism,
    )
