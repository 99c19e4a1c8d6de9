"""End-to-end pipeline tests on a corpus with injected cases for each filter. The toxic text is synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import documents, edited, make_edge_case_documents, prose
from tests.llm.test_tokens import build_expected_index
from tests.support.compare import assert_same_rows, to_tuples


def write_input_tables(spark, path, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id BIGINT, text STRING").write.parquet(
        f"{path}/benchmark.parquet"
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    benchmark_text = prose(999, 40)
    edge_cases = make_edge_case_documents(900)
    rows = [
        (doc_id, prose(10 + doc_id, 80 + doc_id), f"source{doc_id % 4}")
        for doc_id in range(120)
    ] + edge_cases
    rows += [
        (
            200 + n,
            f"{prose(200 + n, 50)} {('stupid moron scum', 'grokk grokkish')[n % 2]}",
        )
        for n in range(30)
    ]
    rows += [(300 + n, edited(rows[n][1], n, n % 2)) for n in range(10)] + [
        (400, f"{prose(400, 100)} {benchmark_text}")
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in [*range(60), *range(200, 220)]]
    write_input_tables(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_docs = docs
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.schema == input_docs.schema
        removed_counts = Counter(to_tuples(input_docs.select("doc_id"))) - Counter(
            to_tuples(docs.select("doc_id"))
        )
        removed_by_stage[name] = {doc_id for doc_id, in removed_counts}
    assert removed_by_stage["toxicity"] == set(range(200, 230))
    assert removed_by_stage["near_duplicates"] == {*range(300, 310), 901, 902, 903, 904}
    assert removed_by_stage["decontamination"] == {400}
    mixed_rows = to_tuples(docs.select("doc_id", "text"))
    assert max(Counter(mixed_rows).values()) == 2
    assert_same_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)),
        build_expected_index(mixed_rows),
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
