"""Tests for saved tables, exports and file trees."""

import csv
import io
import json
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from tallyforge.operators.folds import expand_rows
from tallyforge.sources import delimited, files, saved, trees
from tallyforge.sources.exports import export, export_reports
from tallyforge.sources.json_lines import parse_json_lines
from tallyforge.sources.listing import list_files
from tallyforge.sources.saved import SavedTable
from tests.support.compare import assert_same_rows
from tests.support.tables import read_exported_text, write_tree


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = SavedTable(spark, tmp_path)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stop here"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('stop here'), id) AS id")
        )
    assert table.read().count() == 3
    assert_same_rows(table.replace(table.read().where("id > 1")), [(2,)])


def test_append_skips_replayed_batches(spark, tmp_path):
    table = SavedTable(spark, tmp_path)
    assert table.read_or_empty("id BIGINT").count() == 0
    for batch_id in (0, 1, 1, 0, 2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(saved, "MERGE_AFTER", 2)
    table = SavedTable(spark, tmp_path)
    table.replace(spark.range(100, 103))
    (initial_folder,) = table.folders()
    for row_id in range(6):
        table.append(spark.range(row_id, row_id + 1))
    assert_same_rows(table.read(), [(n,) for n in [*range(6), 100, 101, 102]])
    assert table.folders()[0] == initial_folder and len(table.folders()) == 3


def test_upserts_and_deletes_apply_across_rewrites(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(saved, "MAX_BUCKETS", 1)
    table, expected = SavedTable(spark, tmp_path, ["key"]), {}
    for step, (upsert_keys, delete_keys) in enumerate(
        [
            (["a", None], []),
            (["b"], ["a"]),
            (["a", None], ["a"]),
            (["c"], [None]),
            ([], ["b"]),
        ]
    ):
        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        } | dict.fromkeys(upsert_keys, step)
        upserts, deletes = (
            spark.createDataFrame([(key, step) for key in keys], "key STRING, step INT")
            for keys in (upsert_keys, delete_keys)
        )
        assert_same_rows(table.upsert(upserts, deletes=deletes), expected.items())
    assert len(table.folders()) == 1
    assert_same_rows(saved.load(spark, tmp_path), expected.items())


def test_single_key_lookup_and_upsert_touch_only_one_bucket(spark, tmp_path):
    table = SavedTable(spark, tmp_path / "table", ["run", "step"], bucket_by=["run"])
    table.replace(
        spark.range(400).selectExpr("id DIV 2 AS run", "id % 2 AS step", "0 AS value")
    )
    initial_folders = set(table.folders())
    update_df = spark.sql("SELECT 7L AS run, 1L AS step, 5 AS value")
    assert (
        len(table.matching(update_df, update_df.schema).inputFiles())
        == 1
        < len(initial_folders)
    )
    table.upsert(update_df)
    table.upsert(update_df)
    assert_same_rows(
        table.matching(update_df, update_df.schema), [(7, 0, 0), (7, 1, 5)]
    )
    (rewritten_folder,) = initial_folders - set(table.folders())
    assert len(table.folders()) == len(initial_folders)
    assert (
        rewritten_folder in table.superseded_folders()
        and len(table.superseded_folders()) == 2
    )
    table.copy_to(tmp_path / "plain")
    assert spark.read.parquet(str(tmp_path / "plain")).count() == 400


def test_upserted_table_folders_are_readable_as_plain_parquet(spark, tmp_path):
    table = SavedTable(spark, tmp_path, ["id"])
    table.upsert(spark.range(4).selectExpr("id", "'old' AS value"))
    table.upsert(
        spark.range(3, 5).selectExpr("id", "'new' AS value"), deletes=spark.range(2)
    )
    assert_same_rows(
        spark.read.parquet(*table.folders()), [(2, "old"), (3, "new"), (4, "new")]
    )
    assert (
        table.upsert(table.read().limit(0), deletes=spark.range(5)).isEmpty()
        and not table.folders()
    )


def test_load_rejects_legacy_manifest_with_unmerged_changes(spark, tmp_path):
    write_tree(
        tmp_path,
        {
            "_manifest-00000001.json": json.dumps(
                {"version": 1, "changes": ["data-0/_bucket=0"]}
            )
        },
    )
    with pytest.raises(ValueError, match="older format"):
        saved.load(spark, tmp_path)


def test_exports_preserve_values_in_every_format(spark, tmp_path):
    rows = [
        (' a|b\\ "c",\nd ', date(2026, 1, 2), b"\x00\xff", [1, 2]),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "`the text` STRING, day DATE, raw BINARY, list ARRAY<INT>"
    ).coalesce(1)
    for _ in range(2):
        export_reports(df, str(tmp_path), "r.csv", "r.json", "r.md")
    assert list(
        csv.reader(io.StringIO(read_exported_text(tmp_path / "r-00002.csv")))
    ) == [
        ["the text", "day", "raw", "list"],
        [rows[0][0], "2026-01-02", "00ff", "[1,2]"],
        ["", "", "", ""],
    ]
    assert list(
        map(json.loads, read_exported_text(tmp_path / "r-00002.json").splitlines())
    ) == [
        {"the text": rows[0][0], "day": "2026-01-02", "raw": "00ff", "list": [1, 2]},
        dict.fromkeys(df.columns),
    ]
    assert read_exported_text(tmp_path / "r-00001.md").splitlines() == [
        "| the text | day | raw | list |",
        "| --- | --- | --- | --- |",
        r'|  a\|b\\ "c",<br>d  | 2026-01-02 | 00ff | [1,2] |',
        "|  |  |  |  |",
    ]


def test_export_rejects_unsupported_formats_and_existing_paths(spark, tmp_path):
    with pytest.raises(ValueError, match=r"\.csv, \.json, \.md"):
        export(spark.range(1), str(tmp_path / "result.xlsx"))
    write_tree(tmp_path, {"mine.csv": "keep"})
    with pytest.raises(AnalysisException):
        export(spark.range(1), str(tmp_path / "mine.csv"))
    assert (tmp_path / "mine.csv").read_text() == "keep"


def test_trees_round_trip_through_file_table(spark, tmp_path):
    content = {".hidden": b"1", "_empty": b"", "a b/c%20/d.bin": b"\x00\xff"}
    root = write_tree(tmp_path / "in", content | {"skipped/x": b"2"})
    (root / "loop").symlink_to(root)
    files_df = trees.scan_trees(spark, {"tree": root}, skip=["skipped"])
    expected = [(path, None, data) for path, data in content.items()] + [
        ("loop", str(root), b"")
    ]
    assert_same_rows(files_df.select("path", "link_target", "content"), expected)
    trees.write_trees(files_df, tmp_path / "out")
    output_root = tmp_path / "out" / "tree"
    assert {
        str(path.relative_to(output_root)): path.read_bytes()
        for path in output_root.rglob("*")
        if path.is_file()
    } == content


def test_unreadable_paths_are_listed_with_null_content(spark, tmp_path):
    root = write_tree(tmp_path, {"fine": "x", "caf\udce9/inner": "y"})
    assert_same_rows(
        trees.scan_trees(spark, {"tree": root}).select("path", "content"),
        [("fine", b"x"), ("caf\ufffd", None)],
    )
    with pytest.raises(NotADirectoryError):
        trees.scan_trees(spark, {"tree": root / "absent"})


def test_write_trees_rejects_path_traversal(spark, tmp_path):
    files_df = spark.sql(
        "SELECT 'a' AS folder, '../../evil' AS path, string(NULL) AS link_target, X'00' AS content"
    )
    with pytest.raises(Exception, match="outside the tree"):
        trees.write_trees(files_df, tmp_path / "out")
    assert not (tmp_path / "evil").exists()


def test_invalid_json_lines_are_reported_with_their_location(spark, tmp_path):
    write_tree(
        tmp_path / "a root",
        {"run 1/deep/m.jsonl": '{"a": 1}\n\n  # note\n{"a":\n[1]\n'},
    )
    rejected_df = parse_json_lines(
        files.read_folders(spark, tmp_path / "a root"), {}
    ).where("problem IS NOT NULL")
    assert_same_rows(
        rejected_df,
        [
            ("run 1", "deep/m.jsonl", 4, "malformed"),
            ("run 1", "deep/m.jsonl", 5, "not_an_object"),
        ],
    )


def test_read_folders_includes_hidden_and_empty_files(spark, tmp_path):
    content = {
        "a/_totals.csv": b"1",
        "a/.env": b"2",
        "_b/_c/empty": b"",
        "a/d e%20/f": b"3",
    }
    files_df = files.read_folders(spark, write_tree(tmp_path, content)).selectExpr(
        "folder || '/' || path", "content"
    )
    assert_same_rows(files_df, content.items())
    with pytest.raises(FileNotFoundError):
        files.read_folders(spark, tmp_path / "absent")


def test_replace_partitions_does_not_rewrite_other_partitions(spark, tmp_path):
    def to_df(values):
        return spark.createDataFrame(list(values.items()), "name STRING, x INT")

    table, expected = SavedTable(spark, tmp_path), dict.fromkeys(
        ["bank", "a/b=c [1%]", "{ai}", "gone", None], 1
    )
    untouched_files = {
        file
        for file in table.replace(to_df(expected), "name").inputFiles()
        if "name=bank" in file
    }
    for updates, partition_values in [
        ({"a/b=c [1%]": 2}, ["a/b=c [1%]"]),
        ({}, ["gone"]),
        ({None: 3, "new": 4}, ["", "new"]),
    ]:
        result_df = table.replace_partitions(to_df(updates), "name", partition_values)
        expected = {
            name: x
            for name, x in expected.items()
            if (name or "") not in partition_values
        } | updates
        assert sorted(map(tuple, result_df.collect()), key=str) == sorted(
            expected.items(), key=str
        )
        assert untouched_files and untouched_files <= set(result_df.inputFiles())
    superseded_partitions = [
        folder.rpartition("/")[2] for folder in table.superseded_folders()
    ]
    assert (
        "name=gone" in superseded_partitions
        and "name=bank" not in superseded_partitions
    )
    with pytest.raises(ValueError, match="not partitioned by x"):
        table.replace_partitions(to_df({}), "x", [])


def test_split_boundaries_of_one_csv_file_are_found_in_parallel(
    spark, tmp_path, monkeypatch
):
    task_marker_dir = tmp_path / "tasks"
    task_marker_dir.mkdir()

    def spy_expand_rows(df, keys, expand, schema, **options):
        def record_task_and_expand(*row):
            (task_marker_dir / str(TaskContext.get().taskAttemptId())).touch()
            return expand(*row)

        return expand_rows(df, keys, record_task_and_expand, schema, **options)

    monkeypatch.setattr(delimited, "expand_rows", spy_expand_rows)
    text = "id,note\n" + "".join(f'{n},"é\n{n},""x""\n"\n' for n in range(1, 301))
    splits = delimited.read_splits(
        list_files(spark, [write_tree(tmp_path / "in", {"t.csv": text})]),
        piece_bytes=37,
    )
    assert len(list(task_marker_dir.iterdir())) > min(
        spark.sparkContext.defaultParallelism, 4
    )
    records = delimited.parse_csv_records(splits, ["records_before"]).where(
        "record_number > 0"
    )
    expected = [(n, [str(n), f'é\n{n},"x"\n']) for n in range(1, 301)]
    assert_same_rows(
        records.selectExpr("records_before + record_number AS number", "cells"),
        expected,
    )
