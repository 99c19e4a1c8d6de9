"""Tests for article extraction, feed ingestion and report source lists. All pages and sources are synthetic."""

import json

from tallyforge.documents import articles, markdown, queries
from tallyforge.sources.saved import load
from tests.brute_force import documents as brute_force
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.tables import read_exported_text, make_df


def test_markdown_matches_main_text(spark, data):
    rows = to_tuples(queries.article_extraction(spark, data.path))
    assert_same_rows([row[:3] for row in rows], brute_force.titles_and_texts(data))
    for _, title, main_text, markdown_text in rows:
        heading, _, body = markdown_text.partition("\n\n")
        assert heading == f"# {title}"
        assert (
            " ".join(block.removeprefix("## ") for block in body.split("\n\n"))
            == main_text
        )


def test_markdown_separates_headings_and_paragraphs(spark):
    html = "<title>T</title><article><h1>Big <i>news</i></h1><p>One<br>two<p></p><p>a &lt; b</article>"
    articles_df = articles.extract_articles(
        spark.createDataFrame([(html,)], "html STRING")
    )
    assert articles_df.first().markdown == "# T\n\n## Big news\n\nOne two\n\na < b"


def test_feed_ingest_exports_papers_and_parse_errors(spark, odd, tmp_path):
    papers_df = queries.paper_feed_ingest(spark, odd.path, str(tmp_path))
    assert_same_rows(
        spark.read.schema(papers_df.schema).json(str(tmp_path / "papers-00001.json")),
        papers_df,
    )
    errors = map(
        json.loads, read_exported_text(tmp_path / "problems-00001.json").splitlines()
    )
    assert {error["path"] for error in errors} == {
        "page-1.xml",
        "page-2.xml",
        "page-3.xml",
    }


def test_source_list_is_deduplicated_and_renumbered_without_headings(spark, tmp_path):
    chapters = {
        "02": b"1. [Again](http://a.example)\n2. Third",
        "01": b"## Sources\n7. [A](http://a.example)\n8. Book",
    }
    files_df = make_df(
        spark,
        "stored_files",
        [
            {"folder": "r", "path": f"sections/{n}_refs.md", "content": content}
            for n, content in chapters.items()
        ],
    )
    markdown.write_source_lists(files_df, str(tmp_path), sources_per_file=2)
    expected = [
        ("sources.md", b"1. [A](http://a.example)\n2. Book\n"),
        ("sources-2.md", b"3. Third\n"),
    ]
    assert_same_rows(
        load(spark, tmp_path / "lists").select("path", "content"), expected
    )


def test_long_source_list_is_split_without_data_loss(spark, tmp_path):
    source_list = "".join(
        f"{number}. Source {number}\n" for number in range(1, 8)
    ).encode()
    files_df = make_df(
        spark,
        "stored_files",
        [{"folder": "r", "path": "sections/01_refs.md", "content": source_list}],
    )
    markdown.write_source_lists(files_df, tmp_path, sources_per_file=3)
    parts = load(spark, tmp_path / "lists").orderBy("part").collect()
    assert [(row.path, row.parts) for row in parts] == [
        ("sources.md", 3),
        ("sources-2.md", 3),
        ("sources-3.md", 3),
    ]
    assert b"".join(row.content for row in parts) == source_list
