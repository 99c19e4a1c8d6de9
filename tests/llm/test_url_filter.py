"""Tests for URL filtering by site rules and vocabulary terms. All URLs are synthetic."""

import re
import runpy
from urllib.parse import unquote

from tallyforge.llm import queries, recipe
from tallyforge.llm.url_filter import (
    SPAM_VOCABULARY,
    SiteRule,
    UrlVocabulary,
    classify_urls,
)
from tests.llm.corpora import get_test_data_dir, read_test_rows
from tests.support.compare import assert_same_rows

CASES = [
    (None, "", "", None, "allow"),
    ("example.org/es/1", "", "", None, "allow"),
    (
        "HTTP://Wé.Example.ORG/es/X?a#b",
        "wé.example.org",
        "/es/X",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://casino.org/", "casino.org", "/", "org/", "allow"),
    ("http://casino.org?to=http://a.org/", "casino.org", "", None, "block"),
    ("://com/de/\n1#/fr/", "com", "/de/\n1", "com/de/", "block"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    (
        "http://essex.net/alphabet-occasinos",
        "essex.net",
        "/alphabet-occasinos",
        None,
        "allow",
    ),
    ("http://a.net/%43asino24", "a.net", "/%43asino24", None, "block"),
    ("http://poker.net/poker/poker", "poker.net", "/poker/poker", None, "allow"),
    ("http://poker.net/?q=bonus", "poker.net", "/", None, "block"),
    ("http://a.net/free-live-music", "a.net", "/free-live-music", None, "allow"),
    ("http://a.net/?" + "x" * 500_000 + "=porn", "a.net", "/", None, "block"),
]


def pages(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")
    return df.selectExpr("*", "1 AS host", "2 AS rule", "3 AS hits")


def test_url_parsing_site_rules_and_word_boundaries(spark):
    df = pages(spark, [url for url, *_ in CASES])
    result_df = classify_urls(df.union(df), recipe.SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_same_rows(
        result_df,
        [(page_id, *expected) for page_id, (_, *expected) in enumerate(CASES)] * 2,
    )


def test_detected_terms_match_reference_word_search(spark):
    words_by_page = {
        row["page_id"]: set(re.findall("[a-z]+", unquote(row["url"]).lower()))
        for row in read_test_rows("pages")
    }
    term_sets = set(SPAM_VOCABULARY.strict), set(SPAM_VOCABULARY.soft)
    result_df = queries.url_verdicts(spark, get_test_data_dir()).select(
        "page_id", "strict_terms", "soft_terms"
    )
    assert_same_rows(
        result_df,
        [
            (page_id, *(sorted(words & terms) for terms in term_sets))
            for page_id, words in words_by_page.items()
        ],
    )


def test_empty_input_empty_vocabulary_and_conflicting_rules(spark):
    assert classify_urls(pages(spark, [])).isEmpty()
    rules = [SiteRule("allow", "a.net"), SiteRule("block", "a.net")]
    result_df = classify_urls(
        pages(spark, ["http://a.net/", "http://porn.net/"]),
        rules,
        UrlVocabulary([], {}),
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"), [(0, "block"), (1, "allow")]
    )


def test_cli_prints_url_verdicts(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        "sys.argv",
        [
            "tallyforge.llm",
            "url_verdicts",
            get_test_data_dir("sf0.001"),
            "--show",
            "50",
        ],
    )
    runpy.run_module("tallyforge.llm", run_name="__main__")
    assert "block" in capsys.readouterr().out
