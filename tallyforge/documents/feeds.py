"""Ingestion of stored Atom result pages into a table of papers."""

from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from tallyforge.functions.patterns import substitute
from tallyforge.functions.text import normalize_whitespace, trim
from tallyforge.functions.values import parse_date
from tallyforge.operators.folds import expand_rows
from tallyforge.sources.exports import export, quarantine_invalid_rows
from tallyforge.sources.storage import next_version_path

_ATOM = "{http://www.w3.org/2005/Atom}"
_ID_PREFIX = r"(?s)^(?:.*?/abs/|.*/)"
_ID_VERSION = r"v\d+\z"
_TEXT_ELEMENTS = ("id", "title", "summary", "published", "updated")

ENTRY_SCHEMA = """STRUCT<id: STRING, title: STRING, summary: STRING, published: STRING, updated: STRING,
    authors: ARRAY<STRING>, categories: ARRAY<STRING>,
    links: ARRAY<STRUCT<title: STRING, rel: STRING, href: STRING>>>"""


def _parse_entries(content: bytes) -> Iterator[tuple]:
    """Parse entries from well-formed Atom only. Spark's XML reader accepts malformed files and ignores namespaces."""
    try:
        feed = ElementTree.fromstring(content or b"")
    except (ElementTree.ParseError, LookupError, ValueError) as error:
        yield f"malformed XML: {error}", None, None
        return
    if feed.tag != f"{_ATOM}feed":
        yield "not an Atom feed", None, None
        return
    for position, entry in enumerate(feed.findall(f"{_ATOM}entry"), 1):
        fields = {
            name: _element_text(entry.find(_ATOM + name)) for name in _TEXT_ELEMENTS
        }
        fields["authors"] = [
            _element_text(author.find(f"{_ATOM}name"))
            for author in entry.findall(f"{_ATOM}author")
        ]
        fields["categories"] = [
            category.get("term", "") for category in entry.findall(f"{_ATOM}category")
        ]
        fields["links"] = [link.attrib for link in entry.findall(f"{_ATOM}link")]
        yield None, position, fields


def _element_text(element: ElementTree.Element | None) -> str:
    return "" if element is None else "".join(element.itertext())


def parse_feeds(files: DataFrame) -> DataFrame:
    """Return one cleaned row per feed entry. A page that fails to parse yields a single row with `problem` set."""
    entries = expand_rows(
        files.selectExpr("folder", "path", "content"),
        ["folder", "path"],
        _parse_entries,
        f"problem STRING, position INT, entry {ENTRY_SCHEMA}",
    )
    entry_id = trim("entry.id")

    def get_last_href(condition: str) -> str:
        return f"try_element_at(filter(entry.links, link -> {condition}), -1).href"

    def parse_entry_date(field: str) -> str:
        return parse_date(f"substring_index({trim(f'entry.{field}')}, 'T', 1)")

    return entries.selectExpr(
        "folder",
        "path",
        "position",
        f"{substitute(substitute(entry_id, _ID_PREFIX, ''), _ID_VERSION, '')} AS paper_id",
        f"{normalize_whitespace('entry.title')} AS title",
        f"{normalize_whitespace('entry.summary')} AS abstract",
        f"array_remove(transform(entry.authors, name -> {trim('name')}), '') AS authors",
        "array_remove(entry.categories, '') AS categories",
        f"{parse_entry_date('published')} AS published",
        f"{parse_entry_date('updated')} AS updated",
        f"""coalesce({get_last_href("link.title = 'pdf'")}, '') AS pdf_url""",
        f"""coalesce({get_last_href("link.rel = 'alternate' AND NOT link.title <=> 'pdf'")}, {entry_id}) AS abs_url""",
        "problem",
    )


def ingest_feeds(files: DataFrame, output: str) -> DataFrame:
    """Export the papers and the list of quarantined pages as JSON under `output`, and return the papers."""
    papers = quarantine_invalid_rows(parse_feeds(files), output, ["folder", "path"])
    export(papers, next_version_path(files.sparkSession, output, "papers.json"))
    return papers
