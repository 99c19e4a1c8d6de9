"""Outline extraction and chapter source list merging for Markdown reports."""

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.functions.patterns import extract, extract_all, substitute, full_match
from tallyforge.functions.text import lines, trim
from tallyforge.operators.sequences import look_back_by_range, row_number
from tallyforge.plans.lineage import checkpoint
from tallyforge.plans.sharing import with_columns_once
from tallyforge.sources.files import TEXT, explode_lines, join_lines
from tallyforge.sources.saved import save

# PDF converters mark headings only with bold text: "**PART II**" in filings, "**3.2** **Method**" in papers.
STRUCTURAL_HEADING = r"\*\*(?:ITEM|PART|SECTION|SCHEDULE|EXHIBIT|APPENDIX|ANNEX|CHAPTER)\b[A-Z0-9 .,-]*\*\*"
NUMBERED_HEADING = (
    r"\*\*[\dA-Z][\d.]*\*\*(?!\s+\*\*\d[\d\s.,/:()%-]*\*\*)(?:\s+\*\*[^*]+\*\*){1,3}"
)
_BOLD_SPAN = r"\*\*([^*]+)\*\*"
_ALL_BOLD = r"^\*\*(.+)\*\*\z"

LIST_ITEM = r"^\d+\.\s+(.+)\z"
LINK = r"^\[(.+)\]\((\S+)\)\z"
SOURCES_PER_FILE = 20_000


def _heading_title(line: str) -> str:
    """Extract the heading title from a trimmed line, or null if the line is not a heading."""
    heading_text = trim(
        substitute(f"trim(LEADING '#' FROM {line})", r"\*\*\s*\*\*", " ")
    )
    bold_text = f"array_join({extract_all(line, _BOLD_SPAN, 1)}, ' ')"
    return f"""CASE
        WHEN startswith({line}, '#') THEN {trim(substitute(heading_text, _ALL_BOLD, "$1"))}
        WHEN NOT startswith({line}, '**') THEN NULL
        WHEN {full_match(line, STRUCTURAL_HEADING)} THEN {trim(bold_text)}
        WHEN {full_match(line, NUMBERED_HEADING)} THEN {bold_text}
    END"""


def extract_outlines(
    files: DataFrame, max_headings: int = 50, preview_lines: int = 5
) -> DataFrame:
    """Return each file's first headings, or its first non-empty lines if it has none. Requires no shuffle."""

    def build_entries(title: str) -> str:
        entries = f"transform(lines, (line, index) -> struct(index + 1 AS line_number, {title} AS title))"
        return f"filter({entries}, entry -> entry.title != '')"

    parsed = with_columns_once(
        files,
        lines=f"transform({lines(TEXT)}, line -> {trim('line')})",
        headings=build_entries(_heading_title("line")),
    )
    outline_expr = f"if(size(headings) > 0, slice(headings, 1, {max_headings:d}), slice({build_entries('line')}, 1, {preview_lines:d}))"
    return parsed.selectExpr(
        "folder", "path", "size(headings) AS found", f"inline({outline_expr})"
    ).selectExpr(
        "folder",
        "path",
        "line_number",
        "if(found > 0, 'heading', 'preview') AS kind",
        "title",
        f"found > {max_headings:d} AS truncated",
    )


def merge_source_lists(files: DataFrame) -> DataFrame:
    """Merge, deduplicate and renumber the sources in each report's `sections/*_refs.md` files.

    Sources are deduplicated by URL, or by name if they have no URL. The first occurrence is kept.
    """
    ref_files = files.where(
        "startswith(path, 'sections/') AND endswith(path, '_refs.md')"
    )
    items = with_columns_once(
        explode_lines(ref_files), item=extract(trim("line"), LIST_ITEM)
    ).where("item != ''")
    sources = with_columns_once(items, url=f"nullif({extract('item', LINK, 2)}, '')")
    first_occurrence = f"min(struct(path, line_number, if(url IS NULL, item, {extract('item', LINK, 1)}) AS name))"
    deduplicated = (
        sources.groupBy(
            "folder", "url", *aliased_columns(plain_name="if(url IS NULL, item, NULL)")
        )
        .agg(*aliased_columns(first=first_occurrence, mentions="count(*)"))
        .selectExpr("folder", "first.*", "url", "mentions")
    )
    numbered = look_back_by_range(
        deduplicated, ["folder"], ["path", "line_number"], number=row_number()
    )
    return numbered.selectExpr(
        "folder", "int(number) AS ref_number", "name", "url", "mentions"
    )


def write_source_lists(
    files: DataFrame, output: str, sources_per_file: int = SOURCES_PER_FILE
) -> DataFrame:
    """Save each report's numbered `sources.md` to the `lists` file table under `output`; return the merged sources.

    Long lists roll over to `sources-2.md` and so on. Each file's row includes its `part` number and the total `parts`.
    """
    merged = checkpoint(merge_source_lists(files))
    chunked = merged.selectExpr(
        "*",
        f"ceil(ref_number / {sources_per_file:d}) AS part",
        "if(part = 1, 'sources.md', format_string('sources-%d.md', part)) AS path",
    )
    item_expr = "string(ref_number) || '. ' || coalesce('[' || name || '](' || url || ')', name)"
    list_files = join_lines(
        chunked, "ref_number", item_expr, ["folder", "path", "part"]
    )
    part_counts = chunked.groupBy("folder").agg(*aliased_columns(parts="max(part)"))
    save(list_files.join(part_counts, "folder"), f"{output}/lists")
    return merged
