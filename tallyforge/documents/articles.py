"""Title and main text extraction from raw HTML pages."""

from pyspark.sql import DataFrame

from tallyforge.functions.patterns import (
    extract,
    extract_all,
    matches,
    regex,
    substitute,
)
from tallyforge.functions.text import normalize_whitespace
from tallyforge.plans.sharing import with_columns_once

BOILERPLATE_ELEMENTS = "script|style|nav"
BLOCK_ELEMENTS = "p|div|section|h[1-6]|li|[uod]l|table|tr|blockquote|pre"

# Decode '&amp;' last to avoid double decoding: '&amp;lt;' must become '&lt;', not '<'.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&amp;": "&"}
_NUMERIC_ENTITY = r"^&#(?:0*(\d{1,7})|[xX]0*([0-9A-Fa-f]{1,6}));"

_NAME_END = r"(?=[\s/>])"
# Allow '<' inside a tag only within quotes. Otherwise, matching a page of unclosed tags would take quadratic time.
_TAG_END = r'(?:[^<>"]++|"[^">]*+"?)*+>'
_TAG = rf"<[A-Za-z/!?]{_TAG_END}"
# Matches a tag and everything after it, up to the next block-level tag.
_BLOCK = rf"(?:{_TAG})?+(?:[^<]++|(?!</?(?:{BLOCK_ELEMENTS}){_NAME_END}){_TAG}|(?!{_TAG})<)*+"


def _element_content_pattern(tag: str) -> str:
    """Build a regex that matches up to an element's closing tag or the end of input, scanning from '<' to '<'."""
    return rf"(?:[^<]++|<(?!/{tag}\s*>))*+"


def _strip_boilerplate(html: str) -> str:
    """Strip comments and boilerplate elements in one left-to-right pass, so one inside the other can't end it early."""
    comment = r"!--.*?(?:-->|\z)"
    tag_backref = r"\1"
    element = rf"({BOILERPLATE_ELEMENTS}){_NAME_END}{_element_content_pattern(tag_backref)}(?:</{tag_backref}\s*>)?"
    return substitute(html, f"(?s)<(?:{comment}|{element})", "", any_case=True)


def _extract_element(page: str, tag: str) -> str:
    """Extract the first `tag` element, including its opening tag, or null if there is none."""
    return f"regexp_substr({page}, {regex(f'<{tag}{_NAME_END}{_TAG_END}{_element_content_pattern(tag)}', any_case=True)})"


def _decode_named_entities(text: str) -> str:
    for entity, character in _ENTITIES.items():
        text = f"replace({text}, '{entity}', '{character}')"
    return text


def _decode_entities(text: str) -> str:
    """Decode each HTML entity once. Text with numeric entities is split before each '&' and decoded per segment."""
    decimal, hexadecimal = (
        extract("piece", _NUMERIC_ENTITY, group) for group in (1, 2)
    )
    code_point = (
        f"int(if({hexadecimal} = '', '0' || {decimal}, conv({hexadecimal}, 16, 10)))"
    )
    is_valid = f"{code_point} BETWEEN 1 AND {0x10FFFF} AND {code_point} NOT BETWEEN {0xD800} AND {0xDFFF}"
    decoded = f"decode(unhex(lpad(hex({code_point}), 8, '0')), 'UTF-32') || substring(piece, instr(piece, ';') + 1)"
    segments = f"transform(split({text}, '(?=&)'), piece -> if({is_valid}, {decoded}, {_decode_named_entities('piece')}))"
    return f"if(contains({text}, '&#'), array_join({segments}, ''), {_decode_named_entities(text)})"


def extract_articles(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with `title`, `main_text` and `markdown`.

    The main text comes from the first article element, falling back to the body and then the whole page. Scripts,
    styles, navigation and comments are removed. Text is cleaned per block, and the Markdown uses the same blocks.
    """
    main_html = f"coalesce({_extract_element('page', 'article')}, {_extract_element('page', 'body')}, page)"
    parsed = with_columns_once(
        pages,
        page=_strip_boilerplate("coalesce(html, '')"),
        heading=substitute(_extract_element("page", "title"), _TAG, " "),
        raw_blocks=extract_all(main_html, _BLOCK, any_case=True),
        untagged=f"transform(raw_blocks, raw -> {substitute('raw', _TAG, ' ')})",
        blocks=f"transform(untagged, block -> {normalize_whitespace(_decode_entities('block'))})",
    )
    heading_prefix = (
        f"if({matches('raw', f'^<h[1-6]{_NAME_END}', any_case=True)}, '## ', '')"
    )
    paragraphs = f"zip_with(raw_blocks, blocks, (raw, block) -> if(block = '', NULL, {heading_prefix} || block))"
    return parsed.selectExpr(
        *(column for column in pages.columns if column != "html"),
        f"coalesce(nullif({normalize_whitespace(_decode_entities('heading'))}, ''), 'Untitled') AS title",
        "array_join(array_remove(blocks, ''), ' ') AS main_text",
        rf"'# ' || title || '\n\n' || array_join({paragraphs}, '\n\n') AS markdown",
    )
