"""Reference implementations of queries over Atom feeds, HTML pages and Markdown reports."""

import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force.reading import (
    IGNORE_CASE_FLAGS,
    files,
    group_by,
    lines,
    parse_date,
    normalize_whitespace,
    trim,
)

ATOM_NAMESPACE = "http://www.w3.org/2005/Atom"


def _children(element, name):
    return [
        child
        for child in element.childNodes
        if (child.namespaceURI, child.localName) == (ATOM_NAMESPACE, name)
    ]


def _text(element, name):
    return trim(
        "".join(
            node.data
            for child in _children(element, name)[:1]
            for node in child.childNodes
        )
    )


def paper_feed_ingest(data):
    for file in files(data, "feed"):
        try:
            feeds = _children(minidom.parseString(file.content), "feed")
        except ExpatError:
            continue
        for position, entry in enumerate(
            _children(feeds[0], "entry") if feeds else [], 1
        ):
            entry_url = _text(entry, "id")
            versioned_id = (
                entry_url.partition("/abs/")[2]
                if "/abs/" in entry_url
                else entry_url.rpartition("/")[2]
            )
            urls = {"pdf": "", "abs": entry_url}
            for link in _children(entry, "link"):
                if link.getAttribute("title") == "pdf":
                    urls["pdf"] = link.getAttribute("href")
                elif link.getAttribute("rel") == "alternate":
                    urls["abs"] = link.getAttribute("href")
            yield (
                *(
                    file.folder,
                    file.path,
                    position,
                    re.sub("v[0-9]+$", "", versioned_id),
                ),
                *(
                    normalize_whitespace(_text(entry, name))
                    for name in ("title", "summary")
                ),
                [
                    name
                    for author in _children(entry, "author")
                    if (name := _text(author, "name"))
                ],
                [
                    term
                    for category in _children(entry, "category")
                    if (term := category.getAttribute("term"))
                ],
                *(
                    parse_date(_text(entry, name).partition("T")[0])
                    for name in ("published", "updated")
                ),
                *urls.values(),
            )


def report_reference_merge(data):
    reference_files = [
        file
        for file in files(data, "report")
        if file.path.startswith("sections/") and file.path.endswith("_refs.md")
    ]
    for folder, section_files in group_by(
        reference_files, lambda file: file.folder
    ).items():
        items = [
            m[1]
            for file in section_files
            for line in lines(file.text)
            if (m := re.fullmatch(r"\d+\.\s+(.+)", trim(line), re.ASCII))
        ]
        sources = [
            (
                m.groups()
                if (m := re.fullmatch(r"\[(.+)\]\((\S+)\)", item, re.ASCII))
                else (item, None)
            )
            for item in items
        ]
        citations_by_source = group_by(
            sources, lambda source: (None, source[1]) if source[1] else source
        )
        for number, citations in enumerate(citations_by_source.values(), 1):
            yield folder, number, *citations[0], len(citations)


def _parse_heading(line):
    if line.startswith("#"):
        title = trim(re.sub(r"\*\*\s*\*\*", " ", line.lstrip("#"), flags=re.ASCII))
        return (
            trim(title[2:-2])
            if len(title) > 4 and title[:2] == title[-2:] == "**"
            else title
        )
    if re.fullmatch(
        r"\*\*(ITEM|PART|SECTION|SCHEDULE|EXHIBIT|APPENDIX|ANNEX|CHAPTER)\b[A-Z0-9 .,-]*\*\*",
        line,
        re.ASCII,
    ):
        return trim(line[2:-2])
    if re.fullmatch(r"\*\*[^*]+\*\*(\s+\*\*[^*]+\*\*){1,3}", line, re.ASCII):
        spans = line.split("**")[1::2]
        if re.fullmatch(r"[\dA-Z][\d.]*", spans[0], re.ASCII) and not re.fullmatch(
            r"\d[\d\s.,/:()%-]*", spans[1], re.ASCII
        ):
            return " ".join(spans)
    return ""


def document_outlines(data):
    for file in files(data, "report"):
        numbered_lines = [
            (n, trim(line))
            for n, line in enumerate(lines(file.text), 1)
            if trim(line) and file.path.endswith(".md")
        ]
        headings = [
            (line_number, _parse_heading(line))
            for line_number, line in numbered_lines
            if _parse_heading(line)
        ]
        for line_number, title in headings[:50] or numbered_lines[:5]:
            yield file.folder, file.path, line_number, (
                "heading" if headings else "preview"
            ), title, len(headings) > 50


def _decode_entity(entity):
    if not entity[1].startswith("#"):
        return {"amp": "&", "lt": "<", "gt": ">", "quot": '"'}[entity[1]]
    code_point = int(entity[1][2:], 16) if entity[1][1] in "xX" else int(entity[1][1:])
    return (
        chr(code_point)
        if 0 < code_point < 0x110000 and not 0xD800 <= code_point <= 0xDFFF
        else entity[0]
    )


def _strip_html(fragment):
    text = re.sub(r"<[A-Za-z/!?][^>]*>", " ", fragment)
    return normalize_whitespace(
        re.sub(r"&(amp|lt|gt|quot|#[0-9]+|#[xX][0-9A-Fa-f]+);", _decode_entity, text)
    )


def titles_and_texts(data):
    """Yield the expected titles and plain text for `article_extraction`; property checks cover its Markdown."""
    for page in data.pages:
        boilerplate_pattern = (
            r"(?s)<!--.*?(-->|\Z)|<(script|style|nav)[\s/>].*?(</\2\s*>|\Z)"
        )
        html = re.sub(boilerplate_pattern, "", page.html or "", flags=IGNORE_CASE_FLAGS)
        title, article, body = (
            re.search(
                rf"(?s)<{tag}(?:[\s/][^>]*)?>(.*?)(</{tag}\s*>|\Z)",
                html,
                IGNORE_CASE_FLAGS,
            )
            for tag in ("title", "article", "body")
        )
        content = article or body
        yield page.page_id, (
            title and _strip_html(title[1])
        ) or "Untitled", _strip_html(content[1] if content else html)
