"""Redact usernames and credentials from logs before they are shared."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import literal
from tallyforge.functions.patterns import regex, substitute
from tallyforge.functions.text import lines
from tallyforge.operators.reshape import melt
from tallyforge.plans.sharing import with_columns_once
from tallyforge.sources.exports import export
from tallyforge.sources.files import TEXT
from tallyforge.sources.saved import save
from tallyforge.sources.storage import next_version_path


@dataclass(frozen=True)
class RedactionRule:
    """A rule that keeps group 1 of each match and replaces the rest. Skips lines without the substring `needs`."""

    name: str
    pattern: str
    needs: str
    replacement: str = "<redacted>"
    any_case: bool = True


_SECRET_NAME = (
    r"(?:api[_-]?key|token|secret|password|passwd|authorization|cookie|credential)"
)
# Handled by the bearer_token rule, which preserves the authentication scheme.
_BEARER_HEADER = r"\s*[\w.-]*authorization[\w.-]*\s*:\s*bearer "

# Applied in this order. Anchoring matches at the start of a word avoids quadratic time on long strings.
REDACTION_RULES = (
    RedactionRule(
        "home_path",
        r"(?<![\w.-])(/Users/|/home/)[^/\s:]+",
        "/",
        "<user>",
        any_case=False,
    ),
    RedactionRule("windows_home_path", r"([A-Z]:\\Users\\)[^\\\s:]+", ":\\", "<user>"),
    RedactionRule(
        "url_login", r"(?<![\w+.-])([\d_+.-]*+[a-z][\w+.-]*+://)[^/?#\s@]++(?=@)", "@"
    ),
    RedactionRule(
        "url_parameter", rf"([?&][\w.-]*{_SECRET_NAME}[\w.-]*=)[^&\s#]+", "="
    ),
    RedactionRule(
        "command_flag", rf"(?<![\w.-])([\w.]*+-[\w.-]*{_SECRET_NAME}[\w.-]*=)\S+", "="
    ),
    RedactionRule("assignment", rf"^(\w*{_SECRET_NAME}\w*\s*=\s*).+", "="),
    RedactionRule(
        "setting",
        rf"^(?!{_BEARER_HEADER})(\s*[\w.-]*(?:{_SECRET_NAME}|private[_-]?key)[\w.-]*\s*:\s*).+",
        ":",
    ),
    RedactionRule("bearer_token", r"(Bearer\s+)[\w.~+/=-]+", ""),
    RedactionRule("api_key", r"\b(sk-)[\w-]{8,}\b", "sk-", any_case=False),
)


def redact_files(files: DataFrame) -> DataFrame:
    """Apply REDACTION_RULES and return a file table with per-rule match counts (`hits`) and per-line `changed` flags.

    Each file's lines are processed as a single array to avoid a shuffle.
    """
    stages = {"lines": lines(TEXT)}
    hit_totals = []
    current_col = "lines"
    for rule in REDACTION_RULES:
        count_expr = f"regexp_count(line, {regex(rule.pattern, rule.any_case)})"
        redact_expr = substitute(
            "line", rule.pattern, f"$1{rule.replacement}", rule.any_case
        )
        hits_col = f"hits_{rule.name}"
        redacted_col = f"after_{rule.name}"
        stages[hits_col] = (
            f"transform({current_col}, line -> if(contains(line, {literal(rule.needs)}), {count_expr}, 0))"
        )
        stages[redacted_col] = (
            f"zip_with({current_col}, {hits_col}, (line, hits) -> if(hits > 0, {redact_expr}, line))"
        )
        hit_totals.append(f"aggregate({hits_col}, 0L, (total, hits) -> total + hits)")
        current_col = redacted_col
    return (
        with_columns_once(files, **stages)
        .where("size(lines) > 0")
        .selectExpr(
            "folder",
            "path",
            "modified_at",
            "link_target",
            rf"binary(array_join({current_col}, '\n') || '\n') AS content",
            f"zip_with(lines, {current_col}, (line, redacted) -> line != redacted) AS changed",
            f"array({', '.join(hit_totals)}) AS hits",
        )
    )


def mask_hits(redacted_files: DataFrame) -> DataFrame:
    """Sum the matches per redaction rule in the output of `redact_files`."""
    totals = redacted_files.selectExpr(
        *(
            f"coalesce(sum(hits[{index}]), 0) AS {rule.name}"
            for index, rule in enumerate(REDACTION_RULES)
        )
    )
    return melt(
        totals, [], {rule.name: rule.name for rule in REDACTION_RULES}, "mask", "hits"
    )


def redact_logs(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the redacted file table `logs` and per-rule match counts under `output_dir`, and return one row per line.

    Use `sources.trees.write_trees` to write the redacted logs as individual files for sharing.
    """
    redacted_files = save(redact_files(files), f"{output_dir}/logs")
    export(
        mask_hits(redacted_files),
        next_version_path(files.sparkSession, output_dir, "mask_hits.json"),
    )
    lines_with_flags = (
        r"slice(arrays_zip(split(string(content), '\n'), changed), 1, size(changed))"
    )
    exploded = redacted_files.selectExpr(
        "folder", "path", f"posexplode({lines_with_flags}) AS (index, line)"
    )
    return exploded.selectExpr(
        "folder",
        "path",
        "index + 1 AS line_number",
        "line.`0` AS redacted",
        "line.changed",
    )
