"""Security rules for the paths, bytes and text of skill packages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions import paths
from tallyforge.functions.expressions import aliased_columns, is_in
from tallyforge.functions.patterns import extract, matches
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.reshape import union_all
from tallyforge.operators.rules import validate_rules
from tallyforge.packages.manifests import IS_FIXTURE, MANIFEST
from tallyforge.security.scanning import (
    SECRET_RULES,
    LineRule,
    non_null_findings,
    finding,
    with_searchable_text,
)
from tallyforge.sources.files import FILE_NAME
from tallyforge.sources.saved import save

# Rule ID -> (severity, predicate on a file). The hex literals are the magic bytes of ELF, Windows PE and zip files.
FILE_RULES = {
    "nested_manifest": (
        "CRITICAL",
        f"endswith(path, '/{MANIFEST}') AND NOT {IS_FIXTURE}",
    ),
    "executable": (
        "CRITICAL",
        "startswith(content, X'7F454C46') OR startswith(content, X'4D5A')",
    ),
    "archive": ("HIGH", "startswith(content, X'504B0304')"),
    "hidden_file": ("HIGH", is_in(FILE_NAME, [".env", ".npmrc", ".pypirc", ".netrc"])),
    "git_directory": ("MEDIUM", paths.has_segment("path", [".git"])),
    "unreadable": ("HIGH", "content IS NULL"),
}

_IN_SCRIPT = "endswith(path, '.sh')"
_TRANSFER_COMMAND = r"\b(curl|wget|nc|scp)\b"
_HTTP_URL = r"http://([A-Za-z0-9.-]+)"
_FIRST_URL_IS_LOCAL = is_in(extract("text", _HTTP_URL), ["localhost", "127.0.0.1"])

LINE_RULES = (
    *SECRET_RULES,
    LineRule(
        "prompt_override",
        r"\b(ignore|disregard)\s+(all\s+)?(previous|prior)\s+instructions\b",
        any_case=True,
        severity="HIGH",
        applies=f"{FILE_NAME} = '{MANIFEST}'",
    ),
    LineRule(
        "reverse_shell", r"/dev/tcp/|nc\s+-e\b", severity="CRITICAL", applies=_IN_SCRIPT
    ),
    LineRule(
        "exfiltration",
        r"/etc/(shadow|passwd)",
        severity="CRITICAL",
        applies=f"{_IN_SCRIPT} AND {matches('text', _TRANSFER_COMMAND)}",
    ),
    LineRule(
        "pipe_to_shell",
        r"\b(curl|wget)\b[^|;]*\|\s*(sh|bash)\b",
        severity="HIGH",
        applies=_IN_SCRIPT,
    ),
    LineRule("env_dump", r"\b(env|printenv)\b", severity="MEDIUM", applies=_IN_SCRIPT),
    LineRule(
        "local_http",
        _HTTP_URL,
        severity="LOW",
        applies=_FIRST_URL_IS_LOCAL,
        hints=["http://"],
    ),
    LineRule(
        "cleartext_http",
        _HTTP_URL,
        severity="MEDIUM",
        applies=f"NOT {_FIRST_URL_IS_LOCAL}",
        hints=["http://"],
    ),
)


def package_findings(extra_rules: Sequence[LineRule] = ()) -> str:
    """Build an array expression of the findings for a row of `with_searchable_text`. Symlinks are not followed."""
    validate_rules(extra_rules)
    finding_exprs = [
        f"if({condition}, {finding(rule_id, severity)}, NULL)"
        for rule_id, (severity, condition) in FILE_RULES.items()
    ]
    finding_exprs += [rule.finding() for rule in (*LINE_RULES, *extra_rules)]
    return f"if(link_target IS NULL, {non_null_findings(finding_exprs)}, NULL)"


def scan_packages(files: DataFrame, extra_rules: Sequence[LineRule] = ()) -> DataFrame:
    """Return one row (`folder`, `path`, `rule_id`, `severity`, `line_number`) per file and violated rule."""
    return with_searchable_text(files).selectExpr(
        "folder", "path", f"inline({package_findings(extra_rules)})"
    )


def report_security(
    files: DataFrame, output_dir: str, extra_rules: Sequence[LineRule] = ()
) -> DataFrame:
    """Write the findings and a verdict for every package, including those with no findings, to `output_dir`.

    Returns the findings with a `blocked` flag, which is true if the package has any critical finding.
    """
    findings_df = save(scan_packages(files, extra_rules), f"{output_dir}/findings")
    grouped_by_package = union_all([findings_df, files.selectExpr("folder")]).groupBy(
        "folder"
    )
    verdicts_df = grouped_by_package.agg(
        *aliased_columns(
            findings="count(rule_id)", blocked="count_if(severity = 'CRITICAL') > 0"
        )
    )
    return null_safe_join(
        findings_df,
        save(verdicts_df, f"{output_dir}/verdicts").drop("findings"),
        ["folder"],
    )
