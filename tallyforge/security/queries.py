"""Security audits over a data directory containing the `stored_files`, `run_events` and `runs` tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.lineage import scratch_folder
from tallyforge.security import calls, messages, redaction, scanning
from tallyforge.sources.files import read_stored_files
from tallyforge.sources.tables import read_table


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events", spread=True)


def log_redaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Redact home paths, credentials and tokens in the log files, and write copies that can be shared."""
    return redaction.redact_logs(
        read_stored_files(spark, data_dir, "log"),
        output or scratch_folder(spark, "redacted"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every stored text file for private keys, cloud tokens and hard-coded secrets."""
    return scanning.find_secrets(
        read_table(spark, data_dir, "stored_files", spread=True),
        ["folder", "version", "path"],
    )


def command_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every logged shell command as block, warn or pass."""
    return calls.audit_commands(_read_events(spark, data_dir))


def url_screening(
    spark: SparkSession, data_dir: str, blocked_hosts: Sequence[str] = ()
) -> DataFrame:
    """Return logged fetches, flagging non-HTTP(S) schemes, blocked hosts and local or private addresses."""
    return calls.screen_urls(_read_events(spark, data_dir), blocked_hosts)


def tool_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check logged tool calls against each agent's allowlist and denylist."""
    return calls.audit_policies(
        _read_events(spark, data_dir), read_table(spark, data_dir, "runs")
    )


def safety_stop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each model's responses end in a refusal or are stopped by a content filter."""
    return messages.count_safety_stops(_read_events(spark, data_dir))


def untrusted_tag_escape(
    spark: SparkSession, data_dir: str, reserved: Sequence[str] = messages.RESERVED_TAGS
) -> DataFrame:
    """Escape reserved tags and boundary markers in user input and fetched content."""
    return messages.escape_untrusted(_read_events(spark, data_dir), reserved)
