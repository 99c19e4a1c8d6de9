"""User profiles: six short summaries shared across a user's agents and updated from model replies."""

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import aliased_columns
from tallyforge.functions.patterns import substitute
from tallyforge.functions.text import trim
from tallyforge.memory.replies import parse_replies
from tallyforge.operators.reshape import melt
from tallyforge.plans.lineage import checkpoint
from tallyforge.sources.saved import SavedTable

# Maps top-level JSON objects in a reply to their profile sections.
SECTIONS = {
    "user": ("workContext", "personalContext", "topOfMind"),
    "history": ("recentMonths", "earlierContext", "longTermBackground"),
}

# Uploads are session-scoped, so sentences about them are removed. Anchoring each match to the end of a sentence or
# of the previous match keeps matching time linear.
UPLOAD_SENTENCE = (
    r"(?:\G|(?<=[.!?]))[^.!?]*\b(upload(ed|ing)?(\s+\w+){0,3}\s+(file|document|attachment)|file\s+upload"
    r"|/mnt/user-data/uploads/|<(uploaded_files|current_uploads)>)[^.!?]*[.!?]?\s*"
)

_PROFILE_KEYS = ["user_id", "section"]


def extract_section_updates(updates: DataFrame) -> DataFrame:
    """Extract non-empty summaries flagged `shouldUpdate` from accepted replies, removing sentences about uploads."""
    accepted = parse_replies(
        updates.select("update_id", "user_id", "created_at", "reply")
    ).where("status = 'accepted'")
    section_exprs = {
        name: json.field("update", f"$.{parent_key}.{name}")
        for parent_key, names in SECTIONS.items()
        for name in names
    }
    sections = melt(
        accepted, ["user_id", "update_id", "created_at"], section_exprs, "section"
    )
    summary_expr = json.string("value", "$.summary")
    cleaned_expr = substitute(
        trim(substitute(summary_expr, UPLOAD_SENTENCE, "", any_case=True)), " +", " "
    )
    return sections.where(
        f"{json.is_true('value', '$.shouldUpdate')} AND {summary_expr} != ''"
    ).selectExpr(
        *_PROFILE_KEYS,
        f"{cleaned_expr} AS summary",
        "update_id",
        "created_at AS updated_at",
    )


def update_profiles(updates: DataFrame, output: str) -> DataFrame:
    """Upsert summaries from queued replies into the `profiles` table under `output` and return the table.

    Each section keeps the summary with the highest `update_id`, so out-of-order and replayed updates are safe.
    Sections without updates are unchanged.
    """
    profiles_table = SavedTable(
        updates.sparkSession, f"{output}/profiles", _PROFILE_KEYS
    )
    section_updates = extract_section_updates(updates)
    if profiles_table.exists():
        section_updates = checkpoint(section_updates)
        section_updates = section_updates.union(
            profiles_table.matching(section_updates, section_updates.schema)
        )
    latest = section_updates.groupBy(*_PROFILE_KEYS).agg(
        *aliased_columns(
            latest="max_by(struct(summary, update_id, updated_at), update_id)"
        )
    )
    return profiles_table.upsert(latest.select(*_PROFILE_KEYS, "latest.*"))
