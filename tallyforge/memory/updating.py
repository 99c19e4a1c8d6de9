"""Apply queued replies to memories and persist the changes with optimistic locking."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.functions.patterns import matches
from tallyforge.functions.text import casefold_key, trim
from tallyforge.functions.values import format_iso_timestamp
from tallyforge.memory.facts import (
    FACT_KEYS,
    MAX_NEW_LIFETIME_DAYS,
    MEMORY_KEYS,
    MIN_CONFIDENCE,
    STORED_ORDER,
    clamp_confidence,
)
from tallyforge.memory.replies import parse_replies
from tallyforge.operators.folds import fold_in_order
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.ranking import top_k
from tallyforge.operators.reshape import union_all
from tallyforge.plans.actions import run_concurrently
from tallyforge.plans.lineage import checkpoint
from tallyforge.sources.saved import SavedTable

MAX_FACTS = 100

# Uploads are session-scoped, so facts about them would mislead later sessions.
UPLOAD_MENTION = (
    r"\b(upload(ed|ing)?(\s+\w+){0,3}\s+(file|document|attachment)|file\s+upload)"
)

_RETAINED_FACTS_SCHEMA = (
    "kept ARRAY<STRING>, added ARRAY<STRUCT<update_id: BIGINT, position: INT>>"
)


def content_key(content: str) -> str:
    """Return a SQL expression for a fact's deduplication key: its trimmed, case-folded content."""
    return casefold_key(trim(content))


def _candidate_struct(
    fact_id: str, position: str, content: str, confidence: str
) -> str:
    """Return a SQL struct of the fields needed to decide whether to retain a fact."""
    return f"""struct(string({fact_id}) AS fact_id, int({position}) AS position, {content_key(content)} AS key,
        {confidence} AS confidence, {matches(content, UPLOAD_MENTION, any_case=True)} <=> true AS fleeting)"""


def _apply_in_order(rows: Iterator, max_facts: int) -> Iterator[tuple]:
    retained = []
    for row in rows:
        if row.update_id is None:
            retained += row.candidates
            continue
        removals = set(row.removals)
        retained = [fact for fact in retained if fact["fact_id"] not in removals]
        seen_keys = {fact["key"] for fact in retained}
        for proposal in row.candidates:
            if proposal["key"] not in seen_keys:
                seen_keys.add(proposal["key"])
                retained.append(proposal | {"update_id": row.update_id})
        top_facts = sorted(retained, key=lambda fact: -fact["confidence"])[:max_facts]
        retained = [fact for fact in top_facts if not fact["fleeting"]]
    retained_ids = [fact["fact_id"] for fact in retained if fact["position"] is None]
    yield retained_ids, sorted(
        (fact["update_id"], fact["position"])
        for fact in retained
        if fact["position"] is not None
    )


def _compute_retained_facts(
    facts: DataFrame, accepted_replies: DataFrame, max_facts: int
) -> DataFrame:
    """For each memory with replies, apply them all and return the stored facts `kept` and the proposals `added`."""
    confident_proposals = (
        f"filter(proposals, p -> p.confidence >= {literal(MIN_CONFIDENCE)})"
    )
    candidate_expr = _candidate_struct(
        "NULL", "p.position", "p.content", "least(p.confidence, 1D)"
    )
    replies = accepted_replies.selectExpr(
        *MEMORY_KEYS,
        "update_id",
        "removals",
        f"transform({confident_proposals}, p -> {candidate_expr}) AS candidates",
    )

    # The first reply truncates a memory of any size to its highest-confidence facts. Only those facts and duplicates
    # of that reply's proposals can affect the result, so prune the rest before the sequential fold.
    first_replies = replies.groupBy(*MEMORY_KEYS).agg(
        *aliased_columns(
            first="min_by(struct(removals, candidates.key AS keys), update_id)"
        )
    )
    remaining_facts = null_safe_join(facts, first_replies, MEMORY_KEYS).where(
        "NOT array_contains(first.removals, fact_id)"
    )
    stored_candidates = remaining_facts.selectExpr(
        *FACT_KEYS,
        "seq",
        f"{_candidate_struct('fact_id', 'NULL', 'content', clamp_confidence())} AS fact",
        "if(array_contains(first.keys, fact.key), fact.key, NULL) AS blocks",
    )
    top_candidates = top_k(
        stored_candidates,
        [*MEMORY_KEYS, "blocks"],
        f"fact.confidence DESC, {STORED_ORDER}",
        max_facts,
    )
    rows = union_all(
        [
            replies,
            top_candidates.selectExpr(*FACT_KEYS, "seq", "array(fact) AS candidates"),
        ]
    )
    return fold_in_order(
        rows,
        MEMORY_KEYS,
        ["update_id", "seq", "fact_id"],
        partial(_apply_in_order, max_facts=max_facts),
        _RETAINED_FACTS_SCHEMA,
    )


def plan_changes(
    facts: DataFrame, replies: DataFrame, max_facts: int = MAX_FACTS
) -> DataFrame:
    """Compute the net changes from `parse_replies` output, as full fact rows with `change` set to added or deleted.

    Each accepted reply removes facts, adds high-confidence proposals (deduplicated case-insensitively), keeps the top
    `max_facts` by confidence, and drops mentions of uploads. A deletion includes its fact's `expected_revision`. An
    addition gets a deterministic ID, its reply's timestamp and thread, and a sequence number after the stored facts.
    """
    accepted_replies = replies.where("status = 'accepted'")
    retained = checkpoint(_compute_retained_facts(facts, accepted_replies, max_facts))
    deleted = null_safe_join(facts, retained.drop("added"), MEMORY_KEYS).where(
        "NOT array_contains(kept, fact_id)"
    )
    last_seqs = facts.groupBy(*MEMORY_KEYS).agg(*aliased_columns(last_seq="max(seq)"))
    capped_days = f"least(expected_valid_days, {MAX_NEW_LIFETIME_DAYS})"
    added = (
        retained.join(last_seqs, MEMORY_KEYS, "left")
        .selectExpr("last_seq", "posexplode(added) AS (index, origin)")
        .selectExpr("origin.*", "coalesce(last_seq, 0) + index + 1 AS seq")
        .join(
            accepted_replies.selectExpr(
                *MEMORY_KEYS,
                "update_id",
                "thread_id",
                "created_at",
                "inline(proposals)",
            ),
            ["update_id", "position"],
        )
        .selectExpr(
            "* EXCEPT (created_at, expected_valid_days, thread_id)",
            "format_string('fact_u%d_%d', update_id, position) AS fact_id",
            f"{format_iso_timestamp('created_at')} AS created_at",
            f"nvl2(expected_valid_days, {capped_days}, NULL) AS expected_valid_days",
            "thread_id AS source_thread",
            "1L AS revision",
            "'added' AS change",
        )
    )
    return union_all(
        [
            deleted.selectExpr(
                *facts.columns, "'deleted' AS change", "revision AS expected_revision"
            ),
            added,
        ]
    )


class FactStore:
    """A fact table persisted under `output`, with a write-ahead journal of replies and changes.

    Each batch is journalled in a single write and then applied under the same batch ID. If a run stops between the
    two steps, the next run completes it. Replies already in the journal are never reapplied.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self._facts = SavedTable(spark, f"{output}/facts", FACT_KEYS)
        self._journal = SavedTable(spark, f"{output}/journal")

    def facts(self) -> DataFrame:
        """Return the current facts."""
        return self._facts.read()

    def changes(self) -> DataFrame:
        """Return all journalled additions and deletions, with their `batch`."""
        return self._journal.read().where("change IS NOT NULL").drop("status")

    def rejected_replies(self) -> DataFrame:
        """Return the rejected replies, with the rejection reason in `status`."""
        return (
            self._journal.read()
            .where("status != 'accepted'")
            .selectExpr("update_id", *MEMORY_KEYS, "status")
        )

    def process(self, initial_facts: DataFrame, updates: DataFrame) -> None:
        """Apply queued replies that are not yet in the journal, seeding a new store from `initial_facts`.

        `updates` must contain either a raw `reply` column or the output columns of `parse_replies`.
        """
        if self._journal.exists():
            self._seed(initial_facts)
            self._apply_journal()
            self._record(
                self.facts(),
                updates.join(
                    self._journal.read().where("status IS NOT NULL"),
                    "update_id",
                    "anti",
                ),
            )
        else:
            run_concurrently(
                self.spark,
                lambda: self._seed(initial_facts),
                lambda: self._record(initial_facts, updates),
            )
        self._apply_journal()

    def apply(self, changes: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Apply changes whose `expected_revision` (null for a new fact) still matches, and return the conflicts."""
        current_facts = self.facts()
        with_revisions = changes.join(
            current_facts.selectExpr(*FACT_KEYS, "revision AS found_revision"),
            FACT_KEYS,
            "left",
        )
        valid_changes = with_revisions.where("expected_revision <=> found_revision")
        upserts = valid_changes.where("change != 'deleted'").selectExpr(
            *current_facts.columns
        )
        self._facts.upsert(
            upserts, batch_id, deletes=valid_changes.where("change = 'deleted'")
        )
        return with_revisions.where("NOT expected_revision <=> found_revision")

    def _seed(self, initial_facts: DataFrame) -> None:
        if not self._facts.exists():
            self._facts.replace(
                initial_facts.selectExpr("*", "string(NULL) AS source_thread")
            )

    def _record(self, facts: DataFrame, updates: DataFrame) -> None:
        batch_id = self._journal.last_batch_id() + 1
        replies = checkpoint(
            parse_replies(updates).drop("update")
            if "reply" in updates.columns
            else updates
        )
        entries = union_all(
            [
                plan_changes(facts, replies),
                replies.selectExpr("update_id", *MEMORY_KEYS, "status"),
            ]
        )
        self._journal.append(entries.selectExpr("*", f"{batch_id}L AS batch"), batch_id)

    def _apply_journal(self) -> None:
        batch_id = self._journal.last_batch_id()
        self.apply(self.changes().where(f"batch = {batch_id}"), batch_id)


def describe_changes(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each existing fact as kept or deleted, and append the added facts that were not later deleted."""
    deletions = changes.where("change = 'deleted'").selectExpr(*FACT_KEYS, "change")
    existing_facts = facts.join(deletions, FACT_KEYS, "left").selectExpr(
        "* EXCEPT (change)",
        "coalesce(change, 'kept') AS change",
        "revision AS expected_revision",
    )
    return union_all(
        [
            existing_facts,
            changes.where("change = 'added'").join(deletions, FACT_KEYS, "anti"),
        ]
    ).selectExpr(
        *MEMORY_KEYS,
        "if(change = 'added', NULL, fact_id) AS fact_id",
        "update_id",
        "position",
        "change",
        "content",
        "expected_valid_days",
        "expected_revision",
    )


def diff_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changes (added, updated, deleted) between two versions of a fact table, for `FactStore.apply`."""
    value_struct = f"struct({', '.join(column for column in before.columns if column not in (*FACT_KEYS, 'revision'))})"
    old_facts = before.selectExpr(
        *FACT_KEYS, f"{value_struct} AS old", "revision AS expected_revision"
    )
    return (
        old_facts.join(
            after.selectExpr(*FACT_KEYS, f"{value_struct} AS new"), FACT_KEYS, "full"
        )
        .where("NOT old <=> new")
        .selectExpr(
            *FACT_KEYS,
            "inline(array(coalesce(new, old)))",
            "coalesce(expected_revision, 0) + 1 AS revision",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change",
            "expected_revision",
        )
    )
