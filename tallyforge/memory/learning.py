"""Learning pipeline that extracts facts from conversations with a caller-supplied model and saves them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.functions.text import is_blank
from tallyforge.memory.extraction import collect_replies
from tallyforge.memory.facts import (
    FACT_KEYS,
    MEMORY_KEYS,
    MIN_CONFIDENCE,
    clamp_confidence,
)
from tallyforge.memory.transcripts import (
    LINES_PER_PART,
    concat_transcript_lines,
    build_transcript_lines,
)
from tallyforge.memory.updating import MAX_FACTS, FactStore, content_key
from tallyforge.operators.ranking import top_k
from tallyforge.operators.sequences import (
    preceding_sum,
    look_back,
    look_back_by_range,
    row_number,
)
from tallyforge.plans.actions import run_concurrently
from tallyforge.plans.lineage import checkpoint
from tallyforge.sources.saved import SavedTable, save


def conversations(lines: DataFrame, threads: DataFrame) -> DataFrame:
    """Return the memory keys, `updated_at` and `length` of threads with a `user_id` and messages from both roles."""
    agent_name_expr = f"if({is_blank('assistant_id')} OR lower(assistant_id) = 'lead_agent', 'default', lower(assistant_id))"
    two_way_threads = (
        lines.groupBy("thread_id")
        .agg(*aliased_columns(both="min(role) != max(role)", length="count(*)"))
        .where("both")
    )
    eligible_threads = threads.where("user_id IS NOT NULL").join(
        two_way_threads, "thread_id"
    )
    return eligible_threads.selectExpr(
        "thread_id",
        "user_id",
        f"{agent_name_expr} AS agent_name",
        "updated_at",
        "length",
    )


def explode_proposals(replies: DataFrame) -> DataFrame:
    """Explode accepted replies into one row per proposal, with its memory keys and `thread_id`.

    `position` is numbered consecutively across all parts of a thread.
    """
    accepted = replies.where("status = 'accepted'").select(
        *MEMORY_KEYS, "thread_id", "part", "proposals"
    )
    with_offsets = look_back(
        accepted, ["thread_id"], ["part"], before=preceding_sum("size(proposals)")
    )
    return with_offsets.selectExpr(
        "*", "posexplode(proposals) AS (index, fact)"
    ).selectExpr(
        *MEMORY_KEYS,
        "thread_id",
        "int(before) + index + 1 AS position",
        "fact.* EXCEPT (position)",
    )


def _select_candidate_proposals(proposals: DataFrame, facts: DataFrame) -> DataFrame:
    """Deduplicate each thread's proposals and collect a bounded array of candidates, regardless of thread length.

    A memory has capacity for MAX_FACTS and holds at most that many facts that could block a proposal as a duplicate.
    Only the stored facts can exceed this limit, so proposals that duplicate them are ranked separately.
    """
    keyed = proposals.where(f"confidence >= {literal(MIN_CONFIDENCE)}").selectExpr(
        "*", f"{content_key('content')} key"
    )
    existing_keys = facts.selectExpr(
        *MEMORY_KEYS, f"{content_key('content')} AS key", "true AS known"
    ).distinct()
    deduplicated = top_k(keyed, ["thread_id", "key"], "position", 1, "nth").join(
        existing_keys, [*MEMORY_KEYS, "key"], "left"
    )
    top_proposals = top_k(
        deduplicated,
        ["thread_id", "known"],
        "least(confidence, 1) DESC, position",
        2 * MAX_FACTS,
        "rank",
    )
    proposals_expr = "sort_array(collect_list(struct(position, content, category, confidence, expected_valid_days)))"
    return top_proposals.groupBy("thread_id").agg(
        *aliased_columns(proposals=proposals_expr)
    )


class LearningPipeline:
    """A pipeline that maintains the `replies`, `problems` and `proposed_facts` tables and a `FactStore` under `output`.

    A thread's replies are enqueued as one update once the model has answered all of its parts, and re-enqueued only
    when the conversation changes. The store applies each update exactly once, so an interrupted job is safe to rerun.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.store = FactStore(spark, output)
        self._queue = SavedTable(spark, f"{output}/queue")

    def run(
        self,
        events: DataFrame,
        threads: DataFrame,
        initial_facts: DataFrame,
        model: Callable[[str], str],
        lines_per_part: int = LINES_PER_PART,
        **options,
    ) -> DataFrame:
        """Process all conversations and return the updated `facts`. `options` are passed to `collect_replies`."""
        lines = checkpoint(build_transcript_lines(events))
        eligible_threads = conversations(lines, threads)
        transcripts = concat_transcript_lines(lines, lines_per_part).join(
            eligible_threads, "thread_id", "semi"
        )
        saved_replies = collect_replies(
            transcripts, model, self.output, **options
        ).drop("reply")
        is_current_part = f"part <= ceil(length / {lines_per_part:d})"
        replies = checkpoint(
            saved_replies.join(eligible_threads, "thread_id").where(is_current_part)
        )
        rejected_replies = replies.where("status != 'accepted'").select(
            "thread_id", "part", "status", "error"
        )
        proposals, _ = run_concurrently(
            events.sparkSession,
            lambda: save(explode_proposals(replies), f"{self.output}/proposed_facts"),
            lambda: save(rejected_replies, f"{self.output}/problems"),
        )
        self.store.process(
            initial_facts,
            self._enqueue(
                replies, _select_candidate_proposals(proposals, initial_facts)
            ),
        )
        return self.facts()

    def facts(self) -> DataFrame:
        """Return the saved facts. Extracted facts have a `source_thread` and `position`; others have a `stored_id`."""
        added_facts = (
            self.store.changes()
            .where("change = 'added'")
            .select(*FACT_KEYS, "position")
        )
        return (
            self.store.facts()
            .join(added_facts, FACT_KEYS, "left")
            .selectExpr(
                *MEMORY_KEYS,
                "if(position IS NULL, fact_id, NULL) AS stored_id",
                "source_thread",
                "bigint(position) AS position",
                "content",
                f"{clamp_confidence()} AS confidence",
            )
        )

    def _enqueue(self, replies: DataFrame, candidates: DataFrame) -> DataFrame:
        thread_aggregates = aliased_columns(
            version="bit_xor(xxhash64(part, fingerprint))",
            failed="bool_or(status = 'failed')",
            removals="array_distinct(flatten(collect_set(if(status = 'accepted', removals, NULL))))",
        )
        ready_threads = (
            replies.groupBy(*MEMORY_KEYS, "thread_id", "updated_at")
            .agg(*thread_aggregates)
            .where("NOT failed")
        )
        last_update_id = 0
        if self._queue.exists():
            ready_threads = ready_threads.join(
                self._queue.read(), ["thread_id", "version"], "anti"
            )
            (last_update_id,) = (
                self._queue.read().selectExpr("coalesce(max(update_id), 0)").first()
            )
        numbered = look_back_by_range(
            ready_threads, [], ["updated_at", "thread_id"], nth=row_number()
        )
        return self._queue.append(
            numbered.join(candidates, "thread_id", "left").selectExpr(
                f"{last_update_id} + nth AS update_id",
                *MEMORY_KEYS,
                "thread_id",
                "version",
                "updated_at AS created_at",
                "coalesce(proposals, array()) AS proposals",
                "removals",
                "'accepted' AS status",
            )
        )
