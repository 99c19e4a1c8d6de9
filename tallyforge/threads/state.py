"""Rebuild each thread's current state from its write log.

Replaying writes one by one would be sequential. Instead, each reducer is expressed as "the first or last write after
the last reset", which can be computed with aggregations and does not depend on how the writes are batched.
"""

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import aliased_columns, is_in
from tallyforge.functions.values import parse_timestamp
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.ranking import top_k
from tallyforge.operators.reshape import union_all
from tallyforge.operators.sequences import look_back_by_range, row_number
from tallyforge.plans.sharing import with_columns_once, share_exchange, shuffle_once
from tallyforge.runs.messages import TERMINAL_STATUSES

REMOVE_ALL = "__remove_all__"


def _parse_writes(checkpoints: DataFrame, *channels: str) -> DataFrame:
    """Parse the `payload` of each write to `channels`. (`checkpoint_id`, `write_index`) defines the write order."""
    writes = checkpoints.selectExpr(
        "thread_id", "checkpoint_id", "posexplode(state_writes) AS (write_index, write)"
    )
    channel_writes = writes.where(is_in("write.channel", channels))
    return with_columns_once(
        channel_writes, payload=json.parse("write.payload")
    ).selectExpr("* EXCEPT (write)", "write.channel")


def _explode_entries(checkpoints: DataFrame, channel: str, *fields: str) -> DataFrame:
    """Explode a channel's array payloads into one row per entry with an `id`, adding the write-order sort key `at`."""
    exploded = _parse_writes(checkpoints, channel).selectExpr(
        "*", f"posexplode({json.array('payload')}) AS (entry_index, entry)"
    )
    return exploded.selectExpr(
        "thread_id",
        "struct(checkpoint_id, write_index, entry_index) AS at",
        *(
            f"{json.string('entry', f'$.{field}')} AS {field}"
            for field in ("id", *fields)
        ),
    ).where("id != ''")


def _filter_after_last_reset(
    df: DataFrame, resets: DataFrame, keys: list[str]
) -> DataFrame:
    """Keep rows written after the latest reset for their key, or all rows if the key was never reset."""
    last_resets = resets.groupBy(*keys).agg(*aliased_columns(reset_at="max(at)"))
    return (
        null_safe_join(df, last_resets, keys, "left")
        .where("reset_at IS NULL OR at > reset_at")
        .drop("reset_at")
    )


def replay_messages(checkpoints: DataFrame) -> DataFrame:
    """Rebuild each thread's message list by upserting on ID. A message keeps its position unless removed and re-added."""
    entries = shuffle_once(_explode_entries(checkpoints, "messages", "type", "content"))
    tombstones = entries.where("type = 'remove'")
    upserts = _filter_after_last_reset(
        entries.where("type IS DISTINCT FROM 'remove'"), tombstones, ["thread_id", "id"]
    )
    messages = (
        _filter_after_last_reset(
            upserts, tombstones.where(f"id = '{REMOVE_ALL}'"), ["thread_id"]
        )
        .groupBy("thread_id", "id")
        .agg(
            *aliased_columns(
                added="min(at)", latest="max_by(struct(type, content), at)"
            )
        )
    )
    return look_back_by_range(
        messages, ["thread_id"], ["added"], position=row_number()
    ).selectExpr(
        "thread_id",
        "id AS message_id",
        "position",
        "latest.type AS message_type",
        "latest.content",
    )


def replay_delegations(checkpoints: DataFrame, max_tasks: int = 50) -> DataFrame:
    """Return the latest state of each thread's last `max_tasks` delegated tasks. Terminal statuses take precedence."""
    is_terminal = f"coalesce({is_in('status', TERMINAL_STATUSES)}, false)"
    tasks = (
        _explode_entries(checkpoints, "delegations", "status", "description")
        .groupBy("thread_id", "id")
        .agg(
            *aliased_columns(
                added="min(at)",
                standing=f"max_by(struct(status, description), struct({is_terminal}, at))",
            )
        )
    )
    return top_k(tasks, ["thread_id"], "added DESC", max_tasks, "age").selectExpr(
        "thread_id",
        "id AS task_id",
        "max(age) OVER (PARTITION BY thread_id) - age + 1 AS position",
        "standing.*",
        "added.checkpoint_id AS first_checkpoint_id",
    )


def _names_to_entries(names: str) -> str:
    return f"transform({names}, name -> struct(name, string(NULL) AS value))"


_OBJECTIVE = f"array({json.string('payload', '$.objective')})"

# Channel -> SQL expression that extracts a write's (name, value) array, or null if its payload is malformed.
_CHANNEL_ENTRIES = {
    "artifacts": _names_to_entries(json.strings("payload")),
    "skill_context": _names_to_entries(json.strings("payload", item_path="$.path")),
    "todos": f"nvl2({json.array('payload')}, {_names_to_entries(json.strings('payload', item_path='$.content'))}, NULL)",
    "goal": f"if({json.is_object('payload')}, {_names_to_entries(_OBJECTIVE)}, NULL)",
    "promoted": f"if({json.is_object('payload')}, {_names_to_entries(json.strings('payload', '$.names'))}, NULL)",
    "viewed_images": f"""transform(map_entries({json.members("payload")}),
        image -> struct(image.key AS name, {json.string("image.value")} AS value))""",
}


def replay_state(checkpoints: DataFrame, max_skills: int = 8) -> DataFrame:
    """Rebuild each thread's artifacts, viewed images, to-dos, goal, promoted tools and recently used skills."""
    when_clauses = " ".join(
        f"WHEN '{channel}' THEN {items}" for channel, items in _CHANNEL_ENTRIES.items()
    )
    parsed = with_columns_once(
        _parse_writes(checkpoints, *_CHANNEL_ENTRIES),
        items=f"CASE channel {when_clauses} END",
    )
    channel_keys = ["thread_id", "channel"]
    writes = shuffle_once(
        parsed.where("items IS NOT NULL").selectExpr(
            *channel_keys,
            "struct(checkpoint_id, write_index) AS at",
            "items",
            f"{json.string('payload', '$.catalog_hash')} AS catalog",
        )
    )

    # Promoted tools are reset at the last write from any catalog other than the latest one.
    catalogs = (
        writes.where("channel = 'promoted'")
        .groupBy(*channel_keys, "catalog")
        .agg(*aliased_columns(at="max(at)"))
    )
    catalog_resets = top_k(catalogs, channel_keys, "at DESC", 2).where("position = 2")
    image_resets = writes.where("channel = 'viewed_images' AND size(items) = 0")
    resets = catalog_resets.selectExpr(*channel_keys, "at").union(
        image_resets.selectExpr(*channel_keys, "at")
    )

    is_overwrite_channel = "channel IN ('todos', 'goal')"
    merged_items = share_exchange(
        _filter_after_last_reset(
            writes.where(f"NOT {is_overwrite_channel}"), resets, channel_keys
        )
        .selectExpr(*channel_keys, "at", "posexplode(items) AS (index, item)")
        .where("channel != 'viewed_images' OR item.value IS NOT NULL")
        .groupBy(*channel_keys, *aliased_columns(name="item.name"))
        .agg(
            *aliased_columns(
                first="min(struct(at, index))",
                last="max(struct(at, index))",
                value="max_by(item.value, at)",
            )
        )
    )
    recent_skills = top_k(
        merged_items.where("channel = 'skill_context'"),
        ["thread_id"],
        "last DESC",
        max_skills,
    )
    state_rows = union_all(
        [
            merged_items.where("channel != 'skill_context'"),
            recent_skills,
            writes.where(is_overwrite_channel),
            checkpoints.selectExpr(
                "thread_id", f"{parse_timestamp('saved_at')} AS saved_at"
            ),
        ]
    )

    def collect_sorted(channel: str, element: str) -> str:
        return (
            f"sort_array(collect_list({element}) FILTER (WHERE channel = '{channel}'))"
        )

    def get_latest_names(channel: str) -> str:
        return f"max_by(items.name, at) FILTER (WHERE channel = '{channel}')"

    return state_rows.groupBy("thread_id").agg(
        *aliased_columns(
            artifacts=collect_sorted("artifacts", "struct(first, name)") + ".name",
            viewed_images=collect_sorted("viewed_images", "name || '=' || value"),
            todos=f"coalesce({get_latest_names('todos')}, array())",
            goal=f"get({get_latest_names('goal')}, 0)",
            promoted_tools=collect_sorted("promoted", "struct(first, name)") + ".name",
            recent_skills=collect_sorted("skill_context", "struct(last, name)")
            + ".name",
            last_saved_at="max(saved_at)",
        )
    )
