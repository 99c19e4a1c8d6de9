"""Extract facts from transcripts using a caller-supplied model."""

import json
import re
import time
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.memory.replies import parse_replies
from tallyforge.operators.folds import expand_rows
from tallyforge.sources.saved import SavedTable

_PART_KEYS = ["thread_id", "part"]
_REPLY_SCHEMA = "attempts INT, reply STRING, error STRING"


def quote_user_requests(transcript: str) -> str:
    """Propose the first sentence of each user turn as a fact. This baseline requires no model service."""
    first_sentences = dict.fromkeys(
        re.findall(r"^User: ([^.!?。\n]+)", transcript, re.MULTILINE)
    )
    facts = [
        {"content": f"Asked: {sentence}", "category": "context", "confidence": 0.7}
        for sentence in first_sentences
    ]
    return json.dumps(
        {"user": {}, "history": {}, "newFacts": facts}, ensure_ascii=False
    )


def repeat_user_lines(transcript: str) -> str:
    """Propose the first line of each user turn as a fact. This baseline scales confidence with line length."""
    lines = (
        line.strip(" \t\v\f\r")
        for line in re.findall(r"^User: (.*)", transcript, re.MULTILINE)
    )
    facts = [
        {"content": line, "confidence": min(len(line), 100) / 100}
        for line in lines
        if line
    ]
    return json.dumps(
        {"user": {}, "history": {}, "newFacts": facts}, ensure_ascii=False
    )


def _call_model_with_retries(
    transcript: str, model: Callable[[str], str], attempts: int, pause_seconds: float
) -> Iterator[tuple]:
    for attempt in range(1, attempts + 1):
        try:
            # Round-trip through UTF-8 so that an invalid reply fails this call rather than the whole task.
            reply = model(transcript).encode().decode()
        except Exception as error:
            last_error = ascii(error)
            time.sleep(pause_seconds * attempt if attempt < attempts else 0)
        else:
            yield attempt, reply, None
            return
    yield attempts, None, last_error


def collect_replies(
    transcripts: DataFrame,
    model: Callable[[str], str],
    output: str,
    concurrency: int | None = None,
    attempts: int = 2,
    pause_seconds: float = 1.0,
) -> DataFrame:
    """Call `model(transcript)` on the executors for each row from `build_thread_transcripts` and upsert the replies.

    Calls that exhaust their retries are recorded with an `error` and do not fail the job. Model calls dominate the
    cost, so reruns send only new, changed or previously failed transcripts. At most `concurrency` calls run at once.
    Returns every saved `reply` with its `status` (failed, no_update, unsafe or accepted), valid `proposals` and
    `removals`.
    """
    spark = transcripts.sparkSession
    replies_table = SavedTable(spark, f"{output}/replies", _PART_KEYS)
    pending = transcripts.where("transcript != ''").selectExpr(
        *_PART_KEYS, "sha2(transcript, 256) AS fingerprint", "transcript"
    )
    if replies_table.exists():
        pending = pending.join(
            replies_table.read().where("error IS NULL"),
            [*_PART_KEYS, "fingerprint"],
            "anti",
        )
    repartitioned = pending.repartition(
        concurrency or spark.sparkContext.defaultParallelism, *_PART_KEYS
    )
    call_model = partial(
        _call_model_with_retries,
        model=model,
        attempts=max(attempts, 1),
        pause_seconds=pause_seconds,
    )
    replies = replies_table.upsert(
        expand_rows(
            repartitioned, [*_PART_KEYS, "fingerprint"], call_model, _REPLY_SCHEMA
        )
    )
    return parse_replies(replies.selectExpr("*", "reply AS raw_reply")).selectExpr(
        *_PART_KEYS,
        "nvl2(error, 'failed', status) AS status",
        "proposals",
        "attempts",
        "raw_reply AS reply",
        "error",
        "removals",
        "fingerprint",
    )


def extract_with_model(
    transcripts: DataFrame, model: Callable[[str], str], output: str, **options
) -> DataFrame:
    """Run `collect_replies` with `options` and return a report with the count of valid `proposals` per reply."""
    replies = collect_replies(transcripts, model, output, **options)
    return replies.withColumn("proposals", F.size("proposals")).drop(
        "removals", "fingerprint"
    )
