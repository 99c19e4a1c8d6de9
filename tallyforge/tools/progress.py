"""Detect stalled tools from near-duplicate results and streaks of errors or partial results."""

from collections import deque
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.functions.patterns import extract_all
from tallyforge.operators.folds import fold_partitioned
from tallyforge.operators.reshape import union_all
from tallyforge.operators.sequences import look_back, preceding_values
from tallyforge.plans.sharing import with_columns_once, shuffle_once
from tallyforge.runs.messages import RUN_KEYS, TOOL, parse_messages
from tallyforge.tools.outcomes import error_type, classify_results

# Two results are near duplicates if the word sets of their prefixes meet the Jaccard similarity threshold.
WORD = r"[\p{L}\p{N}_]{3,}"
MAX_COMPARED_CHARS = 8192
MIN_WORDS = 10
SIMILARITY_THRESHOLD = 0.8
LOOKBACK_RESULTS = 3

WARNING_STREAK = 3

# Error class -> minimum number of consecutive problems at which an error of that class blocks the tool.
BLOCKING_STREAKS = {
    "auth": 1,
    "config": 1,
    "internal": 1,
    "rate_limited": 5,
    "transient": 5,
}

RUN_TOOL_KEYS = [*RUN_KEYS, "tool"]
PROGRESS_SCHEMA = """phase STRING, streak BIGINT, warnings BIGINT, results BIGINT, skipped BIGINT, blocked_seq BIGINT,
    good_results ARRAY<ARRAY<STRING>>"""


def _with_words(results: DataFrame) -> DataFrame:
    """Add an array of distinct `words`, left empty if there are too few to compare."""
    distinct_words = f"array_distinct({extract_all(f'lower(left(text, {MAX_COMPARED_CHARS}))', WORD)})"
    return with_columns_once(results, found=distinct_words).selectExpr(
        "*", f"if(size(found) >= {MIN_WORDS}, found, array()) AS words"
    )


def near_duplicates(events: DataFrame) -> DataFrame:
    """Return near duplicates of the same tool's previous three results in the run, each with its closest match."""
    results = _with_words(parse_messages(events, TOOL)).selectExpr(
        *RUN_TOOL_KEYS, "seq", "words"
    )
    with_history = look_back(
        results,
        RUN_TOOL_KEYS,
        ["seq"],
        earlier=preceding_values("struct(seq, words)", LOOKBACK_RESULTS),
    )
    closest_match = """array_max(zip_with(earlier, transform(earlier, other -> size(array_intersect(words, other.words))),
        (other, shared) -> struct(shared / (size(words) + size(other.words) - shared) AS similarity, other.seq)))"""
    return (
        with_columns_once(with_history.where("size(words) > 0"), closest=closest_match)
        .where(f"closest.similarity >= {literal(SIMILARITY_THRESHOLD)}")
        .selectExpr(
            "thread_id",
            "seq",
            "tool",
            "closest.seq AS similar_seq",
            "closest.similarity",
        )
    )


def extract_progress_features(events: DataFrame) -> DataFrame:
    """Extract each result's `problem` (an error class or 'partial'), or its `words` on success, for `track_progress`."""
    return _with_words(classify_results(events)).selectExpr(
        *RUN_TOOL_KEYS,
        "seq",
        f"CASE outcome WHEN 'error' THEN {error_type('error_text')} WHEN 'partial' THEN outcome END AS problem",
        "if(outcome = 'success', words, array()) AS words",
    )


def _with_tracking_flag(rows: DataFrame) -> DataFrame:
    """Flag all rows of keys that have resumed state, a problem, or a result similar to one of the previous three."""
    partition_clause = f"PARTITION BY {', '.join(RUN_TOOL_KEYS)}"
    lagged_words = ", ".join(
        f"lag(words, {n + 1}) OVER ({partition_clause} ORDER BY seq)"
        for n in range(LOOKBACK_RESULTS)
    )
    # The threshold is slightly relaxed, since a false positive only means the key is processed sequentially.
    is_similar = f"""size(words) > 0 AND size(array_intersect(words, other))
        >= {literal(SIMILARITY_THRESHOLD / (1 + SIMILARITY_THRESHOLD) - 1e-9)} * (size(words) + size(other))"""
    needs_tracking = f"resumed IS NOT NULL OR problem IS NOT NULL OR exists(earlier, other -> {is_similar}) <=> true"
    with_history = rows.selectExpr("*", f"array({lagged_words}) AS earlier")
    return with_history.selectExpr(
        *rows.columns,
        f"bool_or({needs_tracking}) OVER ({partition_clause}) AS eventful",
    )


def track_progress(
    results: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Compute each tool's phase (active, warned or blocked) per run from the output of `extract_progress_features`.

    `previous_state` is earlier output of this function to resume from. A result is compared only with earlier
    successful, non-duplicate results, so its classification depends on those before it. Keys with no problems, near
    duplicates or previous state are computed with window functions, and only the rest go through the sequential state
    machine. Both branches reuse a single shuffle.
    """
    rows = results.selectExpr(
        "*", f"CAST(NULL AS STRUCT<{PROGRESS_SCHEMA}>) AS resumed"
    )
    if previous_state is not None:
        state = f"struct(* EXCEPT ({', '.join(RUN_TOOL_KEYS)})) AS resumed"
        rows = union_all([rows, previous_state.selectExpr(*RUN_TOOL_KEYS, state)])
    flagged = _with_tracking_flag(shuffle_once(rows, *RUN_TOOL_KEYS))
    recent_results = (
        f"collect_list(struct(seq, words)) FILTER (WHERE age <= {LOOKBACK_RESULTS})"
    )
    aggregated_states = (
        flagged.where("NOT eventful")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(RUN_TOOL_KEYS)} ORDER BY seq DESC) AS age",
        )
        .groupBy(*RUN_TOOL_KEYS)
        .agg(
            *aliased_columns(
                results="count(*)", good_results=f"sort_array({recent_results}).words"
            )
        )
        .selectExpr(
            "*", "'active' AS phase", "0L AS streak", "0L AS warnings", "0L AS skipped"
        )
    )
    folded_states = fold_partitioned(
        flagged.where("eventful"),
        RUN_TOOL_KEYS,
        ["seq"],
        _run_state_machine,
        PROGRESS_SCHEMA,
    )
    return union_all([folded_states, aggregated_states])


def _is_near_duplicate(words: set[str], other: set[str]) -> bool:
    overlap = len(words & other)
    return (
        overlap > 0
        and overlap / (len(words) + len(other) - overlap) >= SIMILARITY_THRESHOLD
    )


def _run_state_machine(rows: Iterator) -> Iterator[tuple]:
    streak = warning_count = result_count = skipped_count = 0
    blocked_seq = None
    good_results = deque(maxlen=LOOKBACK_RESULTS)
    for row in rows:
        if row.resumed:
            (
                _,
                streak,
                warning_count,
                result_count,
                skipped_count,
                blocked_seq,
                saved_results,
            ) = row.resumed.values()
            good_results.extend(map(set, saved_results))
            continue
        result_count, words = result_count + 1, set(row.words)
        if blocked_seq is not None:
            skipped_count += 1
        elif row.problem or any(
            _is_near_duplicate(words, other) for other in good_results
        ):
            streak += 1
            if streak >= BLOCKING_STREAKS.get(row.problem, float("inf")):
                blocked_seq = row.seq
            else:
                warning_count += streak >= WARNING_STREAK
        else:
            streak = 0
            good_results.append(words)
    phase = (
        "blocked"
        if blocked_seq is not None
        else "warned" if streak >= WARNING_STREAK else "active"
    )
    yield phase, streak, warning_count, result_count, skipped_count, blocked_seq, list(
        map(sorted, good_results)
    )
