"""Deduplicate runs of lines within and across documents, keeping the first occurrence."""

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.llm.rows import IDENTITY, broadcast_if_small
from tallyforge.llm.suffix_array import longest_earlier_repeats
from tallyforge.operators.joins import join_skewed_groups
from tallyforge.plans.lineage import checkpoint, save_and_count
from tallyforge.plans.sharing import with_columns_once

_LINES = r"if(text != '', split(text, '\n'), array())"


def _find_candidate_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the 128-bit line hashes of runs that could contain a duplicate. A line that occurs once ends a run."""
    lines = checkpoint(
        with_columns_once(docs.select("doc_id", "text"), doc=IDENTITY)
        .selectExpr("doc", f"posexplode({_LINES}) AS (pos, line)")
        .selectExpr(
            "doc",
            "pos",
            "struct(xxhash64(0, line) a, xxhash64(1, line) b) AS value",
            "length(line) AS chars",
        )
    )
    duplicate_lines = (
        lines.groupBy("value")
        .agg(*aliased_columns(count="count(*)"))
        .where("count > 1")
    )
    run_window = "OVER (PARTITION BY doc, stretch)"
    return (
        join_skewed_groups(lines, duplicate_lines, ["value"], "count")
        .drop("count")
        .distinct()
        .selectExpr(
            "*", "pos - row_number() OVER (PARTITION BY doc ORDER BY pos) AS stretch"
        )
        .selectExpr(
            "*", f"min(pos) {run_window} AS start", f"max(pos) {run_window} + 1 AS stop"
        )
        .selectExpr("*", f"sum(chars) {run_window} AS total")
        .where(f"total >= {min_chars:d}")
        .select("doc", "pos", "start", "stop", "value")
    )


def remove_repeated_lines(docs: DataFrame, min_chars: int = 100) -> DataFrame:
    """Remove every run of whole lines that has at least `min_chars` characters and also starts at an earlier position.

    Returns one row per input row: `doc_id`, the remaining `text`, `n_lines`, `n_removed`, and `runs`, the maximal
    duplicate runs as zero-based [start, stop) line ranges. Runs of any length are detected, and short lines are removed
    along with their run. Positions are ordered by `doc_id` (nulls last) and line number, so the first occurrence of
    every line is kept. Lines are split on line feeds, which do not count as characters, and are compared exactly.

    A null or empty text has no lines and is returned unchanged; a text with all its lines removed becomes empty. Rows
    with the same id and text are treated as one document and get the same result. Different texts with the same id are
    ordered by hash. Other columns are ignored.
    """
    candidate_lines, _ = save_and_count(_find_candidate_runs(docs, min_chars))
    maximal_runs = (
        longest_earlier_repeats(candidate_lines)
        .where("repeated > 0")
        .groupBy("doc", *aliased_columns(stop="int(pos + repeated)"))
        .agg(*aliased_columns(start="min(pos)"))
        .groupBy("doc")
        .agg(*aliased_columns(repeats="sort_array(collect_list(struct(start, stop)))"))
    )
    texts = docs.selectExpr("doc_id", "text", f"{IDENTITY} AS doc")
    deduplicated = with_columns_once(
        texts.join(
            broadcast_if_small(maximal_runs, "64 + 32 * size(repeats)"), "doc", "left"
        ),
        lines=_LINES,
        runs=f"""filter(coalesce(repeats, array()),
            run -> length(array_join(slice(lines, run.start + 1, run.stop - run.start), '')) >= {min_chars:d})""",
        remaining="""flatten(zip_with(concat(array(0), runs.stop), concat(runs.start, array(size(lines))),
            (start, stop) -> slice(lines, start + 1, greatest(stop - start, 0))))""",
    )
    return deduplicated.selectExpr(
        "doc_id",
        r"if(size(runs) = 0, text, array_join(remaining, '\n')) AS text",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(remaining)) AS n_removed",
        "runs",
    )
