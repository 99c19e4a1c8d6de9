"""Column profiling for any table. All columns are profiled in the same pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.expressions import any_of, literal, aliased_columns, quoted
from tallyforge.functions.values import finite_or_null
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.quantiles import exact_quantiles, magnitude_bin
from tallyforge.operators.ranking import top_k
from tallyforge.operators.reshape import melt, union_all
from tallyforge.plans.sharing import with_columns_once, share_exchange

QUARTILES = {"q25": 25, "median": 50, "q75": 75}

_QUARTILE_COLUMNS = [
    f"quantiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
]
_COARSE_RESOLUTION = 7
_FINE_RESOLUTION = 20
_HLL_BITS = 15
_KLL_SIZE = 4096


def _aggregate_per_column(
    df: DataFrame, column_exprs: Mapping[str, str], **aggregates: str
) -> DataFrame:
    """Return one row of aggregates per named expression, substituting the expression for `{}` in each template."""
    struct_exprs = (
        f"struct({literal(name)} AS column_name, "
        + ", ".join(
            f"{template.replace('{}', expression)} AS {alias}"
            for alias, template in aggregates.items()
        )
        + ")"
        for name, expression in column_exprs.items()
    )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS described").selectExpr(
        "inline(described)"
    )


def _select_finite_values(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    # Adding zero normalizes -0.0 to 0.0, so both count as the same value.
    finite_df = df.selectExpr(
        *(
            f"{finite_or_null(f'double({quoted(name)})')} + 0D AS {quoted(name)}"
            for name in columns
        )
    )
    return finite_df, {name: quoted(name) for name in columns}


def inspect_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type, nullability and non-null count, plus the table's row count."""
    struct_exprs = (
        f"""struct({position} AS position, {literal(field.name)} AS column_name,
            {literal(field.dataType.simpleString())} AS column_type, {literal(field.nullable)} AS nullable,
            count(*) AS row_count, count({quoted(field.name)}) AS non_null)"""
        for position, field in enumerate(df.schema, 1)
    )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS described").selectExpr(
        "inline(described)"
    )


def summarize_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles; NaN and infinity count as null.

    Exact quartiles would normally shuffle every distinct value. Instead, the first pass computes moments for coarse
    bins and finds the few that contain a quartile; the second keeps the values in those bins and reduces every other
    bin to a single count.
    """
    finite_df, column_exprs = _select_finite_values(df, columns)
    # Pack the column index and bin into one number, the cheapest key to hash for every value in the table.
    values = finite_df.selectExpr(
        f"posexplode(array({', '.join(column_exprs.values())})) AS (index, value)"
    )
    binned = values.selectExpr(
        "value",
        f"coalesce({magnitude_bin('value', _COARSE_RESOLUTION)}, 0) * {len(column_exprs)} + index AS bin",
    )
    column_name_expr = (
        f"{literal(list(column_exprs))}[int(pmod(bin, {len(column_exprs)}))]"
    )
    window_spec = f"PARTITION BY pmod(bin, {len(column_exprs)})"
    contains_quartile = any_of(
        f"{percent} * (n - 1) BETWEEN 100 * (through - weight - 1) AND 100 * through"
        for percent in QUARTILES.values()
    )
    moments = aliased_columns(
        rows="count(*)", low="min(value)", mean="avg(value)", variance="var_pop(value)"
    )
    bin_stats = share_exchange(
        binned.groupBy("bin")
        .agg(*aliased_columns(value="max(value)", weight="count(value)"), *moments)
        .selectExpr(
            "*",
            f"sum(weight) OVER ({window_spec} ORDER BY bin) AS through",
            f"sum(weight) OVER ({window_spec}) AS n",
        )
        .selectExpr(
            "*", f"sum(try_divide(weight, n) * mean) OVER ({window_spec}) AS overall"
        )
    )
    # Safe to broadcast: at most four bins match each quartile of each column.
    quartile_candidates = binned.join(
        F.broadcast(bin_stats.where(contains_quartile).selectExpr("bin")), "bin", "semi"
    )
    weighted_values = (
        quartile_candidates.selectExpr("bin", "value", "1L AS weight")
        .union(
            bin_stats.where(f"NOT {contains_quartile}").selectExpr(
                "bin", "value", "weight"
            )
        )
        .selectExpr(f"{column_name_expr} AS column_name", "value", "weight")
    )
    quartiles = exact_quantiles(
        weighted_values,
        ["column_name"],
        list(QUARTILES.values()),
        "weight",
        _FINE_RESOLUTION,
    )
    placeholders = df.sparkSession.range(len(column_exprs)).selectExpr(
        "id AS bin", "0L AS rows", "0L AS weight"
    )
    column_stats = (
        union_all([bin_stats, placeholders])
        .groupBy(*aliased_columns(column_name=column_name_expr))
        .agg(
            *aliased_columns(
                value_count="sum(weight)",
                null_count="sum(rows - weight)",
                mean="max(overall)",
                stddev="sqrt(try_divide(sum(weight * (variance + pow(mean - overall, 2))), sum(weight) - 1))",
                min_value="min(low)",
                max_value="max(value)",
            )
        )
    )
    return column_stats.join(
        quartiles.selectExpr("column_name", "quantiles"), "column_name", "left"
    ).selectExpr("* EXCEPT (max_value, quantiles)", *_QUARTILE_COLUMNS, "max_value")


def approx_numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts (HLL, ~0.5% error) and quartiles (KLL, ~0.1% rank error) with single-pass sketches."""
    finite_df, column_exprs = _select_finite_values(df, columns)
    probabilities = literal([percent / 100 for percent in QUARTILES.values()])
    sketches = _aggregate_per_column(
        finite_df,
        column_exprs,
        value_count="count({})",
        distinct_count=f"hll_sketch_estimate(hll_sketch_agg(nvl2({{}}, xxhash64({{}}), NULL), {_HLL_BITS}))",
        ranks=f"kll_sketch_agg_double({{}}, {_KLL_SIZE})",
    )
    estimates = with_columns_once(
        sketches,
        quantiles=f"if(value_count > 0, kll_sketch_get_quantile_double(ranks, {probabilities}), NULL)",
    )
    return estimates.selectExpr("* EXCEPT (ranks, quantiles)", *_QUARTILE_COLUMNS)


def summarize_categories(
    df: DataFrame, columns: Sequence[str], top_n: int = 5
) -> DataFrame:
    """Return each column's `top_n` most frequent values as strings, ranked by frequency, with column-level counts.

    `percent` is relative to all rows, including nulls. An empty or all-null column yields one row with a null value.
    """
    unpivoted = melt(
        df,
        ["1 AS weight"],
        {name: f"string({quoted(name)})" for name in columns},
        "column_name",
    )
    placeholders = df.sparkSession.sql(
        f"SELECT 0, explode({literal(list(columns))}), string(NULL)"
    )
    value_counts = share_exchange(
        unpivoted.union(placeholders)
        .groupBy("column_name", "value")
        .agg(*aliased_columns(occurrences="sum(weight)"))
    )
    column_totals = value_counts.groupBy("column_name").agg(
        *aliased_columns(
            value_count="sum(if(value IS NULL, 0, occurrences))",
            distinct_count="count(value)",
            null_count="sum(if(value IS NULL, occurrences, 0))",
        )
    )
    frequencies = value_counts.selectExpr(
        "column_name", "value", "if(value IS NULL, 0, occurrences) AS frequency"
    )
    top_values = top_k(
        frequencies, ["column_name"], "frequency DESC, value", top_n
    ).where("frequency > 0 OR position = 1")
    return null_safe_join(top_values, column_totals, ["column_name"]).selectExpr(
        "column_name",
        "position",
        "value",
        "frequency",
        "100 * frequency / greatest(value_count + null_count, 1) AS percent",
        *column_totals.columns[1:],
    )
