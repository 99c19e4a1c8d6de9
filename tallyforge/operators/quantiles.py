"""Exact quantiles whose memory usage does not grow with group size, unlike Spark's `percentile`."""

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.operators.sequences import (
    preceding_max,
    preceding_sum,
    key_total,
    look_back,
)


def magnitude_bin(value: str, resolution: int) -> str:
    """Build an expression that maps a finite double to a monotonically non-decreasing, log-scale integer bin.

    There are 2**resolution bins per power of two. Unlike equal-width bins, these need no scan of the data and are
    robust to outliers.
    """
    return f"if({value} = 0, 0, bigint(sign({value})) * floor((log2(abs({value})) + 1100) * {1 << resolution}))"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    weight: str = "1",
    resolution: int = 8,
) -> DataFrame:
    """Compute `n`, `mean`, `min_value`, `max_value` and a `quantiles` array over each group's non-null `value`s.

    Quantiles are interpolated linearly at the zero-based position p * (n - 1) of the sorted values; `percentiles`
    must be in ascending order. Each row counts `weight` times. Rows are aggregated into value counts, cumulative counts
    give each distinct value's position range, and each quantile is computed on the row of its upper interpolation
    bound. Doubles are partitioned by `magnitude_bin`; raise `resolution` if they differ only in their last digits.
    """
    counts_df = (
        df.where("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(*aliased_columns(frequency=f"sum({weight})"))
    )
    cumulative_df = look_back(
        counts_df,
        keys,
        ["value"],
        block=(
            None
            if isinstance(df.schema["value"].dataType, IntegralType)
            else magnitude_bin("value", resolution)
        ),
        below=preceding_sum("frequency"),
        n=key_total("frequency"),
        lower=preceding_max("value"),
    )
    quantile_count_lookup = literal(
        [bisect_right(percentiles, percent) for percent in range(101)]
    )

    def count_quantiles_up_to(scaled_position: str) -> str:
        """Build an expression counting the quantiles at or before a position, scaled by 100 for integer arithmetic."""
        return f"if({scaled_position} < 0, 0, {quantile_count_lookup}[int(if(n = 1, 100, ({scaled_position}) div (n - 1)))])"

    partial_quantiles_df = cumulative_df.selectExpr(
        "*",
        f"{count_quantiles_up_to('100 * (below - 1)')} AS at_lower",
        f"{count_quantiles_up_to('100 * below - 1')} AS before_value",
        f"{count_quantiles_up_to('100 * (below + frequency - 1)')} AS at_value",
    ).selectExpr(
        *keys,
        "value",
        "frequency",
        f"""if(at_value = at_lower, NULL, struct(value, concat(
            transform(slice({literal(list(percentiles))}, at_lower + 1, before_value - at_lower),
                p -> lower + (double(value) - lower) * (p * (n - 1) % 100 / 100)),
            array_repeat(double(value), at_value - before_value)) AS quantiles)) AS piece""",
    )
    return partial_quantiles_df.groupBy(*keys).agg(
        *aliased_columns(
            n="sum(frequency)",
            mean="sum(double(value) * frequency) / sum(frequency)",
            min_value="min(value)",
            max_value="max(value)",
            quantiles="flatten(sort_array(collect_list(piece)).quantiles)",
        )
    )
