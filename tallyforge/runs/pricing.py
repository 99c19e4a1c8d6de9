"""Token cost calculation. The price list is small, so it is inlined into the SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from json import loads

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions import json
from tallyforge.functions.expressions import literal
from tallyforge.plans.sharing import with_columns_once
from tallyforge.sources.storage import StoragePath


@dataclass(frozen=True)
class Price:
    """Cost per million tokens for a model and its aliases. Cache reads use the input rate if `cached` is not set."""

    names: Sequence[str]
    input: float
    output: float
    cached: float | None = None

    def rates(self) -> list[float]:
        """Return the rates for input, output and cached tokens."""
        return [
            float(self.input),
            float(self.output),
            float(self.input if self.cached is None else self.cached),
        ]


PRICES = (
    Price(("heron-large", "big"), 8, 32, 0.8),
    Price(("tern-pro",), 3, 15, 0.3),
    Price(("heron-mini",), 1, 4),
)

BUCKET_COUNTERS = ["input_tokens", "output_tokens", "total_tokens", "cache_read_tokens"]


def load_prices(spark: SparkSession, path: str | None) -> Sequence[Price]:
    """Load prices from a JSON array of objects with the fields of `Price`, or return PRICES if `path` is None."""
    return (
        PRICES
        if path is None
        else [Price(**entry) for entry in loads(StoragePath(spark, path).read_text())]
    )


def clamp_cached(cached_tokens: str, input_tokens: str) -> str:
    """Build SQL that clamps reported cache reads to [0, input_tokens], since they are a subset of the input."""
    return f"greatest(least({cached_tokens}, {input_tokens}), 0)"


def token_cost(
    prices: Sequence[Price],
    model: str,
    input_tokens: str,
    output_tokens: str,
    cached_tokens: str,
) -> str:
    """Build SQL for the token cost, which is null if the model has no price.

    Model names are case-insensitive, and the first matching entry takes precedence.
    """
    rates_by_model = {
        name.lower(): price.rates()
        for price in reversed(prices)
        for name in price.names
    }
    map_entries = ", ".join(
        f"{literal(name)}, {literal(rates)}" for name, rates in rates_by_model.items()
    )
    rates_expr = (
        f"CAST(map({map_entries}) AS MAP<STRING, ARRAY<DOUBLE>>)[lower({model})]"
    )
    return f"(({input_tokens} - {cached_tokens}) * {rates_expr}[0] + {output_tokens} * {rates_expr}[1] + {cached_tokens} * {rates_expr}[2]) / 1000000"


def bucket_cost(prices: Sequence[Price], bucket: str) -> str:
    """Build SQL for the cost of one element of `buckets`."""
    input_tokens = f"greatest({bucket}.input_tokens, 0)"
    cached_tokens = clamp_cached(f"{bucket}.cache_read_tokens", input_tokens)
    return token_cost(
        prices,
        f"{bucket}.model",
        input_tokens,
        f"{bucket}.output_tokens",
        cached_tokens,
    )


def with_buckets(runs: DataFrame) -> DataFrame:
    """Add `buckets`, an array of per-model usage structs (`model` and BUCKET_COUNTERS, which default to 0)."""
    counters = ", ".join(
        f"coalesce({json.integer('used.value', f'$.{name}')}, 0) AS {name}"
        for name in BUCKET_COUNTERS
    )
    usage_entries = f"map_entries({json.members(json.parse('token_usage_by_model'))})"
    return with_columns_once(
        runs,
        buckets=f"coalesce(transform({usage_entries}, used -> struct(used.key AS model, {counters})), array())",
    )


def with_costs(runs: DataFrame, prices: Sequence[Price] = PRICES) -> DataFrame:
    """Add `buckets`, `cost` and its `basis` to each row without a shuffle.

    Cost is computed from the run's buckets. Legacy rows without per-model usage fall back to the run's totals.
    """
    nonzero_buckets = "filter(buckets, bucket -> bucket.input_tokens != 0 OR bucket.output_tokens != 0)"
    fallback_cost = token_cost(
        prices,
        "model_name",
        "greatest(total_input_tokens, 0)",
        "total_output_tokens",
        "0",
    )
    priced_runs = with_columns_once(
        with_buckets(runs),
        _priced=f"array_compact(transform({nonzero_buckets}, bucket -> {bucket_cost(prices, 'bucket')}))",
        _fallback=f"if(total_input_tokens != 0 OR total_output_tokens != 0, {fallback_cost}, NULL)",
    )
    return priced_runs.selectExpr(
        "* EXCEPT (_priced, _fallback)",
        "CASE WHEN size(_priced) > 0 THEN 'buckets' WHEN _fallback IS NOT NULL THEN 'totals' ELSE 'none' END AS basis",
        "if(size(_priced) > 0, aggregate(_priced, 0D, (total, part) -> total + part), _fallback) AS cost",
    )
