"""Compare results as multisets of rows, with a tolerance for floating-point error."""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame


def to_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    actual, expected = to_tuples(actual), to_tuples(expected)

    def contains_float(value: object) -> bool:
        return isinstance(value, float) or (
            isinstance(value, list) and any(isinstance(v, float) for v in value)
        )

    float_indices = {
        index
        for row in actual
        for index, value in enumerate(row)
        if contains_float(value)
    }

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, str(value))
            for index, value in enumerate(row)
            if index not in float_indices
        ]
        return exact_key, [
            f"{row[i]:.6e}"
            for i in float_indices
            if i < len(row) and isinstance(row[i], int | float)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"{len(actual)} rows for {len(expected)}\n got  {actual_row!r:.1500}\n want {expected_row!r:.1500}"
    assert len(actual) == len(expected)
