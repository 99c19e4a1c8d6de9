"""Flat-map and ordered fold operators that run small Python functions over Arrow batches on executors."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 1024


def expand_rows(
    df: DataFrame,
    keys: Sequence[str],
    expand: Callable[..., Iterable[tuple]],
    schema: str,
    batch_rows: int = _BATCH_ROWS,
) -> DataFrame:
    """Flat-map `expand` over each row's non-key columns, prepending the key columns to each output tuple.

    Use this for logic that has no Spark built-in. Select only the required columns first, and lower `batch_rows` if
    the output rows are large.
    """
    num_keys = len(keys)

    def expand_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            row[:num_keys] + result
            for row in rows
            for result in expand(*row[num_keys:])
        )

    return _map_rows(df, keys, expand_partition, schema, batch_rows)


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold: Callable[[Iterator], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each key's sorted rows through `fold`, prepending the key columns to each output tuple.

    Use this as a last resort, when each step depends on the result of the previous one. Spark sorts and spills, and
    `fold` receives one named tuple at a time, so memory use does not grow with group size. Each key is still processed
    by a single task, so do all parsing and reduce the data as much as possible beforehand.
    """
    return fold_partitioned(df.repartition(*keys), keys, order_by, fold, schema)


def fold_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold: Callable[[Iterator], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Run `fold_in_order` without the shuffle, on rows already partitioned by `keys`."""
    num_keys = len(keys)
    value_columns = [column for column in df.columns if column not in keys]

    def fold_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        make_record = namedtuple("Record", value_columns)._make
        for key, group in groupby(rows, lambda row: row[:num_keys]):
            yield from (
                key + result
                for result in fold(make_record(row[num_keys:]) for row in group)
            )

    return _map_rows(
        df.sortWithinPartitions(*keys, *order_by),
        keys,
        fold_groups,
        schema,
        _BATCH_ROWS,
    )


def _map_rows(
    df: DataFrame,
    keys: Sequence[str],
    map_partition: Callable,
    schema: str,
    batch_rows: int,
) -> DataFrame:
    output_schema = StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(schema).fields
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for chunk in batched(map_partition(rows), batch_rows):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    ordered_columns = [*keys, *(column for column in df.columns if column not in keys)]
    return df.selectExpr(*ordered_columns).mapInArrow(map_batches, output_schema)
