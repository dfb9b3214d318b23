"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.llm.arrays import find_runs

Columns = Mapping[str, object]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
# Intermediate arrays take about 20 times as much memory as the input text.
SLICE_BYTES = 2 << 20


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to values."""
    arrow_schema = _prepare_arrow_schema(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to batch slices holding about `slice_bytes` of `text` each. Rows are never split."""
    return map_partitions(
        df, lambda batches: map(func, text_slices(batches, slice_bytes)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a function to each group. The caller must choose keys that bound the group size."""
    arrow_schema = _prepare_arrow_schema(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups` on `left`, but also pass the matching rows of `right` as the second argument."""
    arrow_schema = _prepare_arrow_schema(left, schema)

    def process_cogroup(left_group, right_group):
        return (
            _to_arrow_table(func(left_group, right_group), arrow_schema)
            if left_group.num_rows
            else arrow_schema.empty_table()
        )

    aliased_right = right.toDF(*right.columns)
    return (
        left.groupBy(*keys)
        .cogroup(aliased_right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, length in zip(
            *find_runs((np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes),
            strict=True,
        ):
            yield batch.slice(start, length)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def limit_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless the session sets its own, since Spark's default suits small rows."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _prepare_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    limit_batch_size(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pydict(dict(columns), schema)
