"""Skew-resistant window operations that avoid processing all rows of a key in one task.

Rows are range-partitioned by (key, order) into blocks of similar size, so a hot key spans many blocks.
One window runs within each block. A second window, over one summary row per key and block, carries
over the state from preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.operators.joins import join_lookup
from cohortmill.runtime import materialize


def fill_nulls_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    backward: bool = False,
) -> DataFrame:
    """Forward-fill nulls in `value_column` within each key, or backward-fill them if `backward` is set.

    `order_by` must uniquely order the rows of a key. Rows with a null key are left unchanged.
    """
    blocks = _assign_range_blocks(df, key, *order_by)
    direction, boundary_agg = (F.desc, F.min_by) if backward else (F.asc, F.max_by)
    non_null_position = F.when(F.col(value_column).isNotNull(), F.struct(*order_by))
    summaries = blocks.groupBy(key, "_block").agg(
        boundary_agg(value_column, non_null_position).alias("_edge")
    )
    prior_blocks_window = (
        Window.partitionBy(key)
        .orderBy(direction("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = summaries.select(
        key,
        "_block",
        F.last("_edge", ignorenulls=True).over(prior_blocks_window).alias("_carried"),
    )

    block_window = Window.partitionBy(key, "_block").orderBy(*map(direction, order_by))
    last_non_null = F.last(value_column, ignorenulls=True).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = F.when(F.col(key).isNull(), F.col(value_column)).otherwise(
        F.coalesce(last_non_null, "_carried")
    )
    return (
        blocks.join(carryover, [key, "_block"], "left")
        .withColumn(value_column, filled)
        .select(*df.columns)
    )


def with_preceding_values(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    count: int,
    output_column: str,
) -> DataFrame:
    """Add an array of up to `count` preceding values within the key, oldest first. `value_column` must be non-null."""
    block_window = Window.partitionBy(key, "_block").orderBy(*order_by)
    blocks = _assign_range_blocks(df, key, *order_by)
    reverse_row_number = F.row_number().over(
        Window.partitionBy(key, "_block").orderBy(*map(F.desc, order_by))
    )
    block_tails = (
        blocks.withColumn("_from_end", reverse_row_number)
        .filter(F.col("_from_end") <= count)
        .groupBy(key, "_block")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("_from_end", value_column)), asc=False
            )[value_column].alias("_tail")
        )
    )
    # Every block has at least one row, so a lookback of `count` blocks is sufficient.
    prior_blocks_window = (
        Window.partitionBy(key).orderBy("_block").rowsBetween(-count, -1)
    )
    carryover = _array_tail(
        F.flatten(F.collect_list("_tail").over(prior_blocks_window)), count
    )
    joined = blocks.join(
        block_tails.select(key, "_block", carryover.alias("_carried")), [key, "_block"]
    )
    lagged_values = F.array_compact(
        F.array(
            *[
                F.lag(value_column, offset).over(block_window)
                for offset in range(count, 0, -1)
            ]
        )
    )
    return joined.select(
        *df.columns,
        _array_tail(F.concat("_carried", lagged_values), count).alias(output_column),
    )


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_column: str,
) -> DataFrame:
    """Add a zero-based row index per key, or a global index if `keys` is empty. Keys must be non-null."""
    blocks = _assign_range_blocks(df, *keys, *order_by)
    block_keys = [*keys, "_block"]
    block_offset = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_block")
    ) - F.col("count")
    offsets = (
        blocks.groupBy(*block_keys)
        .count()
        .select(*block_keys, block_offset.alias("_before"))
    )
    row_index = (
        F.col("_before")
        + F.row_number().over(Window.partitionBy(*block_keys).orderBy(*order_by))
        - 1
    )
    return join_lookup(blocks, offsets, block_keys).select(
        *df.columns, row_index.alias(output_column)
    )


def _assign_range_blocks(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add the range partition id as `_block`. Boundaries are sampled, so materialize the result to keep it stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )


def _array_tail(values: Column, count: int) -> Column:
    return F.reverse(F.slice(F.reverse(values), 1, count))
