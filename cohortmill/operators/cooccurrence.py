"""Count co-occurrences of bitset positions without exploding rows into pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_pairs(df: DataFrame, keys: Sequence[str], bitset_col: str) -> DataFrame:
    """Count the rows (`together`) with both bits set for each position pair `first` <= `second`, grouped by `keys`.

    Identical bitsets are pre-aggregated before the shuffle, then distributed across all tasks regardless of key.
    Pairs that never occur are omitted; keys must not be null.
    """
    return count_weighted_pairs(df.groupBy(*keys, bitset_col).count(), keys, bitset_col)


def count_weighted_pairs(
    df: DataFrame, keys: Sequence[str], bitset_col: str
) -> DataFrame:
    """Count pairs like `count_pairs`, weighting each row by its `count` column.

    Each task computes the weighted Gram matrix of its binary rows and Spark sums the partial results,
    whose size depends only on the number of bit positions.
    """
    keys = list(keys)
    word_cols = df.schema[bitset_col].dataType.names

    def count_batch_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = np.ascontiguousarray(batch[word_cols].to_numpy("<i8")).view(
                np.uint8
            )
            weights = batch["count"].to_numpy(np.float64)
            group_results = []
            for row_indices in batch.groupby(keys).indices.values():
                bits = np.unpackbits(packed[row_indices], axis=1, bitorder="little")
                positions = np.flatnonzero(bits.any(axis=0))
                matrix = bits[:, positions].astype(np.float64)
                product = np.triu(
                    matrix.T @ (matrix * weights[row_indices, None])
                ).astype(np.int64)
                i, j = np.nonzero(product)
                group_results.append(
                    (
                        np.full(len(i), row_indices[0]),
                        positions[i],
                        positions[j],
                        product[i, j],
                    )
                )
            if group_results:
                key_indices, first, second, counts = map(
                    np.concatenate, zip(*group_results, strict=True)
                )
                yield batch[keys].iloc[key_indices].assign(
                    first=first, second=second, together=counts
                )

    flattened = df.select(*keys, f"{bitset_col}.*", "count").sortWithinPartitions(*keys)
    key_schema = ", ".join(f"{name} {dtype}" for name, dtype in df.select(*keys).dtypes)
    partial_counts = flattened.mapInPandas(
        count_batch_pairs, f"{key_schema}, first int, second int, together bigint"
    )
    return partial_counts.groupBy(*keys, "first", "second").agg(
        F.sum("together").alias("together")
    )
