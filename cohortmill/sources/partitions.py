"""Write partitioned Parquet tables and overwrite selected partitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from cohortmill.runtime import (
    CONCURRENT_WRITER_CONF,
    run_concurrently,
    create_local_df,
    overridden,
)
from cohortmill.sources.files import Folder


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write a new table partitioned by `keys`. The path must not exist yet."""
    with overridden(df.sparkSession, CONCURRENT_WRITER_CONF):
        df.write.parquet(path, partitionBy=list(keys))


def replace_partitions(
    df: DataFrame, path: str, keys: Sequence[str], partitions: Iterable[Sequence]
) -> None:
    """Overwrite the given partitions with `df`. Partition values must be numbers, dates or plain words.

    Spark replaces partitions only after all rows are written, so `df` may read from the same table.
    Dynamic partition overwrite skips partitions that receive no rows, so those are emptied afterwards.
    """
    spark = df.sparkSession
    table = Folder(spark, path)
    if not table.exists():
        write_partitioned(df, path, keys)
        return
    names = [
        "/".join(f"{key}={value}" for key, value in zip(keys, values, strict=True))
        for values in partitions
    ]
    old_files = {name: table.any_data_file(name) for name in names}
    with overridden(spark, CONCURRENT_WRITER_CONF):
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite", partitionBy=list(keys)
        )
    stale_partitions = [
        name
        for name, old_file in old_files.items()
        if old_file and table.exists(old_file)
    ]
    empty_df = create_local_df(spark, [], df.drop(*keys).schema)
    run_concurrently(spark, lambda name: table.write(name, empty_df), stale_partitions)
