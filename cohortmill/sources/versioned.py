"""Versioned Parquet tables with atomic commits.

Each version is a `version=<n>` folder that is committed once its success marker exists. An interrupted
job leaves earlier versions readable and can use `version` to resume after a restart. A table supports
only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.runtime import create_local_df, materialize
from cohortmill.sources.files import SUCCESS_MARKER, Folder
from cohortmill.sources.schemas import conform_to_schema

BUCKETS_SETTING = "spark.cohortmill.stateBuckets"
BUCKETS = 64


class VersionedTable:
    """Base class for tables stored in numbered version folders."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, root)

    @property
    def version(self) -> int:
        """The latest committed version, or -1 for a new table."""
        return max(map(_parse_partition_number, self._whole_steps()), default=-1)

    def _whole_steps(self) -> list[str]:
        markers = self.folder.matching(f"version=*/{SUCCESS_MARKER}")
        return sorted(
            (marker.partition("/")[0] for marker in markers),
            key=_parse_partition_number,
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.folder.path, paths)
        )


class AppendOnlyTable(VersionedTable):
    """A table in which each version appends rows. Existing rows are immutable."""

    def read(self) -> DataFrame:
        return self._read(self._whole_steps())

    def read_version(self, version: int) -> DataFrame:
        """Read the rows written in a single version."""
        return self._read([f"version={version}"])

    def advance(
        self, version: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the current rows and commit the result, unless `version` is already committed."""
        if version > self.version:
            self.add(version, transform(self.read()))

    def add(self, version: int, df: DataFrame) -> None:
        """Commit `df` without reading the existing rows, unless `version` is already committed."""
        if version > self.version:
            self.folder.write(f"version={version}", conform_to_schema(df, self.schema))


class SnapshotTable(AppendOnlyTable):
    """A table in which each version is a full snapshot.

    The previous snapshot is retained for in-flight readers. Older snapshots are deleted if this
    instance wrote them; those from earlier jobs are left to the storage retention policy.
    """

    def read(self) -> DataFrame:
        return self._read(self._whole_steps()[-1:])

    def advance(
        self, version: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        super().advance(version, transform)
        for expired_path in self._whole_steps()[:-2]:
            self.folder.discard_if_own(expired_path)


class PartitionedSnapshotTable(VersionedTable):
    """A table partitioned by `bucket` number. A merge reads and rewrites only the buckets with incoming rows.

    Each bucket is read from the latest version that wrote it. Older snapshots are retained as in `SnapshotTable`.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, bucket: Column):
        super().__init__(spark, root, schema)
        self._bucket = bucket

    def read(self) -> DataFrame:
        return self._read([paths[-1] for paths in self._states().values()])

    def read_for(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the rows of `df` map to."""
        return self._read(list(self._touched(df).values()))

    def merge(
        self,
        version: int,
        incoming: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Merge incoming rows with the existing rows of their buckets using `merge_fn`. Idempotent per version."""
        latest_version = self.version
        if version <= latest_version:
            return
        incoming = materialize(incoming) if latest_version >= 0 else incoming
        affected_buckets = self._touched(incoming)
        merged = conform_to_schema(
            merge_fn(incoming, self._read(list(affected_buckets.values()))), self.schema
        )
        bucketed = merged.withColumn("bucket", self._bucket).hint("rebalance", "bucket")
        self.folder.write(
            f"version={version}",
            bucketed,
            partition_by="bucket",
            partitions=affected_buckets,
        )
        self._discard_superseded()

    def _touched(self, df: DataFrame) -> dict[int, str]:
        """Return the latest folder of each existing bucket that a row of `df` maps to."""
        bucket_paths = self._states()
        if not bucket_paths:
            return {}
        buckets = (
            df.select(self._bucket.alias("bucket"))
            .filter(F.col("bucket").isin(list(bucket_paths)))
            .distinct()
        )
        return {bucket: bucket_paths[bucket][-1] for (bucket,) in buckets.collect()}

    def _discard_superseded(self) -> None:
        retained_versions = set()
        for paths in self._states().values():
            retained_versions |= {path.partition("/")[0] for path in paths[-2:]}
            for expired_path in paths[:-2]:
                self.folder.discard_if_own(expired_path)
        for version_dir in set(self._whole_steps()[:-2]) - retained_versions:
            self.folder.discard_if_own(version_dir)

    def _states(self) -> dict[int, list[str]]:
        """Return each bucket's folders across committed versions, oldest first."""
        committed_versions = set(self._whole_steps())
        split_paths = (
            path.split("/") for path in self.folder.matching("version=*/bucket=*")
        )
        bucket_paths: dict[int, list[str]] = {}
        for version_dir, bucket_dir in sorted(
            split_paths, key=lambda parts: _parse_partition_number(parts[0])
        ):
            if version_dir in committed_versions:
                bucket_paths.setdefault(_parse_partition_number(bucket_dir), []).append(
                    f"{version_dir}/{bucket_dir}"
                )
        return bucket_paths


class BucketedSnapshotTable(PartitionedSnapshotTable):
    """A `PartitionedSnapshotTable` bucketed by a hash of `keys`.

    The number of `buckets` is persisted when the table is created and is fixed from then on. Rows with
    the same `group` map to one eighth of the buckets: enough to spread a large group, but few enough
    that a delivery for one group leaves most of the table untouched.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        group: Sequence[str] = (),
        buckets: int | None = None,
    ):
        folder = Folder(spark, root)
        if not folder.matching("buckets=*"):
            folder.mark_whole(
                f"buckets={buckets or int(spark.conf.get(BUCKETS_SETTING, str(BUCKETS)))}"
            )
        (self.buckets,) = map(_parse_partition_number, folder.matching("buckets=*"))
        bucket = F.pmod(F.xxhash64(*keys), F.lit(self.buckets))
        if group:
            group_offset = F.pmod(F.xxhash64(*group), F.lit(self.buckets))
            bucket = (group_offset + bucket % max(self.buckets // 8, 1)) % self.buckets
        super().__init__(spark, root, schema, bucket)


def _parse_partition_number(folder_name: str) -> int:
    return int(folder_name.partition("=")[2])
