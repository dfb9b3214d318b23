"""Streaming jobs over profile files.

The stateful jobs keep their state in Parquet tables rather than in Spark's state store. An extract
touches nearly every key of its tenant, which favors a join over per-row lookups. A batch can also be
pre-aggregated before the shuffle, which `dropDuplicates` could not do for a hot email address. The state
is bucketed with one row per key, and a batch reads and rewrites only the buckets that contain its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cohortmill.functions.profiles import (
    RECIPIENT,
    SEGMENT,
    TENANT,
    has_address,
    has_tenant,
    is_active,
)
from cohortmill.operators.assignments import build_segment_lookup
from cohortmill.operators.masks import SegmentMasks
from cohortmill.operators.rulebook import (
    EMPTY_IDS_SQL,
    SEGMENT_SCHEMA,
    Rulebook,
    one_row_per_segment,
)
from cohortmill.runtime import materialize
from cohortmill.sources.schemas import conform_to_schema
from cohortmill.sources.versioned import BucketedSnapshotTable, AppendOnlyTable
from cohortmill.streaming.base import StreamJob

TRAVELER_KEYS = (*TENANT, "traveler_id")
VERSION = (*TRAVELER_KEYS, "updated_at")
VERSION_SCHEMA = (
    "tpid bigint, eapid bigint, traveler_id bigint, updated_at timestamp_ntz"
)
LOOKUP_SCHEMA = """
    extract_date date, tpid bigint, eapid bigint, locale string, email_address string, test_keys string,
    segment_type_id bigint, segment_type_id_concat string
"""


class SegmentLookupStream(StreamJob):
    """Append lookup rows for each new file, partitioned by `extract_date`. The file sink is exactly-once."""

    def __init__(self, spark: SparkSession, root: str, rulebook: Rulebook):
        super().__init__(spark, root)
        self.rulebook = rulebook

    def writer(self, profiles: DataFrame) -> DataStreamWriter:
        lookup = build_segment_lookup(profiles, self.rulebook)
        return (
            lookup.writeStream.format("parquet")
            .partitionBy("extract_date")
            .option("path", f"{self.root}/lookup")
        )

    def read(self) -> DataFrame:
        return conform_to_schema(
            self.spark.read.schema(LOOKUP_SCHEMA).parquet(f"{self.root}/lookup"),
            LOOKUP_SCHEMA,
        )


class CurrentSegmentsStream(StreamJob):
    """Maintain the segments of each traveler's latest profile version, even if versions arrive out of order.

    Rows of the same version may conflict. The version is active only if all its rows are, in which case
    it gets the union of their segments.
    """

    SCHEMA = f"{VERSION_SCHEMA}, active boolean, segment_ids array<bigint>"

    def __init__(self, spark: SparkSession, root: str, rulebook: Rulebook):
        super().__init__(spark, root)
        self.masks = SegmentMasks(rulebook)
        self.table = BucketedSnapshotTable(
            spark, f"{root}/travelers", self.SCHEMA, TRAVELER_KEYS, TENANT
        )

    def writer(self, profiles: DataFrame) -> DataStreamWriter:
        with_masks = self.masks.attach(
            profiles.filter(has_tenant() & F.col("traveler_id").isNotNull())
        )
        projected = with_masks.select(
            *VERSION, is_active().eqNullSafe(True).alias("active"), "mask"
        )
        return projected.writeStream.foreachBatch(self._upsert)

    def read(self) -> DataFrame:
        return self.table.read()

    def _upsert(self, batch: DataFrame, batch_id: int) -> None:
        latest_versions = (
            batch.groupBy(*VERSION)
            .agg(
                F.bool_and("active").alias("active"),
                self.masks.union_agg(F.col("mask")).alias("mask"),
            )
            .groupBy(*TRAVELER_KEYS)
            .agg(F.max(F.struct("updated_at", "active", "mask")).alias("newest"))
            .select(*TRAVELER_KEYS, "newest.*")
        )
        self.table.merge(batch_id, self.masks.with_ids(latest_versions), self._merged)

    @staticmethod
    def _merged(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        state = F.struct("updated_at", "active", "segment_ids")
        old, new = F.col("old"), F.col("new")
        is_same_version = (
            old.isNotNull()
            & new.isNotNull()
            & old["updated_at"].eqNullSafe(new["updated_at"])
        )
        merged = F.struct(
            old["updated_at"].alias("updated_at"),
            (old["active"] & new["active"]).alias("active"),
            F.sort_array(F.array_union(old["segment_ids"], new["segment_ids"])).alias(
                "segment_ids"
            ),
        )
        return (
            existing.select(*TRAVELER_KEYS, state.alias("old"))
            .join(
                incoming.select(*TRAVELER_KEYS, state.alias("new")),
                list(TRAVELER_KEYS),
                "full",
            )
            .select(
                *TRAVELER_KEYS,
                F.when(is_same_version, merged)
                .otherwise(F.greatest(old, new))
                .alias("state"),
            )
            .select(*TRAVELER_KEYS, "state.*")
            .withColumn(
                "segment_ids",
                F.when(F.col("active"), F.col("segment_ids")).otherwise(
                    F.expr(EMPTY_IDS_SQL)
                ),
            )
        )


class SeenSegments:
    """Deduplication state that tracks the segments already seen for each key."""

    def __init__(self, spark: SparkSession, root: str, key_schema: str):
        self.keys = StructType.fromDDL(key_schema).names
        self.table = BucketedSnapshotTable(
            spark, root, f"{key_schema}, segment_ids array<bigint>", self.keys, TENANT
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Remove previously seen ids from each row's `segment_ids` and drop rows with none left."""
        has_segments = F.size("segment_ids") > 0
        df = materialize(df).filter(has_segments)
        if self.table.version < 0:
            return df
        seen = self.table.read_for(df).withColumnRenamed("segment_ids", "seen")
        new_ids = F.coalesce(F.array_except("segment_ids", "seen"), "segment_ids")
        deduplicated = (
            df.join(seen, self.keys, "left")
            .withColumn("segment_ids", new_ids)
            .drop("seen")
        )
        return materialize(deduplicated.filter(has_segments))

    def record(self, batch_id: int, unseen: DataFrame) -> None:
        """Mark segments as seen. Call last in a batch, so a replay finds the same unseen rows or is a no-op."""
        self.table.merge(
            batch_id, unseen.select(*self.keys, "segment_ids"), self._united
        )

    def _united(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        merged_ids = F.flatten(F.collect_list("segment_ids")).alias("segment_ids")
        return existing.unionByName(incoming).groupBy(*self.keys).agg(merged_ids)


class DailyActivityStream(StreamJob):
    """Count profile versions per segment and update date, deduplicating redelivered versions."""

    SCHEMA = f"{SEGMENT_SCHEMA}, update_date date, versions bigint, last_update timestamp_ntz"

    def __init__(self, spark: SparkSession, root: str, rulebook: Rulebook):
        super().__init__(spark, root)
        self.masks = SegmentMasks(rulebook)
        self.counted = SeenSegments(spark, f"{root}/counted", VERSION_SCHEMA)
        self.activity = BucketedSnapshotTable(
            spark, f"{root}/activity", self.SCHEMA, [*TENANT, "update_date"], TENANT
        )

    def writer(self, profiles: DataFrame) -> DataStreamWriter:
        with_masks = self.masks.attach(
            profiles.filter(is_active()).dropna(subset=list(VERSION))
        )
        return with_masks.select(*VERSION, "mask").writeStream.foreachBatch(self._count)

    def read(self) -> DataFrame:
        return self.activity.read()

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        versions = batch.groupBy(*VERSION).agg(
            self.masks.union_agg(F.col("mask")).alias("mask")
        )
        new_versions = self.counted.unseen(self.masks.with_ids(versions).drop("mask"))
        incoming = new_versions.withColumn(
            "update_date", F.col("updated_at").cast("date")
        )
        self.activity.merge(batch_id, incoming, self._added)
        self.counted.record(batch_id, new_versions)

    @staticmethod
    def _added(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        deltas = one_row_per_segment(incoming).withColumns(
            {"versions": F.lit(1), "last_update": F.col("updated_at")}
        )
        return (
            existing.unionByName(deltas.select(*existing.columns))
            .groupBy(*SEGMENT, "update_date")
            .agg(
                F.sum("versions").alias("versions"),
                F.max("last_update").alias("last_update"),
            )
        )


class FirstEntriesStream(StreamJob):
    """Append a trigger row only the first time an email address appears in a segment."""

    def __init__(self, spark: SparkSession, root: str, rulebook: Rulebook):
        super().__init__(spark, root)
        self.masks = SegmentMasks(rulebook)
        self.triggers = AppendOnlyTable(
            spark,
            f"{root}/triggers",
            f"{SEGMENT_SCHEMA}, email_address string, seen_on date",
        )
        self.entered = SeenSegments(
            spark, f"{root}/entered", "tpid bigint, eapid bigint, email_address string"
        )

    def writer(self, profiles: DataFrame) -> DataStreamWriter:
        with_masks = self.masks.attach(
            profiles.filter(is_active() & has_tenant() & has_address())
        )
        projected = with_masks.select(
            *RECIPIENT, F.col("extract_date").alias("seen_on"), "mask"
        )
        return projected.writeStream.foreachBatch(self._append)

    def read(self) -> DataFrame:
        return self.triggers.read()

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        masks, mask = self.masks, F.col("mask")
        preceding_days = (
            Window.partitionBy(*RECIPIENT)
            .orderBy("seen_on")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        first_seen = (
            batch.groupBy(*RECIPIENT, "seen_on")
            .agg(masks.union_agg(mask).alias("mask"))
            .withColumn(
                "mask", masks.difference(mask, masks.union_agg(mask, preceding_days))
            )
        )
        new_entries = self.entered.unseen(
            masks.with_ids(first_seen.filter(masks.size(mask) > 0)).drop("mask")
        )
        self.triggers.add(batch_id, one_row_per_segment(new_entries))
        self.entered.record(batch_id, new_entries)
