"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortmill.runtime import CONCURRENT_WRITER_CONF, materialize, overridden
from cohortmill.sources.versioned import SnapshotTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under `root`. Neither is valid without the other.

    None of the jobs sets a watermark: extracts redeliver year-old versions and logs are
    backfilled, so late data must never be dropped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the job's transformation and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output as of the last completed batch."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the streaming query. `trigger` is passed to Spark, e.g. `processingTime="1 hour"`."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the output."""
        with overridden(self.spark, CONCURRENT_WRITER_CONF):
            query = self.start(*streams, availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self.read()


class SummaryStream(StreamJob):
    """A running aggregate over low-cardinality `KEYS`, held in Spark's state store and upserted into a table."""

    KEYS: ClassVar[tuple[str, ...]]
    SCHEMA: ClassVar[str]

    # The state partition count is fixed for the life of a checkpoint. Rows are pre-aggregated, so a few are
    # enough; a cluster's shuffle partition count would create thousands of empty state stores.
    STATE_PARTITIONS = 8

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = SnapshotTable(spark, f"{root}/summary", self.SCHEMA)

    @abstractmethod
    def summary(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per combination of `KEYS`."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.summary(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        with overridden(
            self.spark, {"spark.sql.shuffle.partitions": str(self.STATE_PARTITIONS)}
        ):
            return super().start(*streams, **trigger)

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        # A stateful batch must be materialized even on replay, or its state is not committed.
        updates, keys = materialize(updates), list(self.KEYS)
        self.table.advance(
            batch_id,
            lambda existing: existing.join(updates, keys, "left_anti").unionByName(
                updates
            ),
        )
