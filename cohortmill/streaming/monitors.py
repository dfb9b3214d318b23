"""Streaming jobs that monitor logs and campaigns for the nightly jobs and their operators."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortmill.functions.dates import seconds_between
from cohortmill.functions.profiles import TENANT
from cohortmill.operators.campaigns import (
    LAYOUT_KEYS,
    MailLayouts,
    is_published,
    is_statement,
)
from cohortmill.operators.deliveries import is_complete, is_load
from cohortmill.operators.joins import broadcast_if_small, join_lookup
from cohortmill.runtime import materialize
from cohortmill.sources.audit_log import FAILED, MAIN_SOURCE, PARAMETERS_OK
from cohortmill.sources.versioned import PartitionedSnapshotTable
from cohortmill.streaming.base import StreamJob, SummaryStream


class NewestLoadStream(SummaryStream):
    """Track each upstream job's latest completed load and whether the job has failed since."""

    KEYS = ("source_id",)
    SCHEMA = """
        source_id bigint, log_id bigint, start_date timestamp_ntz, file_path string,
        last_failure timestamp_ntz, failing boolean
    """

    def summary(self, central_log: DataFrame) -> DataFrame:
        start = F.col("start_date")
        last_failure = F.col("last_failure")
        return (
            central_log.filter(is_load())
            .groupBy("source_id")
            .agg(
                F.max(
                    F.when(is_complete(), F.struct(start, "log_id", "file_path"))
                ).alias("newest"),
                F.max(F.when(F.col("status") == FAILED, start)).alias("last_failure"),
            )
            .select("source_id", "newest.*", last_failure)
            .withColumn(
                "failing",
                last_failure.isNotNull() & (start.isNull() | (start < last_failure)),
            )
        )


class UnfinishedRunsStream(StreamJob):
    """Track started runs with no completion by `due_at`. Callers should alert once that deadline has passed.

    A stream-stream join would need a watermark, which drops late rows and delays the most recent starts.
    Instead, time is split into tumbling windows (slots) of length `timeout`, and only the first and last
    completion of each slot are stored. If any completion matches a start, so does the last one in its slot
    or the first one in the next, so two comparisons suffice however often the process runs.

    Slots and open runs are partitioned by period, and a batch touches only the periods of its own rows,
    however late they arrive.
    """

    SLOTS_PER_PERIOD = 84

    def __init__(
        self, spark: SparkSession, root: str, timeout: timedelta = timedelta(hours=2)
    ):
        super().__init__(spark, root)
        self.patience = timeout
        slots_schema = (
            "source_id bigint, slot bigint, first timestamp_ntz, last timestamp_ntz"
        )
        runs_schema = "source_id bigint, slot bigint, start_date timestamp_ntz, due_at timestamp_ntz"
        period = F.floor(F.col("slot") / self.SLOTS_PER_PERIOD)
        self.slots = PartitionedSnapshotTable(
            spark, f"{root}/completions", slots_schema, period
        )
        self.open_runs = PartitionedSnapshotTable(
            spark, f"{root}/unfinished", runs_schema, period
        )

    def writer(self, detail_log: DataFrame, central_log: DataFrame) -> DataStreamWriter:
        is_main_job = F.col("source_name") == MAIN_SOURCE
        starts = detail_log.filter(
            is_main_job & (F.col("status") == PARAMETERS_OK)
        ).select("source_id", "start_date")
        ends = central_log.filter(is_main_job & is_complete()).select(
            "source_id", "end_date"
        )
        events = starts.dropna().unionByName(ends.dropna(), allowMissingColumns=True)
        return events.writeStream.foreachBatch(self._update)

    def read(self) -> DataFrame:
        return self.open_runs.read().drop("slot")

    def _update(self, events: DataFrame, batch_id: int) -> None:
        events = materialize(
            events.withColumn("slot", self._slot(F.coalesce("start_date", "end_date")))
        )
        ends = events.filter(F.col("end_date").isNotNull())
        self.slots.merge(batch_id, ends, self._with_completions)
        # A completion can also match runs that started in the previous slot.
        self.open_runs.merge(
            batch_id,
            events.union(ends.withColumn("slot", F.col("slot") - 1)),
            self._still_open,
        )

    @staticmethod
    def _with_completions(ends: DataFrame, slots: DataFrame) -> DataFrame:
        end = F.col("end_date")
        return (
            slots.unionByName(
                ends.select("source_id", "slot", end.alias("first"), end.alias("last"))
            )
            .groupBy("source_id", "slot")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )

    def _still_open(self, events: DataFrame, open_runs: DataFrame) -> DataFrame:
        slot = F.col("slot")
        start = F.col("start_date")
        deadline = F.col("due_at")
        new_runs = (
            events.filter(start.isNotNull())
            .withColumn("due_at", start + self.patience)
            .drop("end_date")
        )
        starts = materialize(open_runs.unionByName(new_runs).distinct())
        starts = starts.withColumn("slot", F.explode(F.array(slot, slot + 1)))
        completed_on_time = F.col("first").between(start, deadline) | F.col(
            "last"
        ).between(start, deadline)
        return (
            join_lookup(
                starts, self.slots.read_for(starts), ["source_id", "slot"], "left"
            )
            .groupBy("source_id", start, deadline)
            .agg(
                F.min(slot).alias("slot"),
                F.count_if(completed_on_time).alias("answers"),
            )
            .filter(F.col("answers") == 0)
        )

    def _slot(self, timestamp: Column) -> Column:
        epoch_seconds = seconds_between(
            F.lit("1970-01-01").cast("timestamp_ntz"), timestamp
        )
        return F.floor(
            F.floor(epoch_seconds) / int(self.patience.total_seconds())
        ).cast("bigint")


class LoyaltyTriggersStream(SummaryStream):
    """Track the segments required by published statement campaigns, per tenant and launch date."""

    KEYS = (*TENANT, "launch_date")
    SCHEMA = "tpid bigint, eapid bigint, launch_date date, campaigns bigint, segment_ids array<bigint>"

    def __init__(self, spark: SparkSession, root: str, layouts: MailLayouts):
        super().__init__(spark, root)
        self.layouts = layouts

    def summary(self, campaigns: DataFrame) -> DataFrame:
        segments = (
            self.layouts.chains()
            .groupBy(*LAYOUT_KEYS)
            .agg(F.collect_set("segment_type_id").alias("reached"))
        )
        return (
            campaigns.filter(
                is_statement() & is_published() & F.col("launch_date").isNotNull()
            )
            .join(broadcast_if_small(segments), list(LAYOUT_KEYS))
            .select(
                *self.KEYS, F.posexplode("reached").alias("position", "segment_type_id")
            )
            .groupBy(*self.KEYS)
            .agg(
                F.count_if(F.col("position") == 0).alias("campaigns"),
                F.sort_array(F.collect_set("segment_type_id")).alias("segment_ids"),
            )
        )
