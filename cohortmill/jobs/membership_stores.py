"""Storage and correction of daily memberships, along with their change feeds and sketches.

Each store is partitioned to minimize rewrites: by day for opt-out purges and by segment for rule
releases. Both operations can be rerun after an interruption to complete the remaining work.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.profiles import SEGMENT, normalized_address
from cohortmill.operators.addresses import get_latest_consent
from cohortmill.operators.deliveries import MAX_DAYS, list_extract_dates
from cohortmill.operators.joins import broadcast_if_small
from cohortmill.operators.memberships import (
    MEMBERSHIP_KEYS,
    daily_members,
    compute_membership_changes,
)
from cohortmill.operators.rulebook import SEGMENT_SCHEMA, Rulebook, Segment
from cohortmill.operators.sketches import build_address_sketches
from cohortmill.runtime import collect_bounded, create_local_df, overridden
from cohortmill.sources.audit_log import ParquetLog
from cohortmill.sources.partitions import replace_partitions

MEMBERSHIP_SCHEMA = f"extract_date date, {SEGMENT_SCHEMA}, email_address string"
PURGE_SCHEMA = "extract_date date, deleted_rows bigint"

# Writing a folder per segment is slow relative to the data size, so keep AQE from coalescing small partitions.
SMALL_PARTITION_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


class MembershipsByDay:
    """Memberships partitioned by day, with support for purging opted-out addresses."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/memberships"
        self.purge_log = ParquetLog(
            spark, f"{root}/purges", f"{PURGE_SCHEMA}, purged_at timestamp"
        )

    def write(self, profiles_df: DataFrame, rulebook: Rulebook) -> None:
        """Write daily memberships, overwriting the partitions for the extract dates in `profiles_df`."""
        _overwrite_day_partitions(
            daily_members(profiles_df, rulebook),
            self.path,
            list_extract_dates(profiles_df),
        )

    def purge_opt_outs(self, profiles_df: DataFrame) -> dict[date, int]:
        """Delete addresses whose latest consent in `profiles_df` is an opt-out, across all days and tenants.

        Only affected partitions are rewritten. The deleted row count per day is logged and returned.
        """
        consent_df = get_latest_consent(profiles_df).select(
            "folded_address", "opted_out"
        )
        opted_out_df = broadcast_if_small(consent_df.filter("opted_out"))
        flagged_df = (
            self.read()
            .withColumn("folded_address", normalized_address())
            .join(opted_out_df, "folded_address", "left")
        )
        daily_counts_df = flagged_df.groupBy("extract_date").agg(F.count("opted_out"))
        deleted_counts = dict(collect_bounded(daily_counts_df, MAX_DAYS, "days"))
        affected_days = [day for day, row_count in deleted_counts.items() if row_count]
        if affected_days:
            retained_df = flagged_df.filter(
                F.col("extract_date").isin(affected_days) & F.col("opted_out").isNull()
            )
            _overwrite_day_partitions(
                retained_df.select("extract_date", *MEMBERSHIP_KEYS),
                self.path,
                affected_days,
            )
        log_df = create_local_df(self.spark, deleted_counts.items(), PURGE_SCHEMA)
        self.purge_log.append(
            log_df.withColumn("purged_at", F.current_timestamp()).coalesce(1)
        )
        return deleted_counts

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(MEMBERSHIP_SCHEMA)
            .parquet(self.path)
            .select("extract_date", *MEMBERSHIP_KEYS)
        )


class MembershipsBySegment:
    """Daily memberships partitioned by segment, so a rule release rewrites only the changed segments."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/memberships"

    def write(self, profiles_df: DataFrame, rulebook: Rulebook) -> None:
        """Write memberships for every segment in the rulebook."""
        self._replace(profiles_df, rulebook, rulebook.predicates, refreshed=False)

    def refresh(
        self, profiles_df: DataFrame, old_rulebook: Rulebook, new_rulebook: Rulebook
    ) -> set[Segment]:
        """Recompute and return only the changed segments of a store written with `old_rulebook`."""
        changed_segments = {
            segment
            for segment, change in old_rulebook.changes_to(new_rulebook).items()
            if change != "same"
        }
        if changed_segments:
            self._replace(
                profiles_df,
                new_rulebook.only(lambda rule: rule.segment in changed_segments),
                changed_segments,
                refreshed=True,
            )
        return changed_segments

    def read(self) -> DataFrame:
        memberships_df = self.spark.read.schema(
            f"{MEMBERSHIP_SCHEMA}, refreshed boolean"
        ).parquet(self.path)
        return memberships_df.select("extract_date", *MEMBERSHIP_KEYS, "refreshed")

    def _replace(
        self,
        profiles_df: DataFrame,
        rulebook: Rulebook,
        segments: Iterable[Segment],
        refreshed: bool,
    ) -> None:
        # Rebalance so that small segments produce one file each and large ones are split across tasks.
        memberships_df = daily_members(profiles_df, rulebook).hint(
            "rebalance", *SEGMENT
        )
        with overridden(self.spark, SMALL_PARTITION_CONF):
            replace_partitions(
                memberships_df.withColumn("refreshed", F.lit(refreshed)),
                self.path,
                SEGMENT,
                segments,
            )


def publish_changes(profiles_df: DataFrame, rulebook: Rulebook, path: str) -> DataFrame:
    """Write segment entries and exits partitioned by day, and return the stored change feed.

    The first day in `profiles_df` is only a baseline, so a daily job should pass yesterday and today.
    """
    days = list_extract_dates(profiles_df)
    return _overwrite_day_partitions(
        compute_membership_changes(profiles_df, rulebook, days), path, days[1:]
    )


def store_daily_sketches(
    profiles_df: DataFrame, rulebook: Rulebook, path: str
) -> DataFrame:
    """Write a membership sketch per segment and extract date, and return the sketches for all stored days."""
    return _overwrite_day_partitions(
        build_address_sketches(profiles_df, rulebook, "extract_date"),
        path,
        list_extract_dates(profiles_df),
    )


def _overwrite_day_partitions(
    df: DataFrame, path: str, days: Iterable[date]
) -> DataFrame:
    replace_partitions(df, path, ["extract_date"], [(day,) for day in days])
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
