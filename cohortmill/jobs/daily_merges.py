"""Tables updated incrementally by merging daily extracts.

Each day produces one snapshot table version, so an interrupted merge leaves the previous version
readable. A marker is written for each merged day, so a restarted job merges only the missing days.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.profiles import RECIPIENT
from cohortmill.operators.deliveries import list_extract_dates
from cohortmill.operators.masks import SegmentMasks
from cohortmill.operators.memberships import MEMBERSHIP_KEYS, get_daily_address_status
from cohortmill.operators.rulebook import Rulebook
from cohortmill.sources.partitions import write_partitioned
from cohortmill.sources.versioned import SnapshotTable


class LateExtractError(ValueError):
    """Raised when an extract cannot be merged because later days have already been merged."""


class CurrentMemberships:
    """Current segment memberships with their start and last confirmation dates.

    The table stores one row per address with a map of its segments. This makes each merge a
    one-to-one join over far fewer rows than storing one row per membership would require.
    """

    SCHEMA = "tpid bigint, eapid bigint, email_address string, since map<bigint,date>, confirmed_on date"

    def __init__(self, spark: SparkSession, root: str):
        self.table = SnapshotTable(spark, root, self.SCHEMA)

    def merge(self, profiles_df: DataFrame, rulebook: Rulebook) -> list[date]:
        """Merge pending extracts and return their dates.

        Days must be merged in ascending order. If an unmerged day precedes the last merged one,
        `LateExtractError` is raised after the newer days are merged. Exclude that day or rebuild the table.
        """
        latest_version = self.table.version
        if latest_version >= 0:
            # The previous job may have stopped between committing this version and writing its marker.
            _mark_merged(
                self.table, datetime.strptime(str(latest_version)[:8], "%Y%m%d").date()
            )
        unmerged_days = _get_unmerged_days(self.table, profiles_df)
        days = [day for day in unmerged_days if _version_for_day(day) > latest_version]
        if days:
            self._merge_days(days, profiles_df, rulebook)
        if late_days := [str(day) for day in unmerged_days if day not in days]:
            raise LateExtractError(
                f"later days were merged before {', '.join(late_days)} arrived"
            )
        return days

    def read(self) -> DataFrame:
        """Return one row per segment and member."""
        exploded_df = self.table.read().select(
            "*", F.explode("since").alias("segment_type_id", "member_since")
        )
        return exploded_df.select(*MEMBERSHIP_KEYS, "member_since", "confirmed_on")

    def _merge_days(
        self, days: list[date], profiles_df: DataFrame, rulebook: Rulebook
    ) -> None:
        """Evaluate the rules once for all days, stage the results, then merge each day in order."""
        masks = SegmentMasks(rulebook)
        updates_df = masks.with_ids(
            get_daily_address_status(
                profiles_df.filter(F.col("extract_date") >= days[0]), masks
            )
        )
        updates_df = updates_df.select(*RECIPIENT, "segment_ids", "extract_date")
        with self.table.folder.staging() as staging:
            write_partitioned(
                updates_df, self.table.folder.path(staging), ["extract_date"]
            )
            staged_df = self.table.spark.read.schema(updates_df.schema).parquet(
                self.table.folder.path(staging)
            )
            for day in days:
                self.table.advance(
                    _version_for_day(day),
                    partial(
                        self._merged, staged_df.filter(F.col("extract_date") == day)
                    ),
                )
                _mark_merged(self.table, day)

    @staticmethod
    def _merged(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Replace the segments of each incoming address, preserving start dates for continuing memberships."""
        start_dates = F.transform(
            "segment_ids",
            lambda segment_id: F.coalesce(
                F.try_element_at("since", segment_id), "extract_date"
            ),
        )
        merged_df = existing_df.join(updates_df, list(RECIPIENT), "full").select(
            *RECIPIENT,
            F.coalesce(F.map_from_arrays("segment_ids", start_dates), "since").alias(
                "since"
            ),
            F.coalesce("extract_date", "confirmed_on").alias("confirmed_on"),
            "segment_ids",
        )
        return merged_df.filter(
            F.col("segment_ids").isNull() | (F.size("segment_ids") > 0)
        )


class LatestProfiles:
    """The latest profile for each traveler. Late-arriving rows never overwrite newer ones."""

    # Compare versions by these columns in order, with nulls lowest, to break ties deterministically.
    VERSION = (
        "updated_at",
        "extract_date",
        "mer_status",
        "email_address",
        "e_member_tier_id",
        "spend_12m",
    )
    SCHEMA = """
        traveler_id bigint, updated_at timestamp_ntz, extract_date date, mer_status int, email_address string,
        e_member_tier_id int, spend_12m decimal(12,2), first_seen date, last_seen date
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = SnapshotTable(spark, root, self.SCHEMA)

    def merge(self, profiles_df: DataFrame) -> list[date]:
        """Merge pending extracts and return their dates. Merges are idempotent and order-independent."""
        days = _get_unmerged_days(self.table, profiles_df)
        for day in days:
            self.merge_rows(profiles_df.filter(F.col("extract_date") == day))
            _mark_merged(self.table, day)
        return days

    def merge_rows(self, profiles_df: DataFrame) -> None:
        """Upsert rows regardless of extract date, such as a redelivery for an already merged day."""
        self.table.advance(self.table.version + 1, partial(self._merged, profiles_df))

    def read(self) -> DataFrame:
        return self.table.read()

    @classmethod
    def _merged(cls, updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        seen_date_columns = dict.fromkeys(
            ["first_seen", "last_seen"], F.col("extract_date")
        )
        valid_updates_df = (
            updates_df.filter(F.col("traveler_id").isNotNull())
            .withColumns(seen_date_columns)
            .select(*existing_df.columns)
        )
        return (
            existing_df.unionByName(valid_updates_df)
            .groupBy("traveler_id")
            .agg(
                F.max(F.struct(*cls.VERSION)).alias("newest"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .select("traveler_id", "newest.*", "first_seen", "last_seen")
        )


def _version_for_day(day: date) -> int:
    """Return the snapshot version for a day: `yyyyMMdd` plus four digits reserved for later corrections."""
    return int(f"{day:%Y%m%d}0000")


def _get_unmerged_days(table: SnapshotTable, profiles_df: DataFrame) -> list[date]:
    merge_markers = table.folder.matching("merged/*")
    return [
        day
        for day in list_extract_dates(profiles_df)
        if f"merged/{day}" not in merge_markers
    ]


def _mark_merged(table: SnapshotTable, day: date) -> None:
    table.folder.mark_whole(f"merged/{day}")
