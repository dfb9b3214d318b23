"""Plans that run the streaming jobs until all available input files are processed.

Rerunning a plan with the same `output` resumes the stream and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmill.operators.campaigns import MailLayouts
from cohortmill.plans.inputs import rules
from cohortmill.runtime import new_scratch_path
from cohortmill.sources.catalog import Catalog, Tables
from cohortmill.streaming.monitors import (
    LoyaltyTriggersStream,
    NewestLoadStream,
    UnfinishedRunsStream,
)
from cohortmill.streaming.profiles import (
    CurrentSegmentsStream,
    DailyActivityStream,
    FirstEntriesStream,
    SegmentLookupStream,
)


def stream_segment_lookup(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Assign segments to profile files as they land, appending each lookup row exactly once."""
    job = SegmentLookupStream(
        spark, output or new_scratch_path(spark, "lookup-stream"), rules(spark, tables)
    )
    return job.catch_up(Catalog.of(spark, tables).stream("traveler_profiles"))


def stream_current_segments(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Maintain each traveler's current segments, handling out-of-order profile versions."""
    job = CurrentSegmentsStream(
        spark,
        output or new_scratch_path(spark, "current-segments"),
        rules(spark, tables),
    )
    return job.catch_up(Catalog.of(spark, tables).stream("traveler_profiles"))


def stream_segment_daily_activity(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Count profile updates per segment and event date, deduplicating redelivered versions."""
    job = DailyActivityStream(
        spark, output or new_scratch_path(spark, "daily-activity"), rules(spark, tables)
    )
    return job.catch_up(Catalog.of(spark, tables).stream("traveler_profiles"))


def stream_segment_first_entries(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Emit one trigger when an address first enters a segment, to avoid duplicate welcome emails."""
    job = FirstEntriesStream(
        spark, output or new_scratch_path(spark, "first-entries"), rules(spark, tables)
    )
    return job.catch_up(Catalog.of(spark, tables).stream("traveler_profiles"))


def stream_newest_load(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Stream the central log to track each upstream job's latest completed load and subsequent failures."""
    job = NewestLoadStream(spark, output or new_scratch_path(spark, "newest-loads"))
    return job.catch_up(Catalog.of(spark, tables).stream("central_log"))


def stream_unfinished_runs(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Stream both logs to detect runs that logged no completion within two hours of starting."""
    catalog = Catalog.of(spark, tables)
    job = UnfinishedRunsStream(
        spark, output or new_scratch_path(spark, "unfinished-runs")
    )
    return job.catch_up(
        catalog.stream("process_details_log"), catalog.stream("central_log")
    )


def stream_loyalty_triggers(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Stream campaign definitions to track the segments the loyalty job must compute per tenant and launch date."""
    catalog = Catalog.of(spark, tables)
    job = LoyaltyTriggersStream(
        spark,
        output or new_scratch_path(spark, "loyalty-triggers"),
        MailLayouts.of(catalog),
    )
    return job.catch_up(catalog.stream("campaign_definition"))
