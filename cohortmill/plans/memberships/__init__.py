"""Plans for persisting, updating and tracking the segment memberships of email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmill.jobs.daily_merges import CurrentMemberships
from cohortmill.jobs.membership_stores import (
    MembershipsByDay,
    MembershipsBySegment,
    publish_changes,
)
from cohortmill.operators import assignments, holdout, memberships
from cohortmill.plans.inputs import load_profiles_and_rules, rules
from cohortmill.runtime import new_scratch_path
from cohortmill.sources.catalog import Tables


def segment_lookup_upsert(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Upsert the daily extracts in date order into the current memberships table and return it."""
    table = CurrentMemberships(
        spark, output or new_scratch_path(spark, "current-memberships")
    )
    table.merge(*load_profiles_and_rules(spark, tables))
    return table.read()


def opt_out_purge(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write memberships for all days, purge opted-out addresses and return the remaining rows."""
    profiles_df, rulebook = load_profiles_and_rules(spark, tables)
    store = MembershipsByDay(
        spark, output or new_scratch_path(spark, "memberships-by-day")
    )
    store.write(profiles_df, rulebook)
    store.purge_opt_outs(profiles_df)
    return store.read()


def rule_change_refresh(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write memberships using the prod rules, refresh them with the dev rules and return the result."""
    profiles_df, rulebook = load_profiles_and_rules(spark, tables)
    store = MembershipsBySegment(
        spark, output or new_scratch_path(spark, "memberships-by-segment")
    )
    store.write(profiles_df, rulebook)
    store.refresh(profiles_df, rulebook, rules(spark, tables, "dev"))
    return store.read()


def segment_membership_changes(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write and return the daily change feed of addresses that entered or left each segment."""
    return publish_changes(
        *load_profiles_and_rules(spark, tables),
        output or new_scratch_path(spark, "membership-changes"),
    )


def segment_membership_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build membership validity intervals for point-in-time lookups."""
    return memberships.build_membership_periods(*load_profiles_and_rules(spark, tables))


def segment_retention(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each daily cohort's retention rate on later days, showing how fast a lookup goes stale."""
    return memberships.compute_retention(*load_profiles_and_rules(spark, tables))


def exclusive_segment_assignment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Assign each address to its most specific segment to produce mutually exclusive audiences."""
    return assignments.assign_most_specific_segments(
        *load_profiles_and_rules(spark, tables)
    )


def segment_holdout_split(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each segment's members with a reproducible random 10% marked as the control group."""
    return holdout.assign_holdout(*load_profiles_and_rules(spark, tables))
