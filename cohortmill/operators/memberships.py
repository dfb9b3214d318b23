"""Daily segment membership and its changes over time.

Profiles are first aggregated to one row per address and day. Downstream steps therefore process
at most one row per day for each address, regardless of how many profiles share it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions.bitsets import Bitsets
from cohortmill.functions.dates import day_array, day_index
from cohortmill.functions.profiles import (
    RECIPIENT,
    SEGMENT,
    has_address,
    has_tenant,
    is_active,
)
from cohortmill.operators.cooccurrence import count_pairs
from cohortmill.operators.deliveries import list_extract_dates
from cohortmill.operators.masks import SegmentMasks
from cohortmill.operators.rulebook import Rulebook

MEMBERSHIP_KEYS = (*SEGMENT, "email_address")


def daily_members(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return one row per day, segment and distinct address with an active profile in that segment."""
    masks = SegmentMasks(rulebook)
    return masks.unfold(masks.members(profiles, "extract_date")).select(
        "extract_date", *MEMBERSHIP_KEYS
    )


def get_daily_address_status(profiles: DataFrame, masks: SegmentMasks) -> DataFrame:
    """Return one row per address and day, with an `active` flag and the combined `mask` of its active rows."""
    return (
        masks.attach(profiles.filter(has_tenant() & has_address()))
        .groupBy("extract_date", *RECIPIENT)
        .agg(
            (F.count_if(is_active()) > 0).alias("active"),
            masks.union_agg(F.when(is_active(), F.col("mask"))).alias("mask"),
        )
    )


def compute_membership_changes(
    profiles: DataFrame, rulebook: Rulebook, days: Sequence[date]
) -> DataFrame:
    """Return segment entries and exits between consecutive dates in `days`, each with its `cause`."""
    return (
        _compute_transitions(profiles, rulebook, days)
        .filter(F.col("day") > 0)
        .select(
            F.get(day_array(days), "day").alias("extract_date"),
            *MEMBERSHIP_KEYS,
            F.when(F.col("entered"), "entered").otherwise("left").alias("change"),
            "cause",
        )
    )


def build_membership_periods(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return memberships as half-open validity intervals. `valid_to` is null for current memberships."""
    days = list_extract_dates(profiles)
    # Entries and exits alternate, so the transition after an entry is its exit.
    exit_day = F.lead("day").over(
        Window.partitionBy(*RECIPIENT, "segment_type_id").orderBy("day")
    )
    return (
        _compute_transitions(profiles, rulebook, days)
        .withColumn("exit_day", exit_day)
        .filter("entered")
        .select(
            *MEMBERSHIP_KEYS,
            F.get(day_array(days), "day").alias("valid_from"),
            F.get(day_array(days), "exit_day").alias("valid_to"),
            (F.coalesce("exit_day", F.lit(len(days))) - F.col("day")).alias(
                "extract_days"
            ),
        )
    )


def compute_retention(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Compute the retention of each segment's daily cohorts on every later day.

    Each membership is aggregated into a bitset of days. Counting co-occurring day pairs then
    yields all cohorts at once and avoids a self-join of members across every pair of days.
    """
    days = list_extract_dates(profiles)
    masks = SegmentMasks(rulebook)
    day_bitsets = Bitsets(len(days))
    addresses_df = (
        masks.members(profiles, "extract_date")
        .select(
            *RECIPIENT,
            "mask",
            day_bitsets.single(day_index(F.col("extract_date"), days)).alias("day"),
        )
        .repartition(*RECIPIENT)
    )
    day_sets_df = (
        masks.unfold(addresses_df)
        .groupBy(*MEMBERSHIP_KEYS)
        .agg(day_bitsets.union_agg(F.col("day")).alias("days"))
    )
    cohorts_df = (
        count_pairs(day_sets_df, SEGMENT, "days")
        .groupBy(*SEGMENT, "first")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("second", "together"))).alias(
                "members_on"
            )
        )
        .select("*", F.posexplode(day_array(days)).alias("later", "later_date"))
        .filter(F.col("later") > F.col("first"))
    )
    return cohorts_df.select(
        *SEGMENT,
        F.get(day_array(days), "first").alias("cohort_date"),
        "later_date",
        F.try_element_at("members_on", "first").alias("cohort_members"),
        F.zeroifnull(F.try_element_at("members_on", "later")).alias("retained"),
    ).withColumn("retention", F.col("retained") / F.col("cohort_members"))


def _compute_transitions(
    profiles: DataFrame, rulebook: Rulebook, days: Sequence[date]
) -> DataFrame:
    """Return all segment entries and exits by `day` index. Members on the first day count as entries."""
    masks = SegmentMasks(rulebook)
    day = F.col("day")
    recipient_window = Window.partitionBy(*RECIPIENT).orderBy("day")
    state = F.struct("active", "mask")
    states_df = (
        get_daily_address_status(profiles, masks)
        .withColumn("day", day_index(F.col("extract_date"), days))
        .select(
            *RECIPIENT,
            day,
            state.alias("today"),
            F.when(
                F.lag(day).over(recipient_window) == day - 1,
                F.lag(state).over(recipient_window),
            ).alias("yesterday"),
            (F.lead(day, default=len(days)).over(recipient_window) > day + 1).alias(
                "gone_tomorrow"
            ),
        )
    )

    def build_transition(
        transition_day: Column, before: Column, after: Column
    ) -> Column:
        return F.struct(
            transition_day.alias("day"), before.alias("before"), after.alias("after")
        )

    today = F.col("today")
    to_absent = F.when(
        F.col("gone_tomorrow"), build_transition(day + 1, today, F.lit(None))
    )
    transitions_df = states_df.select(
        *RECIPIENT,
        F.inline(F.array(build_transition(day, F.col("yesterday"), today), to_absent)),
    )

    before = masks.or_empty(F.col("before.mask"))
    after = masks.or_empty(F.col("after.mask"))
    changed_df = transitions_df.withColumn(
        "mask", masks.symmetric_difference(before, after)
    ).filter(masks.size(F.col("mask")) > 0)
    entered = masks.overlap(after, F.col("bit"))
    nonmember_active = F.when(entered, F.col("before.active")).otherwise(
        F.col("after.active")
    )
    cause = (
        F.when(nonmember_active.isNull(), "absent")
        .when(~nonmember_active, "inactive")
        .otherwise("attributes")
    )
    return masks.unfold(changed_df).select(
        *MEMBERSHIP_KEYS, day, entered.alias("entered"), cause.alias("cause")
    )
