"""Segment assignments per profile and per address, in the formats that email senders expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions.id_lists import join_ids
from cohortmill.functions.profiles import (
    RECIPIENT,
    SEGMENT,
    TENANT,
    has_address,
    has_tenant,
    is_active,
)
from cohortmill.functions.rule_text import POINT_BALANCE
from cohortmill.operators.joins import join_lookup
from cohortmill.operators.masks import SegmentMasks
from cohortmill.operators.rulebook import Rulebook, one_row_per_segment
from cohortmill.runtime import materialize


def with_segments(
    profiles: DataFrame, rulebook: Rulebook, tenant_keys: Sequence[str] = TENANT
) -> DataFrame:
    """Add each row's segments as an array (`segment_ids`) and as a string (`segment_type_id_concat`)."""
    return rulebook.assign(profiles, tenant_keys).withColumn(
        "segment_type_id_concat", join_ids(F.col("segment_ids"))
    )


def build_profile_segment_sets(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return one row per active profile with its segment set, which may be empty."""
    assigned = with_segments(profiles.filter(is_active()), rulebook)
    return assigned.select(
        "extract_date", *RECIPIENT, "test_keys", "segment_ids", "segment_type_id_concat"
    )


def build_segment_lookup(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return one row per active profile and matching segment of its own tenant. Also supports streaming input."""
    memberships = one_row_per_segment(
        with_segments(profiles.filter(is_active()), rulebook)
    )
    return memberships.select(
        "extract_date",
        *TENANT,
        "locale",
        "email_address",
        "test_keys",
        "segment_type_id",
        "segment_type_id_concat",
    )


def build_address_segment_sets(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return the union and intersection of the active rows' segment sets per extract date and recipient."""
    masks = SegmentMasks(rulebook)
    addresses = (
        masks.attach(profiles.filter(is_active() & has_tenant() & has_address()))
        .groupBy("extract_date", *RECIPIENT)
        .agg(
            F.count("*").alias("profile_rows"),
            masks.union_agg(F.col("mask")).alias("in_any"),
            masks.intersection_agg(F.col("mask")).alias("in_all"),
        )
    )
    with_segment_ids = masks.with_ids(
        masks.with_ids(addresses, "in_any"), "in_all", "common_ids"
    )
    return with_segment_ids.drop("in_any", "in_all")


def merge_with_loyalty(
    profiles: DataFrame, loyalty_profiles: DataFrame, rulebook: Rulebook
) -> DataFrame:
    """Merge each recipient's loyalty segments into their main segments for every extract date.

    Both sides are first aggregated by address so that shared addresses do not cause join fan-out.
    """
    masks = SegmentMasks(rulebook)
    main_addresses = masks.by_address(profiles.filter(is_active()), "extract_date")
    loyalty_addresses = masks.by_address(loyalty_profiles).withColumnRenamed(
        "mask", "loyalty_mask"
    )
    loyalty_mask = masks.or_empty(F.col("loyalty_mask"))
    merged = main_addresses.join(
        loyalty_addresses.hint("merge"), list(RECIPIENT), "left"
    ).withColumn("merged", masks.union(F.col("mask"), loyalty_mask))
    return masks.with_ids(merged, "merged").select(
        "extract_date",
        *RECIPIENT,
        F.col("loyalty_mask").isNotNull().alias("in_loyalty"),
        join_ids(F.col("segment_ids")).alias("segment_type_id_concat"),
        masks.size(masks.difference(loyalty_mask, F.col("mask"))).alias("added_ids"),
    )


def build_point_balance_audiences(
    loyalty_profiles: DataFrame, point_rules: Rulebook
) -> DataFrame:
    """Return the addresses in each point-balance segment, with their highest matching balance."""
    return (
        one_row_per_segment(point_rules.assign(loyalty_profiles.filter(has_address())))
        .groupBy(*SEGMENT, "email_address")
        .agg(
            F.count("*").alias("matched_rows"), F.max(POINT_BALANCE).alias("max_points")
        )
    )


def assign_most_specific_segments(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Assign each address to only its smallest segment per extract date to prevent duplicate sends.

    Each segment gets a bitmask of the segments ranked before it. An address is assigned to the segment it
    matches without matching any preceding one, which avoids shuffling and ranking its memberships.
    """
    masks = SegmentMasks(rulebook)
    addresses = materialize(masks.members(profiles, "extract_date"))
    tenant_day_keys = ["extract_date", *TENANT]
    preceding_window = (
        Window.partitionBy(*tenant_day_keys)
        .orderBy("segment_members", "segment_type_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_sizes = (
        masks.unfold(addresses)
        .groupBy("extract_date", *SEGMENT)
        .agg(F.count("*").alias("segment_members"))
    )
    ranked_segments = masks.with_bit(segment_sizes).withColumn(
        "smaller", masks.union_agg(F.col("bit"), preceding_window)
    )
    mask = F.col("mask")
    return (
        join_lookup(addresses, ranked_segments, tenant_day_keys)
        .filter(
            masks.overlap(mask, F.col("bit")) & ~masks.overlap(mask, F.col("smaller"))
        )
        .select(
            "extract_date",
            *RECIPIENT,
            "segment_type_id",
            "segment_members",
            masks.size(mask).alias("candidates"),
        )
    )
