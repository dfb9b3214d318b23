"""Segment-level metrics and comparisons with tenant totals.

The reserved segment id 0 represents the whole tenant here. Adding it to every row computes
tenant totals in the same scan and aggregation as the segment metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions.dates import day_array
from cohortmill.functions.id_lists import NO_MATCH, real_ids
from cohortmill.functions.profiles import SEGMENT, TENANT, has_tenant, is_active
from cohortmill.operators.deliveries import list_extract_dates
from cohortmill.operators.masks import SegmentMasks
from cohortmill.operators.rulebook import Rulebook, one_row_per_segment
from cohortmill.runtime import materialize

TENANT_TOTAL_ID = NO_MATCH
TENANT_DAY_KEYS = ("extract_date", *TENANT)
SEGMENT_DAY_KEYS = ("extract_date", *SEGMENT)

# `swing` flags a change of at least this many members that also exceeds the previous day's size / denominator.
SIZE_CHANGE_MIN_MEMBERS = 5
SIZE_CHANGE_DENOMINATOR = 5


def matched_rows(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Count the active rows in each segment per day."""
    matches = one_row_per_segment(rulebook.assign(profiles.filter(is_active())))
    return matches.groupBy(*SEGMENT_DAY_KEYS).agg(F.count("*").alias("matched_rows"))


def sizes(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Count rows and distinct addresses per segment and day, flagging large day-over-day changes.

    A single aggregation uses two grouping sets: by address to count members, and by segment
    bitmask to count rows.
    """
    masks = SegmentMasks(rulebook)
    grouping_sets = [(*TENANT_DAY_KEYS, "email_address"), (*TENANT_DAY_KEYS, "row_set")]
    is_address_group = F.grouping("email_address") == 0
    groups = (
        masks.attach(profiles.filter(is_active() & has_tenant()))
        .withColumn("row_set", F.col("mask"))
        .groupingSets(grouping_sets, *TENANT_DAY_KEYS, "email_address", "row_set")
        .agg(
            masks.union_agg(F.col("mask")).alias("mask"),
            F.when(is_address_group, 0).otherwise(F.count("*")).alias("rows"),
        )
    )
    counts = (
        _explode_with_tenant_total(masks.with_ids(groups))
        .groupBy(*SEGMENT_DAY_KEYS)
        .agg(
            F.sum("rows").alias("matched_rows"),
            F.count("email_address").alias("members"),
        )
    )

    segments = rulebook.segment_table()
    tenants = segments.withColumn("segment_type_id", F.lit(TENANT_TOTAL_ID)).distinct()
    date_spine = segments.unionByName(tenants).withColumn(
        "extract_date", F.explode(day_array(list_extract_dates(profiles)))
    )
    members = F.col("members")
    previous_members = F.col("previous_members")
    abs_change = F.abs(members - previous_members)
    return (
        date_spine.join(counts, list(SEGMENT_DAY_KEYS), "left")
        .fillna(0, ["matched_rows", "members"])
        .withColumn(
            "member_share",
            F.try_divide(members, _tenant_level_metric(members, *TENANT_DAY_KEYS)),
        )
        .filter(F.col("segment_type_id") != TENANT_TOTAL_ID)
        .withColumn(
            "previous_members",
            F.lag(members).over(Window.partitionBy(*SEGMENT).orderBy("extract_date")),
        )
        .withColumn(
            "swing",
            previous_members.isNotNull()
            & (abs_change >= SIZE_CHANGE_MIN_MEMBERS)
            & (abs_change * SIZE_CHANGE_DENOMINATOR > previous_members),
        )
    )


def compute_coverage(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Count each tenant's active rows per day by the number of segments they match, including zero."""
    masks = SegmentMasks(rulebook)
    return (
        masks.attach(profiles.filter(is_active() & has_tenant()))
        .groupBy(*TENANT_DAY_KEYS, "mask")
        .count()
        .groupBy(*TENANT_DAY_KEYS, masks.size(F.col("mask")).alias("segment_count"))
        .agg(F.sum("count").alias("profile_rows"), F.count("*").alias("combinations"))
        .withColumn(
            "row_share",
            F.col("profile_rows")
            / F.sum("profile_rows").over(Window.partitionBy(*TENANT_DAY_KEYS)),
        )
        .select(
            *TENANT_DAY_KEYS,
            "segment_count",
            "profile_rows",
            "row_share",
            "combinations",
        )
    )


def summarize_segment_value(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Summarize bookings, spend and top destination per segment and day, with the tenant's mean spend."""
    destination = F.col("last_search_destination")
    per_destination = (
        _explode_with_tenant_total(
            rulebook.assign(profiles.filter(is_active() & has_tenant()))
        )
        .groupBy(*SEGMENT_DAY_KEYS, destination)
        .agg(
            F.count("*").alias("rows"),
            F.sum("bookings_12m").alias("bookings"),
            F.sum("spend_12m").alias("spend"),
            F.count("spend_12m").alias("spend_rows"),
        )
    )
    destination_sort_key = F.when(
        destination.isNotNull(),
        F.struct((-F.col("rows")).alias("rank"), destination.alias("name")),
    )
    metrics = per_destination.groupBy(*SEGMENT_DAY_KEYS).agg(
        F.sum("rows").alias("matched_rows"),
        F.sum("bookings").alias("bookings"),
        F.sum("spend").cast("decimal(22,2)").alias("spend"),
        F.try_divide(F.sum("spend").cast("double"), F.sum("spend_rows")).alias(
            "mean_spend"
        ),
        F.min(destination_sort_key)["name"].alias("top_destination"),
    )
    return (
        metrics.withColumn(
            "tenant_mean_spend",
            _tenant_level_metric(F.col("mean_spend"), *TENANT_DAY_KEYS),
        )
        .filter(F.col("segment_type_id") != TENANT_TOTAL_ID)
        .select(
            *SEGMENT_DAY_KEYS,
            "matched_rows",
            "bookings",
            "spend",
            "mean_spend",
            "tenant_mean_spend",
            "top_destination",
        )
    )


def compute_test_cell_balance(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Compare each test cell's share of a segment with its share of the whole tenant."""
    total_cell = ""
    counts = materialize(
        rulebook.assign(profiles.filter(is_active() & has_tenant()))
        .withColumn(
            "cell",
            F.explode(
                F.array_append(real_ids(F.coalesce("test_keys", F.lit(""))), total_cell)
            ),
        )
        .transform(_explode_with_tenant_total)
        .groupBy(*SEGMENT, "cell")
        .agg(F.count("*").alias("cell_rows"))
    )
    tenants_with_rules = rulebook.segment_table().select(*TENANT)
    totals = (
        counts.filter(F.col("cell") == total_cell)
        .join(F.broadcast(tenants_with_rules), list(TENANT), "left_semi")
        .select(*SEGMENT, F.col("cell_rows").alias("all_rows"))
    )
    return (
        counts.filter(F.col("cell") != total_cell)
        .join(F.broadcast(totals), list(SEGMENT))
        .withColumn("segment_share", F.col("cell_rows") / F.col("all_rows"))
        .withColumn(
            "tenant_share",
            _tenant_level_metric(F.col("segment_share"), *TENANT, "cell"),
        )
        .filter(F.col("segment_type_id") != TENANT_TOTAL_ID)
        .drop("all_rows")
    )


def _explode_with_tenant_total(assigned: DataFrame) -> DataFrame:
    ids = F.array_append("segment_ids", F.lit(TENANT_TOTAL_ID).cast("bigint"))
    return assigned.withColumn("segment_type_id", F.explode(ids)).drop("segment_ids")


def _tenant_level_metric(metric: Column, *keys: str) -> Column:
    """Return `metric` from the tenant total row. Expects one row per segment in each `keys` partition."""
    return F.max(F.when(F.col("segment_type_id") == TENANT_TOTAL_ID, metric)).over(
        Window.partitionBy(*keys)
    )
