"""Shared email address detection, consent checks and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions.id_lists import join_ids
from cohortmill.functions.profiles import (
    normalized_address,
    has_address,
    is_active,
    is_opted_out,
)
from cohortmill.operators.components import connected_components
from cohortmill.operators.joins import join_lookup
from cohortmill.operators.rulebook import Rulebook
from cohortmill.runtime import collect_bounded, materialize

FOLDER_ADDRESS_KEYS = ("extract_path", "email_address")
# Number of hash buckets used to detect skewed addresses, regardless of address cardinality.
ADDRESS_BUCKETS = 1 << 14


def find_shared_addresses(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Find addresses with multiple rows in an extract folder and count their distinct travelers and segment sets.

    Rows for an unskewed address are shuffled once and counted in one task. Skewed addresses, such as
    placeholders, use a two-stage aggregation that distributes them across all tasks. A folder may contain
    multiple tenants, so segment sets are compared by ID rather than by bitmask.
    """
    profiles_with_address = profiles.filter(has_address())
    address_rows = (
        rulebook.assign(profiles_with_address)
        .withColumn("segment_set", F.when(is_active(), join_ids(F.col("segment_ids"))))
        .select(*FOLDER_ADDRESS_KEYS, "traveler_id", "segment_set")
    )
    is_skewed = _may_be_hot(profiles_with_address)
    return _aggregate_unskewed_addresses(address_rows.filter(~is_skewed)).unionByName(
        _aggregate_skewed_addresses(address_rows.filter(is_skewed))
    )


def get_latest_consent(profiles: DataFrame) -> DataFrame:
    """Return each normalized address's `last_seen` date and its `active` and `opted_out` flags on that date.

    An active row takes precedence over any opted-out rows from the same date.
    """
    extract_date = F.col("extract_date")
    last_seen = F.max("extract_date")
    active = F.max(F.when(is_active(), extract_date)).eqNullSafe(last_seen)
    opted_out = (
        F.max(F.when(is_opted_out(), extract_date)).eqNullSafe(last_seen) & ~active
    )
    return (
        profiles.filter(has_address())
        .groupBy(normalized_address().alias("folded_address"))
        .agg(
            last_seen.alias("last_seen"),
            active.alias("active"),
            opted_out.alias("opted_out"),
        )
    )


def find_consent_conflicts(
    loyalty_profiles: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Find loyalty addresses without current consent. The loyalty job ignores consent and would email them."""
    loyalty_addresses = (
        loyalty_profiles.filter(has_address())
        .groupBy(normalized_address().alias("folded_address"))
        .agg(F.count("*").alias("loyalty_rows"))
    )
    conflict = F.when(F.col("last_seen").isNull(), "unknown").otherwise("not_active")
    return (
        loyalty_addresses.join(
            get_latest_consent(profiles).hint("merge"), "folded_address", "left"
        )
        .filter(~F.col("active").eqNullSafe(True))
        .select(
            "folded_address", conflict.alias("conflict"), "last_seen", "loyalty_rows"
        )
    )


def resolve_identities(accounts: DataFrame) -> DataFrame:
    """Group travelers that are transitively linked by shared normalized addresses.

    Travelers sharing an address are linked to its owner (the lowest traveler ID) rather than pairwise,
    so the edge count stays linear even for a placeholder address with a million users.
    """
    traveler_addresses = materialize(
        accounts.filter(F.col("traveler_id").isNotNull())
        .select(
            "traveler_id", F.coalesce(normalized_address(), F.lit("")).alias("address")
        )
        .distinct()
    )
    links = traveler_addresses.filter(F.col("address") != "")
    owners = materialize(
        links.groupBy("address").agg(
            F.min("traveler_id").alias("owner"), F.count("*").alias("users")
        )
    )
    edges = join_lookup(links, owners.filter(F.col("users") > 1), ["address"]).select(
        "traveler_id", "owner"
    )
    components = connected_components(edges.toDF("a", "b"))

    # Attribute each address to its owner so it is counted only once per group.
    travelers = materialize(
        traveler_addresses.select("traveler_id")
        .unionByName(
            components.toDF("traveler_id", "component"), allowMissingColumns=True
        )
        .unionByName(
            owners.select(F.col("owner").alias("traveler_id"), "users"),
            allowMissingColumns=True,
        )
        .groupBy("traveler_id")
        .agg(F.min("component").alias("group_id"), F.count("users").alias("addresses"))
    )
    is_linked = F.col("group_id").isNotNull()
    singletons = travelers.filter(~is_linked).withColumns(
        {"group_id": F.col("traveler_id"), "travelers": F.lit(1)}
    )
    linked = travelers.filter(is_linked)
    group_totals = linked.groupBy("group_id").agg(
        F.count("*").alias("travelers"), F.sum("addresses").alias("addresses")
    )
    linked_with_totals = join_lookup(
        linked.drop("addresses"), group_totals, ["group_id"]
    )
    return linked_with_totals.unionByName(singletons).select(
        "traveler_id", "group_id", "travelers", "addresses"
    )


def _may_be_hot(profiles: DataFrame) -> Column:
    """Flag rows whose hash bucket exceeds the mean bucket size by more than half an average shuffle partition."""
    bucket = F.pmod(F.xxhash64(*FOLDER_ADDRESS_KEYS), F.lit(ADDRESS_BUCKETS))
    bucket_sizes = dict(
        collect_bounded(profiles.groupBy(bucket).count(), ADDRESS_BUCKETS, "buckets")
    )
    num_partitions = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = sum(bucket_sizes.values())
    skew_threshold = total_rows / ADDRESS_BUCKETS + total_rows / num_partitions / 2
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )


def _aggregate_unskewed_addresses(address_rows: DataFrame) -> DataFrame:
    """Count distinct values per address by detecting changes in sorted order. All windows share one shuffle."""
    # Put the address first because folder paths share a common prefix, which makes them slow to sort.
    address_window = Window.partitionBy("email_address", "extract_path")
    traveler_window = address_window.orderBy("traveler_id")
    segment_set_window = address_window.orderBy("segment_set")
    return (
        address_rows.withColumn(
            "new_traveler",
            ~F.col("traveler_id").eqNullSafe(
                F.lag("traveler_id").over(traveler_window)
            ),
        )
        .withColumn("profile_rows", F.count("*").over(address_window))
        .filter(F.col("profile_rows") > 1)
        .withColumn(
            "new_set",
            ~F.col("segment_set").eqNullSafe(
                F.lag("segment_set").over(segment_set_window)
            ),
        )
        .withColumn("position", F.row_number().over(segment_set_window))
        .select(
            *FOLDER_ADDRESS_KEYS,
            "profile_rows",
            F.count("segment_set").over(address_window).alias("active_rows"),
            F.count_if("new_traveler").over(address_window).alias("travelers"),
            F.count_if("new_set").over(address_window).alias("segment_sets"),
            "position",
        )
        .filter(F.col("position") == 1)
        .drop("position")
    )


def _aggregate_skewed_addresses(address_rows: DataFrame) -> DataFrame:
    """Pre-aggregate each address's rows by traveler and by segment set, then count those groups."""
    is_traveler_group = F.grouping("traveler_id") == 0
    grouping_sets = [
        [*FOLDER_ADDRESS_KEYS, "traveler_id"],
        [*FOLDER_ADDRESS_KEYS, "segment_set"],
    ]
    partial_counts = address_rows.groupingSets(
        grouping_sets, *FOLDER_ADDRESS_KEYS, "traveler_id", "segment_set"
    ).agg(
        F.when(is_traveler_group, F.count("*")).alias("rows"),
        F.when(~is_traveler_group, F.count("*")).alias("set_rows"),
    )
    return (
        partial_counts.groupBy(*FOLDER_ADDRESS_KEYS)
        .agg(
            F.sum("rows").alias("profile_rows"),
            F.sum(
                F.when(F.col("segment_set").isNotNull(), F.col("set_rows")).otherwise(0)
            ).alias("active_rows"),
            F.count("traveler_id").alias("travelers"),
            F.count("segment_set").alias("segment_sets"),
        )
        .filter(F.col("profile_rows") > 1)
    )
