"""Reports on the profile extracts that do not depend on segment rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions import dates, id_lists
from cohortmill.functions.profiles import (
    has_tenant,
    is_active,
    is_opted_out,
    is_well_formed,
)
from cohortmill.operators.joins import join_lookup

ACCEPTED = "accepted"
INACTIVE = "inactive"


def ingestion_status() -> Column:
    """Return `ACCEPTED` for a mailable row, otherwise the first applicable rejection reason."""
    address = F.col("email_address")
    return (
        F.when(~is_active().eqNullSafe(True), INACTIVE)
        .when(~has_tenant(), "no_tenant")
        .when(address.isNull() | (address == ""), "no_address")
        .when(~is_well_formed(address), "bad_address")
        .otherwise(ACCEPTED)
    )


def count_by_ingestion_status(profiles: DataFrame) -> DataFrame:
    """Count total and distinct rows by extract path and ingestion status.

    Rows are deduplicated on a 128-bit fingerprint, so 16 bytes are shuffled instead of kilobytes.
    Spark's hash functions skip nulls, so null flags are hashed too, to distinguish (null, 1) from (1, null).
    """
    hash_inputs = [*profiles.columns, *[F.isnull(name) for name in profiles.columns]]
    fingerprint = [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"half{seed}") for seed in (0, 1)
    ]
    return (
        profiles.select(
            "extract_path", ingestion_status().alias("verdict"), *fingerprint
        )
        .groupBy("extract_path", "verdict")
        .agg(
            F.count("*").alias("profile_rows"),
            F.count_distinct("half0", "half1").alias("distinct_rows"),
        )
    )


def find_stale_versions(profiles: DataFrame) -> DataFrame:
    """Find active traveler records delivered on the same day as, or after, a newer version.

    That day's lookup is built from stale values. If the latest version so far is `opted_out`, the
    lookup also targets someone who has withdrawn consent.
    """
    keys = ["traveler_id", "extract_date"]
    versions_df = profiles.dropna(subset=["traveler_id", "updated_at"])
    version = F.struct(
        F.col("updated_at").alias("newest_update"),
        is_opted_out().eqNullSafe(True).alias("opted_out"),
    )
    cumulative_window = Window.partitionBy("traveler_id").orderBy("extract_date")
    stale_days_df = (
        versions_df.groupBy(*keys)
        .agg(
            F.max(version).alias("newest"),
            F.min(F.when(is_active(), F.col("updated_at"))).alias("oldest_active"),
        )
        .withColumn("newest", F.max("newest").over(cumulative_window))
        .filter(F.col("oldest_active") < F.col("newest.newest_update"))
        .select(*keys, "newest.*")
    )
    active_versions = versions_df.filter(is_active()).groupBy(
        "extract_date", "extract_path", "traveler_id", "updated_at"
    )
    active_versions = active_versions.agg(F.count("*").alias("profile_rows"))
    return (
        join_lookup(active_versions, stale_days_df, keys)
        .filter(F.col("updated_at") < F.col("newest_update"))
        .select(*active_versions.columns, "newest_update", "opted_out")
    )


def normalize_id_lists(df: DataFrame, list_col: str) -> DataFrame:
    """Add the two normalized forms of a '#'-delimited list, `as_set` and `without_empties`."""
    column = F.col(list_col)
    return df.withColumns(
        {
            "as_set": id_lists.as_set(column),
            "without_empties": id_lists.without_empties(column),
        }
    )


def explode_id_list(df: DataFrame, list_col: str) -> DataFrame:
    """Explode a '#'-delimited list into one row per distinct `token`, with the cleaned list in `token_concat`."""
    column = F.col(list_col)
    return (
        df.withColumn("token_concat", id_lists.without_empties(column))
        .withColumn(
            "token", F.explode(F.array_distinct(id_lists.non_empty_tokens(column)))
        )
        .select(*df.drop(list_col).columns, "token", "token_concat")
    )


def build_update_calendar(profiles: DataFrame) -> DataFrame:
    """Count profile rows per update timestamp, and derive the Pacific time and the dates that the jobs use."""
    updated_at = F.col("updated_at")
    return (
        profiles.filter(updated_at.isNotNull())
        .groupBy(updated_at)
        .agg(F.count("*").alias("profile_rows"))
        .select(
            updated_at,
            dates.pacific_time(updated_at).alias("pacific_time"),
            dates.format_folder_date(updated_at).alias("input_day"),
            dates.output_date(updated_at).alias("output_date"),
            dates.launch_date(updated_at).alias("launch_date"),
            "profile_rows",
        )
    )
