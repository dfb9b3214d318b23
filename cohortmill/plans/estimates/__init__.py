"""Fast estimates for audience planning. Results are approximate, with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmill.jobs.membership_stores import store_daily_sketches
from cohortmill.operators import rule_reports, sketches
from cohortmill.plans.inputs import load_profiles_and_rules
from cohortmill.runtime import new_scratch_path
from cohortmill.sources.catalog import Catalog, Tables


def approx_segment_reach(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Store a small sketch per day and segment, and use the sketches to estimate daily and cumulative reach."""
    output_path = output or new_scratch_path(spark, "daily-sketches")
    return sketches.reach(
        store_daily_sketches(*load_profiles_and_rules(spark, tables), output_path)
    )


def approx_segment_overlap(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the union and intersection sizes of each pair of a tenant's segments."""
    return sketches.estimate_overlap(
        sketches.build_address_sketches(*load_profiles_and_rules(spark, tables))
    )


def approx_spend_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate each segment's spend percentiles to help choose rule thresholds."""
    return sketches.estimate_spend_quantiles(*load_profiles_and_rules(spark, tables))


def approx_heavy_addresses(spark: SparkSession, tables: Tables) -> DataFrame:
    """Detect placeholder and agency addresses by their large share of the profile rows."""
    return sketches.find_heavy_hitter_addresses(Catalog.of(spark, tables).profiles())


def approx_rule_preview(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the share of profiles that each dev rule would match."""
    return rule_reports.compute_match_rates(
        *load_profiles_and_rules(spark, tables, "dev")
    )
