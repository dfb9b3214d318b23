"""Reports on segment size, value, test cell balance and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmill.operators import itemsets, overlaps, segment_reports
from cohortmill.plans.inputs import load_profiles_and_rules
from cohortmill.sources.catalog import Tables


def segment_sizes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute daily segment sizes and flag large changes for review before emails are sent."""
    return segment_reports.sizes(*load_profiles_and_rules(spark, tables))


def segment_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count profiles in zero, one or multiple segments. Profiles with no segment are absent from the lookups."""
    return segment_reports.compute_coverage(*load_profiles_and_rules(spark, tables))


def segment_value_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare each segment's bookings and spend with the tenant average."""
    return segment_reports.summarize_segment_value(
        *load_profiles_and_rules(spark, tables)
    )


def segment_test_cell_balance(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare each segment's test cell distribution with the tenant-wide distribution."""
    return segment_reports.compute_test_cell_balance(
        *load_profiles_and_rules(spark, tables)
    )


def segment_overlap(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the daily membership overlap for each pair of segments within a tenant."""
    return overlaps.compute_daily_overlap(*load_profiles_and_rules(spark, tables))


def redundant_segments(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find segments whose observed membership equals or is a subset of another segment's."""
    return overlaps.find_contained_segments(*load_profiles_and_rules(spark, tables))


def segment_families(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster segments with similar audiences to identify rules that could be merged."""
    return overlaps.cluster_similar_segments(*load_profiles_and_rules(spark, tables))


def greedy_segment_cover(spark: SparkSession, tables: Tables) -> DataFrame:
    """Greedily select up to ten segments per tenant to maximize recipient coverage."""
    return overlaps.select_greedy_cover(*load_profiles_and_rules(spark, tables))


def frequent_segment_sets(spark: SparkSession, tables: Tables) -> DataFrame:
    """Mine frequent itemsets of two to five segments as candidates for combined audiences."""
    return itemsets.mine_frequent_itemsets(*load_profiles_and_rules(spark, tables))
