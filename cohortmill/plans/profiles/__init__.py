"""Plans that produce results at the profile, address or traveler grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmill.jobs.daily_merges import LatestProfiles
from cohortmill.operators import addresses, assignments, profile_reports
from cohortmill.plans.inputs import load_profiles_and_rules, rules
from cohortmill.runtime import new_scratch_path
from cohortmill.sources.catalog import Catalog, Tables


def profile_segment_sets(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each active profile with its set of segments."""
    return assignments.build_profile_segment_sets(
        *load_profiles_and_rules(spark, tables)
    )


def address_segment_sets(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return one row per address and day with the union of segments across its profiles."""
    return assignments.build_address_segment_sets(
        *load_profiles_and_rules(spark, tables)
    )


def main_and_loyalty_merge(spark: SparkSession, tables: Tables) -> DataFrame:
    """Merge each recipient's main segments with those of their loyalty profile."""
    catalog = Catalog.of(spark, tables)
    return assignments.merge_with_loyalty(
        catalog.profiles(), catalog.loyalty_profiles(), rules(spark, tables)
    )


def id_list_clean(spark: SparkSession, tables: Tables) -> DataFrame:
    """Deduplicate each profile's test cell list and remove extra delimiters."""
    id_lists_df = (
        Catalog.of(spark, tables).profiles().select("traveler_id", "test_keys")
    )
    return profile_reports.normalize_id_lists(id_lists_df, "test_keys")


def id_list_rows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Explode the test cell lists into one row per profile and test cell."""
    id_lists_df = (
        Catalog.of(spark, tables)
        .profiles()
        .select("extract_date", "traveler_id", "email_address", "test_keys")
    )
    return profile_reports.explode_id_list(id_lists_df, "test_keys")


def business_dates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Derive the input date, output date, log time and launch date for each profile update timestamp."""
    return profile_reports.build_update_calendar(Catalog.of(spark, tables).profiles())


def shared_address_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find duplicate addresses within an extract folder and flag conflicting consent or segments."""
    return addresses.find_shared_addresses(*load_profiles_and_rules(spark, tables))


def outdated_profile_rows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find active rows that were stale on arrival and flag those that revert an opt-out."""
    return profile_reports.find_stale_versions(Catalog.of(spark, tables).profiles())


def loyalty_consent_conflicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find loyalty addresses with no current consent in the daily extracts."""
    catalog = Catalog.of(spark, tables)
    return addresses.find_consent_conflicts(
        catalog.loyalty_profiles(), catalog.profiles()
    )


def traveler_identity_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group accounts connected by shared addresses, showing which ones a merge by address would combine."""
    catalog = Catalog.of(spark, tables)
    return addresses.resolve_identities(
        catalog.profiles().unionByName(catalog.loyalty_profiles(), True)
    )


def profile_snapshot_upsert(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Upsert the daily extracts in date order into a snapshot of each traveler's latest profile and return it."""
    table = LatestProfiles(spark, output or new_scratch_path(spark, "newest-profiles"))
    table.merge(Catalog.of(spark, tables).profiles())
    return table.read()
