"""Campaign plans: segment dependencies, metadata validation and audiences."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortmill.jobs.send_files import SendFiles
from cohortmill.operators import audiences, campaigns
from cohortmill.operators.deliveries import list_extract_dates
from cohortmill.plans.inputs import (
    DEFAULT_LAUNCH_DATE,
    load_campaigns_and_layouts,
    load_profiles_and_rules,
    rules,
)
from cohortmill.runtime import new_scratch_path
from cohortmill.sources.catalog import Catalog, Tables


def campaign_gate_calendar(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report whether the loyalty job runs or is skipped for each tenant and launch date."""
    return campaigns.build_loyalty_run_calendar(
        Catalog.of(spark, tables).table("campaign_definition")
    )


def campaign_segments(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the segments that each published campaign targets through its template, slots and modules."""
    return campaigns.get_targeted_segments(*load_campaigns_and_layouts(spark, tables))


def loyalty_rule_selection(spark: SparkSession, tables: Tables) -> DataFrame:
    """List the rules that the loyalty job must load for each statement launch date."""
    return campaigns.get_statement_rules(*load_campaigns_and_layouts(spark, tables))


def campaign_readiness(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report where each campaign's metadata is incomplete, since the loyalty job silently skips such campaigns."""
    return campaigns.check_campaign_readiness(
        *load_campaigns_and_layouts(spark, tables)
    )


def missing_module_backlog(spark: SparkSession, tables: Tables) -> DataFrame:
    """List each market's missing content modules, with the published campaigns and the segments that need them."""
    return campaigns.find_missing_modules(*load_campaigns_and_layouts(spark, tables))


def segment_campaign_usage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Identify segments that are computed but never emailed, and segments that campaigns need but no run computes."""
    return campaigns.summarize_segment_usage(
        *load_campaigns_and_layouts(spark, tables), rules(spark, tables)
    )


def campaign_audience_sizes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the distinct recipients of each campaign on its launch date."""
    return audiences.compute_audience_sizes(
        *load_campaigns_and_layouts(spark, tables),
        *load_profiles_and_rules(spark, tables),
    )


def campaign_slot_fill(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the recipients who get content in each email slot, to identify slots that would stay empty."""
    return audiences.compute_slot_fill_rates(
        *load_campaigns_and_layouts(spark, tables),
        *load_profiles_and_rules(spark, tables),
    )


def contact_pressure(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the campaigns targeting each address, in total and on its peak day, to detect over-mailing."""
    return audiences.contact_pressure(
        *load_campaigns_and_layouts(spark, tables),
        *load_profiles_and_rules(spark, tables),
    )


def statement_module_eligibility(
    spark: SparkSession, tables: Tables, launch_date: date = DEFAULT_LAUNCH_DATE
) -> DataFrame:
    """List the eligible content modules per loyalty recipient and statement email slot on `launch_date`."""
    members = Catalog.of(spark, tables).loyalty_profiles()
    return audiences.find_eligible_modules(
        *load_campaigns_and_layouts(spark, tables),
        members,
        rules(spark, tables),
        launch_date,
    )


def campaign_send_files(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Export daily recipient lists as CSV files for the email sender, one campaign per mailbox, and read them back."""
    profiles, rulebook = load_profiles_and_rules(spark, tables)
    send_files = SendFiles(spark, output or new_scratch_path(spark, "send-files"))
    extract_dates = list_extract_dates(profiles)
    send_files.export(
        audiences.build_send_list(
            *load_campaigns_and_layouts(spark, tables), profiles, rulebook
        ),
        extract_dates,
    )
    return send_files.read(extract_dates)
