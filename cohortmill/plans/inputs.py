"""Input loaders and defaults shared by most plans."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cohortmill.operators.campaigns import MailLayouts
from cohortmill.operators.rulebook import Rulebook
from cohortmill.sources.catalog import Catalog, Tables

# Parameters of the nightly run that plans replay by default.
DEFAULT_LOCALE = "en_us"
DEFAULT_INSTANT = datetime(2018, 2, 8, 20, tzinfo=timezone.utc)
DEFAULT_LAUNCH_DATE = date(2018, 2, 8)


def rules(
    spark: SparkSession, tables: Tables, environment: str | None = None
) -> Rulebook:
    catalog = Catalog.of(spark, tables, environment)
    return Rulebook.load(catalog.table("segment_definition"), catalog.profile_schema)


def load_profiles_and_rules(
    spark: SparkSession, tables: Tables, environment: str | None = None
) -> tuple[DataFrame, Rulebook]:
    return Catalog.of(spark, tables).profiles(), rules(spark, tables, environment)


def load_campaigns_and_layouts(
    spark: SparkSession, tables: Tables
) -> tuple[DataFrame, MailLayouts]:
    catalog = Catalog.of(spark, tables)
    return catalog.table("campaign_definition"), MailLayouts.of(catalog)
