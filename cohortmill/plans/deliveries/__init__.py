"""Extract delivery plans: upstream sources, availability and content checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmill.jobs.intake import load_extracts
from cohortmill.operators import deliveries
from cohortmill.runtime import new_scratch_path
from cohortmill.sources.catalog import Catalog, Tables


def process_config_lookup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Look up the process id under which each locale's runs are logged."""
    catalog = Catalog.of(spark, tables)
    return deliveries.resolve_process_ids(
        deliveries.get_run_locales(catalog.table("etl_config")),
        catalog.table("process_config"),
    )


def current_etl_job(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the upstream job that delivers each locale's extract; padded headers in the job list are accepted."""
    return deliveries.get_current_jobs(Catalog.of(spark, tables).table("etl_config"))


def newest_complete_load(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the latest complete load of each upstream job."""
    return deliveries.get_latest_loads(Catalog.of(spark, tables).table("central_log"))


def extract_availability(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report each locale's input directory per day and whether it is ready for processing."""
    catalog = Catalog.of(spark, tables)
    return deliveries.check_extract_availability(
        catalog.table("etl_config"), catalog.table("central_log"), catalog.profiles()
    )


def extract_tenant_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report each directory's tenant and count the rows a run would assign to it despite a different or null tenant."""
    return deliveries.summarize_extract_folders(
        Catalog.of(spark, tables).profiles()
    ).drop("profile_rows")


def profile_extract_load(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write the mailable profiles, quarantine invalid ones, and count each directory's rows by verdict."""
    return load_extracts(
        Catalog.of(spark, tables).profiles(),
        output or new_scratch_path(spark, "profiles"),
    )
