"""Resolve the delivery location of each locale's extract from the configuration and the central log.

Latest records are selected with `max` over a struct. Unlike a ranking window, this is partially aggregated
before the shuffle, so a job that writes a third of the log causes no skew. Nulls sort lowest in a struct,
so non-null timestamps take precedence and a row is still selected when all of them are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.dates import day_array, format_folder_date
from cohortmill.functions.locales import (
    country,
    fill_template,
    is_run_locale,
    locale_key,
)
from cohortmill.functions.profiles import TENANT, has_tenant, is_active
from cohortmill.runtime import collect_bounded, create_local_df

MAIN_BRAND = "Brand Main"
LOAD_SOURCE = "ETL"
MAX_DAYS = 36_600
MAX_LOCALES = 10_000


def is_load() -> Column:
    """Return whether a log row records a load by an upstream job."""
    return (F.col("source_name") == LOAD_SOURCE) & F.col("source_id").isNotNull()


def is_complete() -> Column:
    return F.col("is_complete") == 1


def list_extract_dates(profiles: DataFrame) -> list[date]:
    """Return the distinct profile extract dates in ascending order."""
    return sorted(
        day
        for (day,) in collect_bounded(
            profiles.select("extract_date").distinct(), MAX_DAYS, "days"
        )
    )


def get_run_locales(etl_config: DataFrame) -> DataFrame:
    """Return the locales for which the nightly job runs."""
    return etl_config.filter(is_run_locale(F.col("locale"))).select("locale").distinct()


def resolve_process_ids(
    locales: DataFrame, process_config: DataFrame, brand: str = MAIN_BRAND
) -> DataFrame:
    """Look up the process id under which each locale's runs are logged, using the smallest if there are several."""
    process_ids = (
        process_config.filter(F.col("brand") == brand)
        .groupBy(F.col("locale").alias("locale_key"))
        .agg(F.min("id").alias("process_id"), F.count("*").alias("candidates"))
    )
    locale = F.col("locale")
    keyed_locales = locales.select(
        locale, country(locale).alias("country"), locale_key(locale).alias("locale_key")
    )
    return keyed_locales.join(process_ids, "locale_key", "left").select(
        "locale",
        "country",
        "locale_key",
        "process_id",
        F.zeroifnull("candidates").alias("candidates"),
    )


def get_current_jobs(etl_config: DataFrame) -> DataFrame:
    """Return each locale's final extract job with the latest schedule. A single space denotes an unset job name."""
    final_jobs = etl_config.filter(
        F.col("locale").isNotNull()
        & (F.col("is_final") == 1)
        & (F.col("job_name") != " ")
    )
    return (
        final_jobs.groupBy("locale")
        .agg(
            F.max(F.struct("schedule_times", "id", "job_name")).alias("job"),
            F.count("*").alias("candidates"),
        )
        .select(
            "locale",
            F.col("job.id").alias("job_id"),
            "job.job_name",
            "job.schedule_times",
            "candidates",
        )
    )


def get_latest_loads(central_log: DataFrame) -> DataFrame:
    """Return each upstream job's latest complete load by start time."""
    return (
        central_log.filter(is_load() & is_complete())
        .groupBy("source_id")
        .agg(
            F.max(F.struct("start_date", "log_id", "row_counts", "file_path")).alias(
                "load"
            )
        )
        .select(
            "source_id",
            "load.log_id",
            "load.start_date",
            "load.row_counts",
            "load.file_path",
        )
    )


def resolve_input_folders(
    locales: DataFrame,
    etl_config: DataFrame,
    central_log: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Repeat each locale's row per `input_day`, adding `job_id`, `log_id` and `input_folder` where known.

    The small set of job ids is collected first so that the filter can be pushed down to the log's source.
    """
    locale_jobs = get_current_jobs(
        etl_config.join(locales, "locale", "left_semi")
    ).select("locale", "job_id")
    job_rows = collect_bounded(locale_jobs, MAX_LOCALES, "locales")
    loads = get_latest_loads(
        central_log.filter(F.col("source_id").isin([job.job_id for job in job_rows]))
    )
    loads = loads.select(F.col("source_id").alias("job_id"), "log_id", "file_path")
    jobs = create_local_df(locales.sparkSession, job_rows, locale_jobs.schema).join(
        loads, "job_id", "left"
    )
    locale = F.col("locale")
    folder = fill_template(
        F.col("file_path"),
        country(locale),
        locale,
        format_folder_date(F.col("input_day")),
    )
    return (
        locales.join(jobs, "locale", "left")
        .withColumn("input_day", F.explode(day_array(days)))
        .select(
            *locales.columns,
            "input_day",
            "job_id",
            "log_id",
            folder.alias("input_folder"),
        )
    )


def summarize_extract_folders(profiles: DataFrame) -> DataFrame:
    """Return each extract folder's row counts and run tenant (the tenant with the most active rows)."""
    per_tenant = profiles.groupBy("extract_path", *TENANT).agg(
        F.count("*").alias("rows"), F.count_if(is_active()).alias("active")
    )
    is_candidate = has_tenant() & (F.col("active") > 0)
    folders = per_tenant.groupBy("extract_path").agg(
        F.min(
            F.when(
                is_candidate,
                F.struct((-F.col("active")).alias("rank"), *TENANT, "active"),
            )
        ).alias("leader"),
        F.sum("rows").alias("profile_rows"),
        F.sum("active").alias("active_rows"),
        F.count_if(is_candidate).alias("tenants"),
        F.sum(F.when(is_candidate, F.col("active")).otherwise(0)).alias("with_tenant"),
    )
    return folders.select(
        "extract_path",
        "leader.tpid",
        "leader.eapid",
        "profile_rows",
        "active_rows",
        "tenants",
        (F.col("with_tenant") - F.zeroifnull("leader.active")).alias("foreign_rows"),
        (F.col("active_rows") - F.col("with_tenant")).alias("rows_without_tenant"),
    )


def check_extract_availability(
    etl_config: DataFrame, central_log: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Report, per run locale and day, whether a run can start and the reason if it cannot."""
    expected_inputs = resolve_input_folders(
        get_run_locales(etl_config),
        etl_config,
        central_log,
        list_extract_dates(profiles),
    )
    folder_counts = profiles.groupBy(F.col("extract_path").alias("input_folder")).agg(
        F.count("*").alias("profile_rows"), F.count_if(is_active()).alias("active_rows")
    )
    state = (
        F.when(F.col("job_id").isNull(), "no_job")
        .when(F.col("log_id").isNull(), "no_load")
        .when(F.col("profile_rows") == 0, "no_folder")
        .when(F.col("active_rows") == 0, "no_active_rows")
        .otherwise("ready")
    )
    count_cols = ["profile_rows", "active_rows"]
    joined = expected_inputs.join(folder_counts, "input_folder", "left").fillna(
        0, count_cols
    )
    return joined.select(*expected_inputs.columns, *count_cols, state.alias("state"))
