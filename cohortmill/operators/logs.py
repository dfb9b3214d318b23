"""Report on past runs and upstream loads using the detail and central logs.

One job may write a large share of a log, so nothing here runs a window over an entire source. To avoid
skew, ordering within a source is handled block by block in `sequences`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.dates import seconds_between
from cohortmill.functions.profiles import ascii_lower
from cohortmill.operators.deliveries import get_current_jobs, is_complete, is_load
from cohortmill.operators.joins import join_lookup
from cohortmill.operators.sequences import fill_nulls_by_key, with_preceding_values
from cohortmill.sources.audit_log import (
    COMPLETED,
    FAILED,
    MAIN_SOURCE,
    PARAMETERS_OK,
    PROFILES_IMPORTED,
)


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Deduplicate log rows that differ only in `log_id`, keeping the smallest id."""
    return log.groupBy(*log.drop("log_id").columns).agg(F.min("log_id").alias("log_id"))


def summarize_monthly_health(detail_log: DataFrame) -> DataFrame:
    """Aggregate completions, failures, empty runs, rows written and run duration per process and month."""
    is_successful = F.col("status") == COMPLETED
    start = F.col("start_date")
    end = F.col("end_date")
    duration_seconds = F.when(
        is_successful & (end >= start), seconds_between(start, end)
    )
    return (
        deduplicate_log(
            detail_log.filter(
                F.col("source_name").isNotNull()
                & F.col("source_id").isNotNull()
                & start.isNotNull()
            )
        )
        .groupBy(
            "source_name",
            "source_id",
            F.trunc(start.cast("date"), "month").alias("month"),
        )
        .agg(
            F.count_if(is_successful).alias("completed"),
            F.count_if(F.col("status") == FAILED).alias("failed"),
            F.count_if(is_successful & (F.col("row_counts") == 0)).alias("empty_runs"),
            F.coalesce(
                F.sum(F.when(is_successful, F.col("row_counts"))), F.lit(0)
            ).alias("rows_written"),
            F.try_divide(
                F.sum(duration_seconds).cast("double"), F.count(duration_seconds)
            ).alias("mean_seconds"),
            F.max(duration_seconds).cast("double").alias("max_seconds"),
        )
    )


def find_outages(central_log: DataFrame) -> DataFrame:
    """Find periods of consecutive incomplete loads for each upstream job.

    Each incomplete attempt is backfilled with the next complete load; attempts that share it form one outage.
    """
    order_cols = ["start_date", "log_id"]
    attempts = deduplicate_log(
        central_log.filter(is_load() & F.col("start_date").isNotNull())
    ).select(
        "source_id",
        *order_cols,
        is_complete().eqNullSafe(True).alias("good"),
        F.when(is_complete(), F.struct(*order_cols)).alias("recovery"),
    )
    return (
        fill_nulls_by_key(attempts, "source_id", order_cols, "recovery", backward=True)
        .filter(~F.col("good"))
        .groupBy("source_id", "recovery")
        .agg(
            F.min(F.struct(*order_cols)).alias("first"), F.count("*").alias("attempts")
        )
        .select(
            "source_id",
            F.col("first.log_id").alias("first_log_id"),
            F.col("first.start_date").alias("began_at"),
            "attempts",
            F.col("recovery.start_date").alias("recovered_at"),
        )
    )


def sessionize_runs(detail_log: DataFrame) -> DataFrame:
    """Group the main job's step rows into runs. Steps have no run id, so each is assigned to the last run started."""
    order_cols = ["end_date", "log_id"]
    status = F.col("status")
    is_main_job_step = (
        (F.col("source_name") == MAIN_SOURCE)
        & F.col("source_id").isNotNull()
        & F.col("end_date").isNotNull()
    )
    steps = deduplicate_log(detail_log.filter(is_main_job_step)).select(
        "source_id",
        *order_cols,
        F.when(status == COMPLETED, "completed")
        .when(status == FAILED, "failed")
        .alias("outcome"),
        F.when(status == PARAMETERS_OK, F.struct("log_id", "start_date")).alias(
            "opening"
        ),
    )
    first_terminal_step = F.min(
        F.when(F.col("outcome").isNotNull(), F.struct(*order_cols, "outcome"))
    )
    return (
        fill_nulls_by_key(steps, "source_id", order_cols, "opening")
        .filter(F.col("opening").isNotNull())
        .groupBy(
            F.col("opening.log_id").alias("first_log_id"),
            "source_id",
            F.col("opening.start_date").alias("started_at"),
        )
        .agg(
            F.max("end_date").alias("ended_at"),
            F.count("*").alias("entries"),
            F.coalesce(first_terminal_step["outcome"], F.lit("stopped")).alias(
                "outcome"
            ),
        )
    )


def find_log_discrepancies(detail_log: DataFrame, central_log: DataFrame) -> DataFrame:
    """Find completed runs whose final row is missing or duplicated in either log, or whose row counts differ."""
    run_keys = ["source_name", "source_id", "start_date", "file_path"]
    in_detail = F.col("in_detail")
    metrics = {
        "detail_rows": F.count_if(in_detail),
        "central_rows": F.count_if(~in_detail),
        "detail_count": F.max(F.when(in_detail, F.col("row_counts"))),
        "central_count": F.max(F.when(~in_detail, F.col("row_counts"))),
    }
    discrepancy = (
        F.when(F.col("central_rows") == 0, "missing_central")
        .when(F.col("detail_rows") == 0, "missing_detail")
        .when(
            ~F.col("detail_count").eqNullSafe(F.col("central_count")), "count_differs"
        )
        .when(F.greatest("detail_rows", "central_rows") > 1, "repeated")
    )
    return (
        detail_log.withColumn("in_detail", F.lit(True))
        .unionByName(central_log.withColumn("in_detail", F.lit(False)))
        .filter(F.col("status") == COMPLETED)
        .groupBy(*run_keys)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select(*run_keys, discrepancy.alias("finding"), *metrics)
        .filter(F.col("finding").isNotNull())
    )


def trace_import_lineage(
    detail_log: DataFrame,
    central_log: DataFrame,
    process_config: DataFrame,
    etl_config: DataFrame,
) -> DataFrame:
    """Trace each profile import to the latest load of its locale's job that had completed when the import started.

    This is an as-of join. Imports and loads are unioned into one timeline per job and forward-filled, so
    each import matches one load rather than all earlier ones.
    """
    processes = process_config.select(
        F.col("id").alias("source_id"), ascii_lower(F.col("locale")).alias("locale")
    )
    jobs = processes.join(
        get_current_jobs(etl_config).select("locale", "job_id"), "locale", "left"
    )
    imports = detail_log.filter(
        (F.col("source_name") == MAIN_SOURCE) & (F.col("status") == PROFILES_IMPORTED)
    ).select(
        "source_id",
        F.col("start_date").alias("time"),
        F.lit(True).alias("is_import"),
        "log_id",
    )
    loads = central_log.filter(
        is_load() & is_complete() & F.col("end_date").isNotNull()
    ).select(
        F.col("source_id").alias("job_id"),
        F.col("end_date").alias("time"),
        F.lit(False).alias("is_import"),
        "log_id",
        F.struct("log_id", "end_date").alias("load"),
    )
    timeline = join_lookup(imports, jobs, ["source_id"], "left").unionByName(
        loads, allowMissingColumns=True
    )
    age = F.floor(seconds_between(F.col("load.end_date"), F.col("time"))).cast("bigint")
    return (
        fill_nulls_by_key(timeline, "job_id", ["time", "is_import", "log_id"], "load")
        .filter("is_import")
        .select(
            "log_id",
            "locale",
            "job_id",
            F.col("load.log_id").alias("load_log_id"),
            age.alias("age_seconds"),
        )
    )


def detect_volume_anomalies(
    central_log: DataFrame,
    window_size: int = 7,
    min_history: int = 3,
    factor: float = 2.0,
) -> DataFrame:
    """Find complete loads whose row count is more than `factor` times above or below the prior loads' rolling median."""
    order_cols = ["start_date", "log_id"]
    row_count = F.col("row_counts")
    median = F.col("usual_rows")
    valid_loads = central_log.filter(
        is_load()
        & is_complete()
        & F.col("start_date").isNotNull()
        & row_count.isNotNull()
    )
    loads = deduplicate_log(valid_loads).select(
        "log_id", "source_id", "start_date", row_count
    )
    history_size = F.size("recent")
    lower, upper = (
        F.get("recent", F.shiftright(n, 1)).cast("double")
        for n in (history_size - 1, history_size)
    )
    return (
        with_preceding_values(
            loads, "source_id", order_cols, "row_counts", window_size, "recent"
        )
        .filter(history_size >= min_history)
        .withColumn("recent", F.sort_array("recent"))
        .withColumn("usual_rows", (lower + upper) / 2)
        .withColumn(
            "finding",
            F.when(row_count < median / factor, "low").when(
                row_count > median * factor, "high"
            ),
        )
        .filter(F.col("finding").isNotNull())
        .drop("recent")
    )
