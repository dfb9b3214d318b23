"""Plans for writing audit logs to a database and analyzing past runs and upstream loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.operators import logs
from cohortmill.sources import schemas
from cohortmill.sources.audit_log import AuditTrail, DatabaseLog
from cohortmill.sources.catalog import Catalog, Tables
from cohortmill.sources.database import Database


def log_database_append(
    spark: SparkSession, tables: Tables, database: Database | None = None
) -> DataFrame:
    """Append the detail log to the `detail` and `central` database tables and return their union.

    Uses `database` if given, then the database in the session config, then an embedded database.
    Rows whose log ID already exists in the target table are skipped.
    """
    database = database or Database.from_settings(spark) or Database.embedded(spark)
    targets = [
        DatabaseLog(database, name, schemas.LOG, id_column="log_id")
        for name in ("detail", "central")
    ]
    AuditTrail(spark, *targets).append(
        Catalog.of(spark, tables).table("process_details_log")
    )
    detail_df, central_df = (
        log.read().select(F.lit(log.table).alias("log_table"), "*") for log in targets
    )
    return detail_df.unionByName(central_df)


def run_health_by_month(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarize completions, failures, empty runs, rows written and duration per process and month."""
    return logs.summarize_monthly_health(
        Catalog.of(spark, tables).table("process_details_log")
    )


def run_reconstruction(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sessionize the main job's step rows into runs and report each run's outcome."""
    return logs.sessionize_runs(Catalog.of(spark, tables).table("process_details_log"))


def log_reconciliation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find runs whose final row is missing from one log, is duplicated, or has mismatched row counts."""
    catalog = Catalog.of(spark, tables)
    return logs.find_log_discrepancies(
        catalog.table("process_details_log"), catalog.table("central_log")
    )


def run_load_lineage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Trace each profile import to its upstream load and report the load's age at import time."""
    table_names = ("process_details_log", "central_log", "process_config", "etl_config")
    return logs.trace_import_lineage(*map(Catalog.of(spark, tables).table, table_names))


def load_outages(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find periods in which an upstream job had no completed load, along with the recovery time."""
    return logs.find_outages(Catalog.of(spark, tables).table("central_log"))


def load_volume_anomalies(spark: SparkSession, tables: Tables) -> DataFrame:
    """Detect completed loads whose row count deviates sharply from the job's recent baseline."""
    return logs.detect_volume_anomalies(Catalog.of(spark, tables).table("central_log"))
