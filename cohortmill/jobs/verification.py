"""Reconcile stored lookups with the central log as the final check before sending email."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.dates import RunDates
from cohortmill.functions.id_lists import tokens
from cohortmill.functions.profiles import has_tenant
from cohortmill.jobs.runs import Deployment
from cohortmill.operators.deliveries import is_complete
from cohortmill.runtime import create_local_df
from cohortmill.sources.lookup_store import LOYALTY_AREA, MAIN_AREA, LookupStore

STATUS_VALID = "sound"


def verify_lookups(
    deployment: Deployment, environment: str, instant: datetime
) -> DataFrame:
    """Reconcile a nightly run's main and loyalty lookups with the central log and validate their rows.

    Each folder's `verdict` is the first that applies: 'unlogged' if no completed run logged it,
    'missing' if rows were logged but the folder is absent or incomplete, 'count_differs' if its row
    count differs from the latest log entry, 'malformed' if it has `faulty_rows`, otherwise 'sound'.
    A skipped loyalty run logs no rows and writes no folder, which is valid. Locales that failed
    before writing are not listed.
    """
    deployment, output_date = (
        deployment.in_environment(environment),
        RunDates.at(instant).output_date,
    )
    areas = (MAIN_AREA, LOYALTY_AREA)
    folder = F.col("file_path")
    is_run_output = F.substring_index(folder, "/", 1).isin(*areas) & folder.endswith(
        f"/{environment}/{output_date}"
    )
    logged_counts_df = (
        deployment.audit.central.read()
        .filter(is_complete() & is_run_output)
        .groupBy(folder.alias("output_folder"))
        .agg(F.max_by("row_counts", "end_date").alias("logged_rows"))
    )
    complete_folders = [
        name
        for area in areas
        for name in deployment.store.folders(area, environment, output_date)
    ]

    logged_rows = F.col("logged_rows")
    stored_rows = F.col("stored_rows")
    status = (
        F.when(logged_rows.isNull(), "unlogged")
        .when(stored_rows.isNull() & (logged_rows > 0), "missing")
        .when(stored_rows != logged_rows, "count_differs")
        .when(F.col("faulty_rows") > 0, "malformed")
        .otherwise(STATUS_VALID)
    )
    return logged_counts_df.join(
        _compute_folder_stats(deployment.store, complete_folders),
        "output_folder",
        "full",
    ).withColumn("verdict", status)


def _compute_folder_stats(store: LookupStore, folders: list[str]) -> DataFrame:
    """Count total and invalid rows per folder.

    A valid row has a tenant, matches its folder's locale, and includes its own segment ID in its ID list.
    """
    is_valid = (
        has_tenant()
        & (F.col("locale") == F.col("folder_locale"))
        & F.array_contains(
            tokens(F.col("segment_type_id_concat")), F.col("segment_type_id")
        )
    )
    counts_df = (
        store.read_with_origin(folders)
        .groupBy("output_folder")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if(~is_valid.eqNullSafe(True)).alias("faulty_rows"),
        )
    )
    folders_df = create_local_df(
        store.spark, [(name,) for name in folders], "output_folder string"
    )
    return folders_df.join(counts_df, "output_folder", "left").fillna(0)
