"""Ingest profile extracts, accepting mailable rows and quarantining invalid ones."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.profiles import is_active
from cohortmill.operators.deliveries import list_extract_dates
from cohortmill.operators.profile_reports import (
    ACCEPTED,
    count_by_ingestion_status,
    ingestion_status,
)
from cohortmill.sources.partitions import replace_partitions

QUARANTINE = "quarantine"


def load_extracts(profiles_df: DataFrame, root: str) -> DataFrame:
    """Load complete daily extracts into `root` and return counts of all input rows by ingestion status.

    Active rows are written with their `verdict` to `area=accepted` or `area=quarantine` in a single
    scan, partitioned by `extract_date`. Reloading a day overwrites its partitions in both areas.
    """
    area = F.when(F.col("verdict") == ACCEPTED, ACCEPTED).otherwise(QUARANTINE)
    classified_df = (
        profiles_df.filter(is_active())
        .withColumn("verdict", ingestion_status())
        .withColumn("area", area)
    )
    replace_partitions(
        classified_df,
        root,
        ["area", "extract_date"],
        product([ACCEPTED, QUARANTINE], list_extract_dates(profiles_df)),
    )
    return count_by_ingestion_status(profiles_df)
