"""CSV exports for the email sender, partitioned by launch date and tenant."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.runtime import run_concurrently, create_local_df, materialize
from cohortmill.sources.files import Folder, new_backup_folder_name
from cohortmill.sources.schemas import conform_to_schema

FOLDER_KEYS = ("launch_date", "tpid", "eapid")
FOLDER_SCHEMA = "launch_date date, tpid bigint, eapid bigint"
SEND_SCHEMA = f"{FOLDER_SCHEMA}, mailbox string, campaign_id bigint, template_id bigint, segment_type_id_concat string"
MANIFEST = "_manifest"

# Escape quotes by doubling them (RFC 4180), and preserve whitespace and line breaks in mailbox values.
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "quoteAll": True,
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class SendFiles:
    """Daily CSV exports, each published atomically with a manifest of row counts per tenant."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)

    def export(self, recipients_df: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the partitions for `days` with `recipients_df`, backing up old data under `_superseded`."""
        backup_folder = new_backup_folder_name()
        with self._root.staging() as staging:
            writer = recipients_df.hint("rebalance", *FOLDER_KEYS).write.partitionBy(
                *FOLDER_KEYS
            )
            writer.options(**CSV_FORMAT).csv(self._root.path(staging))
            counts_df = (
                self._read(staging, [staging])
                .groupBy(*FOLDER_KEYS)
                .agg(F.count("*").alias("rows"))
            )
            counts_df = materialize(counts_df)

            def publish_partition(day: date) -> None:
                folder_name = _day_folder(day)
                manifest_df = counts_df.filter(F.col("launch_date") == day).coalesce(1)
                manifest_df.write.options(**CSV_FORMAT).csv(
                    self._root.path(f"{staging}/{folder_name}/{MANIFEST}")
                )
                self._root.exchange(
                    f"{staging}/{folder_name}",
                    folder_name,
                    keep_as=f"{backup_folder}/{folder_name}",
                )

            run_concurrently(self.spark, publish_partition, days)

    def read(self, days: Sequence[date]) -> DataFrame:
        return (
            self._read("", list(map(_day_folder, days)))
            if days
            else create_local_df(self.spark, [], SEND_SCHEMA)
        )

    def manifest(self, day: date) -> DataFrame:
        reader = self.spark.read.schema(f"{FOLDER_SCHEMA}, rows bigint").options(
            **CSV_FORMAT
        )
        return reader.csv(self._root.path(f"{_day_folder(day)}/{MANIFEST}/*.csv"))

    def _read(self, base_path: str, folder_names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(SEND_SCHEMA).options(
            **CSV_FORMAT, basePath=self._root.path(base_path)
        )
        return conform_to_schema(
            reader.csv(list(map(self._root.path, folder_names))), SEND_SCHEMA
        )


def _day_folder(day: date) -> str:
    return f"launch_date={day}"
