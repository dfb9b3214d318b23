"""Audit logging: a detail log with one row per step and a central log with each completed run's final row."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.runtime import create_local_df
from cohortmill.sources import schemas
from cohortmill.sources.database import Database
from cohortmill.sources.files import Folder

# Monitoring and downstream jobs match on these log values to identify a run and its steps.
MAIN_SOURCE = "Segments"
LOYALTY_SOURCE = "Segments_loyalty"
PARAMETERS_OK = "parameters are correct"
PROFILES_IMPORTED = "traveler data imported"
RULES_IMPORTED = "segment definition imported"
COMPLETED = "process completed"
FAILED = "failed"
BAD_PARAMETERS = "parameters are improper"
NO_PROFILES = "current traveler data was not present"
NO_RULES = "segment definitions could not be imported"
NO_CAMPAIGNS = "campaign definitions could not be imported"
NOT_WRITTEN = "segment lookup could not be written"
UNSET = " "


class AuditRow(NamedTuple):
    locale: str
    step: int
    source_name: str
    source_id: int | None
    is_complete: int
    status: str
    start_date: datetime
    end_date: datetime
    error_message: str
    row_counts: int
    file_path: str


class Log(Protocol):
    """An append-only log table."""

    def append(self, df: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetLog:
    """A Parquet-backed log. Each append writes to its own subfolder so jobs can log concurrently."""

    spark: SparkSession
    path: str
    schema: str = schemas.AUDIT

    def append(self, df: DataFrame) -> None:
        df.write.parquet(f"{self.path}/{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        if not Folder(self.spark, self.path).exists():
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class DatabaseLog:
    """A database-backed log that maps the columns of `schema` to the table's actual column names.

    With a numeric `id_column`, reads are partitioned and appends are idempotent: rows whose ID
    already exists are skipped, so an interrupted job can safely be rerun.
    """

    database: Database
    table: str
    schema: str = schemas.LOG_FIELDS
    id_column: str | None = None

    def append(self, df: DataFrame) -> None:
        conformed_df = schemas.conform_to_schema(
            self._not_stored(df) if self.id_column else df, self.schema
        )
        table_columns = self.database.read(self._existing_table).columns
        renamed_df = conformed_df.toDF(
            *[
                schemas.resolve_header(name, table_columns)
                for name in conformed_df.columns
            ]
        )
        self.database.append(renamed_df, self.table)

    def read(self) -> DataFrame:
        return schemas.conform_to_schema(
            self.database.read(self._existing_table, self.id_column), self.schema
        )

    def _not_stored(self, df: DataFrame) -> DataFrame:
        """Drop rows whose ID already exists in the table.

        Only IDs within the incoming range are fetched. Usually there are none, so the anti join is skipped.
        """
        min_id, max_id = df.agg(F.min(self.id_column), F.max(self.id_column)).first()
        existing_ids_df = (
            self.read()
            .select(self.id_column)
            .filter(F.col(self.id_column).between(min_id, max_id))
        )
        return (
            df
            if existing_ids_df.isEmpty()
            else df.join(existing_ids_df, self.id_column, "left_anti")
        )

    @cached_property
    def _existing_table(self) -> str:
        """Return the table name, first appending an empty DataFrame to create the table if needed."""
        self.database.append(
            create_local_df(self.database.spark, [], self.schema), self.table
        )
        return self.table


@dataclass(frozen=True)
class AuditTrail:
    spark: SparkSession
    detail: Log
    central: Log

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> AuditTrail:
        return cls(
            spark,
            ParquetLog(spark, f"{root}/detail"),
            ParquetLog(spark, f"{root}/central"),
        )

    @classmethod
    def in_database(
        cls, database: Database, detail_table: str, central_table: str
    ) -> AuditTrail:
        return cls(
            database.spark,
            DatabaseLog(database, detail_table),
            DatabaseLog(database, central_table),
        )

    def append(self, df: DataFrame) -> None:
        """Append all rows to the detail log and the completion rows to the central log."""
        self.detail.append(df)
        self.central.append(df.filter(F.col("status") == COMPLETED))

    def record(self, rows: Sequence[AuditRow]) -> None:
        """Write a small batch of audit rows buffered by a job."""
        if rows:
            df = create_local_df(self.spark, rows, schemas.AUDIT).coalesce(1)
            if any(row.status == COMPLETED for row in rows):
                self.append(df)
            else:
                self.detail.append(df)
