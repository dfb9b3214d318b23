"""Catalog for locating and reading an environment's input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.runtime import overridden
from cohortmill.sources import schemas
from cohortmill.sources.database import ENVIRONMENTS, Database
from cohortmill.sources.extracts import (
    TIMESTAMP_NTZ_CONF,
    read_file_stream,
    read_delivered_folders,
    read_extracts,
)

LOYALTY_FOLDER = "extracts/loyalty"

# Partition columns for parallel JDBC reads of the tables that grow over time.
SPLIT_COLUMNS = {
    "campaign_definition": "id",
    "central_log": "log_id",
    "process_details_log": "log_id",
}


@dataclass(frozen=True)
class Catalog:
    """Input tables for one environment. By default, each table is read from `root/<name>.parquet`.

    `environment` selects the rule table, whose name has an `_<environment>` suffix outside prod.
    `database` replaces `root` as the source of the rule, campaign, configuration and log tables. It is
    either a shared database or a mapping from environment name to database.
    `names` overrides table names and supports `{environment}` and `{Environment}` placeholders.
    `extract_root` makes the lookup jobs read raw extract folders instead of the profile tables.
    `profile_schema` declares the profile columns, which are also the columns that rules may reference.
    """

    spark: SparkSession
    root: str
    environment: str = "prod"
    database: Database | Mapping[str, Database] | None = None
    names: Mapping[str, str] = field(default_factory=dict)
    extract_root: str | None = None
    profile_schema: str = schemas.PROFILE

    def __post_init__(self) -> None:
        if self.environment not in ENVIRONMENTS:
            raise ValueError(
                f"the environment must be one of {ENVIRONMENTS}, got {self.environment!r}"
            )

    @classmethod
    def of(
        cls, spark: SparkSession, tables: Tables, environment: str | None = None
    ) -> Catalog:
        """Build a catalog from an existing catalog or a Parquet root path, optionally overriding the environment."""
        catalog = tables if isinstance(tables, Catalog) else cls(spark, tables)
        return catalog.in_environment(environment or catalog.environment)

    def in_environment(self, environment: str) -> Catalog:
        return replace(self, environment=environment)

    @property
    def own_database(self) -> Database | None:
        """Return this environment's database, never falling back to another environment's."""
        if not isinstance(self.database, Mapping):
            return self.database
        if self.environment not in self.database:
            raise ValueError(
                f"no database is configured for the environment {self.environment}"
            )
        return self.database[self.environment]

    def table(self, name: str) -> DataFrame:
        """Read a rule, campaign, configuration or log table and conform it to its declared schema."""
        if self.own_database:
            raw_df = self.own_database.read(
                self.stored_name(name), SPLIT_COLUMNS.get(name)
            )
        else:
            with overridden(self.spark, TIMESTAMP_NTZ_CONF):
                raw_df = self.spark.read.parquet(self._path(name))
        return schemas.conform_to_schema(raw_df, self.schema(name))

    def profiles(self) -> DataFrame:
        """Read the daily profile extracts for all markets."""
        return read_extracts(
            self.spark,
            [self._path("traveler_profiles")],
            self.schema("traveler_profiles"),
        )

    def confirmed_profile_schema(self) -> str:
        """Return the profile schema after validating the daily extracts against it. No rows are read."""
        self.profiles()
        return self.profile_schema

    def extracts(self, folders: Sequence[str]) -> DataFrame:
        """Read the profile rows from the given extract folders, including their `extract_path`."""
        if self.extract_root:
            return read_delivered_folders(
                self.spark, self.extract_root, folders, self.profile_schema
            )
        return self.profiles().filter(F.col("extract_path").isin(list(folders)))

    def loyalty_profiles(self) -> DataFrame:
        """Read the single loyalty extract that covers all markets."""
        path = (
            f"{self.extract_root}/{LOYALTY_FOLDER}"
            if self.extract_root
            else self._path("loyalty_profiles")
        )
        return read_extracts(self.spark, [path], self.schema("loyalty_profiles"))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a Parquet table as a file stream."""
        return read_file_stream(
            self.spark, self._path(name), self.schema(name), max_files_per_trigger
        )

    def schema(self, name: str) -> str:
        extra_columns = {
            "traveler_profiles": schemas.DELIVERY_COLUMNS,
            "loyalty_profiles": schemas.LOYALTY_COLUMNS,
        }
        return (
            f"{self.profile_schema}, {extra_columns[name]}"
            if name in extra_columns
            else schemas.TABLES[name]
        )

    def stored_name(self, name: str) -> str:
        if name in self.names:
            return self.names[name].format(
                environment=self.environment, Environment=self.environment.title()
            )
        if name == "segment_definition" and self.environment != "prod":
            return f"{name}_{self.environment}"
        return name

    def _path(self, name: str) -> str:
        return f"{self.root}/{self.stored_name(name)}.parquet"


# A plan's input: the root path of the Parquet tables, or a Catalog for any other setup.
Tables = str | Catalog
