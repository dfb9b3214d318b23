"""JDBC access to relational database tables."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from cohortmill.runtime import new_scratch_path, is_local
from cohortmill.sources.schemas import resolve_header

ENVIRONMENTS = ("prod", "dev", "test")
SETTINGS_PREFIX = "spark.cohortmill.jdbc."


@dataclass(frozen=True)
class Database:
    """A database connection configured with Spark JDBC options such as `url`, `user` and `password`.

    `connections` limits the number of concurrent read or write tasks.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    @classmethod
    def from_settings(
        cls, spark: SparkSession, environment: str = "prod"
    ) -> Database | None:
        """Return an environment's database from the session config, or None if no URL is set.

        `spark.cohortmill.jdbc.<option>` applies to all environments, and
        `spark.cohortmill.jdbc.<environment>.<option>` overrides it for one environment.
        """
        defaults, overrides = {}, {}
        for key, value in spark.conf.getAll.items():
            if key.startswith(SETTINGS_PREFIX):
                name = key.removeprefix(SETTINGS_PREFIX)
                scope, _, option = name.partition(".")
                if scope == environment:
                    overrides[option] = value
                elif scope not in ENVIRONMENTS:
                    defaults[name] = value
        return (
            cls(spark, defaults | overrides) if "url" in defaults | overrides else None
        )

    @classmethod
    def by_environment(cls, spark: SparkSession) -> dict[str, Database]:
        """Return the configured databases, keyed by environment."""
        return {
            name: database
            for name in ENVIRONMENTS
            if (database := cls.from_settings(spark, name))
        }

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an empty embedded Derby database for local development, visible only to this process."""
        if not is_local(spark):
            raise RuntimeError(
                f"executors cannot share an embedded database; set {SETTINGS_PREFIX}url"
            )
        spark.sparkContext.setSystemProperty("derby.stream.error.file", os.devnull)
        uri = urlparse(new_scratch_path(spark, "database"))
        storage = "directory" if uri.scheme in ("", "file") else "memory"
        # Disable predicate pushdown: Derby cannot compare the CLOB columns that Spark creates for strings.
        return cls(
            spark,
            {
                "url": f"jdbc:derby:{storage}:{uri.path};create=true",
                "pushDownPredicate": "false",
            },
        )

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table with predicate pushdown, in parallel if a numeric `partition_column` is given.

        Padded column names are trimmed in a subquery because Spark drops the padding in pushed-down filters.
        """
        df = self._load(dbtable=table)
        if any(column != column.strip() for column in df.columns):
            select_exprs = [
                f"{self._quoted(column)} AS {self._quoted(column.strip())}"
                for column in df.columns
            ]
            return self.read(
                f"(SELECT {', '.join(select_exprs)} FROM {table}) trimmed",
                partition_column,
            )
        if partition_column is None:
            return df
        # Compute the bounds in the database; Spark would fetch the whole column in a single task.
        column = self._quoted(resolve_header(partition_column, df.columns))
        lower, upper = self._load(
            query=f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
        ).first()
        if lower == upper:
            return df
        return self._load(
            dbtable=table,
            partitionColumn=column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=self.connections,
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table, creating it if needed. Each task commits its rows atomically."""
        df.coalesce(self.connections).write.save(
            format="jdbc", mode="append", **self.options, dbtable=table
        )

    def revise(
        self,
        table: str,
        key: str,
        updates: Sequence[Mapping],
        inserts: Sequence[Mapping],
    ) -> None:
        """Update rows by `key` and insert new rows in one transaction. Intended for small configuration tables."""
        table_columns = self._load(dbtable=table).columns
        identifiers = {
            name: self._quoted(resolve_header(name, table_columns))
            for name in set().union(*updates, *inserts)
        }
        statements = []
        for row in updates:
            new_values = {name: value for name, value in row.items() if name != key}
            set_clause = ", ".join(f"{identifiers[name]} = ?" for name in new_values)
            statements.append(
                (
                    f"UPDATE {table} SET {set_clause} WHERE {identifiers[key]} = ?",
                    [*new_values.values(), row[key]],
                )
            )
        for row in inserts:
            columns = ", ".join(identifiers[name] for name in row)
            placeholders = ", ".join("?" * len(row))
            statements.append(
                (
                    f"INSERT INTO {table} ({columns}) VALUES ({placeholders})",
                    row.values(),
                )
            )
        with self._transaction() as connection:
            for sql, values in statements:
                with closing(connection.prepareStatement(sql)) as statement:
                    for position, value in enumerate(values, start=1):
                        statement.setObject(position, value)
                    statement.executeUpdate()

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a raw JDBC connection, since Spark's writer supports neither updates nor multi-statement transactions."""
        properties = getattr(self.spark._jvm, "java.util.Properties")()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        driver_manager = getattr(self.spark._jvm, "java.sql.DriverManager")
        with closing(
            driver_manager.getConnection(self.options["url"], properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _load(self, **read_options: object) -> DataFrame:
        options = {
            "fetchsize": "10000",
            **self.options,
            "preferTimestampNTZ": "true",
            **read_options,
        }
        return self.spark.read.load(format="jdbc", **options)

    def _quoted(self, column: str) -> str:
        """Quote a column name using the database's JDBC dialect."""
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.options["url"]).quoteIdentifier(column)
