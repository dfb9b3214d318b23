"""Readers for Parquet profile extracts with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.runtime import run_concurrently, create_local_df, overridden
from cohortmill.sources.files import Folder, source_folder
from cohortmill.sources.schemas import require_columns

# Read timestamps stored without a time zone as TIMESTAMP_NTZ, regardless of the session config.
TIMESTAMP_NTZ_CONF = {"spark.sql.parquet.inferTimestampNTZ.enabled": "true"}


def read_extracts(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read extracts into one DataFrame, raising if a declared column is missing or has the wrong type."""
    _validate_extract_schemas(spark, paths, schema, allow_missing=False)
    return spark.read.schema(schema).parquet(*paths)


def read_date_partitions(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read an archive's `extract_date=<day>` partitions, allowing for schema evolution.

    Declared columns missing from a partition are read as null, so the same rules run on every date.
    Type mismatches still raise an error, and extra columns are never read.
    """
    archive = Folder(spark, root)
    _validate_extract_schemas(
        spark,
        [archive.path(partition) for partition in archive.matching("extract_date=*")],
        schema,
        allow_missing=True,
    )
    return spark.read.schema(f"{schema}, extract_date date").parquet(root)


def read_delivered_folders(
    spark: SparkSession, root: str, folders: Sequence[str], schema: str
) -> DataFrame:
    """Read the given folders in one scan, recording each row's source folder in `extract_path`.

    Folders are relative to `root` unless they are absolute paths or URIs. Missing folders are skipped.
    """
    names_by_uri: dict[str, list[str]] = {}
    paths_by_uri: dict[str, str] = {}
    for name in dict.fromkeys(folders):
        folder = Folder(
            spark, name if name.startswith("/") or ":/" in name else f"{root}/{name}"
        )
        if name.strip() and folder.exists():
            uri = folder.uri()
            names_by_uri.setdefault(uri, []).append(name)
            paths_by_uri[uri] = folder.path()
    if not paths_by_uri:
        return create_local_df(spark, [], f"{schema}, extract_path string")
    folder_names_map = F.create_map(
        *[F.lit(part) for entry in names_by_uri.items() for part in entry]
    )
    df = read_extracts(spark, list(paths_by_uri.values()), schema)
    return df.withColumn("extract_path", F.explode(folder_names_map[source_folder()]))


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if Folder(spark, path).is_file():
        # The file source accepts only directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _validate_extract_schemas(
    spark: SparkSession, paths: Sequence[str], expected_schema: str, allow_missing: bool
) -> None:
    """Validate each extract's schema using the Parquet footer of one of its files."""
    with overridden(spark, TIMESTAMP_NTZ_CONF):
        actual_schemas = run_concurrently(
            spark, lambda path: spark.read.parquet(path).schema, paths
        )
    for actual_schema in actual_schemas:
        require_columns(actual_schema, expected_schema, allow_missing)
