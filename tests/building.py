"""Builders for small test tables. All people, addresses and campaigns are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmill.operators.rulebook import Rulebook
from cohortmill.sources import schemas
from tests.crosscheck import TABLES

SCHEMAS = schemas.TABLES | {
    "segment_definition_dev": schemas.TABLES["segment_definition"],
    "traveler_profiles": f"{schemas.PROFILE}, {schemas.DELIVERY_COLUMNS}",
    "loyalty_profiles": f"{schemas.PROFILE}, {schemas.LOYALTY_COLUMNS}",
}


def feb(day: int) -> date:
    return date(2018, 2, day)


def make_profile(
    address: str | None = "a@example.test", day: int = 8, **overrides: object
) -> dict:
    """Build an active profile row for tenant (1, 0), then apply `overrides`."""
    defaults = {
        "tpid": 1,
        "eapid": 0,
        "mer_status": 1,
        "extract_path": f"extracts/US/en_us/2018/02/{day:02}",
    }
    return defaults | {"email_address": address, "extract_date": feb(day)} | overrides


def make_rule(
    segment_id: int | None, criteria: str | None, **overrides: object
) -> dict:
    """Build an active rule row for tenant (1, 0), then apply `overrides`."""
    defaults = {"tpid": 1, "eapid": 0, "segment_deleted_flag": 0}
    return (
        defaults
        | {"segment_type_id": segment_id, "segment_criteria": criteria}
        | overrides
    )


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted ids increment from 1; other omitted columns are null."""
    with_ids = [
        dict.fromkeys(["id", "log_id", "edit_id"], row_id) | row
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        with_ids, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def make_profiles_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, "traveler_profiles", rows)


def make_rulebook(spark: SparkSession, *rules: Mapping) -> Rulebook:
    return Rulebook.load(make_df(spark, "segment_definition", rules))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to `folder` as Parquet and return its path. Tables that are not provided are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_file_atomically(folder: Path, table: pa.Table) -> None:
    """Add a Parquet file to `folder`, writing under a hidden name and then renaming, as an upstream job should."""
    folder.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(table, folder / f"_{file_name}")
    (folder / f"_{file_name}").rename(folder / file_name)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under `folder`, for detecting rewrites."""
    mtimes = {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
    assert mtimes
    return mtimes
