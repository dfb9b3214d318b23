"""Helpers for comparing results regardless of row order, including duplicate rows."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from tests.crosscheck import Crosscheck


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()),
        key=_row_sort_key,
    )


def query_expected_table(crosscheck: Crosscheck, query: str) -> pa.Table:
    return crosscheck.connection.sql(crosscheck.complete(query)).to_arrow_table()


def query_expected_rows(crosscheck: Crosscheck, query: str) -> list[tuple]:
    return _sorted_rows(query_expected_table(crosscheck, query))


def assert_df_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, including duplicates. Floats are compared with a tolerance."""
    actual = df.toArrow()
    assert [_describe_field(field) for field in actual.schema] == [
        _describe_field(field) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def _describe_field(field: pa.Field) -> tuple[str, str]:
    return field.name, (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_sort_key,
    )


def _row_sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else left == right
    )
