"""Test that joins to lookups too large to broadcast match a plain join and salt only the hot keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortmill.operators import joins
from cohortmill.operators.joins import join_lookup

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have key 6, a third a null key, and the rest unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 6 WHEN 1 THEN int(id) END AS key"
    return spark.range(9000).selectExpr(
        "id", key_expr, "'own' AS _salt", "'own' AS _key", "'own' AS _pieces"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("key_type", ["int", "bigint", "double"])
def test_matches_plain_join(spark, rows, how, key_type):
    lookup_df = spark.range(200).selectExpr(
        f"CAST(nullif(id % 100, 0) AS {key_type}) AS key", "id AS value"
    )
    joined_df = join_lookup(rows, lookup_df, ["key"], how)
    expected_df = rows.join(lookup_df, ["key"], how)
    assert joined_df.dtypes == expected_df.dtypes
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_supports_composite_and_struct_join_keys(spark, rows):
    nested_df = rows.selectExpr("id", "struct(key) AS key", "string(id % 2) AS side")
    lookup_df = nested_df.filter("id < 30").groupBy("key", "side").count()
    joined_df = join_lookup(nested_df, lookup_df, ["key", "side"])
    expected_df = nested_df.join(lookup_df, ["key", "side"])
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_empty_input_returns_no_rows(rows):
    assert (
        join_lookup(
            rows.limit(0), rows.select("key").distinct(), ["key"], "left"
        ).collect()
        == []
    )


def test_distributes_hot_and_null_keys_across_all_partitions(spark, rows):
    joined_df = join_lookup(
        rows,
        spark.range(100).selectExpr("int(id) AS key", "id AS value"),
        ["key"],
        "left",
    )
    rows_per_partition = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert len(rows_per_partition) == 8
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 5


def test_salts_only_a_bounded_number_of_hot_keys(rows, monkeypatch):
    monkeypatch.setattr(joins, "MAX_PIECES", 9)
    assert dict(joins._find_hot_keys(rows, F.col("key")).collect()) == {6: 3, None: 3}
