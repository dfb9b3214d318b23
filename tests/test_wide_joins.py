"""Test that wide-row joins match a plain join at every lookup size and shuffle few unmatched rows."""

import pytest
from pyspark.sql import functions as F

from cohortmill.operators import joins
from cohortmill.operators.joins import Lookup, join_wide
from cohortmill.runtime import create_local_df
from tests.comparing import collect_sorted_rows


@pytest.fixture(params=["broadcast", "sieved", "crowded sieve", "shuffled"])
def any_size(request, monkeypatch):
    if request.param != "broadcast":
        request.getfixturevalue("as_if_large")
    if request.param in ("crowded sieve", "shuffled"):
        monkeypatch.setattr(
            joins, "MAX_MASKS", 2 if request.param == "crowded sieve" else 1
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_matches_plain_join(spark, any_size, how):
    keys = [*range(200), 3, 3, 4, 4, None]
    df = create_local_df(
        spark,
        [("a", key, "b") for key in keys],
        "_slot string, key bigint, _mask string",
    )
    lookup_rows = [(key, f"note {key}") for key in [*range(0, 150, 3), 6, 999, None]]
    lookup_df = create_local_df(spark, lookup_rows, "key bigint, note string")
    joined_df = join_wide(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(expected_df)


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    df = spark.range(100_000)
    candidates_df, unmatched_df = joins._split_by_bloom_filter(
        df, Lookup(df.filter("id % 20 = 0")), "id"
    )
    assert 5_000 <= candidates_df.count() < 6_500
    assert candidates_df.count() + unmatched_df.count() == 100_000
    assert unmatched_df.filter("id % 20 = 0").isEmpty()


def test_rejects_mismatched_key_types_and_full_outer_join(spark):
    df = spark.range(3)
    with pytest.raises(TypeError, match="same type"):
        join_wide(df, df.select(F.col("id").cast("int")), "id")
    with pytest.raises(ValueError, match="full"):
        join_wide(df, df, "id", "full")
