"""Tests that force the code paths for large or skewed inputs on small datasets and compare with brute-force results."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortmill.operators import masks
from cohortmill.operators.components import connected_components
from cohortmill.operators.itemsets import mine_frequent_itemsets
from cohortmill.operators.joins import join_lookup
from cohortmill.operators.sequences import fill_nulls_by_key, with_preceding_values
from cohortmill.plans.index import PLANS
from cohortmill.plans.inputs import load_profiles_and_rules
from cohortmill.runtime import create_local_df
from tests.comparing import assert_df_equal, query_expected_table, collect_sorted_rows
from tests.crosscheck import get_reference_sql

pytestmark = pytest.mark.usefixtures("as_if_large")

SIZE_DEPENDENT_PLANS = [
    "campaign_segments",
    "campaign_readiness",
    "campaign_audience_sizes",
    "contact_pressure",
    "statement_module_eligibility",
    "exclusive_segment_assignment",
    "traveler_identity_groups",
    "outdated_profile_rows",
    "opt_out_purge",
    "run_load_lineage",
    "run_reconstruction",
    "load_outages",
    "load_volume_anomalies",
    "stream_unfinished_runs",
    "stream_loyalty_triggers",
]


@pytest.fixture(scope="module")
def events():
    """Return (key, position, value) rows with one hot key and long runs of null values."""
    rng = random.Random(0)
    keys = [1] * 7 + [2, 3, None]
    return [
        (rng.choice(keys), position, position if rng.random() < 0.02 else None)
        for position in range(600)
    ]


def largest_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_PLANS)
def test_plans_match_reference_without_broadcasts_and_across_blocks(
    spark, odd_dir, odd_crosscheck, name
):
    assert_df_equal(
        PLANS[name](spark, odd_dir),
        query_expected_table(odd_crosscheck, get_reference_sql(PLANS[name])),
    )


@pytest.mark.parametrize(
    "name",
    [
        "address_segment_sets",
        "segment_membership_changes",
        "segment_retention",
        "segment_sizes",
    ],
)
def test_plans_match_reference_with_wide_bitmasks(
    spark, odd_dir, odd_crosscheck, monkeypatch, name
):
    monkeypatch.setattr(masks, "NARROW_BITS", 0)
    assert_df_equal(
        PLANS[name](spark, odd_dir),
        query_expected_table(odd_crosscheck, get_reference_sql(PLANS[name])),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, events, how):
    events_df = create_local_df(spark, events, "key int, position int, value int")
    labels = [(1, "hot"), (2, "a"), (2, "b"), (4, "unused"), (None, "null")]
    lookup_df = create_local_df(spark, labels, "key int, label string")
    joined_df = join_lookup(events_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        events_df.join(lookup_df, "key", how)
    )
    assert largest_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("backward", [False, True])
def test_fills_nulls_across_blocks_of_hot_key(spark, events, backward):
    last_value_by_key, expected = {}, {}
    for key, position, value in reversed(events) if backward else events:
        if value is not None or key is None:
            last_value_by_key[key] = value
        expected[position] = last_value_by_key.get(key)
    events_df = create_local_df(spark, events, "key int, position int, value int")
    filled_df = fill_nulls_by_key(events_df, "key", ["position"], "value", backward)
    assert dict(collect_sorted_rows(filled_df, "position", "value")) == expected


@pytest.mark.parametrize("rows_kept", [20, 600])
def test_preceding_values_span_multiple_blocks(spark, events, rows_kept):
    keyed_rows = [(key, position) for key, position, _ in events[:rows_kept] if key]
    positions_by_key, expected = defaultdict(list), {}
    for key, position in keyed_rows:
        expected[position] = positions_by_key[key][-7:]
        positions_by_key[key].append(position)
    events_df = create_local_df(spark, keyed_rows, "key int, position int").withColumn(
        "value", F.col("position")
    )
    result_df = with_preceding_values(
        events_df, "key", ["position"], "value", 7, "recent"
    )
    assert dict(collect_sorted_rows(result_df, "position", "recent")) == expected


def test_contraction_finds_components_of_chain_star_and_isolated_edges(spark):
    nodes = random.Random(0).sample(range(-200, 200), 130)
    chain = nodes[:60]
    star = nodes[60:120]
    paired_nodes = nodes[120:]
    components = [
        chain,
        star,
        *zip(paired_nodes[0::2], paired_nodes[1::2], strict=True),
    ]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(node, star[0]) for node in star],
        *components[2:],
        components[2][::-1],
    ]
    result_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component)) for component in components for node in component
    )


def test_frequent_itemsets_match_reference_when_tenant_spans_many_shards(
    spark, odd_dir, odd_crosscheck
):
    itemsets_df = mine_frequent_itemsets(
        *load_profiles_and_rules(spark, odd_dir), sets_per_shard=10
    )
    assert_df_equal(
        itemsets_df,
        query_expected_table(
            odd_crosscheck, get_reference_sql(PLANS["frequent_segment_sets"])
        ),
    )
