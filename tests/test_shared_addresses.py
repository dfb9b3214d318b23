"""Test that shared address counts are the same whether an address is aggregated in one partition or across all."""

import pytest
from pyspark.sql import functions as F

from cohortmill.operators import addresses
from tests.building import make_profile, make_profiles_df, make_rule, make_rulebook
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

COUNT_COLUMNS = (
    "email_address",
    "profile_rows",
    "active_rows",
    "travelers",
    "segment_sets",
)
# All addresses and travelers in this module are synthetic.
UNIQUE_ADDRESS_PROFILES = [
    make_profile(f"{n}@example.test", traveler_id=n) for n in range(400)
]


@pytest.fixture(scope="module")
def rulebook(spark):
    return make_rulebook(
        spark,
        make_rule(1, "app_user = 1"),
        make_rule(2, "searches_30d > 0"),
        make_rule(1, "app_user = 1", tpid=2),
    )


def collect_shuffle_metrics(df) -> list[tuple[int, list[int]]]:
    """Execute the DataFrame and return (records written, bytes per partition) for each shuffle stage."""
    df.collect()
    shuffle_metrics = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage":
            records_written = (
                node.plan().metrics().apply("shuffleRecordsWritten").value()
            )
            shuffle_metrics.append(
                (records_written, list(node.mapStats().get().bytesByPartitionId()))
            )
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return shuffle_metrics


def test_non_skewed_addresses_are_shuffled_once(spark, rulebook):
    rows = [
        *UNIQUE_ADDRESS_PROFILES,
        make_profile("ann", traveler_id=1),
        make_profile("ann", traveler_id=2, app_user=1),
    ]
    shared_df = addresses.find_shared_addresses(
        make_profiles_df(spark, *rows), rulebook
    )
    assert collect_sorted_rows(shared_df, *COUNT_COLUMNS) == [("ann", 2, 2, 2, 2)]
    assert [
        records_written for records_written, _ in collect_shuffle_metrics(shared_df)
    ] == [len(rows)]


@pytest.mark.parametrize(
    "travelers", [range(2000), [None] * 2000], ids=["many travelers", "no traveler"]
)
def test_placeholder_address_does_not_cause_partition_skew(spark, rulebook, travelers):
    guest_rows = [
        make_profile("guest", traveler_id=traveler_id) for traveler_id in travelers
    ]
    shared_df = addresses.find_shared_addresses(
        make_profiles_df(spark, *UNIQUE_ADDRESS_PROFILES, *guest_rows), rulebook
    )
    assert collect_sorted_rows(shared_df, *COUNT_COLUMNS) == [
        ("guest", 2000, 2000, len(set(travelers) - {None}), 1)
    ]
    _, bytes_per_partition = max(collect_shuffle_metrics(shared_df))
    assert max(bytes_per_partition) < 0.25 * sum(bytes_per_partition)


@pytest.mark.parametrize(
    "hot",
    [[], ["ann", ""], ["ann", "", "bob", "cat", "dan"]],
    ids=["none", "some", "all"],
)
def test_hot_key_handling_preserves_counts_for_nulls_duplicates_and_empty_sets(
    spark, rulebook, monkeypatch, hot
):
    monkeypatch.setattr(
        addresses,
        "_may_be_hot",
        lambda _: F.col("email_address").isin(hot),
        raising=False,
    )
    profiles_df = make_profiles_df(
        spark,
        *[make_profile(None, traveler_id=1)] * 2,
        *[make_profile("")] * 2,
        *[make_profile("ann", traveler_id=1, app_user=1)] * 2,
        make_profile("ann", traveler_id=2, app_user=1, tpid=2),
        make_profile("ann", app_user=1, searches_30d=1),
        make_profile("ann", traveler_id=1, app_user=1, tpid=None),
        make_profile("ann", traveler_id=3, searches_30d=1, mer_status=0),
        make_profile("ann", day=7, traveler_id=1),
        make_profile("Ann", traveler_id=1),
        *[
            make_profile("bob", traveler_id=4, mer_status=status)
            for status in (0, None)
        ],
        *[
            make_profile("cat", traveler_id=traveler_id, extract_path=None)
            for traveler_id in (5, 6)
        ],
        make_profile("dan", traveler_id=7),
    )
    assert collect_sorted_rows(
        addresses.find_shared_addresses(profiles_df, rulebook), *COUNT_COLUMNS
    ) == [
        ("", 2, 2, 0, 1),
        ("ann", 6, 5, 3, 3),
        ("bob", 2, 0, 1, 0),
        ("cat", 2, 2, 2, 1),
    ]
