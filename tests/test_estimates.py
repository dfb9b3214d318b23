"""Tests that approximate results and random samples stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from cohortmill.operators.holdout import assign_holdout
from cohortmill.operators.rule_reports import compute_match_rates
from cohortmill.plans import estimates, memberships
from cohortmill.plans.inputs import load_profiles_and_rules
from tests.comparing import query_expected_rows, collect_sorted_rows
from tests.crosscheck import read_sql_file


def get_exact_rows(crosscheck, query_name):
    return query_expected_rows(crosscheck, read_sql_file(estimates, query_name))


@pytest.fixture(scope="module")
def daily_members(any_crosscheck):
    members = defaultdict(lambda: defaultdict(set))
    for day, *segment, address in get_exact_rows(any_crosscheck, "daily_members"):
        members[tuple(segment)][day].add(address)
    return members


@pytest.fixture(scope="module")
def audiences(daily_members):
    return {
        segment: set().union(*members_by_day.values())
        for segment, members_by_day in daily_members.items()
    }


def test_reach_is_within_five_percent(spark, any_dir, daily_members):
    rows = collect_sorted_rows(estimates.approx_segment_reach(spark, any_dir))
    assert [row[:4] for row in rows] == sorted(
        (day, *key)
        for key, members_by_day in daily_members.items()
        for day in members_by_day
    )
    for day, *segment, daily_reach, cumulative_reach in rows:
        members_by_day = daily_members[tuple(segment)]
        assert daily_reach == pytest.approx(len(members_by_day[day]), rel=0.05, abs=2)
        cumulative_members = set().union(
            *[
                members
                for extract_date, members in members_by_day.items()
                if extract_date <= day
            ]
        )
        assert cumulative_reach == pytest.approx(
            len(cumulative_members), rel=0.05, abs=2
        )


def test_overlap_error_is_within_five_percent_of_union_size(spark, any_dir, audiences):
    rows = collect_sorted_rows(estimates.approx_segment_overlap(spark, any_dir))
    assert [row[:4] for row in rows] == [
        (*a, b[2]) for a, b in combinations(sorted(audiences), 2) if a[:2] == b[:2]
    ]
    for tpid, eapid, a, b, approx_union, approx_intersection in rows:
        members_a = audiences[tpid, eapid, a]
        members_b = audiences[tpid, eapid, b]
        tolerance = max(2, 0.05 * len(members_a | members_b))
        assert abs(approx_union - len(members_a | members_b)) <= tolerance
        assert abs(approx_intersection - len(members_a & members_b)) <= tolerance
        assert 0 <= approx_intersection <= approx_union


def test_quantiles_are_observed_values_within_rank_tolerance(
    spark, any_dir, any_crosscheck
):
    spends = get_exact_rows(any_crosscheck, "sorted_spends")
    for row, (*segment, values) in zip(
        collect_sorted_rows(estimates.approx_spend_quantiles(spark, any_dir)),
        spends,
        strict=True,
    ):
        assert row[:4] == (*segment, len(values))
        tolerance = 0.01 * len(values) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_finds_all_heavy_hitter_addresses(spark, any_dir, any_crosscheck):
    actual = collect_sorted_rows(estimates.approx_heavy_addresses(spark, any_dir))
    assert actual == get_exact_rows(any_crosscheck, "exact_heavy_addresses")


def test_rule_preview_is_within_two_percentage_points(spark, any_dir, any_crosscheck):
    exact_rates = get_exact_rows(any_crosscheck, "exact_rule_shares")
    for row, expected in zip(
        collect_sorted_rows(estimates.approx_rule_preview(spark, any_dir)),
        exact_rates,
        strict=True,
    ):
        assert row[:3] == expected[:3]
        assert row[3] == pytest.approx(expected[3], abs=0.02 if expected[3] else 0)


def test_rule_preview_evaluates_every_row_in_one_scan(
    spark, data_dir, crosscheck, capsys
):
    preview_df = compute_match_rates(*load_profiles_and_rules(spark, data_dir, "dev"))
    preview_df.explain("formatted")
    assert capsys.readouterr().out.count("ReadSchema") == 1
    assert collect_sorted_rows(preview_df) == [
        pytest.approx(row) for row in get_exact_rows(crosscheck, "exact_rule_shares")
    ]


def test_holdout_is_exact_deterministic_and_uniform_ten_percent_sample(
    spark, any_dir, audiences
):
    rows = collect_sorted_rows(memberships.segment_holdout_split(spark, any_dir))
    assert [row[:5] for row in rows] == [
        (*segment, address, len(members))
        for segment, members in sorted(audiences.items())
        for address in sorted(members)
    ]
    flags_by_segment = defaultdict(list)
    for row in rows:
        flags_by_segment[row[:3]].append(row[5])
    assert all(sum(flags) == len(flags) // 10 for flags in flags_by_segment.values())

    relative_ranks = [
        (index + 0.5) / len(flags)
        for flags in flags_by_segment.values()
        for index, is_holdout in enumerate(flags)
        if is_holdout
    ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=4 / (12 * len(relative_ranks)) ** 0.5
    )

    profiles_df, rulebook = load_profiles_and_rules(spark, any_dir)
    assert (
        collect_sorted_rows(assign_holdout(profiles_df.repartition(5), rulebook))
        == rows
    )
