"""Tests that illustrate report semantics with examples small enough to verify by hand."""

from datetime import datetime

import pytest

from cohortmill.operators import (
    addresses,
    assignments,
    audiences,
    campaigns,
    components,
    logs,
    memberships,
    overlaps,
    profile_reports,
    sketches,
)
from tests.building import (
    feb,
    make_df,
    make_profile,
    make_profiles_df,
    make_rule,
    make_rulebook,
)
from tests.comparing import collect_sorted_rows

APP, SEARCH, BOOK = 1, 2, 3
RULES = [
    make_rule(APP, "app_user = 1"),
    make_rule(SEARCH, "searches_30d > 0"),
    make_rule(BOOK, "bookings_12m > 0"),
]
MARKET = {"tpid": 1, "eapid": 0, "locale": "en_US"}
SLOT = {"placement_type": "hero", "channel": "email"}


def at(hour: int) -> datetime:
    return datetime(2018, 2, 8, hour)


@pytest.fixture(scope="module")
def rulebook(spark):
    return make_rulebook(spark, *RULES)


@pytest.fixture(scope="module")
def travelers(spark):
    """Return profiles where Ann matches all three segments across two rows, Bob two, Cat one and Dan another."""
    return make_profiles_df(
        spark,
        make_profile("ann", app_user=1),
        make_profile("ann", searches_30d=1, bookings_12m=1),
        make_profile("bob", app_user=1, searches_30d=1),
        make_profile("cat", app_user=1),
        make_profile("dan", searches_30d=1),
    )


@pytest.fixture(scope="module")
def layouts(spark):
    """Return layouts where template 1 maps available module 10 to app users and missing module 11 to two segments."""
    module_segments = [(10, APP), (11, SEARCH), (11, BOOK), (12, 99)]
    slots = [
        SLOT
        | {"template_id": n, "segment_module_map_id": n, "template_deleted_flag": 0}
        for n in (1, 1, 2)
    ]
    candidates = [
        {
            "segment_module_map_id": 1,
            "module_type_id": module,
            "segment_type_id": segment,
            "seg_mod_deleted_flag": 0,
        }
        for module, segment in module_segments
    ]
    return campaigns.MailLayouts(
        make_df(spark, "template_definition", slots),
        make_df(spark, "segment_module", candidates),
        make_df(spark, "module_definition", [MARKET | SLOT | {"module_type_id": 10}]),
        make_df(spark, "segment_definition", RULES),
    )


@pytest.fixture(scope="module")
def mailings(spark):
    defaults = MARKET | {
        "template_id": 1,
        "launch_date": feb(8),
        "status": "active published",
    }
    overrides = [
        {},
        {"launch_date": feb(20)},
        {"status": "draft"},
        {"template_id": 2},
        {"template_id": 3},
    ]
    return make_df(
        spark, "campaign_definition", [defaults | override for override in overrides]
    )


def test_assigns_address_to_smallest_segment_and_breaks_ties_by_lowest_id(
    travelers, rulebook
):
    assigned_df = assignments.assign_most_specific_segments(travelers, rulebook)
    expected = {"ann": BOOK, "bob": APP, "cat": APP, "dan": SEARCH}
    assert (
        dict(collect_sorted_rows(assigned_df, "email_address", "segment_type_id"))
        == expected
    )


def test_overlap_counts_addresses_matched_through_different_rows(travelers, rulebook):
    pairs = collect_sorted_rows(
        overlaps.compute_daily_overlap(travelers, rulebook),
        "segment_a",
        "segment_b",
        "common",
        "jaccard",
    )
    assert pairs == [
        (APP, SEARCH, 2, 2 / 4),
        (APP, BOOK, 1, 1 / 3),
        (SEARCH, BOOK, 1, 1 / 3),
    ]


def test_greedy_cover_stops_when_no_segment_adds_an_address(travelers, rulebook):
    selected_segments = collect_sorted_rows(
        overlaps.select_greedy_cover(travelers, rulebook),
        "pick",
        "segment_type_id",
        "covered_addresses",
    )
    assert selected_segments == [(1, APP, 3), (2, SEARCH, 4)]


def test_membership_ends_on_attribute_change_opt_out_or_missing_row(spark, rulebook):
    days = [feb(day) for day in (1, 5, 6)]
    matching_profiles = [
        make_profile(address, day, app_user=1)
        for address in ("ann", "bob", "cat")
        for day in (1, 6)
    ]
    history_df = make_profiles_df(
        spark,
        *matching_profiles,
        make_profile("ann", 5),
        make_profile("bob", 5, app_user=1, mer_status=0),
    )

    exits_df = memberships.compute_membership_changes(
        history_df, rulebook, days
    ).filter("change = 'left'")
    assert collect_sorted_rows(exits_df, "email_address", "cause") == [
        ("ann", "attributes"),
        ("bob", "inactive"),
        ("cat", "absent"),
    ]
    periods_df = memberships.build_membership_periods(history_df, rulebook).filter(
        "email_address = 'cat'"
    )
    assert collect_sorted_rows(periods_df, "valid_from", "valid_to") == [
        (feb(1), feb(5)),
        (feb(6), None),
    ]


def test_shared_addresses_are_compared_by_segment_ids_across_tenants_in_one_folder(
    spark,
):
    rulebook = make_rulebook(spark, *RULES, make_rule(BOOK, "bookings_12m > 0", tpid=2))
    other_tenant_profiles = [
        make_profile(address, tpid=2, bookings_12m=1) for address in ("ann", "bob")
    ]
    profiles_df = make_profiles_df(
        spark,
        make_profile("ann", bookings_12m=1),
        make_profile("bob", app_user=1),
        *other_tenant_profiles,
    )
    shared_df = addresses.find_shared_addresses(profiles_df, rulebook)
    assert collect_sorted_rows(shared_df, "email_address", "segment_sets") == [
        ("ann", 1),
        ("bob", 2),
    ]


def test_identity_resolution_is_transitive_and_ignores_blank_addresses(spark):
    traveler_addresses = [
        (3, "a"),
        (2, " A "),
        (2, "b"),
        (7, "B"),
        (8, ""),
        (9, " "),
        (9, "c"),
    ]
    profiles_df = make_profiles_df(
        spark,
        *[
            make_profile(address, traveler_id=traveler_id)
            for traveler_id, address in traveler_addresses
        ],
    )
    groups = collect_sorted_rows(addresses.resolve_identities(profiles_df))
    assert groups == [
        (2, 2, 3, 2),
        (3, 2, 3, 2),
        (7, 2, 3, 2),
        (8, 8, 1, 0),
        (9, 9, 1, 1),
    ]


def test_long_chain_is_one_connected_component(spark):
    edges_df = spark.range(5000).selectExpr("id AS a", "id + 1 AS b")
    assert collect_sorted_rows(
        components.connected_components(edges_df).groupBy("component").count()
    ) == [(0, 5001)]


def test_late_arriving_row_is_stale_only_once_newer_version_has_arrived(spark):
    opted_in_profiles = [
        make_profile(day=day, traveler_id=1, updated_at=at(1)) for day in (5, 7, 7)
    ]
    profiles_df = make_profiles_df(
        spark,
        *opted_in_profiles,
        make_profile(day=6, traveler_id=1, updated_at=at(2), mer_status=0),
    )
    stale_df = profile_reports.find_stale_versions(profiles_df)
    assert collect_sorted_rows(
        stale_df, "extract_date", "profile_rows", "newest_update", "opted_out"
    ) == [(feb(7), 2, at(2), True)]


def test_rare_addresses_colliding_with_heavy_hitter_are_not_reported(spark):
    profiles = [
        *[make_profile("")] * 500,
        *[make_profile(f"user{n}") for n in range(500)],
        *[make_profile(None)] * 50,
    ]
    assert collect_sorted_rows(
        sketches.find_heavy_hitter_addresses(
            make_profiles_df(spark, *profiles), one_in=2
        )
    ) == [("", 500)]


def test_readiness_reports_first_failed_check(mailings, layouts):
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(
            campaigns.check_campaign_readiness(mailings, layouts),
            "campaign_id",
            "verdict",
        )
    ]
    assert verdicts == [
        "ready",
        "ready",
        "unpublished",
        "no_segment_module",
        "no_template",
    ]


def test_missing_module_counts_each_published_campaign_once(mailings, layouts):
    missing_modules = collect_sorted_rows(
        campaigns.find_missing_modules(mailings, layouts)
    )
    assert missing_modules == [
        (1, 0, "en_US", 11, "hero", "email", 2, feb(8), feb(20), [SEARCH, BOOK])
    ]


def test_campaign_audience_includes_only_segments_with_available_modules(
    mailings, layouts, travelers, rulebook
):
    assert collect_sorted_rows(
        audiences.compute_audience_sizes(mailings, layouts, travelers, rulebook)
    ) == [(1, feb(8), 1, 3)]


def test_outage_lasts_until_next_complete_load(spark):
    attempts = [(1, 1), (2, 0), (2, 0), (3, None), (4, 1), (5, 0)]
    rows = [
        {
            "source_name": "ETL",
            "source_id": 1,
            "start_date": at(hour),
            "is_complete": is_complete,
        }
        for hour, is_complete in attempts
    ]
    outages = collect_sorted_rows(
        logs.find_outages(make_df(spark, "central_log", rows)),
        "began_at",
        "attempts",
        "recovered_at",
    )
    assert outages == [(at(2), 2, at(4)), (at(5), 1, None)]


def test_sessionization_assigns_step_to_most_recently_started_run(spark):
    started = "parameters are correct"
    completed = "process completed"
    statuses = [completed, started, "failed", completed, started, started, completed]
    rows = [
        {
            "source_name": "Segments",
            "source_id": 1,
            "status": status,
            "end_date": at(hour),
        }
        for hour, status in enumerate(statuses)
    ]
    runs = collect_sorted_rows(
        logs.sessionize_runs(make_df(spark, "process_details_log", rows)),
        "first_log_id",
        "entries",
        "outcome",
    )
    assert runs == [(2, 3, "failed"), (5, 1, "stopped"), (6, 2, "completed")]
