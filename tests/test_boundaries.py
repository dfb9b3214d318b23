"""Boundary tests for reports, using rows exactly at the thresholds and hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from cohortmill.operators.campaigns import STATEMENT_PROGRAM
from cohortmill.plans.index import PLANS
from tests.building import feb, make_profile, make_rule, write_tables
from tests.comparing import collect_sorted_rows

APP, SEARCH, BOOK = 1, 2, 10
RULES = [
    make_rule(APP, "app_user = 1"),
    make_rule(SEARCH, "searches_30d > 0"),
    make_rule(BOOK, "bookings_12m > 0"),
]
MARKET = {"tpid": 1, "eapid": 0, "locale": "en_US"}
NOON = datetime(2018, 2, 8, 12)

# Template 1 has a hero slot for app users and searchers, and a footer for bookers. Template 2 has only the footer.
LAYOUT_TABLES = {
    "template_definition": [
        {
            "template_id": template,
            "segment_module_map_id": slot,
            "placement_type": placement,
        }
        | {"channel": "email", "template_deleted_flag": 0}
        for template, slot, placement in (
            (1, 1, "hero"),
            (1, 2, "footer"),
            (2, 2, "footer"),
        )
    ],
    "segment_module": [
        {
            "segment_module_map_id": slot,
            "module_type_id": module,
            "segment_type_id": segment,
            "seg_mod_deleted_flag": 0,
        }
        for slot, module, segment in ((1, 70, APP), (1, 71, SEARCH), (2, 72, BOOK))
    ],
    "module_definition": [
        MARKET
        | {"module_type_id": module, "placement_type": placement, "channel": "email"}
        for module, placement in ((70, "hero"), (71, "hero"), (72, "footer"))
    ],
}


def make_campaign(day: int, template: int = 1, **overrides) -> dict:
    return (
        MARKET
        | {
            "launch_date": feb(day),
            "template_id": template,
            "status": "active published",
        }
        | overrides
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a plan on the given profiles and tables, defaulting to the rules and layouts above."""

    def run_plan(plan_name: str, profiles=(), **overrides):
        tables = (
            {"segment_definition": RULES, "traveler_profiles": profiles}
            | LAYOUT_TABLES
            | overrides
        )
        return PLANS[plan_name](spark, write_tables(tmp_path, **tables))

    return run_plan


def test_swing_requires_change_of_at_least_five_members_and_over_twenty_percent(run):
    sizes = [10, 14, 19, 25, 30, 23]
    profiles = [
        make_profile(f"user{n}", day, app_user=1)
        for day, size in enumerate(sizes, start=1)
        for n in range(size)
    ]
    actual = collect_sorted_rows(
        run("segment_sizes", profiles).filter("segment_type_id = 1"),
        "extract_date",
        "swing",
    )
    assert [swing for _, swing in actual] == [False, False, True, True, False, True]


def test_segments_with_exactly_half_overlap_form_a_family(run):
    searchers = [
        make_profile("a", app_user=1, searches_30d=1),
        make_profile("b", searches_30d=1, bookings_12m=1),
    ]
    families_df = run(
        "segment_families", [*searchers, make_profile("c", bookings_12m=1)]
    )
    assert collect_sorted_rows(
        families_df, "segment_type_id", "family_id", "family_size"
    ) == [(1, 1, 2), (2, 1, 2), (10, 10, 1)]


@pytest.mark.parametrize(
    ("rows", "wanted"), [(39, [("1#2", 20)]), (400, [("1#2", 20)]), (401, [])]
)
def test_frequent_itemset_requires_twenty_rows_and_five_percent_support(
    run, rows, wanted
):
    profiles = [make_profile(app_user=1, searches_30d=1)] * 20 + [
        make_profile(app_user=1, bookings_12m=1)
    ] * 19
    itemsets_df = run(
        "frequent_segment_sets", profiles + [make_profile()] * (rows - len(profiles))
    )
    assert collect_sorted_rows(itemsets_df, "segment_set", "matched_rows") == wanted


def test_duplicate_rule_has_no_exclusive_matches(run):
    profiles = [
        make_profile(app_user=1, searches_30d=0),
        make_profile(app_user=0, searches_30d=1),
        make_profile(),
    ]
    counts_df = run(
        "rule_outcome_counts",
        profiles,
        segment_definition=[RULES[0], RULES[0], RULES[1]],
    )
    assert collect_sorted_rows(counts_df) == [
        (1, APP, 1, 1, 1, 0),
        (2, APP, 1, 1, 1, 0),
        (3, SEARCH, 1, 1, 1, 1),
    ]


def test_load_volume_check_uses_interpolated_median_and_inclusive_bounds(run):
    loads = [
        {"source_name": "ETL", "source_id": latest_count, "is_complete": 1}
        | {"start_date": NOON + timedelta(days=n), "row_counts": row_count}
        for latest_count in (12, 13, 52, 53)
        for n, row_count in enumerate([22, 20, 40, 30, latest_count])
    ]
    anomalies_df = run("load_volume_anomalies", central_log=loads)
    assert collect_sorted_rows(anomalies_df, "row_counts", "usual_rows", "finding") == [
        (12, 26.0, "low"),
        (53, 26.0, "high"),
    ]


def test_lineage_matches_load_ending_at_import_time_and_breaks_ties_by_highest_id(run):
    end_times = [
        NOON - timedelta(seconds=90.5),
        NOON,
        NOON,
        NOON + timedelta(microseconds=1),
    ]
    import_step = {
        "source_name": "Segments",
        "source_id": 1,
        "status": "traveler data imported",
    }
    lineage_df = run(
        "run_load_lineage",
        process_config=[{"locale": "en_US"}],
        etl_config=[{"job_name": "extract", "locale": "en_us", "is_final": 1}],
        central_log=[
            {"source_name": "ETL", "source_id": 1, "is_complete": 1, "end_date": end}
            for end in end_times
        ],
        process_details_log=[
            import_step | {"start_date": start}
            for start in (NOON, NOON - timedelta(microseconds=1), None)
        ],
    )
    assert collect_sorted_rows(lineage_df, "log_id", "load_log_id", "age_seconds") == [
        (1, 3, 0),
        (2, 1, 90),
        (3, None, None),
    ]


def test_loyalty_segments_are_added_to_main_recipients_only(run):
    merged_df = run(
        "main_and_loyalty_merge",
        [make_profile("both", searches_30d=1), make_profile("main only")],
        loyalty_profiles=[
            make_profile("both", mer_status=0, searches_30d=1, bookings_12m=1),
            make_profile("BOTH", app_user=1),
        ],
    )
    assert collect_sorted_rows(
        merged_df, "email_address", "in_loyalty", "segment_type_id_concat", "added_ids"
    ) == [
        ("both", True, "2#10", 1),
        ("main only", False, "", 0),
    ]


def test_address_segment_sets_are_union_and_intersection_of_active_rows(run):
    profiles = [make_profile("ann", app_user=1, bookings_12m=1)] * 2 + [
        make_profile("ann", app_user=1, searches_30d=1)
    ]
    segment_sets_df = run(
        "address_segment_sets",
        [
            *profiles,
            make_profile("ann", mer_status=0),
            make_profile(""),
            make_profile(None, app_user=1),
        ],
    )
    assert collect_sorted_rows(
        segment_sets_df, "email_address", "profile_rows", "segment_ids", "common_ids"
    ) == [
        ("", 1, [], []),
        ("ann", 3, [1, 2, 10], [1]),
    ]


def test_contact_frequency_counts_campaign_once_per_address_and_picks_earliest_peak(
    run,
):
    profiles = [
        make_profile("ann", day, app_user=1, searches_30d=1) for day in (5, 6, 7)
    ]
    campaigns = [
        make_campaign(5),
        make_campaign(5, template=2),
        make_campaign(6),
        make_campaign(6),
        make_campaign(7),
        make_campaign(7),
        make_campaign(9),
    ]
    frequency_df = run("contact_pressure", profiles, campaign_definition=campaigns)
    assert collect_sorted_rows(frequency_df) == [(1, 0, "ann", 5, 3, feb(6), 2)]


def test_slot_fill_counts_segment_members_and_rate_is_null_without_recipients(run):
    profiles = [
        make_profile("a", app_user=1, searches_30d=1, bookings_12m=1),
        make_profile("b", bookings_12m=1),
        make_profile(day=7),
    ]
    slot_fill_df = run(
        "campaign_slot_fill",
        profiles,
        campaign_definition=[make_campaign(8), make_campaign(7, template=2)],
    )
    assert collect_sorted_rows(
        slot_fill_df,
        "launch_date",
        "placement_type",
        "filled",
        "recipients",
        "fill_rate",
    ) == [
        (feb(7), "footer", 0, 0, None),
        (feb(8), "footer", 2, 2, 1.0),
        (feb(8), "hero", 1, 2, 0.5),
    ]


def test_member_is_eligible_for_modules_matching_any_of_their_rows(run):
    members = [
        make_profile("vip", app_user=1, mer_status=0),
        make_profile("vip", searches_30d=1),
        make_profile("idle"),
    ]
    statements = [
        make_campaign(day, program_type=STATEMENT_PROGRAM) for day in (8, 8, 7)
    ]
    eligibility_df = run(
        "statement_module_eligibility",
        loyalty_profiles=members,
        campaign_definition=statements,
    )
    assert collect_sorted_rows(eligibility_df) == [
        (1, 0, 1, "hero", "vip", [70, 71], [APP, SEARCH])
    ]


def test_rule_change_impact_compares_rule_text_and_counts_affected_addresses(run):
    profiles = [
        make_profile("a", app_user=1, searches_30d=1, bookings_12m=1),
        make_profile("b", searches_30d=0),
    ]
    dev_rules = [
        make_rule(APP, "[app_user] = 1"),
        make_rule(SEARCH, "searches_30d = 0"),
        make_rule(4, "1 = 1"),
    ]
    assert collect_sorted_rows(
        run("rule_change_impact", profiles, segment_definition_dev=dev_rules).drop(
            "tpid", "eapid"
        )
    ) == [
        (APP, "same", 1, 1, 0, 0),
        (SEARCH, "edited", 1, 1, 1, 1),
        (4, "added", 0, 2, 2, 0),
        (BOOK, "removed", 1, 0, 0, 1),
    ]


def test_returning_member_counts_as_retained(run):
    profiles = [
        make_profile("returns", 5, app_user=1),
        make_profile("leaves", 5, app_user=1),
        make_profile("other", 6),
    ]
    retention_df = run(
        "segment_retention", [*profiles, make_profile("returns", 7, app_user=1)]
    )
    assert collect_sorted_rows(retention_df) == [
        (1, 0, APP, feb(5), feb(6), 2, 0, 0.0),
        (1, 0, APP, feb(5), feb(7), 2, 1, 0.5),
    ]


def test_nulls_are_counted_in_active_rows_for_columns_referenced_by_rules(run):
    rules = [RULES[0], make_rule(SEARCH, "app_user = 0 OR locale = 'searches_30d'")]
    null_counts_df = run(
        "rule_input_gaps",
        [make_profile(app_user=1), make_profile(), make_profile(mer_status=0)],
        segment_definition=rules,
    )
    assert collect_sorted_rows(
        null_counts_df, "column_name", "segment_ids", "null_rows", "null_share"
    ) == [
        ("app_user", [APP, SEARCH], 1, 0.5),
        ("locale", [SEARCH], 2, 1.0),
    ]


def test_funnel_splits_only_top_level_conjunctions(run):
    nested_criteria = "(app_user = 1 AND (searches_30d BETWEEN 1 AND 5)) AND (value_band > 5 OR app_user = 1 AND 1 = 0)"
    rules = [
        make_rule(1, nested_criteria),
        make_rule(2, "NOT (app_user = 1 AND searches_30d = 1)"),
        make_rule(3, "1 = 1 AND 1 = 1", tpid=2),
    ]
    cases = [
        (1, 1, "7"),
        (1, 1, "n/a"),
        (1, 1, "n/a"),
        (1, 9, "7"),
        (0, 9, "7"),
        (None, 5, "5.5"),
    ]
    profiles = [
        make_profile(app_user=app, searches_30d=searches, value_band=band)
        for app, searches, band in cases
    ]
    assert collect_sorted_rows(
        run("rule_condition_funnel", profiles, segment_definition=rules)
    ) == [
        *[(1, 1, 4, 4, 1), (1, 2, 4, 3, 1), (1, 3, 4, 1, 2)],
        *[(2, 1, 3, 3, 3), (3, 1, 0, 0, 0), (3, 2, 0, 0, 0)],
    ]


def test_final_funnel_count_equals_rule_match_count(spark, any_dir):
    final_counts_df = (
        PLANS["rule_condition_funnel"](spark, any_dir)
        .groupBy("rule_id")
        .min("remaining_rows")
    )
    assert collect_sorted_rows(final_counts_df) == collect_sorted_rows(
        PLANS["rule_outcome_counts"](spark, any_dir), "rule_id", "true_rows"
    )


def test_rule_edit_at_run_time_applies_and_is_attributed_separately_from_data_changes(
    run,
):
    run_time = datetime(2018, 2, 8, 20)
    edits = [
        ("app_user = 1", NOON - timedelta(9)),
        ("1 = 0", run_time),
        ("searches_30d > 0", run_time),
    ]
    edits += [("1 = 1", run_time + timedelta(microseconds=1))]
    history = [
        make_rule(APP, criteria, rule_id=1, effective_at=effective_at)
        for criteria, effective_at in edits
    ]
    profiles = [
        make_profile("leaves", 7, app_user=1),
        make_profile("is cut", 7, app_user=1),
        make_profile("is cut", app_user=1),
    ]
    profiles += [
        make_profile("joins", app_user=1, searches_30d=1),
        *[make_profile(address, searches_30d=1) for address in "xy"],
    ]
    changes_df = run(
        "segment_change_attribution", profiles, segment_rule_history=history
    )
    assert collect_sorted_rows(changes_df) == [(feb(8), 1, 0, APP, 2, 1, 1, 2, 1, 3)]


def test_normalized_address_gets_first_matching_campaign_unless_any_variant_opted_out(
    run,
):
    profiles = [
        make_profile(" Ann@x", app_user=1),
        make_profile("ann@X ", bookings_12m=1),
        make_profile("bob@x", searches_30d=1),
    ]
    profiles += [
        make_profile("out@x", app_user=1),
        make_profile("OUT@x", mer_status=0),
        make_profile(" ", app_user=1),
    ]
    send_files_df = run(
        "campaign_send_files",
        profiles,
        campaign_definition=[make_campaign(8, template=2), make_campaign(8)],
    )
    assert collect_sorted_rows(send_files_df) == [
        (feb(8), 1, 0, "ann@x", 1, 2, "10"),
        (feb(8), 1, 0, "bob@x", 2, 1, "2"),
    ]
