"""Tests for segment rule validation and evaluation."""

import random

import pytest
from pyspark.sql import functions as F

from cohortmill import Catalog
from cohortmill.operators import rulebook as rulebook_module
from cohortmill.operators.assignments import (
    build_segment_lookup,
    build_profile_segment_sets,
)
from cohortmill.operators.masks import SegmentMasks
from cohortmill.operators.rule_reports import validate_rules
from cohortmill.plans import rules as rule_plans
from cohortmill.plans.inputs import load_profiles_and_rules
from cohortmill.runtime import overridden
from cohortmill.streaming.profiles import SegmentLookupStream
from tests.building import (
    make_arrow_table,
    write_file_atomically,
    make_df,
    make_profile,
    make_profiles_df,
    make_rule,
    make_rulebook,
)
from tests.comparing import query_expected_rows, collect_sorted_rows
from tests.crosscheck import read_sql_file

# Synthetic malformed and malicious criteria, mapped to a substring of the expected rejection reason.
INVALID_CRITERIA = {
    None: "is empty",
    " \r\n": "is empty",
    "-- to do": "is empty",
    "[app_user] =": "PARSE_SYNTAX_ERROR",
    "app_user = 1; app_user = 0": "PARSE_SYNTAX_ERROR",
    "app_user = 1) OR (1 = 1": "PARSE_SYNTAX_ERROR",
    "app_user = 1 AS named": "PARSE_SYNTAX_ERROR",
    "[lifetime_miles] > 0": "UNRESOLVED_COLUMN",
    "extract_date IS NULL": "UNRESOLVED_COLUMN",
    "[Point_Balance_Available] > 0": "UNRESOLVED_COLUMN",
    "days_since(signup_date) < 30": "UNRESOLVED_ROUTINE",
    "spend_12m + 1": "true-or-false",
    "'true'": "true-or-false",
    "max(spend_12m) > 1": "aggregate",
    "row_number() OVER (ORDER BY spend_12m) = 1": "window",
    "explode(array(true))": "generates rows",
    "rand() < 0.5": "chance",
    "signup_date < current_date": "clock",
    "signup_date < 'today'": "clock",
    "last_search_date BETWEEN '2018-01-01' AND 'today'": "clock",
    "datediff('today', last_search_date) < 5000": "clock",
    "last_search_date IN ('yesterday')": "clock",
    "year('now') > 2020": "clock",
    "signup_date < to_date(concat(' To', 'morrow'))": "clock",
    "unix_timestamp() > 0": "clock",
    "current_user() = 'root'": "session",
    "traveler_id IN (SELECT id FROM parquet.`/secret`)": "subquery",
    "EXISTS (VALUES (1))": "subquery",
    "EXISTS (/* hidden */ TABLE members)": "subquery",
    "updated_at < now /* hidden */ ()": "clock",
    "assert_true(app_user = 1) IS NULL": "raises",
    "interests RLIKE '('": "PATTERN",
}
VALID_CRITERIA = [
    "interests LIKE '%select stays%'",
    "last_search_lob = 'today'",
    "[E_MEMBER_TIER_ID] IS NULL",
    "value_band >= 8",
    "app_user = 1 -- mobile",
    "interests = '${spark.master}'",
    "trim(BOTH 'x' FROM locale) = ''",
    "exists(split(interests, ','), tag -> tag = 'ski')",
    "1 / 0 > 1",
    "app_user = true",
    "signup_date > 'epoch'",
    "to_number(value_band, '$99') > 5",
]

EDGE_CASE_PROFILES = [
    make_profile(
        "n/a",
        value_band="n/a",
        interests="(",
        home_airport="XA1",
        bookings_12m=0,
        searches_30d=3,
    ),
    make_profile(
        "5.5",
        value_band="5.5",
        interests="ski",
        home_airport="ski",
        bookings_12m=1,
        searches_30d=-1,
    ),
    make_profile("7", value_band="7", traveler_id=2**53 + 1),
]
# Rules that raise or give wrong results on some of these profiles unless guarded, mapped to their expected matches.
EDGE_CASE_RULES = {
    "to_number(value_band, '99') > 5": {"7"},
    "NOT (to_number(value_band, '99') > 5)": set(),
    "to_number(value_band, '99') > 5 OR searches_30d = 3": {"n/a", "7"},
    "to_number(value_band, '99') IS NULL": {"n/a", "5.5"},
    "element_at(split(interests, ','), bookings_12m) = 'ski'": {"5.5"},
    "home_airport RLIKE interests": {"5.5"},
    "exists(array(interests, 'XA.'), tag -> (home_airport) RLIKE tag)": {"n/a", "5.5"},
    "searches_30d * 1000000000 < 0": {"5.5"},
    "bookings_12m = false AND searches_30d * 1000000000 < 0": set(),
    "nvl(1 / bookings_12m, -1) < 0": {"n/a", "7"},
    "value_band = 5": set(),
    "value_band > 5": {"5.5", "7"},
    "value_band BETWEEN 5 AND 6": {"5.5"},
    "value_band NOT IN (5, 7)": {"5.5"},
    "bookings_12m < '0.5'": {"n/a"},
    f"traveler_id > '{2**53}'": {"7"},
    "CAST(traveler_id AS int) IS NOT NULL OR date_add('2018-02-30', 1) IS NOT NULL": set(),
}


@pytest.fixture(scope="module")
def reasons(spark):
    rulebook = make_rulebook(
        spark, *[make_rule(5, text) for text in [*INVALID_CRITERIA, *VALID_CRITERIA]]
    )
    return {
        rejected.segment_criteria: rejected.reason for rejected in rulebook.rejected
    }


@pytest.mark.parametrize("text", INVALID_CRITERIA)
def test_rejects_invalid_rule_with_reason(reasons, text):
    assert INVALID_CRITERIA[text] in reasons[text]


@pytest.mark.parametrize("text", VALID_CRITERIA)
def test_accepts_valid_edge_case_rule(reasons, text):
    assert text not in reasons


def test_validation_returns_first_applicable_verdict(spark):
    definitions = [
        make_rule(0, "point_balance_available >", tpid=None, segment_deleted_flag=None),
        make_rule(0, "point_balance_available >", eapid=None),
        make_rule(0, "point_balance_available >"),
        make_rule(None, "1 = 1"),
        make_rule(5, "point_balance_available >"),
        make_rule(5, "app_user >"),
        make_rule(5, "1 = 1"),
    ]
    verdicts = (
        validate_rules(make_df(spark, "segment_definition", definitions))
        .orderBy("rule_id")
        .collect()
    )
    assert [
        row.verdict for row in verdicts
    ] == "deleted no_tenant no_id no_id skipped invalid usable".split()
    assert [row.verdict for row in verdicts if row.reason] == ["invalid"]


def test_validation_covers_both_environments_and_writes_rejected_rules(
    spark, any_dir, any_crosscheck, tmp_path
):
    verdicts_df = rule_plans.rule_validation(spark, any_dir, str(tmp_path))
    expected = query_expected_rows(
        any_crosscheck, read_sql_file(rule_plans, "rule_verdicts")
    )
    assert (
        collect_sorted_rows(verdicts_df, "environment", "rule_id", "verdict")
        == expected
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_rules").filter(
        F.length("reason") > 0
    )
    assert collect_sorted_rows(rejected_df, "environment", "rule_id", "verdict") == [
        row for row in expected if row[2] == "invalid"
    ]


def test_exceeding_max_rules_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(rulebook_module, "MAX_RULES", 2)
    with pytest.raises(ValueError, match="at most 2 live rules"):
        make_rulebook(spark, *[make_rule(5, "1 = 1")] * 3)


def test_assigns_segments_per_row_within_tenant(spark):
    rulebook = make_rulebook(
        spark,
        make_rule(12, "searches_30d > 4"),
        make_rule(3, "[member_tier_id] = 3"),
        make_rule(7, "app_user = 1 -- mobile"),
        make_rule(7, "NOT (searches_30d <= 4)"),
        make_rule(0, "1 = 1"),
        make_rule(8, "1 = 1", segment_deleted_flag=1),
        make_rule(9, "point_balance_available IS NULL"),
        make_rule(40, "1 = 1", tpid=2),
    )
    profiles_df = make_profiles_df(
        spark,
        make_profile(
            "shared", test_keys="all", searches_30d=5, e_member_tier_id=3, app_user=1
        ),
        make_profile("shared", test_keys="app", app_user=1),
        make_profile("shared", test_keys="nulls"),
        make_profile(None, test_keys="no address", searches_30d=5),
        make_profile("b", test_keys="other tenant", tpid=2, app_user=1),
        make_profile("c", test_keys="no tenant", eapid=None, app_user=1),
        make_profile("d", test_keys="no rules", tpid=3, app_user=1),
        make_profile("e", test_keys="opted out", mer_status=0, app_user=1),
    )
    assert dict(
        collect_sorted_rows(
            build_profile_segment_sets(profiles_df, rulebook),
            "test_keys",
            "segment_type_id_concat",
        )
    ) == {
        "all": "3#7#12",
        "app": "7",
        "nulls": "",
        "no address": "7#12",
        "other tenant": "40",
        "no tenant": "",
        "no rules": "",
    }


def test_empty_rulebook_returns_empty_lookup_with_same_schema(spark):
    profiles_df = make_profiles_df(spark, make_profile())
    empty_df = build_segment_lookup(profiles_df, make_rulebook(spark))
    assert empty_df.collect() == []
    assert (
        empty_df.dtypes
        == build_segment_lookup(
            profiles_df, make_rulebook(spark, make_rule(5, "1 = 1"))
        ).dtypes
    )


def test_failed_casts_do_not_match_and_session_conf_is_preserved(spark):
    strict_conf = {"spark.sql.ansi.enabled": "true", "spark.sql.caseSensitive": "true"}
    profiles_df = make_profiles_df(
        spark,
        *[
            make_profile(value_band=band, bookings_12m=0)
            for band in ("10", "9", "n/a", "")
        ],
    )
    with overridden(spark, strict_conf):
        rulebook = make_rulebook(
            spark, make_rule(1, "Value_Band > 9"), make_rule(2, "1 / bookings_12m > 0")
        )
        assignments = collect_sorted_rows(
            rulebook.assign(profiles_df), "value_band", "segment_ids"
        )
        assert {key: spark.conf.get(key) for key in strict_conf} == strict_conf
    assert assignments == [("", []), ("10", [1]), ("9", []), ("n/a", [])]


@pytest.mark.parametrize("way", ["assign", "masks", "stream"])
def test_evaluation_errors_yield_null_per_operand(spark, tmp_path, way):
    criteria_by_id = dict(enumerate(EDGE_CASE_RULES, start=1))
    rulebook = make_rulebook(
        spark, *[make_rule(*rule_args) for rule_args in criteria_by_id.items()]
    )
    assert rulebook.rejected == []
    profiles_df = make_profiles_df(spark, *EDGE_CASE_PROFILES)
    masks = SegmentMasks(rulebook)
    if way == "stream":
        write_file_atomically(
            tmp_path / "traveler_profiles.parquet",
            make_arrow_table("traveler_profiles", EDGE_CASE_PROFILES),
        )
        stream_df = Catalog(spark, str(tmp_path)).stream("traveler_profiles")
        matches_df = SegmentLookupStream(spark, f"{tmp_path}/job", rulebook).catch_up(
            stream_df
        )
    else:
        matches_df = (
            masks.unfold(masks.attach(profiles_df))
            if way == "masks"
            else build_segment_lookup(profiles_df, rulebook)
        )
    actual = {text: set() for text in EDGE_CASE_RULES}
    for address, segment_id in collect_sorted_rows(
        matches_df, "email_address", "segment_type_id"
    ):
        actual[criteria_by_id[segment_id]].add(address)
    assert actual == EDGE_CASE_RULES


def test_arrays_and_bitmasks_agree_for_hundreds_of_unordered_rules(spark):
    segment_ids = range(-3, 300)
    rules = [make_rule(n, f"traveler_id % 7 = {n % 7}") for n in segment_ids] + [
        make_rule(9, "1 = 1", tpid=2)
    ]
    random.Random(0).shuffle(rules)
    rulebook = make_rulebook(spark, *rules)
    other_tenant_rows = [
        make_profile(traveler_id=7, tpid=2),
        make_profile(traveler_id=8, tpid=3),
        make_profile(traveler_id=9, tpid=None),
    ]
    profiles_df = make_profiles_df(
        spark, *[make_profile(traveler_id=n) for n in range(7)], *other_tenant_rows
    )
    expected = [
        (traveler_id, [n for n in segment_ids if n and n % 7 == traveler_id])
        for traveler_id in range(7)
    ]
    expected += [(7, [9]), (8, []), (9, [])]

    masks = SegmentMasks(rulebook)
    assert (
        collect_sorted_rows(rulebook.assign(profiles_df), "traveler_id", "segment_ids")
        == expected
    )
    assert (
        collect_sorted_rows(
            masks.with_ids(masks.attach(profiles_df)), "traveler_id", "segment_ids"
        )
        == expected
    )


@pytest.mark.parametrize("text", ["searches_30d > 12345", "searches_30d * 2 > 12345"])
def test_lookup_evaluates_rules_once_in_single_pruned_scan_without_shuffle(
    spark, data_dir, capsys, text
):
    profiles_df, _ = load_profiles_and_rules(spark, data_dir)
    build_segment_lookup(profiles_df, make_rulebook(spark, make_rule(5, text))).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 1
    assert plan.count("> 12345") == 1
    assert "_guarded" not in plan
    assert "EqualTo(mer_status,1)" in plan
    assert not [token for token in ("Exchange", "Python", "interests") if token in plan]


def test_members_evaluates_rules_once_and_pushes_down_tenant_filter(
    spark, data_dir, capsys
):
    profiles_df, _ = load_profiles_and_rules(spark, data_dir)
    SegmentMasks(make_rulebook(spark, make_rule(5, "searches_30d > 12345"))).members(
        profiles_df
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("> 12345") == 1
    assert "EqualTo(tpid,1)" in plan
