"""Tests for column expressions, using examples and plain Python reference implementations."""

from datetime import date, datetime, timedelta, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F

from cohortmill.functions import dates, id_lists, locales, rule_text
from cohortmill.functions.bitsets import Bitsets
from cohortmill.functions.profiles import ascii_lower, is_well_formed
from cohortmill.runtime import create_local_df, overridden


def apply_to_values(spark, function, values, data_type="string"):
    """Apply a column function to the values and return a dict mapping each input to its result."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        zip(
            values,
            (result for (result,) in df.select(function(F.col("value"))).collect()),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("function", "examples"),
    [
        (
            id_lists.as_set,
            {
                "0#5#5#0": "5",
                "0": "",
                "5#": "#5",
                "3#12": "12#3",
                "00# 0": " 0#00",
                None: None,
            },
        ),
        (
            id_lists.without_empties,
            {"##5##7#": "5#7", "5#0#5": "5#0#5", "###": "", "": "", None: None},
        ),
        (id_lists.real_ids, {"7#0##07#7": ["7", "07"], "": []}),
        (locales.locale_key, {"en_nz": "en_NZ", None: None}),
        (
            locales.is_run_locale,
            {
                "en_nz": True,
                "en_NZ": False,
                "en-nz": False,
                "en_nz\n": False,
                "eng_nz": False,
            },
        ),
        (ascii_lower, {"Ann@X.test": "ann@x.test", "ÉMILE@İX.test": "Émile@İx.test"}),
        (
            is_well_formed,
            {
                "a@b": True,
                "É@ü\n": True,
                "a@": False,
                "@b": False,
                "a@b@c": False,
                "a b@c": False,
            },
        ),
        (
            rule_text.needs_point_balance,
            {"[point_balance_available] > 0": True, "Point_Balance_Available": False},
        ),
        (rule_text.needs_point_balance, {None: False}),
    ],
)
def test_column_function_returns_expected_values(spark, function, examples):
    assert apply_to_values(spark, function, list(examples)) == examples


def test_id_list_normalization_matches_python_reference(spark):
    id_strings = [
        "#".join(tokens)
        for size in range(1, 5)
        for tokens in product(["", "0", "3", "12"], repeat=size)
    ]
    expected = {
        text: "#".join(sorted(set(text.split("#")) - {"0"})) for text in id_strings
    }
    assert apply_to_values(spark, id_lists.as_set, id_strings) == expected
    assert (
        apply_to_values(
            spark, lambda ids: id_lists.as_set(id_lists.as_set(ids)), id_strings
        )
        == expected
    )
    assert apply_to_values(spark, id_lists.without_empties, id_strings) == {
        text: "#".join(filter(None, text.split("#"))) for text in id_strings
    }


def test_fill_template_uses_one_value_per_placeholder(spark):
    examples = {
        "in/{}/{}/{}": "in/NZ/{}/$1",
        "old/{}": "old/NZ",
        "fixed": "fixed",
        "{}{}{}/{}": "NZ{}$1/{}",
        None: None,
    }
    values = [F.lit("NZ"), F.lit("{}"), F.lit("$1")]
    assert (
        apply_to_values(
            spark,
            lambda template: locales.fill_template(template, *values),
            list(examples),
        )
        == examples
    )


def test_rule_rewrite_strips_brackets_and_maps_tier_column_to_extract_schema(spark):
    examples = {
        "[member_tier_id] = 3": "e_member_tier_id = 3",
        "e_member_tier_id = member_tier_id": "e_member_tier_id = e_member_tier_id",
        "MEMBER_TIER_ID = member_tier_id2": "MEMBER_TIER_ID = member_tier_id2",
        "émember_tier_id": "émember_tier_id",
        "member_[tier]_id\r\n\t= 'Bay [North]'": "e_member_tier_id\r\n\t= 'Bay North'",
    }
    assert apply_to_values(spark, rule_text.rewrite, list(examples)) == examples
    assert (
        apply_to_values(
            spark,
            lambda text: rule_text.rewrite(rule_text.rewrite(text)),
            list(examples),
        )
        == examples
    )


def test_referenced_columns_ignores_literals_and_comments(spark):
    examples = {
        "Spend > 1 AND `locale` = 'tpid' AND spend < 9": ["locale", "spend"],
        "locale = 'it\\'s spend' -- or tpid": ["locale"],
        "1 = /* spend */ 1": [],
    }
    actual = apply_to_values(
        spark,
        lambda text: rule_text.referenced_columns(text, ["tpid", "spend", "locale"]),
        list(examples),
    )
    assert actual == examples


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"]
)
def test_date_expressions_match_run_dates_in_any_session_time_zone(spark, session_zone):
    days_before_dst_changes = (datetime(2017, 3, 11), datetime(2017, 11, 4))
    timestamps = [
        start + timedelta(minutes=30 * step)
        for start in days_before_dst_changes
        for step in range(150)
    ]

    def build_date_array(utc_timestamp):
        date_cols = [
            dates.format_folder_date(utc_timestamp),
            dates.output_date(utc_timestamp),
            dates.launch_date(utc_timestamp),
        ]
        return F.array(*[date_col.cast("string") for date_col in date_cols])

    with overridden(spark, {"spark.sql.session.timeZone": session_zone}):
        actual = apply_to_values(spark, build_date_array, timestamps, "timestamp_ntz")
    for timestamp, date_strings in actual.items():
        expected = dates.RunDates.at(timestamp.replace(tzinfo=timezone.utc))
        assert date_strings == [
            f"{expected.input_day:%Y/%m/%d}",
            str(expected.output_date),
            str(expected.launch_date),
        ]


def test_pacific_time_observes_daylight_saving(spark):
    examples = {
        datetime(2018, 2, 1, 12): datetime(2018, 2, 1, 4),
        datetime(2018, 7, 1, 12): datetime(2018, 7, 1, 5),
    }
    assert (
        apply_to_values(spark, dates.pacific_time, list(examples), "timestamp_ntz")
        == examples
    )


def test_launch_date_rolls_over_at_9pm_pacific():
    cutoff = datetime(2018, 2, 9, 5, tzinfo=timezone.utc)
    assert dates.RunDates.at(cutoff - timedelta(seconds=1)).launch_date == date(
        2018, 2, 8
    )
    assert dates.RunDates.at(cutoff).launch_date == date(2018, 2, 9)
    assert dates.RunDates.at(cutoff, date(2020, 1, 1)).launch_date == date(2020, 1, 1)


def test_bitsets_behave_as_sets_across_word_boundaries(spark):
    bitsets = Bitsets(130)
    pairs = list(product([set(), {0}, {63}, {63, 64}, {0, 127, 129}], repeat=2))
    df = create_local_df(
        spark,
        [map(bitsets.value, pair) for pair in pairs],
        f"a {bitsets.type}, b {bitsets.type}",
    )
    a, b = F.col("a"), F.col("b")
    result_df = df.select(
        bitsets.union(a, b),
        bitsets.difference(a, b),
        bitsets.symmetric_difference(a, b),
        bitsets.overlap(a, b),
        bitsets.size(a),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (*map(bitsets.value, (x | y, x - y, x ^ y)), bool(x & y), len(x))
        for x, y in pairs
    ]
    assert apply_to_values(spark, bitsets.single, [0, 63, 64, 129], "int") == {
        n: bitsets.value([n]) for n in (0, 63, 64, 129)
    }
