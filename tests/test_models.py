"""Tests that the models perform at least as well as simple baselines on held-out travelers."""

import numpy as np
import pandas as pd
import pytest

from cohortmill.models import clusters, propensity, tiers
from cohortmill.models.features import FEATURES, MEASURES
from cohortmill.operators.rule_checks import RuleValidator
from cohortmill.plans import learned
from cohortmill.sources import schemas
from tests.building import make_df, make_profile, make_profiles_df
from tests.comparing import query_expected_table, collect_sorted_rows
from tests.crosscheck import read_sql_file


def get_reference_data(crosscheck, query_name):
    return query_expected_table(
        crosscheck, read_sql_file(learned, query_name)
    ).to_pandas()


def get_labelled_travelers(crosscheck, label_col, query_name="travelers"):
    return (
        get_reference_data(crosscheck, query_name)
        .rename(columns={label_col: "label"})
        .set_index("traveler_id")
        .sort_index()
    )


def index_by_traveler(df, ground_truth):
    result = df.toArrow().to_pandas().set_index("traveler_id").sort_index()
    assert list(result.index) == list(ground_truth.index)
    return result


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def get_holdout_scores(scores_df, ground_truth, label_col):
    result = index_by_traveler(scores_df, ground_truth)
    assert (result[label_col] == ground_truth.label).all()
    assert (result.held_out == (result.index % 5 == 0)).all()
    assert result.score.between(0, 1).all()
    holdout = ground_truth.assign(score=result.score)[result.held_out]
    assert holdout.score.mean() == pytest.approx(holdout.label.mean(), abs=0.06)
    return holdout


def test_lookalike_auc_meets_best_single_feature_baseline(spark, data_dir, crosscheck):
    ground_truth = get_labelled_travelers(crosscheck, "enrolled")
    holdout = get_holdout_scores(
        learned.loyalty_lookalike_scores(spark, data_dir), ground_truth, "enrolled"
    )
    baseline_auc = max(
        compute_roc_auc(holdout[feature], holdout.label) for feature in FEATURES
    )
    assert compute_roc_auc(holdout.score, holdout.label) >= baseline_auc - 0.01


def test_opt_out_auc_meets_low_email_opens_baseline(spark, data_dir, crosscheck):
    ground_truth = get_labelled_travelers(
        crosscheck, "opted_out", "first_day_travelers"
    )
    holdout = get_holdout_scores(
        learned.opt_out_propensity(spark, data_dir), ground_truth, "opted_out"
    )
    baseline_auc = compute_roc_auc(-holdout.emails_opened_90d, holdout.label)
    assert compute_roc_auc(holdout.score, holdout.label) >= baseline_auc - 0.02


def test_tier_accuracy_meets_bookings_only_baseline(spark, data_dir, crosscheck):
    ground_truth = get_labelled_travelers(crosscheck, "known_tier")
    result = index_by_traveler(
        learned.member_tier_imputation(spark, data_dir), ground_truth
    )
    pd.testing.assert_series_equal(
        result.known_tier, ground_truth.label, check_names=False
    )
    labelled = ground_truth.assign(predicted=result.predicted_tier).dropna(
        subset="label"
    )
    training = labelled[labelled.index % 5 != 0]
    holdout = labelled[labelled.index % 5 == 0]
    assert set(result.predicted_tier) <= set(training.label)
    mode_by_bookings = training.groupby("bookings_12m").label.agg(
        lambda labels: labels.mode().min()
    )
    baseline = holdout.bookings_12m.map(mode_by_bookings).fillna(
        training.label.mode().min()
    )
    assert (holdout.predicted == holdout.label).mean() >= (
        baseline == holdout.label
    ).mean() - 0.04


def test_clusters_converge_with_lower_inertia_than_spend_quintiles(
    spark, any_dir, any_crosscheck
):
    log_features = np.log1p(
        get_labelled_travelers(any_crosscheck, "enrolled")[list(MEASURES)]
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    result = index_by_traveler(learned.behaviour_clusters(spark, any_dir), points)
    assert sorted(set(result.cluster)) == [0, 1, 2, 3, 4]

    centroids = points.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(points)), result.cluster], atol=1e-9
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95

    points_by_spend = points.sort_values(["spend_12m", "traveler_id"]).to_numpy()
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(points_by_spend, 5)
    )
    assert (result.distance**2).sum() <= baseline_inertia


def test_learned_rules_are_valid_have_exact_counts_and_meet_single_threshold_f1(
    spark, any_dir, any_crosscheck
):
    rules = learned.learned_segment_rules(spark, any_dir).collect()
    assert not RuleValidator.of(spark, schemas.PROFILE).faults(
        rule.segment_criteria for rule in rules
    )
    examples = get_reference_data(any_crosscheck, "booking_examples").astype(
        {"spend_12m": float}
    )
    examples_by_tenant = {
        tenant: rows
        for tenant, rows in examples.groupby(["tpid", "eapid"])
        if rows.positive.any()
    }
    assert sorted((rule.tpid, rule.eapid) for rule in rules) == sorted(
        examples_by_tenant
    )
    for rule in rules:
        rows = examples_by_tenant[rule.tpid, rule.eapid]
        matched = rows.query(rule.segment_criteria.replace("AND", "and"))
        assert rule.segment_criteria.count("AND") <= 2
        assert (rule.examples, rule.positives) == (len(rows), rows.positive.sum())
        assert (rule.matched, rule.hits) == (len(matched), matched.positive.sum())
        threshold_matches = [
            rows[rows[feature] >= threshold]
            for feature in MEASURES[:3]
            for threshold in rows[feature].dropna().unique()
        ]
        baseline_f1 = max(
            2 * matches.positive.sum() / (len(matches) + rule.positives)
            for matches in threshold_matches
        )
        assert 2 * rule.hits / (rule.matched + rule.positives) >= baseline_f1


def test_holdout_labels_do_not_leak_into_scores(spark):
    edge_values = [None, -3, 0, 2**31 - 1]
    rows = [
        make_profile(traveler_id=n, bookings_12m=n % 7, searches_30d=edge_values[n % 4])
        for n in range(-5, 100)
    ]
    profiles_df = make_profiles_df(
        spark, *rows, *rows[:9], make_profile(traveler_id=None)
    )
    training_members = [
        row for row in rows if row["bookings_12m"] > 3 and row["traveler_id"] % 5
    ]
    holdout_members = [row for row in rows if row["traveler_id"] % 5 == 0]

    def compute_scores(members):
        scores_df = propensity.compute_lookalike_scores(
            profiles_df, make_df(spark, "loyalty_profiles", members)
        )
        return dict(collect_sorted_rows(scores_df, "traveler_id", "score"))

    scores = compute_scores(training_members)
    scores_with_holdout = compute_scores(training_members + holdout_members)
    assert scores == pytest.approx(scores_with_holdout)
    assert sorted(scores) == list(range(-5, 100))
    assert scores[20] > 0.5 > scores[35]


def test_models_handle_degenerate_training_data(spark):
    profiles_df = make_profiles_df(
        spark,
        make_profile(traveler_id=1),
        make_profile(traveler_id=5, e_member_tier_id=2),
        make_profile(),
    )
    assert collect_sorted_rows(propensity.compute_opt_out_scores(profiles_df)) == [
        (1, False, False, 0.0),
        (5, False, True, 0.0),
    ]
    assert collect_sorted_rows(tiers.predict_tiers(profiles_df)) == [
        (1, None, False, None),
        (5, 2, True, None),
    ]
    assert collect_sorted_rows(clusters.behaviour_clusters(profiles_df)) == [
        (1, 0, 0.0),
        (5, 0, 0.0),
    ]


def test_five_distinct_points_form_five_clusters(spark):
    profiles_df = make_profiles_df(
        spark, *[make_profile(traveler_id=n, searches_30d=n % 5) for n in range(12)]
    )
    assert collect_sorted_rows(
        clusters.behaviour_clusters(profiles_df), "traveler_id", "cluster"
    ) == [(n, n % 5) for n in range(12)]
