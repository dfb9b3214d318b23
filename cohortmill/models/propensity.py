"""Logistic regression propensity models for loyalty enrolment and opt-out."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.profiles import is_active, is_opted_out
from cohortmill.models.features import (
    FEATURES,
    is_holdout,
    max_value_aggregates,
    filter_identified_profiles,
)
from cohortmill.runtime import materialize


def compute_lookalike_scores(
    profiles: DataFrame, loyalty_profiles: DataFrame
) -> DataFrame:
    """Score each traveler by behavioural similarity to those `enrolled` in the loyalty programme."""
    members = (
        filter_identified_profiles(loyalty_profiles)
        .select("traveler_id", F.lit(True).alias("enrolled"))
        .distinct()
    )
    travelers = (
        filter_identified_profiles(profiles)
        .groupBy("traveler_id")
        .agg(*max_value_aggregates(FEATURES))
    )
    return train_and_score(
        travelers.join(members.hint("merge"), "traveler_id", "left").fillna(
            {"enrolled": False}
        ),
        "enrolled",
    )


def compute_opt_out_scores(profiles: DataFrame) -> DataFrame:
    """Predict later opt-outs for travelers active on the first extract date, using only that date's features."""
    extract_date = F.col("extract_date")
    first_date = F.lit(profiles.agg(F.min(extract_date)).first()[0]).cast("date")
    initially_active = is_active() & (extract_date == first_date)
    travelers = (
        filter_identified_profiles(profiles)
        .filter(initially_active | (is_opted_out() & (extract_date > first_date)))
        .groupBy("traveler_id")
        .agg(
            *max_value_aggregates(FEATURES, initially_active),
            F.bool_or(initially_active).alias("known"),
            F.bool_or(~initially_active).alias("opted_out"),
        )
    )
    return train_and_score(travelers.filter("known"), "opted_out")


def train_and_score(travelers: DataFrame, label_col: str) -> DataFrame:
    """Train on rows not `held_out` and return each traveler's `score`, the probability that `label_col` is true.

    Features are log-transformed because the measures are long-tailed. The L1 penalty is the standard error of
    the positive rate: it zeroes out features that a small sample cannot support and shrinks as the data grows.
    """
    travelers = materialize(travelers.withColumn("held_out", is_holdout()))
    log_features = [F.log1p(name) for name in FEATURES]
    training = travelers.filter(~F.col("held_out")).select(
        array_to_vector(F.array(*log_features)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    row_count, positive_rate = training.agg(F.count("*"), F.avg("label")).first()
    if positive_rate in (None, 0.0, 1.0):
        score = F.lit(positive_rate or 0.0)
    else:
        standard_error = (positive_rate * (1 - positive_rate) / row_count) ** 0.5
        model = LogisticRegression(
            regParam=standard_error, elasticNetParam=1.0, tol=1e-5
        ).fit(training)
        terms = (
            float(weight) * value
            for weight, value in zip(
                model.coefficients.toArray(), log_features, strict=True
            )
        )
        score = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return travelers.select("traveler_id", label_col, "held_out", score.alias("score"))
