"""Impute missing member tiers, since tier-based rules skip travelers without one."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.models.features import (
    FEATURES,
    is_holdout,
    max_value_aggregates,
    filter_identified_profiles,
)
from cohortmill.runtime import collect_bounded, materialize

MAX_TIERS = 100


def predict_tiers(profiles: DataFrame) -> DataFrame:
    """Return each traveler's `known_tier`, if any, and a decision tree's `predicted_tier` based on behaviour."""
    travelers = materialize(
        filter_identified_profiles(profiles)
        .groupBy("traveler_id")
        .agg(
            F.max("e_member_tier_id").alias("known_tier"),
            *max_value_aggregates(FEATURES),
        )
        .withColumn("held_out", is_holdout())
    ).withColumn("features", array_to_vector(F.array(*FEATURES)))
    training = travelers.filter(F.col("known_tier").isNotNull() & ~F.col("held_out"))
    tiers = sorted(
        tier
        for (tier,) in collect_bounded(
            training.select("known_tier").distinct(), MAX_TIERS, "tiers"
        )
    )
    if len(tiers) < 2:
        predictions = travelers.withColumn("prediction", F.lit(0))
    else:
        labelled = training.withColumn(
            "label", F.array_position(F.lit(tiers), F.col("known_tier")) - 1
        )
        classifier = DecisionTreeClassifier(
            maxDepth=4, maxBins=64, minInstancesPerNode=20, seed=0
        )
        predictions = classifier.fit(labelled).transform(travelers)
    tier = F.get(F.lit(tiers).cast("array<int>"), F.col("prediction").cast("int"))
    return predictions.select(
        "traveler_id", "known_tier", "held_out", tier.alias("predicted_tier")
    )
