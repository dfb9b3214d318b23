"""Machine learning plans: scores, clusters and rules learned from profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmill.models import clusters, propensity, rule_learning, tiers
from cohortmill.sources.catalog import Catalog, Tables


def loyalty_lookalike_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score every traveler by similarity to loyalty members, to expand that audience beyond handwritten rules."""
    catalog = Catalog.of(spark, tables)
    return propensity.compute_lookalike_scores(
        catalog.profiles(), catalog.loyalty_profiles()
    )


def opt_out_propensity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score active travelers by opt-out probability, to identify a segment to email less often."""
    return propensity.compute_opt_out_scores(Catalog.of(spark, tables).profiles())


def behaviour_clusters(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster travelers into five groups by their searches, bookings, opens and spend."""
    return clusters.behaviour_clusters(Catalog.of(spark, tables).profiles())


def member_tier_imputation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Predict a member tier for every traveler, including those whose tier is missing."""
    return tiers.predict_tiers(Catalog.of(spark, tables).profiles())


def learned_segment_rules(spark: SparkSession, tables: Tables) -> DataFrame:
    """Learn a short, interpretable rule per tenant that identifies travelers likely to book soon."""
    return rule_learning.learn_booking_rules(Catalog.of(spark, tables).profiles())
