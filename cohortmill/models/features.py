"""Traveler features shared by the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("searches_30d", "bookings_12m", "emails_opened_90d", "spend_12m")
FEATURES = (*MEASURES, "app_user")
HOLDOUT_MODULUS = 5


def filter_identified_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.filter(F.col("traveler_id").isNotNull())


def max_value_aggregates(
    column_names: Sequence[str], condition: Column | None = None
) -> list[Column]:
    """Build a max aggregate per column, optionally filtered by `condition`. Null and negative results become 0."""
    values = [
        F.col(name) if condition is None else F.when(condition, F.col(name))
        for name in column_names
    ]
    return [
        F.greatest(F.max(value).cast("double"), F.lit(0.0)).alias(name)
        for name, value in zip(column_names, values, strict=True)
    ]


def is_holdout() -> Column:
    """Return whether a traveler is in the holdout set, which is scored for evaluation but excluded from training."""
    return F.col("traveler_id") % HOLDOUT_MODULUS == 0
