"""Learn a short rule per tenant that identifies travelers likely to book, in the rule table's format.

Rules are built greedily by adding the comparison that improves F1 most. All tenants are trained together:
cumulative sums over a histogram of the rows that still match give the F1 score of every threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions.profiles import TENANT, has_tenant, is_active
from cohortmill.models.features import FEATURES, filter_identified_profiles
from cohortmill.operators.joins import join_lookup
from cohortmill.runtime import materialize

# Spacing between candidate thresholds for each feature.
FEATURE_BIN_WIDTHS = dict.fromkeys(FEATURES, 1) | {"spend_12m": 50}
MIN_F1_GAIN = 0.005


def learn_booking_rules(profiles: DataFrame, max_comparisons: int = 3) -> DataFrame:
    """Return `segment_criteria` and training metrics for each tenant with a booking after the first extract.

    Each additional comparison must improve F1 by `MIN_F1_GAIN`, which keeps rules short and limits overfitting.
    """
    covered_examples = materialize(_build_training_examples(profiles))
    rules = (
        covered_examples.groupBy(*TENANT)
        .agg(F.sum("rows").alias("examples"), F.sum("bookers").alias("positives"))
        .filter(F.col("positives") > 0)
        .withColumns(
            {
                "comparisons": F.array().cast("array<string>"),
                "matched": F.lit(0),
                "hits": F.lit(0),
            }
        )
    )
    for iteration in range(max_comparisons):
        current_f1 = 2 * F.col("hits") / (F.col("matched") + F.col("positives"))
        should_extend = (F.size("comparisons") == 0) | (
            F.col("best.f1") >= current_f1 + MIN_F1_GAIN
        )
        rules_with_best = materialize(
            rules.join(
                _find_best_comparisons(covered_examples, rules), list(TENANT), "left"
            ).withColumn("best", F.when(should_extend, F.col("best")))
        )
        best = F.col("best")
        rules = rules_with_best.withColumns(
            {
                "comparisons": F.array_compact(
                    F.array_append("comparisons", _format_comparison(best))
                ),
                "matched": F.coalesce(best["matched"], "matched"),
                "hits": F.coalesce(best["hits"], "hits"),
            }
        ).drop("best")
        if iteration + 1 < max_comparisons:
            added_comparisons = rules_with_best.filter(best.isNotNull()).select(
                *TENANT, best
            )
            covered_examples = (
                join_lookup(covered_examples, added_comparisons, TENANT)
                .filter(_evaluate_comparison(best))
                .drop("best")
            )

    # If all feature values are null, no comparison can match, so fall back to an arbitrary one.
    criteria = F.coalesce(
        F.nullif(F.array_join("comparisons", " AND "), F.lit("")),
        F.lit(f"{FEATURES[0]} >= 0"),
    )
    return rules.select(
        *TENANT,
        "examples",
        "positives",
        criteria.alias("segment_criteria"),
        "matched",
        "hits",
    )


def _build_training_examples(profiles: DataFrame) -> DataFrame:
    """Count the first extract date's active `rows`, and those that book later, per tenant and feature `values`.

    Values are floored to bin boundaries. Thresholds use the same boundaries, so they split the raw values exactly.
    """
    extract_date = F.col("extract_date")
    first_date = F.lit(profiles.agg(F.min(extract_date)).first()[0]).cast("date")
    travelers = filter_identified_profiles(profiles)
    booked_profiles = travelers.filter(
        (extract_date > first_date) & (F.col("last_booking_date") >= first_date)
    )
    bookers = booked_profiles.select("traveler_id", F.lit(1).alias("booked")).distinct()
    binned_values = [
        F.floor(F.col(name) / bin_width) * bin_width
        for name, bin_width in FEATURE_BIN_WIDTHS.items()
    ]
    traveler_bin_counts = (
        travelers.filter(is_active() & has_tenant() & (extract_date == first_date))
        .groupBy(
            *TENANT,
            "traveler_id",
            F.array(*[value.cast("bigint") for value in binned_values]).alias("values"),
        )
        .count()
    )
    return (
        join_lookup(traveler_bin_counts, bookers, ["traveler_id"], "left")
        .groupBy(*TENANT, "values")
        .agg(
            F.sum("count").alias("rows"),
            F.sum(F.col("count") * F.zeroifnull("booked")).alias("bookers"),
        )
    )


def _find_best_comparisons(examples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each tenant's highest-F1 comparison as `best`. Windows process only one row per distinct value."""
    histogram = (
        examples.select(
            *TENANT,
            "rows",
            "bookers",
            F.posexplode("values").alias("feature", "threshold"),
        )
        .filter(F.col("threshold").isNotNull())
        .groupBy(*TENANT, "feature", "threshold")
        .agg(F.sum("rows").alias("rows"), F.sum("bookers").alias("bookers"))
    )
    candidates = []
    for is_lower_bound, sort_order in (
        (True, F.desc("threshold")),
        (False, F.asc("threshold")),
    ):
        window = Window.partitionBy(*TENANT, "feature").orderBy(sort_order)
        cumulative_sums = [
            F.sum("rows").over(window).alias("matched"),
            F.sum("bookers").over(window).alias("hits"),
        ]
        candidates.append(
            F.struct(F.lit(is_lower_bound).alias("at_least"), *cumulative_sums)
        )
    f1 = (2 * F.col("hits") / (F.col("matched") + F.col("positives"))).alias("f1")
    return (
        histogram.withColumn("options", F.array(*candidates))
        .select(*TENANT, "feature", "threshold", F.inline("options"))
        .join(rules.select(*TENANT, "positives"), list(TENANT))
        .groupBy(*TENANT)
        .agg(
            F.max(
                F.struct(f1, "at_least", "feature", "threshold", "matched", "hits")
            ).alias("best")
        )
    )


def _evaluate_comparison(comparison: Column) -> Column:
    value = F.get("values", comparison["feature"])
    threshold = comparison["threshold"]
    return F.when(comparison["at_least"], value >= threshold).otherwise(
        value <= threshold
    )


def _format_comparison(comparison: Column) -> Column:
    feature_index = comparison["feature"]
    threshold = comparison["threshold"]
    next_threshold = threshold + F.get(
        F.lit(list(FEATURE_BIN_WIDTHS.values())), feature_index
    )
    feature_name = F.get(F.lit(list(FEATURE_BIN_WIDTHS)), feature_index)
    return F.when(
        comparison["at_least"],
        F.concat(feature_name, F.lit(" >= "), threshold.cast("string")),
    ).otherwise(F.concat(feature_name, F.lit(" < "), next_threshold.cast("string")))
