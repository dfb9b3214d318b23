"""Point-in-time rulebooks and attribution of membership changes to data or rule edits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortmill.functions.dates import day_array
from cohortmill.functions.profiles import RECIPIENT, SEGMENT, TENANT
from cohortmill.operators.deliveries import list_extract_dates
from cohortmill.operators.joins import join_lookup
from cohortmill.operators.masks import SegmentMasks
from cohortmill.operators.rulebook import (
    MAX_RULES,
    SEGMENT_SCHEMA,
    Rule,
    Rulebook,
    Segment,
    Tenant,
)
from cohortmill.runtime import collect_bounded, create_local_df
from cohortmill.sources import schemas

# The time of day, in UTC, at which the nightly job loads its rules.
RULE_LOAD_TIME_OFFSET = timedelta(hours=20)


def load_daily_rulebooks(
    history: DataFrame, days: Sequence[date], schema: str = schemas.PROFILE
) -> dict[date, Rulebook]:
    """Load each rule's latest version as of each day's run, with no fallback to an earlier one if it is unusable."""
    version_window = Window.partitionBy("rule_id").orderBy("effective_at", "edit_id")

    def is_effective_on(day: Column) -> Column:
        loaded_at = day.cast("timestamp_ntz") + RULE_LOAD_TIME_OFFSET
        return (F.col("effective_at") <= loaded_at) & F.coalesce(
            F.col("replaced_at") > loaded_at, F.lit(True)
        )

    edits_df = (
        history.dropna(subset=["rule_id", "effective_at"])
        .withColumn("replaced_at", F.lead("effective_at").over(version_window))
        .withColumns(
            {"id": F.col("edit_id"), "days": F.filter(day_array(days), is_effective_on)}
        )
        .filter(F.size("days") > 0)
    )
    days_by_edit = {
        edit_id: set(dates)
        for edit_id, dates in collect_bounded(
            edits_df.select("id", "days"), MAX_RULES, "edits"
        )
    }
    all_versions = Rulebook.load(edits_df, schema)
    return {
        day: all_versions.only(lambda rule, day=day: day in days_by_edit[rule.rule_id])
        for day in days
    }


def attribute_segment_changes(
    profiles: DataFrame, history: DataFrame, schema: str = schemas.PROFILE
) -> DataFrame:
    """Attribute each segment's day-over-day membership changes to new data or to rule edits.

    The data effect is measured under the earlier day's rules, and the rule effect on the later day's
    rows. Each distinct version of a segment definition is assigned one mask bit, so the profiles are
    scanned once regardless of the number of days.
    """
    spark = profiles.sparkSession
    days = list_extract_dates(profiles)
    rulebooks = load_daily_rulebooks(history, days, schema)
    version_masks = _RuleVersionMasks(spark, rulebooks.values(), schema)
    masks, mask = version_masks.masks, F.col("mask")

    day_pairs_df = create_local_df(spark, pairwise(days), "day date, next_day date")
    comparison_dates = F.posexplode(F.array("day", "next_day")).alias(
        "role", "extract_date"
    )
    mask_counts_df = (
        masks.members(profiles, "extract_date")
        .withColumnRenamed("extract_date", "day")
        .join(F.broadcast(day_pairs_df), "day", "left")
        .select(*RECIPIENT, mask, comparison_dates)
        .groupBy("extract_date", *RECIPIENT)
        .agg(
            *[
                masks.union_agg(F.when(F.col("role") == n, mask)).alias(name)
                for n, name in enumerate(["now", "then"])
            ]
        )
        .groupBy("extract_date", *TENANT, "then", "now")
        .count()
    )

    version_pairs = [
        (
            day,
            *segment,
            version_masks.bit(rulebooks[previous_day], segment),
            version_masks.bit(rulebooks[day], segment),
        )
        for previous_day, day in pairwise(days)
        for segment in rulebooks[previous_day].predicates | rulebooks[day].predicates
    ]
    segments_df = create_local_df(
        spark,
        version_pairs,
        f"extract_date date, {SEGMENT_SCHEMA}, old {masks.type}, new {masks.type}",
    )
    before, intermediate, after = (
        masks.overlap(F.col(data_col), F.col(rule_col))
        for data_col, rule_col in (("then", "old"), ("now", "old"), ("now", "new"))
    )
    metric_conditions = {
        "members_before": before,
        "data_gained": intermediate & ~before,
        "data_lost": before & ~intermediate,
        "rule_gained": after & ~intermediate,
        "rule_lost": intermediate & ~after,
        "members_after": after,
    }
    keys = ["extract_date", *SEGMENT]
    metrics_df = (
        join_lookup(mask_counts_df, segments_df, ["extract_date", *TENANT])
        .filter(before | intermediate | after)
        .groupBy(*keys)
        .agg(
            *[
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
    )
    return (
        segments_df.select(*keys)
        .join(metrics_df, keys, "left")
        .fillna(0, list(metric_conditions))
    )


class _RuleVersionMasks:
    """Per-tenant bitmasks with one bit for each distinct segment definition (predicate set) across rulebooks."""

    def __init__(self, spark: SparkSession, rulebooks: Iterable[Rulebook], schema: str):
        self._positions: dict[Tenant, dict[frozenset[str], int]] = {}
        for rulebook in rulebooks:
            for segment, predicates in rulebook.predicates.items():
                tenant_positions = self._positions.setdefault(segment[:2], {})
                tenant_positions.setdefault(
                    frozenset(predicates), len(tenant_positions)
                )
        rules = [
            Rule(0, *tenant, position + 1, predicate)
            for tenant, positions in self._positions.items()
            for predicates, position in positions.items()
            for predicate in predicates
        ]
        self.masks = SegmentMasks(Rulebook(spark, rules, schema))

    def bit(self, rulebook: Rulebook, segment: Segment) -> tuple[int, ...]:
        """Return the mask for the segment's definition in `rulebook`, or an empty mask if it has none."""
        predicates = rulebook.predicates.get(segment)
        return self.masks.value(
            [self._positions[segment[:2]][frozenset(predicates)]] if predicates else []
        )
