"""Overlap, containment, similarity and coverage reports for a tenant's segments.

Only the first step of each report processes profiles or addresses. Later steps work on one row per
segment pair, so their size is bounded by the rulebook and does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions.profiles import SEGMENT, TENANT, has_tenant, is_active
from cohortmill.operators.components import connected_components
from cohortmill.operators.cooccurrence import count_pairs
from cohortmill.operators.masks import SegmentMasks
from cohortmill.operators.rulebook import SEGMENT_SCHEMA, Rulebook
from cohortmill.runtime import create_local_df, materialize


def compute_daily_overlap(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Compute the daily shared member count and Jaccard similarity of each overlapping segment pair."""
    masks = SegmentMasks(rulebook)
    addresses_df = masks.members(profiles, "extract_date")
    return (
        _count_segment_pairs(addresses_df, masks, ["extract_date", *TENANT])
        .filter(F.col("segment_a") < F.col("segment_b"))
        .withColumn(
            "jaccard",
            F.col("common")
            / (F.col("members_a") + F.col("members_b") - F.col("common")),
        )
    )


def find_contained_segments(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Find segments whose active rows are a subset of another segment's, making them candidates for removal."""
    masks = SegmentMasks(rulebook)
    pairs_df = _count_segment_pairs(
        masks.attach(profiles.filter(is_active() & has_tenant())), masks, TENANT
    )
    directed_pairs = [
        F.struct(
            F.col(f"segment_{inner}").alias("inner_segment"),
            F.col(f"segment_{outer}").alias("outer_segment"),
            F.col(f"members_{inner}").alias("inner_rows"),
            F.col(f"members_{outer}").alias("outer_rows"),
        )
        for inner, outer in ("ab", "ba")
    ]
    return (
        pairs_df.filter(F.col("segment_a") < F.col("segment_b"))
        .select(*TENANT, "common", F.inline(F.array(*directed_pairs)))
        .filter(F.col("inner_rows") == F.col("common"))
        .withColumn(
            "relation",
            F.when(F.col("inner_rows") == F.col("outer_rows"), "equal").otherwise(
                "inside"
            ),
        )
        .drop("common")
    )


def cluster_similar_segments(
    profiles: DataFrame, rulebook: Rulebook, min_jaccard: float = 0.5
) -> DataFrame:
    """Cluster each tenant's segments into connected components, linking pairs that meet `min_jaccard`."""
    masks = SegmentMasks(rulebook)
    pairs_df = materialize(_count_segment_pairs(masks.members(profiles), masks, TENANT))
    node_rows = [(*segment, node) for node, segment in enumerate(rulebook.predicates)]
    nodes_df = create_local_df(
        rulebook.spark, node_rows, f"{SEGMENT_SCHEMA}, node bigint"
    )

    edges_df = pairs_df.filter(
        F.col("common")
        >= min_jaccard * (F.col("members_a") + F.col("members_b") - F.col("common"))
    )
    for side in ("a", "b"):
        edges_df = edges_df.join(
            F.broadcast(nodes_df.toDF(*TENANT, f"segment_{side}", side)),
            [*TENANT, f"segment_{side}"],
        )
    segment_sizes_df = pairs_df.filter(F.col("segment_a") == F.col("segment_b")).select(
        *TENANT, "segment_a", "common"
    )

    cluster_window = Window.partitionBy(F.coalesce("component", "node"))
    return (
        nodes_df.join(F.broadcast(connected_components(edges_df)), "node", "left")
        .join(
            F.broadcast(segment_sizes_df.toDF(*SEGMENT, "members")),
            list(SEGMENT),
            "left",
        )
        .select(
            *SEGMENT,
            F.zeroifnull("members").alias("members"),
            F.min("segment_type_id").over(cluster_window).alias("family_id"),
            F.count("*").over(cluster_window).alias("family_size"),
        )
    )


def select_greedy_cover(
    profiles: DataFrame, rulebook: Rulebook, max_picks: int = 10
) -> DataFrame:
    """Run greedy set cover per tenant, repeatedly picking the segment with the most uncovered addresses.

    Address counts are pre-aggregated by mask and materialized once. Each pass over these counts makes
    the next pick for all tenants, and only the picks, one row per tenant, are collected to the driver.
    """
    masks = SegmentMasks(rulebook)
    mask_counts_df = materialize(
        masks.members(profiles).groupBy(*TENANT, "mask").count()
    )
    schema = "tpid bigint, eapid bigint, pick int, segment_type_id bigint, new_addresses bigint"
    picks = []
    for pick_number in range(1, max_picks + 1):
        picked_df = masks.of_segments(
            {(row.tpid, row.eapid, row.segment_type_id) for row in picks}, "picked"
        )
        uncovered_df = mask_counts_df.join(picked_df, list(TENANT)).filter(
            ~masks.overlap(F.col("mask"), F.col("picked"))
        )
        best_per_tenant = (
            masks.unfold(uncovered_df)
            .groupBy(*SEGMENT)
            .agg(F.sum("count").alias("new_addresses"))
            .groupBy(*TENANT)
            .agg(
                F.min(
                    F.struct(
                        -F.col("new_addresses"), "segment_type_id", "new_addresses"
                    )
                ).alias("best")
            )
            .select(
                *TENANT,
                F.lit(pick_number),
                "best.segment_type_id",
                "best.new_addresses",
            )
            .collect()
        )
        if not best_per_tenant:
            break
        picks += best_per_tenant
    running_total = F.sum("new_addresses").over(
        Window.partitionBy(*TENANT).orderBy("pick")
    )
    return create_local_df(rulebook.spark, picks, schema).withColumn(
        "covered_addresses", running_total
    )


def _count_segment_pairs(
    df: DataFrame, masks: SegmentMasks, keys: Sequence[str]
) -> DataFrame:
    """Count the rows in `segment_a`, in `segment_b` and in both, for each overlapping pair with a <= b."""
    segment_size = F.when(F.col("first") == F.col("second"), F.col("together"))
    pairs_df = count_pairs(df, keys, "mask")
    for position_col, side in (("first", "a"), ("second", "b")):
        ids_df = masks.bits.select(*TENANT, "position", "segment_type_id").toDF(
            *TENANT, position_col, f"segment_{side}"
        )
        with_size_df = pairs_df.withColumn(
            f"members_{side}",
            F.max(segment_size).over(Window.partitionBy(*keys, position_col)),
        )
        pairs_df = with_size_df.join(ids_df, [*TENANT, position_col])
    return pairs_df.select(
        *keys,
        "segment_a",
        "segment_b",
        "members_a",
        "members_b",
        F.col("together").alias("common"),
    )
