"""Approximate aggregations using bounded-size sketches, which avoid the shuffle by address that exact counts need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions.profiles import SEGMENT, TENANT, has_address, is_active
from cohortmill.operators.rulebook import Rulebook, one_row_per_segment
from cohortmill.runtime import materialize, overridden

# 2^15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of about 0.6 percent.
HLL_LG_CONFIG_K = 15
# A KLL sketch of this size uses about 50 KB and has a rank error of about 0.1 percent.
QUANTILE_SKETCH_SIZE = 2048
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# At most one in this many infrequent addresses hashes to the same bucket as a heavy hitter.
BUCKETS_PER_HEAVY_ADDRESS = 32

# Spark falls back to sort-based aggregation at 128 groups per task. Many more of these small sketches fit in memory.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}


def build_address_sketches(
    profiles: DataFrame, rulebook: Rulebook, *keys: str
) -> DataFrame:
    """Build a HyperLogLog `sketch` of member addresses, grouped by segment and `keys`."""
    # Sketches ignore empty strings, but the empty address must be counted; pre-hashing also saves work per segment.
    hashed = profiles.filter(is_active() & has_address()).withColumn(
        "address_hash", F.xxhash64("email_address")
    )
    return _aggregate_segment_sketches(
        hashed,
        rulebook,
        keys,
        F.hll_sketch_agg("address_hash", HLL_LG_CONFIG_K).alias("sketch"),
    )


def reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each segment's daily and cumulative distinct members using only its daily sketches."""
    cumulative_window = (
        Window.partitionBy(*SEGMENT)
        .orderBy("extract_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_sketches.select(
        "extract_date",
        *SEGMENT,
        F.hll_sketch_estimate("sketch").alias("daily_reach"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "reach_to_date"
        ),
    )


def estimate_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of each pair of a tenant's segments, from one sketch per segment.

    Pairs are generated from the ids alone and distributed across tasks before the sketches are joined in.
    """
    sketches = sketches.withColumn("size", F.hll_sketch_estimate("sketch"))
    sketches_a, sketches_b = (
        sketches.select(*SEGMENT, "sketch", "size").toDF(
            *TENANT, f"segment_{side}", f"sketch_{side}", f"size_{side}"
        )
        for side in "ab"
    )
    higher_ids_window = (
        Window.partitionBy(*TENANT)
        .orderBy(F.desc("segment_a"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs = sketches_a.select(
        *TENANT,
        "segment_a",
        F.collect_list("segment_a").over(higher_ids_window).alias("partners"),
    ).select(*TENANT, "segment_a", F.explode("partners").alias("segment_b"))
    union_size = F.col("in_either")
    intersection_size = F.greatest(
        F.lit(0), F.least(F.col("size_a") + F.col("size_b") - union_size, union_size)
    )
    return (
        pairs.join(sketches_a, [*TENANT, "segment_a"])
        .join(sketches_b, [*TENANT, "segment_b"])
        .withColumn(
            "in_either", F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
        )
        .select(
            *TENANT,
            "segment_a",
            "segment_b",
            union_size,
            intersection_size.alias("in_both"),
        )
    )


def estimate_spend_quantiles(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Estimate each segment's spend percentiles. Results are observed values with a rank error well below 1 percent."""
    spend = F.col("spend_12m")
    with_cents = profiles.filter(is_active() & spend.isNotNull()).withColumn(
        "cents", (spend * 100).cast("bigint")
    )
    sketch_agg = F.kll_sketch_agg_bigint("cents", QUANTILE_SKETCH_SIZE).alias("sketch")
    quantile_cents = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        for name, rank in QUANTILES.items()
    }
    return _aggregate_segment_sketches(with_cents, rulebook, (), sketch_agg).select(
        *SEGMENT,
        F.kll_sketch_get_n_bigint("sketch").alias("value_count"),
        *[
            (amount.cast("decimal(14,0)") / 100).cast("decimal(12,2)").alias(name)
            for name, amount in quantile_cents.items()
        ],
    )


def find_heavy_hitter_addresses(profiles: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find addresses that account for at least 1 / `one_in` of the rows that have an address.

    The first pass counts rows per hash bucket. A heavy hitter's bucket must also reach the threshold, and
    at most `one_in` buckets can. The second pass counts addresses in those buckets only, so nearly
    all of the long tail is never shuffled (Fang et al., "Computing Iceberg Queries Efficiently", 1998).
    """
    bucket = F.pmod(
        F.xxhash64("email_address"), F.lit(one_in * BUCKETS_PER_HEAVY_ADDRESS)
    )
    addresses = profiles.filter(has_address()).select(
        "email_address", bucket.alias("bucket")
    )
    bucket_counts = materialize(addresses.groupBy("bucket").count())
    (total_rows,) = bucket_counts.agg(F.sum("count")).first()
    meets_threshold = F.col("count") * one_in >= F.lit(total_rows)
    candidates = addresses.join(
        F.broadcast(bucket_counts.filter(meets_threshold)), "bucket", "left_semi"
    )
    return (
        candidates.groupBy("email_address")
        .count()
        .filter(meets_threshold)
        .withColumnRenamed("count", "estimated_rows")
    )


def _aggregate_segment_sketches(
    profiles: DataFrame, rulebook: Rulebook, keys: Sequence[str], sketch_agg: Column
) -> DataFrame:
    """Aggregate sketches by segment and `keys`, and eagerly materialize the result."""
    with overridden(profiles.sparkSession, SKETCH_AGGREGATION_CONF):
        return materialize(
            one_row_per_segment(rulebook.assign(profiles))
            .groupBy(*keys, *SEGMENT)
            .agg(sketch_agg)
        )
