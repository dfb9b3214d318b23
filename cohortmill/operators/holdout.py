"""Sample exact-size control groups without fully sorting any segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions.profiles import SEGMENT
from cohortmill.operators.masks import SegmentMasks
from cohortmill.operators.rulebook import Rulebook
from cohortmill.runtime import materialize


def assign_holdout(
    profiles: DataFrame, rulebook: Rulebook, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Flag exactly `members // one_in` members of each segment as `holdout`.

    The members with the lowest hashes are held out, so the sample is deterministic and uncorrelated with
    their attributes. Hashes are spread uniformly over range buckets (`band`). Cumulative counts identify the
    cutoff bucket, and only that bucket is ranked. The number of buckets roughly equals the bucket size, so each
    window partition holds about the square root of the address count: a million rows for a trillion addresses.
    """
    masks = SegmentMasks(rulebook)
    addresses = materialize(masks.members(profiles))
    bucket_bits = addresses.count().bit_length() // 2 + 1
    members = (
        masks.unfold(addresses)
        .select(
            *SEGMENT,
            "email_address",
            F.xxhash64(F.lit(seed), *SEGMENT, "email_address").alias("draw"),
        )
        .withColumn("band", F.shiftright("draw", 64 - bucket_bits))
    )

    segment_window = Window.partitionBy(*SEGMENT)
    preceding_count = F.sum("count").over(segment_window.orderBy("band")) - F.col(
        "count"
    )
    cutoffs = (
        members.groupBy(*SEGMENT, "band")
        .count()
        .withColumn("members", F.sum("count").over(segment_window))
        .withColumn(
            "places_left", F.expr(f"members div {int(one_in)}") - preceding_count
        )
        .filter((F.col("places_left") >= 0) & (F.col("places_left") < F.col("count")))
        .select(*SEGMENT, "members", F.col("band").alias("cut_band"), "places_left")
    )

    joined = members.join(F.broadcast(materialize(cutoffs)), list(SEGMENT))
    bucket = F.col("band")
    cutoff_bucket = F.col("cut_band")
    rank = F.row_number().over(segment_window.orderBy("draw", "email_address"))
    non_cutoff_members = joined.filter(bucket != cutoff_bucket).withColumn(
        "holdout", bucket < cutoff_bucket
    )
    cutoff_members = joined.filter(bucket == cutoff_bucket).withColumn(
        "holdout", rank <= F.col("places_left")
    )
    return non_cutoff_members.unionByName(cutoff_members).select(
        *SEGMENT, "email_address", "members", "holdout"
    )
