"""Mine frequent segment itemsets from profiles with a level-wise search (Apriori).

Spark's FP-growth has a single support threshold and no limit on itemset size. Here each tenant
has its own threshold, and segments are so correlated that an unbounded search would never finish.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.id_lists import join_ids
from cohortmill.functions.profiles import TENANT, has_tenant, is_active
from cohortmill.operators.cooccurrence import count_weighted_pairs
from cohortmill.operators.masks import SegmentMasks
from cohortmill.operators.rulebook import Rulebook
from cohortmill.runtime import create_local_df, materialize

SETS_PER_SHARD = 20_000


def mine_frequent_itemsets(
    profiles: DataFrame,
    rulebook: Rulebook,
    max_size: int = 5,
    min_rows: int = 20,
    one_in: int = 20,
    sets_per_shard: int = SETS_PER_SHARD,
) -> DataFrame:
    """Find sets of 2 to `max_size` segments that match at least `min_rows` and 1 / `one_in` of a tenant's active rows.

    Profiles are scanned once and aggregated into weighted baskets, one per distinct set of segments. Each
    tenant's baskets are hash-partitioned into shards of about `sets_per_shard`, so a large tenant spans many
    tasks. At each level, candidate support is counted per shard and then summed.
    """
    masks = SegmentMasks(rulebook)
    baskets = materialize(
        masks.attach(profiles.filter(is_active() & has_tenant()))
        .groupBy(*TENANT, "mask")
        .count()
    )
    id_lists = [
        (*tenant, list(conditions))
        for tenant, conditions in rulebook.conditions.items()
    ]
    tenants = F.broadcast(
        materialize(
            baskets.groupBy(*TENANT)
            .agg(
                F.sum("count").alias("tenant_rows"),
                F.ceil(F.count("*") / sets_per_shard).alias("shards"),
            )
            .join(
                create_local_df(
                    rulebook.spark,
                    id_lists,
                    "tpid bigint, eapid bigint, ids array<bigint>",
                ),
                list(TENANT),
            )
        )
    )

    def filter_by_support(counts: DataFrame) -> DataFrame:
        support_count = F.col("matched_rows")
        is_frequent = (support_count >= min_rows) & (
            support_count * one_in >= F.col("tenant_rows")
        )
        return materialize(
            counts.join(tenants, list(TENANT))
            .filter(is_frequent)
            .select(*TENANT, "items", support_count)
        )

    pairs = count_weighted_pairs(baskets, TENANT, "mask").filter(
        F.col("first") < F.col("second")
    )
    levels = [
        filter_by_support(
            pairs.withColumns(
                {"items": F.array("first", "second"), "matched_rows": F.col("together")}
            )
        )
    ]
    sharded_baskets = baskets.join(tenants, list(TENANT)).select(
        *TENANT, F.pmod(F.xxhash64("mask"), "shards").alias("shard"), "mask.*", "count"
    )
    for _ in range(3, max_size + 1):
        candidates = (
            _generate_candidates(levels[-1])
            .join(tenants, list(TENANT))
            .select(
                *TENANT,
                F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
                "items",
            )
        )
        levels.append(
            filter_by_support(_count(candidates, sharded_baskets, masks.words))
        )

    segment_ids = F.transform("items", lambda position: F.get("ids", position))
    return (
        reduce(DataFrame.unionByName, levels)
        .join(tenants, list(TENANT))
        .select(
            *TENANT,
            join_ids(segment_ids).alias("segment_set"),
            F.size("items").alias("set_size"),
            "matched_rows",
            (F.col("matched_rows") / F.col("tenant_rows")).alias("support"),
        )
    )


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate candidates of size k + 1 by self-joining frequent k-itemsets on their first k - 1 items."""
    prefixes = itemsets.select(
        *TENANT,
        F.slice("items", 1, F.size("items") - 1).alias("stem"),
        F.element_at("items", -1).alias("item"),
    )
    return (
        prefixes.join(
            prefixes.withColumnRenamed("item", "next_item").hint("merge"),
            [*TENANT, "stem"],
        )
        .filter(F.col("item") < F.col("next_item"))
        .select(*TENANT, F.concat("stem", F.array("item", "next_item")).alias("items"))
    )


def _count(
    candidates: DataFrame, baskets: DataFrame, word_cols: list[str]
) -> DataFrame:
    """Compute each candidate's support count: the total weight of the baskets containing all its `items`.

    Within a shard each segment is encoded as a bitmap over the baskets, so a bitwise AND and a popcount
    process 64 baskets at a time. Weights are applied one bit plane at a time.
    """

    def count_shard_support(
        candidate_table: pa.Table, basket_table: pa.Table
    ) -> pa.Table:
        counts = np.zeros(len(candidate_table), np.int64)
        if len(candidate_table) and len(basket_table):
            items = (
                candidate_table["items"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(candidate_table), -1)
            )
            packed = (
                np.column_stack([basket_table[name].to_numpy() for name in word_cols])
                .astype("<i8")
                .view(np.uint8)
            )
            membership = np.unpackbits(packed, axis=1, bitorder="little")
            weights = basket_table["count"].to_numpy()
            for bit in range(int(weights.max()).bit_length()):
                rows = membership[(weights >> bit) & 1 == 1]
                padded = np.pad(rows, ((0, -len(rows) % 64), (0, 0)))
                bitmaps = np.ascontiguousarray(np.packbits(padded.T, axis=1)).view(
                    np.uint64
                )
                for start in range(0, len(items), 1024):
                    matches = np.bitwise_and.reduce(
                        bitmaps[items[start : start + 1024]], axis=1
                    )
                    counts[start : start + 1024] += (
                        np.bitwise_count(matches).sum(axis=1, dtype=np.int64) << bit
                    )
        return candidate_table.drop_columns("shard").append_column(
            "rows", pa.array(counts)
        )

    shard_keys = [*TENANT, "shard"]
    return (
        candidates.groupBy(*shard_keys)
        .cogroup(baskets.groupBy(*shard_keys))
        .applyInArrow(
            count_shard_support,
            "tpid bigint, eapid bigint, items array<int>, rows bigint",
        )
        .groupBy(*TENANT, "items")
        .agg(F.sum("rows").alias("matched_rows"))
    )
