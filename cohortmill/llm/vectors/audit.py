"""Brute-force link counts, used as ground truth for measuring search recall."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.tasks import Columns, map_cogroups
from cohortmill.llm.vectors.geometry import normalize_vectors
from cohortmill.operators.joins import Lookup

VECTORS_PER_BLOCK = 2048


def count_true_links(nodes: DataFrame, min_cosine: float) -> int:
    """Count the true links of the audit sample. Each node represents `copies` rows, `audited` of which are sampled.

    Sampled vectors are compared with every vector in their `space`, one pair of blocks per task.
    """
    is_query = F.col("audited") > 0
    block_counts = nodes.groupBy("space").agg(
        F.ceil(F.count_if(is_query) / VECTORS_PER_BLOCK).alias("query_blocks"),
        F.ceil(F.count("*") / VECTORS_PER_BLOCK).alias("table_blocks"),
    )
    nodes = Lookup(block_counts.filter(F.col("query_blocks") > 0)).join(
        nodes, ["space"], salt=F.col("node")
    )

    def assign_block_pairs(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), f"{side}_blocks").alias(side)
        other_blocks = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        ).alias(other_side)
        return df.select("space", block, other_blocks, "copies", "audited", "embedding")

    matches = map_cogroups(
        assign_block_pairs(nodes.filter(is_query), "query", "table"),
        assign_block_pairs(nodes, "table", "query"),
        ["space", "query", "table"],
        partial(_count_matches, min_cosine=min_cosine),
        "matches bigint",
    )
    # Subtract each audited row's self-match, which does not count as a link.
    return (
        matches.union(nodes.select(-F.col("audited"))).agg(F.sum("matches")).first()[0]
        or 0
    )


def _count_matches(queries: pa.Table, others: pa.Table, min_cosine: float) -> Columns:
    if not others.num_rows:
        return {"matches": [0]}
    is_match = (
        normalize_vectors(queries["embedding"])
        @ normalize_vectors(others["embedding"]).T
        >= min_cosine
    )
    return {
        "matches": [
            queries["audited"].to_numpy() @ is_match @ others["copies"].to_numpy()
        ]
    }
