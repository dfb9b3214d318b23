"""Near-duplicate detection for embeddings by cosine similarity."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from cohortmill.llm import links
from cohortmill.llm.arrays import flatten_lists, build_list_array, parent_indices
from cohortmill.llm.links import shares_earlier_block, summarize_links
from cohortmill.llm.tasks import Columns, map_cogroups, map_groups
from cohortmill.llm.vectors.audit import count_true_links
from cohortmill.llm.vectors.geometry import (
    paired_cosines,
    cosine_to_distance,
    normalize_vectors,
)
from cohortmill.llm.vectors.graph import (
    Index,
    build_graph,
    to_padded_adjacency,
    range_search,
)
from cohortmill.llm.vectors.shards import deal_into_shards
from cohortmill.operators.joins import join_lookup
from cohortmill.runtime import materialize

logger = logging.getLogger(__name__)

MIN_RECALL = 0.9
# Maximum number of cells a vector is assigned to per split, for each successive graph search pass.
CELLS_PER_SEARCH = (2, 4)
LINK_SUMMARY_SCHEMA = "node bigint, n_links bigint, root bigint"


def link_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    index: Index = Index(),
    audit_every: int = 20,
) -> DataFrame:
    """Return `n_links`, `component_id` and a `kept` flag for each vector (`vec_id`, `embedding`, `label`).

    Vectors with the same label and dimension are linked if the search finds the pair and its cosine
    similarity, in double precision, is at least `min_cosine`. `component_id` is the smallest id in the connected
    component, and that vector is kept. Every vector is indexed and queried; exact duplicates are indexed once.

    The `recall` column is the fraction of true links found for vectors whose id is divisible by
    `audit_every`, or 1 if they have none. If it is below `MIN_RECALL`, a warning is logged and the search is
    retried with more cells per vector, finally falling back to an exact search. The audit compares each
    sampled vector with all others at quadratic cost, so increase `audit_every` with the table size.

    Vectors that are null, empty, zero or unlabelled, or contain a null or non-finite element, are never
    linked. Rows with a null id are neither linked nor kept. Rows with the same id are deduplicated to
    the valid vector with the largest hash. Other columns are ignored, and empty input returns an
    empty result.
    """
    if not -1 < min_cosine < 1 or audit_every < 1:
        raise ValueError(
            "the cosine has to lie strictly between -1 and 1, and some vectors have to be audited"
        )
    is_audited = F.col("vec_id") % audit_every == 0
    vectors = _prepare_embeddings(embeddings)
    id_digests = materialize(
        vectors.groupBy("vec_id").agg(F.max("digest").alias("digest"))
    )
    nodes = id_digests.groupBy("digest").agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.count_if(is_audited).alias("audited"),
    )
    nodes = materialize(
        vectors.drop("vec_id").dropDuplicates(["digest"]).join(nodes, "digest")
    )

    n_true_links = count_true_links(nodes, min_cosine)
    component = F.coalesce("component", "vec_id")
    for summaries in _iter_search_passes(nodes, index, min_cosine):
        node_components = links.merge_link_summaries(
            nodes.select("digest", "node", "copies"), summaries
        )
        linked = join_lookup(id_digests, node_components, ["digest"], "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
        )

        # Verification rules out false positives, so recall is the ratio of found links to true links.
        recall = (
            linked.filter(is_audited).agg(F.sum("n_links")).first()[0] / n_true_links
            if n_true_links
            else 1.0
        )
        if recall >= MIN_RECALL:
            break
        logger.warning("a search found only %.0f%% of the audited links", 100 * recall)
    return linked.withColumn("recall", F.lit(recall))


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id`, `embedding`, `space` (hash of label and dimension) and a content `digest`, null if invalid."""
    input_type = embeddings.select("embedding").schema[0].dataType
    is_float32 = (
        isinstance(input_type, ArrayType) and input_type.elementType == FloatType()
    )
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    label = F.col("label")
    # NaN sorts above all numbers, and `array_contains` returns null if the array has a null and no match.
    max_abs = F.greatest(F.array_max(embedding), -F.array_min(embedding))
    has_no_nulls = F.array_contains(embedding, math.inf).isNotNull()
    is_valid = (
        F.col("vec_id").isNotNull()
        & label.isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    space = F.xxhash64(label, F.size(embedding))
    digest = F.when(
        is_valid,
        F.array(*[F.xxhash64(F.lit(seed), space, embedding) for seed in range(2)]),
    )
    return embeddings.select(
        F.col("vec_id").cast("bigint"),
        embedding,
        space.alias("space"),
        digest.alias("digest"),
    )


def _iter_search_passes(
    nodes: DataFrame, index: Index, min_cosine: float
) -> Iterator[DataFrame]:
    """Yield results of increasingly expensive searches. The last is exact: lossless sharding, all pairs per shard."""
    assign_shards = partial(
        deal_into_shards, nodes, index.shard_size, cosine_to_distance(min_cosine)
    )
    for max_cells in CELLS_PER_SEARCH:
        yield _search_all(assign_shards(max_cells), index, min_cosine)
    members = assign_shards(None)
    node_shards = members.groupBy("node").agg(F.collect_list("shard").alias("shards"))
    compare = partial(_compare_all_pairs, min_cosine=min_cosine)
    yield map_cogroups(
        members,
        node_shards.withColumn("shard", F.explode("shards")),
        ["shard"],
        compare,
        LINK_SUMMARY_SCHEMA,
    )


def _search_all(members: DataFrame, index: Index, min_cosine: float) -> DataFrame:
    """Build a graph per shard, merge each node's adjacency lists, then search each shard using the merged graph."""
    settings = {"index": index, "min_cosine": min_cosine}
    graph = (
        map_groups(
            members,
            ["shard"],
            partial(_build_shard_graph, **settings),
            "shard bigint, node bigint, edges array<bigint>",
        )
        .groupBy("node")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("edges")))).alias(
                "edges"
            ),
            F.collect_list("shard").alias("shards"),
        )
        .withColumn("shard", F.explode("shards"))
    )
    search = partial(_search_shard, **settings)
    return map_cogroups(members, graph, ["shard"], search, LINK_SUMMARY_SCHEMA)


def _build_shard_graph(shard: pa.Table, index: Index, min_cosine: float) -> Columns:
    shard = shard.sort_by("node")
    adjacency = build_graph(
        normalize_vectors(shard["embedding"]).astype(np.float32), index, min_cosine
    )
    is_edge = adjacency < shard.num_rows
    edges = build_list_array(
        shard["node"].to_numpy()[adjacency[is_edge]], is_edge.sum(axis=1)
    )
    return {"shard": shard["shard"], "node": shard["node"], "edges": edges}


def _search_shard(
    shard: pa.Table, graph: pa.Table, index: Index, min_cosine: float
) -> Columns:
    """Search the shard's subgraph of the merged graph, and verify candidate pairs not owned by another shard."""
    shard = shard.sort_by("node")
    graph = graph.sort_by("node")
    nodes = shard["node"].to_numpy()
    points = normalize_vectors(shard["embedding"])
    neighbour_ids, degrees = flatten_lists(graph["edges"])
    targets = np.searchsorted(nodes, neighbour_ids.to_numpy())
    in_shard = nodes.take(targets, mode="clip") == neighbour_ids.to_numpy()
    adjacency = to_padded_adjacency(
        parent_indices(degrees)[in_shard], targets[in_shard], len(nodes)
    )

    is_candidate = range_search(points.astype(np.float32), adjacency, index, min_cosine)
    return _verify_candidates(shard, graph, points, is_candidate, min_cosine)


def _compare_all_pairs(shard: pa.Table, places: pa.Table, min_cosine: float) -> Columns:
    shard = shard.sort_by("node")
    points = normalize_vectors(shard["embedding"])
    # Allow a tolerance: the matrix product rounds differently from verification, which applies the exact threshold.
    return _verify_candidates(
        shard,
        places.sort_by("node"),
        points,
        points @ points.T >= min_cosine - 1e-9,
        min_cosine,
    )


def _verify_candidates(
    shard: pa.Table,
    places: pa.Table,
    points: np.ndarray,
    is_candidate: np.ndarray,
    min_cosine: float,
) -> Columns:
    left, right = np.nonzero(
        np.triu(is_candidate | is_candidate.T, 1)
        & ~shares_earlier_block(places["shards"], shard["shard"][0].as_py())
    )
    verified = paired_cosines(points, left, right) >= min_cosine
    return summarize_links(
        shard["node"], shard["copies"].to_numpy(), left[verified], right[verified]
    )
