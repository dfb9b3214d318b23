"""Assignment of vectors to overlapping shards of bounded size.

An oversized cell is split by k-means with at most `MAX_CENTROIDS` centroids, fitted on a sample of
about `SAMPLE_PER_CENTROID` vectors per centroid. Each vector is assigned to its nearest centroid, and
also to the next nearest ones if it is close to their cell boundaries. Cells that remain oversized,
such as tight clusters of near-duplicates, are split into chunks. Every pair of chunks forms a shard,
so the size limit never separates a pair of vectors.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.tasks import Columns, map_cogroups, map_groups
from cohortmill.llm.vectors.geometry import fit_centroids, normalize_vectors
from cohortmill.operators.joins import Lookup
from cohortmill.runtime import materialize

MAX_CENTROIDS = 512
SAMPLE_PER_CENTROID = 32
# Nearly every vector is assigned to two cells, and the target cell size is two thirds of a shard.
CENTROIDS_PER_SHARD = 3
VECTORS_PER_BLOCK = 2048


def deal_into_shards(
    nodes: DataFrame, shard_size: int, radius: float, max_cells: int | None = 2
) -> DataFrame:
    """Return one row (`shard`, `node`, `copies`, `embedding`) per shard assignment. Each shard is within one `space`.

    Each split assigns a vector to at most `max_cells` cells. If None, any two vectors within `radius` share a shard.
    """
    members = nodes.select(F.col("space").alias("cell"), "node", "copies", "embedding")
    oversized = _find_oversized_cells(members, shard_size)
    max_cell_size = oversized.table.agg(F.max("count")).first()[0] or shard_size
    for _ in range(
        math.ceil(
            math.log(max_cell_size / shard_size, MAX_CENTROIDS / CENTROIDS_PER_SHARD)
        )
    ):
        with_counts = oversized.join(members, ["cell"], "left", salt=F.col("node"))
        reassigned = _split_cells(
            with_counts.filter(F.col("count").isNotNull()),
            shard_size,
            radius,
            max_cells,
        )
        members = materialize(
            with_counts.filter(F.col("count").isNull())
            .drop("count")
            .unionByName(reassigned)
        )
        oversized = _find_oversized_cells(members, shard_size)

    n_chunks = F.ceil(2 * F.col("count") / shard_size)
    chunk = F.pmod(F.xxhash64("node"), n_chunks)
    other_chunks = F.array_remove(F.sequence(F.lit(0), n_chunks - 1), chunk)
    pair_ids = F.transform(
        other_chunks,
        lambda other: F.xxhash64(
            "cell", F.least(chunk, other), F.greatest(chunk, other)
        ),
    )
    shard = F.explode(F.coalesce(pair_ids, F.array("cell"))).alias("shard")
    return oversized.join(members, ["cell"], "left", salt=F.col("node")).select(
        shard, "node", "copies", "embedding"
    )


def _find_oversized_cells(members: DataFrame, shard_size: int) -> Lookup:
    return Lookup(members.groupBy("cell").count().filter(F.col("count") > shard_size))


def _split_cells(
    members: DataFrame, shard_size: int, radius: float, max_cells: int | None
) -> DataFrame:
    cell_size = F.col("count")
    row_hash = F.xxhash64("node", "cell")
    n_centroids = F.least(
        F.ceil(CENTROIDS_PER_SHARD * cell_size / shard_size), F.lit(MAX_CENTROIDS)
    )
    n_blocks = F.ceil(cell_size / VECTORS_PER_BLOCK)
    sample = members.filter(
        F.pmod(row_hash, cell_size) < n_centroids * SAMPLE_PER_CENTROID
    ).withColumn("wanted", n_centroids)
    fitted = map_groups(
        sample,
        ["cell"],
        partial(_fit_cell_centroids, radius=radius),
        "cell bigint, count bigint, centroids binary",
    )

    embedding_type = members.schema["embedding"].dataType.simpleString()
    assignments = map_cogroups(
        members.withColumn("block", F.pmod(row_hash, n_blocks)),
        fitted.select(
            "cell",
            "centroids",
            F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"),
        ),
        ["cell", "block"],
        partial(_assign_to_centroids, radius=radius, max_cells=max_cells),
        f"cell bigint, centroid int, node bigint, copies bigint, embedding {embedding_type}",
    )
    return assignments.withColumn("cell", F.xxhash64("cell", "centroid")).drop(
        "centroid"
    )


def _fit_cell_centroids(sample: pa.Table, radius: float) -> Columns:
    points = normalize_vectors(sample.sort_by("node")["embedding"]).astype(np.float32)
    centroids = fit_centroids(points, sample["wanted"][0].as_py(), radius)
    return {
        "cell": sample["cell"][:1],
        "count": sample["count"][:1],
        "centroids": [centroids.tobytes()],
    }


def _assign_to_centroids(
    block: pa.Table, fitted: pa.Table, radius: float, max_cells: int | None
) -> Columns:
    points = normalize_vectors(block["embedding"])
    centroids = np.frombuffer(fitted["centroids"][0].as_py(), np.float32).reshape(
        -1, points.shape[1]
    )
    centroids = centroids.astype(np.float64)
    scores = points @ centroids.T
    gram = centroids @ centroids.T
    ranked = np.argsort(-scores, axis=1)[:, :max_cells]
    scores = np.take_along_axis(scores, ranked, axis=1)
    nearest = ranked[:, :1]
    # If two linked vectors are on opposite sides of a cell boundary, one is within half their distance of it.
    centroid_distances = np.sqrt(
        np.abs(
            gram[nearest, nearest] + gram[ranked, ranked] - 2 * gram[nearest, ranked]
        )
    )
    rows, ranks = np.nonzero(scores[:, :1] - scores <= centroid_distances * radius / 2)
    assigned = block.take(rows)
    columns = {name: assigned[name] for name in ("cell", "node", "copies", "embedding")}
    return {"centroid": ranked[rows, ranks], **columns}
