"""Connected components by randomised contraction.

The method follows Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
Contractions" (2018): every node is merged into the first of its neighbours in a random ordering, which
contracts any graph, including a long path, in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.joins import Lookup, join_lookup
from cohortmill.runtime import materialize, get_checkpoint_dir
from cohortmill.sources.files import Folder

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to `component`, the smallest node in its connected component.

    Self-loops are ignored. Nodes may be of any orderable type. The graph is contracted until no edges remain.
    """
    checkpoint_dir = Folder(edges.sparkSession, get_checkpoint_dir(edges.sparkSession))
    with checkpoint_dir.staging() as staging:
        leader_maps = _contract_graph(edges, checkpoint_dir.path(staging))
    labels = (
        leader_maps.pop()
        if leader_maps
        else edges.select("a", "b").limit(0).toDF("node", "leader")
    )
    for leaders in reversed(leader_maps):
        joined = join_lookup(
            leaders, labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = joined.select("node", F.coalesce("final", "leader").alias("leader"))
    labels = materialize(labels)
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return join_lookup(labels, component_ids, ["leader"]).select("node", "component")


def _contract_graph(edges: DataFrame, staging_dir: str) -> list[DataFrame]:
    """Contract the graph and return, per iteration, a mapping from each remaining `node` to its `leader`."""
    spark, leader_maps = edges.sparkSession, []
    while True:
        # Write edges to files so Spark has accurate size statistics. A checkpoint would keep the size estimate
        # of the upstream joins, whose digit count triples with every iteration until query planning stalls.
        non_loop_edges = edges.filter(F.col("a") != F.col("b"))
        edges = non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
        edges.write.parquet(f"{staging_dir}/{len(leader_maps)}")
        edges = spark.read.schema(edges.schema).parquet(
            f"{staging_dir}/{len(leader_maps)}"
        )
        edge_count = edges.count()
        if not edge_count:
            return leader_maps

        # Use each seed for two iterations: the first assigns a hub its leader, the second merges in its neighbours.
        num_partitions = max(
            spark.sparkContext.defaultParallelism, edge_count // EDGES_PER_TASK
        )
        leaders = Lookup(
            _select_leaders(edges, seed=len(leader_maps) // 2).coalesce(num_partitions)
        )
        leader_maps.append(leaders.table)
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            edges = leaders.join(edges.withColumnRenamed(endpoint, "node"), ["node"])
            edges = edges.select(F.col("leader").alias(endpoint), other_endpoint)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a_has_lower_hash = F.xxhash64("a", F.lit(seed)) < F.xxhash64("b", F.lit(seed))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64("offer", F.lit(seed))).alias("leader")
    )
