"""Compute link counts and connected components from overlapping blocks without materializing pairs.

Each block emits one row per linked node, with its link count in that block and the root of its
block-local component. A dense group of n rows therefore produces n rows instead of n squared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.arrays import flatten_lists, parent_indices, find_runs
from cohortmill.llm.tasks import Columns
from cohortmill.operators.components import connected_components
from cohortmill.runtime import materialize


def shares_earlier_block(memberships: pa.ChunkedArray, block: int) -> np.ndarray:
    """Return a mask of the row pairs that also share a lower-numbered block, where their link is counted instead."""
    blocks, lengths = flatten_lists(memberships)
    blocks = blocks.to_numpy()
    rows = parent_indices(lengths)
    earlier = np.flatnonzero(blocks < block)
    earlier = earlier[np.argsort(blocks[earlier], kind="stable")]
    pair_mask = np.zeros((len(lengths), len(lengths)), bool)
    for start, count in zip(*find_runs(blocks[earlier]), strict=True):
        if count > 1:
            block_rows = rows[earlier[start : start + count]]
            pair_mask[np.ix_(block_rows, block_rows)] = True
    return pair_mask


def summarize_links(
    nodes: pa.ChunkedArray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Columns:
    """Return `node`, `n_links` and `root` for a block's linked nodes; each represents `copies` identical rows."""
    n_nodes = len(copies)
    n_links = np.bincount(left, copies[right], n_nodes) + np.bincount(
        right, copies[left], n_nodes
    )
    linked = np.flatnonzero(n_links)
    roots = _find_roots(n_nodes, left, right)
    return {
        "node": nodes.take(linked),
        "n_links": n_links[linked].astype(np.int64),
        "root": nodes.take(roots[linked]),
    }


def merge_link_summaries(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the nodes (`node`, `copies`) that have duplicates or links, with `n_links` and `component` added."""
    summaries = materialize(summaries)
    counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = counts.join(find_connected_components(summaries), "node")
    output_columns = {
        "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
        "component": F.coalesce("component", "node"),
    }
    return (
        nodes.join(linked, "node", "left")
        .withColumns(output_columns)
        .filter(F.col("n_links") > 0)
    )


def find_connected_components(summaries: DataFrame) -> DataFrame:
    """Return each linked `node` with its `component`, identified by the smallest reachable node."""
    return connected_components(
        summaries.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )


def _find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    root = np.arange(n_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root
