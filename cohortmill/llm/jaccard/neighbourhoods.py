"""Blocking for the similarity join: group documents so that every similar pair shares a block.

Size bands alone would leave a constant fraction of all pairs to compare. Shingles are therefore ordered
by ascending frequency: two similar sets must share one of their first few shingles (the prefix filter of
Chaudhuri, Ganti and Kaushik, 2006). A shingle's *anchor*, the blocking key, is the smallest id of any
document containing it. A *neighbourhood* is the block of all documents with a prefix shingle that has that
anchor. A near duplicate belongs to one or a few neighbourhoods regardless of its length. A document with
enough unique text belongs to none, even if it contains boilerplate.

The filter is exact for any fixed shingle order; frequencies only affect how much it prunes.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.llm.arrays import (
    build_list_array,
    mix64,
    pack_binary,
    find_runs,
    unpack_binary,
)
from cohortmill.llm.documents import DOCUMENT_KEY
from cohortmill.llm.jaccard.shingles import shingle_sets, get_set_sizes
from cohortmill.llm.tasks import Columns, map_groups, map_texts
from cohortmill.runtime import materialize

POSTINGS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 1024
# A shingle is hot if at least this many documents in one batch contain it. To avoid skew, the most frequent
# hot shingles are counted separately and broadcast; the rest are too rare to overload a bucket.
HOT_SHINGLE_THRESHOLD = 8
MAX_HOT_SHINGLES = 500_000
HOT_ORDER_OFFSET = 1 << 48


def describe_sets(texts: DataFrame, width: int) -> DataFrame:
    """Materialize `document`, `n_shingles` and the set's `digest`, with each batch's `hot` shingles on its first row."""
    schema = (
        f"document {DOCUMENT_KEY}, n_shingles bigint, digest binary, "
        "hot array<struct<shingle: bigint, holders: bigint, anchor: bigint>>"
    )
    return materialize(map_texts(texts, partial(_describe_batch, width=width), schema))


def with_anchors(
    nodes: DataFrame, texts: DataFrame, set_stats: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the distinct sets (`node`, `n_shingles`, `copies`) that pass the prefix filter, with their `anchors`."""
    n_postings = set_stats.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(MIN_BUCKETS, n_postings // POSTINGS_PER_BUCKET)
    hot = _broadcast_hot(set_stats)

    texts_with_id = texts.filter(F.col("document.doc_id").isNotNull())
    bucketed_postings = map_texts(
        texts_with_id,
        partial(_bucket_postings, width=width, buckets=buckets, hot=hot),
        "bucket bigint, tags binary, ids binary",
    )
    shared_postings = map_groups(
        bucketed_postings,
        ["bucket"],
        partial(_find_shared_postings, hot=hot),
        "doc_id bigint, holders bigint, anchor bigint",
    )

    # A link requires an overlap of at least `percent` of a set, all of it at or after the first shared shingle.
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("anchor")
    )
    suffix_counts = shared_postings.groupBy("doc_id", "holders", "anchor").count()
    suffix_counts = suffix_counts.withColumn(
        "remaining", F.sum("count").over(by_frequency_desc)
    )
    return (
        suffix_counts.join(nodes.withColumn("doc_id", F.col("node.doc_id")), "doc_id")
        .filter(100 * F.col("remaining") >= percent * F.col("n_shingles"))
        .groupBy("doc_id", "node", "n_shingles", "copies")
        .agg(F.array_sort(F.collect_set("anchor")).alias("anchors"))
        .drop("doc_id")
    )


def _describe_batch(batch: pa.RecordBatch, width: int) -> Columns:
    sets = shingle_sets(batch["text"], width)
    sizes = get_set_sizes(sets)
    ids = np.repeat(batch["document"].field("doc_id").fill_null(0).to_numpy(), sizes)
    shingles, doc_freqs, anchors, _ = _group_ids_by_key(
        np.concatenate(sets).view(np.int64), ids
    )
    is_hot = doc_freqs >= HOT_SHINGLE_THRESHOLD
    hot = pa.StructArray.from_arrays(
        [shingles[is_hot], doc_freqs[is_hot], anchors[is_hot]],
        ["shingle", "holders", "anchor"],
    )
    return {
        "document": batch["document"],
        "n_shingles": sizes,
        "digest": [hashlib.sha256(shingle_set).digest()[:16] for shingle_set in sets],
        "hot": build_list_array(hot, np.where(np.arange(len(sets)) == 0, len(hot), 0)),
    }


def _broadcast_hot(set_stats: DataFrame) -> Broadcast:
    """Broadcast the sorted hot shingles with their prefix filter sort keys and anchors."""
    top_shingles = (
        set_stats.select(F.inline("hot"))
        .groupBy("shingle")
        .agg(
            (F.sum("holders") + HOT_ORDER_OFFSET).alias("holders"),
            F.min("anchor").alias("anchor"),
        )
        .orderBy(F.desc("holders"), "shingle")
        .limit(MAX_HOT_SHINGLES)
    )
    columns = top_shingles.toArrow().sort_by("shingle").columns
    return set_stats.sparkSession.sparkContext.broadcast(
        tuple(column.to_numpy() for column in columns)
    )


def _bucket_postings(
    batch: pa.RecordBatch, width: int, buckets: int, hot: Broadcast
) -> Columns:
    """Hash-partition a batch's postings into one packed row per bucket.

    The upper 32 bits of a shingle hash select the bucket and the lower 31 bits are its tag. A collision
    on both only overestimates the shingles' frequency. Hot shingles are bucketed by document id
    instead and tagged with the bitwise complement of their index.
    """
    sets = shingle_sets(batch["text"], width)
    shingles = np.concatenate(sets)
    ids = np.repeat(batch["document"].field("doc_id").to_numpy(), get_set_sizes(sets))
    tags = (shingles & 0x7FFFFFFF).astype(np.int32)

    hot_shingles = hot.value[0]
    if len(hot_shingles):
        hot_indices = np.searchsorted(hot_shingles, shingles.view(np.int64))
        is_hot = hot_shingles.take(hot_indices, mode="clip") == shingles.view(np.int64)
        tags[is_hot] = ~hot_indices[is_hot]
        shingles[is_hot] = mix64(ids[is_hot].view(np.uint64))

    bucket = ((shingles >> 32) * np.uint64(buckets) >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket, kind="stable")
    starts, counts = find_runs(bucket[order])
    return {
        "bucket": bucket[order[starts]],
        "tags": pack_binary(tags[order], counts),
        "ids": pack_binary(ids[order], counts),
    }


def _find_shared_postings(bucket: pa.Table, hot: Broadcast) -> Columns:
    """Return one row per posting for shingles that occur in more than one document."""
    tags, posting_counts, anchors, ids = _group_ids_by_key(
        unpack_binary(bucket["tags"], np.int32), unpack_binary(bucket["ids"], np.int64)
    )
    _, hot_doc_freqs, hot_anchors = hot.value
    doc_freqs = posting_counts.copy()
    is_hot = tags < 0
    doc_freqs[is_hot], anchors[is_hot] = (
        hot_doc_freqs[~tags[is_hot]],
        hot_anchors[~tags[is_hot]],
    )
    is_shared = doc_freqs > 1
    return {
        "doc_id": ids[np.repeat(is_shared, posting_counts)],
        "holders": np.repeat(doc_freqs[is_shared], posting_counts[is_shared]),
        "anchor": np.repeat(anchors[is_shared], posting_counts[is_shared]),
    }


def _group_ids_by_key(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the id count and minimum id per key, and all ids sorted by key."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    starts, counts = find_runs(keys)
    return keys[starts], counts, np.minimum.reduceat(ids, starts), ids
