"""Compare the shingle sets in a neighbourhood using tiles of bounded size.

Sets are banded by size so that similar sets fall in the same or adjacent bands. Each band is split into
chunks, and a tile is a pair of chunks. Within a tile, the bitmap filter of Sandes, Teodoro and Melo (2020)
gives an upper bound on each overlap, and exact intersections are computed only for pairs that pass.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.arrays import to_contiguous, lengths_to_offsets, parent_indices
from cohortmill.llm.jaccard.shingles import shingle_sets, get_set_sizes
from cohortmill.llm.links import shares_earlier_block, summarize_links
from cohortmill.llm.tasks import Columns
from cohortmill.operators.joins import join_lookup
from cohortmill.runtime import materialize

SETS_PER_CHUNK = 256
SHINGLES_PER_CHUNK = 250_000
# Chunk id stride: the upper bits hold the chunk group (`shelf`) and the lower 32 bits the index within it.
build_signatures = 1 << 32


def with_tiles(
    members: DataFrame, percent: int, reach: int = build_signatures
) -> DataFrame:
    """Assign a `chunk` and `tiles` to each member of a neighbourhood (`anchor`), dropping singleton neighbourhoods.

    Each size band has two chunk groups (`shelf`). Members marked `settled` go in the second and are not paired
    with each other. Chunks whose indices within their groups differ by more than `reach` are not paired either.
    """
    # Widen the bands slightly so that rounding cannot put two similar sets in non-adjacent bands.
    band = F.floor(F.log("n_shingles") / math.log(100.1 / percent))
    is_settled = F.col("settled")
    members = members.withColumn("shelf", 2 * band + is_settled.cast("int"))
    required_chunks = F.ceil(
        F.greatest(
            F.count("*") / SETS_PER_CHUNK, F.sum("n_shingles") / SHINGLES_PER_CHUNK
        )
    )
    chunk_counts = (
        members.groupBy("anchor", "shelf")
        .agg(
            F.count("*").alias("sets"),
            F.least(required_chunks, F.count("*")).alias("chunks"),
        )
        .groupBy("anchor")
        .agg(
            F.sum("sets").alias("sets"),
            F.collect_list(F.struct("shelf", "chunks")).alias("shelves"),
        )
        .filter(F.col("sets") > 1)
        .select("anchor", F.map_from_entries("shelves").alias("chunks"))
    )
    chunk_index = F.pmod(F.xxhash64("node"), F.try_element_at("chunks", "shelf"))
    chunk_id = F.col("shelf") * build_signatures + chunk_index

    def get_candidate_chunks(group: Column, condition: Column) -> Column:
        n_chunks = F.try_element_at("chunks", group)
        base_id = group * build_signatures
        first = F.greatest(chunk_index - reach, F.lit(0))
        last = F.least(chunk_index + reach, n_chunks - 1)
        return F.when(
            condition & (first < n_chunks), F.sequence(base_id + first, base_id + last)
        ).otherwise(F.array())

    candidate_chunks = F.concat(
        *[
            get_candidate_chunks(2 * (band + offset), F.lit(True))
            for offset in (-1, 0, 1)
        ],
        *[
            get_candidate_chunks(2 * (band + offset) + 1, ~is_settled)
            for offset in (-1, 0, 1)
        ],
    )
    tiles = F.transform(
        candidate_chunks,
        lambda other_id: F.struct(
            F.least(chunk_id, other_id).alias("low"),
            F.greatest(chunk_id, other_id).alias("high"),
        ),
    )
    return materialize(join_lookup(members, chunk_counts, ["anchor"])).select(
        "node",
        "copies",
        "anchors",
        "anchor",
        chunk_index.alias("place"),
        chunk_id.alias("chunk"),
        tiles.alias("tiles"),
    )


def compare(tile: pa.Table, width: int, percent: int) -> Columns:
    """Summarize the links between a tile's two chunks, excluding those counted in another neighbourhood."""
    sets = shingle_sets(to_contiguous(tile["text"]), width)
    sizes = get_set_sizes(sets)
    chunk_ids = tile["chunk"].to_numpy()
    is_candidate = np.triu(
        ~shares_earlier_block(tile["anchors"], tile["anchor"][0].as_py()), 1
    )
    if tile["low"][0] != tile["high"][0]:
        is_candidate &= chunk_ids[:, None] != chunk_ids
    is_candidate &= _meets_threshold(
        np.minimum(sizes[:, None], sizes), sizes[:, None] + sizes, percent
    )

    bitmaps = signatures(sets)
    is_linked = np.zeros_like(is_candidate)
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        others = np.flatnonzero(is_candidate[row])
        summed_sizes = sizes[row] + sizes[others]
        others = others[
            _meets_threshold(
                overlap_bounds(bitmaps[row], bitmaps[others], summed_sizes),
                summed_sizes,
                percent,
            )
        ]
        if len(others):
            overlaps = _count_overlaps(sets[row], [sets[other] for other in others])
            is_linked[row, others] = _meets_threshold(
                overlaps, sizes[row] + sizes[others], percent
            )
    return summarize_links(
        tile["node"], tile["copies"].to_numpy(), *np.nonzero(is_linked)
    )


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Build a bitmap per set by XORing one bit per shingle. Bitmaps have about two bits per shingle of the largest set."""
    sizes = get_set_sizes(sets)
    bitmap_words = int(sizes.max()) // 32 + 1
    bits = np.concatenate(sets) % np.uint64(64 * bitmap_words)
    bitmaps = np.zeros(len(sets) * bitmap_words, np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        parent_indices(sizes) * bitmap_words + (bits >> 6).astype(np.int64),
        np.uint64(1) << (bits & 63),
    )
    return bitmaps.reshape(len(sets), bitmap_words)


def overlap_bounds(
    bitmap: np.ndarray, others: np.ndarray, summed_sizes: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the overlaps. Each differing bit implies a shingle that is in only one of the two sets."""
    return (
        summed_sizes - np.bitwise_count(bitmap ^ others).sum(axis=1, dtype=np.int64)
    ) // 2


def _count_overlaps(shingles: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    other_shingles = np.concatenate(others)
    is_match = (
        shingles.take(np.searchsorted(shingles, other_shingles), mode="clip")
        == other_shingles
    )
    return np.add.reduceat(
        is_match, lengths_to_offsets(get_set_sizes(others))[:-1], dtype=np.int64
    )


def _meets_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (summed_sizes - overlap)
