"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortmill.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_strings,
    mix64,
    lengths_to_offsets,
    tokenize,
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as a sorted array of 64-bit hashes.

    Only ASCII letters are lowercased. A text shorter than `width` yields a single shingle of all its words.
    Null texts and texts with no words yield an empty array.
    """
    tokens, lengths = tokenize(pc.ascii_lower(texts))
    token_hashes = np.concatenate([hash_strings(tokens), np.zeros(width, np.uint64)])
    starts = lengths_to_offsets(lengths)[:-1]
    n_words = lengths - 1

    rolling_hashes = np.zeros(len(tokens), np.uint64)
    first_shingle_hashes = np.zeros(len(texts), np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + token_hashes[offset : offset + len(tokens)]
        )
        first_shingle_hashes = np.where(
            n_words > offset, rolling_hashes[starts], first_shingle_hashes
        )
    rolling_hashes[starts] = first_shingle_hashes
    hashes = mix64(rolling_hashes)

    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    return [
        _distinct(hashes[start : start + count])
        for start, count in zip(starts, counts, strict=True)
    ]


def get_set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first]
