"""Vectorized utilities for tokenization, hashing and ragged arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# End-of-text sentinel. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def tokenize(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split each text on ASCII whitespace and append `END_TOKEN`. Return flattened tokens and per-text counts."""
    padded = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(texts.fill_null(""), END_TOKEN, " ")
    )
    return flatten_lists(pc.ascii_split_whitespace(padded))


def flatten_lists(lists: pa.ListArray | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the length of each list."""
    lists = to_contiguous(lists)
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index for each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each value's index within its parent list in a ragged array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
    return starts, np.diff(starts, append=len(values))


def pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack consecutive slices of a numeric array into binary values, which Spark transfers as opaque bytes."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column produced by `pack_binary` into a flat numeric array."""
    return get_string_buffers(to_contiguous(column))[0].view(dtype)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their zero-based offsets."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    offset_dtype = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, strings.offset + len(strings) + 1
    )[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * MIX_FACTORS[1]
    return values ^ (values >> 31)


def read_bytes(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
    return strided_view[starts] & masks[np.minimum(counts, 8)]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full string that is deterministic across machines."""
    data, offsets = get_string_buffers(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = mix64(
        read_bytes(data, starts, lengths) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        tail_block_counts = (lengths[long_indices] - 1) // 8
        string_indices = np.repeat(long_indices, tail_block_counts)
        block_offsets = 8 * (local_indices(tail_block_counts) + 1)
        tail_blocks = read_bytes(
            data,
            starts[string_indices] + block_offsets,
            lengths[string_indices] - block_offsets,
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(tail_blocks ^ mix64(block_offsets.astype(np.uint64))),
            lengths_to_offsets(tail_block_counts)[:-1],
        )
    return hashes
