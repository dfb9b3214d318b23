"""Test the vectorised helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortmill.llm import arrays
from cohortmill.llm.jaccard.shingles import shingle_sets, get_set_sizes
from cohortmill.llm.jaccard.tiles import overlap_bounds, signatures
from tests.llm.corpus import words_of

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
texts_strategy = st.lists(
    st.none() | st.text("aAbé\0\x1c\xa0\x85 \t\n\v\f\r", max_size=60),
    min_size=1,
    max_size=6,
)


@deterministic_settings
@given(texts_strategy)
def test_tokenize_splits_on_ascii_whitespace_and_appends_end_token(texts):
    tokens, lengths = arrays.tokenize(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        [*re.findall(r"[^\x20\x09-\x0D]+", text or ""), arrays.END_TOKEN]
        for text in texts
    ]
    assert arrays.build_list_array(tokens, lengths).to_pylist() == expected


@deterministic_settings
@given(
    st.lists(st.text("ab\0", max_size=40), min_size=1),
    st.sampled_from([pa.string(), pa.large_string()]),
)
def test_hashes_match_iff_strings_are_equal(values, string_type):
    hashes = arrays.hash_strings(
        pa.array(["skipped", *values, *values], string_type)[1:]
    ).tolist()
    assert (
        len(set(zip(values * 2, hashes, strict=True)))
        == len(set(values))
        == len(set(hashes))
    )


@deterministic_settings
@given(texts_strategy, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    unhashed = [
        (
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, 1))
            }
            if words
            else set()
        )
        for words in map(words_of, texts)
    ]
    hashed = [
        set(shingles) for shingles in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@deterministic_settings
@given(st.lists(st.sets(st.integers(0, 80), min_size=1), min_size=2, max_size=5))
def test_bitmap_bounds_never_underestimate_overlap(sets):
    hashed = [arrays.mix64(np.array(sorted(members), np.uint64)) for members in sets]
    bitmaps = signatures(hashed)
    sizes = get_set_sizes(hashed)
    bounds = overlap_bounds(bitmaps[0], bitmaps, sizes[0] + sizes)
    assert all(
        bound >= len(sets[0] & other) for bound, other in zip(bounds, sets, strict=True)
    )


def test_bitmap_bounds_prune_small_and_large_disjoint_sets():
    for size in (50, 20_000):
        bitmaps = signatures(
            list(arrays.mix64(np.arange(2 * size, dtype=np.uint64)).reshape(2, size))
        )
        assert (
            overlap_bounds(bitmaps[0], bitmaps[1:], np.array([2 * size])) < 0.75 * size
        )
