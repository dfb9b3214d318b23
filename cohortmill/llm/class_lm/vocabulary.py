"""Corpus vocabulary and the mapping from words to clustering units.

The full vocabulary grows with the corpus, so it stays in a DataFrame. Only the *head*, a bounded set of the most
frequent words, is broadcast. Each top-ranked head word is its own *unit*. All other words, including unseen ones,
share units by suffix; `tail` then reassigns sufficiently frequent words from their suffix unit's class.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.arrays import (
    END_TOKEN,
    get_string_buffers,
    to_contiguous,
    hash_strings,
    mix64,
    read_bytes,
    tokenize,
)
from cohortmill.llm.tasks import Columns, map_partitions, text_slices
from cohortmill.runtime import materialize

SUFFIX_BYTES = 3
SUFFIX_UNITS = 2048
END_UNIT = 0
TOKEN_BYTES_PER_TALLY = 40 << 20


class FrequencySpectrum(NamedTuple):
    """Distinct `counts` in descending order and the number of `words` with each; under sqrt(2N) entries for N tokens."""

    counts: np.ndarray
    words: np.ndarray

    def totals(self, min_count: int = 1) -> tuple[int, int]:
        """Return the number of words occurring at least `min_count` times and their total token count."""
        words = self.words * (self.counts >= min_count)
        return int(words.sum()), int(words @ self.counts)


class HeadVocabulary(NamedTuple):
    """The end token followed by the most frequent words, with counts. The first `own_units` each have their own unit.

    The sorted `hashes` and corresponding `ranks` form a lookup index that is built once and reused across batches.
    """

    words: pa.StringArray
    counts: np.ndarray
    own_units: int
    hashes: np.ndarray
    ranks: np.ndarray


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens: `word_of` indexes the distinct `words`, their `hashes` and head `rank` (-1 if absent)."""

    lengths: np.ndarray
    word_of: np.ndarray
    words: pa.StringArray
    hashes: np.ndarray
    rank: np.ndarray
    units: np.ndarray


def count_words(texts: DataFrame) -> DataFrame:
    """Materialize the `count` and suffix bucket (`ending`) of each distinct `word`, including the end token."""
    # Tasks already pre-aggregate their counts, so repartition first to skip Spark's map-side aggregation.
    partial_counts = map_partitions(
        texts, _count, "word string, ending int, count bigint"
    ).repartition("word")
    return materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )


def compute_frequency_spectrum(vocabulary: DataFrame) -> FrequencySpectrum:
    table = (
        vocabulary.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return FrequencySpectrum(table["count"].to_numpy(), table["words"].to_numpy())


def build_head_vocabulary(
    vocabulary: DataFrame,
    spectrum: FrequencySpectrum,
    head_words: int,
    clustered_words: int,
    min_count: int,
) -> HeadVocabulary:
    # A single task merges the top words from all partitions, so first filter out words too rare for the head.
    count_cutoff = int(
        spectrum.counts[np.cumsum(spectrum.words) > head_words].max(initial=0)
    )
    candidates = vocabulary.filter(
        (F.col("count") >= count_cutoff) | (F.col("word") == END_TOKEN)
    )
    top_words = (
        candidates.orderBy(F.col("word") != END_TOKEN, F.desc("count"), "word")
        .limit(head_words + 1)
        .toArrow()
    )
    if not top_words.num_rows:
        top_words = pa.table({"word": [END_TOKEN], "count": [0]})
    words = to_contiguous(top_words["word"])
    counts = top_words["count"].to_numpy()
    hashes = hash_strings(words)
    ranks = np.argsort(hashes).astype(np.int32)
    return HeadVocabulary(
        words,
        counts,
        1 + min(clustered_words, int((counts[1:] >= min_count).sum())),
        hashes[ranks],
        ranks,
    )


def count_words_per_unit(vocabulary: DataFrame, head: HeadVocabulary) -> np.ndarray:
    words_per_suffix = np.zeros(SUFFIX_UNITS, np.int64)
    for suffix_bucket, n_words in (
        vocabulary.filter(F.col("word") != END_TOKEN)
        .groupBy("ending")
        .agg(F.count("*"))
        .collect()
    ):
        words_per_suffix[suffix_bucket] = n_words
    own_units_per_suffix = np.bincount(
        _hash_suffixes(head.words[1 : head.own_units]), minlength=SUFFIX_UNITS
    )
    return np.concatenate(
        [np.ones(head.own_units, np.int64), words_per_suffix - own_units_per_suffix]
    )


def encode(texts: pa.Array, head: HeadVocabulary) -> TokenBatch:
    tokens, lengths = tokenize(pc.ascii_lower(texts))
    encoded = tokens.dictionary_encode()
    words = encoded.dictionary
    word_indices = encoded.indices.to_numpy()
    hashes = hash_strings(words)
    ranks = lookup_ranks(head, words, hashes)
    word_units = np.where(
        (0 <= ranks) & (ranks < head.own_units),
        ranks,
        head.own_units + _hash_suffixes(words),
    )
    return TokenBatch(
        lengths, word_indices, words, hashes, ranks, word_units[word_indices]
    )


def lookup_ranks(
    head: HeadVocabulary, words: pa.StringArray, hashes: np.ndarray
) -> np.ndarray:
    """Return each word's rank in the head, or -1 if absent. Falls back to a string lookup on a hash collision."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    positions = np.searchsorted(head.hashes[:-1], hashes)
    ranks = np.empty(len(words), np.int32)
    ranks[order] = np.where(head.hashes[positions] == hashes, head.ranks[positions], -1)
    if head.words.take(ranks[ranks >= 0]).equals(words.filter(ranks >= 0)):
        return ranks
    return pc.index_in(words, head.words).fill_null(-1).to_numpy()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    token_buffer, buffered_bytes = [], 0
    for batch in text_slices(batches):
        token_buffer.append(tokenize(pc.ascii_lower(batch["text"]))[0])
        buffered_bytes += token_buffer[-1].nbytes
        if buffered_bytes >= TOKEN_BYTES_PER_TALLY:
            yield _count_tokens(token_buffer)
            token_buffer, buffered_bytes = [], 0
    if token_buffer:
        yield _count_tokens(token_buffer)


def _count_tokens(tokens: list[pa.StringArray]) -> Columns:
    by_word = pa.table({"word": pa.chunked_array(tokens)}).group_by(
        "word", use_threads=False
    )
    word_counts = by_word.aggregate([([], "count_all")])
    words = to_contiguous(word_counts["word"])
    return {
        "word": words,
        "ending": _hash_suffixes(words),
        "count": word_counts["count_all"],
    }


def _hash_suffixes(words: pa.StringArray) -> np.ndarray:
    data, offsets = get_string_buffers(words)
    lengths = np.minimum(np.diff(offsets), SUFFIX_BYTES)
    return (
        mix64(read_bytes(data, offsets[1:] - lengths, lengths)) % SUFFIX_UNITS
    ).astype(np.int64)
