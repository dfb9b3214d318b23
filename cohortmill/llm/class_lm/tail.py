"""Assign classes to words that are frequent enough to handle individually, but too numerous to be clustering units.

Each word starts in its suffix class. Occurrences are hash-partitioned into buckets, whose number scales with
the corpus, and each bucket runs one exchange pass over its words' neighbouring class counts. Assignments for
the head vocabulary are broadcast and the rest stay in a DataFrame, so the vocabulary size is not limited.
Reassigned words keep their contexts, so class bigram counts can be updated without rescanning the corpus.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.llm.arrays import (
    get_string_buffers,
    to_contiguous,
    hash_strings,
    build_list_array,
    lengths_to_offsets,
    pack_binary,
    find_runs,
    unpack_binary,
)
from cohortmill.llm.class_lm.exchange import AFTER, BEFORE, ITSELF, run_exchange_pass
from cohortmill.llm.class_lm.vocabulary import (
    HeadVocabulary,
    FrequencySpectrum,
    TokenBatch,
    encode,
    lookup_ranks,
)
from cohortmill.llm.tasks import Columns, map_batches, map_cogroups, map_texts
from cohortmill.runtime import create_local_df, materialize

Bigrams = list[tuple[np.ndarray, np.ndarray]]

MIN_BUCKETS = 128
TOKENS_PER_BUCKET = 500_000
WORDS_PER_BUCKET = 10_000
# `before` and `after` are the adjacent tokens' classes, or `SAME_WORD` if the adjacent token is the same word.
# `previous` is the preceding word's hash if it is a different word eligible for reassignment, otherwise `STAYS`.
CONTEXT_DTYPE = np.dtype(
    [("before", np.int16), ("after", np.int16), ("previous", np.uint64)]
)
SAME_WORD, STAYS = -1, 0
OCCURRENCE_DTYPE = np.dtype([("word", np.uint64), ("context", CONTEXT_DTYPE)])
# A word's hash, with the source and target classes of a reassigned word that follows it.
SUCCESSOR_DTYPE = np.dtype(
    [("word", np.uint64), ("source", np.int16), ("target", np.int16)]
)
# Tokens outside the head vocabulary, with their neighbours' classes as resolved from the head vocabulary alone.
RARE_TOKENS_SCHEMA = (
    "rare array<struct<word: string, place: int, before: int, after: int>>"
)


def compute_num_buckets(
    spectrum: FrequencySpectrum, head: HeadVocabulary, min_count: int
) -> int:
    """Return a bucket count that bounds both words and occurrences per bucket, or 0 if no word can be reassigned."""
    num_words, num_tokens = spectrum.totals(min_count)
    num_tokens -= sum(
        count for count in head.counts[: head.own_units].tolist() if count >= min_count
    )
    return (
        max(MIN_BUCKETS, num_words // WORDS_PER_BUCKET, num_tokens // TOKENS_PER_BUCKET)
        if num_tokens
        else 0
    )


def reassign_words(
    texts: DataFrame,
    vocabulary: DataFrame,
    head: Broadcast,
    class_of: np.ndarray,
    transitions: np.ndarray,
    min_count: int,
    buckets: int,
) -> DataFrame:
    """Return each `word` reassigned from its `source` class to a `target` class with higher likelihood.

    Rows also include the word's head vocabulary `rank` (or -1), its `bucket`, and the `contexts` of all occurrences.
    """
    schema = (
        "word string, rank int, source int, target int, bucket int, contexts binary"
    )
    if not buckets:
        return create_local_df(texts.sparkSession, [], schema)
    frequent_words = vocabulary.filter(F.col("count") >= min_count)
    kwargs = {"head": head, "class_of": class_of, "buckets": buckets}
    candidates = map_batches(
        frequent_words,
        partial(_build_move_candidates, **kwargs),
        "bucket int, word string, rank int, source int",
    )
    bucket_occurrences = partial(_bucket_occurrences, min_count=min_count, **kwargs)
    occurrences = map_texts(texts, bucket_occurrences, "bucket int, occurrences binary")
    reassign = partial(_reassign_bucket_words, transitions=transitions)
    return materialize(
        map_cogroups(candidates, occurrences, ["bucket"], reassign, schema)
    )


def compute_transition_deltas(
    moved: DataFrame, classes: int, buckets: int
) -> np.ndarray:
    """Return the net change in class bigram counts caused by the `moved` words.

    Deltas are first computed assuming that neighbouring words keep their classes. For bigrams in which both
    words moved, a correction is then computed in the preceding word's bucket.
    """
    schema = "cell bigint, count bigint"
    deltas = map_batches(
        moved, partial(_independent_move_deltas, classes=classes), schema
    )
    successors = map_batches(
        moved,
        partial(_bucket_successors, buckets=buckets),
        "bucket int, followers binary",
    )
    compute_corrections = partial(_joint_move_corrections, classes=classes)
    corrections = map_cogroups(
        moved.drop("contexts"), successors, ["bucket"], compute_corrections, schema
    )
    totals = (
        deltas.unionByName(corrections)
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    return np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), classes * classes
    ).reshape(classes, -1)


def with_gains(
    tokens: DataFrame, moved: DataFrame, class_terms: np.ndarray
) -> DataFrame:
    """Add a `gain` column: the change in `class_terms` over a token's two bigrams, or 0 if its word did not move.

    `tokens` holds exploded `RARE_TOKENS_SCHEMA` entries, with `row` identifying the document.
    """
    moves = moved.filter(F.col("rank") < 0).select("word", "source", "target")
    position, source, target, before, after = map(
        F.col, ("place", "source", "target", "before", "after")
    )
    doc_window = Window.partitionBy("row").orderBy(position)
    # Moves are applied left to right, so the previous token has its new class and the next still has its old one.
    previous_target = F.when(
        F.lag(position).over(doc_window) == position - 1, F.lag(target).over(doc_window)
    )
    tokens = tokens.join(moves, "word", "left").withColumn(
        "before", F.coalesce(previous_target, before)
    )

    terms_df = create_local_df(
        tokens.sparkSession,
        enumerate(class_terms.ravel().tolist()),
        "cell int, term double",
    )
    bigrams = {"new_in": (before, target), "old_in": (before, source)}
    bigrams |= {"new_out": (target, after), "old_out": (source, after)}
    for name, (first, second) in bigrams.items():
        tokens = tokens.withColumn("cell", first * len(class_terms) + second)
        tokens = tokens.join(F.broadcast(terms_df.toDF("cell", name)), "cell", "left")
    gain = F.col("new_in") - F.col("old_in") + F.col("new_out") - F.col("old_out")
    return tokens.withColumn("gain", F.coalesce(gain, F.lit(0.0))).drop(
        "cell", *bigrams
    )


def get_token_classes(
    tokens: TokenBatch, class_of: np.ndarray, head_moves: np.ndarray
) -> np.ndarray:
    """Return the class of each token's unit, unless overridden by `head_moves` (indexed by rank, -1 for no move)."""
    targets = np.where(tokens.rank >= 0, head_moves[tokens.rank], -1)[tokens.word_of]
    return np.where(targets >= 0, targets, class_of[tokens.units])


def extract_rare_tokens(tokens: TokenBatch, classes: np.ndarray) -> pa.ListArray:
    """Build the `RARE_TOKENS_SCHEMA` column.

    The end token is in the head vocabulary, so every rare token has a successor.
    """
    is_rare = (tokens.rank < 0)[tokens.word_of]
    positions = np.flatnonzero(is_rare)
    int_fields = {
        "place": positions,
        "before": classes[positions - 1],
        "after": classes[positions + 1],
    }
    fields = [
        tokens.words.take(tokens.word_of[positions]),
        *[pa.array(arr, pa.int32()) for arr in int_fields.values()],
    ]
    lengths = np.add.reduceat(
        is_rare, lengths_to_offsets(tokens.lengths)[:-1], dtype=np.int64
    )
    return build_list_array(
        pa.StructArray.from_arrays(fields, ["word", *int_fields]), lengths
    )


def _build_move_candidates(
    words: pa.RecordBatch, head: Broadcast, class_of: np.ndarray, buckets: int
) -> Columns:
    head_vocab = HeadVocabulary(*head.value)
    hashes = hash_strings(words["word"])
    rank = lookup_ranks(head_vocab, words["word"], hashes)
    uses_suffix_unit = (rank < 0) | (rank >= head_vocab.own_units)
    words = words.filter(uses_suffix_unit)
    return {
        "bucket": hashes[uses_suffix_unit] % buckets,
        "word": words["word"],
        "rank": rank[uses_suffix_unit],
        "source": class_of[head_vocab.own_units + words["ending"].to_numpy()],
    }


def _bucket_occurrences(
    batch: pa.RecordBatch,
    head: Broadcast,
    class_of: np.ndarray,
    buckets: int,
    min_count: int,
) -> Columns:
    head_vocab = HeadVocabulary(*head.value)
    tokens = encode(batch["text"], head_vocab)
    # Words outside the head have rank -1, which indexes the last head word's count, an upper bound on their own.
    may_be_frequent = (head_vocab.counts[tokens.rank] >= min_count) | (
        len(head_vocab.counts) == 1
    )
    is_movable = may_be_frequent & (
        (tokens.rank < 0) | (tokens.rank >= head_vocab.own_units)
    )
    positions = np.flatnonzero(is_movable[tokens.word_of])
    hashes = tokens.hashes
    sort_keys = (hashes % buckets).astype(np.int64) * len(hashes) + np.arange(
        len(hashes)
    )
    positions = positions[np.argsort(sort_keys[tokens.word_of[positions]])]
    word_ids = tokens.word_of[positions]

    occurrences = np.empty(len(positions), OCCURRENCE_DTYPE)
    occurrences["word"], context = hashes[word_ids], occurrences["context"]
    for side, neighbours in (("before", positions - 1), ("after", positions + 1)):
        context[side] = np.where(
            tokens.word_of[neighbours] == word_ids,
            SAME_WORD,
            class_of[tokens.units[neighbours]],
        )
    previous_ids = tokens.word_of[positions - 1]
    context["previous"] = np.where(
        is_movable[previous_ids] & (previous_ids != word_ids),
        hashes[previous_ids],
        STAYS,
    )
    starts, lengths = find_runs(occurrences["word"] % buckets)
    return {
        "bucket": occurrences["word"][starts] % buckets,
        "occurrences": pack_binary(occurrences, lengths),
    }


def _reassign_bucket_words(
    words: pa.Table, dealt: pa.Table, transitions: np.ndarray
) -> Columns:
    words = words.sort_by("word")
    occurrences = unpack_binary(dealt["occurrences"], OCCURRENCE_DTYPE)
    word_indices = _lookup_word_indices(words, occurrences["word"])
    matched = np.flatnonzero(word_indices >= 0)
    matched = matched[np.argsort(word_indices[matched])]
    contexts = occurrences.take(matched)["context"]
    word_indices = word_indices[matched]

    profiles = np.zeros((words.num_rows, 3, len(transitions)))
    for side, neighbours in ((BEFORE, contexts["before"]), (AFTER, contexts["after"])):
        is_other_word = neighbours != SAME_WORD
        np.add.at(
            profiles[:, side],
            (word_indices[is_other_word], neighbours[is_other_word]),
            1,
        )
    profiles[:, ITSELF, 0] = np.bincount(
        word_indices[contexts["after"] == SAME_WORD], minlength=words.num_rows
    )

    sources = words["source"].to_numpy()
    targets = run_exchange_pass(
        profiles,
        sources,
        transitions,
        np.argsort(-profiles.sum(axis=(1, 2)), kind="stable"),
    )
    has_moved = targets != sources
    moved = words.filter(has_moved)
    lengths = np.bincount(word_indices, minlength=words.num_rows)
    return {
        "target": targets[has_moved],
        "contexts": pack_binary(
            contexts.compress(has_moved[word_indices]), lengths[has_moved]
        ),
        **{name: moved[name] for name in ("word", "rank", "source", "bucket")},
    }


def _lookup_word_indices(words: pa.Table, hashes: np.ndarray) -> np.ndarray:
    """Return the row index in `words` for each word hash, or -1 if there is no match."""
    word_hashes = pa.array(hash_strings(to_contiguous(words["word"])))
    return pc.index_in(pa.array(hashes.copy()), word_hashes).fill_null(-1).to_numpy()


def _unpack_moved_tokens(
    moved: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context, source class and target class of each occurrence."""
    data, offsets = get_string_buffers(moved["contexts"])
    lengths = np.diff(offsets) // CONTEXT_DTYPE.itemsize
    return data.view(CONTEXT_DTYPE), *(
        np.repeat(moved[name].to_numpy(), lengths) for name in ("source", "target")
    )


def _independent_move_deltas(moved: pa.RecordBatch, classes: int) -> Columns:
    contexts, source, target = _unpack_moved_tokens(moved)
    # For consecutive occurrences of the same word, moves are applied left to right.
    before = np.where(contexts["before"] == SAME_WORD, target, contexts["before"])
    after = np.where(contexts["after"] == SAME_WORD, source, contexts["after"])
    return _net_count_deltas(
        [(before, target), (target, after)],
        [(before, source), (source, after)],
        classes,
    )


def _bucket_successors(moved: pa.RecordBatch, buckets: int) -> Columns:
    contexts, source, target = _unpack_moved_tokens(moved)
    idx = np.flatnonzero(contexts["previous"] != STAYS)
    idx = idx[np.argsort(contexts["previous"][idx] % buckets)]
    successors = np.empty(len(idx), SUCCESSOR_DTYPE)
    successors["word"], successors["source"], successors["target"] = (
        contexts["previous"][idx],
        source[idx],
        target[idx],
    )
    starts, lengths = find_runs(successors["word"] % buckets)
    return {
        "bucket": successors["word"][starts] % buckets,
        "followers": pack_binary(successors, lengths),
    }


def _joint_move_corrections(moved: pa.Table, dealt: pa.Table, classes: int) -> Columns:
    successors = unpack_binary(dealt["followers"], SUCCESSOR_DTYPE)
    word_indices = _lookup_word_indices(moved, successors["word"])
    source, target = (
        moved[name].to_numpy()[word_indices[word_indices >= 0]]
        for name in ("source", "target")
    )
    next_source, next_target = (
        successors[name][word_indices >= 0] for name in ("source", "target")
    )
    return _net_count_deltas(
        [(target, next_target), (source, next_source)],
        [(target, next_source), (source, next_target)],
        classes,
    )


def _net_count_deltas(added: Bigrams, removed: Bigrams, classes: int) -> Columns:
    """Return the net `count` delta for each transition matrix `cell` that changes."""
    deltas = np.zeros(classes * classes, np.int64)
    for sign, bigrams in ((1, added), (-1, removed)):
        for first, second in bigrams:
            deltas += sign * np.bincount(
                first * classes + second, minlength=len(deltas)
            )
    return {"cell": np.flatnonzero(deltas), "count": deltas[deltas != 0]}
