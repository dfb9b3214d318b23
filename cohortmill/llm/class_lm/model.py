"""Train the class-based bigram model and score texts with it.

    P(word | previous word) = P(class | previous class) * P(word | class)

Transition probabilities are smoothed towards the class unigram distribution. Emission probabilities use
additive smoothing, with one extra entry per class for out-of-vocabulary words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.arrays import lengths_to_offsets
from cohortmill.llm.class_lm.exchange import (
    END_CLASS,
    BIGRAM_COUNTS_SCHEMA,
    UNIT_BITS,
    cluster,
    log_likelihood,
    count_bigrams_by_bucket,
)
from cohortmill.llm.class_lm.tail import (
    MIN_BUCKETS,
    RARE_TOKENS_SCHEMA,
    TOKENS_PER_BUCKET,
    compute_transition_deltas,
    get_token_classes,
    compute_num_buckets,
    reassign_words,
    extract_rare_tokens,
    with_gains,
)
from cohortmill.llm.class_lm.vocabulary import (
    SUFFIX_UNITS,
    HeadVocabulary,
    count_words,
    encode,
    build_head_vocabulary,
    compute_frequency_spectrum,
    count_words_per_unit,
)
from cohortmill.llm.documents import id_column, text_column
from cohortmill.llm.tasks import Columns, map_partitions, map_texts, text_slices
from cohortmill.runtime import materialize

PAIRS_PER_FLUSH = 4_000_000


@dataclass(frozen=True)
class Settings:
    """Model settings. Words seen at least `min_count` times are assigned classes individually, others by suffix.

    The `clustered_words` most frequent words are clustered over `steps` iterations, and one more pass assigns
    the rest. Exact counts are kept for all words. `head_words` only controls how many counts and class
    assignments are broadcast rather than joined, and does not affect scores.
    """

    classes: int = 64
    clustered_words: int = 20_000
    min_count: int = 5
    head_words: int = 250_000
    steps: int = 8
    shards: int = 12
    added_count: float = 0.5
    backoff_weight: float = 10.0


@dataclass(frozen=True)
class ClassBigramModel:
    """A class-based bigram language model.

    Each text is split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token. Null text is
    treated as empty and yields only the end token. Rows are not deduplicated, ids are passed through, and other
    columns are ignored. A model trained on an empty DataFrame treats every token as out of vocabulary.
    """

    vocabulary: DataFrame
    head: Broadcast
    class_of: np.ndarray
    moved: DataFrame
    head_moves: np.ndarray
    transitions: np.ndarray
    words_per_class: np.ndarray
    train_tokens: int
    distinct_tokens: int
    settings: Settings

    @classmethod
    def fit(cls, docs: DataFrame, settings: Settings = Settings()) -> ClassBigramModel:
        """Count the words and bigrams of all texts, and cluster the words."""
        max_words = min(settings.head_words, 2**UNIT_BITS - SUFFIX_UNITS - 1)
        if settings.classes < 2 or settings.clustered_words > max_words:
            raise ValueError(
                f"at least 2 classes are needed, and at most {max_words} words can form them"
            )
        texts = docs.select(text_column())
        vocabulary = count_words(texts)
        spectrum = compute_frequency_spectrum(vocabulary)
        vocab_size, num_tokens = spectrum.totals()
        head = build_head_vocabulary(
            vocabulary,
            spectrum,
            settings.head_words,
            settings.clustered_words,
            settings.min_count,
        )
        head_bc = docs.sparkSession.sparkContext.broadcast(tuple(head))

        count_pairs = partial(
            _count_pairs,
            head=head_bc,
            buckets=max(MIN_BUCKETS, num_tokens // TOKENS_PER_BUCKET),
        )
        bigrams = map_partitions(texts, count_pairs, BIGRAM_COUNTS_SCHEMA)
        num_units = head.own_units + SUFFIX_UNITS
        class_of, transitions = cluster(
            bigrams, num_units, settings.classes, settings.steps, settings.shards
        )

        # Buckets propose moves independently. If the combined moves lower the likelihood, retry with half as many.
        num_buckets = compute_num_buckets(spectrum, head, settings.min_count)
        proposals = reassign_words(
            texts,
            vocabulary,
            head_bc,
            class_of,
            transitions,
            settings.min_count,
            num_buckets,
        )
        for bits in range(32, -2, -1):
            moved = proposals.filter(F.crc32("word") + 1 <= 2**bits)
            if moved.isEmpty():
                break
            new_transitions = transitions + compute_transition_deltas(
                moved, settings.classes, num_buckets
            )
            if log_likelihood(new_transitions) >= log_likelihood(transitions):
                transitions = new_transitions
                break
        moved = materialize(moved.drop("bucket", "contexts"))
        moved_head_words = (
            moved.filter(F.col("rank") >= 0).select("rank", "target").toArrow()
        )
        head_moves = np.full(len(head.words), -1, np.int16)
        head_moves[moved_head_words["rank"].to_numpy()] = moved_head_words[
            "target"
        ].to_numpy()

        class_sizes = np.bincount(
            class_of, count_words_per_unit(vocabulary, head), settings.classes
        )
        for source, target, count in (
            moved.groupBy("source", "target").count().collect()
        ):
            class_sizes[source] -= count
            class_sizes[target] += count
        return cls(
            vocabulary,
            head_bc,
            class_of,
            moved,
            head_moves,
            transitions,
            class_sizes,
            num_tokens,
            vocab_size,
            settings,
        )

    def word_classes(self) -> dict[str, int]:
        """Return the class of each of the `clustered_words`. See `moved` for words that left their suffix class."""
        head = HeadVocabulary(*self.head.value)
        return dict(
            zip(
                head.words[1 : head.own_units].to_pylist(),
                self.class_of[1:].tolist(),
                strict=False,
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

        `score` is the text's log10 probability, and `base_score` is the same under an add-one smoothed unigram
        baseline. Only words outside the head vocabulary are shuffled, and none of them is frequent in the corpus.
        """
        pseudocount = self.settings.added_count
        class_terms = self._class_terms()
        lookup_kwargs = {
            "head": self.head,
            "class_of": self.class_of,
            "head_moves": self.head_moves,
        }
        score_head = partial(
            _score_head, class_terms=class_terms, added=pseudocount, **lookup_kwargs
        )
        schema = f"doc_id bigint, n_tokens bigint, known bigint, base double, score double, {RARE_TOKENS_SCHEMA}"
        partial_scores = map_texts(
            docs.select(id_column(), text_column()), score_head, schema
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )

        # Rare words were scored as unseen members of their suffix class. Correct those found in the full vocabulary.
        known_rare_tokens = partial_scores.select("row", F.inline("rare")).join(
            self.vocabulary, "word"
        )
        count = F.col("count")
        corrections = (
            with_gains(known_rare_tokens, self.moved, class_terms)
            .groupBy("row")
            .agg(
                F.count("*").alias("more_known"),
                F.sum(F.log10(count + 1)).alias("more_base"),
                F.sum(F.log10(count / pseudocount + 1) + F.col("gain")).alias(
                    "more_score"
                ),
            )
        )
        base_log_norm = math.log10(self.train_tokens + self.distinct_tokens + 1)
        score = F.col("score") + F.col("more_score")
        return (
            partial_scores.join(corrections, "row", "left")
            .fillna(0, ["more_known", "more_base", "more_score"])
            .select(
                "doc_id",
                "n_tokens",
                (F.col("known") + F.col("more_known")).alias("n_known"),
                (
                    F.col("base")
                    + F.col("more_base")
                    - F.col("n_tokens") * base_log_norm
                ).alias("base_score"),
                score.alias("score"),
                F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
            )
        )

    def _class_terms(self) -> np.ndarray:
        """Return log10(transition probability / smoothed emission total of the next class) for each class pair."""
        totals = self.transitions.sum(axis=0)
        weight = self.settings.backoff_weight
        class_priors = (totals + 1) / (totals + 1).sum()
        transition_probs = (self.transitions + weight * class_priors) / (
            self.transitions.sum(axis=1)[:, None] + weight
        )
        has_oov = np.arange(len(totals)) != END_CLASS
        return np.log10(
            transition_probs
            / (totals + self.settings.added_count * (self.words_per_class + has_oov))
        )


def _count_pairs(
    batches: Iterator[pa.RecordBatch], head: Broadcast, buckets: int
) -> Iterator[Columns]:
    """Count unit bigrams. Each text's end token also serves as the left context for the next text's first word."""
    buffer = []
    for batch in text_slices(batches):
        units = encode(batch["text"], HeadVocabulary(*head.value)).units.astype(
            np.uint32
        )
        buffer.append(np.roll(units, 1) << UNIT_BITS | units)
        if sum(map(len, buffer)) >= PAIRS_PER_FLUSH:
            yield count_bigrams_by_bucket(np.concatenate(buffer), buckets)
            buffer = []
    if buffer:
        yield count_bigrams_by_bucket(np.concatenate(buffer), buckets)


def _score_head(
    batch: pa.RecordBatch,
    head: Broadcast,
    class_of: np.ndarray,
    head_moves: np.ndarray,
    class_terms: np.ndarray,
    added: float,
) -> Columns:
    """Score texts, treating words outside the head vocabulary as unseen and returning them for later correction."""
    head_vocab = HeadVocabulary(*head.value)
    tokens = encode(batch["text"], head_vocab)
    starts = lengths_to_offsets(tokens.lengths)[:-1]
    classes = get_token_classes(tokens, class_of, head_moves)
    counts = np.where(tokens.rank >= 0, head_vocab.counts[tokens.rank], 0)

    def sum_by_doc(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[tokens.word_of], starts)

    return {
        "doc_id": batch["doc_id"],
        "n_tokens": tokens.lengths,
        "known": sum_by_doc(np.sign(counts)),
        "base": sum_by_doc(np.log10(counts + 1)),
        "score": sum_by_doc(np.log10(counts + added))
        + np.add.reduceat(class_terms[np.roll(classes, 1), classes], starts),
        "rare": extract_rare_tokens(tokens, classes),
    }
