"""A fastText-style text classifier with learned subword embeddings.

The model follows Joulin, Grave, Bojanowski and Mikolov, "Bag of Tricks for Efficient Text
Classification" (2017). Words, word bigrams and character n-grams are hashed into an embedding table. A
document is the mean of its embeddings, which a softmax layer maps to probabilities for two classes.
The three feature types are weighted equally so that the more numerous n-grams do not dominate.

Training uses stochastic gradient descent in NumPy. Each epoch runs on several shards of the examples
in parallel, and their parameters are then averaged (Zinkevich et al., 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm import arrays
from cohortmill.llm.documents import id_column, text_column
from cohortmill.llm.tasks import (
    Columns,
    limit_batch_size,
    map_partitions,
    map_texts,
    text_slices,
)
from cohortmill.operators.joins import unique_column_name
from cohortmill.runtime import materialize

# Character n-gram lengths in bytes. Each word is first wrapped in the boundary markers `<` and `>`.
GRAM_LENGTHS = (2, 3, 4)
# N-grams use about 100 times the memory of their text, so texts are processed in small slices.
SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_examples` caps the number of labelled documents, sampled by id hash."""

    max_examples: int = 16_000
    buckets: int = 1 << 17
    dimensions: int = 8
    epochs: int = 5
    learning_rate: float = 1.5
    shards: int = 8
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Binary text classifier with one vector per hash bucket in `embeddings` and one per class in `output`."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> SubwordClassifier:
        """Train on `labels` (`doc_id`, `label`), using only the full text of `docs` as input.

        Labels other than 0 and 1, null ids, and ids with conflicting labels are dropped, and rows are
        deduplicated. With no training examples, the model scores every text 0.5. The result does not
        depend on how the input is partitioned.
        """
        examples = _prepare_training_examples(docs, labels, config)
        rng = np.random.default_rng(config.seed)
        embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
        output = rng.normal(0, 1, (2, config.dimensions)).astype(np.float32)
        for epoch in range(config.epochs):
            weights_bc = docs.sparkSession.sparkContext.broadcast((embeddings, output))
            train = partial(
                _train_epoch,
                start=weights_bc,
                rate=config.learning_rate * (1 - epoch / config.epochs),
            )
            shards = map_partitions(
                examples, train, "steps bigint, embeddings binary, output binary"
            ).toArrow()
            weights_bc.destroy()
            if shards.num_rows:
                embeddings = _average_weights(shards, "embeddings").reshape(
                    embeddings.shape
                )
                output = _average_weights(shards, "output").reshape(output.shape)
        return cls(embeddings, output)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability of label 1 as `output_col`, without a shuffle. Null texts are scored as empty."""
        # The layers are linear, so each bucket's contribution to the log odds can be precomputed.
        bucket_logits = self.embeddings.astype(np.float64) @ (
            self.output[1] - self.output[0]
        )
        logits_bc = docs.sparkSession.sparkContext.broadcast(bucket_logits)
        limit_batch_size(docs.sparkSession)

        @F.arrow_udf("double")
        def predict(texts: pa.Array) -> pa.Array:
            slices = text_slices(
                [pa.record_batch({"text": arrays.to_contiguous(texts)})], SLICE_BYTES
            )
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *[
                            _predict_probabilities(batch["text"], logits_bc.value)
                            for batch in slices
                        ],
                    ]
                )
            )

        return docs.withColumn(output_col, predict(text_column()))

    def keep_accepted(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows that score at least `min_score`, preserving the input schema."""
        score_col = unique_column_name(docs, "_score")
        return (
            self.score(docs, score_col)
            .filter(F.col(score_col) >= min_score)
            .drop(score_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as Parquet to `path`, which must not exist. Rows -2 and -1 hold the class vectors."""
        vectors = np.concatenate([self.output, self.embeddings])
        table = pa.table({"row": np.arange(len(vectors)) - 2, "vector": list(vectors)})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubwordClassifier:
        table = spark.read.parquet(path).toArrow().sort_by("row")
        vectors = (
            arrays.flatten_lists(table["vector"])[0]
            .to_numpy()
            .reshape(table.num_rows, -1)
        )
        return cls(vectors[2:], vectors[:2])


class HashedFeatures:
    """Feature hash buckets for a batch of texts. N-grams are computed once per distinct word."""

    def __init__(self, texts: pa.Array, buckets: int):
        tokens, self.lengths = arrays.tokenize(texts)
        encoded = tokens.dictionary_encode()
        self.starts = arrays.lengths_to_offsets(self.lengths)[:-1]
        self.word_of = encoded.indices.to_numpy()

        hashes = arrays.hash_strings(encoded.dictionary)[self.word_of]
        # Hash the difference so that all bigrams of two identical words map to the same bucket.
        bigram_hashes = arrays.mix64(
            hashes - np.roll(hashes, 1) + arrays.GOLDEN_RATIO_64
        )
        self.words = _bucket(hashes, buckets)
        self.pairs = _bucket(bigram_hashes, buckets)

        data, offsets = arrays.get_string_buffers(
            pc.binary_join_element_wise("<", encoded.dictionary, ">", "")
        )
        counts = np.maximum(np.diff(offsets)[:, None] - np.array(GRAM_LENGTHS) + 1, 0)
        self.gram_counts = counts.sum(axis=1)
        self.gram_starts = arrays.lengths_to_offsets(self.gram_counts)[:-1]
        gram_offsets = np.repeat(offsets[:-1], self.gram_counts) + arrays.local_indices(
            counts.ravel()
        )
        lengths = np.repeat(np.tile(GRAM_LENGTHS, len(counts)), counts.ravel())
        self.grams = _bucket(
            arrays.mix64(arrays.read_bytes(data, gram_offsets, lengths)), buckets
        )

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted mean of the per-bucket `values` for each text."""
        token_means = (
            np.add.reduceat(values[self.words] + values[self.pairs], self.starts)
            / self.lengths
        )
        gram_sums = np.add.reduceat(values[self.grams], self.gram_starts)
        n_grams = np.add.reduceat(self.gram_counts[self.word_of], self.starts)
        return (
            token_means
            + np.add.reduceat(gram_sums[self.word_of], self.starts) / n_grams
        ) / 3

    def bag(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct buckets and their weights in its mean embedding."""
        tokens = slice(
            self.starts[text_index], self.starts[text_index] + self.lengths[text_index]
        )
        counts = self.gram_counts[self.word_of[tokens]]
        grams = self.grams[
            np.repeat(self.gram_starts[self.word_of[tokens]], counts)
            + arrays.local_indices(counts)
        ]
        feature_groups = [self.words[tokens], self.pairs[tokens], grams]
        buckets, inverse = np.unique(
            np.concatenate(feature_groups), return_inverse=True
        )
        sizes = np.array([len(group) for group in feature_groups])
        return buckets, np.bincount(inverse, np.repeat(1 / (3 * sizes), sizes)).astype(
            np.float32
        )


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int32)


def _predict_probabilities(texts: pa.Array, bucket_logits: np.ndarray) -> np.ndarray:
    return (
        1
        + np.tanh(HashedFeatures(texts, len(bucket_logits)).averages(bucket_logits) / 2)
    ) / 2


def _prepare_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Materialize the sample's `label`, `buckets` and `shares` in seeded random order, one partition per shard."""
    id_hash = F.xxhash64("doc_id", F.lit(config.seed))
    sample = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy(id_column())
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .orderBy(id_hash)
        .limit(config.max_examples)
    )
    texts = (
        docs.select(id_column(), text_column())
        .join(F.broadcast(sample), "doc_id")
        .distinct()
    )
    shard = F.pmod(F.xxhash64(id_hash, "text"), F.lit(config.shards)).cast("int")
    sharded = texts.repartitionById(config.shards, shard).sortWithinPartitions(
        id_hash, "text"
    )
    schema = "label int, buckets binary, shares binary"
    return materialize(
        map_texts(
            sharded,
            partial(_build_feature_bags, buckets=config.buckets),
            schema,
            SLICE_BYTES,
        )
    )


def _build_feature_bags(batch: pa.RecordBatch, buckets: int) -> Columns:
    features = HashedFeatures(batch["text"], buckets)
    bags = [features.bag(text_index) for text_index in range(batch.num_rows)]
    return {
        "label": batch["label"],
        "buckets": [indices.tobytes() for indices, _ in bags],
        "shares": [weights.tobytes() for _, weights in bags],
    }


def _train_epoch(
    batches: Iterator[pa.RecordBatch], start: Broadcast, rate: float
) -> Iterator[Columns]:
    """Train one epoch on one shard, scaling embedding updates by their accumulated squared gradients (AdaGrad)."""
    embeddings, output = (layer.copy() for layer in start.value)
    grad_sq_sums = np.full(len(embeddings), 1e-4, np.float32)
    steps = 0
    for example in (row for batch in batches for row in batch.to_pylist()):
        buckets = np.frombuffer(example["buckets"], np.int32)
        weights = np.frombuffer(example["shares"], np.float32)
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = weights @ vectors
        logits = output @ doc_embedding
        error = np.exp(logits - np.logaddexp(*logits))
        error[example["label"]] -= 1

        gradient = error @ output
        grad_sq_sums[buckets] += weights**2 * (gradient @ gradient)
        embeddings[buckets] = vectors - np.outer(
            rate * weights / np.sqrt(grad_sq_sums[buckets]), gradient
        )
        steps += 1
        output -= rate / np.sqrt(steps) * np.outer(error, doc_embedding)
    if steps:
        yield {
            "steps": [steps],
            "embeddings": [embeddings.tobytes()],
            "output": [output.tobytes()],
        }


def _average_weights(shards: pa.Table, layer: str) -> np.ndarray:
    values = arrays.unpack_binary(shards[layer], np.float32).reshape(
        shards.num_rows, -1
    )
    steps = shards["steps"].to_numpy()
    return (steps / steps.sum()).astype(np.float32) @ values
