"""Entry points that run each operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm.chat import rotate_perspectives
from cohortmill.llm.class_lm import ClassBigramModel
from cohortmill.llm.decontamination import flag_contamination
from cohortmill.llm.jaccard import link_similar
from cohortmill.llm.line_templates import LineTemplates
from cohortmill.llm.mixing import Mixture, cyclic_weights
from cohortmill.llm.pii import replace_personal_data
from cohortmill.llm.quality import SubwordClassifier
from cohortmill.llm.vectors import link_vectors
from cohortmill.llm.warc import read_records, resolve_revisits, write_archives
from cohortmill.runtime import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
SURROGATE_KEY_SETTING = "spark.cohortmill.llm.surrogateSecret"
# For experimentation only: surrogates generated with this key are open to dictionary attacks.
PUBLIC_SURROGATE_KEY = "not a secret"
CHAT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_mixture(docs: DataFrame) -> Mixture:
    """Fit a mixture 1.5 times the corpus size, weighted by `SOURCE_WEIGHTS`, with at most two copies per document."""
    return Mixture.fit(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_copies=2
    )


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train a classifier on `labels.quality`, holding out one third of the documents."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    docs = read_table(spark, data_dir, "documents")
    return SubwordClassifier.fit(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document so that every source meets its training mix target."""
    return fit_mixture(read_table(spark, data_dir, "documents")).plan()


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with surrogates, using the secret configured in `SURROGATE_KEY_SETTING`."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(
        docs, spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY)
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the record metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_records(spark, archive_dir).drop("payload")).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "problem",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return link_similar(read_table(spark, data_dir, "documents"))


def chat_perspectives(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render each conversation from each speaker's perspective, as text and as tokens with a loss mask."""
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], CHAT_VOCABULARY
    )
    return rotate_perspectives(read_table(spark, data_dir, "conversations"), vocab_path)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a class-based bigram model, holding one seventh of the documents out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = ClassBigramModel.fit(docs.filter(~held_out))
    return (
        model.score(docs)
        .withColumns(
            {
                "held_out": held_out,
                "train_tokens": F.lit(model.train_tokens).cast("bigint"),
            }
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "perplexity",
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return (
        fit_quality_classifier(spark, data_dir)
        .score(docs)
        .withColumns(
            {
                "held_out": _in_fold(1, of=3),
                "predicted": (F.col("score") >= 0.5).cast("int"),
            }
        )
        .select("doc_id", "held_out", "score", "predicted")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and count the lines removed from each text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return LineTemplates.mine(docs).strip(docs)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label at a cosine similarity threshold of 0.98, and report the audited `recall`."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership as CRC-32 of the id string modulo the fold count, so any tool can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
