"""A five-stage pipeline that turns raw documents into a training mixture.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages preserve their input columns, and the last one adds `copy`. Null, empty and duplicate
rows are handled as documented by each stage's operator. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm.decontamination import drop_contaminated
from cohortmill.llm.jaccard import drop_near_duplicates
from cohortmill.llm.line_templates import LineTemplates
from cohortmill.llm.queries import fit_mixture, fit_quality_classifier, read_table
from cohortmill.operators.joins import unique_column_name
from cohortmill.runtime import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in `sf_dir`."""
    return fit_quality_classifier(spark, sf_dir).keep_accepted(docs)


def strip_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove templated boilerplate lines, recompute `n_chars`, and drop boilerplate-only documents.

    Near-duplicates that would lose lines are also dropped, because deduplication could miss them once stripped.
    """
    dropped_col = unique_column_name(docs, "_dropped")
    templates = LineTemplates.mine(docs)
    is_unchanged = F.col(dropped_col) == 0
    modified = templates.strip(drop_near_duplicates(docs), count_as=dropped_col).filter(
        ~is_unchanged
    )
    stripped = (
        templates.strip(docs, count_as=dropped_col)
        .filter(is_unchanged)
        .unionByName(modified)
    )
    if "n_chars" in docs.columns:
        stripped = stripped.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
    return stripped.filter(is_unchanged | F.col("text").rlike(r"\S")).drop(dropped_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source contributes its target share of words."""
    return fit_mixture(docs).apply(docs)


STAGES = [
    ("quality classifier", filter_by_quality),
    ("line dedup", strip_recurring_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each output is written to shared scratch storage and read back."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for _, stage in STAGES:
        path = f"{scratch_dir}/{stage.__name__}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
