"""The document schema expected by the operators, and helpers for joining results back to documents.

A document has an integer `doc_id` and a `text`, either of which may be null or non-unique. The join key
combines both, so duplicate rows get the same result and different texts with the same id stay separate.
Other columns pass through unchanged unless a result column of the same name overwrites them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.operators.joins import join_wide, unique_column_name

DOCUMENT_KEY = "struct<doc_id: bigint, text_hash: bigint>"


def id_column() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_column() -> Column:
    return F.col("text").cast("string").alias("text")


def document_key() -> Column:
    """Build the composite key of id and text hash. Keys sort by id, and keys with null ids can still compare equal."""
    return F.struct(id_column(), F.xxhash64(text_column()).alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key (as `document`) and `text`."""
    return docs.select(document_key().alias("document"), text_column())


def annotate(
    docs: DataFrame,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `annotations_df` and add the columns `build_columns` derives from the matching row, a nullable struct.

    `annotations_df` must have at most one row per `document`. If it is small, no text is shuffled. Up to
    about 30 million rows, the shuffle is mostly limited to texts that have a match.
    """
    temp_col = unique_column_name(docs, "_finding")
    annotation = F.struct(*annotations_df.drop("document").columns).alias(temp_col)
    joined = _join_on_document_key(
        docs, annotations_df.select("document", annotation), "left"
    )
    return joined.withColumns(dict(build_columns(F.col(temp_col)))).drop(temp_col)


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return documents whose key is not in the `document` column of `excluded_keys` (anti join)."""
    return _join_on_document_key(docs, excluded_keys.select("document"), "left_anti")


def filter_documents(docs: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Return documents whose key is in the `document` column of `included_keys` (semi join)."""
    return _join_on_document_key(docs, included_keys.select("document"), "left_semi")


def _join_on_document_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join `docs` to `lookup` on its `document` key. The other `lookup` columns must not exist in `docs`."""
    # Storing the key as a column hashes each row once and lets Spark prune the text if it is unused after the join.
    key_col = unique_column_name(docs, "_document")
    keyed_docs = docs.withColumn(key_col, document_key())
    return join_wide(
        keyed_docs, lookup.withColumnRenamed("document", key_col), key_col, how
    ).drop(key_col)
