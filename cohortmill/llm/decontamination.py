"""Detect benchmark contamination in training documents by winnowing, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes all k-grams of a text and keeps the minimum
hash in each sliding window as a fingerprint. Two texts that share a full window of words select the
same fingerprint for it, so no shared span of that length is missed. Matching fingerprints are then
expanded to their surrounding windows, which are verified by exact comparison.

Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.llm.documents import (
    annotate,
    document_key,
    text_column,
    exclude_documents,
)
from cohortmill.operators.joins import join_lookup
from cohortmill.runtime import materialize

# Java regex matches individually listed characters with one table lookup. Ranges are tested in turn, which is far slower.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"
WINDOW_WORDS = 10
GRAM_WORDS = 6
# Maximum number of 64-bit masks in the fingerprint bitmap filter, regardless of benchmark size.
SIEVE_MASKS = 1 << 21


def find_shared_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return the document spans covered by benchmark windows as `doc_id`, `item_id`, `start` and `stop`.

    Positions are zero-based word offsets, and `stop` is exclusive. A window is `window_words` consecutive words
    of a benchmark item (`item_id`, `text`); a shorter item is a single window, and an item with no words has none.
    `gram_words` only affects performance. Duplicate rows in either input do not produce duplicate spans.
    """
    spans = _merged(
        _find_window_matches(docs, benchmark, window_words, gram_words),
        ["document", "item_id"],
    )
    return spans.select("document.doc_id", "item_id", "start", "stop")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Add `n_words`, `n_hit` (the number of words covered by `find_shared_spans`) and sorted `item_ids`.

    All rows are preserved, including duplicates and rows with a null id, and each is evaluated on its own
    text. Null text has zero words. Items with a null id count toward `n_hit` but are omitted from `item_ids`.
    Existing columns with these three names are overwritten.
    """
    preceding_rows = (
        Window.partitionBy("document")
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered_words = F.greatest(
        F.col("stop") - F.greatest("start", F.max("stop").over(preceding_rows)),
        F.lit(0),
    )
    annotations = (
        _find_window_matches(docs, benchmark, window_words, gram_words)
        .withColumn("fresh_words", newly_covered_words)
        .groupBy("document")
        .agg(
            F.sum("fresh_words").alias("n_hit"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    # Count words before the join so that queries which don't select the text avoid shuffling it.
    n_words = F.regexp_count(text_column(), F.lit(WORD_PATTERN))
    return annotate(
        docs.withColumn("n_words", F.coalesce(n_words, F.lit(0)).cast("bigint")),
        annotations,
        lambda stats: {
            "n_hit": F.coalesce(stats.n_hit, F.lit(0)),
            "item_ids": F.coalesce(stats.item_ids, F.array()),
        },
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop rows whose text contains any benchmark window, preserving all columns."""
    return exclude_documents(
        docs,
        _find_window_matches(docs, benchmark, window_words, gram_words)
        .select("document")
        .distinct(),
    )


def winnow(texts: DataFrame, length: int, gram_words: int) -> DataFrame:
    """Explode `words` into one row per window of `length` words, adding `start`, `fingerprint` and `is_new`.

    `is_new` is false if the previous window selected the same k-gram. Ties go to the rightmost k-gram.
    """
    gram_size = min(gram_words, length)
    grams_per_window = length - gram_size + 1
    words = F.col("words")
    hashes = F.col("hashes")
    start = F.col("start")
    gram_starts = F.sequence(F.lit(1), F.size(words) - gram_size + 1)
    gram_hashes = F.transform(
        gram_starts, lambda pos: F.xxhash64(F.slice(words, pos, gram_size))
    )
    window_starts = F.sequence(F.lit(0), F.size(hashes) - grams_per_window)
    fingerprint = F.least(
        hashes[start], *[hashes[start + offset] for offset in range(grams_per_window)]
    )
    is_new = (
        (start == 0)
        | (hashes[start + grams_per_window - 1] == F.col("fingerprint"))
        | (F.get(hashes, start - 1) < F.col("fingerprint"))
    )
    # Avoid filtering on word count: predicate pushdown would evaluate the tokenization twice.
    return (
        texts.withColumn("hashes", F.when(F.size(words) >= length, gram_hashes))
        .withColumn("start", F.explode(F.when(hashes.isNotNull(), window_starts)))
        .withColumn("fingerprint", fingerprint)
        .withColumn("is_new", is_new)
        .drop("hashes")
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return distinct benchmark window matches as `document`, `item_id`, `start` and `stop`."""
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    items = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    items = materialize(
        items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    )
    # Short items need their own fingerprints, so documents are winnowed once per distinct window length.
    lengths = sorted(
        length for (length,) in items.select("length").distinct().collect()
    ) or [window_words]

    windows = [
        winnow(items.filter(F.col("length") == length), length, gram_words)
        for length in lengths
    ]
    windows = reduce(DataFrame.union, windows).select(
        "fingerprint", _window_text(F.col("length")), "item_id"
    )
    windows = materialize(windows.distinct())
    bitmap_filter = windows.groupBy(_mask_index()).agg(
        F.bit_or(_mask_bit()).alias("mask")
    )

    texts = docs.select(document_key().alias("document"), _words())
    candidates = reduce(
        DataFrame.union,
        [
            _find_candidate_windows(texts, bitmap_filter, length, gram_words)
            for length in lengths
        ],
    )
    matches = join_lookup(candidates, windows.drop("fingerprint"), ["window"])
    return matches.select("document", "item_id", "start", "stop").distinct()


def _find_candidate_windows(
    texts: DataFrame, bitmap_filter: DataFrame, length: int, gram_words: int
) -> DataFrame:
    """Return all windows that could have selected a fingerprint in the bitmap filter. May include false positives."""
    fingerprints = (
        winnow(texts, length, gram_words).filter("is_new").select("*", _mask_index())
    )
    hits = fingerprints.join(F.broadcast(bitmap_filter), "mask_number").filter(
        F.col("mask").bitwiseAND(_mask_bit()) != 0
    )
    last_start = F.least(
        F.col("start") + max(length - gram_words, 0), F.size("words") - length
    )
    candidates = hits.select(
        "document", "words", F.explode(F.sequence("start", last_start)).alias("start")
    )
    return candidates.select(
        "document",
        "start",
        (F.col("start") + length).alias("stop"),
        _window_text(F.lit(length)),
    )


def _merged(occurrences: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent windows into spans."""
    by_position = Window.partitionBy(*keys).orderBy("start", "stop")
    after_gap = F.col("start") > F.max("stop").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_ids = occurrences.withColumn("after_gap", after_gap).withColumn(
        "span", F.count_if("after_gap").over(by_position)
    )
    return with_span_ids.groupBy(*keys, "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )


def _words() -> Column:
    lowercase_text = F.translate(text_column(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words")


def _window_text(length: Column) -> Column:
    return F.array_join(F.slice("words", F.col("start") + 1, length), " ").alias(
        "window"
    )


def _mask_index() -> Column:
    return (
        F.shiftright("fingerprint", 6).bitwiseAND(SIEVE_MASKS - 1).alias("mask_number")
    )


def _mask_bit() -> Column:
    return F.expr("shiftleft(1L, int(fingerprint & 63))")
