"""Mix sources to target weights by entropy balancing, using only built-in Spark functions.

Entropy balancing (Hainmueller, 2012) finds the sampling rates (expected copies per document) that are
closest in relative entropy to sampling every document once, subject to each source meeting its target
word count. With a cap on the number of copies, the solution is

    rate = min(max_copies, exp(tilt * size))

where `tilt` is the Lagrange multiplier of the source's constraint. Newton's method solves the convex
dual for the tilts; its gradient and diagonal Hessian are sums over all documents. Long documents
therefore absorb most of the adjustment, and as many documents as possible stay near one copy.

Rates are rounded by Pareto sampling (Rosen, 1997): documents are rounded up in a random order weighted
by the fractional parts of their rates, until the source is as close to its target as that order allows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.llm.documents import document_key, text_column
from cohortmill.operators.joins import Lookup, unique_column_name
from cohortmill.operators.sequences import with_row_index
from cohortmill.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Absolute and relative convergence tolerances for the expected word count against the target.
TOLERANCE_WORDS, TOLERANCE_SHARE = 0.1, 1e-12
MAX_ITERATIONS = 100
# Decimal sums do not depend on task completion order, so reruns are bit-for-bit identical.
EXACT_SUM_TYPE = "decimal(38, 9)"


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that sets the number of copies of each document. Create one with `fit`.

    A document's size is its word count. Null texts and texts with no words are never sampled. A null
    source is treated like any other, and sources without a positive weight are excluded. Duplicate
    rows all count and get the same number of copies. Null ids and empty tables are supported.
    """

    sizes: DataFrame
    sources: Lookup
    max_copies: int
    seed: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.5,
        max_copies: int = 2,
        seed: int = 0,
    ) -> Mixture:
        """Allocate `budget` times the word count of `docs` across sources by `weights` (`source`, `weight`).

        Targets are capped at `max_copies` times the source's size, and the excess is redistributed by
        weight. The sampled word count misses a target by at most half of one document and its duplicates.
        """
        if budget < 0 or max_copies < 1:
            raise ValueError(
                "the budget cannot be negative, and a document needs to be allowed one copy"
            )
        sizes = materialize(
            docs.select(_document_size_struct().alias("doc")).select("doc.*")
        )
        histogram = materialize(sizes.groupBy("origin", "size").count())
        targets = _compute_targets(histogram, weights, budget, max_copies)
        tilts = _solve_tilts(histogram, targets, max_copies)
        return cls(
            sizes, _with_cutoffs(sizes, tilts, max_copies, seed), max_copies, seed
        )

    def plan(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words), `source`, `rate` and `copies` per row."""
        rows = self.sources.join(self.sizes, ["origin"])
        row = F.struct(*rows.columns)
        copies = self._copies(row, row)
        return rows.select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            "origin.source",
            _sampling_rate(row.size, row.tilt, self.max_copies).alias("rate"),
            copies.alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy, indexed from 0 in `copy`. Overwrites any existing `copy` column."""
        doc_col, origin_col, source_col = (
            unique_column_name(docs, name) for name in ("_doc", "_origin", "_source")
        )
        sources = Lookup(
            self.sources.table.select(
                F.col("origin").alias(origin_col), F.struct("*").alias(source_col)
            )
        )
        sized_docs = docs.withColumns(
            {doc_col: _document_size_struct(), origin_col: _source_key()}
        )
        copies = F.array_repeat(
            F.lit(0), self._copies(F.col(doc_col), F.col(source_col))
        )
        return (
            sources.join(sized_docs, [origin_col], salt=F.col(doc_col))
            .withColumn("copy", F.explode(F.transform(copies, lambda _, index: index)))
            .drop(doc_col, origin_col, source_col)
        )

    def _copies(self, doc: Column, source: Column) -> Column:
        rate = _sampling_rate(doc.size, source.tilt, self.max_copies)
        rounds_up = (
            _sampling_priority(doc.document, rate, source.bands, self.seed)
            < source.cutoff
        )
        return (F.floor(rate) + F.when(rounds_up, 1).otherwise(0)).cast("int")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    weight = F.lit([float(weight) for weight in cycle])[F.col("place") % len(cycle)]
    return with_row_index(sources, [], [F.asc_nulls_last("source")], "place").select(
        "source", weight.alias("weight")
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _document_size_struct() -> Column:
    size = F.coalesce(
        F.regexp_count(text_column(), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    return F.struct(
        document_key().alias("document"),
        _source_key().alias("origin"),
        size.alias("size"),
    )


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute `source_size`, `target` and the number of priority `bands` for each `origin`."""
    weights = weights.groupBy(_source_key().alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        histogram.groupBy("origin")
        .agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size"),
            F.ceil(F.sqrt(F.sum("count"))).alias("bands"),
        )
        .join(weights, "origin", "left")
        .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)))
        .coalesce(_default_parallelism(histogram))
    )
    capacity = F.col("source_size") * max_copies
    weight = F.col("weight")

    # Water-filling: raise the words per unit of weight until no additional source reaches its cap.
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= capacity)
        remaining = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(
                remaining, F.sum(F.when(~is_capped, weight).cast(EXACT_SUM_TYPE))
            )
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "origin",
                "source_size",
                "bands",
                F.least(weight * level, capacity).alias("target"),
            )
        level = next_level


def _solve_tilts(histogram: DataFrame, targets: DataFrame, max_copies: int) -> Lookup:
    """Solve for each source's `tilt`, falling back to bisection when a Newton step leaves the bracket."""
    size = F.col("size")
    tilt = F.col("tilt")
    target = F.col("target")
    source_size = F.col("source_size")
    # Sampled documents have at least one word, so this tilt would reach or overshoot the target.
    tilt_bound = F.log(F.try_divide(target, source_size))
    initial_tilt = (
        F.when(target <= 0, -math.inf)
        .when(target >= source_size * max_copies, math.inf)
        .otherwise(0.0)
    )
    bracket = {
        "low": F.least(2 * tilt_bound, F.lit(0.0)),
        "high": F.greatest(2 * tilt_bound, F.lit(0.0)),
    }
    state = targets.withColumns(
        {"tilt": initial_tilt, **bracket, "settled": F.lit(False)}
    )

    rate = _sampling_rate(size, tilt, max_copies)
    expected_words = rate * size * F.col("count")
    gradient = F.sum(expected_words.cast(EXACT_SUM_TYPE)) - target
    hessian = F.sum(
        F.when(rate < max_copies, expected_words * size).cast(EXACT_SUM_TYPE)
    )
    converged = F.abs(gradient) <= TOLERANCE_WORDS + TOLERANCE_SHARE * target
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton = tilt - F.try_divide(gradient, hessian)
    next_tilt = (
        F.when(converged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    step = F.struct(
        next_tilt.alias("tilt"),
        low.alias("low"),
        high.alias("high"),
        converged.alias("settled"),
    )

    for _ in range(MAX_ITERATIONS):
        current = Lookup(state)
        if current.table.filter(~F.col("settled")).isEmpty():
            return current
        updates = (
            current.join(histogram, ["origin"])
            .groupBy(*state.columns)
            .agg(step.alias("step"))
        )
        state = updates.select(*targets.columns, "step.*").coalesce(
            _default_parallelism(histogram)
        )
    raise ArithmeticError(
        f"the rates did not meet their targets within {MAX_ITERATIONS} iterations"
    )


def _with_cutoffs(
    sizes: DataFrame, tilts: Lookup, max_copies: int, seed: int
) -> Lookup:
    """Add each source's `cutoff`, the priority below which a document gets an extra copy.

    Word counts are aggregated by priority band, and only the band that reaches the target is sorted.
    For a source with n documents, each step sorts about sqrt(n) rows.
    """
    size, rate, priority, words, shortfall = map(
        F.col, ("size", "rate", "priority", "words", "wanted")
    )
    ranked = (
        tilts.join(sizes, ["origin"])
        .withColumn("rate", _sampling_rate(size, F.col("tilt"), max_copies))
        .withColumn(
            "priority",
            _sampling_priority(F.col("document"), rate, F.col("bands"), seed),
        )
        .withColumn("band", F.floor(priority))
    )
    source_window = Window.partitionBy("origin")

    def sum_preceding_words(order_col: str) -> Column:
        return (
            F.sum(words).over(source_window.orderBy(F.asc_nulls_last(order_col)))
            - words
        )

    cutoff_bands = Lookup(
        ranked.groupBy("origin", "target", "band")
        .agg(F.sum(size).alias("words"), F.sum(F.floor(rate) * size).alias("certain"))
        .withColumn(
            "wanted",
            F.col("target")
            - F.sum("certain").over(source_window)
            - sum_preceding_words("band"),
        )
        .filter(F.col("band").isNotNull() & (shortfall > 0))
        .groupBy("origin")
        .agg(F.max("band").alias("band"), F.min(shortfall).alias("wanted"))
    )
    cutoffs = (
        cutoff_bands.join(ranked, ["origin", "band"])
        .groupBy("origin", "band", "wanted", "priority")
        .agg(F.sum(size).alias("words"))
        .withColumn(
            "overshoots", sum_preceding_words("priority") + words / 2 > shortfall
        )
        .groupBy("origin")
        .agg(
            F.min(
                F.when(F.col("overshoots"), priority).otherwise(F.col("band") + 1)
            ).alias("cutoff")
        )
    )
    sources = tilts.table.select("origin", "source_size", "target", "bands", "tilt")
    return Lookup(sources.join(cutoffs, "origin", "left"))


def _sampling_rate(size: Column, tilt: Column, max_copies: int) -> Column:
    return F.when(
        size > 0, F.least(F.exp(tilt * size), F.lit(float(max_copies)))
    ).otherwise(0.0)


def _sampling_priority(
    document: Column, rate: Column, bands: Column, seed: int
) -> Column:
    """Return a Pareto sampling priority between 0 and `bands`, or null for an integer rate.

    The priority falls in the lower half of the range with probability equal to the rate's fractional part.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(document, F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    frac = rate % 1
    return F.when(
        frac > 0,
        bands * uniform * (1 - frac) / (uniform * (1 - frac) + (1 - uniform) * frac),
    )


def _default_parallelism(df: DataFrame) -> int:
    """Return Spark's default parallelism, which is enough partitions for a table with one row per source."""
    return df.sparkSession.sparkContext.defaultParallelism
