"""Exchange clustering (Kneser and Ney, 1993), distributed following Uszkoreit and Brants (2008).

Units are partitioned across shards, and each shard stores all bigram counts for its units. In each step,
every shard iterates over a subset of its units and moves each to the class that maximizes corpus likelihood.
Shards do not see each other's moves, so class bigram counts are recomputed afterwards. A step that lowers
the likelihood is rolled back, and subsequent steps move fewer units.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack_binary,
    find_runs,
    unpack_binary,
)
from cohortmill.llm.class_lm.vocabulary import END_UNIT
from cohortmill.llm.tasks import Columns, map_groups, map_partitions
from cohortmill.runtime import materialize

UNIT_BITS = 16
END_CLASS = 0
# Each `tallies` entry packs a unit pair (high 32 bits) and a count (low 32 bits). Entries are bucketed by pair.
BIGRAM_COUNTS_SCHEMA = "bucket int, tallies binary"
PAIR_BITS = 2 * UNIT_BITS
# Indices into a unit's context profile: successor class counts, predecessor class counts and self-bigram count.
AFTER, BEFORE, ITSELF = range(3)
UNITS_PER_BLOCK = 256
# The first four terms correct for a class's diagonal cell receiving all three counts at once, not separately.
# The last two are the class total with and without the unit.
OWN_WEIGHTS = np.array([[1.0], [-1], [-1], [1], [-2], [2]])


def count_bigrams_by_bucket(pairs: np.ndarray, buckets: int) -> Columns:
    """Count unit pairs and return one `BIGRAM_COUNTS_SCHEMA` row per hash bucket."""
    pairs = np.sort(pairs)
    starts, counts = find_runs(pairs)
    pairs = pairs[starts].astype(np.uint64)
    bucket_ids = (mix64(pairs) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, lengths = find_runs(bucket_ids[order])
    packed_counts = pairs << PAIR_BITS | counts.view(np.uint64)
    return {
        "bucket": bucket_ids[order[starts]],
        "tallies": pack_binary(packed_counts[order], lengths),
    }


def cluster(
    bigrams: DataFrame, units: int, classes: int, steps: int, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class assignments and the class bigram counts.

    `bigrams` holds all bigram counts as `BIGRAM_COUNTS_SCHEMA` rows. The end token has a dedicated class.
    """
    schema = "shard int, side int, units binary, others binary, counts binary"
    sharded_counts = map_groups(
        bigrams, ["bucket"], partial(_shard_bigram_counts, shards=shards), schema
    )
    table = materialize(sharded_counts.repartitionById(shards, F.col("shard")))

    class_of = 1 + np.arange(units) % (classes - 1)
    class_of[END_UNIT] = END_CLASS
    transitions = _count_transitions(table, class_of, classes)
    stride = 2
    for step in range(steps):
        movable = (np.arange(units) // shards + step) % stride == 0
        movable[END_UNIT] = False
        propose_moves = partial(
            _propose_moves, class_of=class_of, transitions=transitions, movable=movable
        )
        moves = map_partitions(table, propose_moves, "unit int, target int").toArrow()
        new_class_of = class_of.copy()
        new_class_of[moves["unit"].to_numpy()] = moves["target"].to_numpy()
        new_transitions = (
            _count_transitions(table, new_class_of, classes)
            if moves.num_rows
            else transitions
        )
        if log_likelihood(new_transitions) >= log_likelihood(transitions):
            class_of = new_class_of
            transitions = new_transitions
        else:
            stride *= 2
    return class_of, transitions


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the corpus log-likelihood under unsmoothed class bigrams, up to a clustering-independent constant."""
    return float(_xlogx(transitions).sum() - 2 * _xlogx(transitions.sum(axis=0)).sum())


def gains(
    transitions: np.ndarray, after: np.ndarray, before: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the `log_likelihood` gain from adding a unit to each class. `transitions` must exclude the unit."""
    (contribution,) = _iter_contributions(
        after[None], before[None], np.array([self_count])
    )
    return _ClassCounts(transitions).gains(contribution)


def _shard_bigram_counts(bucket: pa.Table, shards: int) -> Columns:
    """Sum each bigram's partial counts and route it to both units' shards, packed into one row per shard and side."""
    packed_counts = np.sort(unpack_binary(bucket["tallies"], np.uint64))
    starts, _ = find_runs(packed_counts >> PAIR_BITS)
    pairs = packed_counts[starts] >> PAIR_BITS
    first = (pairs >> UNIT_BITS).astype(np.uint16)
    second = pairs.astype(np.uint16)
    counts = np.tile(
        np.add.reduceat(packed_counts.astype(np.uint32), starts, dtype=np.int64).astype(
            np.float32
        ),
        2,
    )
    units = np.concatenate([first, second])
    neighbours = np.concatenate([second, first])
    sides = np.repeat(np.array([AFTER, BEFORE], np.int8), len(pairs))

    order = np.lexsort((counts, units, units % shards, sides))
    units = units[order]
    sides = sides[order].astype(np.int32)
    starts, lengths = find_runs(sides * shards + units % shards)
    return {
        "shard": units[starts] % shards,
        "side": sides[starts],
        "units": pack_binary(units, lengths),
        "others": pack_binary(neighbours[order], lengths),
        "counts": pack_binary(counts[order], lengths),
    }


def _iter_bigram_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for side in (AFTER, BEFORE):
            rows = batch.filter(batch["side"].to_numpy() == side)
            counts = unpack_binary(rows["counts"], np.float32).astype(np.float64)
            yield side, unpack_binary(rows["units"], np.uint16), unpack_binary(
                rows["others"], np.uint16
            ), counts


def _count_transitions(
    table: DataFrame, class_of: np.ndarray, classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cells = np.zeros(classes * classes)
        for _, units, neighbours, counts in _iter_bigram_entries(batches):
            cells += np.bincount(
                class_of[units] * classes + class_of[neighbours], counts, len(cells)
            )
        yield {"cells": [cells.tobytes()]}

    partial_counts = map_partitions(
        table.filter(F.col("side") == AFTER), count_partition, "cells binary"
    ).toArrow()
    return (
        unpack_binary(partial_counts["cells"], np.float64)
        .reshape(-1, classes, classes)
        .sum(axis=0)
    )


def _propose_moves(
    batches: Iterator[pa.RecordBatch],
    class_of: np.ndarray,
    transitions: np.ndarray,
    movable: np.ndarray,
) -> Iterator[Columns]:
    num_classes = len(transitions)
    profiles = np.zeros((len(class_of), 3, num_classes))
    is_present = np.zeros(len(class_of), bool)
    for side, units, neighbours, counts in _iter_bigram_entries(batches):
        mask = movable[units] & ((units != neighbours) | (side == AFTER))
        units = units[mask].astype(np.int64)
        neighbours = neighbours[mask]
        flat_indices = (
            3 * units + np.where(units == neighbours, ITSELF, side)
        ) * num_classes + class_of[neighbours]
        np.add.at(profiles.reshape(-1), flat_indices, counts[mask])
        is_present[units] = True

    targets = run_exchange_pass(
        profiles, class_of, transitions, np.flatnonzero(is_present)
    )
    moved_units = np.flatnonzero(targets != class_of)
    yield {"unit": moved_units, "target": targets[moved_units]}


def run_exchange_pass(
    profiles: np.ndarray,
    class_of: np.ndarray,
    transitions: np.ndarray,
    units: np.ndarray,
) -> np.ndarray:
    """Greedily move each of `units` to the class that maximizes corpus likelihood and return the new assignments."""
    counts = _ClassCounts(transitions)
    targets = class_of.copy()
    for start in range(0, len(units), UNITS_PER_BLOCK):
        block = units[start : start + UNITS_PER_BLOCK]
        contributions = _iter_contributions(
            profiles[block, AFTER],
            profiles[block, BEFORE],
            profiles[block, ITSELF].sum(axis=1),
        )
        for unit, source, contribution in zip(
            block.tolist(), class_of[block].tolist(), contributions, strict=True
        ):
            counts.book(contribution, source, -1)
            gain = counts.gains(contribution)
            gain[END_CLASS] = -np.inf
            best_class = gain.argmax()
            targets[unit] = target = (
                best_class if gain[best_class] > gain[source] else source
            )
            counts.book(contribution, target, +1)
    return targets


class _UnitContribution(NamedTuple):
    """The counts that a unit contributes to its assigned class.

    `lines` selects the rows of `_ClassCounts.lines` needed to compute the gain. `neighbours` is added to the
    leading rows and `own` to the trailing rows. `neighbours` holds the nonzero counts of `after`, followed by
    those of `before` starting at index `split`.
    """

    after: np.ndarray
    before: np.ndarray
    itself: float
    total: float
    lines: np.ndarray
    neighbours: np.ndarray
    split: int
    own: np.ndarray


def _iter_contributions(
    after: np.ndarray, before: np.ndarray, self_counts: np.ndarray
) -> Iterator[_UnitContribution]:
    """Precompute the values that do not depend on earlier moves, vectorized over a block of units."""
    neighbours = np.hstack([after, before])
    totals = before.sum(axis=1) + self_counts
    own = [
        after + before + self_counts[:, None],
        after,
        before,
        np.zeros_like(after),
        after + totals[:, None],
        after,
    ]
    is_nonzero = neighbours > 0
    is_used = np.hstack([is_nonzero, is_nonzero, np.ones((len(after), len(own)), bool)])
    lines = _split_by_row(is_used.nonzero()[1].copy(), is_used)
    counts = _split_by_row(neighbours[is_nonzero, None], is_nonzero)
    splits = np.count_nonzero(after, axis=1).tolist()
    return map(
        _UnitContribution,
        after,
        before,
        self_counts.tolist(),
        totals.tolist(),
        lines,
        counts,
        splits,
        np.stack(own, 1),
    )


def _split_by_row(values: np.ndarray, mask: np.ndarray) -> list[np.ndarray]:
    return [
        values[start:stop]
        for start, stop in pairwise(lengths_to_offsets(mask.sum(axis=1)).tolist())
    ]


class _ClassCounts:
    """Class bigram counts and totals, stored in one array so that computing a unit's gains takes a single gather.

    Each row of `lines` holds one flat index into `cells` per candidate class. They index the bigram matrix's
    columns and rows twice (to evaluate them with and without the unit), followed by one row per `OWN_WEIGHTS` term.
    """

    def __init__(self, transitions: np.ndarray) -> None:
        self.cells = np.vstack([transitions, transitions.sum(axis=0)], dtype=np.float64)
        (*self.rows, self.totals), self.columns = self.cells, list(self.cells[:-1].T)
        flat_indices = np.arange(self.cells.size).reshape(self.cells.shape)
        bigram_idx = flat_indices[:-1]
        total_idx = flat_indices[-1]
        self.lines = np.vstack(
            [bigram_idx.T, bigram_idx] * 2
            + [bigram_idx.diagonal()] * 4
            + [total_idx] * 2
        )

    def book(self, unit: _UnitContribution, target: int, sign: int) -> None:
        update = np.add if sign > 0 else np.subtract
        row = self.rows[target]
        column = self.columns[target]
        update(row, unit.after, out=row)
        update(column, unit.before, out=column)
        update(self.totals, unit.after, out=self.totals)
        row[target] += sign * unit.itself
        self.totals[target] += sign * unit.total

    def gains(self, unit: _UnitContribution) -> np.ndarray:
        counts = self.cells.ravel()[self.lines.take(unit.lines, axis=0)]
        nnz = len(unit.neighbours)
        counts[:nnz] += unit.neighbours
        counts[2 * nnz :] += unit.own
        terms, sum_rows = _xlogx(counts), np.add.reduce
        deltas = terms[:nnz] - terms[nnz : 2 * nnz]
        own = terms[2 * nnz :] * OWN_WEIGHTS
        return (
            sum_rows(deltas[: unit.split])
            + sum_rows(deltas[unit.split :])
            + sum_rows(own[:4])
            + (own[4] + own[5])
        )


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
