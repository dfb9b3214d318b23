"""Bitsets stored as structs of 64-bit words, which Spark can aggregate in fixed-size buffers."""

from __future__ import annotations

import operator
import struct
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

WORD_BITS = 64


class Bitsets:
    """Column expressions for bitsets with positions 0 to `capacity` - 1."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.words = [
            f"word{index}" for index in range(max(capacity - 1, 0) // WORD_BITS + 1)
        ]
        self.type = f"struct<{', '.join(f'{word}: bigint' for word in self.words)}>"

    def value(self, positions: Iterable[int]) -> tuple[int, ...]:
        """Encode bit positions as a Python tuple matching the bitset struct type."""
        packed = sum(1 << position for position in set(positions)).to_bytes(
            8 * len(self.words), "little"
        )
        return struct.unpack(f"<{len(self.words)}q", packed)

    def single(self, position: Column) -> Column:
        """Return a bitset with only the bit at `position` set."""
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), position % WORD_BITS
        )
        word_index = F.floor(position / WORD_BITS)
        return F.struct(
            *[
                F.when(word_index == i, bit_mask).otherwise(0).alias(word)
                for i, word in enumerate(self.words)
            ]
        )

    def or_empty(self, bits: Column) -> Column:
        """Replace null with an empty bitset."""
        return self._wordwise(lambda word: F.coalesce(word, F.lit(0)), bits)

    def union(self, left: Column, right: Column) -> Column:
        return self._wordwise(lambda a, b: a.bitwiseOR(b), left, right)

    def intersection(self, left: Column, right: Column) -> Column:
        return self._wordwise(lambda a, b: a.bitwiseAND(b), left, right)

    def difference(self, left: Column, right: Column) -> Column:
        return self._wordwise(lambda a, b: a.bitwiseAND(F.bitwise_not(b)), left, right)

    def symmetric_difference(self, left: Column, right: Column) -> Column:
        return self._wordwise(lambda a, b: a.bitwiseXOR(b), left, right)

    def overlap(self, left: Column, right: Column) -> Column:
        """Check whether two bitsets intersect."""
        return (
            reduce(
                lambda a, b: a.bitwiseOR(b),
                [left[word].bitwiseAND(right[word]) for word in self.words],
            )
            != 0
        )

    def size(self, bits: Column) -> Column:
        return reduce(operator.add, [F.bit_count(bits[word]) for word in self.words])

    def union_agg(self, bits: Column, window: WindowSpec | None = None) -> Column:
        """Aggregate bitsets with bitwise OR over a group or window, treating nulls as empty."""
        return self._wordwise(
            lambda word: F.coalesce(
                F.bit_or(word).over(window) if window else F.bit_or(word), F.lit(0)
            ),
            bits,
        )

    def intersection_agg(self, bits: Column) -> Column:
        """Aggregate bitsets with bitwise AND over a group."""
        return self._wordwise(F.bit_and, bits)

    def _wordwise(self, combine: Callable[..., Column], *bitsets: Column) -> Column:
        return F.struct(
            *[
                combine(*[bits[word] for bits in bitsets]).alias(word)
                for word in self.words
            ]
        )
