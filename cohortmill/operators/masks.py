"""Bitmask encoding of segment sets, for jobs that aggregate profiles by address.

A profile belongs to many segments, and a single placeholder address can cause heavy data skew.
Bitmasks handle both: each row is shuffled once, as a few integers, and the per-address aggregation
is a `bit_or` that Spark performs mostly map-side, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.bitsets import WORD_BITS, Bitsets
from cohortmill.functions.profiles import (
    RECIPIENT,
    SEGMENT,
    TENANT,
    has_address,
    has_tenant,
    is_active,
)
from cohortmill.operators.rulebook import (
    EMPTY_IDS_SQL,
    SEGMENT_SCHEMA,
    Rulebook,
    Segment,
    one_row_per_segment,
)
from cohortmill.runtime import create_local_df

# Masks of up to this many bits are decoded by unrolled code, which is fastest. For wider masks the
# generated code would exceed the JVM's compilation limit, so they are decoded by looping over the bits.
NARROW_BITS = 96


class SegmentMasks(Bitsets):
    """Bitmasks in which bit `n` represents a tenant's `n`-th smallest segment id.

    Bit positions depend on the tenant and the rulebook, so masks are never compared across
    tenants or persisted beyond a job.
    """

    def __init__(self, rulebook: Rulebook):
        super().__init__(max(map(len, rulebook.conditions.values()), default=1))
        self.rulebook = rulebook

    def attach(self, profiles: DataFrame, name: str = "mask") -> DataFrame:
        """Add a mask column with the segments each row matches under its tenant's rules."""
        mask_exprs = {
            tenant: self._mask_sql([*conditions.values()])
            for tenant, conditions in self.rulebook.conditions.items()
        }
        return self.rulebook.evaluate_by_tenant(
            profiles, name, mask_exprs, self._mask_sql([])
        )

    def by_address(self, profiles: DataFrame, *keys: str) -> DataFrame:
        """Group profiles by tenant, address and `keys`, and union the segment masks of each group."""
        return self._united(
            self.attach(profiles.filter(has_tenant() & has_address())), keys
        )

    def members(self, profiles: DataFrame, *keys: str) -> DataFrame:
        """Aggregate like `by_address`, using only active rows that match at least one segment.

        Fewer rules mean less data is read and shuffled. Unmatched rows are dropped with `explode`
        because Spark would push a filter below the projection and evaluate every rule twice.
        """
        has_rules = F.col("tpid").isin(
            sorted({tpid for tpid, _ in self.rulebook.conditions})
        )
        masked_df = self.attach(
            profiles.filter(is_active() & has_rules & has_address())
        )
        non_empty_mask = F.explode(
            F.when(self.size(F.col("mask")) > 0, F.array("mask"))
        )
        return self._united(masked_df.withColumn("mask", non_empty_mask), keys)

    @cached_property
    def bits(self) -> DataFrame:
        """Broadcast lookup table of each segment's bit `position` and single-bit mask, `bit`."""
        rows = [
            (*tenant, segment_id, position, self.value([position]))
            for tenant, conditions in self.rulebook.conditions.items()
            for position, segment_id in enumerate(conditions)
        ]
        return F.broadcast(
            create_local_df(
                self.rulebook.spark,
                rows,
                f"{SEGMENT_SCHEMA}, position int, bit {self.type}",
            )
        )

    def of_segments(self, segments: Container[Segment], name: str) -> DataFrame:
        """Return one row per tenant in the rulebook, with a mask of its segments that are in `segments`."""
        rows = [
            (
                *tenant,
                self.value(
                    n
                    for n, segment_id in enumerate(conditions)
                    if (*tenant, segment_id) in segments
                ),
            )
            for tenant, conditions in self.rulebook.conditions.items()
        ]
        return F.broadcast(
            create_local_df(
                self.rulebook.spark,
                rows,
                f"tpid bigint, eapid bigint, {name} {self.type}",
            )
        )

    def with_bit(self, segments: DataFrame) -> DataFrame:
        """Add the `bit` mask for each row's segment. The mask is empty if the segment has no valid rule."""
        joined_df = segments.join(self.bits.drop("position"), list(SEGMENT), "left")
        return joined_df.withColumn("bit", self.or_empty(F.col("bit")))

    def unfold(self, df: DataFrame) -> DataFrame:
        """Explode `mask` into one row per segment, adding `segment_type_id` and `bit`."""
        if self.capacity > NARROW_BITS:
            return self.with_bit(one_row_per_segment(self.with_ids(df)))
        candidates_df = df.join(self.bits.drop("position"), list(TENANT))
        return candidates_df.filter(self.overlap(F.col("mask"), F.col("bit")))

    def with_ids(
        self, df: DataFrame, mask_col: str = "mask", name: str = "segment_ids"
    ) -> DataFrame:
        """Decode a mask column into a new array column of segment ids in ascending order."""
        lookup_df, ids_sql = (
            self._bit_by_bit(mask_col)
            if self.capacity > NARROW_BITS
            else self._byte_by_byte(mask_col)
        )
        return df.join(lookup_df, list(TENANT), "left").select(
            *df.columns, F.expr(ids_sql).alias(name)
        )

    def _byte_by_byte(self, mask_col: str) -> tuple[DataFrame, str]:
        """Return a lookup table of ids by byte position and value, and the SQL that decodes a mask with it."""
        lookup_exprs = []
        for index, position in enumerate(range(0, self.capacity, 8)):
            byte_sql = f"int(shiftright({mask_col}.{self.words[position // WORD_BITS]}, {position % WORD_BITS}) & 255)"
            lookup_exprs.append(
                f"coalesce(get(id_lists, {256 * index} + {byte_sql}), {EMPTY_IDS_SQL})"
            )
        lookup_df = self._id_lists(
            lambda ids: [
                subset for chunk in _chunks(ids, 8) for subset in _subsets(chunk)
            ]
        )
        return lookup_df, f"concat({', '.join(lookup_exprs)})"

    def _bit_by_bit(self, mask_col: str) -> tuple[DataFrame, str]:
        """Return a lookup table of ids by mask word, and the SQL that selects the ids whose bit is set."""
        words_sql = ", ".join(f"{mask_col}.{word}" for word in self.words)
        filter_sql = f"(word, ids) -> IF(word = 0, {EMPTY_IDS_SQL}, filter(ids, (id, n) -> getbit(word, n) = 1))"
        ids_sql = f"coalesce(flatten(zip_with(array({words_sql}), id_lists, {filter_sql})), {EMPTY_IDS_SQL})"
        return self._id_lists(lambda ids: _chunks(ids, WORD_BITS)), ids_sql

    def _id_lists(
        self, build_lists: Callable[[list[int]], list[list[int]]]
    ) -> DataFrame:
        rows = [
            (*tenant, build_lists(list(conditions)))
            for tenant, conditions in self.rulebook.conditions.items()
        ]
        schema = "tpid bigint, eapid bigint, id_lists array<array<bigint>>"
        return F.broadcast(create_local_df(self.rulebook.spark, rows, schema))

    def _united(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys, *RECIPIENT).agg(
            self.union_agg(F.col("mask")).alias("mask")
        )

    def _mask_sql(self, conditions: Sequence[str]) -> str:
        fields = []
        for index, word in enumerate(self.words):
            word_conditions = conditions[index * WORD_BITS : (index + 1) * WORD_BITS]
            bit_exprs = [
                f"IF({condition}, {self.value([n])[0]}L, 0L)"
                for n, condition in enumerate(word_conditions)
            ]
            fields.append(f"'{word}', {' | '.join(bit_exprs) or '0L'}")
        return f"named_struct({', '.join(fields)})"


def _chunks(ids: list[int], size: int) -> list[list[int]]:
    return [ids[start : start + size] for start in range(0, len(ids), size)]


def _subsets(ids: Sequence[int]) -> list[list[int]]:
    """Return the power set of `ids`, with each subset indexed by its bitmask."""
    return [
        [id_ for bit, id_ in enumerate(ids) if mask >> bit & 1]
        for mask in range(2 ** len(ids))
    ]
