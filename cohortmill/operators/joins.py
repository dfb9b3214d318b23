"""Joins that broadcast a computed lookup table only if its measured size is within the threshold."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from cohortmill.runtime import collect_bounded, create_local_df, materialize

BROADCAST_ROWS_SETTING = "spark.cohortmill.broadcastRows"
BROADCAST_ROWS = 200_000
# Variable-length data also counts: a broadcast table may hold at most this many bytes times the row limit.
BYTES_PER_ROW = 128
# Salt buckets hold about 1 / MAX_PIECES of all rows. Hot keys need more than one, so this also bounds their number.
MAX_PIECES = 1 << 14
# Maximum number of 64-bit masks in a Bloom filter. At MAX_KEYS_PER_MASK, the false positive rate is about 50%.
MAX_MASKS = 1 << 20
KEYS_PER_MASK, MAX_KEYS_PER_MASK = 4, 32
BLOOM_BITS_PER_KEY = 3


class Lookup:
    """A lookup table with few rows per key, materialized and measured once for reuse across joins."""

    def __init__(self, table: DataFrame):
        self.table = materialize(table)
        self.rows, content_bytes = self.table.agg(
            F.count("*"), F.sum(_estimate_row_bytes(self.table))
        ).first()
        row_limit = int(
            table.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS))
        )
        self.is_small = (
            self.rows <= row_limit and (content_bytes or 0) <= row_limit * BYTES_PER_ROW
        )

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast hint if small, else a sort-merge hint. Does not handle hot keys."""
        return F.broadcast(self.table) if self.is_small else self.table.hint("merge")

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        salt: Column | None = None,
    ) -> DataFrame:
        """Join `df` to the lookup table (inner or left), salting hot keys to avoid skew.

        Unless the table is broadcast, rows are counted per key. A hot key's rows are spread over several salt
        buckets, and its lookup rows are replicated to each. The default salt is a hash of the whole row, so
        rows should be distinct. All other rows on both sides are shuffled once.
        """
        if self.is_small:
            return df.join(self.hinted(), list(keys), how)
        salt_col = unique_column_name(df, "_salt")
        salt = F.xxhash64(*df.columns) if salt is None else F.xxhash64(salt)
        # Cast to a common type so that equal keys have the same hash on both sides.
        key_schema = df.select(*keys).union(self.table.select(*keys)).schema
        key_hash = F.xxhash64(
            *[F.col(field.name).cast(field.dataType) for field in key_schema]
        )

        df = materialize(df)
        hot_keys = _find_hot_keys(df, key_hash)
        salted = _with_salt(df, key_hash, hot_keys, salt_col, lambda n: F.pmod(salt, n))
        replicated = _with_salt(
            self.table,
            key_hash,
            hot_keys,
            salt_col,
            lambda n: F.explode(F.sequence(F.lit(0), n - 1)),
        )
        return salted.join(replicated.hint("merge"), [*keys, salt_col], how).drop(
            salt_col
        )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    return Lookup(lookup_df).hinted()


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    return Lookup(lookup_df).join(df, keys, how)


def join_wide(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, left_semi or left_anti join on rows that are expensive to shuffle, such as full texts.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only rows
    that pass it are shuffled. Joins that keep unmatched rows read the rest in a second scan. If there are too
    many keys for a filter of `MAX_MASKS` masks, all rows are shuffled. All strategies return the same result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot join wide rows by {how}")
    if (
        df.schema[key].dataType.simpleString()
        != lookup_df.schema[key].dataType.simpleString()
    ):
        raise TypeError(
            f"{key} needs the same type on both sides, or equal keys would not hash alike"
        )
    lookup = Lookup(lookup_df)
    if lookup.is_small or lookup.rows > MAX_MASKS * MAX_KEYS_PER_MASK:
        return df.join(lookup.hinted(), key, how)
    candidates, unmatched = _split_by_bloom_filter(df, lookup, key)
    joined = candidates.join(lookup.hinted(), key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash and salt bucket count of each key that needs multiple buckets (under `MAX_PIECES` rows)."""
    rows_per_bucket = df.count() // MAX_PIECES + 1
    num_buckets = F.ceil(F.count("*") / rows_per_bucket).cast("int").alias("pieces")
    hot_keys = (
        df.groupBy(key_hash.alias("key")).agg(num_buckets).filter(F.col("pieces") > 1)
    )
    return create_local_df(
        df.sparkSession,
        collect_bounded(hot_keys, MAX_PIECES, "hot keys"),
        hot_keys.schema,
    )


def _with_salt(
    df: DataFrame,
    key_hash: Column,
    hot: DataFrame,
    name: str,
    salt_fn: Callable[[Column], Column],
) -> DataFrame:
    """Add the salt column `name`, computed by `salt_fn` from the number of salt buckets for each row's key."""
    key_col = unique_column_name(df, "_key")
    buckets_col = unique_column_name(df, "_pieces")
    joined = df.join(
        F.broadcast(hot.toDF(key_col, buckets_col)), key_hash == F.col(key_col), "left"
    )
    return joined.withColumn(name, salt_fn(F.coalesce(buckets_col, F.lit(1)))).drop(
        key_col, buckets_col
    )


def _split_by_bloom_filter(
    df: DataFrame, lookup: Lookup, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in the lookup and rows whose key definitely is not."""
    block_col = unique_column_name(df, "_slot")
    mask_col = unique_column_name(df, "_mask")
    key_hash = F.xxhash64(key)
    block_index = F.shiftrightunsigned(key_hash, 32) % min(
        lookup.rows // KEYS_PER_MASK + 1, MAX_MASKS
    )
    one = F.lit(1).cast("bigint")
    key_bits = F.lit(0).cast("bigint")
    for i in range(BLOOM_BITS_PER_KEY):
        bit_position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        key_bits = key_bits.bitwiseOR(F.call_function("shiftleft", one, bit_position))

    bloom_filter = lookup.table.groupBy(block_index.alias(block_col)).agg(
        F.bit_or(key_bits).alias(mask_col)
    )
    joined = df.join(F.broadcast(bloom_filter), block_index == F.col(block_col), "left")
    might_contain = F.col(mask_col).bitwiseAND(key_bits).eqNullSafe(key_bits)
    return joined.filter(might_contain).drop(block_col, mask_col), joined.filter(
        ~might_contain
    ).drop(block_col, mask_col)


def _estimate_row_bytes(table: DataFrame) -> Column:
    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    columns = [
        table[field.name]
        for field in table.schema
        if isinstance(field.dataType, variable_length_types)
    ]
    return F.octet_length(
        F.concat_ws("", *[column.cast("string") for column in columns])
    )
