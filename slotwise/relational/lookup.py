"""Skew-aware joins between a large DataFrame and a lookup table with one row per key."""

import operator
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from slotwise.relational.routes import PartitionRouter
from slotwise.session import shuffle_partitions
from slotwise.storage import checkpoint

BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_VALUE = 8
_BYTES_PER_ROW = 16
_SHARES_PER_PARTITION = 4
# Maximum Bloom filter size in 64-bit words. With ten million keys, the false positive rate is 2%.
_SIEVE_WORDS = 2**21
_KEYS_PER_WORD = 4
# Above this many keys, the false positive rate exceeds 25% and the Bloom filter is not worth its cost.
_MOST_SIFTED_KEYS = 45_000_000
_MOST_LISTED_KEYS = 256


def measure_size_bytes(table: DataFrame) -> int:
    """Measure a table's in-memory size by scanning its rows. Estimates from compressed files can be far too low."""
    variable_width_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    byte_lengths = (
        F.coalesce(F.octet_length(table[field.name].cast("string")), F.lit(0))
        for field in table.schema
        if isinstance(field.dataType, variable_width_types)
    )
    fixed_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_VALUE * len(table.columns)).cast(
        "long"
    )
    return table.agg(F.sum(sum(byte_lengths, fixed_bytes))).first()[0] or 0


def _fits_broadcast(size_bytes: int | None) -> bool:
    return size_bytes is not None and size_bytes <= BROADCAST_BYTES


def _allows_broadcasts(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled. If not, the lookup table is not broadcast either."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


class HotKeyCache:
    """A DataFrame's hot keys, computed lazily and cached for reuse across joins."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = keys

    @cached_property
    def hot(self) -> DataFrame:
        """The cached result of ``find_hot_keys``."""
        return find_hot_keys(self._rows, self._keys)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    at_most_bytes: int | None = None,
    census: DataFrame | HotKeyCache | None = None,
    selective: bool = False,
    all_keys: DataFrame | None = None,
    router: PartitionRouter | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, broadcasting the table if it is known to be small and salting hot keys otherwise.

    :param spread_by: columns of ``rows`` that distinguish rows with the same join key, used to compute the salt.
    :param how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    :param at_most_bytes: a known upper bound on the table's size. If it is missing or too large for a broadcast, the
        table is checkpointed and measured.
    :param census: a DataFrame with a similar key distribution to ``rows`` that is cheaper to count. Without one,
        salting evaluates ``rows`` twice, so expensive inputs should be checkpointed.
    :param selective: whether many rows may be unmatched. An inner or semi join then drops most of those with a Bloom
        filter before the shuffle.
    :param all_keys: one row for every possible key in ``rows``. The join is selective if the table has fewer than half
        of these keys.
    :param router: for an inner join whose result is written to partition directories. It is tried before salting.
    """
    if _allows_broadcasts(rows.sparkSession):
        if not _fits_broadcast(at_most_bytes):
            table = checkpoint(table)
            at_most_bytes = measure_size_bytes(table)
        if _fits_broadcast(at_most_bytes):
            return rows.join(F.broadcast(table), list(keys), how)
    if router is not None and (routed_df := router.join(rows, table)) is not None:
        return routed_df
    if not isinstance(census, HotKeyCache):
        census = HotKeyCache(rows if census is None else census, keys)
    if (selective or all_keys is not None) and how in ("inner", "left_semi"):
        key_count = table.count()
        if key_count <= _MOST_SIFTED_KEYS and (
            selective or 2 * key_count < all_keys.count()
        ):
            rows = bloom_prefilter(rows, table, keys)
    # A shuffle hash join avoids sorting the rows, but holds each partition of the lookup table in memory.
    use_hash_join = at_most_bytes is not None and _fits_broadcast(
        at_most_bytes // shuffle_partitions(rows.sparkSession)
    )
    return _salted_join(
        rows,
        table,
        census.hot,
        list(keys),
        spread_by,
        how,
        "shuffle_hash" if use_hash_join else "merge",
    )


def key_pushdown_filter(table: DataFrame, key: str) -> Column:
    """Build a pushdown predicate for file skipping that matches all of the table's key values, and possibly others."""
    distinct_keys_df = table.select(key).dropna().distinct()
    key_values = [row[0] for row in distinct_keys_df.take(_MOST_LISTED_KEYS + 1)]
    if len(key_values) <= _MOST_LISTED_KEYS:
        return F.col(key).isin(key_values)
    return F.col(key).between(*distinct_keys_df.agg(F.min(key), F.max(key)).first())


def bloom_prefilter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], key_count: int | None = None
) -> DataFrame:
    """Return all rows whose key is in the table, plus some false positives, without shuffling the rows.

    Uses a blocked Bloom filter stored as a DataFrame: each key sets two bits of one word. Its size is bounded, so it
    can be broadcast however large the table is. Spark injects its own runtime Bloom filter only for very small tables.

    :param key_count: the number of keys in the table. If provided, a smaller filter is used for small key sets.
    """
    num_words = (
        _SIEVE_WORDS
        if key_count is None
        else min(key_count // _KEYS_PER_WORD + 1, _SIEVE_WORDS)
    )
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(table.schema[key].dataType) for key in keys)
    )
    first_bit, second_bit = (
        F.expr(f"shiftleft(1L, int(shiftright(_fingerprint, {offset}) & 63))")
        for offset in (40, 50)
    )
    bloom_cols = {
        "_word": F.pmod("_fingerprint", F.lit(num_words)),
        "_bits": first_bit.bitwiseOR(second_bit),
    }

    def add_bloom_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_fingerprint", key_hash).withColumns(bloom_cols)

    bloom_filter_df = (
        add_bloom_columns(table).groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    )
    filtered_df = (
        add_bloom_columns(rows)
        .join(F.broadcast(bloom_filter_df), "_word")
        .where("_set & _bits = _bits")
    )
    return filtered_df.drop("_fingerprint", "_word", "_bits", "_set")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds the target shard size, with the number of ``_shards`` each needs.

    The target shard count is a fixed multiple of the shuffle partition count. There are always fewer hot keys than
    that, regardless of data size.
    """
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    row_fraction = F.col("_rows") / counts_df.agg(F.sum("_rows")).scalar()
    target_shard_count = _SHARES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    shard_counts_df = counts_df.select(
        *keys, F.ceil(row_fraction * target_shard_count).alias("_shards")
    )
    return checkpoint(shard_counts_df.where(F.col("_shards") > 1))


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    hot_keys_df: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str,
    hint: str,
) -> DataFrame:
    """Join on salted keys, distributing each hot key's rows across shards and replicating its lookup row per shard.

    The salt is a hash rather than a random number, so a retried task sends every row to the same partition. Rows with
    a null join key never match and are distributed across all partitions.
    """
    num_shards = F.coalesce("_shards", F.lit(1))
    row_hash = F.xxhash64(*spread_by)
    has_null_key = reduce(operator.or_, (F.col(key).isNull() for key in keys))
    salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_shards))
    all_salts = F.explode(F.sequence(F.lit(0), num_shards - 1))

    salted_df = (
        rows.join(F.broadcast(hot_keys_df), keys, "left")
        .withColumn("_shard", salt)
        .drop("_shards")
    )
    replicated_df = (
        table.join(F.broadcast(hot_keys_df), keys, "left")
        .withColumn("_shard", all_salts)
        .drop("_shards")
    )
    return salted_df.join(replicated_df.hint(hint), [*keys, "_shard"], how).drop(
        "_shard"
    )
