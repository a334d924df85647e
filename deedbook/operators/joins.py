"""Null-safe joins that handle skewed join keys."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from deedbook import settings
from deedbook.runtime.workspace import ScratchSpace

# Any key outside this many most frequent keys accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
# Expected sample rows for a key at the hot key threshold, enough that a key twice that size is almost never missed.
_SAMPLE_ROWS_AT_THRESHOLD = 200
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8
# When a Bloom filter is an option, only broadcast lookups up to this fraction of the broadcast threshold.
_BLOOM_FILTER_THRESHOLD_RATIO = 0.25
# This many keys per word keeps the false positive rate under 2%. The rate rises once the filter hits its maximum size.
_BLOOM_KEYS_PER_WORD = 6
_MAX_BLOOM_WORDS = 1 << 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named keys using null-safe equality."""
    aliases = {key: _unique_column_name(left, f"right_{key}") for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def can_broadcast(df: DataFrame, threshold_ratio: float = 1) -> bool:
    """Return whether a flat DataFrame's measured size, including string and binary data, allows broadcasting it."""
    fixed_bytes = _BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)
    length_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    size_bytes = df.selectExpr(
        f"coalesce(sum({' + '.join([f'{fixed_bytes}L', *length_exprs])}), 0)"
    ).first()[0]
    return size_bytes <= threshold_ratio * settings.BROADCAST_BYTES.get(df.sparkSession)


def needs_bloom_filter(lookup: DataFrame) -> bool:
    """Return whether `lookup` is too large for `bloom_filter_join` to broadcast directly."""
    return not can_broadcast(lookup, _BLOOM_FILTER_THRESHOLD_RATIO)


def build_hot_key_predicate(
    df: DataFrame,
    keys: Sequence[str],
    threshold: settings.IntSetting = settings.HOT_KEY_ROWS,
) -> Column | None:
    """Return a predicate matching the keys with too many rows for one task, or None if there are none.

    Row counts are estimated from sampled key hashes, so the shuffle is minimal. The estimate only selects
    the execution strategy for each key: every row is processed, and the result is the same either way.
    """
    max_rows = threshold.get(df.sparkSession)
    fraction = _SAMPLE_ROWS_AT_THRESHOLD / max(max_rows, _SAMPLE_ROWS_AT_THRESHOLD)
    key_hash = xxhash64(*keys)
    hot_keys = (
        df.sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
        .where(col("count") > max_rows * fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with one or very few rows per key.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled and hot keys are
    salted. The lookup is read twice, so pass a stored or materialized DataFrame.
    """
    if can_broadcast(lookup):
        return null_safe_join(df, broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` as a sort-merge join, salting hot keys and replicating their lookup rows for each salt."""
    lookup = lookup.hint("merge")
    is_hot_key = build_hot_key_predicate(df, keys)
    if is_hot_key is None:
        return null_safe_join(df, lookup, keys, how)

    # Salt by input partition ID: it spreads even exact duplicates and is stable across task retries.
    num_salts = when(
        is_hot_key, settings.get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salt_column = _unique_column_name(df, "salt")
    salted_df = df.withColumn(salt_column, pmod(spark_partition_id(), num_salts))
    salted_lookup = lookup.withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(salted_df, salted_lookup, [*keys, salt_column], how).drop(
        salt_column
    )


def bloom_filter_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Perform a `lookup_join` optimised for few matching rows. Join key types must be the same on both sides.

    Instead of a large lookup, this broadcasts a bounded-size Bloom filter in which each key sets four bits of
    one word. Only rows that pass the filter are shuffled and joined. A left or anti join reads `df` twice.
    Detecting hot keys among the passing rows takes one more read, unless `scratch` is provided to store them.
    """
    if not needs_bloom_filter(lookup):
        return null_safe_join(df, broadcast(lookup), keys, how)
    num_words = min(lookup.count() // _BLOOM_KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)
    hash_column, word_column, bits_column = (
        _unique_column_name(df, name) for name in ("key_hash", "word", "bits")
    )

    def with_hash_columns(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn(hash_column, xxhash64(*keys)).withColumn(
            word_column, pmod(hash_column, lit(num_words))
        )

    bloom_filter = (
        with_hash_columns(lookup.select(*keys))
        .groupBy(word_column)
        .agg(expr(f"bit_or({bloom_mask_sql(hash_column)}) AS {bits_column}"))
    )
    probed = with_hash_columns(df).join(broadcast(bloom_filter), word_column, "left")
    might_match = expr(bloom_might_contain_sql(hash_column, bits_column))
    candidates = probed.where(might_match).select(df.columns)
    joined = salted_join(
        candidates if scratch is None else scratch.store(candidates), lookup, keys, how
    )
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(
        probed.where(~might_match).select(df.columns), allowMissingColumns=True
    )


def bloom_mask_sql(key_hash: str) -> str:
    """Return SQL for the bitmask that a key with this hash sets in its Bloom filter word."""
    return " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )


def bloom_might_contain_sql(key_hash: str, bits: str) -> str:
    """Return SQL that tests whether the word `bits` contains the key's full bitmask. A null word counts as empty."""
    return f"(({bloom_mask_sql(key_hash)}) & ~coalesce({bits}, 0)) = 0"


def _unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for prefix_length in count(1)
        if (name := "_" * prefix_length + base_name.lower()) not in existing_names
    )
