"""Helpers for handling null and duplicate ids, and for sampling by id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from deedbook.operators.joins import lookup_join
from deedbook.runtime.workspace import materialize


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null `key`.

    Rows with a null id cannot be referenced and are dropped. Among rows that share an id, one is chosen
    deterministically. If the ids are already unique, only the id column is shuffled.
    """
    df = df.where(col(key).isNotNull())
    duplicate_ids = (
        df.groupBy(key).agg(count("*").alias("_rows")).where("_rows > 1").select(key)
    )
    if duplicate_ids.count() == 0:
        return df
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    duplicate_rows = lookup_join(df, duplicate_ids, [key], "semi").select(
        key, struct("*").alias("_row")
    )
    deduplicated = duplicate_rows.groupBy(key).agg(
        max_by("_row", xxhash64(to_json("_row"))).alias("_row")
    )
    return lookup_join(df, duplicate_ids, [key], "anti").union(
        deduplicated.select("_row.*")
    )


def sample_by_id(df: DataFrame, key: str, sample_size: int, seed: int = 0) -> DataFrame:
    """Sample up to `sample_size` rows of a materialized DataFrame, taking those whose unique `key` hashes lowest.

    The scan filters down to about twice the sample size, so the task that applies the limit receives few rows.
    """
    hash_bucket = pmod(xxhash64(key, lit(seed)), lit(max(df.count(), 1)))
    return (
        df.where(hash_bucket < 2 * sample_size + 100)
        .orderBy(hash_bucket, key)
        .limit(sample_size)
    )
