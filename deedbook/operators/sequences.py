"""Skew-tolerant `row_number` and `lag` for data with hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from deedbook import settings
from deedbook.operators.joins import build_hot_key_predicate, null_safe_join
from deedbook.runtime.workspace import materialize


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    carried: Sequence[str],
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add a 1-based `sequence_number` per key and a `previous` struct of the preceding row's `carried` columns.

    Non-skewed keys use a plain window. Hot keys are range-partitioned into chunks that are numbered
    in parallel and then combined.

    `condense` merges duplicate rows, after which `order` must have no ties within a key. If it groups by
    columns that include the keys, the deduplication reuses the window's shuffle.
    """
    is_hot = build_hot_key_predicate(df, keys)
    non_skewed_df = df if is_hot is None else df.where(~is_hot)
    numbered_df = _with_sequence_columns(
        condense(non_skewed_df.repartition(*keys)), keys, order, carried
    )
    if is_hot is None:
        return numbered_df
    return numbered_df.unionByName(
        _with_sequence_columns_chunked(condense(df.where(is_hot)), keys, order, carried)
    )


def _with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    carried: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {
            "sequence_number": row_number().over(window),
            "previous": lag(struct(*carried)).over(window),
        }
    )


def _with_sequence_columns_chunked(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    carried: Sequence[str],
) -> DataFrame:
    num_chunks = settings.get_shuffle_partitions(df.sparkSession)
    chunk_keys = ["_stretch", *keys]
    chunked_df = (
        df.repartitionByRange(num_chunks, *keys, *order)
        .withColumn("_stretch", spark_partition_id())
        .repartitionById(num_chunks, "_stretch")
    )
    # Range boundaries are nondeterministic across evaluations, so materialize the chunks before reusing them.
    numbered_df = materialize(
        _with_sequence_columns(chunked_df, chunk_keys, order, carried), "stretches"
    )

    chunk_window = Window.partitionBy(*keys).orderBy("_stretch")
    offsets_df = (
        numbered_df.groupBy(*chunk_keys)
        .agg(
            count("*").alias("rows"),
            max_by(struct(*carried), "sequence_number").alias("last_row"),
        )
        .select(
            *chunk_keys,
            (F.sum("rows").over(chunk_window) - col("rows")).alias("_rows_before"),
            lag("last_row").over(chunk_window).alias("_row_before"),
        )
    )
    # Each boundary splits at most one key, so the broadcast has at most one row per hot key plus one per chunk.
    return null_safe_join(numbered_df, broadcast(offsets_df), chunk_keys).select(
        *df.columns,
        (col("_rows_before") + col("sequence_number"))
        .cast("int")
        .alias("sequence_number"),
        coalesce("previous", "_row_before").alias("previous"),
    )
