"""Top-k, row numbering and latest-record operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
)

# Maps the output label for each end of a price ranking to whether it is the most expensive end.
SIDES = {"most": True, "least": False}


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows by `order`, with a leading 1-based `position` column.

    Each task keeps only its local top `k`, so there is no full sort and the window processes only `k` rows.
    """
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def with_position(sorted_df: DataFrame) -> DataFrame:
    """Add a leading `position` column with the row order of a sorted DataFrame, unless it already has one.

    Intended for aggregated tables that are written to a single report file, not for row-level sales.
    """
    if "position" in sorted_df.columns:
        return sorted_df
    position = row_number().over(Window.orderBy("_arrival"))
    indexed_df = sorted_df.withColumn("_arrival", monotonically_increasing_id())
    return indexed_df.select(position.alias("position"), *sorted_df.columns)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Column
) -> DataFrame:
    """Return the row with the highest `version` per key. Each task shuffles only its latest row for each key."""
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(max_by(values, version).alias("latest"))
        .select(*keys, "latest.*")
    )
