"""Write Parquet clustered by lookup columns, and build pushdown predicates for data skipping."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit, spark_partition_id

_MIN_ROWS_PER_FILE = 25_000
# Each task sorts its file's rows in memory, at roughly 400 bytes per sale.
_MAX_ROWS_PER_FILE = 500_000
# Data skipping works per row group, so smaller tables use smaller row groups to reach roughly this count.
_TARGET_ROW_GROUPS = 400
_MIN_ROW_GROUP_ROWS = 500
_MAX_ROW_GROUP_BYTES = 32 * 1024 * 1024
_MAX_PUSHDOWN_VALUES = 400


def build_clustered_writer(
    df: DataFrame, sort_columns: Sequence[str], row_count: int
) -> DataFrameWriter:
    """Build a writer that sorts rows across all files, using the approximate `row_count` to size the files."""
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_FILE
    )
    # Use the input partition ID as the last range key, so even exact duplicates are distributed across tasks.
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        max(parallelism, row_count // _MAX_ROWS_PER_FILE + 1), *sort_columns, "_origin"
    )
    row_group_rows = min(
        max(row_count // _TARGET_ROW_GROUPS, _MIN_ROW_GROUP_ROWS), _MAX_ROWS_PER_FILE
    )
    options = {
        "parquet.block.size": _MAX_ROW_GROUP_BYTES,
        "parquet.block.row.count.limit": row_group_rows,
    }
    return (
        partitioned_df.drop("_origin")
        .sortWithinPartitions(*sort_columns)
        .write.options(**options)
    )


def build_pushdown_predicate(df: DataFrame, column_name: str) -> Column:
    """Build a pushdown predicate that matches every value of `column_name` in `df`, including null.

    Parquet can skip data on each ORed equality, but only on the min/max range of an IN list. Above
    `_MAX_PUSHDOWN_VALUES` the predicate is always true, so the caller must still join or group for an exact result.
    """
    values = [
        row[0]
        for row in df.select(column_name).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(values) > _MAX_PUSHDOWN_VALUES:
        return lit(True)
    column = col(column_name)
    predicates = [column.eqNullSafe(value) for value in values] or [lit(False)]
    while len(predicates) > 1:
        predicates = [
            pair[0] | pair[1] if len(pair) == 2 else pair[0]
            for pair in batched(predicates, 2)
        ]
    return predicates[0]
