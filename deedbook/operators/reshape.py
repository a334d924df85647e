"""Operators for reshaping and combining DataFrames with different schemas."""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DataType, NumericType, StructType

from deedbook.functions.labels import timestamp_text
from deedbook.operators.ranking import with_position


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike one created from an empty list, it needs no Python worker."""
    return (
        spark.range(0, numPartitions=1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Select, order and cast columns to match `schema`. Only `optional` columns may be missing; they become null."""
    missing = [name for name in schema.names if name not in (*df.columns, *optional)]
    if missing:
        raise ValueError(f"The rows lack the columns {missing}")
    return df.to(schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def outer_join_all(dfs: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Full outer join DataFrames that have at most one row per key and share no non-key columns.

    Uses a single shuffle and supports both null join keys and an empty list of keys.
    """
    unioned_df = union_by_name(dfs)
    agg_exprs = [
        expr(f"max({name}) AS {name}")
        for name in unioned_df.columns
        if name not in keys
    ]
    return unioned_df.groupBy(*keys).agg(*agg_exprs)


def unpivot_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Unpivot sorted summary tables to one row per cell, so they can be stored or compared as one DataFrame.

    The output columns are `name_column`, `position`, `field`, `text_value` and `number_value`.
    """

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        cells = ", ".join(
            _cell_struct_sql(field.name, field.dataType)
            for field in table.schema
            if field.name != "position"
        )
        timestamps = {
            column: timestamp_text(col(column))
            for column, dtype in table.dtypes
            if dtype == "timestamp_ntz"
        }
        formatted_df = with_position(table).withColumns(timestamps)
        return formatted_df.select(
            lit(name).alias(name_column), "position", expr(f"inline(array({cells}))")
        )

    return union_by_name(unpivot_table(name, table) for name, table in tables.items())


def _cell_struct_sql(name: str, dtype: DataType) -> str:
    text, number = (
        ("NULL", f"`{name}`")
        if isinstance(dtype, NumericType)
        else (f"`{name}`", "NULL")
    )
    return f"struct('{name}' AS field, string({text}) AS text_value, double({number}) AS number_value)"
