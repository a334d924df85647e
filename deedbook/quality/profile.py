"""Column-level profiling of sales DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, when

from deedbook.operators.joins import null_safe_join
from deedbook.schema import PROPERTY_TYPE_LABELS, TENURE_LABELS

KNOWN_CODES = {
    "property_type": [*PROPERTY_TYPE_LABELS],
    "new_build": ["Y", "N"],
    "duration": [*TENURE_LABELS],
}


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, data type, nullability and non-null count."""
    descriptions = (
        f"struct({position} AS position, '{field.name}' AS column_name, "
        f"'{field.dataType.simpleString()}' AS data_type, {field.nullable} AS nullable, "
        f"count({field.name}) AS filled_rows)"
        for position, field in enumerate(df.schema, start=1)
    )
    return df.selectExpr(f"array({', '.join(descriptions)}) AS described").select(
        inline("described")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact counts of its null, distinct, empty, padded and unknown values.

    A single scan computes each column's value counts, and all metrics are derived from those counts.
    """
    exploded_df = df.selectExpr(
        f"posexplode(array({', '.join(f'string({name})' for name in df.columns)}))"
    )
    counts_df = (
        exploded_df.toDF("column_index", "value")
        .groupBy("column_index", "value")
        .agg(count("*").alias("n"))
    )

    value = col("value")
    is_unknown = lit(False)
    for index, name in enumerate(df.columns):
        if name in KNOWN_CODES:
            is_unknown |= (col("column_index") == index) & ~value.isin(
                KNOWN_CODES[name]
            )
    metrics_df = counts_df.groupBy("column_index").agg(
        expr("sum(n) FILTER (WHERE value IS NULL) AS nulls"),
        expr("count(value) AS different"),
        expr("sum(n) FILTER (WHERE value = '') AS empty"),
        expr(
            "sum(n) FILTER (WHERE startswith(value, ' ') OR endswith(value, ' ')) AS padded"
        ),
        expr("max(length(value)) AS longest"),
        F.sum(when(is_unknown, col("n"))).alias("unknown"),
    )

    metadata_sql = ", ".join(
        f"({index}, '{name}', {dtype == 'string'}, {name in KNOWN_CODES})"
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    metadata_df = df.sparkSession.sql(
        f"VALUES {metadata_sql} AS kinds(column_index, column_name, is_text, is_coded)"
    )
    return null_safe_join(metadata_df, metrics_df, ["column_index"], "left").selectExpr(
        "column_name",
        "zeroifnull(nulls) AS null_count",
        "zeroifnull(different) AS distinct_count",
        "if(is_text, zeroifnull(empty), NULL) AS empty_count",
        "if(is_text, zeroifnull(padded), NULL) AS padded_count",
        "if(is_text, longest, NULL) AS max_length",
        "if(is_coded, zeroifnull(unknown), NULL) AS unknown_count",
    )
