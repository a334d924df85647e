"""Detect spelling variants that split one place into several groups, since every analysis matches names exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, first, struct

from deedbook.functions.addresses import standard_words


def find_spelling_variants(
    records: DataFrame, columns: Sequence[str] = ("county", "district", "town")
) -> DataFrame:
    """Return each `spelling` that differs from a more frequent one only in case, accents, spacing or punctuation.

    Each row has the variant's `sale_count`, plus the most frequent equivalent in that column (`usual_spelling`)
    and its `usual_count`. Frequency ties go to the first spelling in code-point order.
    """
    spelling_counts = (
        records.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("sale_count"))
    )
    normalized_name = standard_words(col("spelling"))
    frequency_window = Window.partitionBy("column_name", "name").orderBy(
        desc("sale_count"), "spelling"
    )
    canonical = first(struct("spelling", "sale_count", "name")).over(frequency_window)
    # A filter directly on `name` would be pushed down below the aggregation and normalize the text of every sale.
    return (
        spelling_counts.withColumn("name", normalized_name)
        .withColumn("usual", canonical)
        .where("usual.name IS NOT NULL AND spelling <> usual.spelling")
        .selectExpr(
            *spelling_counts.columns,
            "usual.spelling AS usual_spelling",
            "usual.sale_count AS usual_count"
        )
    )
