"""Hierarchical shrinkage: the less data a group has, the more its mean shrinks towards its parent's."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit, zeroifnull

from deedbook.operators.joins import lookup_join
from deedbook.runtime.workspace import materialize


def with_shrunken_mean(
    df: DataFrame,
    observations: DataFrame,
    hierarchy: Sequence[str],
    prior_weight: float,
) -> DataFrame:
    """Add an `estimate` column with the shrunken mean of each row's finest group in `hierarchy` (coarse to fine).

    `observations` must have the hierarchy columns, a `weight` and a weighted `total`. At each level the parent's
    estimate acts as a prior with weight `prior_weight`, so an unseen group inherits it unchanged.
    Returns an empty DataFrame if there are no observations to estimate from.
    """
    depth = sum(1 - grouping(name) for name in hierarchy)
    sums = [F.sum("weight").alias("_weight"), F.sum("total").alias("_total")]
    rollup_df = materialize(
        observations.rollup(*hierarchy).agg(depth.alias("depth"), *sums), "evidence"
    )

    overall = (
        rollup_df.where("depth = 0")
        .selectExpr("try_divide(_total, _weight) AS mean")
        .first()
    )
    if overall is None or overall.mean is None:
        return df.withColumn("estimate", lit(None).cast("double")).where("false")

    df = df.withColumn("estimate", lit(overall.mean))
    posterior = (zeroifnull("_total") + prior_weight * col("estimate")) / (
        zeroifnull("_weight") + prior_weight
    )
    for level in range(1, len(hierarchy) + 1):
        keys = hierarchy[:level]
        level_totals_df = rollup_df.where(col("depth") == level).select(
            *keys, "_weight", "_total"
        )
        df = (
            lookup_join(df, level_totals_df, keys, "left")
            .withColumn("estimate", posterior)
            .drop("_weight", "_total")
        )
    return df
