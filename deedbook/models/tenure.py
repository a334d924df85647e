"""Leasehold probability model, based on the leasehold share of similar properties nearby."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, when

from deedbook.functions.sales import (
    NORMALISED_PLACE_COLUMNS,
    start_of_year,
    with_normalised_places,
)
from deedbook.operators.shrinkage import with_shrunken_mean

# A flat number (SAON) predicts most cases and is a proxy for a missing property type. Location explains the rest.
_HIERARCHY = ("kind", *NORMALISED_PLACE_COLUMNS)
_PROPERTY_KIND_SQL = "concat(if(saon <> '' AND saon <> 'NULL', 'part of ', 'whole '), coalesce(upper(property_type), ''))"
_PRIOR_WEIGHT = 20.0


def estimate_tenure(sales: DataFrame, holdout_year: int) -> DataFrame:
    """Train on sales with known tenure before `holdout_year` and score all other sales.

    `role` is `test` for scored sales with known tenure, which can be used for evaluation, and `unknown` otherwise.
    """
    features_df = with_normalised_places(sales).withColumn(
        "kind", expr(_PROPERTY_KIND_SQL)
    )
    has_known_tenure = col("duration").isin("F", "L")
    is_training = has_known_tenure & (
        col("date_of_transfer") < start_of_year(holdout_year)
    )

    training_stats = (
        features_df.where(is_training)
        .groupBy(*_HIERARCHY)
        .agg(
            count("*").alias("weight"), count_if(col("duration") == "L").alias("total")
        )
    )
    scoring_df = features_df.where(~is_training.eqNullSafe(True))
    return with_shrunken_mean(
        scoring_df, training_stats, _HIERARCHY, _PRIOR_WEIGHT
    ).select(
        "transaction_id",
        "date_of_transfer",
        "property_type",
        "duration",
        when(has_known_tenure, "test").otherwise("unknown").alias("role"),
        col("estimate").alias("leasehold_probability"),
    )
