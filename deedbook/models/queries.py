"""Entry points that train and apply each model on the sales history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.models.forecast import forecast_volumes
from deedbook.models.segments import segment_areas
from deedbook.models.tenure import estimate_tenure
from deedbook.models.valuation import value_sales
from deedbook.sources.datasets import read_sales

# By default, models are trained on the years before this one and evaluated on the rest.
HOLDOUT_YEAR = 2025


def sale_price_model(
    spark: SparkSession, data_dir: str, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Predict out-of-sample prices for the sales in the holdout period."""
    return value_sales(read_sales(spark, data_dir), holdout_year)


def unknown_tenure_model(
    spark: SparkSession, data_dir: str, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Estimate the leasehold probability for sales with unknown tenure and sales in the holdout period."""
    return estimate_tenure(read_sales(spark, data_dir), holdout_year)


def monthly_volume_forecast(
    spark: SparkSession, data_dir: str, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Forecast each county's monthly sales for the holdout year, alongside the actual counts."""
    return forecast_volumes(read_sales(spark, data_dir), holdout_year)


def postcode_area_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postcode areas into six market segments."""
    return segment_areas(read_sales(spark, data_dir))
