"""Report analyses, chart datasets and exports for the sales history in a data directory.

These exports write to scratch space and return the written data. To keep the files, use
`deedbook.plans.reporting`, or pass your own path to `write_csv` or `write_json`.
"""

from pyspark.sql import DataFrame, SparkSession

from deedbook.operators.reshape import unpivot_tables
from deedbook.report import analyses, outputs
from deedbook.report.analyses import (
    COUNTY_RANKING,
    DISTRICT_RANKING,
    POSTCODE_AREA_RANKING,
)
from deedbook.runtime.workspace import create_scratch_folder
from deedbook.sources.datasets import read_sales


def core_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the sale count, date range, and price min, max, mean, median and standard deviation."""
    return analyses.core_stats(read_sales(spark, data_dir))


def by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count, mean and exact median price per property type."""
    return analyses.by_property_type(read_sales(spark, data_dir))


def county_most_expensive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most expensive counties by mean price, among those with at least 30 sales."""
    return analyses.rank_places(
        read_sales(spark, data_dir), COUNTY_RANKING, dearest=True
    )


def county_least_expensive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 cheapest counties by mean price, among those with at least 30 sales."""
    return analyses.rank_places(
        read_sales(spark, data_dir), COUNTY_RANKING, dearest=False
    )


def district_most_expensive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most expensive districts by mean price, among those with at least 15 sales."""
    return analyses.rank_places(
        read_sales(spark, data_dir), DISTRICT_RANKING, dearest=True
    )


def district_least_expensive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 cheapest districts by mean price, among those with at least 15 sales."""
    return analyses.rank_places(
        read_sales(spark, data_dir), DISTRICT_RANKING, dearest=False
    )


def postcode_area_most_expensive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most expensive postcode areas by mean price, among those with at least 15 sales."""
    return analyses.rank_places(
        read_sales(spark, data_dir), POSTCODE_AREA_RANKING, dearest=True
    )


def postcode_area_least_expensive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 cheapest postcode areas by mean price, among those with at least 15 sales."""
    return analyses.rank_places(
        read_sales(spark, data_dir), POSTCODE_AREA_RANKING, dearest=False
    )


def tenure_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count and mean price per tenure code."""
    return analyses.tenure_overall(read_sales(spark, data_dir))


def leasehold_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of leasehold sales per property type."""
    return analyses.leasehold_share(read_sales(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count, mean and median price by month of the year, with month-over-month price changes."""
    return analyses.monthly_trend(read_sales(spark, data_dir))


def new_build_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage premium of new builds over existing homes per property type, using rounded means."""
    return analyses.new_build_premium(read_sales(spark, data_dir))


def most_expensive_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most expensive individual sales."""
    return analyses.most_expensive_sales(read_sales(spark, data_dir))


def cheapest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 cheapest individual sales, excluding those at a nominal price."""
    return analyses.cheapest_sales(read_sales(spark, data_dir))


def iqr_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale, flagged if its price is outside the IQR bounds of its property type."""
    return analyses.flag_outliers(read_sales(spark, data_dir))


def iqr_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of price outliers per property type."""
    return analyses.outlier_rates(read_sales(spark, data_dir))


def _export_path(spark: SparkSession, file_name: str) -> str:
    return f"{create_scratch_folder(spark, 'export')}/{file_name}"
