"""Entry points that run the market analyses on the sales history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.market import (
    comparables,
    estimates,
    indices,
    lookups,
    outliers,
    places,
    resales,
    trends,
)
from deedbook.runtime.workspace import create_scratch_folder
from deedbook.sources.datasets import read_dataset, read_sales


def year_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume, mean and median price, with month-over-month and year-over-year changes."""
    return trends.compute_year_month_trend(read_sales(spark, data_dir))


def yearly_district_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's most and least expensive districts, with their prior-year ranks."""
    return trends.compute_yearly_rankings(read_sales(spark, data_dir))


def rolling_district_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's volume and exact median price over the trailing twelve months."""
    return trends.compute_rolling_median(read_sales(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down table of volume, mean and exact median price, from the grand total to postcode areas."""
    return places.build_geography_rollup(read_sales(spark, data_dir))


def district_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, median price, leasehold share, new-build premium and outlier rate per district."""
    return places.district_scorecard(read_sales(spark, data_dir))


def report_dashboard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the report and dashboard rankings by showing each district's metrics under both sets of rules."""
    return places.reconcile_rankings(read_sales(spark, data_dir))


def like_for_like_new_build_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the new-build premium over existing homes of the same type, year and postcode area."""
    return places.compute_like_for_like_premium(read_sales(spark, data_dir))


def top_sales_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-priced sales per county and year, including ties."""
    return places.top_sales_per_county(read_sales(spark, data_dir))


def local_outlier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that are price outliers within their district, property type and year."""
    return outliers.find_local_outliers(read_sales(spark, data_dir))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean price per county and property type by trimming outliers until none remain."""
    return outliers.trim_outliers(read_sales(spark, data_dir))


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sale with the previous sale of the same address."""
    return resales.build_resale_pairs(read_sales(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five valuation comparables per sale: nearby sales of the same type in the preceding year."""
    return comparables.comparable_sales(read_sales(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a yearly price index per county from resales of the same address."""
    return indices.build_repeat_sales_index(read_sales(spark, data_dir))


def indexed_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each address's current value from its latest sale price and its county's repeat-sales index."""
    sales = read_sales(spark, data_dir)
    return indices.estimate_indexed_values(
        sales, indices.build_repeat_sales_index(sales)
    )


def mix_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly price index that controls for changes in the mix of properties sold."""
    return indices.build_mix_adjusted_index(read_sales(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price quartiles, median and 99th percentile per year and property type."""
    return estimates.estimate_quantiles(read_sales(spark, data_dir))


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct addresses sold in each county, by year and overall."""
    return estimates.estimate_distinct_addresses(read_sales(spark, data_dir))


def approx_median_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a price summary per county and month, then estimate rolled-up medians from the summaries alone."""
    path = f"{create_scratch_folder(spark, 'estimates')}/summaries"
    estimates.write_price_summaries(read_sales(spark, data_dir), path)
    return estimates.medians_from_summaries(estimates.read_price_summaries(spark, path))


def filtered_sales_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and price statistics of the sales matching each saved filter."""
    return lookups.aggregate_by_filters(
        read_sales(spark, data_dir), read_dataset(spark, data_dir, "saved_filters")
    )
