"""Report analyses on the 18-column sales dataset.

Every row counts as a sale, regardless of duplicates or record status, and null keys form their own group.
Means are rounded half-even to the nearest penny, medians are exact, and nulls sort first in both directions.
Ties are broken deterministically, so results never depend on input order.

Analyses built on `totals` or `price_counts` also accept a finer-grained aggregate of the same kind as `sales`.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    desc_nulls_first,
    lag,
    row_number,
)

from deedbook.functions.rounding import (
    mean,
    percent_change,
    percentage,
    round_half_even,
    rounded_mean,
)
from deedbook.functions.sales import with_year_month
from deedbook.operators.joins import lookup_join
from deedbook.operators.quantiles import (
    is_outlier,
    compute_medians,
    count_outliers,
    compute_iqr_bounds,
)
from deedbook.operators.ranking import top_k
from deedbook.operators.reshape import outer_join_all
from deedbook.operators.tallies import price_counts, totals
from deedbook.runtime.workspace import materialize
from deedbook.schema import NOMINAL_PRICE_THRESHOLD

TYPE_LABEL_COLUMN = "property_type_label"


class RankingSpec(NamedTuple):
    """Settings for ranking places by mean price: grouping column, minimum sample size and row limit."""

    place: str
    min_sales: int
    length: int


COUNTY_RANKING = RankingSpec("county", min_sales=30, length=10)
DISTRICT_RANKING = RankingSpec("district", min_sales=15, length=15)
POSTCODE_AREA_RANKING = RankingSpec("postcode_area", min_sales=15, length=15)

# Columns shown alongside the price in lists of individual sales.
SALE_DETAIL_COLUMNS = (
    "date_of_transfer",
    "postcode",
    TYPE_LABEL_COLUMN,
    "new_build",
    "duration",
    "town",
    "district",
    "county",
)
EXTREME_SALES_LIMIT = 20
DATE_RANGE_AGGREGATES = {
    "date_min": "min(date_of_transfer)",
    "date_max": "max(date_of_transfer)",
}
_PRICE_RANGE_AGGREGATES = ("min(price) AS price_min", "max(price) AS price_max")


def price_summary(sales: DataFrame, *keys: str) -> DataFrame:
    """Return the `count`, `avg_price` and `median_price` of each group."""
    summary = compute_medians(price_counts(sales, *keys), keys)
    return summary.select(
        *keys, "count", rounded_mean().alias("avg_price"), "median_price"
    )


def mean_prices(sales: DataFrame, *keys: str) -> DataFrame:
    """Return the `count` and `avg_price` of each group."""
    return totals(sales, *keys).select(
        *keys, "count", rounded_mean().alias("avg_price")
    )


def core_stats(sales: DataFrame) -> DataFrame:
    """Return one row with the sale count, date range, and price min, max, mean, median and standard deviation."""
    date_exprs = (f"{sql} AS {name}" for name, sql in DATE_RANGE_AGGREGATES.items())
    stats = sales.selectExpr(
        "count(*) AS total_transactions",
        *date_exprs,
        *_PRICE_RANGE_AGGREGATES,
        "stddev_samp(price) AS std",
    )
    return _compute_core_stats(sales, stats)


def core_stats_from_aggregates(
    totals_with_dates: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute `core_stats` from precomputed `totals` (including `DATE_RANGE_AGGREGATES`) and `price_counts`."""
    count_and_dates = totals_with_dates.selectExpr(
        "coalesce(sum(count), 0) AS total_transactions",
        "min(date_min) AS date_min",
        "max(date_max) AS date_max",
    )
    # Sum squared deviations from the mean; using squares of the raw prices would cause catastrophic cancellation.
    non_null_count_sql = "sum(if(price IS NULL, 0, n))"
    mean_price = prices.selectExpr(
        f"try_divide(sum(double(price) * n), {non_null_count_sql})"
    ).scalar()
    stddev_sql = f"sqrt(try_divide(sum(n * pow(price - centre, 2)), {non_null_count_sql} - 1)) AS std"
    return _compute_core_stats(
        prices,
        count_and_dates,
        prices.withColumn("centre", mean_price).selectExpr(
            *_PRICE_RANGE_AGGREGATES, stddev_sql
        ),
    )


def _compute_core_stats(sales: DataFrame, *partial_stats: DataFrame) -> DataFrame:
    mean_and_median = price_summary(sales).selectExpr(
        "avg_price AS price_mean", "median_price AS price_median"
    )
    output_columns = (
        "total_transactions",
        *DATE_RANGE_AGGREGATES,
        "price_min",
        "price_max",
        *mean_and_median.columns,
    )
    return outer_join_all([*partial_stats, mean_and_median]).select(
        *output_columns, round_half_even(col("std"), 2).alias("price_std")
    )


def by_property_type(sales: DataFrame) -> DataFrame:
    """Return the sale count, mean and median price per property type, ordered by count descending."""
    return price_summary(sales, "property_type", TYPE_LABEL_COLUMN).orderBy(
        desc("count"), "property_type"
    )


def price_order(price_column: str, dearest: bool) -> Column:
    """Return a sort expression for a price column: descending if `dearest`, otherwise ascending, with nulls first."""
    return desc_nulls_first(price_column) if dearest else asc_nulls_first(price_column)


def rank_places(sales: DataFrame, ranking: RankingSpec, dearest: bool) -> DataFrame:
    """Return the most or least expensive places by mean price, among those with at least `ranking.min_sales` sales."""
    eligible_places = mean_prices(sales, ranking.place).where(
        col("count") >= ranking.min_sales
    )
    return top_k(
        eligible_places,
        [price_order("avg_price", dearest), ranking.place],
        ranking.length,
    )


def tenure_overall(sales: DataFrame) -> DataFrame:
    """Return the sale count and mean price per tenure code."""
    return mean_prices(sales, "duration").orderBy("duration")


def leasehold_share(sales: DataFrame) -> DataFrame:
    """Return the percentage of leasehold sales per property type, highest first."""
    share = round_half_even(percentage("leasehold_count", "count"), 1)
    return (
        totals(sales, TYPE_LABEL_COLUMN)
        .select(
            TYPE_LABEL_COLUMN,
            col("count").alias("total"),
            "leasehold_count",
            share.alias("leasehold_pct"),
        )
        .orderBy(desc("leasehold_pct"), TYPE_LABEL_COLUMN)
    )


def monthly_trend(sales: DataFrame, by_year: bool = False) -> DataFrame:
    """Return the monthly sale count, mean and median price, with price changes from the previous month with sales.

    The same calendar month is aggregated across years unless `by_year` is set.
    """
    period_keys = ["year", "month"] if by_year else ["month"]
    # The unpartitioned window is safe: it has one row per calendar month, regardless of the number of sales.
    window = Window.orderBy(*period_keys)
    pct_changes = {
        f"{name}_mom_pct_change": round_half_even(
            percent_change(col(name), lag(name).over(window)), 2
        )
        for name in ("avg_price", "median_price")
    }
    return (
        price_summary(with_year_month(sales), *period_keys)
        .withColumns(pct_changes)
        .orderBy(*period_keys)
    )


def new_build_premium(sales: DataFrame) -> DataFrame:
    """Return the percentage premium of new builds over existing homes per property type, using rounded means."""
    premium = round_half_even(
        percent_change(col("avg_price_new"), col("avg_price_old")), 1
    )
    return (
        totals(sales, TYPE_LABEL_COLUMN)
        .select(
            TYPE_LABEL_COLUMN,
            rounded_mean("new_sum", "new_priced").alias("avg_price_new"),
            rounded_mean("existing_sum", "existing_priced").alias("avg_price_old"),
            "new_build_count",
            "existing_count",
        )
        .withColumn("new_build_premium_pct", premium)
        .orderBy(desc_nulls_first("new_build_premium_pct"), TYPE_LABEL_COLUMN)
    )


def unrounded_premium() -> Column:
    """Compute the new-build premium as a percentage from a row of `totals`, without any rounding."""
    return percent_change(
        mean("new_sum", "new_priced"), mean("existing_sum", "existing_priced")
    )


def most_expensive_sales(
    sales: DataFrame, limit: int = EXTREME_SALES_LIMIT
) -> DataFrame:
    """Return the most expensive individual sales, with null prices first."""
    return _get_extreme_sales(sales, True, limit)


def cheapest_sales(
    sales: DataFrame,
    limit: int = EXTREME_SALES_LIMIT,
    price_threshold: int = NOMINAL_PRICE_THRESHOLD,
) -> DataFrame:
    """Return the cheapest individual sales priced above `price_threshold`."""
    return _get_extreme_sales(sales.where(col("price") > price_threshold), False, limit)


def find_extreme_candidates(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Select candidates for the most and least expensive sales in one pass, using cutoffs from `price_counts`."""
    price = col("price")
    distinct_prices = prices.select("price").dropna().distinct()
    high_cutoff = (
        distinct_prices.orderBy(price.desc())
        .limit(EXTREME_SALES_LIMIT)
        .agg(F.min(price))
        .scalar()
    )
    low_cutoff = (
        distinct_prices.where(price > NOMINAL_PRICE_THRESHOLD)
        .orderBy(price)
        .limit(EXTREME_SALES_LIMIT)
        .agg(F.max(price))
        .scalar()
    )
    is_candidate = (
        price.isNull()
        | (price >= high_cutoff)
        | ((price > NOMINAL_PRICE_THRESHOLD) & (price <= low_cutoff))
    )
    # Each task keeps only its local top-ranked rows for each of these few prices.
    rank_within_price = row_number().over(
        Window.partitionBy("price").orderBy("transaction_id", *SALE_DETAIL_COLUMNS)
    )
    candidates = sales.where(is_candidate).select(
        "transaction_id", "price", *SALE_DETAIL_COLUMNS
    )
    return (
        candidates.withColumn("rank", rank_within_price)
        .where(col("rank") <= EXTREME_SALES_LIMIT)
        .drop("rank")
    )


def rank_sales(
    sales: DataFrame, dearest: bool, limit: int = EXTREME_SALES_LIMIT
) -> DataFrame:
    """Return the `limit` most or least expensive sales, sorted by `price_order`."""
    sale_details = sales.select("transaction_id", "price", *SALE_DETAIL_COLUMNS)
    return top_k(
        sale_details,
        [price_order("price", dearest), "transaction_id", *SALE_DETAIL_COLUMNS],
        limit,
    ).drop("transaction_id")


def _get_extreme_sales(sales: DataFrame, dearest: bool, limit: int) -> DataFrame:
    """Rank sales by price, first finding the cutoff from the price column alone so that few full rows are compared."""
    top_prices = (
        sales.select("price")
        .dropna()
        .orderBy(price_order("price", dearest))
        .limit(limit)
    )
    price = col("price")
    if dearest:
        is_candidate = price.isNull() | (price >= top_prices.agg(F.min(price)).scalar())
    else:
        is_candidate = price <= top_prices.agg(F.max(price)).scalar()
    return rank_sales(sales.where(is_candidate), dearest, limit)


def flag_outliers(sales: DataFrame) -> DataFrame:
    """Join each sale to the quartiles and IQR bounds of its property type, and flag prices outside the bounds."""
    iqr_bounds = materialize(
        compute_iqr_bounds(
            price_counts(sales, TYPE_LABEL_COLUMN), [TYPE_LABEL_COLUMN]
        ).drop("priced"),
        "fences",
    )
    return lookup_join(sales, iqr_bounds, [TYPE_LABEL_COLUMN]).withColumn(
        "is_outlier", is_outlier()
    )


def outlier_rates(sales: DataFrame) -> DataFrame:
    """Return the count and percentage of outliers (see `flag_outliers`) per property type, using only price counts."""
    return (
        count_outliers(price_counts(sales, TYPE_LABEL_COLUMN), [TYPE_LABEL_COLUMN])
        .withColumn(
            "outlier_pct", round_half_even(percentage("outlier_count", "total"), 2)
        )
        .orderBy(desc("outlier_pct"), TYPE_LABEL_COLUMN)
    )
