"""Year-ahead monthly sales forecast: national seasonality and trend, scaled by each county's market share.

County-level counts are too noisy to estimate seasonality, so all counties are pooled into one national model.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    posexplode,
    sort_array,
    try_divide,
    zeroifnull,
)

from deedbook.functions.sales import month_index, start_of_year
from deedbook.runtime.workspace import materialize

# Yearly decay factors for a month's weight in the national model and in a county's market share.
_PATTERN_DECAY = 0.95
_SHARE_DECAY = 0.7
# Ridge priors towards no seasonality and no trend, in months of data. They dominate only when the history is short.
_SEASON_PRIOR = 0.05
_TREND_PRIOR = 0.5
# The trend is damped so that it adds at most this many years of growth at any forecast horizon.
_TREND_YEARS = 20
# Downweight months whose residual exceeds this multiple of the median absolute residual, such as during a slump.
_OUTLIER_THRESHOLD = 3.0
_IRLS_ITERATIONS = 25
# Downweight a county's monthly count when it exceeds this multiple of the rolling median.
_SPIKE_FACTOR = 3
_WINDOW_RADIUS_MONTHS = 6


def forecast_volumes(sales: DataFrame, year: int, min_sales: int = 30) -> DataFrame:
    """Return twelve months of forecast, actual and previous-year counts per county with enough earlier sales.

    Sales dated in `year` or later do not affect `forecast_count`.
    """
    january_index = year * 12
    counts = (
        sales.where(col("date_of_transfer") < start_of_year(year + 1))
        .groupBy("county", (month_index() - january_index).alias("offset"))
        .agg(count("*").alias("n"))
    )
    county_months = materialize(_with_baseline_count(counts), "county-months")
    # Safe to collect: there is one row per calendar month, regardless of the number of sales.
    national_forecast = _forecast_year(
        dict(
            county_months.where("offset < 0")
            .groupBy("offset")
            .agg(F.sum("usual"))
            .collect()
        )
    )

    recent_weight = expr(
        f"sum(if(offset < 0, usual * pow({_SHARE_DECAY}D, -offset / 12), 0))"
    )
    county_stats = county_months.groupBy("county").agg(
        expr("sum(if(offset < 0, n, 0)) AS earlier_sales"),
        recent_weight.alias("recent_weight"),
        expr(
            "map_from_entries(collect_list(if(offset >= -12, struct(offset, n), NULL))) AS by_offset"
        ),
    )
    market_share = zeroifnull(
        try_divide("recent_weight", county_months.agg(recent_weight).scalar())
    )
    return (
        county_stats.where(col("earlier_sales") >= min_sales)
        .select(
            "*",
            posexplode(lit(national_forecast.tolist())).alias(
                "offset", "national_count"
            ),
        )
        .select(
            "county",
            expr("offset + 1 AS month"),
            expr("zeroifnull(try_element_at(by_offset, offset)) AS actual_count"),
            expr(
                "zeroifnull(try_element_at(by_offset, offset - 12)) AS previous_year_count"
            ),
            (market_share * col("national_count")).alias("forecast_count"),
        )
    )


def _with_baseline_count(counts: DataFrame) -> DataFrame:
    """Add `usual`, a baseline monthly count in which spikes are shrunk towards the rolling median.

    A large portfolio sale or a repeatedly loaded file inflates a single month and has no predictive value.
    """
    window = Window.partitionBy("county", col("offset") < 0).orderBy("offset")
    neighbours = sort_array(
        collect_list("n").over(
            window.rowsBetween(-_WINDOW_RADIUS_MONTHS, _WINDOW_RADIUS_MONTHS)
        )
    )
    rolling_median = expr("neighbours[(size(neighbours) - 1) DIV 2]")
    weight = least(lit(1), _SPIKE_FACTOR * (rolling_median + 1) / col("n")) ** 2
    baseline = rolling_median + weight * (col("n") - rolling_median)
    return (
        counts.withColumn("neighbours", neighbours)
        .withColumn("usual", baseline)
        .drop("neighbours")
    )


def _forecast_year(counts_by_offset: dict[int, float]) -> np.ndarray:
    """Forecast the next twelve months from monthly counts keyed by their negative offset from January.

    Fits a robust ridge regression of log counts on an intercept, month-of-year effects and a trend.
    A month with no sales in any county is treated as missing data rather than as zero.
    """
    if not counts_by_offset:
        return np.zeros(12)
    offsets = np.array(list(counts_by_offset))
    log_counts = np.log(list(counts_by_offset.values()))
    years = (offsets - offsets.max()) / 12
    years_ahead = (np.arange(12) - offsets.max()) / 12
    x_train = np.column_stack([np.ones(len(offsets)), np.eye(12)[offsets % 12], years])
    x_future = np.column_stack(
        [np.ones(12), np.eye(12), _TREND_YEARS * np.tanh(years_ahead / _TREND_YEARS)]
    )
    penalty = np.diag([0, *[_SEASON_PRIOR] * 12, _TREND_PRIOR])

    weights = recency_weights = _PATTERN_DECAY**-years
    for _ in range(_IRLS_ITERATIONS):
        coefficients = np.linalg.solve(
            x_train.T * weights @ x_train + penalty, x_train.T * weights @ log_counts
        )
        abs_residuals = np.abs(log_counts - x_train @ coefficients)
        threshold = _OUTLIER_THRESHOLD * np.median(abs_residuals) + 1e-9
        weights = (
            recency_weights * (threshold / np.maximum(abs_residuals, threshold)) ** 2
        )
    return np.exp(x_future @ coefficients)
