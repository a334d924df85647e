"""Multi-year price and ranking trends. Sales without a date are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from deedbook.functions.rounding import percent_change, round_half_even
from deedbook.functions.sales import (
    HAS_DATE,
    year_month_from_index,
    month_index,
    with_year_month,
)
from deedbook.operators.quantiles import compute_rolling_medians
from deedbook.operators.ranking import SIDES
from deedbook.operators.reshape import outer_join_all
from deedbook.operators.tallies import price_counts
from deedbook.report import analyses
from deedbook.report.analyses import DISTRICT_RANKING, RankingSpec


def compute_year_month_trend(sales: DataFrame) -> DataFrame:
    """Compute the report's monthly trend by year and month, with the year-over-year change in median price."""
    previous_year_window = (
        Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    )
    yoy_change = percent_change(
        col("median_price"), F.max("median_price").over(previous_year_window)
    )
    trend = analyses.monthly_trend(sales.where(HAS_DATE), by_year=True)
    return trend.withColumn(
        "median_price_yoy_pct_change", round_half_even(yoy_change, 2)
    ).orderBy("year", "month")


def compute_yearly_rankings(
    sales: DataFrame, ranking: RankingSpec = DISTRICT_RANKING
) -> DataFrame:
    """Return each year's top and bottom places, with their positions in the previous year's full ranking."""
    place_column = ranking.place
    avg_prices = analyses.mean_prices(
        with_year_month(sales.where(HAS_DATE)), "year", place_column
    )
    ranked = avg_prices.where(col("count") >= ranking.min_sales).withColumns(
        {
            side: row_number().over(
                Window.partitionBy("year").orderBy(
                    analyses.price_order("avg_price", descending), place_column
                )
            )
            for side, descending in SIDES.items()
        }
    )
    previous_year_window = (
        Window.partitionBy("side", place_column).orderBy("year").rangeBetween(-1, -1)
    )
    return (
        ranked.unpivot(avg_prices.columns, list(SIDES), "side", "position")
        .withColumn("previous_position", F.max("position").over(previous_year_window))
        .where(col("position") <= ranking.length)
        .select(
            "year",
            "side",
            "position",
            place_column,
            "count",
            "avg_price",
            "previous_position",
        )
    )


def compute_rolling_median(
    sales: DataFrame, place_column: str = "district", window_months: int = 12
) -> DataFrame:
    """Compute the volume and exact median over the trailing `window_months` for each place and month with a sale."""
    counts = price_counts(sales.where(HAS_DATE), place_column, month_index())
    monthly_counts = counts.groupBy(place_column, "month_index").agg(
        F.sum("n").alias("month_count")
    )
    trailing_stats = compute_rolling_medians(
        counts, [place_column], "month_index", window_months
    ).selectExpr(
        place_column,
        "month_index",
        "count AS trailing_count",
        "median_price AS trailing_median",
    )
    return (
        outer_join_all([monthly_counts, trailing_stats], place_column, "month_index")
        .where("month_count IS NOT NULL")
        .select(
            place_column,
            *year_month_from_index(),
            "month_count",
            "trailing_count",
            "trailing_median"
        )
    )
