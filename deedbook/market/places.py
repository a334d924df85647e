"""Compare sales across counties, districts and postcode areas."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    rank,
    row_number,
    when,
)

from deedbook.dashboard.questions import MIN_DISTRICT_SALES
from deedbook.functions.exact import exact_sum, whole_pound_mean
from deedbook.functions.rounding import percentage, rounded_mean
from deedbook.functions.sales import (
    HAS_MARKET_PRICE,
    HAS_DATE,
    HAS_PRICE,
    IS_RESIDENTIAL,
    with_year_month,
)
from deedbook.operators.joins import lookup_join
from deedbook.operators.reshape import outer_join_all
from deedbook.operators.tallies import price_counts, totals
from deedbook.report import analyses
from deedbook.report.analyses import DISTRICT_RANKING, EXTREME_SALES_LIMIT
from deedbook.runtime.workspace import materialize
from deedbook.schema import PLACE_COLUMNS


def build_geography_rollup(sales: DataFrame) -> DataFrame:
    """Compute volume, mean and exact median price overall and by county, district and postcode area.

    Sales are counted by price once, at the finest grain, and only those counts are rolled up.
    """
    # The median reads these counts twice. Spark would recompute grouping sets for that, but not an explode.
    levels = posexplode(lit(["all", *PLACE_COLUMNS])).alias("depth", "level")
    masked_cols = {
        name: when(col("depth") > index, col(name))
        for index, name in enumerate(PLACE_COLUMNS)
    }
    counts = (
        price_counts(sales, *PLACE_COLUMNS).select("*", levels).withColumns(masked_cols)
    )
    # Add a zero-count row so that the grand total is present even for empty input.
    zero_count_row = sales.sparkSession.range(1, numPartitions=1).selectExpr(
        "'all' AS level", "0L AS n"
    )
    return analyses.price_summary(
        counts.unionByName(zero_count_row, allowMissingColumns=True),
        "level",
        *PLACE_COLUMNS,
    )


def district_scorecard(
    sales: DataFrame, min_sales: int = DISTRICT_RANKING.min_sales
) -> DataFrame:
    """Return the report's metrics, unrounded, in one row per county and district."""
    district_keys = ("county", "district")
    percentages = totals(
        analyses.flag_outliers(sales),
        *district_keys,
        outlier_count="count_if(is_outlier)",
    ).select(
        *district_keys,
        percentage("leasehold_count", "count").alias("leasehold_pct"),
        analyses.unrounded_premium().alias("new_build_premium_pct"),
        percentage("outlier_count", "count").alias("outlier_pct"),
    )
    price_stats = analyses.price_summary(sales, *district_keys).drop("avg_price")
    return (
        outer_join_all([price_stats, percentages], *district_keys)
        .where(col("count") >= min_sales)
        .withColumn("rank_in_county", _rank_by(col("median_price"), "county"))
    )


def reconcile_rankings(sales: DataFrame) -> DataFrame:
    """Compare each district's volume, mean price and rank under the report's rules and the dashboard's."""
    residential_price = f"if({IS_RESIDENTIAL}, price, NULL)"
    district_totals = totals(
        sales,
        "district",
        dash_count=f"count_if({IS_RESIDENTIAL})",
        dash_priced=f"count({residential_price})",
        dash_sum=exact_sum(residential_price),
    )
    report_mean = rounded_mean()
    dash_mean = expr(whole_pound_mean("dash_sum", "dash_priced"))
    # These unpartitioned windows process only one row per district with enough sales to be ranked.
    ranked = district_totals.where(col("count") >= DISTRICT_RANKING.min_sales).select(
        "district",
        col("count").alias("report_count"),
        report_mean.alias("report_avg_price"),
        _rank_by(report_mean).alias("report_rank"),
        "dash_count",
        dash_mean.alias("dash_avg_price"),
        _rank_by(when(col("dash_count") >= MIN_DISTRICT_SALES, dash_mean)).alias(
            "dash_rank"
        ),
    )
    return ranked.withColumn("rank_change", col("dash_rank") - col("report_rank"))


def compute_like_for_like_premium(sales: DataFrame) -> DataFrame:
    """Compute the new-build premium by property type and year, comparing only homes in the same postcode area.

    Each area's premium is weighted by its new-build count, so building in cheap or expensive areas adds no bias.
    """
    eligible = sales.where(
        f"{HAS_MARKET_PRICE} AND {HAS_DATE} AND new_build IN ('Y', 'N')"
    )
    area_totals = totals(
        with_year_month(eligible), "property_type", "year", "postcode_area"
    ).where("postcode_area IS NOT NULL AND new_build_count > 0 AND existing_count > 0")
    weighted_premiums = F.sum(analyses.unrounded_premium() * col("new_build_count"))
    return area_totals.groupBy("property_type", "year").agg(
        count("*").alias("cell_count"),
        F.sum("new_build_count").alias("new_build_count"),
        F.sum("existing_count").alias("existing_count"),
        (weighted_premiums / F.sum("new_build_count")).alias("premium_pct"),
    )


def top_sales_per_county(
    sales: DataFrame, max_rank: int = EXTREME_SALES_LIMIT
) -> DataFrame:
    """Return the highest-priced sales per county and year. Tied sales share a rank and are all kept.

    Ranks distinct prices rather than sales, so any number of tied sales stays spread across the input partitions.
    """
    eligible = with_year_month(sales.where(f"{HAS_PRICE} AND {HAS_DATE}"))
    price_desc_window = Window.partitionBy("county", "year").orderBy(desc("price"))
    higher_priced_count = F.sum("n").over(price_desc_window) - col("n")
    top_prices = (
        price_counts(eligible, "county", "year")
        .withColumn("place", row_number().over(price_desc_window))
        .where(col("place") <= max_rank)
        .withColumn("price_rank", higher_priced_count + 1)
        .where(col("price_rank") <= max_rank)
        .selectExpr("county", "year", "price", "int(price_rank) AS price_rank")
    )
    detail_cols = (
        "transaction_id",
        "price",
        "date_of_transfer",
        "postcode",
        "property_type",
        "district",
    )
    top_sales = lookup_join(
        eligible, materialize(top_prices, "leading-prices"), ["county", "year", "price"]
    )
    return top_sales.select("county", "year", "price_rank", *detail_cols)


def _rank_by(value: Column, *partition_keys: str) -> Column:
    """Rank rows by `value` descending, with gaps after ties. Null values get a null rank."""
    window = Window.partitionBy(*partition_keys).orderBy(value.desc_nulls_last())
    return when(value.isNotNull(), rank().over(window))
