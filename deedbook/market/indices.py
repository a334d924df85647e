"""Like-for-like price indices, fitted by exact least squares.

Spark reduces the sales to normal equations with one unknown per calendar period. Their size depends on the
length of the history, not on the number of sales, locations or addresses.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, expr, ln, struct, year

from deedbook.functions.sales import (
    HAS_MARKET_PRICE,
    HAS_DATE,
    IS_RESIDENTIAL,
    year_month_from_index,
    month_index,
)
from deedbook.market.resales import get_latest_sales, build_resale_pairs
from deedbook.operators import kernels
from deedbook.operators.fixed_effects import estimate_period_effects
from deedbook.operators.joins import lookup_join
from deedbook.quality.deals import flag_deal_lots
from deedbook.runtime.workspace import materialize


def build_repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Build a yearly index per county from the price growth between consecutive sales of the same address.

    The index is 100 in the county's earliest year, and null in years not connected to it by a chain of resales.
    """
    year_pair_totals = (
        build_resale_pairs(sales)
        .groupBy(
            "county",
            year("previous_date").alias("bought"),
            year("date_of_transfer").alias("sold"),
        )
        .agg(
            count("*").alias("pairs"),
            expr("sum(ln(price / previous_price)) AS log_growth"),
        )
        .where("bought <> sold")
    )
    schema = "county STRING, year INT, pair_count BIGINT, price_index DOUBLE"
    return year_pair_totals.groupBy("county").applyInPandas(
        kernels.index_from_resales, schema
    )


def estimate_indexed_values(sales: DataFrame, index: DataFrame) -> DataFrame:
    """Return each address's latest sale, with its price adjusted to the latest year of its county's `index`.

    `valued_in_year` and `estimated_value` are null where the index has no value for the year of the sale. If
    `is_deal_lot` is true, the price covers a whole portfolio, so `estimated_value` is also null.
    """
    latest_index = F.max(struct("year", "price_index")).over(
        Window.partitionBy("county")
    )
    growth_factors = (
        index.where("price_index IS NOT NULL")
        .withColumn("last", latest_index)
        .selectExpr(
            "county",
            "year",
            "last.year AS valued_in_year",
            "last.price_index / price_index AS growth",
        )
    )
    latest_sales = get_latest_sales(flag_deal_lots(sales))
    sales_with_year = latest_sales.withColumn("year", year("date_of_transfer"))
    sales_with_growth = lookup_join(
        sales_with_year,
        materialize(growth_factors, "growth"),
        ["county", "year"],
        "left",
    )
    return sales_with_growth.selectExpr(
        *latest_sales.columns,
        "valued_in_year",
        "if(is_deal_lot, NULL, price * growth) AS estimated_value",
    )


def build_mix_adjusted_index(sales: DataFrame) -> DataFrame:
    """Build a monthly residential price index, stratified by postcode area and property type.

    The index is 100 in the earliest month, and null in months not connected to it by a chain of shared strata.
    """
    stratum_keys = ("postcode_area", "property_type")
    monthly_totals = (
        sales.where(f"{HAS_MARKET_PRICE} AND {HAS_DATE} AND {IS_RESIDENTIAL}")
        .groupBy(*stratum_keys, month_index())
        .agg(count("*").alias("n"), F.sum(ln("price")).alias("total"))
        .where("postcode_area IS NOT NULL")
    )
    month_effects = estimate_period_effects(
        monthly_totals, stratum_keys, "month_index"
    ).orderBy("month_index")
    return month_effects.select(
        *year_month_from_index(), "count", (100 * exp("effect")).alias("price_index")
    )
