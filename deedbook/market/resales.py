"""Repeat sales: consecutive sales of the same address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct

from deedbook.functions.rounding import percent_change
from deedbook.functions.sales import (
    HAS_MARKET_PRICE,
    HAS_DATE,
    filter_sales_with_address,
)
from deedbook.operators.ranking import get_latest_per_key
from deedbook.operators.sequences import with_previous_row
from deedbook.schema import ADDRESS_COLUMNS

_SALE_COLUMNS = ("date_of_transfer", "price")


def build_resale_pairs(sales: DataFrame) -> DataFrame:
    """Pair each market sale with the previous sale at the exact same address, adding days held and price change.

    Rows are deduplicated on address, date and price, regardless of transaction ID.
    """
    return (
        with_previous_row(
            _select_market_sales(sales),
            ADDRESS_COLUMNS,
            order=_SALE_COLUMNS,
            carried=_SALE_COLUMNS,
            condense=_deduplicate_sales,
        )
        .where("sequence_number > 1")
        .select(
            *ADDRESS_COLUMNS,
            col("sequence_number").alias("sale_number"),
            "county",
            col("previous.date_of_transfer").alias("previous_date"),
            col("previous.price").alias("previous_price"),
            *_SALE_COLUMNS,
            datediff("date_of_transfer", "previous.date_of_transfer").alias(
                "days_held"
            ),
            percent_change(col("price"), col("previous.price")).alias(
                "price_change_pct"
            ),
        )
    )


def get_latest_sales(sales: DataFrame) -> DataFrame:
    """Return the latest market sale per address, deduplicated and ordered as in `build_resale_pairs`.

    `is_deal_lot` is true if it is set on any duplicate of the sale.
    """
    deduplicated = (
        _select_market_sales(sales, "is_deal_lot")
        .groupBy(*ADDRESS_COLUMNS, *_SALE_COLUMNS)
        .agg(F.min("county").alias("county"), F.max("is_deal_lot").alias("is_deal_lot"))
    )
    return get_latest_per_key(deduplicated, ADDRESS_COLUMNS, struct(*_SALE_COLUMNS))


def _select_market_sales(sales: DataFrame, *extra_columns: str) -> DataFrame:
    market_sales = filter_sales_with_address(
        sales.where(f"{HAS_MARKET_PRICE} AND {HAS_DATE}")
    )
    return market_sales.select(
        *ADDRESS_COLUMNS, *_SALE_COLUMNS, "county", *extra_columns
    )


def _deduplicate_sales(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ADDRESS_COLUMNS, *_SALE_COLUMNS).agg(
        F.min("county").alias("county")
    )
