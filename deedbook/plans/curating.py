"""Filter out non-market transactions so the report and dashboard cover only open-market sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from deedbook.functions.sales import (
    HAS_MARKET_PRICE,
    HAS_DATE,
    HAS_PRICE,
    records_to_sales,
)
from deedbook.quality.deals import flag_deal_lots
from deedbook.quality.properties import match_properties
from deedbook.quality.repeats import flag_duplicates
from deedbook.runtime.concurrency import run_together
from deedbook.runtime.workspace import ScratchSpace
from deedbook.schema import RECORD_COLUMNS, RECORD_SCHEMA
from deedbook.sources.keyed_table import KeyedTable
from deedbook.sources.sales_table import SalesTable

_IS_NOT_EXCLUDED = "excluded_as IS NULL"


def curate_sales(
    records: DataFrame, market_table: SalesTable, excluded_path: str
) -> DataFrame:
    """Overwrite `market_table` with the market sales, and the table at `excluded_path` with all other records.

    Returns the excluded records with the reason in `excluded_as`. Rules apply in order to the remaining records:

    incomplete     the price or date is missing
    token_price    the price is a nominal amount
    repeat         duplicates another record's property, date and price, regardless of id
    portfolio_lot  the price is the total for a multi-property deal
    """
    spark = records.sparkSession
    excluded = KeyedTable(
        spark,
        excluded_path,
        f"{RECORD_SCHEMA.toDDL()}, excluded_as STRING",
        ["transaction_id"],
    )
    reason = when(~expr(f"{HAS_PRICE} AND {HAS_DATE}"), "incomplete").when(
        ~expr(HAS_MARKET_PRICE), "token_price"
    )
    records = records.select(*RECORD_COLUMNS, reason.alias("excluded_as"))

    # Tag exclusions in one DataFrame instead of splitting it, so each table is written from a single scan.
    with ScratchSpace(spark, "curation") as scratch:
        matched_df = match_properties(records, records.columns, among=_IS_NOT_EXCLUDED)
        flagged_df = _with_exclusion_reason(
            flag_duplicates(matched_df, scratch, among=_IS_NOT_EXCLUDED),
            "is_repeat",
            "repeat",
        )
        classified_df = _with_exclusion_reason(
            flag_deal_lots(flagged_df, among=_IS_NOT_EXCLUDED),
            "is_deal_lot",
            "portfolio_lot",
        )
        writers = {
            "market": lambda: market_table.replace(
                records_to_sales(classified_df.where(_IS_NOT_EXCLUDED))
            ),
            "excluded": lambda: excluded.replace(
                classified_df.where(f"NOT {_IS_NOT_EXCLUDED}")
            ),
        }
        run_together(spark, writers)
    return excluded.read()


def _with_exclusion_reason(
    records: DataFrame, flag_column: str, reason: str
) -> DataFrame:
    return records.withColumn(
        "excluded_as", when(col(flag_column), reason).otherwise(col("excluded_as"))
    )
