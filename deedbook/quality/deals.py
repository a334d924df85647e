"""Detect portfolio deals, where the register records the deal total as the price of every lot.

These inflated prices distort the means and the list of most expensive sales. The lots of a deal can be in any
location. They share a sale date and a price that is far above the value of each individual lot.

The register files bulk and company sales under category B, so only records in that category are candidate lots.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    log2,
    struct,
    to_date,
    when,
)

from deedbook.functions.sales import HAS_MARKET_PRICE, HAS_DATE, postcode_area
from deedbook.operators.joins import can_broadcast, null_safe_join, lookup_join
from deedbook.runtime.workspace import materialize
from deedbook.schema import ADDRESS_COLUMNS

MIN_SURPRISE = 15.0

_IS_CANDIDATE_LOT = (
    f"coalesce(ppd_category = 'B' AND {HAS_MARKET_PRICE} AND {HAS_DATE}, false)"
)
_MARKET_KEYS = ("_area", "property_type")
# The tier rises by one per factor of sqrt(2) above the market price level, clamped to 0-8 (8 is 16 times the level).
_PRICE_TIER_SQL = (
    "int(least(greatest(floor(round(2 * (log2(price) - _level), 6)), 0), 8))"
)
# By the Chernoff bound, the probability of this many lots coinciding by chance is below exp(-surprise).
_SURPRISE_SQL = "lot_count * ln(lot_count / expected_lots) - lot_count + expected_lots"


def find_deals(records: DataFrame, min_surprise: float = MIN_SURPRISE) -> DataFrame:
    """Return one row per sale date and price shared by significantly more addresses than expected by chance.

    Round prices often coincide on busy days, increasingly so as the register grows. The address count is therefore
    compared with `expected_lots`, which assumes price and date are independent. The test runs on all addresses, then
    at each higher minimum price tier (relative to the price level of the postcode area and property type), which
    filters out ordinary sales at the same price. The subset with the highest surprise score is reported as the deal.
    """
    deals = _detect_deals(
        _get_candidate_lots(records, _compute_price_levels(records)), min_surprise
    )
    return deals.selectExpr(
        "sale_date",
        "price",
        "lot_count",
        "expected_lots",
        "price / lot_count AS price_per_lot",
    )


def flag_deal_lots(
    records: DataFrame, min_surprise: float = MIN_SURPRISE, among: str = "true"
) -> DataFrame:
    """Add an `is_deal_lot` flag marking the records that belong to a deal reported by `find_deals`.

    Detection uses only the records matching the SQL predicate `among`; the flag is false for all others.
    """
    price_levels = _compute_price_levels(records.where(among))
    candidates = _get_candidate_lots(records.where(among), price_levels)
    deals = materialize(
        _detect_deals(candidates, min_surprise).select(
            "sale_date", "price", "least_dearness"
        ),
        "deals",
    )
    is_candidate = expr(f"({among}) IS TRUE AND {_IS_CANDIDATE_LOT}")
    is_lot = is_candidate & expr("coalesce(dearness >= least_dearness, false)")

    def flag_lots(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            _with_price_tier(df, price_levels), deals, ["sale_date", "price"], "left"
        )
        return joined_df.select(*records.columns, is_lot.alias("is_deal_lot"))

    if can_broadcast(price_levels) and can_broadcast(deals):
        return flag_lots(records)
    # A lookup is too large to broadcast, so scan twice to keep non-candidate records out of the shuffle.
    return flag_lots(records.where(is_candidate)).union(
        records.where(~is_candidate).withColumn("is_deal_lot", lit(False))
    )


def _compute_price_levels(records: DataFrame) -> DataFrame:
    with_area_df = records.where(HAS_MARKET_PRICE).withColumn("_area", postcode_area())
    return materialize(
        with_area_df.groupBy(*_MARKET_KEYS).agg(avg(log2("price")).alias("_level")),
        "price-levels",
    )


def _get_candidate_lots(records: DataFrame, price_levels: DataFrame) -> DataFrame:
    """Return the candidate lots with their `sale_date` and price tier (`dearness`)."""
    return _with_price_tier(records.where(_IS_CANDIDATE_LOT), price_levels)


def _with_price_tier(records: DataFrame, price_levels: DataFrame) -> DataFrame:
    """Add `sale_date` and the price tier (`dearness`), which is only meaningful for candidate lots."""
    with_area_df = records.withColumn(
        "_area", when(expr(_IS_CANDIDATE_LOT), postcode_area())
    )
    return lookup_join(with_area_df, price_levels, _MARKET_KEYS, "left").withColumns(
        {"sale_date": to_date("date_of_transfer"), "dearness": expr(_PRICE_TIER_SQL)}
    )


def _detect_deals(candidates: DataFrame, min_surprise: float) -> DataFrame:
    lot_counts = materialize(
        candidates.groupBy("sale_date", "price", *ADDRESS_COLUMNS)
        .agg(F.max("dearness").alias("dearness"))
        .selectExpr(
            "sale_date", "price", "explode(sequence(0, dearness)) AS least_dearness"
        )
        .groupBy("sale_date", "price", "least_dearness")
        .agg(count("*").alias("lot_count")),
        "coincidences",
    )
    # The broadcast and the partitions of both windows stay small: each has at most one row per day.
    day_counts = (
        lot_counts.where("least_dearness = 0")
        .groupBy("sale_date")
        .agg(F.sum("lot_count").alias("lots"))
    )
    day_shares = day_counts.select(
        "sale_date",
        (col("lots") / F.sum("lots").over(Window.partitionBy())).alias("share"),
    )
    price_tier_total = F.sum("lot_count").over(
        Window.partitionBy("price", "least_dearness")
    )
    deal_stats = struct(
        expr(_SURPRISE_SQL).alias("surprise"),
        "least_dearness",
        "lot_count",
        "expected_lots",
    )
    return (
        null_safe_join(lot_counts, broadcast(day_shares), ["sale_date"])
        .withColumn("expected_lots", price_tier_total * col("share"))
        .where(
            (col("lot_count") > greatest("expected_lots", lit(1)))
            & (expr(_SURPRISE_SQL) >= min_surprise)
        )
        .groupBy("sale_date", "price")
        .agg(F.max(deal_stats).alias("best"))
        .select("sale_date", "price", "best.*")
    )
