"""Find comparable sales for valuation: recent nearby sales of the same property type.

Sales are never joined to all their candidates. They are shuffled once, by postcode area and type, and sorted
by date descending, so that a sale's comparables are the next few eligible rows.

For a hot key too large for one task, each location and day instead gets a short candidate list of earlier sales,
long enough to give a complete result after excluding any one address or postcode. Only a few sales per day can
be candidates, so every window is bounded by the number of days, however many sales a location or address has.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    lag,
    lead,
    md5,
    posexplode_outer,
    row_number,
    struct,
    to_date,
    unix_date,
    when,
)

from deedbook import settings
from deedbook.functions.sales import HAS_MARKET_PRICE, filter_sales_with_address
from deedbook.operators import kernels
from deedbook.operators.joins import build_hot_key_predicate
from deedbook.runtime.concurrency import run_together
from deedbook.runtime.workspace import materialize

_OUTPUT_COLUMNS = (
    "transaction_id",
    "postcode",
    "property_type",
    "date_of_transfer",
    "price",
)
_COMPARABLE_ALIASES = {
    "transaction_id": "id",
    "postcode": "postcode",
    "date_of_transfer": "date",
    "price": "price",
}
_MARKET_KEYS = ("postcode_area", "property_type")
# Length prefixes prevent different addresses from producing the same key.
_PREMISES_KEY_SQL = (
    "concat_ws(':', octet_length(paon), octet_length(saon), paon, saon, street)"
)
_SALES_PER_PARTITION = 250_000


def comparable_sales(
    sales: DataFrame, wanted: int = 5, max_days: int = 365
) -> DataFrame:
    """Return a row for each of a market sale's top `wanted` comparables, or one row with nulls if it has none.

    A comparable is a sale of the same type at another address in the same postcode area, 1 to `max_days` days
    earlier. Comparables rank by same postcode first, then by recency. Sales are deduplicated on address, type,
    date and price, keeping the lowest transaction ID.
    """
    market_sales = filter_sales_with_address(
        sales.where(HAS_MARKET_PRICE).dropna(subset=[*_OUTPUT_COLUMNS, "postcode_area"])
    )
    market_sales = market_sales.selectExpr(
        *_OUTPUT_COLUMNS, "postcode_area", f"{_PREMISES_KEY_SQL} AS premises"
    )
    is_hot_key = build_hot_key_predicate(
        market_sales, _MARKET_KEYS, settings.SALES_PER_TASK
    )
    if is_hot_key is None:
        return _match_by_sorted_scan(market_sales, wanted, max_days)
    scan_matches = _match_by_sorted_scan(
        market_sales.where(~is_hot_key), wanted, max_days
    )
    return scan_matches.union(
        _match_by_candidate_lists(market_sales.where(is_hot_key), wanted, max_days)
    )


def _deduplicate_sales(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy(
            "date_of_transfer", "price", "postcode", "premises", *_MARKET_KEYS
        )
        .agg(F.min("transaction_id").alias("transaction_id"))
        .withColumn("day", unix_date(to_date("date_of_transfer")))
    )


def _match_by_sorted_scan(sales: DataFrame, wanted: int, max_days: int) -> DataFrame:
    num_partitions = max(
        sales.sparkSession.sparkContext.defaultParallelism,
        sales.count() // _SALES_PER_PARTITION + 1,
    )
    sorted_sales = _deduplicate_sales(
        sales.repartition(num_partitions, *_MARKET_KEYS)
    ).sortWithinPartitions(
        *_MARKET_KEYS, desc("date_of_transfer"), "transaction_id", "price", "postcode"
    )
    comparable_exprs = (
        f"{name} AS comparable_{alias}" for name, alias in _COMPARABLE_ALIASES.items()
    )
    schema = sales.selectExpr(
        *_OUTPUT_COLUMNS, "1 AS position", *comparable_exprs
    ).schema.toNullable()
    match_partition = partial(
        kernels.with_comparables,
        shown=_OUTPUT_COLUMNS,
        compared=_COMPARABLE_ALIASES,
        wanted=wanted,
        max_days=max_days,
    )
    return sorted_sales.mapInArrow(match_partition, schema)


def _match_by_candidate_lists(
    sales: DataFrame, wanted: int, max_days: int
) -> DataFrame:
    deduplicated = materialize(
        _deduplicate_sales(sales.withColumn("premises", md5("premises"))),
        "market-sales",
    )
    candidate_lists = run_together(
        sales.sparkSession,
        {
            "postcode": lambda: _build_candidate_lists(
                deduplicated, "postcode", "premises", wanted, max_days
            ),
            "postcode_area": lambda: _build_candidate_lists(
                deduplicated, "postcode_area", "postcode", wanted, max_days
            ),
        },
    )
    matched = deduplicated
    for (location_col, candidates), exclusion_key in zip(
        candidate_lists.items(), ("premises", "postcode")
    ):
        eligible_sql = f"slice(filter(coalesce(earlier, array()), sale -> sale.source <> {exclusion_key}), 1, {wanted})"
        matched = matched.join(
            candidates, [location_col, "property_type", "day"], "left"
        )
        matched = matched.withColumn(f"in_{location_col}", expr(eligible_sql)).drop(
            "earlier"
        )
        # AQE only splits a skewed day's partition if no further shuffle follows the join.
        matched = (
            materialize(matched, "comparables")
            if location_col == "postcode"
            else matched
        )

    top_comparables = F.slice(concat("in_postcode", "in_postcode_area"), 1, wanted)
    return matched.select(
        *_OUTPUT_COLUMNS, posexplode_outer(top_comparables)
    ).selectExpr(
        *_OUTPUT_COLUMNS,
        "pos + 1 AS position",
        *(
            f"col.{name} AS comparable_{alias}"
            for name, alias in _COMPARABLE_ALIASES.items()
        ),
    )


def _build_candidate_lists(
    sales: DataFrame, location_col: str, exclusion_key: str, wanted: int, max_days: int
) -> DataFrame:
    """List ranked `earlier` sales per location, type and day, with enough to exclude any one `exclusion_key` value."""
    group_keys = [location_col, "property_type"]
    sort_order = [
        desc("date_of_transfer"),
        "transaction_id",
        "price",
        "postcode",
        "premises",
    ]

    def take_top_n_per_day(df: DataFrame, n: int, *extra_keys: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group_keys, "day", *extra_keys).orderBy(*sort_order)
        )
        return df.withColumn("rank", rank).where(col("rank") <= n).drop("rank")

    # A sale that shares its exclusion key with the previous `wanted` rows is needed only by lists starting in them.
    group_window = Window.partitionBy(*group_keys).orderBy(*sort_order)
    previous_keys = array(
        *(
            lag(exclusion_key, offset).over(group_window)
            for offset in range(1, wanted + 1)
        )
    )
    candidates = (
        take_top_n_per_day(take_top_n_per_day(sales, wanted, exclusion_key), 2 * wanted)
        .withColumn("is_fresh", previous_keys != array_repeat(exclusion_key, wanted))
        .withColumn("fresh_so_far", count_if("is_fresh").over(group_window))
        .withColumn(
            "sale",
            struct(*_COMPARABLE_ALIASES, "day", col(exclusion_key).alias("source")),
        )
    )
    lookahead_window = (
        Window.partitionBy(*group_keys)
        .orderBy("fresh_so_far")
        .rangeBetween(1, wanted * (wanted + 1))
    )
    lookahead_cols = {
        "nearest": array(
            *(
                lead("sale", offset).over(group_window)
                for offset in range(1, wanted + 1)
            )
        ),
        "fresh_in_nearest": lead("fresh_so_far", wanted).over(group_window)
        - col("fresh_so_far"),
        "ends_day": ~lead("day").over(group_window).eqNullSafe(col("day")),
        "fresh": collect_list(when(col("is_fresh"), col("sale"))).over(
            lookahead_window
        ),
    }
    tail_sql = (
        f"slice(fresh, int(coalesce(fresh_in_nearest, {wanted})) + 1, size(fresh))"
    )
    earlier_sql = f"filter(concat(nearest, {tail_sql}), other -> day - other.day <= {max_days}) AS earlier"
    # Truncate the list to its head if no single exclusion key can account for more than half of the head.
    head_sql = f"slice(earlier, 1, {2 * wanted})"
    truncated_sql = f"IF(size(array_distinct({head_sql}.source)) > {wanted}, {head_sql}, earlier) AS earlier"
    candidate_lists = (
        candidates.withColumns(lookahead_cols)
        .where("ends_day")
        .selectExpr(*group_keys, "day", earlier_sql)
    )
    return materialize(
        candidate_lists.selectExpr(*group_keys, "day", truncated_sql), "lists"
    )
