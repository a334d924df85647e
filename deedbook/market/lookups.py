"""Evaluate many saved filters in a single pass over the sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, to_date, zeroifnull

from deedbook.functions.rounding import rounded_mean
from deedbook.operators.joins import lookup_join
from deedbook.operators.tallies import totals

_FILTER_COLUMNS = ("property_type", "district", "county", "postcode_area")
_JOIN_KEYS = ("shape", *_FILTER_COLUMNS)
_IN_DATE_RANGE = (
    "(date_from IS NULL OR day >= date_from) AND (date_to IS NULL OR day <= date_to)"
)


def aggregate_by_filters(sales: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the count and the minimum, maximum and mean price of the sales matching each filter.

    Avoids a cross join of sales and filters. A filter's `shape` is a bitmask of which of four columns it sets.
    Daily totals are replicated once per shape in use, with the other columns set to null, and then
    equi-joined to the filters. Each filter therefore aggregates at most one row per calendar day.
    """
    bitmask_sql = " + ".join(
        f"if({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(_FILTER_COLUMNS)
    )
    filters = filters.withColumn("shape", expr(bitmask_sql))
    # Safe to collect: four columns give at most 16 bitmasks.
    bitmasks = [row.shape for row in filters.select("shape").distinct().collect()]

    day = to_date("date_of_transfer").alias("day")
    masked_cols = {
        name: expr(f"if(shape & {1 << bit} = 0, NULL, {name})")
        for bit, name in enumerate(_FILTER_COLUMNS)
    }
    exploded_totals = (
        totals(
            sales, *_FILTER_COLUMNS, day, price_min="min(price)", price_max="max(price)"
        )
        .withColumn("shape", explode(lit(bitmasks).cast("array<int>")))
        .withColumns(masked_cols)
    )
    daily_totals = _merge_partial_aggregates(
        lookup_join(
            exploded_totals, filters.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS, "semi"
        ),
        *_JOIN_KEYS,
        "day",
    )
    filter_totals = _merge_partial_aggregates(
        lookup_join(daily_totals, filters, _JOIN_KEYS).where(_IN_DATE_RANGE),
        "filter_id",
    )
    return (
        filters.select("filter_id")
        .join(filter_totals, "filter_id", "left")
        .select(
            "filter_id",
            zeroifnull("count").alias("count"),
            "price_min",
            "price_max",
            rounded_mean().alias("avg_price"),
        )
    )


def _merge_partial_aggregates(partials: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("count", "priced", "price_sum")]
    min_max = [
        F.min("price_min").alias("price_min"),
        F.max("price_max").alias("price_max"),
    ]
    return partials.groupBy(*keys).agg(*sums, *min_max)
