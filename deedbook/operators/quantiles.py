"""Exact price medians and quantiles, computed without shuffling a whole group to one task.

The input is the output of `price_counts`. Prices are split into fixed-width buckets (the `band` column), and
a target rank is found in two steps: cumulative counts over a group's buckets locate the bucket containing it,
then only that bucket's prices are sorted. A task therefore sees either one row per bucket or the prices of
one bucket, regardless of how many sales or distinct prices the group has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    struct,
    when,
)

from deedbook.functions.exact import exact_sum
from deedbook.operators.joins import null_safe_join

# A bucket spans 2 ** BUCKET_BITS pounds, which is also its maximum number of distinct prices.
BUCKET_BITS = 14
# Outliers lie more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 1.5

# `band_priced` reads both `price` and `n`. If either column were pruned here, the join could not reuse the shuffle.
_BUCKET_AGGREGATES = {
    "band_rows": "sum(n)",
    "band_priced": "sum(if(price IS NULL, 0, n))",
    "band_sum": exact_sum("price", times="n"),
}
_MIDDLE_RANKS = {"lower_middle": "(priced - 1) DIV 2", "upper_middle": "priced DIV 2"}
_MEDIAN_SQL = "(CAST(lower_middle AS DOUBLE) + CAST(upper_middle AS DOUBLE)) / 2"


def nearest_rank_sql(quantile: float) -> str:
    """Return SQL for the zero-based rank nearest to `quantile` among `priced` prices in ascending order."""
    return f"floor((priced - 1) * {quantile}D + 0.5D)"


QUARTILE_RANKS = {"q1": nearest_rank_sql(0.25), "q3": nearest_rank_sql(0.75)}


def compute_order_statistics(
    counts: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return one row per group with `count`, `priced`, `price_sum` and the price at each target rank.

    `ranks` maps an output column to SQL for a zero-based rank, which may reference `priced`, the group's
    count of non-null prices. Groups with no prices get nulls.
    """
    bucketed = _bucket_prices(counts, keys)
    rank_buckets = _find_rank_buckets(_aggregate_buckets(bucketed), keys, ranks)
    return _select_prices_at_ranks(
        _get_bucket_prices(rank_buckets, bucketed, keys), keys, ranks, one_band=["slot"]
    )


def compute_medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's `count`, `priced`, `price_sum` and `median_price`, averaging the two middle prices."""
    return _with_median_price(compute_order_statistics(counts, keys, _MIDDLE_RANKS))


def compute_rolling_medians(
    counts: DataFrame, keys: Sequence[str], period_column: str, window_size: int
) -> DataFrame:
    """Like `compute_medians`, but over rolling windows of `window_size` consecutive values of `period_column`.

    Periods must be integers, and each window is labelled by its last period. Bucket totals are replicated to
    every window they belong to, but individual prices only to the windows whose median falls in their bucket.
    """
    period_keys = [*keys, period_column]
    window_keys = [*keys, "run_end"]
    bucketed = _bucket_prices(counts, period_keys)
    window_buckets = (
        _aggregate_buckets(bucketed)
        .withColumn(
            "run_end",
            expr(
                f"explode(sequence({period_column}, {period_column} + {window_size - 1}))"
            ),
        )
        .groupBy(*window_keys, "band")
        .agg(*(F.sum(name).alias(name) for name in _BUCKET_AGGREGATES))
    )
    rank_buckets = _find_rank_buckets(
        window_buckets, window_keys, _MIDDLE_RANKS
    ).withColumn(
        period_column, expr(f"explode(sequence(run_end - {window_size - 1}, run_end))")
    )
    middle_prices = _select_prices_at_ranks(
        _get_bucket_prices(rank_buckets, bucketed, period_keys),
        window_keys,
        _MIDDLE_RANKS,
        [*window_keys, "band"],
    )
    return _with_median_price(middle_prices).withColumnRenamed("run_end", period_column)


def compute_iqr_bounds(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's `priced`, nearest-rank quartiles `q1` and `q3`, `iqr`, `lower` and `upper`."""
    bounds = with_iqr_bounds(compute_order_statistics(counts, keys, QUARTILE_RANKS))
    return bounds.select(*keys, "priced", "q1", "q3", "iqr", "lower", "upper")


def count_outliers(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's `total` sales and the `outlier_count` of sales outside its IQR bounds.

    The bounds are joined per bucket, so the prices keep the partitioning used to compute the quartiles.
    """
    bucketed = _bucket_prices(counts, keys)
    bounds = with_iqr_bounds(compute_order_statistics(counts, keys, QUARTILE_RANKS))
    buckets_with_bounds = null_safe_join(
        _aggregate_buckets(bucketed), bounds, keys
    ).where("band_priced > 0 OR priced = 0")
    outlier_count = F.sum(when(is_outlier(), col("n")).otherwise(0))
    prices_with_bounds = _get_bucket_prices(buckets_with_bounds, bucketed, keys)
    return prices_with_bounds.groupBy(*keys).agg(
        F.max("count").alias("total"), outlier_count.alias("outlier_count")
    )


def with_iqr_bounds(quartiles: DataFrame) -> DataFrame:
    """Cast `q1` and `q3` to double and add `iqr`, `lower` and `upper`."""
    q1 = col("q1").cast("double")
    q3 = col("q3").cast("double")
    margin = IQR_MULTIPLIER * (q3 - q1)
    return quartiles.withColumns(
        {"q1": q1, "q3": q3, "iqr": q3 - q1, "lower": q1 - margin, "upper": q3 + margin}
    )


def is_outlier() -> Column:
    """Return whether `price` is strictly outside `lower` and `upper`, or null if the price is null."""
    return expr("price < lower OR price > upper")


def outlier_side() -> Column:
    """Return `low` or `high` for a price outside its IQR bounds, otherwise null."""
    return expr("CASE WHEN price < lower THEN 'low' WHEN price > upper THEN 'high' END")


def _bucket_prices(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `slot`, a struct of group keys and bucket. Null prices get a null bucket and are never ranked.

    Nulls inside a struct compare equal, so a struct key lets the downstream aggregation, join and window
    reuse this shuffle. A null-safe join on separate columns could not reuse it.
    """
    partition_key = struct(*keys, shiftright("price", BUCKET_BITS).alias("band"))
    return counts.select(partition_key.alias("slot"), "price", "n").repartition("slot")


def _aggregate_buckets(bucketed: DataFrame) -> DataFrame:
    aggregates = (expr(sql).alias(name) for name, sql in _BUCKET_AGGREGATES.items())
    return (
        bucketed.groupBy("slot").agg(*aggregates).select("slot.*", *_BUCKET_AGGREGATES)
    )


def _find_rank_buckets(
    buckets: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return the buckets containing a target rank, with group totals and `below`, the sales count in lower buckets."""
    ordered_window = Window.partitionBy(*keys).orderBy(asc_nulls_last("band"))
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contains_rank = " OR ".join(
        f"({rank}) BETWEEN below AND below + band_rows - 1" for rank in ranks.values()
    )
    group_totals = {
        "below": coalesce(F.sum("band_rows").over(preceding_window), lit(0)),
        "count": F.sum("band_rows").over(group_window),
        "priced": F.sum("band_priced").over(group_window),
        "price_sum": F.sum("band_sum").over(group_window),
    }
    rank_buckets = buckets.withColumns(group_totals).where(
        f"priced = 0 OR {contains_rank}"
    )
    return rank_buckets.select(*keys, "band", *group_totals)


def _get_bucket_prices(
    selected_buckets: DataFrame, bucketed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return bucketed.join(
        selected_buckets.withColumn("slot", struct(*keys, "band")).hint("shuffle_hash"),
        "slot",
    )


def _select_prices_at_ranks(
    prices: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, str],
    one_band: Sequence[str],
) -> DataFrame:
    """For each rank, select the lowest price whose cumulative sales count exceeds that rank."""
    cumulative_window = (
        Window.partitionBy(*one_band)
        .orderBy("price")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_totals = [
        F.max(name).alias(name) for name in ("count", "priced", "price_sum")
    ]
    rank_prices = [
        expr(f"min(if(reached > {rank}, price, NULL)) AS {name}")
        for name, rank in ranks.items()
    ]
    cumulative_count = col("below") + F.sum("n").over(cumulative_window)
    return (
        prices.withColumn("reached", cumulative_count)
        .groupBy(*keys)
        .agg(*group_totals, *rank_prices)
    )


def _with_median_price(middle_prices: DataFrame) -> DataFrame:
    return middle_prices.withColumn("median_price", expr(_MEDIAN_SQL)).drop(
        *_MIDDLE_RANKS
    )
