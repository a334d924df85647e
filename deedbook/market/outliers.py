"""Per-group outlier detection and iterative trimming using interquartile range (IQR) bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from deedbook import settings
from deedbook.functions.rounding import mean
from deedbook.functions.sales import HAS_DATE, HAS_PRICE, with_year_month
from deedbook.operators import kernels
from deedbook.operators.joins import (
    build_hot_key_predicate,
    null_safe_join,
    lookup_join,
)
from deedbook.operators.quantiles import (
    IQR_MULTIPLIER,
    QUARTILE_RANKS,
    compute_order_statistics,
    outlier_side,
    compute_iqr_bounds,
    with_iqr_bounds,
)
from deedbook.operators.reshape import union_by_name
from deedbook.operators.tallies import price_counts
from deedbook.runtime.workspace import materialize

_TRIM_RESULT_SCHEMA = "priced_count BIGINT, kept_count BIGINT, rounds INT, lower DOUBLE, upper DOUBLE, avg_price DOUBLE"


def find_local_outliers(sales: DataFrame, min_sales: int = 15) -> DataFrame:
    """Return sales priced outside the IQR bounds for their district, property type and year."""
    group_keys = ("district", "property_type", "year")
    eligible = with_year_month(sales.where(f"{HAS_PRICE} AND {HAS_DATE}"))
    bounds = (
        compute_iqr_bounds(price_counts(eligible, *group_keys), group_keys)
        .where(col("priced") >= min_sales)
        .selectExpr(*group_keys, "priced AS group_count", "lower", "upper")
    )
    candidates = eligible.select(
        "transaction_id", "date_of_transfer", "price", *group_keys
    )
    sales_with_bounds = lookup_join(
        candidates, materialize(bounds, "fences"), group_keys
    )
    return sales_with_bounds.withColumn("side", outlier_side()).where(
        "side IS NOT NULL"
    )


def trim_outliers(
    sales: DataFrame, keys: Sequence[str] = ("county", "property_type")
) -> DataFrame:
    """Iteratively remove each group's outliers until none remain, and return the trimmed mean.

    Operates on price counts. A group with few distinct prices is trimmed in one task, in a single pass.
    Groups too large for one task use repeated distributed passes instead, with the same result.
    """
    counts = materialize(price_counts(sales.where(HAS_PRICE), *keys), "price-counts")
    is_hot_key = build_hot_key_predicate(counts, keys, settings.PRICES_PER_TASK)
    if is_hot_key is None:
        return _trim_in_tasks(counts, keys)
    return union_by_name(
        [
            _trim_in_tasks(counts.where(~is_hot_key), keys),
            _trim_in_passes(counts.where(is_hot_key), keys),
        ]
    )


def _trim_in_tasks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    schema = f"{counts.select(*keys).schema.toDDL()}, {_TRIM_RESULT_SCHEMA}"
    return counts.groupBy(*keys).applyInArrow(
        lambda group: kernels.trim_outliers_until_stable(group, IQR_MULTIPLIER), schema
    )


def _trim_in_passes(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim in distributed passes. The remaining prices form one range, so each pass stores one row per group."""
    ranks = {**QUARTILE_RANKS, "lowest": "0", "highest": "priced - 1"}
    has_converged = expr("lowest >= lower AND highest <= upper")
    passes: list[DataFrame] = []
    remaining = counts
    while True:
        bounds = with_iqr_bounds(
            compute_order_statistics(remaining, keys, ranks)
        ).withColumn("rounds", lit(len(passes)))
        passes.append(materialize(bounds, "fences"))
        unconverged = (
            passes[-1]
            .where(~has_converged)
            .select(*keys, "lowest", "highest", "lower", "upper")
        )
        if unconverged.isEmpty():
            break
        in_range = "price BETWEEN lowest AND highest AND price BETWEEN lower AND upper"
        remaining = lookup_join(counts, unconverged, keys).where(in_range)

    initial_counts = passes[0].select(*keys, col("priced").alias("priced_count"))
    result_cols = [
        col("priced").alias("kept_count"),
        "rounds",
        "lower",
        "upper",
        mean().alias("avg_price"),
    ]
    return null_safe_join(
        union_by_name(passes).where(has_converged), initial_counts, keys
    ).select(*keys, "priced_count", *result_cols)
