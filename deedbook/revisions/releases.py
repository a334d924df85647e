"""Measure how monthly releases of change records revise previously published metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_distinct,
    expr,
    lead,
    row_number,
    struct,
    to_date,
)

from deedbook.functions.exact import exact_sum
from deedbook.functions.rounding import percentage, rounded_mean
from deedbook.functions.sales import HAS_DATE, year_month_from_index, month_index
from deedbook.operators.joins import lookup_join
from deedbook.operators.ranking import get_latest_per_key
from deedbook.operators.reshape import union_by_name
from deedbook.revisions.changes import CHANGE_ORDER, ID_COLUMN, IS_VALID_CHANGE
from deedbook.runtime.workspace import materialize

# Net change in a property type's totals per release, from added (`sign` 1) and retracted (`sign` -1) rows.
_DELTA_AGGREGATES = {
    "count": "sum(sign)",
    "priced": "sum(if(price IS NULL, 0, sign))",
    "price_sum": exact_sum("zeroifnull(price)", times="sign"),
}


def figures_by_release(records_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Compute each property type's `count` and `avg_price` as of every release date that changed its totals.

    Baseline rows have a null `release_date`. To avoid rebuilding the table for each release, the metrics use
    running sums of signed deltas: each row is added when it takes effect and retracted when superseded or deleted.
    """
    deltas_df = (
        _build_signed_deltas(records_df, changes_df)
        .groupBy("release_date", "property_type")
        .agg(
            *(
                expr(f"{sql} AS {name}_change")
                for name, sql in _DELTA_AGGREGATES.items()
            )
        )
        .where(" OR ".join(f"{name}_change <> 0" for name in _DELTA_AGGREGATES))
    )
    running_window = Window.partitionBy("property_type").orderBy(
        asc_nulls_first("release_date")
    )
    totals_df = deltas_df.withColumns(
        {
            name: F.sum(f"{name}_change").over(running_window)
            for name in _DELTA_AGGREGATES
        }
    )
    return totals_df.select(
        "release_date",
        "property_type",
        "count",
        "count_change",
        rounded_mean().alias("avg_price"),
    )


def compute_registration_delays(changes_df: DataFrame) -> DataFrame:
    """Count `additions` by `delay_months` from sale to publication, with the `cumulative_pct` at each delay."""
    delays_df = (
        _count_additions_by_month(changes_df)
        .groupBy("delay_months")
        .agg(F.sum("additions").alias("additions"))
    )
    return _with_cumulative_share(delays_df).orderBy("delay_months")


def nowcast_volumes(changes_df: DataFrame) -> DataFrame:
    """Return the registered and expected final sales counts for each sale month since the first release.

    Recent months are undercounted because most of their sales are not yet registered. To compensate, each month's
    count is divided by the share of all additions that were published within its `age_months`.
    """
    additions_df = _count_additions_by_month(changes_df)
    release_month = col("month_index") + col("delay_months")
    first_release, last_release = (
        agg_func(release_month).over(Window.partitionBy())
        for agg_func in (F.min, F.max)
    )
    monthly_df = (
        additions_df.withColumns(
            {
                "first_release": first_release,
                "age_months": last_release - col("month_index"),
            }
        )
        .where("month_index >= first_release")
        .groupBy("month_index", "age_months")
        .agg(F.sum("additions").alias("registered_count"))
    )
    # Use each month's age as its delay, so the cumulative window gives it the share published by that age.
    combined_df = union_by_name(
        [
            additions_df.drop("month_index"),
            monthly_df.withColumn("delay_months", col("age_months")),
        ]
    )
    return (
        _with_cumulative_share(combined_df)
        .where("month_index IS NOT NULL")
        .orderBy("month_index")
        .select(
            *year_month_from_index(),
            "age_months",
            "registered_count",
            col("cumulative_pct").alias("complete_pct"),
            percentage("registered_count", "cumulative_pct").alias("expected_count"),
        )
    )


def _build_signed_deltas(records_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    sale_columns = ("property_type", "price")
    valid_df = changes_df.where(IS_VALID_CHANGE).select(
        ID_COLUMN,
        to_date("published_at").alias("release_date"),
        *CHANGE_ORDER,
        "record_status",
        *sale_columns,
    )
    # Changes are deduplicated to the latest per ID and day, which bounds the window size even for a hot key.
    id_window = Window.partitionBy(ID_COLUMN).orderBy("release_date")
    window_columns = {
        "step": row_number().over(id_window),
        "next_release": lead("release_date").over(id_window),
    }
    latest_df = get_latest_per_key(
        valid_df, [ID_COLUMN, "release_date"], struct(*CHANGE_ORDER)
    ).drop(*CHANGE_ORDER)
    sequenced_df = materialize(latest_df.withColumns(window_columns), "release-steps")

    first_releases_df = sequenced_df.where("step = 1").selectExpr(
        ID_COLUMN, "release_date AS next_release"
    )
    baseline_df = lookup_join(
        records_df.select(ID_COLUMN, *sale_columns),
        first_releases_df,
        [ID_COLUMN],
        "left",
    )
    versions_df = union_by_name(
        [baseline_df, sequenced_df.where("record_status <> 'D'")]
    )
    signed_events = expr(
        "stack(2, 1, release_date, -1, next_release) AS (sign, release_date)"
    )
    return versions_df.select(*sale_columns, signed_events).where(
        "sign = 1 OR release_date IS NOT NULL"
    )


def _count_additions_by_month(changes_df: DataFrame) -> DataFrame:
    """Count `additions` by sale month and delay, dropping those published before their sale month as invalid."""
    delay = (month_index("published_at") - month_index()).alias("delay_months")
    return (
        changes_df.where(f"record_status = 'A' AND {HAS_DATE}")
        .select("change_id", month_index(), delay)
        .where("delay_months >= 0")
        .groupBy("month_index", "delay_months")
        .agg(count_distinct("change_id").alias("additions"))
    )


def _with_cumulative_share(delays_df: DataFrame) -> DataFrame:
    """Add `cumulative_pct`. The unpartitioned windows are safe because the input is already aggregated by month."""
    running_total = F.sum("additions").over(Window.orderBy("delay_months"))
    return delays_df.withColumn(
        "cumulative_pct",
        percentage(running_total, F.sum("additions").over(Window.partitionBy())),
    )
