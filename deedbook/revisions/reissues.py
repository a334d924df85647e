"""Compare reissued yearly extracts with the sales history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from deedbook.functions.rounding import percent_change
from deedbook.functions.sales import HAS_DATE, start_of_year, with_year_month
from deedbook.operators.reshape import union_by_name
from deedbook.report.analyses import price_summary
from deedbook.schema import RECORD_COLUMNS


def filter_to_reissued_years(history_df: DataFrame, reissue_df: DataFrame) -> DataFrame:
    """Filter the history to the calendar years in the reissue, treating null dates as a separate year."""
    year = F.year("date_of_transfer")
    # Safe to collect: there is one row per calendar year, regardless of the size of the reissue.
    years = [row[0] for row in reissue_df.select(year).distinct().collect()]
    non_null_years = [value for value in years if value is not None]
    date = col("date_of_transfer")

    predicate = date.isNull() if None in years else lit(False)
    if non_null_years:
        predicate |= (
            (date >= start_of_year(min(non_null_years)))
            & (date < start_of_year(max(non_null_years) + 1))
            & year.isin(non_null_years)
        )
    return history_df.where(predicate)


def diff_issues(history_df: DataFrame, reissue_df: DataFrame) -> DataFrame:
    """Return one row per transaction ID added, removed or changed by the reissue.

    Each ID is compared by its set of distinct records on each side. `changed_fields` is populated only
    when both sides have exactly one distinct record.
    """
    distinct_df = (
        _union_issues(history_df, reissue_df)
        .where("transaction_id IS NOT NULL")
        .groupBy(*RECORD_COLUMNS)
        .agg(
            expr("bool_or(issue = 'old') AS in_old"),
            expr("bool_or(issue = 'new') AS in_new"),
        )
    )
    # The second shuffle includes the full record only when it is missing from the other side.
    record_sql = f"struct({', '.join(RECORD_COLUMNS)})"
    agg_exprs = [
        expr(sql)
        for side, other_side in (("old", "new"), ("new", "old"))
        for sql in (
            f"count_if(in_{side}) AS {side}_records",
            f"max(if(in_{side}, price, NULL)) AS {side}_price",
            f"max(if(in_{other_side}, NULL, {record_sql})) AS {side}_only",
        )
    ]
    changed_fields_sql = ", ".join(
        f"if(old_only.{name} <=> new_only.{name}, NULL, '{name}')"
        for name in RECORD_COLUMNS
    )
    return (
        distinct_df.groupBy("transaction_id")
        .agg(*agg_exprs)
        .where("old_only IS NOT NULL OR new_only IS NOT NULL")
        .selectExpr(
            "transaction_id",
            "CASE WHEN old_records = 0 THEN 'added' WHEN new_records = 0 THEN 'removed' ELSE 'changed' END AS change",
            f"if(old_records = 1 AND new_records = 1, concat_ws(',', {changed_fields_sql}), NULL) AS changed_fields",
            "old_price",
            "new_price",
        )
    )


def compute_monthly_revisions(
    history_df: DataFrame, reissue_df: DataFrame
) -> DataFrame:
    """Compute monthly sales volume and exact median price before and after the reissue."""
    summary_df = price_summary(
        with_year_month(_union_issues(history_df, reissue_df.where(HAS_DATE))),
        "year",
        "month",
        "issue",
    )
    agg_exprs = [
        expr(sql)
        for side in ("old", "new")
        for sql in (
            f"sum(if(issue = '{side}', count, 0)) AS {side}_count",
            f"max(if(issue = '{side}', median_price, NULL)) AS {side}_median",
        )
    ]
    return (
        summary_df.groupBy("year", "month")
        .agg(*agg_exprs)
        .select(
            "year",
            "month",
            "old_count",
            "new_count",
            expr("new_count - old_count AS count_change"),
            "old_median",
            "new_median",
            percent_change(col("new_median"), col("old_median")).alias(
                "median_change_pct"
            ),
        )
    )


def _union_issues(history_df: DataFrame, reissue_df: DataFrame) -> DataFrame:
    issues = {
        "old": filter_to_reissued_years(history_df, reissue_df),
        "new": reissue_df,
    }
    return union_by_name(
        df.withColumn("issue", lit(name)) for name, df in issues.items()
    )
