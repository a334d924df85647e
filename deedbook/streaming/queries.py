"""Entry points that replay a full dataset from a data directory through each streaming job.

Each writes to a new scratch directory and returns the stored output after the last micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession

from deedbook.runtime.workspace import create_scratch_folder
from deedbook.schema import RECORD_COLUMNS
from deedbook.sources.datasets import read_dataset, read_sales
from deedbook.sources.sales_table import SalesTable
from deedbook.streaming.alerts import OutlierAlerts
from deedbook.streaming.figures import (
    LiveDistrictLists,
    LiveMonthlyTrend,
    LiveTypeTotals,
)
from deedbook.streaming.replay import replay
from deedbook.streaming.tables import follow_changes, ingest_lines

# The streaming aggregations receive every row, but only the columns they need.
_METRIC_INPUT_COLUMNS = ("property_type", "new_build", "duration", "price")


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream extract lines into the sales table, quarantining invalid ones, and return the table."""
    output_dir = create_scratch_folder(spark, "ingest")
    table = SalesTable(spark, f"{output_dir}/transactions", clustered=False)
    replay(
        read_dataset(spark, data_dir, "extract_lines"),
        lambda lines, checkpoint: ingest_lines(
            lines, table, f"{output_dir}/bad_lines", checkpoint
        ),
    )
    return table.read()


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical sales, merge streamed change records in any order, and return the table."""
    table = SalesTable(spark, create_scratch_folder(spark, "amended"), clustered=False)
    table.create(read_sales(spark, data_dir))
    replay(
        read_dataset(spark, data_dir, "transfer_changes"),
        lambda changes, checkpoint: follow_changes(changes, table, checkpoint),
    )
    return table.read().select(*RECORD_COLUMNS)


def stream_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales and return the dashboard metrics for each property type."""
    metrics = LiveTypeTotals(spark, create_scratch_folder(spark, "type-totals"))
    replay(
        read_dataset(spark, data_dir, "transfers").select(*_METRIC_INPUT_COLUMNS),
        metrics.follow,
    )
    return metrics.read()


def stream_district_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales and return the dashboard's most and least expensive districts."""
    rankings = LiveDistrictLists(spark, create_scratch_folder(spark, "district-lists"))
    replay(
        read_dataset(spark, data_dir, "transfers").select(
            "district", *_METRIC_INPUT_COLUMNS
        ),
        rankings.follow,
    )
    return rankings.read()


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales and return each month's volume, mean and exact median price, including late data."""
    trend = LiveMonthlyTrend(spark, create_scratch_folder(spark, "monthly-trend"))
    replay(
        read_dataset(spark, data_dir, "transfers").select("date_of_transfer", "price"),
        trend.follow,
    )
    return trend.read()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each streamed addition or correction priced outside its type's historical IQR bounds."""
    alerts = OutlierAlerts(spark, create_scratch_folder(spark, "alerts"))
    alerts.fix_fences(read_dataset(spark, data_dir, "transfers"))
    replay(read_dataset(spark, data_dir, "transfer_changes"), alerts.follow)
    return alerts.read()
