"""Entry points that run the loading and reporting jobs end to end on a data folder.

Each writes to a new scratch folder, then reads its output back and returns it. To keep the output, call the
underlying job with your own paths.
"""

from pyspark.sql import DataFrame, SparkSession
from deedbook.operators.reshape import unpivot_tables, union_by_name
from deedbook.plans.backlog import BacklogLoad
from deedbook.plans.curating import curate_sales
from deedbook.plans.releasing import publish_releases
from deedbook.plans.reporting import run_report, write_chart_data
from deedbook.quality.profile import describe_columns
from deedbook.revisions.changes import apply_changes
from deedbook.runtime.workspace import create_scratch_folder
from deedbook.schema import RECORD_COLUMNS
from deedbook.sources.datasets import dataset_path, read_dataset, read_sales
from deedbook.sources.sales_table import SalesTable

DATABASE_URL_SETTING = "spark.deedbook.databaseUrl"


def resume_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the failure and recovery of a backlog load, and return its per-file summary.

    The first run processes half the files and stops at the worst-case point: the next file is written but not
    yet in the ledger. The second run finishes the backlog, and the third finds no pending files.
    """
    folder = create_scratch_folder(spark, "backlog")
    backlog = BacklogLoad(
        spark, _extracts_path(data_dir), f"{folder}/transactions", f"{folder}/ledger"
    )
    files = backlog.pending()
    midpoint = len(files) // 2
    backlog.run(max_files=midpoint)
    if files:
        backlog.store(files[midpoint])
    backlog.run()
    backlog.run()
    return backlog.account()


def create_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the sales table, repeat the creation to show it is idempotent, and describe the columns."""
    table = SalesTable(spark, _table_path(spark), clustered=False)
    table.create()
    table.append(read_sales(spark, data_dir))
    table.create()
    return describe_columns(spark.sql(table.select_sql()))


def clustered_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales clustered for lookups by type, location and date, and return the table."""
    return _create_history_table(spark, data_dir, clustered=True).read()


def refresh_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales, run a full refresh from the reissued dataset, and return the table."""
    table = _create_history_table(spark, data_dir)
    table.replace(read_sales(spark, data_dir, "reissued_transfers"))
    return table.read()


def curate_market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change files, write market and excluded records separately, and return both with exclusion reasons."""
    history = _create_history_table(spark, data_dir)
    market = SalesTable(spark, _table_path(spark), clustered=False)
    apply_changes(history, read_dataset(spark, data_dir, "transfer_changes"))
    excluded_df = curate_sales(
        history.read(), market, create_scratch_folder(spark, "excluded")
    )
    return union_by_name([market.read().select(*RECORD_COLUMNS), excluded_df])


def insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full report on the extracts, and return its summary and three lists with one row per cell."""
    report = run_report(
        spark,
        _extracts_path(data_dir),
        f"{create_scratch_folder(spark, 'report')}/output",
    )
    return unpivot_tables({**report.sections, **report.lists}, "section")


def report_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight chart datasets for the extracts, and return them with one row per cell."""
    charts = write_chart_data(
        spark,
        _extracts_path(data_dir),
        f"{create_scratch_folder(spark, 'report')}/charts",
    )
    return unpivot_tables(charts, "dataset")


def _extracts_path(data_dir: str) -> str:
    return dataset_path(data_dir, "extract_lines")


def _table_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'table')}/transactions"


def _create_history_table(
    spark: SparkSession, data_dir: str, clustered: bool = False
) -> SalesTable:
    table = SalesTable(spark, _table_path(spark), clustered)
    table.replace(read_sales(spark, data_dir))
    return table
