"""Entry points for the reissue and change-file jobs on a data directory. Any tables are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.revisions import changes, reissues, releases
from deedbook.revisions.summary import MonthlySummary
from deedbook.runtime.workspace import create_scratch_folder
from deedbook.schema import RECORD_COLUMNS
from deedbook.sources.datasets import read_dataset, read_sales
from deedbook.sources.sales_table import SalesTable


def replace_reissued_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a table, overwrite only the reissued years, and return the table's records."""
    table = SalesTable(
        spark,
        f"{create_scratch_folder(spark, 'reissue')}/transactions",
        clustered=False,
    )
    table.replace(read_sales(spark, data_dir))
    table.replace_years(read_sales(spark, data_dir, "reissued_transfers"))
    return table.read().select(*RECORD_COLUMNS)


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales added, removed or changed by the reissue."""
    return reissues.diff_issues(
        *_read_history_and_dataset(spark, data_dir, "reissued_transfers")
    )


def monthly_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales volume and median price before and after the reissue."""
    return reissues.compute_monthly_revisions(
        *_read_history_and_dataset(spark, data_dir, "reissued_transfers")
    )


def apply_sale_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a table, merge the change files on transaction ID, and return the result."""
    table = SalesTable(spark, create_scratch_folder(spark, "amended"), clustered=False)
    table.create(read_sales(spark, data_dir))
    changes.apply_changes(table, read_dataset(spark, data_dir, "transfer_changes"))
    return table.read().select(*RECORD_COLUMNS)


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of every version of each sale with its validity period (SCD Type 2)."""
    path = f"{create_scratch_folder(spark, 'history')}/versions"
    return changes.write_version_history(
        *_read_history_and_dataset(spark, data_dir, "transfer_changes"), path
    )


def update_monthly_summary(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Create a summary table by district and month, apply the change files in batches, and return the result."""
    history_df, changes_df = _read_history_and_dataset(
        spark, data_dir, "transfer_changes"
    )
    summary = MonthlySummary(spark, create_scratch_folder(spark, "summary"))
    summary.create(history_df)
    for batch_df in changes.split_by_publication_time(changes_df, batches):
        summary.apply(batch_df)
    return summary.read()


def figures_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property type's sales volume and mean price as of every release that changed its totals."""
    return releases.figures_by_release(
        *_read_history_and_dataset(spark, data_dir, "transfer_changes")
    )


def registration_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of delays in months from sale to publication, excluding negative delays."""
    return releases.compute_registration_delays(
        read_dataset(spark, data_dir, "transfer_changes")
    )


def monthly_volume_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each recent month's final sales volume, accounting for late registrations."""
    return releases.nowcast_volumes(read_dataset(spark, data_dir, "transfer_changes"))


def _read_history_and_dataset(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "transfers"), read_dataset(
        spark, data_dir, name
    )
