"""Resumable loading of a backlog of extracts, with per-file checkpointing."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lit, struct

from deedbook.plans.loading import storable_extracts
from deedbook.runtime import filesystem
from deedbook.sources.extracts import extract_names
from deedbook.sources.sales_table import SalesTable

_LEDGER_SCHEMA = "file_name STRING, accepted BOOLEAN, finished_in_run INT"
_RUN_PREFIX = "finished_in_run="


@dataclass(frozen=True)
class BacklogLoad:
    """Loads the extracts at `source` into the sales table at `target`, tracking processed files in `ledger`.

    A file is written to the table before it is recorded in the ledger. Reloading it overwrites its own rows, so
    an interruption only requires reprocessing the in-flight files and never creates duplicates.
    """

    spark: SparkSession
    source: str
    target: str
    ledger: str

    def run(self, max_files: int | None = None, batch_size: int = 16) -> int:
        """Process up to `max_files` pending files in name order and return the number processed.

        Each batch of `batch_size` files shares one scan of the source. Larger batches make better use of a large
        cluster; smaller ones leave less to reprocess after an interruption.
        """
        self._table().create()
        run_folder = self._begin_run()
        pending = self.pending()[:max_files]
        for file_names in batched(pending, batch_size):
            self._record(self.store(*file_names), run_folder)
        return len(pending)

    def pending(self) -> list[str]:
        """Return the names of the files not yet in the ledger, in code-point order."""
        finished = {file.file_name for file in self.finished().collect()}
        return [
            name
            for name in extract_names(self.spark, self.source)
            if name not in finished
        ]

    def store(self, *file_names: str) -> dict[str, bool]:
        """Load the files that pass validation, without updating the ledger. Return whether each was accepted."""
        with storable_extracts(self.spark, self.source, file_names) as extracts:
            if extracts.files_accepted:
                self._table().append_by_file(extracts.sales)
        rejected = {
            file.file_name for file in extracts.files.where("NOT accepted").collect()
        }
        return {name: name not in rejected for name in file_names}

    def finished(self) -> DataFrame:
        """Read the ledger, which has `file_name`, `accepted` and `finished_in_run` for each processed file."""
        filesystem.make_folder(self.spark, self.ledger)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.ledger)

    def account(self) -> DataFrame:
        """Return the ledger joined with each file's current `rows_stored` and `price_sum` from the table."""
        self._table().create()
        sales = self._table().read(with_file_name=True)
        stats_df = sales.groupBy("file_name").agg(
            count("*").alias("rows_stored"), F.sum("price").alias("price_sum")
        )
        return (
            self.finished()
            .join(stats_df, "file_name", "left")
            .fillna(0, ["rows_stored", "price_sum"])
        )

    def _table(self) -> SalesTable:
        return SalesTable(self.spark, self.target)

    def _begin_run(self) -> str:
        """Create the ledger partition for a new run, so the run is counted even if it processes no files."""
        prior_runs = [
            name
            for name in filesystem.list_folder(self.spark, self.ledger)
            if name.startswith(_RUN_PREFIX)
        ]
        folder = f"{self.ledger}/{_RUN_PREFIX}{len(prior_runs) + 1}"
        filesystem.make_folder(self.spark, folder)
        return folder

    def _record(self, accepted_by_file: Mapping[str, bool], run_folder: str) -> None:
        entries = [
            struct(lit(name), lit(accepted))
            for name, accepted in accepted_by_file.items()
        ]
        entries_df = self.spark.tvf.inline(array(*entries)).toDF(
            "file_name", "accepted"
        )
        entries_df.write.parquet(run_folder, mode="append")
