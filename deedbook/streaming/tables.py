"""Streaming jobs that write new extract lines and change records to the sales table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deedbook.revisions.changes import apply_changes
from deedbook.sources.extracts import bad_lines, check_lines, sound_sales
from deedbook.sources.sales_table import SalesTable
from deedbook.streaming.runner import get_batch_name, start


def ingest_lines(
    lines: DataFrame,
    table: SalesTable,
    quarantine_dir: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid extract lines to the table, and write invalid ones with their error to `quarantine_dir`.

    Each micro-batch writes to its own partitions, named after the query and batch IDs. A retried batch therefore
    overwrites its earlier output, and several streams can write to the same table, one at a time.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_name = get_batch_name(batch, batch_id)
        validated = check_lines(batch).persist()
        try:
            bad_lines(validated).hint("rebalance").write.parquet(
                f"{quarantine_dir}/load={load_name}", mode="overwrite"
            )
            table.append(sound_sales(validated), load_name=load_name)
        finally:
            validated.unpersist()

    table.create()
    return start(lines.writeStream.foreachBatch(write_batch), checkpoint, interval)


def follow_changes(
    changes: DataFrame, table: SalesTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Apply a stream of change records to the sales table as upserts and deletes.

    The table tracks the latest change version for each ID, including tombstones, so the stream needs no state
    of its own to handle late, duplicate or out-of-order changes.
    """
    table.create()
    return start(
        changes.writeStream.foreachBatch(lambda batch, _: apply_changes(table, batch)),
        checkpoint,
        interval,
    )
