"""Write partitioned output with concurrent file writers to avoid a sort.

By default, Spark first sorts each task's rows by the partition columns, buffering them in memory or spilling to disk.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import desc, xxhash64

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# At this many open files, a task falls back to sorting its remaining rows. Each open file buffers one row group.
_MAX_OPEN_FILES = 48
_ROW_GROUP_BYTES = 16 * 1024 * 1024

_running_writes: Counter[SparkSession] = Counter()
_lock = Lock()


def build_rare_partition_predicate(
    rows: DataFrame, partition_columns: Sequence[str]
) -> Column | None:
    """Return a predicate for rows outside the largest partitions, or None if all fit under the open file limit.

    The predicate only selects the write strategy, so `rows` may be a cheaper proxy for the data being written.
    """
    partition_hash = xxhash64(*partition_columns)
    counts_df = rows.groupBy(partition_hash.alias("folder_hash")).count()
    top_hashes = [
        row.folder_hash
        for row in counts_df.orderBy(desc("count"), "folder_hash").take(_MAX_OPEN_FILES)
    ]
    return (
        ~partition_hash.isin(top_hashes[:-1])
        if len(top_hashes) == _MAX_OPEN_FILES
        else None
    )


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    options: Mapping[str, str],
    is_rare: Column | None = None,
) -> None:
    """Append `rows` to the Parquet dataset at `path`, partitioned by `partition_columns`.

    Rows matching `is_rare` are read in a second pass and rebalanced by partition into moderately sized tasks.
    Only those rows are sorted, so a few rare partition values cannot force a task to sort all its other rows.
    """

    def save(writer: DataFrameWriter) -> None:
        writer.options(**options).partitionBy(*partition_columns).parquet(
            path, mode="append"
        )

    with unsorted_writer(rows if is_rare is None else rows.where(~is_rare)) as writer:
        save(writer)
    if is_rare is not None:
        save(rows.where(is_rare).hint("rebalance", *partition_columns).write)


@contextmanager
def unsorted_writer(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a writer that keeps one file open per output partition.

    Spark only exposes this as a session config, so it stays set until the last concurrent write finishes.
    A value already configured on the session is left unchanged.
    """
    spark = rows.sparkSession
    with _lock:
        if (
            owns_setting := spark in _running_writes
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _running_writes[spark] += 1
    try:
        yield rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    finally:
        if owns_setting:
            with _lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)
