"""Replay stored rows through a streaming job to backfill its output and exercise checkpoint recovery."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, width_bucket
from pyspark.sql.streaming import StreamingQuery

from deedbook.runtime import filesystem
from deedbook.runtime.workspace import create_scratch_folder
from deedbook.sources.folders import unsorted_writer
from deedbook.streaming.runner import stream_parquet


def replay(
    df: DataFrame,
    start_job: Callable[[DataFrame, str], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Feed `df` in `num_batches` batches to `start_job(stream, checkpoint)`, restarting the job before the last.

    Rows are assigned to batches by a hash of their position, so old rows arrive late and duplicates span batches.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark, "replay")
    staging_dir = f"{scratch_dir}/outbox"
    input_dir = f"{scratch_dir}/inbox"
    batch_number = width_bucket(
        F.hash(monotonically_increasing_id()), lit(-(2**31)), lit(2**31), num_batches
    )
    with unsorted_writer(df.withColumn("delivery", batch_number)) as writer:
        writer.partitionBy("delivery").parquet(staging_dir)
    filesystem.make_folder(spark, input_dir)

    for batches in filter(None, (range(1, num_batches), [num_batches])):
        file_count = sum(
            _deliver_batch(spark, f"{staging_dir}/delivery={i}", f"{input_dir}/{i}")
            for i in batches
        )
        stream = stream_parquet(
            spark,
            input_dir,
            df.schema,
            files_per_batch=max(1, math.ceil(file_count / len(batches))),
        )
        start_job(stream, f"{scratch_dir}/checkpoint").awaitTermination()


def _deliver_batch(spark: SparkSession, source: str, target: str) -> int:
    """Move a staged batch into the input directory in one operation, and return its file count."""
    file_count = len(filesystem.list_folder(spark, source))
    if file_count:
        filesystem.move(spark, source, target)
    return file_count
