"""Helpers for reading streams and starting streaming queries."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from deedbook import settings


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files with the given schema as they arrive in `path` or its subdirectories."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval`, or processes the available data and stops if that is None."""
    configured_writer = (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )
    return configured_writer.option("checkpointLocation", checkpoint).start()


def get_batch_name(batch: DataFrame, batch_id: int) -> str:
    """Return a name for the current micro-batch that is stable across retries and unique across queries."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def with_few_state_partitions(stream: DataFrame) -> DataFrame:
    """Return the stream in a new session that has the caller's configuration but only a few state partitions.

    A query fixes its state partition count from the session's shuffle partitions on first start, and writes a file
    per partition in every micro-batch. A session sized for full tables would write thousands of files for a few totals.
    """
    spark = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - stream_session.conf.getAll.items():
        stream_session.conf.set(key, value)
    num_partitions = min(
        settings.get_shuffle_partitions(spark),
        settings.SMALL_STATE_PARTITIONS.get(spark),
    )
    stream_session.conf.set(settings.SHUFFLE_PARTITIONS, num_partitions)
    stream.createGlobalTempView(view_name)
    try:
        return stream_session.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
