"""Shared scratch space that is accessible to all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from functools import cache
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from deedbook import settings
from deedbook.runtime.filesystem import make_temp_folder, qualify_path, get_folder_size

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    In local mode, this defaults to a temporary directory. On a cluster it must be configured explicitly,
    and a `file:` path is rejected unless a probe confirms that it is a shared mount.
    """
    sc = spark.sparkContext
    is_local_mode = sc.master.startswith("local")
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if is_local_mode:
        return checkpoint_dir.rstrip("/") if checkpoint_dir else _local_temp_folder()
    if not checkpoint_dir or (
        _is_local_path(spark, checkpoint_dir)
        and not _is_shared_storage(spark, checkpoint_dir)
    ):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return checkpoint_dir.rstrip("/")


class ScratchSpace:
    """A temporary directory for intermediate results, created under the checkpoint directory.

    It is deleted at the end of a `with` block, or otherwise on application exit.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.folder = f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
        self._remove = make_temp_folder(spark, self.folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        """Delete the directory and its contents."""
        self._remove()

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize `frame` as Parquet and return a DataFrame that reads it back.

        Unlike a cache, the files survive executor loss, truncate the lineage, and allow downstream column pruning.
        """
        path = f"{self.folder}/{uuid.uuid4().hex}"
        frame.write.parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted on application exit."""
    return ScratchSpace(spark, purpose).folder


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write `frame` to scratch space and read it back. The files are deleted on application exit."""
    return ScratchSpace(frame.sparkSession, purpose).store(frame)


def materialize_summary(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize `frame`, coalescing small results to one partition so grouping and sorting need no shuffle."""
    spark = frame.sparkSession
    scratch = ScratchSpace(frame.sparkSession, purpose)
    stored_df = scratch.store(frame)
    return (
        stored_df.coalesce(1)
        if get_folder_size(spark, scratch.folder)
        <= settings.SINGLE_TASK_BYTES.get(spark)
        else stored_df
    )


@cache
def _local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="deedbook-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def _is_local_path(spark: SparkSession, folder: str) -> bool:
    return (folder if ":" in folder else qualify_path(spark, folder)).startswith(
        "file:"
    )


@cache
def _is_shared_storage(spark: SparkSession, folder: str) -> bool:
    """Check whether `folder` is shared by writing one row per core and verifying that all can be read back."""
    probe_dir = f"{folder}/probe-{uuid.uuid4().hex}"
    num_partitions = spark.sparkContext.defaultParallelism
    cleanup = make_temp_folder(spark, probe_dir)
    try:
        spark.range(num_partitions, numPartitions=num_partitions).write.parquet(
            f"{probe_dir}/rows"
        )
        return (
            spark.read.schema("id LONG").parquet(f"{probe_dir}/rows").count()
            == num_partitions
        )
    except (Py4JJavaError, PySparkException):
        return False
    finally:
        cleanup()
