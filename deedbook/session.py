"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

from deedbook.settings import SHUFFLE_PARTITIONS

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # A report generates several hundred classes; the default codegen cache of 100 forces many to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The plan description is regenerated after every stage, and the default format is verbose.
    "spark.sql.ui.explainMode": "simple",
    # A CLI run has a single user, so its sessions can share a class loader and compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Batch jobs do not benefit from low-pause GC. This only takes effect when Python launches the JVM.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=256m",
}


def get_spark_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying `overrides` on top of the package defaults.

    In local mode, shuffles use one partition per core unless the partition count is explicitly configured.
    """
    spark = (
        SparkSession.builder.appName("deedbook")
        .config(map=_DEFAULTS | (overrides or {}))
        .getOrCreate()
    )
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark
