"""Thresholds for physical execution strategies and file retention. None of them affects results.

Each is a regular Spark config, so it can be set with `--conf` or `spark.conf.set`.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer session setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast lookup table. Larger tables use a salted shuffle join.
BROADCAST_BYTES = IntSetting("spark.deedbook.broadcastBytes", 64 * 1024 * 1024)
# Row count above which a key is treated as hot and its rows are distributed across multiple tasks.
HOT_KEY_ROWS = IntSetting("spark.deedbook.hotKeyRows", 50_000)
# Maximum distinct prices per group to process with NumPy. Larger groups are processed with Spark.
PRICES_PER_TASK = IntSetting("spark.deedbook.pricesPerTask", 500_000)
# Maximum sales per market to compare in a single task. Larger markets are compared using per-day lists.
SALES_PER_TASK = IntSetting("spark.deedbook.salesPerTask", 1_000_000)
# Maximum periods for solving an index with a dense matrix. Larger indices are solved iteratively.
DENSE_PERIODS = IntSetting("spark.deedbook.densePeriods", 1500)
# Maximum size of a materialized summary to process in a single task, which avoids shuffles.
SINGLE_TASK_BYTES = IntSetting("spark.deedbook.singleTaskBytes", 1024 * 1024)
# Maximum state partitions for streams that keep one state row per property type or district.
SMALL_STATE_PARTITIONS = IntSetting("spark.deedbook.smallStatePartitions", 4)
# Hours to retain the files of previous table versions, for readers that are still using them.
RETENTION_HOURS = IntSetting("spark.deedbook.retentionHours", 24)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
