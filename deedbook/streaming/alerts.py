"""Alerts for incoming additions and corrections whose price is an outlier relative to historical sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.streaming import StreamingQuery

from deedbook.operators.joins import can_broadcast, null_safe_join
from deedbook.operators.quantiles import outlier_side, compute_iqr_bounds
from deedbook.operators.tallies import price_counts
from deedbook.sources.keyed_table import KeyedTable
from deedbook.streaming.runner import start

_TYPE_KEYS = ("property_type",)
_BOUNDS_SCHEMA = "property_type STRING, priced BIGINT, lower DOUBLE, upper DOUBLE"
# Any type ranked below this limit by frequency accounts for less than 0.1% of historical sales.
_MAX_COMMON_TYPES = 1000
_ALERT_COLUMNS = {
    "change_id": "BIGINT",
    "published_at": "TIMESTAMP_NTZ",
    "transaction_id": "STRING",
    "property_type": "STRING",
    "price": "BIGINT",
    "lower": "DOUBLE",
    "upper": "DOUBLE",
    "side": "STRING",
}


class OutlierAlerts:
    """Interquartile range (IQR) bounds per property type and the resulting outlier alerts, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._alerts = f"{path}/alerts"
        self._fences = KeyedTable(spark, f"{path}/fences", _BOUNDS_SCHEMA, _TYPE_KEYS)

    def fix_fences(self, history: DataFrame) -> None:
        """Compute and store IQR bounds from `history`. Existing bounds are kept, as a restart must not change them."""
        self._fences.create(
            compute_iqr_bounds(price_counts(history, *_TYPE_KEYS), _TYPE_KEYS)
        )

    def follow(
        self, changes: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Append one alert for each streamed addition or correction whose price is outside its IQR bounds.

        A change may be redelivered at any time, so deduplication state never expires. It holds only alerted IDs.
        """
        alerts = (
            self._with_fences(changes.where("record_status IN ('A', 'C')"))
            .withColumn("side", outlier_side())
            .where("side IS NOT NULL")
            .select(*_ALERT_COLUMNS)
            .dropDuplicates(["change_id"])
        )
        return start(
            alerts.writeStream.format("parquet").option("path", self._alerts),
            checkpoint,
            interval,
        )

    def read(self) -> DataFrame:
        """Return all alerts from committed micro-batches."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _ALERT_COLUMNS.items()
        )
        return self._spark.read.schema(schema).parquet(self._alerts)

    def _with_fences(self, changes: DataFrame) -> DataFrame:
        """Join changes to their IQR bounds. If the bounds are too large to broadcast, shuffle only the rare types."""
        bounds = self._fences.read()
        if can_broadcast(bounds):
            return null_safe_join(changes, broadcast(bounds), _TYPE_KEYS)
        common_bounds = broadcast(
            bounds.orderBy(desc("priced"), *_TYPE_KEYS).limit(_MAX_COMMON_TYPES)
        )
        rare_changes = null_safe_join(changes, common_bounds, _TYPE_KEYS, "anti")
        return null_safe_join(changes, common_bounds, _TYPE_KEYS).unionByName(
            null_safe_join(rare_changes, bounds.hint("merge"), _TYPE_KEYS)
        )
