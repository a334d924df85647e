"""Metrics maintained incrementally from a stream of sales records.

The state store holds only running counts and exact sums for each group, never individual sales.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from deedbook.dashboard.questions import DISTRICTS_LISTED, MIN_DISTRICT_SALES
from deedbook.functions.exact import exact_percentage, exact_premium, whole_pound_mean
from deedbook.functions.sales import (
    IS_RESIDENTIAL,
    year_month_from_index,
    month_index,
    property_type_label,
)
from deedbook.operators.ranking import top_k
from deedbook.operators.reshape import union_by_name
from deedbook.operators.tallies import price_counts, totals
from deedbook.report.analyses import TYPE_LABEL_COLUMN, price_summary
from deedbook.runtime.workspace import ScratchSpace
from deedbook.sources.keyed_table import KeyedTable, StorageLayout
from deedbook.streaming.runner import get_batch_name, start, with_few_state_partitions


class LiveTypeTotals:
    """Dashboard metrics per property type, overwritten at `path` after every micro-batch."""

    _COLUMNS = """property_type_label STRING, count BIGINT, avg_price BIGINT, leasehold_count BIGINT,
        leasehold_pct DOUBLE, avg_new BIGINT, avg_existing BIGINT, premium_pct DOUBLE"""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._published = KeyedTable(spark, path, self._COLUMNS, [TYPE_LABEL_COLUMN])

    def follow(
        self, records: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the metrics from a stream of sales records."""
        metrics = totals(
            with_few_state_partitions(records), property_type_label()
        ).selectExpr(
            TYPE_LABEL_COLUMN,
            "count",
            f"{whole_pound_mean()} AS avg_price",
            "leasehold_count",
            f"{exact_percentage('leasehold_count', 'count')} AS leasehold_pct",
            f"{whole_pound_mean('new_sum', 'new_priced')} AS avg_new",
            f"{whole_pound_mean('existing_sum', 'existing_priced')} AS avg_existing",
            f"{exact_premium()} AS premium_pct",
        )
        self._published.create()
        writer = metrics.writeStream.outputMode("complete")
        return start(
            writer.foreachBatch(lambda batch, _: self._published.replace(batch)),
            checkpoint,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the metrics as of the last completed micro-batch."""
        return self._published.read()


class LiveDistrictLists:
    """Dashboard rankings of the most and least expensive districts, overwritten at `path` after every micro-batch."""

    _COLUMNS = (
        "side STRING, position INT, district STRING, count BIGINT, avg_price BIGINT"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._published = KeyedTable(spark, path, self._COLUMNS, ["side", "position"])

    def follow(
        self, records: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the rankings from a stream of sales records."""
        districts = (
            totals(with_few_state_partitions(records).where(IS_RESIDENTIAL), "district")
            .where(col("count") >= MIN_DISTRICT_SALES)
            .selectExpr("district", "count", f"{whole_pound_mean()} AS avg_price")
        )
        self._published.create()
        return start(
            districts.writeStream.outputMode("complete").foreachBatch(self._publish),
            checkpoint,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the rankings as of the last completed micro-batch."""
        return self._published.read()

    def _publish(self, districts: DataFrame, _batch_id: int) -> None:
        by_name = asc_nulls_last("district")
        sort_orders = {
            "most": [desc_nulls_first("avg_price"), by_name],
            "least": [asc_nulls_last("avg_price"), by_name],
        }
        districts.persist()
        try:
            rankings = (
                top_k(districts, sort_order, DISTRICTS_LISTED).withColumn(
                    "side", lit(side)
                )
                for side, sort_order in sort_orders.items()
            )
            self._published.replace(union_by_name(rankings))
        finally:
            districts.unpersist()


class LiveMonthlyTrend:
    """Monthly sales volume, mean price and exact median price, stored under `path`. Late data is always accepted.

    An exact median needs all of a month's prices, so sale counts per price are kept in a table partitioned by
    month. Each micro-batch reads and overwrites only the partitions of the months it contains, and the stream
    itself is stateless.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        metrics_ddl = (
            "year INT, month INT, count BIGINT, avg_price DOUBLE, median_price DOUBLE"
        )
        counts_ddl = "month_index INT, price BIGINT, n BIGINT"
        layout = StorageLayout({"period INT": "month_index"})
        self._months = KeyedTable(
            spark, f"{path}/months", metrics_ddl, ["year", "month"]
        )
        self._counts = KeyedTable(
            spark,
            f"{path}/price_counts",
            counts_ddl,
            ["month_index", "price"],
            layout=layout,
        )

    def follow(
        self, records: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the monthly metrics. With a new checkpoint, the same sales are counted again."""
        self._months.create()
        self._counts.create()
        return start(
            records.select(month_index(), "price").writeStream.foreachBatch(
                self._update
            ),
            checkpoint,
            interval,
        )

    def read(self) -> DataFrame:
        """Return one row per month, plus one with null year and month for undated sales."""
        return self._months.read()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        """Update the affected months. The batch name is committed with the counts, which makes retries idempotent."""
        batch_name = get_batch_name(batch, batch_id)
        with ScratchSpace(batch.sparkSession, "batch") as scratch:
            batch_counts = scratch.store(price_counts(batch, "month_index"))
            # Safe to collect: there is one row per calendar month, regardless of batch size.
            months = [
                row[0]
                for row in batch_counts.select("month_index").distinct().collect()
            ]
            partition_filter = col("period").isin(months) | (
                isnull("period") & lit(None in months)
            )
            if self._counts.log.current().note != batch_name:
                counts = price_counts(
                    batch_counts.unionByName(self._counts.read(partition_filter)),
                    "month_index",
                )
                self._counts.replace_folders(
                    counts.hint("rebalance", "month_index"), note=batch_name
                )
        metrics = price_summary(self._counts.read(partition_filter), "month_index")
        self._months.merge(
            metrics.select(
                *year_month_from_index(), "count", "avg_price", "median_price"
            )
        )
        self._months.compact_if_due()
