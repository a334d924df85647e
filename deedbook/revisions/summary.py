"""A summary table by district and month, updated incrementally from the change files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from deedbook.functions.sales import month_index, with_year_month
from deedbook.operators.joins import lookup_join, bloom_filter_join
from deedbook.operators.reshape import outer_join_all
from deedbook.report.analyses import price_summary
from deedbook.revisions.changes import CHANGE_ORDER, ID_COLUMN, merge_changes
from deedbook.runtime.concurrency import run_together
from deedbook.runtime.workspace import ScratchSpace
from deedbook.schema import CHANGE_VERSION_TYPE
from deedbook.sources.clustering import build_pushdown_predicate
from deedbook.sources.keyed_table import KeyedTable, StorageLayout

_GROUP_KEYS = ("district", "year", "month")
_SALE_COLUMNS = {
    ID_COLUMN: "STRING",
    "district": "STRING",
    "date_of_transfer": "TIMESTAMP_NTZ",
    "price": "BIGINT",
}
_SUMMARY_SCHEMA = "district STRING, year INT, month INT, count BIGINT, avg_price DOUBLE, median_price DOUBLE"


class MonthlySummary:
    """Sales volume, mean price and exact median price by district and month, stored under `path`.

    Change records have no before-image, and a median cannot be updated from its previous value. The four source
    columns are therefore stored in two auxiliary tables: one clustered by ID, to find a changed sale's previous
    group, and one by month and district, to recompute affected groups. A small batch scans little of either.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        sale_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _SALE_COLUMNS.items()
        )
        id_layout = StorageLayout(clustered_by=[ID_COLUMN])
        group_layout = StorageLayout(clustered_by=["month_index", "district"])
        self._spark = spark
        self._by_id = KeyedTable(
            spark,
            f"{path}/by_id",
            sale_schema,
            [ID_COLUMN],
            CHANGE_VERSION_TYPE,
            id_layout,
        )
        self._by_group = KeyedTable(
            spark,
            f"{path}/by_group",
            f"{sale_schema}, month_index INT",
            [ID_COLUMN],
            layout=group_layout,
        )
        self._groups = KeyedTable(
            spark, f"{path}/summary", _SUMMARY_SCHEMA, _GROUP_KEYS
        )

    def create(self, records_df: DataFrame) -> None:
        """Initialize the summary and auxiliary tables from `records_df` if they do not exist."""
        self._groups.create(price_summary(with_year_month(records_df), *_GROUP_KEYS))
        if self._by_id.exists() and self._by_group.exists():
            return
        # Reuse the summary's counts to avoid another scan of the records.
        row_count = self.read().selectExpr("coalesce(sum(count), 0)").first()[0]
        writes = {
            "by id": lambda: self._by_id.create(records_df, row_count),
            "by group": lambda: self._by_group.create(
                records_df.select("*", month_index()), row_count
            ),
        }
        run_together(self._spark, writes)

    def apply(self, changes_df: DataFrame) -> DataFrame:
        """Recompute the groups affected by a batch of changes and return their updated rows.

        A group with no remaining sales is deleted and returned with a null count. Applying a batch is idempotent,
        even after a partial failure: the superseded rows that identify the affected groups remain
        readable until the summary has been written.
        """
        ids_df = merge_changes(
            self._by_id,
            changes_df.select(*CHANGE_ORDER, "record_status", *_SALE_COLUMNS),
        ).select(ID_COLUMN)
        id_predicate = build_pushdown_predicate(ids_df, ID_COLUMN)

        def find_affected_groups() -> DataFrame:
            versions_df = bloom_filter_join(
                self._by_id.read_all_versions().where(id_predicate),
                ids_df,
                [ID_COLUMN],
                "semi",
                scratch,
            )
            return scratch.store(
                with_year_month(versions_df)
                .select(*_GROUP_KEYS, month_index())
                .distinct()
            )

        def sync_by_group_table() -> DataFrame:
            active_df = self._by_id.read_merged(id_predicate).withColumn(
                "survives", lit(True)
            )
            updates_df = ids_df.join(active_df, ID_COLUMN, "left").select(
                "*", month_index()
            )
            return self._by_group.merge(updates_df, deleted=isnull("survives"))

        with ScratchSpace(self._spark, "summary") as scratch:
            affected_df = run_together(
                self._spark,
                {"groups": find_affected_groups, "copy": sync_by_group_table},
            )["groups"]
            group_predicate = build_pushdown_predicate(
                affected_df, "month_index"
            ) & build_pushdown_predicate(affected_df, "district")
            candidates_df = self._by_group.read(group_predicate, scratch=scratch)
            sales_df = lookup_join(
                with_year_month(candidates_df), affected_df, _GROUP_KEYS, "semi"
            )
            recomputed_df = outer_join_all(
                [affected_df, price_summary(sales_df, *_GROUP_KEYS)], *_GROUP_KEYS
            )
            updated_df = self._groups.merge(
                recomputed_df, deleted=col("count").isNull()
            )

        for table in (self._by_id, self._by_group, self._groups):
            table.compact_if_due()
        return updated_df

    def read(self) -> DataFrame:
        """Return one row per district and month with at least one sale."""
        return self._groups.read()
