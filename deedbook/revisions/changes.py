"""Monthly change data capture (CDC) records: A inserts a sale, C updates it and D deletes it.

Changes to an id are applied in order of `published_at`, then `change_id`, regardless of arrival order or
duplicate delivery.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    expr,
    lit,
    struct,
)

from deedbook.functions.sales import records_to_sales, timestamp_ntz_literal
from deedbook.operators.joins import build_hot_key_predicate, lookup_join
from deedbook.operators.ranking import get_latest_per_key
from deedbook.operators.reshape import union_by_name
from deedbook.operators.sequences import with_previous_row
from deedbook.runtime import filesystem
from deedbook.runtime.workspace import ScratchSpace
from deedbook.schema import RECORD_COLUMNS
from deedbook.sources.keyed_table import KeyedTable
from deedbook.sources.sales_table import SalesTable

ID_COLUMN = "transaction_id"
IS_VALID_CHANGE = "transaction_id IS NOT NULL AND record_status IN ('A', 'C', 'D')"
CHANGE_ORDER = ("published_at", "change_id")


def merge_changes(table: KeyedTable, changes: DataFrame) -> DataFrame:
    """Merge the latest valid change for each id into the table, and return those changes as stored.

    The merge is idempotent: replaying a change, or merging it after a newer one, has no effect.
    """
    version = struct(*CHANGE_ORDER)
    latest_changes = get_latest_per_key(
        changes.where(IS_VALID_CHANGE), [ID_COLUMN], version
    )
    return table.merge(latest_changes, version, deleted=col("record_status") == "D")


def apply_changes(table: SalesTable, changes: DataFrame) -> None:
    """Merge changes into the sales table with recomputed derived columns, then compact the table if due."""
    merge_changes(table, records_to_sales(changes, *CHANGE_ORDER))
    table.compact_if_due()


def count_net_rows_by_release(table: SalesTable, changes: DataFrame) -> dict[str, int]:
    """Return the net change in the table's row count for each release with a valid change, keyed by release time.

    Call this before merging the releases, oldest first. As in a merge, the highest version so far determines an
    id's row count, so a change that is already applied or superseded in the table contributes zero.
    """
    state = struct("version", "row_count")
    valid_changes = changes.where(
        f"{IS_VALID_CHANGE} AND published_at IS NOT NULL"
    ).withColumns(
        {
            "version": struct(*CHANGE_ORDER),
            "row_count": expr("if(record_status = 'D', 0L, 1L)"),
        }
    )
    # Both inputs are pre-aggregated, so each id's window partition has only one row per release or stored version.
    window = Window.partitionBy(ID_COLUMN).orderBy(asc_nulls_first("published_at"))
    count_before = F.max("state").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )["row_count"]
    count_after = F.max("state").over(window.rowsBetween(Window.unboundedPreceding, 0))[
        "row_count"
    ]

    with ScratchSpace(table.spark, "releases") as scratch:
        incoming_states = scratch.store(
            valid_changes.groupBy(ID_COLUMN, "published_at").agg(
                F.max(state).alias("state")
            )
        )
        existing_states = table.count_by_version(
            incoming_states.select(ID_COLUMN)
        ).select(ID_COLUMN, state.alias("state"))
        row_deltas = (
            union_by_name([incoming_states, existing_states])
            .withColumn("gained", count_after - coalesce(count_before, lit(0)))
            .where("published_at IS NOT NULL")
            .groupBy("published_at")
            .agg(F.sum("gained").alias("gained"))
        )
        return dict(row_deltas.selectExpr("string(published_at)", "gained").collect())


def build_version_history(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of sales: `change_id`, `valid_from`, `valid_to`, `ended_by` and the 16 fields.

    Each distinct initial record is a version with a null `valid_from`, and each A or C change starts a new one.
    A version is closed by the next change to its id; current versions have a null `valid_to`.
    """
    valid_changes = changes.where(IS_VALID_CHANGE)
    return union_by_name(
        [
            _build_change_versions(valid_changes),
            _build_initial_versions(records, valid_changes),
        ]
    )


def write_version_history(
    records: DataFrame, changes: DataFrame, path: str
) -> DataFrame:
    """Overwrite the Parquet directory at `path` with the version history, and return a DataFrame that reads it."""
    spark = records.sparkSession
    filesystem.require_replaceable(spark, path, "part-")
    history = build_version_history(records, changes)
    history.write.parquet(path, mode="overwrite")
    return spark.read.schema(history.schema).parquet(path)


def get_records_as_of(history: DataFrame, release_time: str) -> DataFrame:
    """Return the records that were current as of `release_time` (inclusive), e.g. `2026-06-28 11:00:00`."""
    has_started = col("valid_from").isNull() | (
        col("valid_from") <= timestamp_ntz_literal(release_time)
    )
    has_not_ended = col("valid_to").isNull() | (
        col("valid_to") > timestamp_ntz_literal(release_time)
    )
    return history.where(has_started & has_not_ended).select(*RECORD_COLUMNS)


def split_by_publication_time(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split changes into `num_batches` consecutive batches covering equal intervals of publication time."""
    span = "max(published_at) - min(published_at)"
    cutoff_exprs = [
        f"string(min(published_at) + ({span}) / {num_batches} * {index})"
        for index in range(1, num_batches)
    ]
    earlier_batches = []
    for cutoff in changes.selectExpr(*cutoff_exprs).first() if cutoff_exprs else ():
        is_in_batch = col("published_at") <= timestamp_ntz_literal(cutoff)
        earlier_batches.append(changes.where(is_in_batch))
        changes = changes.where(~is_in_batch)
    return [*earlier_batches, changes]


def _build_change_versions(valid_changes: DataFrame) -> DataFrame:
    """Build a version per A or C change. Rows are sorted newest first, so the previous row closes each version."""
    newest_first = [desc(name) for name in CHANGE_ORDER]
    lag_columns = ("published_at", "record_status")
    return (
        with_previous_row(
            valid_changes,
            [ID_COLUMN],
            newest_first,
            lag_columns,
            condense=lambda df: df.distinct(),
        )
        .where("record_status <> 'D'")
        .selectExpr(
            "change_id",
            "published_at AS valid_from",
            "previous.published_at AS valid_to",
            "previous.record_status AS ended_by",
            *RECORD_COLUMNS,
        )
    )


def _build_initial_versions(records: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Build a version per distinct initial record, closed by its id's first change. Records are shuffled only once.

    Non-skewed records are partitioned by id, which serves both the deduplication and the join. Records with hot
    keys are partitioned by all columns and matched to their few first changes with a lookup join.
    """
    first_changes = (
        valid_changes.groupBy(ID_COLUMN)
        .agg(F.min(struct(*CHANGE_ORDER, "record_status")).alias("first"))
        .selectExpr(
            ID_COLUMN,
            "first.published_at AS valid_to",
            "first.record_status AS ended_by",
        )
    )
    records = records.where(col(ID_COLUMN).isNotNull()).select(*RECORD_COLUMNS)
    is_hot_key = build_hot_key_predicate(records, [ID_COLUMN])
    non_skewed = records if is_hot_key is None else records.where(~is_hot_key)
    versions = (
        non_skewed.repartition(ID_COLUMN)
        .distinct()
        .join(first_changes, ID_COLUMN, "left")
    )
    if is_hot_key is None:
        return versions
    return union_by_name(
        [
            versions,
            lookup_join(
                records.where(is_hot_key).distinct(),
                first_changes.where(is_hot_key),
                [ID_COLUMN],
                "left",
            ),
        ]
    )
