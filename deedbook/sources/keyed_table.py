"""A Parquet table that supports atomic overwrites and atomic upserts and deletes by key.

Plain Parquet has no MERGE, and this package does not depend on a table format that adds one.

The table is merge-on-read: a merge writes only the changed rows, so its cost does not grow with the table, and
readers apply them to the base rows. Accumulated changes are compacted once they grow large.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, isnull, lit
from pyspark.sql.types import StructType

from deedbook.operators.joins import needs_bloom_filter, bloom_filter_join
from deedbook.operators.ranking import get_latest_per_key
from deedbook.operators.reshape import conform_to_schema, create_empty_df
from deedbook.runtime import filesystem
from deedbook.runtime.workspace import ScratchSpace
from deedbook.sources.clustering import build_clustered_writer
from deedbook.sources.folders import build_rare_partition_predicate, write_partitioned
from deedbook.sources.versions import CHANGES, ROWS, Version, VersionLog

# Compact once this many merges are pending and their size reaches this fraction of the base data.
_MERGES_BEFORE_COMPACTION = 8
_COMPACTION_THRESHOLD_RATIO = 0.25
# A stream of small merges into a huge table would take years to reach that ratio, and slow every read meanwhile.
_MAX_MERGES = 256
_METADATA_COLUMNS = ("_version", "_deleted")


@dataclass(frozen=True)
class StorageLayout:
    """Partitioning, clustering and writer options for a table.

    `folders` maps each partition column's DDL to the SQL expression that computes it. Within a partition, rows are
    sorted by `clustered_by`. `options` are passed to the Parquet writer. Set `has_strays` if unclustered rows arrive
    unordered and outlier values can create any number of partitions; each write then counts rows per partition first.
    """

    folders: Mapping[str, str] = field(default_factory=dict)
    clustered_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    has_strays: bool = False


class KeyedTable:
    """A table at `path` whose `columns`, given as DDL, include the `keys`. Supports one writer at a time.

    Rows passed to `replace` may have duplicate keys; a change to such a key supersedes all of its rows. With a
    `version_type`, every change carries a version and the highest wins. Without one, the last merge wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        version_type: str | None = None,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = keys
        self.log = VersionLog(spark, path)
        self._schema = StructType.fromDDL(
            f"{columns}, _version {version_type or 'BIGINT'}, _deleted BOOLEAN"
        )
        self._columns = self._schema.names[: -len(_METADATA_COLUMNS)]
        self._is_versioned = version_type is not None
        self._layout = layout
        self._folders = {ddl.split()[0]: sql for ddl, sql in layout.folders.items()}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.log.current().number > 0

    def create(
        self, rows: DataFrame | None = None, planned_rows: int | None = None
    ) -> None:
        """Create the table if it does not exist, optionally with `rows`. Fails if the path contains other data."""
        if self._current(must_exist=False).number:
            return
        if rows is None:
            self.log.publish(Version(), columns=self._columns)
        else:
            self.replace(rows, planned_rows=planned_rows)

    def replace(
        self,
        rows: DataFrame,
        expected_rows: int | None = None,
        planned_rows: int | None = None,
    ) -> None:
        """Overwrite the table with `rows`. Raises without committing if the written count is not `expected_rows`.

        `planned_rows` is not validated. It only lets a clustered table size its files without counting the rows.
        """
        row_count = planned_rows if expected_rows is None else expected_rows
        previous = self._current(must_exist=False)
        partitions = self._write_parts(rows, row_count)
        if (
            expected_rows is not None
            and (written_count := self._scan_parts(partitions).count()) != expected_rows
        ):
            raise RuntimeError(
                f"Read {expected_rows} rows, but {self.path} would hold {written_count}"
            )
        self.log.publish(
            previous, columns=self._columns, parts=partitions, changes=[], note=None
        )

    def replace_folders(self, rows: DataFrame, note: str | None = None) -> None:
        """Overwrite only the partitions present in `rows`, recording `note` in the same commit."""
        previous = self._compacted()
        self.log.publish(
            previous, parts=previous.parts | self._write_parts(rows), note=note
        )

    def merge(
        self,
        changes: DataFrame,
        version: Column | None = None,
        deleted: Column | None = None,
    ) -> DataFrame:
        """Merge `changes`, which must have one row per key, and return them as stored.

        Rows where `deleted` is true delete their key; the rest are upserted, replacing all rows with that key.
        In a versioned table, a tombstone permanently suppresses lower versions.
        """
        if (version is not None) != self._is_versioned:
            raise ValueError(
                "Changes carry a version exactly if their table has a version type"
            )
        previous = self._current()
        metadata_columns = {
            "_version": (
                lit(previous.number)
                if version is None
                else version.cast(self._schema["_version"].dataType)
            ),
            "_deleted": lit(False) if deleted is None else deleted,
        }
        write_id, output_dir = self.log.new_write(CHANGES)
        self._conformed(changes.withColumns(metadata_columns)).write.parquet(
            output_dir, mode="append"
        )
        self.log.publish(previous, changes=[*previous.changes, write_id])
        return self._scan_changes([write_id]).select(self._columns)

    def read(
        self, condition: Column | None = None, *, scratch: ScratchSpace | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by `condition`, which is pushed down for data skipping.

        With many pending changes, passing `scratch` saves one scan. The result is then valid only for its lifetime.
        """
        return (
            self._with_deletions(condition, scratch=scratch)
            .where("_deleted IS NOT TRUE")
            .select(self._columns)
        )

    def read_merged(self, condition: Column) -> DataFrame:
        """Return the current rows of a versioned table that were written by a merge and match `condition`."""
        version = self._current()
        merged = self._scan_parts(version.parts).where("_deleted IS NOT NULL")
        if version.changes:
            merged = merged.unionByName(self._scan_changes(version.changes))
        latest = get_latest_per_key(merged, self.keys, col("_version"))
        return latest.where(condition & ~col("_deleted")).select(self._columns)

    def count(self) -> int:
        """Count the current rows, reading only the key and metadata columns."""
        return (
            self._with_deletions(columns=[*self.keys, *_METADATA_COLUMNS])
            .where("_deleted IS NOT TRUE")
            .count()
        )

    def count_by_version(self, wanted: DataFrame) -> DataFrame:
        """Return each stored `version` of the `wanted` keys, with the key's `row_count` if that version is the latest.

        Rows not written by a merge have a null version. `wanted` is read more than once, so materialize it first.
        """
        matched = bloom_filter_join(
            self._scan_all().select(*self.keys, *_METADATA_COLUMNS),
            wanted,
            self.keys,
            "semi",
        )
        row_count = expr(
            "CASE WHEN _deleted IS NULL THEN count(*) WHEN _deleted THEN 0 ELSE 1 END AS row_count"
        )
        counts = matched.groupBy(*self.keys, *_METADATA_COLUMNS).agg(row_count)
        return counts.selectExpr(*self.keys, "_version AS version", "row_count")

    def read_all_versions(self) -> DataFrame:
        """Return the current rows plus all rows superseded or deleted since the last compaction."""
        return self._scan_all().select(self._columns)

    def compact(self) -> None:
        """Rewrite the base rows with all pending changes applied, so that reads become a plain scan."""
        if (previous := self._current()).changes:
            rows = self._with_deletions().select(self._schema.names)
            rows = (
                rows
                if self._is_versioned
                else rows.where("_deleted IS NOT TRUE").drop(*_METADATA_COLUMNS)
            )
            self.log.publish(
                previous,
                parts=self._write_parts(rows, counted=self.read_all_versions()),
                changes=[],
            )

    def compact_if_due(self, most_merges: int = _MAX_MERGES) -> None:
        """Compact once pending changes reach both the count and size thresholds, or after `most_merges` merges."""
        version = self._current()

        def get_size(prefix: str) -> int:
            entries = (entry for entry in version.entries if entry.startswith(prefix))
            return sum(
                filesystem.get_folder_size(self.spark, f"{self.path}/{entry}")
                for entry in entries
            )

        merge_count = len(version.changes)
        if merge_count >= most_merges:
            self.compact()
        elif merge_count >= _MERGES_BEFORE_COMPACTION and get_size(
            CHANGES
        ) >= _COMPACTION_THRESHOLD_RATIO * get_size(ROWS):
            self.compact()

    def compact_for_reading(self) -> None:
        """Compact ahead of repeated reads, unless the pending changes are few enough to merge on read cheaply."""
        changes = self._current().changes
        if changes and needs_bloom_filter(
            self._scan_changes(changes).select(*self.keys)
        ):
            self.compact()

    def _with_deletions(
        self,
        condition: Column | None = None,
        columns: Sequence[str] = ("*",),
        scratch: ScratchSpace | None = None,
    ) -> DataFrame:
        """Return the current rows plus a tombstone for each deleted key. `_deleted` is null for unversioned rows."""
        version = self._current()
        condition = lit(True) if condition is None else condition
        base_rows = self._scan_parts(version.parts).select(*columns)
        if not version.changes:
            return base_rows.where(condition)
        candidates = changes = self._scan_changes(version.changes).select(*columns)
        if self._is_versioned:
            candidates = base_rows.where("_deleted IS NOT NULL").unionByName(changes)
        unversioned = base_rows.where(condition & isnull("_deleted"))
        unchanged = bloom_filter_join(
            unversioned, changes.select(*self.keys), self.keys, "anti", scratch
        )
        return unchanged.unionByName(
            get_latest_per_key(candidates, self.keys, col("_version")).where(condition)
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(rows, self._schema, optional=_METADATA_COLUMNS)

    def _with_folders(self, rows: DataFrame, **overrides: Column) -> DataFrame:
        return rows.withColumns(
            {name: expr(sql) for name, sql in self._folders.items()} | overrides
        )

    def _write_parts(
        self,
        rows: DataFrame,
        row_count: int | None = None,
        counted: DataFrame | None = None,
        **overrides: Column,
    ) -> dict[str, str]:
        """Stage `rows` in the table's layout without committing, and return a map of partition path to write ID.

        If `rows` is expensive to compute, pass an approximation as `counted` to plan the write from its counts.
        """
        output = self._with_folders(self._conformed(rows), **overrides)
        counted = rows if counted is None else counted
        layout = self._layout
        partition_columns = list(self._folders)
        write_id, output_dir = self.log.new_write(ROWS)
        if layout.clustered_by:
            # If a partition column were a plain constant, the writer would replace our sort with its own.
            for name in partition_columns:
                output = output.withColumn(name, explode(array(name)))
            row_count = counted.count() if row_count is None else row_count
            writer = build_clustered_writer(
                output, [*partition_columns, *layout.clustered_by], row_count
            )
            writer.options(**layout.options).partitionBy(*partition_columns).parquet(
                output_dir, mode="append"
            )
        elif partition_columns:
            counted = self._with_folders(self._conformed(counted), **overrides)
            is_rare = (
                build_rare_partition_predicate(counted, partition_columns)
                if layout.has_strays
                else None
            )
            write_partitioned(
                output, output_dir, partition_columns, layout.options, is_rare
            )
        else:
            output.write.options(**layout.options).parquet(output_dir, mode="append")
        partitions = [""]
        for column in partition_columns:
            entries = (
                (parent, name)
                for parent in partitions
                for name in filesystem.list_folder(self.spark, f"{output_dir}/{parent}")
            )
            partitions = [
                f"{parent}/{name}".lstrip("/")
                for parent, name in entries
                if name.startswith(f"{column}=")
            ]
        return dict.fromkeys(partitions, write_id)

    def _scan_parts(self, partitions: Mapping[str, str]) -> DataFrame:
        schema = StructType.fromDDL(
            ", ".join([self._schema.toDDL(), *self._layout.folders])
        )
        if not partitions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{ROWS}"
        )
        paths = (
            f"{self.path}/{ROWS}/write={write_id}/{partition}"
            for partition, write_id in partitions.items()
        )
        return reader.parquet(*paths).select(schema.names)

    def _scan_changes(self, write_ids: Sequence[str]) -> DataFrame:
        paths = (f"{self.path}/{CHANGES}/write={write_id}" for write_id in write_ids)
        return self._with_folders(self.spark.read.schema(self._schema).parquet(*paths))

    def _scan_all(self) -> DataFrame:
        version = self._current()
        base_rows = self._scan_parts(version.parts)
        return (
            base_rows.union(self._scan_changes(version.changes))
            if version.changes
            else base_rows
        )

    def _compacted(self) -> Version:
        """Create the table if needed, compact any pending changes, and return the current version."""
        self.create()
        self.compact()
        return self._current()

    def _current(self, must_exist: bool = True) -> Version:
        version = self.log.current()
        if must_exist and not version.number:
            raise FileNotFoundError(f"There is no table at {self.path}")
        if version.number and version.columns != self._columns:
            raise ValueError(
                f"{self.path} is another kind of table, with the columns {version.columns}"
            )
        return version
