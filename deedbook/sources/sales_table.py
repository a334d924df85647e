"""The sales table, written by loads and merges and read by the report and the dashboard.

It is partitioned as `load=<name>/sale_year=<year>`. A load is a set of rows that is written, and rewritten
on retry, as a unit. Year partitions enable partition pruning for date lookups and let a reissue overwrite
individual years. In a clustered table each year is also sorted by the lookup columns across all files, so
Parquet's statistics, dictionaries and Bloom filters skip most row groups and pages. Name columns are never used
for partitioning, because nulls, empty strings and values differing only in case would collide in directory names.
"""

import hashlib
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from deedbook.functions.sales import timestamp_ntz_literal
from deedbook.operators.joins import bloom_might_contain_sql, bloom_mask_sql
from deedbook.operators.reshape import create_empty_df
from deedbook.runtime import filesystem
from deedbook.schema import CHANGE_VERSION_TYPE, SALES_COLUMNS, SALES_SCHEMA
from deedbook.sources.keyed_table import KeyedTable, StorageLayout
from deedbook.sources.versions import CHANGES, ROWS, VERSIONS

_PARTITION_EXPRS = {"load STRING": "'base'", "sale_year INT": "year(date_of_transfer)"}
_LOAD_LEVEL, _YEAR_LEVEL = range(2)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Every mistyped year creates its own partition.
_UNCLUSTERED_LAYOUT = StorageLayout(_PARTITION_EXPRS, has_strays=True)
# Property type comes first because it has low cardinality and occurs in every location. A postcode area spans
# only a district or two, so it also benefits from clustering by district.
_CLUSTERED_LAYOUT = StorageLayout(
    _PARTITION_EXPRS,
    clustered_by=(
        "property_type",
        "county",
        "district",
        "postcode_area",
        "date_of_transfer",
    ),
    options={
        "parquet.bloom.filter.enabled#district": "true",
        "parquet.bloom.filter.enabled#postcode_area": "true",
        "parquet.bloom.filter.max.bytes": str(16 * 1024),
    },
)

# Every view being read holds its own Bloom filter, so keep the filters small.
_BLOOM_FILTER_WORDS = 1 << 18
# The subqueries prune partitions at run time. Without pending changes, only the first branch reads any data.
# They differ only in the selected column, so Spark merges them and reads the version log once.
# Spark greatly underestimates the size of the changed IDs, so they are joined as in `bloom_filter_join`.
_CURRENT_SALES_SQL = f"""
    WITH latest_version AS (
        SELECT from_json(max_by(value, _metadata.file_name), 'parts MAP<STRING, STRING>, changes ARRAY<STRING>') AS v
        FROM text.`{{path}}/{VERSIONS}`
    ), version AS (
        SELECT v.changes AS merges,
            if(size(v.changes) = 0, v.parts, NULL) AS plain_parts,
            if(size(v.changes) > 0, v.parts, NULL) AS amended_parts
        FROM latest_version
    ), stored AS (
        SELECT *, concat('load=', load, '/sale_year=', coalesce(string(sale_year), '{_NULL_PARTITION}')) AS part
        FROM parquet.`{{path}}/{ROWS}`
    ), amended AS (
        SELECT * FROM stored WHERE write = try_element_at((SELECT amended_parts FROM version), part)
    ), changes AS (
        SELECT * FROM parquet.`{{path}}/{CHANGES}` WHERE array_contains((SELECT merges FROM version), write)
    ), screen AS (
        SELECT pmod(id_hash, {_BLOOM_FILTER_WORDS}) AS word, bit_or({bloom_mask_sql("id_hash")}) AS bits
        FROM (SELECT xxhash64(transaction_id) AS id_hash FROM changes)
        GROUP BY word
    ), screened AS (
        SELECT /*+ BROADCAST(screen) */ {{columns}}, {bloom_might_contain_sql("id_hash", "bits")} AS may_have_changed
        FROM (SELECT *, xxhash64(transaction_id) AS id_hash FROM amended WHERE _deleted IS NULL)
        LEFT JOIN screen ON pmod(id_hash, {_BLOOM_FILTER_WORDS}) = word
    ), decided AS (
        SELECT max_by(struct({{columns}}, _deleted), _version) AS latest
        FROM (
            SELECT {{columns}}, _version, _deleted FROM amended WHERE _deleted IS NOT NULL
            UNION ALL
            SELECT {{columns}}, _version, _deleted FROM changes
        )
        GROUP BY transaction_id
    )
    SELECT {{columns}} FROM stored
    WHERE write = try_element_at((SELECT plain_parts FROM version), part) AND _deleted IS NOT TRUE
    UNION ALL
    SELECT {{columns}} FROM screened WHERE NOT may_have_changed
    UNION ALL
    SELECT /*+ MERGE(changes) */ {{columns}}
    FROM screened ANTI JOIN changes USING (transaction_id)
    WHERE may_have_changed
    UNION ALL
    SELECT {{columns}} FROM (SELECT latest.* FROM decided) WHERE NOT _deleted"""


class SalesTable(KeyedTable):
    """A typed 18-column sales table at `path`, with no constraints. Changes are merged on `transaction_id`.

    If the input has a `file_name`, it is stored so that every row can be traced to its source extract.
    Clustering adds a shuffle to each write; disable `clustered` for a table that only gets full scans.
    Appending and replacing years first compact any pending changes, which combines all earlier loads into one.
    """

    def __init__(self, spark: SparkSession, path: str, clustered: bool = True) -> None:
        columns = f"{SALES_SCHEMA.toDDL()}, file_name STRING"
        layout = _CLUSTERED_LAYOUT if clustered else _UNCLUSTERED_LAYOUT
        super().__init__(
            spark, path, columns, ["transaction_id"], CHANGE_VERSION_TYPE, layout
        )

    def append(self, sales: DataFrame, load_name: str | None = None) -> None:
        """Append `sales`. Reusing a `load_name` overwrites that load, which makes retries idempotent."""
        load_id = (
            uuid.uuid4().hex
            if load_name is None
            else hashlib.sha256(load_name.encode()).hexdigest()[:32]
        )
        self._replace_level(
            _LOAD_LEVEL, sales, f"load=added-{load_id}", load=lit(f"added-{load_id}")
        )

    def append_by_file(self, sales: DataFrame) -> None:
        """Append sales from multiple extracts in one write, using each `file_name` as the load name."""
        self._replace_level(
            _LOAD_LEVEL,
            sales,
            load=expr("concat('added-', left(sha2(file_name, 256), 32))"),
        )

    def replace_years(self, sales: DataFrame) -> None:
        """Overwrite each calendar year present in `sales`, leaving the files of other years untouched.

        Sales with a null date are treated as a separate year.
        """
        self._replace_level(_YEAR_LEVEL, sales)

    def read(
        self, condition: Column | None = None, with_file_name: bool = False
    ) -> DataFrame:
        """Return the current sales, optionally with the source extract's file name as the last column."""
        return (
            super()
            .read(condition)
            .select(*SALES_COLUMNS, *(["file_name"] if with_file_name else []))
        )

    def lookup(
        self, date_from: date | None = None, date_to: date | None = None, **wanted: str
    ) -> DataFrame:
        """Return sales from `date_from` to `date_to` inclusive that match the equality filters in `wanted`."""
        condition = lit(True)
        transfer_date = col("date_of_transfer")
        year = col("sale_year")
        for name, value in wanted.items():
            condition &= col(name) == value
        if date_from is not None:
            condition &= (year >= date_from.year) & (
                transfer_date >= timestamp_ntz_literal(f"{date_from} 00:00:00")
            )
        if date_to is not None:
            condition &= (year <= date_to.year) & (
                transfer_date <= timestamp_ntz_literal(f"{date_to} 23:59:59.999999")
            )
        return self.read(condition)

    def select_sql(self) -> str:
        """Return a SQL query for the current sales that resolves the latest table version each time it runs.

        Creates the table if it does not exist. Spark SQL infers the schema from files, so an empty Parquet file
        is written to both the rows and changes directories.
        """
        self.create()
        for subdir in (
            f"{ROWS}/write=none/load=base/sale_year=0",
            f"{CHANGES}/write=none",
        ):
            if not filesystem.exists(self.spark, f"{self.path}/{subdir}/_SUCCESS"):
                create_empty_df(self.spark, self._schema).write.parquet(
                    f"{self.path}/{subdir}", mode="append"
                )
        location = filesystem.qualify_path(self.spark, self.path).replace("`", "``")
        return _CURRENT_SALES_SQL.format(
            path=location, columns=", ".join(SALES_COLUMNS)
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        df = (
            rows
            if "file_name" in rows.columns
            else rows.withColumn("file_name", lit(None).cast("string"))
        )
        return super()._conformed(df)

    def _replace_level(
        self,
        level: int,
        sales: DataFrame,
        *partitions_to_clear: str,
        **overrides: Column,
    ) -> None:
        """Commit `sales`, overwriting partitions that share a value with it at `level`, plus `partitions_to_clear`."""
        previous = self._compacted()
        written = self._write_parts(sales, **overrides)
        replaced = {*partitions_to_clear, *(path.split("/")[level] for path in written)}
        retained = {
            path: write_id
            for path, write_id in previous.parts.items()
            if path.split("/")[level] not in replaced
        }
        self.log.publish(previous, parts=retained | written)
