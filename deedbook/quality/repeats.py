"""Detect duplicate sales that the reports count more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnull,
    monotonically_increasing_id,
    struct,
    to_date,
    xxhash64,
)

from deedbook.functions.sales import HAS_DATE, HAS_PRICE
from deedbook.operators.joins import lookup_join, bloom_filter_join
from deedbook.runtime.workspace import ScratchSpace, materialize
from deedbook.schema import RECORD_COLUMNS

# Records that match on these keys represent the same sale.
_SALE_KEYS = ("property_id", "sale_date", "price")


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return one row per duplicated transaction id, distinguishing exact duplicates from conflicting records.

    Duplicate ids are rare, so a first pass over id hashes selects the candidates for full comparison. A hash
    collision only adds a false positive, which the exact count then filters out.
    """
    hashed = records.where("transaction_id IS NOT NULL").withColumn(
        "id_hash", xxhash64("transaction_id")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("id_hash").count().where("count > 1").drop("count"),
        "suspect-ids",
    )
    versions = (
        lookup_join(hashed, duplicate_hashes, ["id_hash"], "semi")
        .groupBy(*RECORD_COLUMNS)
        .count()
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("version_count"),
            (count("*") > 1).alias("is_conflict"),
            F.min("price").alias("price_min"),
            F.max("price").alias("price_max"),
        )
        .where("row_count > 1")
    )


def find_duplicate_registrations(matched: DataFrame) -> DataFrame:
    """Return one row per transaction id of each sale (same `property_id`, date and price) that has multiple ids.

    `row_count` is the number of records under that id, and `id_count` is the number of ids for the sale.
    """
    registrations = materialize(
        _with_sale_date(
            matched.where(f"transaction_id IS NOT NULL AND {HAS_DATE} AND {HAS_PRICE}")
        )
        .groupBy(*_SALE_KEYS, "transaction_id")
        .agg(count("*").alias("row_count")),
        "entries",
    )
    duplicate_sales = (
        registrations.groupBy(*_SALE_KEYS)
        .agg(count("*").alias("id_count"))
        .where("id_count > 1")
    )
    return lookup_join(
        registrations, materialize(duplicate_sales, "doubled-sales"), _SALE_KEYS
    )


def with_registered_id(incoming: DataFrame, registered: DataFrame) -> DataFrame:
    """Add `registered_id` to property-matched records: the lowest id of the same sale in `registered`, or null."""
    hashed_incoming = materialize(
        _with_sale_hash(_with_sale_date(incoming)), "lodged-sales"
    )
    hashes = materialize(
        hashed_incoming.select("sale_hash").distinct(), "lodged-hashes"
    )
    candidates = bloom_filter_join(
        _with_sale_hash(_with_sale_date(registered)), hashes, ["sale_hash"], "semi"
    )
    registered_ids = candidates.groupBy(*_SALE_KEYS).agg(
        F.min("transaction_id").alias("registered_id")
    )
    joined = hashed_incoming.join(
        materialize(registered_ids, "registered-sales"), [*_SALE_KEYS], "left"
    )
    return joined.select(*incoming.columns, "registered_id")


def flag_duplicates(
    matched: DataFrame, scratch: ScratchSpace, among: str = "true"
) -> DataFrame:
    """Add `is_repeat` to full property-matched records, flagging all but one record of each sale as duplicates.

    The unflagged record is the first when sorted by all record columns, nulls last. Only records that satisfy
    the SQL predicate `among` are compared; the rest are never flagged.
    """
    indexed = scratch.store(matched.withColumn("entry", monotonically_increasing_id()))
    hashed = _with_sale_hash(_with_sale_date(indexed.where(among)))
    duplicate_hashes = scratch.store(
        hashed.groupBy("sale_hash").count().where("count > 1").drop("count")
    )
    candidates = scratch.store(
        bloom_filter_join(hashed, duplicate_hashes, ["sale_hash"], "semi")
    )
    sort_key = struct(
        *(key for name in RECORD_COLUMNS for key in (isnull(name), name)), "entry"
    )
    first_per_sale = candidates.groupBy(*_SALE_KEYS).agg(
        F.min(sort_key)["entry"].alias("entry")
    )
    duplicates = candidates.join(first_per_sale, "entry", "anti").selectExpr(
        "entry", "true AS is_repeat"
    )
    flagged = bloom_filter_join(indexed, scratch.store(duplicates), ["entry"], "left")
    return flagged.selectExpr(
        *matched.columns, "coalesce(is_repeat, false) AS is_repeat"
    )


def _with_sale_date(records: DataFrame) -> DataFrame:
    return records.withColumn("sale_date", to_date("date_of_transfer"))


def _with_sale_hash(records: DataFrame) -> DataFrame:
    """Add `sale_hash`. It only prefilters candidates for full comparison, so collisions do not affect results."""
    return records.withColumn("sale_hash", xxhash64(*_SALE_KEYS))
