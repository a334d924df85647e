"""A content-addressed web archive: each distinct payload is stored once, keyed by its SHA-256.

    headers/    the exact header of every record, with the digest of its payload
    payloads/   digest and bytes, bucketed by digest
    _buckets-N  commit marker, written once the archive is complete and verified

Payloads are shuffled once, on write. Reads use a bucketed join to avoid shuffling them again.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lag,
    length,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract,
    sha2,
    when,
)

from deedbook import settings
from deedbook.llm.identity import deduplicate_by_id
from deedbook.llm.warc import BLANK_LINE, build_html_record_header, extract_warc_field
from deedbook.operators.joins import build_hot_key_predicate, lookup_join
from deedbook.runtime import filesystem
from deedbook.runtime.workspace import ScratchSpace, materialize

PAGE_ID_PREFIX = "urn:page:"

_BUCKET_MARKER_PREFIX = "_buckets-"
_BUCKET_BYTES = 128 << 20


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
) -> None:
    """Write a new archive with one record per page in `pages` (`page_id`, `url`, `html`).

    The payload is the UTF-8 HTML, or empty if null. Among pages sharing a payload of at least `min_revisit_bytes`,
    the smallest id becomes a response record and the rest become revisit records. Rows with a null id are dropped,
    the rest are deduplicated by id, and other columns are ignored. Empty input produces an empty archive.
    """
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id")
    pages = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    with ScratchSpace(pages.sparkSession, "pages") as scratch:
        page_metadata = scratch.store(_with_payload_metadata(pages).drop("payload"))
        originals = scratch.store(
            page_metadata.where(col("payload_bytes") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), count("*").alias("pages"))
            .where("pages > 1")
        )
        refers_to = concat(lit(PAGE_ID_PREFIX), nullif("original", "page_id"))
        header = build_html_record_header(
            record_id=concat(lit(PAGE_ID_PREFIX), "page_id"),
            url=col("url"),
            date=lit(captured_at),
            digest=col("digest"),
            payload_bytes=col("payload_bytes"),
            refers_to=refers_to,
        )
        headers = page_metadata.join(originals, "digest", "left").select(
            header.alias("header"),
            "digest",
            "payload_bytes",
            refers_to.isNull().alias("holds_payload"),
        )
        _write_archive(headers, pages.select("payload"), archive_dir)


def archive_records(records: DataFrame, archive_dir: str) -> None:
    """Write a new archive from records (`header`, `payload`), such as the output of `read_warc_files`.

    Duplicate records are kept, as are extra columns whose names do not collide with the archive's. Null payloads are
    treated as empty, rows with a null header are dropped, and empty input produces an empty archive. A revisit record
    with no payload is linked to a payload by its `WARC-Payload-Digest`, if that is a hex-encoded SHA-256.
    """
    declared_digest = regexp_extract(
        lower(extract_warc_field("header", "WARC-Payload-Digest")),
        "^sha256:([0-9a-f]{64})$",
        1,
    )
    is_revisit = (
        (extract_warc_field("header", "WARC-Type") == "revisit")
        & (col("payload_bytes") == 0)
        & (declared_digest != "")
    )
    records = records.where("header IS NOT NULL").withColumn(
        "payload", coalesce("payload", lit(b""))
    )
    headers = _with_payload_metadata(records).withColumns(
        {
            "digest": when(is_revisit, declared_digest).otherwise(col("digest")),
            "holds_payload": ~is_revisit.eqNullSafe(True),
        }
    )
    _write_archive(headers.drop("payload"), records.select("payload"), archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read every `record`, byte for byte as it was written, with its `header`, `digest` and full `payload`.

    A revisit record gets the `payload` of the record it refers to, or null if that is not in the archive.
    Reading a payload that does not match its digest, or a record whose own payload is missing, raises an error.
    """
    headers = spark.read.parquet(f"{archive_dir}/headers")
    verified_payload = when(
        sha2("payload", 256) == col("digest"), col("payload")
    ).otherwise(_raise_payload_error("damaged"))
    payloads = _read_payloads(spark, archive_dir).withColumn(
        "payload", verified_payload
    )

    def join_payloads(header_subset: DataFrame) -> DataFrame:
        return header_subset.hint("shuffle_hash").join(payloads, "digest", "left")

    is_hot_key = build_hot_key_predicate(headers, ["digest"])
    if is_hot_key is None:
        records = join_payloads(headers)
    else:
        hot_payloads = materialize(payloads.where(is_hot_key), "popular-payloads")
        records = join_payloads(headers.where(~is_hot_key))
        records = records.unionByName(
            lookup_join(headers.where(is_hot_key), hot_payloads, ["digest"], "left")
        )
    body = when(
        col("holds_payload"), coalesce("payload", _raise_payload_error("missing"))
    ).otherwise(lit(b""))
    record = concat("header", body, lit(BLANK_LINE.encode()))
    return records.withColumn("record", record).drop("payload_bytes", "holds_payload")


def _with_payload_metadata(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "digest": sha2("payload", 256),
            "payload_bytes": length("payload").cast("long"),
        }
    )


def _raise_payload_error(state: str) -> Column:
    return raise_error(concat(lit("The payload "), "digest", lit(f" is {state}")))


def _write_archive(headers: DataFrame, payloads: DataFrame, archive_dir: str) -> None:
    spark = headers.sparkSession
    headers.write.parquet(f"{archive_dir}/headers", compression="zstd")
    headers = spark.read.schema(headers.schema).parquet(f"{archive_dir}/headers")
    total_bytes = (
        headers.selectExpr(
            "sum(length(header) + IF(holds_payload, payload_bytes, 0))"
        ).first()[0]
        or 0
    )
    num_buckets = max(
        settings.get_shuffle_partitions(spark), math.ceil(total_bytes / _BUCKET_BYTES)
    )
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )

    payloads = payloads.select(sha2("payload", 256).alias("digest"), "payload")
    if (is_hot_key := build_hot_key_predicate(headers, ["digest"])) is not None:
        payloads = payloads.where(~is_hot_key).union(
            payloads.where(is_hot_key).distinct()
        )
    # Deduplicate on the payload bytes, so a hash collision keeps both payloads and is detected below.
    is_duplicate = (
        lag("payload")
        .over(Window.partitionBy("digest").orderBy("payload"))
        .eqNullSafe(col("payload"))
    )
    distinct_payloads = (
        payloads.repartition(num_buckets, "digest")
        .withColumn("is_copy", is_duplicate)
        .where("NOT is_copy")
    )
    with _temporary_table(spark) as table:
        writer = distinct_payloads.drop("is_copy").write.bucketBy(num_buckets, "digest")
        writer.saveAsTable(
            table,
            "parquet",
            path=_get_payload_path(spark, archive_dir),
            compression="zstd",
        )
        if spark.table(table).groupBy("digest").count().where("count > 1").count():
            raise ValueError(
                f"Different payloads in {archive_dir} have the same SHA-256"
            )
    filesystem.touch(spark, f"{archive_dir}/{_BUCKET_MARKER_PREFIX}{num_buckets}")


def _read_payloads(spark: SparkSession, archive_dir: str) -> DataFrame:
    markers = [
        name
        for name in filesystem.list_folder(spark, archive_dir)
        if name.startswith(_BUCKET_MARKER_PREFIX)
    ]
    if not markers:
        raise FileNotFoundError(f"{archive_dir} is not a complete archive")
    layout = f"USING parquet CLUSTERED BY (digest) INTO {int(markers[0].removeprefix(_BUCKET_MARKER_PREFIX))} BUCKETS"
    location = (
        _get_payload_path(spark, archive_dir).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} (digest STRING, payload BINARY) {layout} LOCATION '{location}'"
        )
        return spark.table(table)


def _get_payload_path(spark: SparkSession, archive_dir: str) -> str:
    return filesystem.qualify_path(spark, f"{archive_dir}/payloads")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table, since bucketing requires a table. Dropping it on exit keeps its files."""
    name = f"payloads_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
