"""WARC 1.1 support: build record headers, extract their fields, and read and write WARC files.

A record consists of a *header* (the WARC fields, followed by the HTTP header for a response or revisit), a
*payload*, and two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substring_index,
    when,
)

from deedbook.llm.batches import SLICE_SIZE, apply_in_slices
from deedbook.runtime import filesystem

BLANK_LINE = "\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_HTTP_HEADER_PATTERN = re.compile(rb".*?\n\r?\n", re.DOTALL)
# Spark's text writer ends every row with a separator, so the separator supplies the last byte of each gzip member.
_GZIP_MEMBER_TERMINATOR = "\0"


def build_html_record_header(
    record_id: Column,
    url: Column,
    date: Column,
    digest: Column,
    payload_bytes: Column,
    refers_to: Column,
) -> Column:
    """Build the binary header of an HTML response record, or of a revisit record if `refers_to` is not null.

    A null `url` is written as `about:blank`, and CR and LF characters in a URL are percent-encoded.
    """
    is_revisit = refers_to.isNotNull()
    target_uri = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes},
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": concat(lit("<"), record_id, lit(">")),
        "WARC-Date": date,
        "WARC-Target-URI": coalesce(target_uri, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha256:"), digest),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": concat(lit("<"), refers_to, lit(">")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(payload_bytes),
    }
    return concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary")


def extract_warc_field(record: Column | str, name: str) -> Column:
    """Extract a WARC field's value from a binary record or header, or null if the field is missing."""
    fields = substring_index(concat(record).cast("string"), BLANK_LINE, 1)
    return get(
        regexp_extract_all(fields, lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)")), 0
    )


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write the binary `record` column to a new directory, as one `.warc.gz` file per partition.

    Each record is a separate gzip member, as the standard recommends, so that readers can seek to any record.
    Null records are dropped, duplicates are kept, other columns are ignored, and empty input writes no records.
    """
    members = apply_in_slices(_gzip_without_terminator, "BINARY", col("record")).cast(
        "string"
    )
    records.where("record IS NOT NULL").select(members).write.text(
        output_dir, compression="none", lineSep=_GZIP_MEMBER_TERMINATOR
    )
    spark = records.sparkSession
    for name in filesystem.list_folder(spark, output_dir):
        if name.endswith(".txt"):
            filesystem.move(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of `file`, `position` (zero-based), `header` and `payload`.

    Each task holds one raw file in memory and decompresses it record by record. A corrupt file raises an error.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        _parse_warc_files, "file STRING, position LONG, header BINARY, payload BINARY"
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format header lines followed by a blank line, omitting fields with null values."""
    lines = [concat(lit(f"{name}: "), lit(value)) for name, value in fields.items()]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(BLANK_LINE))


def _gzip_without_terminator(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the last byte (ISIZE's high byte). If it is nonzero, append an empty member first."""
    empty_member = gzip.compress(b"", mtime=0)
    terminator = _GZIP_MEMBER_TERMINATOR.encode()
    members = (
        gzip.compress(record, compresslevel=6, mtime=0)
        for record in records.to_pylist()
    )
    return pa.array(
        [
            (member if member.endswith(terminator) else member + empty_member)[:-1]
            for member in members
        ],
        pa.binary(),
    )


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"])
    ):
        stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
        decompressed = (
            gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream
        )
        rows, buffered_bytes = [], 0
        for position, (header, payload) in enumerate(_iter_records(decompressed, path)):
            rows.append(
                {
                    "file": path,
                    "position": position,
                    "header": header,
                    "payload": payload,
                }
            )
            buffered_bytes += len(header) + len(payload)
            if buffered_bytes >= SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _iter_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while line := stream.readline():
        lines = [line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        fields = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(fields)
        if not (length_match and fields.startswith(b"WARC/")):
            raise ValueError(f"{path} holds something that is not a WARC record")
        block = stream.read(int(length_match[1]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE.encode():
            raise ValueError(
                f"{path} holds a record that does not end where its length says"
            )
        http_match = _HTTP_CONTENT_TYPE_PATTERN.search(
            fields
        ) and _HTTP_HEADER_PATTERN.match(block)
        payload_start = http_match.end() if http_match else 0
        yield fields + block[:payload_start], block[payload_start:]
