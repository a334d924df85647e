"""Tests for WARC records and the content-addressed archive. All pages and corrupt files are synthetic."""

import gzip
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from deedbook.definitions import load_sql_definition
from deedbook.llm import queries
from deedbook.llm.archive import archive_pages, archive_records, read_archive
from deedbook.llm.warc import read_warc_files, write_warc_files
from tests.comparing import assert_same_rows, get_final_plan, collect_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_corpus_df,
    with_conflicting_columns,
    write_corpus,
)

WARC_LIKE_BODY = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:page:7>\r\n\r\n" * 2
)
BODIES = [
    *EDGE_CASE_TEXTS,
    "x" * 99,
    "é" * 50,
    WARC_LIKE_BODY,
    "<p>long</p>" * 300_000,
] * 2 + ["hot " * 40] * 60
URLS = ["https://a.example/", None, "http://b.example/é\r\nWARC-Type: revisit"]
PAGES = [(50 - i, URLS[i % 3], body) for i, body in enumerate(BODIES)]


def make_warc_record(fields: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%b\r\ncontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def test_sample_pages_match_sql_definition_without_shuffling_payloads(
    spark, sample_data
):
    result_df = queries.archived_pages(spark, sample_data)
    assert_same_rows(
        result_df, query_corpus(load_sql_definition("archived_pages"), sample_data)
    )
    assert get_final_plan(result_df).count("Exchange") == 1
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("payloads")
    ]


def test_edge_case_pages_match_sql_definition(spark, tmp_path, either_scale):
    folder = write_corpus(tmp_path, pages=PAGES)
    assert_same_rows(
        queries.archived_pages(spark, folder),
        query_corpus(load_sql_definition("archived_pages"), folder),
    )


def test_pages_are_deduplicated_and_round_trip_through_warc_files(spark, tmp_path):
    source_dir, warc_dir, target_dir = (
        str(tmp_path / name) for name in ("it's first", "files", "second")
    )
    archive_pages(
        with_conflicting_columns(
            make_corpus_df(spark, "pages", [*PAGES, PAGES[4], (None, None, "no id")])
        ),
        source_dir,
    )
    assert spark.read.parquet(f"{source_dir}/payloads").count() == len(
        {body or "" for body in BODIES}
    )

    write_warc_files(read_archive(spark, source_dir), warc_dir)
    archive_records(read_warc_files(spark, warc_dir), target_dir)
    before, after = (
        collect_rows(read_archive(spark, folder).select("record", "payload"))
        for folder in (source_dir, target_dir)
    )
    assert len(before) == len(PAGES)
    assert_same_rows(after, before)


def test_external_warc_records_are_reconstructed_byte_for_byte(spark, tmp_path):
    response_fields = b"WARC-Type: response\r\nX-Note: caf\xe9\r\n\tfolded\r\nContent-Type: application/http;msgtype=response"
    image = bytes(range(256)) + b"\r\n\r\n"
    records = [
        make_warc_record(b"WARC-Type: warcinfo", b"software: none\r\n"),
        make_warc_record(response_fields, b"HTTP/1.0 200 OK\nDate: 1\n\n" + image),
        *[
            make_warc_record(
                response_fields, b"HTTP/1.1 200 OK\r\nDate: 2\r\n\r\n" + image
            )
        ]
        * 2,
        make_warc_record(b"No-Type: at all", b""),
    ]
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "plain.warc").write_bytes(b"".join(records))
    (input_dir / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive_records(
        read_warc_files(spark, str(input_dir)), folder := str(tmp_path / "archive")
    )
    assert [
        row.record
        for row in read_archive(spark, folder).orderBy("file", "position").collect()
    ] == records * 2
    assert spark.read.parquet(f"{folder}/payloads").count() == 3


def test_each_record_is_written_as_a_separate_gzip_member(spark, tmp_path):
    records = [
        make_warc_record(b"WARC-Type: resource", block)
        for block in (b"", bytes(range(256)), bytes(17 << 20), b"")
    ]
    records_df = spark.createDataFrame(pa.table({"record": [*records, None]})).coalesce(
        1
    )
    write_warc_files(records_df, folder := str(tmp_path / "files"))
    (warc_file,) = Path(folder).glob("part-*.warc.gz")
    remaining, members = warc_file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [member for member in members if member] == records
    assert read_warc_files(spark, folder).count() == len(records)


@pytest.mark.parametrize("copies", [0, 2])
def test_archive_handles_nulls_conflicting_columns_and_empty_input(
    spark, tmp_path, copies
):
    warc_record = make_warc_record(b"WARC-Type: resource", b"")
    rows = [(warc_record[:-4], None, 1, 2, 3), (None, b"no header", 1, 2, 3)] * copies
    records_df = spark.createDataFrame(
        rows, "header BINARY, payload BINARY, digest INT, record INT, other INT"
    )
    archive_records(records_df, folder := str(tmp_path / "archive"))
    assert (
        collect_rows(read_archive(spark, folder).select("record", "other"))
        == [(warc_record, 3)] * copies
    )
    write_warc_files(read_archive(spark, folder), warc_dir := str(tmp_path / "files"))
    assert read_warc_files(spark, warc_dir).count() == copies


def test_truncated_warc_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"WARC-Type: resource", b"some bytes")[:-6]
    )
    with pytest.raises(PySparkException, match="does not end"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_detects_corrupt_payload_and_incomplete_archive(spark, tmp_path):
    archive_pages(
        make_corpus_df(spark, "pages", [(1, None, "original")]),
        folder := str(tmp_path / "archive"),
    )
    (payload_file,) = Path(folder, "payloads").glob("*.parquet")
    pq.write_table(
        pq.read_table(payload_file).set_column(1, "payload", pa.array([b"changed"])),
        payload_file,
    )
    payload_file.with_name(f".{payload_file.name}.crc").unlink()
    with pytest.raises(PySparkException, match="is damaged"):
        read_archive(spark, folder).collect()
    next(Path(folder).glob("_buckets-*")).unlink()
    with pytest.raises(FileNotFoundError):
        read_archive(spark, folder)
