"""Tests for KeyedTable merges, compaction and interrupted writes."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull, lit

from deedbook import settings
from deedbook.runtime import filesystem
from deedbook.sources.keyed_table import KeyedTable
from tests.building import make_df
from tests.comparing import assert_same_rows, get_final_plan

KEY_VALUE_SCHEMA = "key STRING, value INT"
INITIAL_ROWS = [("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5), ("c", 5)]


class SimulatedJobKill(Exception):
    """Raised to simulate a killed job."""


def make_key_value_df(spark, rows):
    return make_df(
        spark, [{"key": key, "value": value} for key, value in rows], KEY_VALUE_SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.create(make_key_value_df(spark, INITIAL_ROWS))
    return table


def test_merge_upserts_and_deletes_without_rewriting_snapshot(spark, table):
    snapshot_files = set(Path(table.path).glob("rows/*/*.parquet"))
    table.merge(
        make_key_value_df(spark, [("a", 9), ("b", None), (None, 8), ("new", 7)]),
        deleted=isnull("value"),
    )
    table.create(make_key_value_df(spark, INITIAL_ROWS))
    assert_same_rows(
        table.read(), [("a", 9), (None, 8), ("c", 5), ("c", 5), ("new", 7)]
    )
    assert (
        snapshot_files
        and set(Path(table.path).glob("rows/*/*.parquet")) == snapshot_files
    )


def test_merge_ignores_stale_versions_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], version_type="INT"
    )
    table.create(make_key_value_df(spark, INITIAL_ROWS))
    table.merge(
        make_key_value_df(spark, [("a", 9), ("b", None)]),
        lit(5),
        deleted=isnull("value"),
    )
    table.compact()
    assert "Join" not in get_final_plan(table.read())
    table.merge(make_key_value_df(spark, [("a", 0), ("b", 0), ("c", 0)]), lit(4))
    assert_same_rows(table.read(), [("a", 9), (None, 4), ("c", 0)])


def test_auto_compacts_and_deletes_expired_files_from_current_run(
    spark, table, configure
):
    configure(settings.RETENTION_HOURS.key, 0)
    for value in range(8):
        table.merge(make_key_value_df(spark, [("a", value)]))
        table.compact_if_due()
    assert "Join" not in get_final_plan(table.read())
    assert_same_rows(table.read(), [("a", 7), *INITIAL_ROWS[2:]])
    table.replace(make_key_value_df(spark, [("z", 0)]))
    assert_same_rows(table.read(), [("z", 0)])
    assert len(list(Path(table.path).glob("*/write=*"))) == 1


def test_reads_are_snapshot_isolated_across_overwrites(spark, table):
    snapshot_df = table.read()
    for value in range(3):
        table.replace(make_key_value_df(spark, [("z", value)]))
    assert_same_rows(snapshot_df, INITIAL_ROWS)
    assert table.log.expired() == []


def test_expired_files_from_previous_run_are_listed_but_not_deleted(
    spark, table, configure, tmp_path_factory
):
    copy_dir = shutil.copytree(table.path, tmp_path_factory.mktemp("earlier") / "table")
    previous_paths = {
        str(path)
        for pattern in ("rows/*", "versions/0*")
        for path in copy_dir.glob(pattern)
    }
    configure(settings.RETENTION_HOURS.key, 0)
    copied_table = KeyedTable(spark, str(copy_dir), KEY_VALUE_SCHEMA, ["key"])
    copied_table.replace(make_key_value_df(spark, [("z", 0)]))
    assert set(copied_table.log.expired()) == previous_paths
    assert all(Path(path).exists() for path in previous_paths)


def test_merge_count_limit_triggers_compaction_for_small_merges(spark, table):
    for merge_count in (1, 2):
        table.merge(make_key_value_df(spark, [("a", merge_count)]))
        table.compact_if_due(most_merges=2)
        assert ("Join" in get_final_plan(table.read())) == (merge_count < 2)


@pytest.mark.parametrize("write", [KeyedTable.merge, KeyedTable.replace])
def test_write_interrupted_before_commit_leaves_table_unchanged(
    spark, table, monkeypatch, write
):
    def kill_job(*_):
        raise SimulatedJobKill

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobKill):
        patch.setattr(filesystem, "write_new_file", kill_job)
        write(table, make_key_value_df(spark, [("a", 9)]))
    assert_same_rows(table.read(), INITIAL_ROWS)

    table.merge(make_key_value_df(spark, [("new", 7)]))
    table.compact()
    assert_same_rows(table.read(), [*INITIAL_ROWS, ("new", 7)])


def test_compaction_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="another kind of table"):
        KeyedTable(spark, table.path, "key STRING, other INT", ["key"]).compact()
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_missing_table_or_column_raises(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="value"):
        table.create(make_key_value_df(spark, INITIAL_ROWS).drop("value"))
