"""Tests for checkpoint storage and single-file reports."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from deedbook.runtime.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    get_checkpoint_folder,
)


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_shared_checkpoint_folder():
    assert (
        get_checkpoint_folder(
            make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(make_fake_cluster_session({}))


def test_cluster_accepts_file_uri_only_if_executor_output_is_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(SparkSession, "conf", property(lambda _: settings))
    settings = {CHECKPOINT_SETTING: f"file:{tmp_path}/mounted"}
    assert get_checkpoint_folder(spark) == f"file:{tmp_path}/mounted"

    settings = {CHECKPOINT_SETTING: f"file:{tmp_path}/on-each-machine"}
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: writer.save(str(tmp_path / "other-disk")),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(spark)


def test_materialized_rows_are_read_from_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(5), "test")
    assert materialized_df.count() == 5
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
