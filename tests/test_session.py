"""Tests for scratch storage and streaming settings in local and simulated cluster mode."""

import pytest

from tapeworks import session
from tapeworks.sources import scratch


def test_materialize_writes_to_shared_directory(spark):
    df = scratch.materialize(spark.range(3), "numbers")
    assert df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_cluster_mode_requires_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="that all executors share"):
        scratch.create_scratch_folder(spark, "anything")


def test_stream_settings_do_not_override_session_config(spark, monkeypatch):
    new_session = spark.newSession()
    assert session.get_stream_settings(new_session) == {}
    new_session.conf.unset("spark.sql.shuffle.partitions")
    assert list(session.get_stream_settings(new_session)) == [
        "spark.sql.shuffle.partitions"
    ]

    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert session.get_stream_settings(new_session) == session.ROCKSDB_STATE_SETTINGS
    with session.session_settings(new_session, session.ROCKSDB_STATE_SETTINGS):
        assert session.get_stream_settings(new_session) == {}
    assert session.get_stream_settings(new_session) == session.ROCKSDB_STATE_SETTINGS
