"""Tests for the shared checkpoint directory and the Spark action helpers."""

from types import SimpleNamespace

import pytest

from rowgate.session import (
    cached,
    has_rows,
    new_run_folder,
    run_concurrently,
    session_settings,
    get_shared_folder,
)


def test_each_run_gets_unique_folder_under_checkpoint_dir(spark):
    first, second = (new_run_folder(spark, "trial") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_restores_settings_and_unpersists_cache_on_error(spark):
    df = spark.range(5)
    settings = session_settings(spark, {"spark.sql.shuffle.partitions": "3"})
    with pytest.raises(ZeroDivisionError), settings, cached(df) as count:
        assert count == 5 and df.storageLevel.useDisk
        raise ZeroDivisionError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert not df.storageLevel.useDisk


def test_has_rows_stops_at_first_non_empty_partition(spark):
    df = spark.range(64, numPartitions=64)
    assert has_rows(
        df.where("if(id = 0, true, raise_error('a later partition was read'))")
    )
    assert has_rows(df.where("id = 63")) and not has_rows(df.where("id = 64"))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]
