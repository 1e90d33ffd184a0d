"""Tests for checkpoint and scratch directories and concurrent step execution."""

import time
from unittest.mock import Mock

import pytest

from pipwise import filesystem
from pipwise.errors import PipwiseError
from pipwise.runtime import (
    CHECKPOINT_SETTING,
    cores,
    scratch_folder,
    shared_folder,
    staging,
    run_concurrently,
)
from tests.helpers import settings


def make_stub_session(master, conf):
    """Create a mock SparkSession with no checkpoint directory set."""
    spark = Mock(conf=conf)
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
    shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(PipwiseError, match=CHECKPOINT_SETTING):
        shared_folder(make_stub_session(master, {}))


def test_config_change_overrides_existing_checkpoint_dir(spark, tmp_path):
    shared_folder(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_SETTING: f"{tmp_path}/"}):
            checkpoint_dir = shared_folder(spark)
            assert checkpoint_dir.startswith(f"file:{tmp_path}/")
            assert shared_folder(spark) == checkpoint_dir


def test_cores_not_underestimated_before_dynamic_allocation_scales_up():
    spark = make_stub_session("yarn", {"spark.dynamicAllocation.enabled": "true"})
    spark.sparkContext.defaultParallelism = 2
    assert cores(spark) == 200


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = scratch_folder(spark, "job")
    second_dir = scratch_folder(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.sparkContext.getCheckpointDir())


def test_staged_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), staging(spark, "steps") as stage:
        assert stage(spark.range(3)).count() == 3
        assert filesystem.list_names(spark, shared_folder(spark), "steps")
        raise ZeroDivisionError
    assert not filesystem.list_names(spark, shared_folder(spark), "steps")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, fails=lambda: 1 / 0, slow=lambda: finished.append(time.sleep(0.2))
        )
    assert finished
