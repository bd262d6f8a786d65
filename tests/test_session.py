"""Tests for checkpoint and working directory locations and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from panelcast.session import (
    CHECKPOINT_SETTING,
    materialize,
    new_work_folder,
    run_concurrently,
    shared_folder,
)


def make_session_stub(master: str, checkpoint_dirs: list[str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoints_and_work_dirs_use_configured_dir(spark):
    configured_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(configured_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(configured_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert Path(new_work_folder(spark, "a")).parent == configured_dir
    assert new_work_folder(spark, "a") != new_work_folder(spark, "a")


def test_only_local_session_falls_back_to_temp_dir():
    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_session_stub("yarn", checkpoint_dirs))
    assert [
        shared_folder(make_session_stub("local[2]", checkpoint_dirs))
    ] == checkpoint_dirs


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(3).count]) == [
        2,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(2).count, lambda: 1 / 0])
