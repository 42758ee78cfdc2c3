from pathlib import Path
from types import SimpleNamespace

import pytest

from cabstand.scratch import (
    CHECKPOINT_SETTING,
    Workspace,
    materialize,
    get_checkpoint_dir,
    temporarily_materialized,
)
from cabstand.sources.storage import StoragePath
from tests.support import local_path


def mock_session_without_checkpoint_dir(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        local_path(file).is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        for file in df.inputFiles()
    )


def test_temporarily_materialized_deletes_files_on_exit(spark):
    with temporarily_materialized(spark.range(5)) as df:
        files = [local_path(file) for file in df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(
        get_checkpoint_dir(mock_session_without_checkpoint_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_session_without_checkpoint_dir("yarn"))


def test_workspace_retains_only_latest_iteration_and_cleans_up_on_exit(spark):
    with Workspace(spark) as workspace:
        static_df, step_df = workspace.store(spark.range(1)), workspace.advance(
            "step", spark.range(1)
        )
        files = [static_df.inputFiles()[0], step_df.inputFiles()[0]]
        step_df = workspace.advance("step", step_df.union(static_df))
        files.append(step_df.inputFiles()[0])
        assert step_df.count() == 2 and [
            StoragePath(spark, file).exists() for file in files
        ] == [True, False, True]
    assert not any(StoragePath(spark, file).exists() for file in files)
