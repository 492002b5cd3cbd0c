from types import SimpleNamespace

import pytest

from tallycast import workspace


def session_without_setting(master: str) -> SimpleNamespace:
    paths = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: paths[-1], setCheckpointDir=paths.append
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_under_shared_root(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert materialized_df.count() == 3
    root = workspace.get_shared_root(spark).removeprefix("file:")
    assert all(f"{root}/scratch-" in file for file in materialized_df.inputFiles())


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(session_without_setting("yarn"))


def test_local_session_reuses_default_shared_root():
    session = session_without_setting("local[2]")
    assert (
        workspace.get_shared_root(session)
        == workspace.get_shared_root(session)
        is not None
    )
