"""Tests checkpoint directory configuration and concurrent execution of actions."""

from unittest.mock import Mock

import pytest

from stopclock.session import CHECKPOINT_SETTING, run_concurrently, get_shared_dir


def mock_cluster_session(master: str, folder: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = folder
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("yarn", "hdfs:///shared")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(mock_cluster_session(master, None))


def test_run_concurrently_raises_after_other_actions_complete(spark):
    other_action = Mock()
    with pytest.raises(KeyError):
        run_concurrently(spark, lambda: {}["absent"], lambda: other_action())
    other_action.assert_called_once()
