"""Tests for checkpoint directory configuration."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from heatrank import storage


def make_session_without_checkpoints(master, configured_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_checkpoints_are_written_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get(storage.CHECKPOINT_SETTING))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df, row_count = storage.materialize_with_count(
        spark.range(100).repartition(3)
    )
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before) == 1
    assert row_count == materialized_df.count() == 100


def test_uses_checkpoint_dir_configured_after_session_start():
    session = make_session_without_checkpoints("yarn", "hdfs:///shared")
    storage.get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_checkpoint_dir(make_session_without_checkpoints("yarn", None))
