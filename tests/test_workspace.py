"""Tests for the checkpoint and scratch directories that hold intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from gaugebook.workspace import materialize, get_checkpoint_dir, temporary_scratch


def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_disk():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))


def test_temporary_scratch_removes_only_its_own_files(spark):
    def write_scratch_file() -> Path:
        return Path(
            materialize(spark.range(1), "rows").inputFiles()[0].removeprefix("file://")
        )

    existing_file = write_scratch_file()
    with temporary_scratch(spark):
        temp_file = write_scratch_file()
        assert temp_file.exists()
    assert not temp_file.exists()
    assert existing_file.exists()
