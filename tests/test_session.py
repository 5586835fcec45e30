"""Test scratch directory selection and shuffle file cleanup."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import SparkFiles

from rulegauge.session import (
    make_unique_location,
    materialize_and_release,
    get_shared_dir,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    """Create a mock SparkSession, since a real one cannot change its master."""
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_each_run_gets_unique_path_in_shared_dir():
    session = make_mock_session("yarn", "hdfs:///scratch/")
    first_path, second_path = (make_unique_location(session, "job") for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        "hdfs:///scratch/rulegauge/job-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(master, None))


def test_local_mode_defaults_to_temp_dir():
    session = make_mock_session("local[4]", None)
    shared_dir = get_shared_dir(session)
    assert Path(shared_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_materialize_and_release_removes_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*")
        )

    df = spark.range(100).repartition(3, "id")
    initial_files = list_shuffle_files()
    materialized_df = materialize_and_release(df)
    assert list_shuffle_files() <= initial_files
    shuffled_df = materialized_df.repartition(2, "id")
    assert sorted(shuffled_df.collect()) == [(n,) for n in range(100)]
    assert list_shuffle_files() - initial_files
