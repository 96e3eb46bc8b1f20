"""Check that intermediate tables are written to the shared directory and cleaned up by the run that created them."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from wagelake.scratch import Scratch, materialize, release_scratch, shared_folder


def test_scratch_uses_shared_directory_and_deletes_only_its_own_files(spark, tmp_path):
    unrelated_file = tmp_path / "someone-elses"
    unrelated_file.write_text("keep")
    with mock.patch("wagelake.scratch.shared_folder", return_value=str(tmp_path)):
        materialized_df = materialize(spark.range(3))
        with Scratch(spark) as scratch:
            scratch_file = Path(
                urlparse(scratch.keep(spark.range(3)).inputFiles()[0]).path
            )
            assert scratch_file.is_relative_to(tmp_path)
        assert not scratch_file.exists()
        assert materialized_df.count() == 3
        release_scratch(spark)
    assert list(tmp_path.iterdir()) == [unrelated_file]


def test_cluster_requires_configured_shared_directory():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert shared_folder(mock_spark) == "hdfs:///shared"
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_release_scratch_drops_scratch_warehouse_database(spark, warehouse):
    assert warehouse.profiles.read().count() == 0
    release_scratch(spark)
    assert not spark.catalog.databaseExists(warehouse.database)
