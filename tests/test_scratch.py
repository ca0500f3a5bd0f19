"""Test that intermediate results are written to the scratch folder shared by all executors."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from dealprism import scratch
from dealprism.models.factors import RateModel
from tests.compare import assert_dataframes_equal


def make_fake_session(conf):
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        {"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_shared_folder(cluster_session) == "hdfs:///shared"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session({"spark.master": "yarn"}))


def test_materialize_writes_files_to_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(5))
    assert_dataframes_equal(materialized_df, spark.range(5))
    assert {
        scratch.get_shared_folder(spark) in file
        for file in materialized_df.inputFiles()
    } == {True}


def test_staged_files_are_deleted_on_context_exit(spark):
    with scratch.staged(spark, spark.range(5)) as staged_df:
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_model_fit_retains_only_final_checkpoint(spark):
    def list_scratch_tables():
        return set(Path(scratch.new_scratch_path(spark, "any")).parent.iterdir())

    train_df = scratch.materialize(
        spark.sql("SELECT 'a' AS deal, 10 AS impressions, 1 AS orders")
    )
    tables_before_fit = list_scratch_tables()
    RateModel.fit(train_df, {"deal": 1.0}, sweeps=3)
    assert len(list_scratch_tables() - tables_before_fit) == 1
