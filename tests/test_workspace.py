from types import SimpleNamespace

import pytest

from hearthset.workspace import (
    ScratchTables,
    exists,
    materialize,
    run_concurrently,
    shared_folder,
    temporary,
)


def mock_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary(spark.range(10)) as temp_df:
        files = temp_df.inputFiles()
        assert temp_df.count() == 10
    assert files and not any(exists(spark, file) for file in files)


def test_keep_only_deletes_stale_tables_and_preserves_retained_and_untracked_tables(
    spark,
):
    scratch = ScratchTables()
    untracked_df = materialize(spark.range(1))
    stale_files = scratch.store(spark.range(2)).inputFiles()
    retained_df = scratch.store(spark.range(3))
    scratch.keep_only(retained_df)
    assert stale_files and not any(exists(spark, file) for file in stale_files)
    assert (untracked_df.count(), retained_df.count()) == (1, 3)


def test_run_concurrently_returns_results_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
