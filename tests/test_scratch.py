"""Test the storage location and cleanup of materialized intermediate results."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from millwright.sources.scratch import (
    CHECKPOINT_SETTING,
    chain_materialized,
    iterate_materialized,
    materialize,
    scratch_scope,
    shared_folder,
    temporary_copy,
)
from millwright.sources.storage import list_names


def make_fake_session(master, conf):
    """Return a mock of a new SparkSession; the cluster and checkpoint directory need not exist."""
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_temporary_copy_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with temporary_copy(spark.range(3)) as temp_df:
        file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        assert temp_df.count() == 3
    assert not file.parent.exists()


def list_scratch_copies(spark):
    return {
        name
        for name in list_names(spark, shared_folder(spark))
        if name.startswith("rows-")
    }


def test_iteration_retains_only_last_copy_until_scope_exits(spark):
    outer_df = materialize(spark.range(1))
    initial_copies = list_scratch_copies(spark)
    with scratch_scope(spark):
        result = iterate_materialized(
            outer_df, lambda df: df.union(df), lambda df: df.count() > 5
        )
        assert (
            result.count() == 8
            and len(list_scratch_copies(spark) - initial_copies) == 1
        )
    assert list_scratch_copies(spark) == initial_copies and outer_df.count() == 1


def test_chain_materialized_retains_only_final_result(spark):
    def duplicate_rows(df):
        return materialize(df).union(df)

    initial_copies = list_scratch_copies(spark)
    assert chain_materialized(spark.range(1), [duplicate_rows] * 3).count() == 8
    assert len(list_scratch_copies(spark) - initial_copies) == 1


def test_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {CHECKPOINT_SETTING: "hdfs:///scratch"})
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_raises_on_cluster_without_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_fake_session(master, {}))
