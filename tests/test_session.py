"""The shared folder: where it comes from, and the error when a cluster names none."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from rainfare.session import shared_folder


def session(master, setting=None, checkpoint_dir=None):
    """A stand-in with just the session calls that the folder lookup makes."""
    chosen = []
    context = SimpleNamespace(
        master=master,
        applicationId=f"app-{master}",
        getConf=lambda: {},
        getCheckpointDir=lambda: checkpoint_dir,
        setCheckpointDir=chosen.append,
    )
    return SimpleNamespace(conf={"spark.checkpoint.dir": setting}, sparkContext=context), chosen


def test_setting_names_the_folder():
    spark, chosen = session("spark://host:7077", setting="hdfs:///work/")
    assert shared_folder(spark) == "hdfs:///work"
    assert chosen == ["hdfs:///work/"]


def test_folder_given_to_the_context_is_used():
    spark, chosen = session("yarn", checkpoint_dir="hdfs:///given/1")
    assert shared_folder(spark) == "hdfs:///given/1"
    assert chosen == []


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_is_an_error(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session(master)[0])


def test_local_session_gets_a_private_folder():
    spark, chosen = session("local[4]")
    assert shared_folder(spark) == shared_folder(spark) != ""
    assert len(chosen) == 2
