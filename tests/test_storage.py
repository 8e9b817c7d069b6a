"""Tests for file helpers and scratch storage in the cluster's shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from lastro import storage


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = storage.materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    file_path = storage.qualify_path(spark, df.inputFiles()[0])
    assert (
        file_path.startswith(storage.qualify_path(spark, checkpoint_dir))
        and df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(make_stub_session(master, {}), "numbers")


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "commit.json")
    storage.create_text(spark, path, "ação")
    with pytest.raises(FileExistsError):
        storage.create_text(spark, path, "other")
    assert storage.read_text(spark, path) == "ação"
    assert storage.list_names(spark, str(tmp_path)) == ["commit.json"]


def test_temporary_materialization_is_cleaned_up_on_error(spark):
    with pytest.raises(KeyError), storage.temporary_materialization(
        spark.range(3), "numbers"
    ) as df:
        scratch_dir = df.inputFiles()[0].rpartition("/")[0]
        assert storage.exists(spark, scratch_dir)
        raise KeyError
    assert not storage.exists(spark, scratch_dir)
