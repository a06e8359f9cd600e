"""Tests for storage paths, the shared root directory and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from flatdock.parallel import run_together
from flatdock.sizes import fits_one_task, input_bytes, input_file_count
from flatdock.storage import Storage, checkpoint, scratch_folder, get_shared_root


def make_session_stub(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_uses_configured_checkpoint_dir():
    session = make_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_root(session) == "hdfs:///shared"


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_session_stub("yarn", {}))


def test_checkpoints_are_written_under_shared_root(spark):
    checkpoint(spark.range(1))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert Storage(spark, get_shared_root(spark)).contains(checkpoint_dir)
    assert Storage(spark, checkpoint_dir).names()


def test_scratch_folder_is_removed_on_error(spark):
    with pytest.raises(KeyError), scratch_folder(spark, "test") as scratch_dir:
        Storage(spark, scratch_dir).write_text("a", "file")
        raise KeyError
    assert not Storage(spark, scratch_dir).exists()
    assert Storage(spark, get_shared_root(spark)).exists()


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    storage = Storage(spark, tmp_path)
    storage.publish_text("é", "a")
    with pytest.raises(FileExistsError):
        storage.publish_text("b", "a")
    assert (storage.names(), storage.read_text("a")) == (["a"], "é")


def test_directory_contains_itself_but_not_sibling_with_same_prefix(spark):
    storage = Storage(spark, "/data/in")
    assert storage.contains("file:/data/in/") and storage.contains("/data/in/*.psv")
    assert not storage.contains("/data/inbox")


def test_input_size_matches_source_files(spark, tmp_path):
    for name in "ab":
        Path(tmp_path, name).write_text("line\n" * 10)
    df = spark.read.text(str(tmp_path)).filter("value = 'x'")
    assert (input_bytes(df), input_file_count(df)) == (100, 2)


def test_unknown_input_size_is_treated_as_large(spark):
    assert not fits_one_task(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "a int")
    )


def test_failed_action_does_not_cancel_other_actions(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_together(spark, [lambda: 1 / 0, *[lambda: completed.append(1)] * 20])
    assert len(completed) == 20
