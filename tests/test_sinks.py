"""Tests for the Avro, text file and versioned table sinks."""

import time
from functools import partial

import pytest

from flatdock import read_avro, write_avro
from flatdock.parallel import run_together
from flatdock.sinks import avro
from flatdock.sinks.avro import append_once, compact, data_files, replace_partitions
from flatdock.sinks.text import write_framed_files, write_named_files
from flatdock.sinks.versioned import Batch, VersionedTable
from flatdock.sources.local import create_local_df
from flatdock.storage import Storage
from tests.support.failures import Stopped, inject_failure
from tests.support.frames import as_multiset, data_file_mtimes


def numbers(spark, start, stop, files=1):
    return spark.range(start, stop, numPartitions=files)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_preserves_existing_files(spark, tmp_path):
    write_avro(numbers(spark, 0, 3), tmp_path)
    original_mtimes = data_file_mtimes(tmp_path)
    write_avro(numbers(spark, 2, 4), tmp_path, "append")
    assert original_mtimes < data_file_mtimes(tmp_path)
    assert ids(read_avro(spark, tmp_path)) == [0, 1, 2, 2, 3]


def test_rejects_unknown_write_mode(spark, tmp_path):
    with pytest.raises(ValueError, match="mode"):
        write_avro(numbers(spark, 0, 1), tmp_path, "ignore")


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    for load_id in ("a", "b", "a"):
        append_once(numbers(spark, 0, 2), tmp_path, load_id)
    assert ids(read_avro(spark, tmp_path)) == [0, 0, 1, 1]


def test_append_resumes_after_failed_file_move(spark, tmp_path):
    df = numbers(spark, 0, 9, files=3)
    with inject_failure(Storage, "rename", call=2), pytest.raises(Stopped):
        append_once(df, tmp_path, "a")
    assert len(data_files(spark, tmp_path)) == 2
    append_once(df, tmp_path, "a")
    assert ids(read_avro(spark, tmp_path)) == list(range(9))


@pytest.mark.parametrize("single_file", [False, True])
def test_compaction_merges_small_files_and_preserves_load_history(
    spark, tmp_path, single_file
):
    df = numbers(spark, 0, 9, files=3)
    target = tmp_path / "target"
    append_once(df, target, "a")
    backup_path = compact(spark, target, single_file=single_file)
    append_once(df, target, "a")
    assert len(data_files(spark, target)) == 1
    assert (
        ids(read_avro(spark, target))
        == ids(read_avro(spark, backup_path))
        == list(range(9))
    )


def test_failed_compaction_leaves_target_intact(spark, tmp_path):
    target = tmp_path / "target"
    write_avro(numbers(spark, 0, 4, files=2), target)
    with inject_failure(avro, "write_avro"), pytest.raises(Stopped):
        compact(spark, target)
    assert ids(read_avro(spark, target)) == [0, 1, 2, 3]


@pytest.mark.parametrize("rename", [1, 2, 3, 4])
@pytest.mark.parametrize("compacts_first", [True, False])
def test_recovers_from_compaction_failure_between_renames(
    spark, tmp_path, rename, compacts_first
):
    target = tmp_path / "target"
    append_once(numbers(spark, 0, 4, files=2), target, "a")
    with inject_failure(Storage, "rename", call=rename), pytest.raises(Stopped):
        compact(spark, target)
    if compacts_first:
        compact(spark, target)
    for load_id in ("b", "a"):
        append_once(numbers(spark, 4, 5), target, load_id)
    assert ids(read_avro(spark, target)) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize(
    "columns", [["int(id) AS id"], ["id AS key"], ["id", "1 AS more"]]
)
def test_append_rejects_schema_mismatch(spark, tmp_path, columns):
    write_avro(numbers(spark, 0, 2), tmp_path)
    with pytest.raises(ValueError, match="cannot append"):
        append_once(numbers(spark, 5, 6).selectExpr(*columns), tmp_path, "a")
    assert ids(read_avro(spark, tmp_path)) == [0, 1]


def test_overwrites_only_partitions_with_new_rows(either_spark, tmp_path):
    def make_df(*rows):
        return create_local_df(either_spark, rows, "value string, day int")

    write_avro(make_df(("a", 1), ("b", 2), ("c", None)), tmp_path, partition_by=["day"])
    original_mtimes = data_file_mtimes(tmp_path / "day=1")
    replace_partitions(make_df(("x", 2), ("y", None), ("z", 3)), tmp_path, ["day"])
    assert data_file_mtimes(tmp_path / "day=1") == original_mtimes
    expected = [("a", 1), ("x", 2), ("y", None), ("z", 3)]
    assert as_multiset(read_avro(either_spark, tmp_path)) == as_multiset(expected)


def test_framed_file_trailer_has_per_file_record_count(spark, tmp_path):
    records_df = numbers(spark, 0, 5, files=2).selectExpr("string(id) AS record_text")
    write_framed_files(records_df, tmp_path, ["H|1", "H|2"], "T|{count}")
    contents = sorted(path.read_text() for path in tmp_path.glob("part-*"))
    assert contents == ["H|1\nH|2\n0\n1\nT|2\n", "H|1\nH|2\n2\n3\n4\nT|3\n"]


def test_named_files_overwrite_directory_with_sorted_records(either_spark, tmp_path):
    (tmp_path / "old.psv").write_text("old")
    rows = [(name, -i) for name in ("a b%.psv", "c.psv") for i in range(3000)]
    records_df = create_local_df(
        either_spark, rows, "file_name string, n int"
    ).repartition(3)
    write_named_files(records_df, tmp_path, "string(n)", ["n"])
    expected_text = "".join(f"{n}\n" for n in range(-2999, 1))
    contents = {path.name: path.read_text() for path in tmp_path.glob("[!._]*")}
    assert contents == {"a b%.psv": expected_text, "c.psv": expected_text}


def test_named_files_need_no_driver_side_listing_or_rename(either_spark, tmp_path):
    records_df = numbers(either_spark, 0, 600, files=3).selectExpr(
        "id % 300 AS n", "id"
    )
    named_df = records_df.selectExpr("string(n) AS file_name", "id")
    with inject_failure(Storage, "names"), inject_failure(Storage, "rename"):
        write_named_files(named_df, tmp_path, "string(id)", ["id"])
    contents = {path.name: path.read_text() for path in tmp_path.glob("[!.]*")}
    assert contents == {str(n): f"{n}\n{n + 300}\n" for n in range(300)} | {
        "_SUCCESS": ""
    }


@pytest.mark.parametrize("store", ["file://{root}", "viewfs://named/out"])
def test_named_files_match_on_local_and_hadoop_filesystems(spark, tmp_path, store):
    mount_key = "fs.viewfs.mounttable.named.link./out"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    rows = [("a.gz", 2, "é"), ("a.gz", 1, None), ("b/c", 1, "x"), (None, 1, "y")]
    records_df = create_local_df(spark, rows, "file_name string, n int, line string")
    write_named_files(
        records_df, f"{store.format(root=tmp_path)}/new folder", "line", ["n"]
    )
    output_dir = tmp_path / "new folder"
    files = (path for path in output_dir.rglob("[!.]*") if path.is_file())
    assert {
        str(path.relative_to(output_dir)): path.read_text("utf-8") for path in files
    } == {
        "a.gz": "\né\n",
        "b/c": "x\n",
        "__HIVE_DEFAULT_PARTITION__": "y\n",
        "_SUCCESS": "",
    }


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    assert table.read(numbers(spark, 0, 1).schema).count() == 0
    with pytest.raises(FileNotFoundError):
        table.read()


def test_rewrites_only_files_with_matching_keys(large_data_spark, tmp_path):
    table = VersionedTable(large_data_spark, tmp_path)
    df = numbers(large_data_spark, 0, 8, 4)
    table.overwrite(df)
    original_files = set(table.manifest().files)
    table.rewrite(
        df.filter("id = 5"),
        lambda affected_df: affected_df.filter("id != 5"),
        df.schema,
    )
    assert ids(table.read()) == [0, 1, 2, 3, 4, 6, 7]
    assert len(original_files & set(table.manifest().files)) == 3
    assert ids(large_data_spark.read.parquet(*table.unused_files())) == [4, 5]


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.overwrite(numbers(spark, 0, 2))
    with inject_failure(Storage, "rename"), pytest.raises(Stopped):
        table.overwrite(numbers(spark, 5, 9))
    assert ids(table.read()) == [0, 1]


def test_rewrite_is_idempotent_per_writer_and_batch(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    df = numbers(spark, 0, 1)
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("b", 0),
        Batch("a", 0),
    ):
        table.rewrite(df, df.union, df.schema, batch)
    assert ids(table.read()) == [0, 0, 0]


def test_rewrite_fails_on_concurrent_commit(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    df = numbers(spark, 0, 1)

    def simulate_concurrent_commit(_):
        table.overwrite(numbers(spark, 7, 8))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(df, simulate_concurrent_commit, df.schema)
    assert ids(table.read()) == [7]


def test_concurrent_appends_treat_column_names_as_case_sensitive(
    spark, tmp_path, monkeypatch
):
    df = spark.sql("SELECT 1 AS name, 2 AS NAME")
    paths = [f"{tmp_path}/a", f"{tmp_path}/b"]
    for path in paths:
        write_avro(df, path)
    delays = [2, 0.5]
    original_conf = spark.conf.getAll

    def read_avro_with_delay(*args):
        time.sleep(delays.pop())
        return read_avro(*args)

    monkeypatch.setattr(avro, "read_avro", read_avro_with_delay)
    run_together(spark, [partial(append_once, df, path, "second") for path in paths])
    assert [read_avro(spark, path, df.schema).count() for path in paths] == [2, 2]
    assert spark.conf.getAll == original_conf
