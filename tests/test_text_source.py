import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from flatdock.sources.text import read_lines, scan_splits, split_paths, without_headers
from flatdock.sources.text_records import read_records
from tests.support import model
from tests.support.frames import as_multiset, plan_nodes, shuffled_columns
from tests.support.sessions import LARGE_DATA_CONF, create_session_with_conf

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 501,
    "spark.sql.files.openCostInBytes": 1,
}
SPLIT_CONFS = {
    "one split per task": SMALL_SPLIT_CONF,
    "many splits per task": SMALL_SPLIT_CONF
    | LARGE_DATA_CONF
    | {"spark.sql.files.maxPartitionNum": 3},
}


@pytest.fixture(params=SPLIT_CONFS)
def splitting_spark(request, spark):
    return create_session_with_conf(spark, SPLIT_CONFS[request.param])


@pytest.fixture
def texts(tmp_path):
    """Write synthetic files with LF, CRLF and CR line endings, including inside quoted fields."""
    line_endings = ["\n", "\r\n", "\r"]
    files = {
        "large": "".join(
            f'{i}|"a{line_endings[i % 3] * (i % 4)}b"{line_endings[i % 7 % 3]}'
            for i in range(700)
        ),
        "blank": "\n" * 1200,
        "small": "a\r\n\r\nb",
        "empty": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "packed.gz").write_bytes(gzip.compress(files["large"].encode()))
    return files | {"packed.gz": files["large"]}


def strip_file_id_directory(df):
    return df.withColumn("file_id", substring_index("file_id", "/", -1))


def test_line_numbers_are_correct_across_splits(splitting_spark, tmp_path, texts):
    assert as_multiset(
        strip_file_id_directory(read_lines(splitting_spark, str(tmp_path)))
    ) == as_multiset(
        (name, i, line)
        for name, text in texts.items()
        for i, line in enumerate(model.split_into_lines(text))
    )


def test_records_preserve_embedded_line_endings_across_splits(
    splitting_spark, tmp_path, texts
):
    records_df = strip_file_id_directory(read_records(splitting_spark, str(tmp_path)))
    assert as_multiset(
        records_df.select("file_id", "record_no", "record_text")
    ) == as_multiset(
        (name, i, raw)
        for name, text in texts.items()
        for i, (raw, _) in enumerate(model.read_records(text))
    )


@pytest.mark.parametrize("delimiter", ["|", "§"])
def test_records_match_sequential_reference_parser(spark, tmp_path, delimiter):
    session = create_session_with_conf(
        spark, SMALL_SPLIT_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    )
    rng = random.Random(0)
    tokens = ["a", "¢", '"', '""', delimiter, delimiter, "\n", "\r", "\r\n"]
    files = {
        str(i): "".join(rng.choices(tokens, k=rng.choice([3, 30, 1500])))
        for i in range(30)
    }
    files["far"] = 'a\n"' + "no quote\n" * 300 + '"\nb'
    for name, text in files.items():
        (tmp_path / name).write_bytes(f"{text}.".encode())
    expected = {
        name: model.read_records(f"{text}.", delimiter) for name, text in files.items()
    }
    assert as_multiset(
        strip_file_id_directory(read_records(session, tmp_path, delimiter))
    ) == as_multiset(
        (name, i, len(records), raw, None)
        for name, records in expected.items()
        for i, (raw, _) in enumerate(records)
    )


def test_records_within_split_boundaries_are_not_shuffled(spark, tmp_path):
    (tmp_path / "long").write_text('a|"b"|1\n' * 300)
    (tmp_path / "short").write_text('a|"b\nc"|1\n')
    assert (
        shuffled_columns(
            read_records(create_session_with_conf(spark, SMALL_SPLIT_CONF), tmp_path)
        )
        == []
    )


def test_large_file_with_cr_line_endings_is_distributed_across_tasks(spark, tmp_path):
    conf = {
        "spark.sql.files.maxPartitionBytes": 20_000,
        "spark.flatdock.shortFileBytes": 1000,
    }
    cr_text = 'a|"b\rc"|1\r' * 9000
    files = {
        "old": cr_text + '"x\ny"',
        "mixed": cr_text + "x\r\n",
        "usual": "a\n" * 900,
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    records_df = strip_file_id_directory(
        read_records(create_session_with_conf(spark, conf), tmp_path)
    )
    rows = records_df.withColumn("task", spark_partition_id()).collect()
    assert as_multiset(
        (row.file_id, row.record_no, row.record_text) for row in rows
    ) == as_multiset(
        (name, i, raw)
        for name, text in files.items()
        for i, (raw, _) in enumerate(model.read_records(text))
    )
    assert (
        max(as_multiset((row.task,) for row in rows if row.file_id == "old").values())
        < 3000
    )


def test_drops_headers_in_single_scan_without_shuffle(splitting_spark, tmp_path, texts):
    body_df = strip_file_id_directory(
        without_headers(scan_splits(splitting_spark, tmp_path))
    )
    assert as_multiset(body_df.select("file_id", "line")) == as_multiset(
        (name, line)
        for name, text in texts.items()
        for line in model.split_into_lines(text)[1:]
    )
    assert plan_nodes(body_df).count("FileScan") == 1
    assert "Exchange" not in plan_nodes(body_df)


def test_line_numbering_is_pruned_when_unused(spark, tmp_path, texts):
    nodes = plan_nodes(read_lines(spark, str(tmp_path)).select("file_id", "line"))
    assert nodes.count("FileScan") == 1
    assert "Exchange" not in nodes


def test_accepts_file_directory_glob_or_list_as_source(spark, tmp_path):
    for name in ("a.psv", "b.psv", "c.txt"):
        (tmp_path / name).write_text(name[0])

    def read_sorted_text(source):
        rows = read_lines(spark, source).select("line").collect()
        return "".join(sorted(row.line for row in rows))

    assert read_sorted_text(f"{tmp_path}/a.psv") == "a"
    assert read_sorted_text(str(tmp_path)) == read_sorted_text(tmp_path) == "abc"
    assert read_sorted_text(f"{tmp_path}/*.psv") == "ab"
    assert read_sorted_text(f"{tmp_path}/{{b,z}}.psv,{tmp_path}/c.txt") == "bc"
    assert read_sorted_text([tmp_path / "a.psv", tmp_path / "c.txt"]) == "ac"


@pytest.mark.parametrize("overlapping", ["small", "s*", ""])
def test_rejects_overlapping_source_paths(spark, tmp_path, texts, overlapping):
    with pytest.raises(ValueError, match="twice"):
        read_lines(spark, f"{tmp_path}/small,{tmp_path}/{overlapping}")


def test_split_paths_ignores_commas_inside_braces():
    assert split_paths("a,{b,{c,d}}/e,f") == ["a", "{b,{c,d}}/e", "f"]


@pytest.mark.parametrize("source", ["", ",", []])
def test_rejects_source_without_paths(source):
    with pytest.raises(ValueError, match="no path"):
        split_paths(source)
