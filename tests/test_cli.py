"""Tests for the CLI, using synthetic files."""

import pytest

from flatdock import read_avro
from flatdock.cli import main
from flatdock.queries.index import get_all_queries
from flatdock.queries.landing import POST
from flatdock.sinks.avro import data_files
from tests.support.frames import as_multiset
from tests.support.inbox import FILES, inbox, make_settings_and_schemas


@pytest.fixture
def flatdock(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    (tmp_path / "schema").write_text(POST.to_json())
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.mark.parametrize(
    ("command", "text"),
    [
        ("marker @in @schema @out", '"H"\n"D"|"a"|"b"|"1"\n"T"\n'),
        (
            "marker @in @schema @out --delimiter ; --keep left --markers #",
            "#\na;b;1;x\n",
        ),
        ("position @in @schema @out", "a|b|1\n"),
        (
            "position 2 1 @in @schema @out --single-line --single-file",
            "h\nh\na|b|1\nt\n",
        ),
        ("header @in @schema @out --by-name", "timestamp|tweet|username\n1|b|a\n"),
    ],
)
def test_job_commands(spark, tmp_path, flatdock, command, text):
    (tmp_path / "in").write_text(text)
    assert flatdock(command) == 0
    assert as_multiset(read_avro(spark, tmp_path / "out")) == as_multiset(
        [("a", "b", 1)]
    )


def test_bad_record_error_names_invalid_field(tmp_path, flatdock, capsys):
    (tmp_path / "in").write_text("a|b|1\na|b|soon\n")
    assert flatdock("marker @in @schema @out") == 1
    assert "bad_value in timestamp" in capsys.readouterr().err


def test_missing_schema_file_is_reported(flatdock, capsys):
    assert flatdock("marker @in @nowhere @out") == 1
    assert "no schema file" in capsys.readouterr().err


def test_queries_command_lists_all_queries_with_descriptions(flatdock, capsys):
    assert flatdock("queries") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()


def test_quarantine_replay_and_compact(spark, tmp_path, flatdock, capsys):
    (tmp_path / "in").write_text("D|a|b|1\nD|a|b|2|extra\n")
    assert flatdock("marker @in @schema @out --quarantine @held") == 0
    assert flatdock("replay @held @schema @out") == 0
    assert flatdock("compact @out --single-file") == 0
    assert "Recovered 1 " in capsys.readouterr().out
    assert len(data_files(spark, tmp_path / "out")) == 1
    assert as_multiset(read_avro(spark, tmp_path / "out")) == as_multiset(
        [("a", "b", 1), ("a", "b", 2)]
    )


def test_feeds_command_reports_skipped_feeds(spark, tmp_path, flatdock, capsys):
    tables = (inbox(spark, FILES), *make_settings_and_schemas(spark))
    for name, df in zip(("inbox", "settings", "schemas"), tables):
        df.write.parquet(str(tmp_path / name))
    assert flatdock("feeds @inbox @settings @schemas @out") == 0
    assert "Feed 5 is skipped" in capsys.readouterr().err
    assert as_multiset(read_avro(spark, tmp_path / "out/feeds/1")) == as_multiset(
        [("ann", "hi", 1)]
    )


def test_query_command_writes_its_result(spark, tmp_path, flatdock, data_root):
    assert flatdock(f"query load_audit {data_root}/sf0.001 --output @out") == 0
    assert (
        spark.read.parquet(str(tmp_path / "out")).filter("loaded_lines > 0").count() > 0
    )
