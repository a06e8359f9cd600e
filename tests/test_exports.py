"""Tests for exported files: exact byte content and round trips through the load jobs."""

from datetime import datetime, timezone

from flatdock import run_marker_job, run_position_job
from flatdock.plans.exports import export_by_day, export_table
from flatdock.sources.local import create_local_df
from tests.support.frames import as_multiset


def test_daily_files_have_headers_trailer_and_sorted_records(spark, tmp_path):
    rows = [
        ("b", 5),
        ('a"\r\n', 5),
        (None, 86_399),
        ("", 86_400),
        ("x", -1),
        ("y", None),
    ]
    export_by_day(
        create_local_df(spark, [("old", 10**9)], "text string, at bigint"),
        tmp_path,
        "at",
    )
    export_by_day(
        create_local_df(spark, rows, "text string, at bigint"), tmp_path, "at"
    )

    def render_file(name, count, records):
        return f'"H"|"{name}"\n"H"|"text"|"at"\n{records}"T"|"{count}"\n'.encode()

    expected = {
        "1970-01-01.psv": (3, '"D"|"a""\r\n"|"5"\n"D"|"b"|"5"\n"D"||"86399"\n'),
        "1970-01-02.psv": (1, '"D"|""|"86400"\n'),
        "undated.psv": (2, '"D"|"y"|\n"D"|"x"|"-1"\n'),
    }
    assert {path.name: path.read_bytes() for path in tmp_path.glob("[!._]*")} == {
        name: render_file(name, *content) for name, content in expected.items()
    }


def test_marker_job_round_trip_preserves_numbers(spark, tmp_path):
    doubles = [0.1, 5e-324, 1.7976931348623157e308, -2e-3]
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc)
    rows = [(number, "a\nb", timestamp) for number in doubles] + [
        (float("nan"), None, None)
    ]
    source_df = create_local_df(spark, rows, "a double, b string, c timestamp")
    schema = export_table(source_df, tmp_path / "files", delimiter=".")
    loaded_df = run_marker_job(
        spark, tmp_path / "files", schema, tmp_path / "out", delimiter="."
    )
    assert as_multiset(loaded_df) == as_multiset(
        [(number, "a b", -1) for number in doubles] + [(None, "", None)]
    )


def test_position_job_round_trip_preserves_all_characters(spark, tmp_path):
    rows = list(
        enumerate(['\r"T"|"1"\r\n\n"', "", " é😀\x00 ", '"|"', "\n" * 50, "\ufeff\\"])
    )
    source_df = create_local_df(spark, rows, "key int, text string")
    schema = export_table(
        source_df, tmp_path / "files", title="two\nlines", multiline=True
    )
    loaded_df = run_position_job(
        spark, tmp_path / "files", schema, tmp_path / "out", head=2, tail=1
    )
    assert as_multiset(loaded_df) == as_multiset(rows)
