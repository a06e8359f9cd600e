"""Tests for history merges and as-of joins against hand-computed and brute-force results."""

import random

import pytest

from flatdock.operators.timelines import join_as_of
from flatdock.plans.merges import merge_history
from flatdock.sinks.versioned import VersionedTable
from flatdock.sources.local import create_local_df
from tests.support.frames import as_multiset

LEAST, GREATEST = -(2**63), 2**63 - 1
VERSION_COLUMNS = "name string, since bigint, city string, arrival int"
AS_OF_JOIN_OPTIONS = {
    "time": "at",
    "since": "since",
    "order": ["arrival"],
    "spread": "number",
}


def test_merge_history_splits_intervals_on_late_versions_and_is_idempotent(
    either_spark, tmp_path
):
    initial_rows = [
        ("a", 10, "x", 5),
        ("a", 30, "x", 1),
        ("b", LEAST, "", 1),
        ("c", 1, "z", 1),
    ]
    late_rows = [
        ("a", 20, None, 2),
        ("a", 10, "loses", 4),
        ("a", 30, "wins", 2),
        ("a", None, "", 9),
    ]
    late_rows += [
        ("b", GREATEST, "", 2),
        (None, 1, "p", 2),
        (None, 2, "q", 2),
        (None, 2, "q", 2),
    ]
    table = VersionedTable(either_spark, str(tmp_path))
    for batch in (initial_rows, late_rows, initial_rows):
        versions_df = create_local_df(either_spark, batch, VERSION_COLUMNS)
        merge_history(table, versions_df, ["name"], "since", ["arrival"])
    assert as_multiset(
        table.read().select("name", "valid_from", "valid_to", "city")
    ) == as_multiset(
        [
            ("a", 10, 20, "x"),
            ("a", 20, 30, None),
            ("a", 30, None, "wins"),
            ("b", LEAST, GREATEST, ""),
            ("b", GREATEST, None, ""),
            ("c", 1, None, "z"),
            (None, 1, 2, "p"),
            (None, 2, None, "q"),
        ]
    )


def test_as_of_join_matches_brute_force(either_spark):
    choice = random.Random(1).choice
    names = ["a"] * 5 + ["A", "a ", None]
    timestamps = [*range(-20, 20), LEAST, GREATEST, 2**20, -(2**40), 2**55, None]
    versions = [
        (choice(names), choice(timestamps), choice(["x", "", None]), i)
        for i in range(60)
    ]
    rows = [(i, choice([*names, "nobody"]), choice(timestamps)) for i in range(300)] * 2

    def get_expected_row(row_id, name, ts):
        candidates = [
            v
            for v in versions
            if v[0] == name and None not in (name, ts, v[1]) and v[1] <= ts
        ]
        latest = max(
            candidates,
            key=lambda version: (version[1], version[3]),
            default=(None,) * 4,
        )
        return row_id, name, ts, *latest[1:]

    joined_df = join_as_of(
        create_local_df(either_spark, rows, "number int, name string, at bigint"),
        create_local_df(either_spark, versions, VERSION_COLUMNS),
        ["name"],
        values=["since", "city", "arrival"],
        **AS_OF_JOIN_OPTIONS,
    )
    assert as_multiset(joined_df) == as_multiset(get_expected_row(*row) for row in rows)


def test_as_of_join_rejects_value_column_name_collision(spark):
    versions_df = create_local_df(spark, [], VERSION_COLUMNS)
    with pytest.raises(ValueError, match="city"):
        join_as_of(
            versions_df, versions_df, ["name"], values=["city"], **AS_OF_JOIN_OPTIONS
        )
