"""Tests for holding records until their referenced accounts arrive, using synthetic feeds and files."""

import pytest

from flatdock import Field, RecordSchema
from flatdock.plans import references
from flatdock.plans.references import ReferenceLoad
from flatdock.sinks.avro import read_avro
from flatdock.sources.feeds import Feed
from flatdock.sources.local import create_local_df
from tests.support.failures import Stopped, inject_failure
from tests.support.frames import as_multiset
from tests.support.inbox import inbox


def feed(feed_id, job, *fields):
    return Feed(
        feed_id, job, "link", RecordSchema(fields), "|", "#", None, 0, 0, "overwrite"
    )


FEEDS = [
    feed(
        1,
        "marker",
        Field("account_id", "long"),
        Field("other_id", "int", optional=True),
    ),
    feed(2, "header", Field("file_id", "string"), Field("other_id", "int")),
    feed(3, "marker", Field("account_id", "string"), Field("Other_id", "long")),
]
FILES = [
    (1, 1, "# links\n1|\n3|2\n9|9\nx|1\n1|\n9|2"),
    (2, 2, 'names\nmine|2\nbad|3000000000\n"open'),
    (3, 3, "9|9"),
]


def run(load, files, ids):
    load.run(
        inbox(load.spark, files),
        create_local_df(load.spark, [(i,) for i in ids], "id bigint"),
    )


def target(load, feed_id):
    return as_multiset(read_avro(load.spark, load.folders.target(feed_id)))


def test_releases_records_exactly_once_when_references_resolve_after_failure(
    either_spark, tmp_path
):
    load = ReferenceLoad(either_spark, str(tmp_path), FEEDS, ["account_id", "other_id"])
    run(load, [FILES[0], (2, 2, None)], [1, None])
    initial_rows = [(1, 1, 1, None), (1, 5, 1, None)]
    assert target(load, 1) == as_multiset(initial_rows)
    held_rows = [(2, [2, 3]), (3, [9]), (6, [2, 9])]
    assert as_multiset(load.held().select("record_no", "missing_ids")) == as_multiset(
        held_rows
    )

    with inject_failure(references, "append_once", after=True), pytest.raises(Stopped):
        run(load, FILES, [2])
    assert target(load, 1) == as_multiset(initial_rows)

    run(load, FILES, [1, 3])
    assert target(load, 1) == as_multiset([*initial_rows, (1, 2, 3, 2)])
    assert target(load, 2) == as_multiset([(2, 1, "mine", 2), (2, 2, "bad", None)])
    loaded_rows = [
        (*key, "loaded", []) for key in [(1, 1), (1, 2), (1, 5), (2, 1), (2, 2)]
    ]
    assert as_multiset(load.state()) == as_multiset(
        [*loaded_rows, (1, 3, "held", [9]), (1, 6, "held", [9])]
    )
