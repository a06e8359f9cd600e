"""Tests for running all configured feeds against a synthetic inbox."""

import pytest

from flatdock import FeedFolders, read_avro, run_feeds
from tests.support.frames import as_multiset
from tests.support.inbox import FILES, make_feed_catalog, inbox


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Run the feeds twice on the same inbox and return the output folders."""
    folders = FeedFolders(str(tmp_path_factory.mktemp("feeds")))
    for _ in range(2):
        run_feeds(inbox(spark, FILES), make_feed_catalog(spark), folders)
    return folders


def test_catalog_reports_invalid_feeds_with_reason(spark):
    catalog = make_feed_catalog(spark)
    assert [feed.feed_id for feed in catalog.runnable] == [1, 2, 3, 4]
    assert catalog.problems.keys() == {5, 6}
    assert "delimiter" in catalog.problems[5]
    assert "schema" in catalog.problems[6]


def test_targets_use_feed_schema_and_write_mode(spark, folders):
    overwritten_df, appended_df, header_job_df = (
        read_avro(spark, folders.target(feed_id)) for feed_id in (1, 2, 3)
    )
    assert as_multiset(overwritten_df) == as_multiset([("ann", "hi", 1)])
    assert as_multiset(appended_df) == as_multiset([("a\r\nb", True, None)] * 2)
    assert appended_df.dtypes == [
        ("note", "string"),
        ("seen", "boolean"),
        ("score", "float"),
    ]
    assert as_multiset(header_job_df) == as_multiset([("bob", None, None)])


def test_feed_without_files_gets_an_empty_target(spark, folders):
    target_df = read_avro(spark, folders.target(4))
    assert (target_df.columns, target_df.count()) == (
        ["username", "tweet", "timestamp"],
        0,
    )


def test_report_and_quarantine_reflect_latest_run(spark, folders):
    assert as_multiset(read_avro(spark, folders.report).drop("feed_id")) == as_multiset(
        [
            (1, "done", 1, 1),
            (2, "done", 1, 1),
            (3, "done", 1, 1),
            (4, "done", 0, 0),
            (5, "no_text", None, None),
            (6, "bad_feed", None, None),
            (7, "no_feed", None, None),
            (8, "no_feed", None, None),
        ]
    )
    assert as_multiset(read_avro(spark, folders.quarantine)) == as_multiset(
        [
            (1, 1, 2, "a|b", "short"),
            (2, 2, 2, "c;no;NaN", "bad_value"),
            (3, 3, 2, '"', "malformed"),
        ]
    )
