"""Failure and restart tests for every stream. Input lines, including malformed ones, are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from flatdock import FeedFolders, read_avro
from flatdock.plans.feeds import feed_totals
from flatdock.queries import streams
from flatdock.queries.landing import MARKED_POSTS
from flatdock.sinks.versioned import VersionedTable
from flatdock.sources.local import create_local_df
from flatdock.sources.tables import LINE_COLUMNS
from flatdock.streaming import loads, monitors, runner
from flatdock.streaming.runner import StreamConfig, replay_table, start_foreach_batch
from tests.support.failures import inject_failure
from tests.support.frames import as_multiset
from tests.support.inbox import FILE_COLUMNS, FILES, make_feed_catalog
from tests.support.sessions import create_session_with_conf


@pytest.fixture
def run_with_failure(spark, tmp_path):
    """Run a stream over two batches. The first fails after its writes, so the restart replays it.

    Returns the result of ``before_restart``, which is called between the two batches.
    """

    def run(start_stream, schema, first, second, writer, before_restart=lambda: None):
        source = str(tmp_path / "source")
        config = StreamConfig(str(tmp_path / "progress"))

        def ingest_batch(rows):
            create_local_df(spark, rows, schema).coalesce(1).write.parquet(
                source, mode="append"
            )
            start_stream(
                spark.readStream.schema(schema).parquet(source), config
            ).awaitTermination()

        with inject_failure(*writer, after=True), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            ingest_batch(first)
        callback_result = before_restart()
        ingest_batch(second)
        return callback_result

    return run


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "table")


def test_lines_are_loaded_and_quarantined_exactly_once(
    spark, tmp_path, run_with_failure
):
    target = tmp_path / "target"
    quarantine = tmp_path / "bad"
    run_with_failure(
        lambda lines_df, config: loads.stream_load(
            lines_df, MARKED_POSTS, target, quarantine, config
        ),
        LINE_COLUMNS,
        first=[(1, 5, "a|b|1"), (1, 6, "short")],
        second=[(1, 0, '"H"'), (1, 1, "a|b|1")],
        writer=(loads, "run_together"),
    )
    assert as_multiset(read_avro(spark, target)) == as_multiset(
        [(1, 5, "a", "b", 1), (1, 1, "a", "b", 1)]
    )
    assert as_multiset(read_avro(spark, quarantine)) == as_multiset(
        [(1, 6, "short", [], "short")]
    )


def test_inbox_files_are_appended_exactly_once_regardless_of_write_mode(
    spark, tmp_path, run_with_failure
):
    folders = FeedFolders(str(tmp_path / "out"))
    catalog = make_feed_catalog(spark)
    run_with_failure(
        lambda files_df, config: loads.stream_feeds(files_df, catalog, folders, config),
        FILE_COLUMNS,
        first=FILES,
        second=[(9, 1, "eve|yo|2")],
        writer=(loads, "run_feeds"),
    )
    report_df = read_avro(spark, folders.report)
    assert as_multiset(read_avro(spark, folders.target(1))) == as_multiset(
        [("ann", "hi", 1), ("eve", "yo", 2)]
    )
    assert as_multiset(feed_totals(report_df)) == as_multiset(
        [(1, 3, 2, 1), (2, 1, 1, 1), (3, 1, 1, 1)]
    )
    assert report_df.filter("status != 'done'").count() == 4


def test_deduplicates_rows_across_restart(spark, tmp_path, run_with_failure):
    schema = "name string, n int"
    target = tmp_path / "target"
    archive_df = create_local_df(spark, [("old", 1), ("new", None)], schema)
    run_with_failure(
        lambda df, config: loads.stream_new_rows(df, archive_df, "n", target, config),
        schema,
        first=[("old", 1), ("new", 1), ("new", 1)],
        second=[("new", 1), ("New", 1), ("old", 1)],
        writer=(loads, "append_once"),
    )
    assert as_multiset(read_avro(spark, target)) == as_multiset(
        [("new", 1), ("New", 1)]
    )


def test_deduplication_reads_only_date_partitions_in_batch(
    spark, tmp_path, run_with_failure
):
    schema = "name string, n int"
    target = tmp_path / "target"
    later_ts = 5 * 86_400
    archive_df = create_local_df(spark, [("old", 1), ("old", later_ts)], schema)

    def corrupt_first_partition():
        (file,) = tmp_path.glob("progress/known/*=1970-01-01/*.parquet")
        file.write_text("made-up damage")

    run_with_failure(
        lambda df, config: loads.stream_new_rows(df, archive_df, "n", target, config),
        schema,
        first=[("new", later_ts)],
        second=[("old", later_ts), ("new", later_ts), ("new", -1)],
        writer=(loads, "append_once"),
        before_restart=corrupt_first_partition,
    )
    assert as_multiset(read_avro(spark, target)) == as_multiset(
        [("new", later_ts), ("new", -1)]
    )


def test_upsert_counts_late_version_once_and_keeps_latest(table, run_with_failure):
    run_with_failure(
        lambda df, config: loads.stream_upsert(df, table, ["key"], ["updated"], config),
        "key int, updated int, city string",
        first=[(1, 9, None), (1, 2, "a"), (2, 1, "b")],
        second=[(1, 5, "late"), (2, 2, "c")],
        writer=(loads, "upsert"),
    )
    assert as_multiset(table.read()) == as_multiset([(1, 9, None, 3), (2, 2, "c", 2)])


def test_late_lines_update_file_completion_status(table, run_with_failure):
    first_snapshot = run_with_failure(
        lambda lines_df, config: monitors.track_completion(lines_df, table, config),
        LINE_COLUMNS,
        first=[(1, 9, "T|1"), (2, 9, '"T"|"1"'), (2, 1, "a"), (3, 0, "T|+0")],
        second=[(1, 1, "a"), (1, 2, ""), (1, 0, "H"), (2, 2, "b")],
        writer=(monitors, "upsert"),
        before_restart=lambda: as_multiset(table.read()),
    )
    invalid_trailer_row = (3, 0, 1, None, False)
    assert first_snapshot == as_multiset(
        [(1, 0, 1, 1, False), (2, 1, 1, 1, True), invalid_trailer_row]
    )
    assert as_multiset(table.read()) == as_multiset(
        [(1, 1, 1, 1, True), (2, 2, 1, 1, False), invalid_trailer_row]
    )


def test_rejects_are_counted_once_per_sender_and_hour(spark, table, run_with_failure):
    notice = (1, "ann", datetime(1970, 1, 1, 1, 59))
    schema = "file_id bigint, sender string, arrived_at timestamp_ntz"
    notices_df = create_local_df(spark, [notice, notice], schema)

    def start_stream(lines_df, config):
        return monitors.monitor_rejects(
            MARKED_POSTS.parse(lines_df), notices_df, table, config
        )

    run_with_failure(
        start_stream,
        LINE_COLUMNS,
        first=[(1, 0, "a|b|1"), (1, 1, '"'), (2, 0, "")],
        second=[(1, 2, "a|b|c"), (3, 0, "")],
        writer=(monitors, "upsert"),
    )
    assert as_multiset(table.read()) == as_multiset(
        [("ann", 3600, 1, 0, 1, 1), (None, None, 0, 2, 0, 0)]
    )


@pytest.mark.parametrize(
    ("files", "batch_bytes"), [(1, 1 << 30), (6, 1 << 30), (1, 10_000)]
)
def test_replay_table_emits_all_rows_in_bounded_batches(
    spark, tmp_path, files, batch_bytes
):
    session = create_session_with_conf(
        spark, {"spark.flatdock.batchBytes": batch_bytes}
    )
    path = str(tmp_path / "table")
    config = StreamConfig(tmp_path / "progress")
    batches = []
    spark.range(0, 20_000, numPartitions=files).write.parquet(path)

    def collect_batch(batch_df, _):
        batches.append([row.id for row in batch_df.collect()])

    stream_df = replay_table(session, path, "id bigint", config)
    start_foreach_batch(stream_df, config, collect_batch).awaitTermination()
    assert len(batches) == 3 or batch_bytes == 10_000
    assert max(map(len, batches)) <= batch_bytes / 4
    assert sorted(sum(batches, [])) == list(range(20_000))


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_ingest_marked,
        streams.stream_ingest_inbox,
        streams.stream_new_posts,
        streams.stream_upsert_accounts,
        streams.stream_file_completion,
        streams.stream_reject_monitor,
    ],
)
def test_single_file_backfill_resumes_after_first_batch(
    spark, tmp_path, data_root, query
):
    data_dir = str(data_root / "sf0.001")
    expected = as_multiset(query(spark, data_dir))
    with inject_failure(runner, "Batch", call=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        query(spark, data_dir, folder=tmp_path)
    assert [path.name for path in tmp_path.glob("progress/commits/[0-9]*")] == ["0"]
    for _ in range(2):
        assert as_multiset(query(spark, data_dir, folder=tmp_path)) == expected
