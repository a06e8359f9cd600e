"""Streaming jobs, backfilled from the stored tables. Each returns its final state.

A job stores its target and checkpoint under ``folder``, which defaults to a new directory.
Rerunning with the same folder resumes the job and adds nothing once all input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatdock.operators.conform import select_valid_records
from flatdock.plans.feeds import FeedFolders, feed_totals
from flatdock.plans.merges import ARRIVAL_ORDER
from flatdock.queries.landing import (
    ACCOUNT_LINES,
    MARKED_POSTS,
    read_archived_posts,
    read_feed_catalog,
)
from flatdock.sinks.avro import read_avro
from flatdock.sinks.versioned import VersionedTable
from flatdock.sources.tables import TABLE_COLUMNS, read_table, table_path
from flatdock.storage import new_work_path
from flatdock.streaming.loads import (
    stream_feeds,
    stream_load,
    stream_new_rows,
    stream_upsert,
)
from flatdock.streaming.monitors import monitor_rejects, track_completion
from flatdock.streaming.runner import StreamConfig, replay_table

Folder = str | None


def stream_ingest_marked(
    spark: SparkSession, data_dir: str, *, folder: Folder = None
) -> DataFrame:
    """Run the marker job on a stream of lines, appending each post to the target exactly once."""
    lines, target, config = _prepare_backfill(spark, data_dir, "marked_lines", folder)
    stream_load(
        lines, MARKED_POSTS, target, f"{target}-rejects", config
    ).awaitTermination()
    return read_avro(spark, target)


def stream_ingest_inbox(
    spark: SparkSession, data_dir: str, *, folder: Folder = None
) -> DataFrame:
    """Load each incoming inbox file with its feed's job and return the totals per feed."""
    files, root, config = _prepare_backfill(spark, data_dir, "inbox_files", folder)
    folders = FeedFolders(root)
    stream_feeds(
        files, read_feed_catalog(spark, data_dir), folders, config
    ).awaitTermination()
    return feed_totals(read_avro(spark, folders.report))


def stream_new_posts(
    spark: SparkSession, data_dir: str, *, folder: Folder = None
) -> DataFrame:
    """Append new posts, deduplicating against the archive and earlier deliveries."""
    lines, target, config = _prepare_backfill(spark, data_dir, "marked_lines", folder)
    posts = select_valid_records(MARKED_POSTS.parse(lines))
    archive = read_archived_posts(spark, data_dir)
    stream_new_rows(posts, archive, "timestamp", target, config).awaitTermination()
    return read_avro(spark, target)


def stream_upsert_accounts(
    spark: SparkSession, data_dir: str, *, folder: Folder = None
) -> DataFrame:
    """Upsert accounts from raw lines, keeping each account's latest version and version count."""
    lines, target, config = _prepare_backfill(spark, data_dir, "account_lines", folder)
    table = VersionedTable(spark, target)
    order_cols = ["updated", *ARRIVAL_ORDER]
    versions = select_valid_records(ACCOUNT_LINES.parse(lines), *ARRIVAL_ORDER)
    stream_upsert(
        versions, table, ["account_id"], order_cols, config
    ).awaitTermination()
    return table.read().drop(*ARRIVAL_ORDER)


def stream_file_completion(
    spark: SparkSession, data_dir: str, *, folder: Folder = None
) -> DataFrame:
    """Track whether each marked file's received data line count matches its trailer total."""
    lines, target, config = _prepare_backfill(spark, data_dir, "marked_lines", folder)
    table = VersionedTable(spark, target)
    track_completion(lines, table, config).awaitTermination()
    return table.read()


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, *, folder: Folder = None
) -> DataFrame:
    """Count valid and rejected account lines in the stream by sender and arrival hour."""
    lines, target, config = _prepare_backfill(spark, data_dir, "account_lines", folder)
    table = VersionedTable(spark, target)
    deliveries = read_table(spark, data_dir, "deliveries")
    monitor_rejects(
        ACCOUNT_LINES.parse(lines), deliveries, table, config
    ).awaitTermination()
    return table.read()


def _prepare_backfill(
    spark: SparkSession, data_dir: str, table: str, folder: Folder
) -> tuple[DataFrame, str, StreamConfig]:
    """Return the table as a streaming DataFrame, the job's target path and its stream config."""
    folder = folder or new_work_path(spark, "stream")
    config = StreamConfig(f"{folder}/progress")
    stream = replay_table(
        spark, table_path(data_dir, table), TABLE_COLUMNS[table], config
    )
    return stream, f"{folder}/target", config
