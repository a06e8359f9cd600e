"""Streaming loads with exactly-once semantics across restarts.

These jobs accept arbitrarily late data, so no watermark can bound a state store. They persist
their state in their target tables instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flatdock.functions.sql import identifier
from flatdock.functions.times import utc_day
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.operators.conform import select_valid_records, rejected
from flatdock.parallel import run_together
from flatdock.plans.feeds import FeedFolders, run_feeds
from flatdock.plans.layouts import MarkerLayout
from flatdock.plans.merges import ARRIVAL_ORDER, upsert
from flatdock.sinks.avro import append_once, read_avro
from flatdock.sinks.versioned import Batch, VersionedTable
from flatdock.sources.feeds import FeedCatalog
from flatdock.storage import Storage, staged
from flatdock.streaming.runner import StreamConfig, start_foreach_batch

_DAY = "filed_day"
_SEEDED = "_SEEDED"


def stream_load(
    lines: DataFrame,
    layout: MarkerLayout,
    target: str,
    quarantine: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Append valid records and their source positions to an Avro target; quarantine the rest."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        parsed_df = layout.parse(batch_df)
        write_valid = partial(
            append_once,
            select_valid_records(parsed_df, *ARRIVAL_ORDER),
            target,
            batch.load_id,
        )
        write_rejected = partial(
            append_once, rejected(parsed_df), quarantine, batch.load_id
        )
        run_together(batch_df.sparkSession, [write_valid, write_rejected])

    return start_foreach_batch(lines, config, process_batch)


def stream_feeds(
    files: DataFrame, catalog: FeedCatalog, folders: FeedFolders, config: StreamConfig
) -> StreamingQuery:
    """Append each incoming file in full to its feed's target, or report why it was rejected."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        run_feeds(batch_df, catalog, folders, batch.load_id)

    return start_foreach_batch(files, config, process_batch)


def stream_new_rows(
    stream_df: DataFrame,
    archive_df: DataFrame,
    time: str,
    target: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Deduplicate the stream and append rows not already in ``archive_df`` or the target.

    The first run seeds a state table in the checkpoint directory from both, partitioned by the UTC
    day of ``time`` (epoch seconds). Each batch reads and appends to only its own days' partitions.
    """
    spark = stream_df.sparkSession
    state_path = f"{config.checkpoint}/known"
    day_expr = f"coalesce(string({utc_day(identifier(time))}), 'undated')"

    def append_to_state(df: DataFrame) -> None:
        partitioned_df = with_columns(df, **{_DAY: day_expr}).hint("rebalance", _DAY)
        partitioned_df.write.parquet(state_path, mode="append", partitionBy=_DAY)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        partitions = {
            f"{_DAY}={day}"
            for (day,) in batch_df.selectExpr(day_expr).distinct().collect()
        }
        paths = [
            f"{state_path}/{name}"
            for name in partitions.intersection(state_storage.names())
        ]
        seen_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(*paths)
        # A replayed batch skips the target append and adds any rows still missing from the state.
        with staged(_select_new_rows(batch_df, seen_df)) as new_df:
            append_once(new_df, target, batch.load_id)
            append_to_state(new_df)

    state_storage = Storage(spark, state_path)
    if not state_storage.exists(_SEEDED):
        existing_df = archive_df.select(stream_df.columns)
        if Storage(spark, target).exists():
            existing_df = read_avro(spark, target, stream_df.schema).union(existing_df)
        append_to_state(existing_df)
        state_storage.write_text("", _SEEDED)
    return start_foreach_batch(stream_df, config, process_batch)


def stream_upsert(
    updates_df: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    order: Sequence[str],
    config: StreamConfig,
) -> StreamingQuery:
    """Upsert the latest version of each key by ``order`` and maintain a ``version_count``."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert(table, batch_df, keys, order=order, sums=["version_count"], batch=batch)

    return start_foreach_batch(
        with_columns(updates_df, version_count="1L"), config, process_batch
    )


def _select_new_rows(df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Compute the set difference in one aggregation, combining duplicates before the shuffle."""
    union_df = with_columns(df, _new="true").unionByName(
        with_columns(seen_df, _new="false")
    )
    return (
        aggregate_by(union_df, df.columns, _new="every(_new)")
        .filter("_new")
        .drop("_new")
    )
