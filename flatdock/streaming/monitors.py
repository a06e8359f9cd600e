"""Streaming monitors that publish running counts after each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flatdock.functions.sql import literal
from flatdock.functions.times import epoch_hour
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.operators.conform import BAD_VALUE, IS_VALID, MALFORMED, SHORT
from flatdock.operators.lookup import LookupTable
from flatdock.plans.merges import upsert
from flatdock.quality.frames import with_record_roles
from flatdock.sinks.versioned import Batch, VersionedTable
from flatdock.streaming.runner import StreamConfig, start_foreach_batch

_DECLARED_COUNT = literal(r"\A[0-9]{1,12}\z")


def track_completion(
    lines: DataFrame, table: VersionedTable, config: StreamConfig
) -> StreamingQuery:
    """Reconcile each file's running data line count with the count declared in its trailers.

    Lines may arrive out of order, so a late line can change the ``complete`` flag.
    """
    counts = {
        "data_lines": "bigint(is_data)",
        "trailers": "bigint(is_trailer)",
        "declared": f"if(count_token RLIKE {_DECLARED_COUNT}, bigint(count_token), NULL)",
    }
    derived_cols = {"complete": "declared <=> data_lines"}

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert(
            table,
            batch_df,
            ["file_id"],
            sums=list(counts),
            derived=derived_cols,
            batch=batch,
        )

    counts_df = with_columns(with_record_roles(lines), **counts).select(
        "file_id", *counts
    )
    return start_foreach_batch(counts_df, config, process_batch)


def monitor_rejects(
    parsed_df: DataFrame,
    deliveries: DataFrame,
    table: VersionedTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Count parsed lines by ``sender``, arrival ``hour_start`` and validation result.

    Lines are aggregated per file before joining to deliveries, so a large file cannot skew the
    join. Only the delivery notices for files in the current batch are shuffled and deduplicated.
    """
    counts = {
        "malformed_lines": f"count_if(reason = '{MALFORMED}')",
        "short_lines": f"count_if(reason = '{SHORT}')",
        "bad_value_lines": f"count_if(reason = '{BAD_VALUE}')",
        "good_lines": f"count_if({IS_VALID})",
    }
    keys = ["sender", "hour_start"]
    notices_df = deliveries.selectExpr(
        "file_id", "sender", f"{epoch_hour('arrived_at')} hour_start"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        file_counts = LookupTable(aggregate_by(batch_df, ["file_id"], **counts))
        batch_notices_df = file_counts.join(
            notices_df, "left_semi", spread="hour_start"
        ).distinct()
        per_file_df = file_counts.facts.join(batch_notices_df, "file_id", "left")
        upsert(
            table,
            per_file_df.select(*keys, *counts),
            keys,
            sums=list(counts),
            batch=batch,
        )

    return start_foreach_batch(
        parsed_df.select("file_id", "reason"), config, process_batch
    )
