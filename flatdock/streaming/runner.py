"""Helpers for running micro-batch queries and replaying a stored table as a stream."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flatdock import settings
from flatdock.sinks.versioned import Batch
from flatdock.sizes import input_bytes
from flatdock.storage import Storage

# Cap each batch at this fraction of the table so even a small backfill checkpoints its progress.
_LARGEST_SHARE = 0.45
_FILES_PER_BATCH = 4
_REPLAY_NOTE = "replay.json"


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` (e.g. ``"1 minute"``), the query processes available data and stops.
    Restarting with the same ``checkpoint`` resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


def start_foreach_batch(
    stream_df: DataFrame,
    progress: StreamConfig,
    process_batch: Callable[[DataFrame, Batch], None],
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` for each micro-batch.

    After a failure, Spark replays the last batch with the same :class:`Batch`, which sinks use
    to make writes idempotent. A new checkpoint produces a new writer ID.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = Storage(batch_df.sparkSession, progress.checkpoint).read_text(
            "metadata"
        )
        process_batch(batch_df, Batch(json.loads(metadata)["id"], batch_id))

    writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**progress.trigger)
    return writer.start(checkpointLocation=str(progress.checkpoint))


def replay_table(
    spark: SparkSession, path: str, columns: str, progress: StreamConfig
) -> DataFrame:
    """Read a Parquet table as a stream of micro-batches to backfill a streaming job.

    Batch size is capped by the ``batchBytes`` setting. Streams read whole files, so if any file
    exceeds the batch size, the table is first rewritten as smaller files. The copy is written once
    under ``progress.checkpoint``, so a restarted query finds the files its checkpoint references.
    """
    checkpoint_storage = Storage(spark, progress.checkpoint)
    if not checkpoint_storage.exists(_REPLAY_NOTE):
        df = spark.read.schema(columns).parquet(path)
        max_bytes = _batch_bytes(df)
        if (
            not spark.read.load(path, "binaryFile")
            .filter(f"length > {max_bytes}")
            .isEmpty()
        ):
            path = checkpoint_storage.path("replayed")
            n_files = math.ceil(_FILES_PER_BATCH * input_bytes(df) / max_bytes)
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / n_files)
            )
            writer.parquet(path, mode="overwrite")
            max_bytes = _batch_bytes(spark.read.schema(columns).parquet(path))
        checkpoint_storage.publish_text(
            json.dumps({"path": path, "maxBytesPerTrigger": max_bytes}), _REPLAY_NOTE
        )
    options = json.loads(checkpoint_storage.read_text(_REPLAY_NOTE))
    return spark.readStream.load(format="parquet", schema=columns, **options)


def _batch_bytes(df: DataFrame) -> int:
    max_share_bytes = math.ceil(input_bytes(df) * _LARGEST_SHARE)
    return max(min(max_share_bytes, settings.BATCH_BYTES.get(df.sparkSession)), 1)
