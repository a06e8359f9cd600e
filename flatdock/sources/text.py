"""Read text files as lines tagged with their source file and position.

Files are read by input split, so a large file is distributed across tasks. ``file_id`` is the
file path. As usual in Spark, compressed files are decompressed, names starting with ``_``
or ``.`` are skipped, and a byte order mark at the start of a file is removed.

Every scan of a source must use the same split boundaries. By default Spark derives the split size
from the number of available cores, so reading pins ``spark.sql.files.minPartitionNum`` in the
session to its current default, unless it is already set. It stays set because scans are lazy.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from os import PathLike

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from flatdock import settings
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.sizes import input_bytes, input_file_count
from flatdock.storage import cached
from flatdock.tasks import Batches, map_batches

Paths = str | PathLike | Sequence[str | PathLike]

# Splits are keyed by task and hash, which is compact enough to broadcast a million of them.
SPLIT_KEY = ["_task", "_segment"]
SOURCE_CHANGED_ERROR = (
    "raise_error('A source file, or its splitting, changed while it was being read')"
)

# monotonically_increasing_id() stores the row number within a task in its low 33 bits.
_ROW_BITS = 33
_BYTES_PER_SPLIT = 32
# Estimated cost of opening a file, as the equivalent number of bytes read.
_OPEN_COST_BYTES = 64 << 10
_FILE_COUNT_THRESHOLD = 256


def split_paths(source: Paths) -> list[str]:
    """Split a comma-separated list of files, folders and globs, keeping ``{a,b}`` groups intact."""
    if isinstance(source, PathLike):
        source = [source]
    elif isinstance(source, str):
        parts, source = source.split(","), []
        for part in parts:
            if source and source[-1].count("{") > source[-1].count("}"):
                source[-1] += f",{part}"
            elif part:
                source.append(part)
    if not source:
        raise ValueError("The source names no path")
    return [str(path) for path in source]


def get_read_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark``, tuned to pack many small files per task.

    Unless ``spark.sql.files.openCostInBytes`` is set, Spark adds a 4 MiB open cost to each file,
    resulting in one task and one output file for every 32 input files, however small they are.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    key = "spark.sql.files.openCostInBytes"
    if session.conf.get(key, None) is None:
        session.conf.set(key, _OPEN_COST_BYTES)
    return session


def cache_if_small_files(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches ``df`` for reuse if opening files dominates its cost."""
    num_files = input_file_count(df)
    should_cache = (
        num_files > _FILE_COUNT_THRESHOLD
        and input_bytes(df) < num_files * _OPEN_COST_BYTES
    )
    return cached(df) if should_cache else nullcontext(df)


def read_lines(spark: SparkSession, source: Paths) -> DataFrame:
    """Read lines terminated by LF, CRLF or CR, with the zero-based line number as ``line_pos``.

    Line numbers require an extra pass to count the lines in each split. Catalyst prunes that pass
    from any plan that does not use ``line_pos``.
    """
    lines = scan_splits(spark, source)
    return with_line_numbers(lines, lines)


def scan_splits(
    spark: SparkSession, source: Paths, *, files: str = "true", **options: str
) -> DataFrame:
    """Read lines in a single pass. ``line_pos`` is a sort key within a file, not a line number.

    Each row also has its split's starting byte offset, ``_split``, and the :data:`SPLIT_KEY`.
    ``files`` is a predicate on ``_metadata``, and ``options`` are passed to Spark's text reader.
    """
    key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, spark.sparkContext.defaultParallelism)
    paths = split_paths(source)
    text_df = spark.read.text(paths, **options)
    if len(paths) > 1:
        listed_file_count = sum(
            input_file_count(spark.read.text(path)) for path in paths
        )
        if listed_file_count > input_file_count(text_df):
            raise ValueError(
                "The source names a file twice, which would mix up its lines"
            )
    lines = text_df.filter(files).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS _split",
        "_metadata.file_block_length AS _length",
        "monotonically_increasing_id() AS _row",
        "value AS line",
    )
    return lines.selectExpr(
        "file_id",
        f"shiftleft(_split, 16) + _row % {1 << _ROW_BITS} AS line_pos",
        "line",
        "_split",
        f"shiftright(_row, {_ROW_BITS}) AS _task",
        "xxhash64(file_id, _split, _length) AS _segment",
    )


def with_line_numbers(df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Convert ``line_pos`` to exact line numbers in ``df``, a subset of the scan ``scan_df``."""
    splits = aggregate_by(
        scan_df, ["file_id", "_split", *SPLIT_KEY], n="count(*)", last="max(line_pos)"
    )
    running_count = "sum(n) OVER (PARTITION BY file_id ORDER BY _split)"
    offsets = splits.selectExpr(*SPLIT_KEY, f"{running_count} - 1 - last AS _shift")
    # Grouping tells Catalyst that the join keys are unique, so it can eliminate an unused join.
    offsets = aggregate_by(offsets, SPLIT_KEY, _shift="max(_shift)")
    joined_df = df.join(
        broadcast(offsets) if has_few_splits(scan_df) else offsets, SPLIT_KEY, "left"
    )
    numbered_df = with_columns(
        joined_df, line_pos=f"line_pos + coalesce(_shift, {SOURCE_CHANGED_ERROR})"
    )
    return numbered_df.drop("_shift", "_split", *SPLIT_KEY)


def without_headers(scan_df: DataFrame) -> DataFrame:
    """Drop the first line of each file from a split scan, without an extra pass or a shuffle."""

    def skip_headers(batches: Batches) -> Batches:
        prev_segment = None
        for batch in filter(len, batches):
            segments = np.asarray(batch["_segment"])
            is_split_start = np.append(
                segments[0] != prev_segment, segments[1:] != segments[:-1]
            )
            prev_segment = segments[-1]
            yield batch.filter(~is_split_start | (np.asarray(batch["_split"]) > 0))

    return map_batches(scan_df, skip_headers, scan_df.schema)


def has_few_splits(scan_df: DataFrame) -> bool:
    """Return whether the per-split metadata is small enough to broadcast.

    Every split except a file's last fills a partition, so there are at most as many splits as
    files plus partitions.
    """
    max_splits = input_file_count(scan_df) + scan_df.rdd.getNumPartitions()
    return max_splits * _BYTES_PER_SPLIT <= settings.BROADCAST_BYTES.get(
        scan_df.sparkSession
    )
