"""Read text files as records with multiline quoted tokens, without shuffling the text.

A task reads a split's lines in order, so it only needs to know whether the split starts inside
quotes. The first pass summarises each split for both cases, and the summaries are resolved per
file. The second pass then assembles records in the task that reads them. Only the lines of the
few records that cross a split boundary are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from flatdock import settings
from flatdock.functions.sql import literal, literals
from flatdock.functions.tokens import DELIMITER, LF
from flatdock.operators.columns import with_columns
from flatdock.operators.records import STATE_COLUMNS, cut_records, resolve_quotes
from flatdock.operators.segments import summarise_segments
from flatdock.sizes import input_bytes
from flatdock.sources.text import (
    SOURCE_CHANGED_ERROR,
    SPLIT_KEY,
    Paths,
    has_few_splits,
    scan_splits,
    split_paths,
)
from flatdock.storage import Storage, checkpoint

_SNIFF_BYTES = 1 << 16
# After this many consecutive large files contain line feeds, assume the smaller ones do too.
_MAX_SNIFF_ATTEMPTS = 32


def read_records(
    spark: SparkSession, source: Paths, delimiter: str = DELIMITER
) -> DataFrame:
    """Read records in the output format of :func:`~flatdock.operators.records.assemble_records`.

    LF, CRLF and CR each terminate a record outside quotes and are preserved inside quotes.
    """
    return records_from_scan(scan_for_records(spark, source), delimiter)


def records_from_scan(scan_df: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Assemble records from the output of :func:`scan_for_records`."""
    summaries = summarise_segments(
        scan_df.drop("line_pos"), ["file_id", "_split", *SPLIT_KEY], delimiter
    )
    preceding_line_count = (
        "sum(_lines) OVER (PARTITION BY file_id, _block ORDER BY _pos) - _lines"
    )
    resolved_df = resolve_quotes(summaries.withColumnRenamed("_split", "_pos"), [])
    splits = checkpoint(with_columns(resolved_df, _lines_before=preceding_line_count))
    can_broadcast = has_few_splits(scan_df)

    def get_split_lines(selected_splits: DataFrame) -> DataFrame:
        states = selected_splits.select(*SPLIT_KEY, *STATE_COLUMNS, "_lines_before")
        join_type = "left" if selected_splits is splits else "inner"
        if can_broadcast:
            lines = scan_df.join(broadcast(states), SPLIT_KEY, join_type)
        else:
            joined_df = scan_df.join(states, SPLIT_KEY, join_type).repartition(
                *SPLIT_KEY
            )
            lines = joined_df.sortWithinPartitions(*SPLIT_KEY, "line_pos")
        validated_df = with_columns(
            lines, _continued=f"coalesce(_continued, {SOURCE_CHANGED_ERROR})"
        )
        return validated_df.drop("line_pos", "_split", "_task")

    return cut_records(splits, get_split_lines, delimiter)


def scan_for_records(spark: SparkSession, source: Paths) -> DataFrame:
    """Scan each file with one line separator, ``_cut``, leaving other line endings in the text."""

    def scan_lines(line_sep: str, file_filter: str) -> DataFrame:
        lines = scan_splits(spark, source, files=file_filter, lineSep=line_sep)
        return with_columns(lines, _cut=f"binary({literal(line_sep)})")

    def in_files(file_ids: set[str]) -> str:
        return f"_metadata.file_path IN ({literals(sorted(file_ids))})"

    if cr_files := _files_without_line_feeds(spark, source):
        # Fall back to LF for files that contain CRLF later on, to avoid splitting the pair.
        crlf_df = scan_lines("\r", in_files(cr_files)).filter(f"startswith(line, {LF})")
        cr_files -= {
            row.file_id for row in crlf_df.select("file_id").distinct().collect()
        }
    if not cr_files:
        return scan_lines("\n", "true")
    return scan_lines("\r", in_files(cr_files)).union(
        scan_lines("\n", f"NOT {in_files(cr_files)}")
    )


def _files_without_line_feeds(spark: SparkSession, source: Paths) -> set[str]:
    """Find large files that appear to use CR line endings and would be one row if split on LF.

    This only improves parallelism and does not affect results.
    """
    listing = spark.read.load(split_paths(source), "binaryFile")
    size_threshold = settings.SHORT_FILE_BYTES.get(spark)
    cr_files, consecutive_misses = set(), 0
    if input_bytes(listing) <= size_threshold:
        return cr_files
    # Filters on _metadata are pushed down to the file listing, so small files launch no tasks.
    large_files = listing.filter(f"_metadata.file_size > {size_threshold}")
    large_files = large_files.selectExpr("path", "_metadata.file_path", "length")
    for path, file_id, _ in large_files.orderBy(desc("length")).toLocalIterator():
        sample = Storage(spark, path).read_start(_SNIFF_BYTES)
        if b"\r" in sample and b"\n" not in sample:
            cr_files.add(file_id)
            consecutive_misses = 0
        elif (consecutive_misses := consecutive_misses + 1) == _MAX_SNIFF_ATTEMPTS:
            break
    return cr_files
