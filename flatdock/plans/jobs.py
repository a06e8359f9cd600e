"""The three load jobs that convert delimited text to typed Avro.

Each takes a ``source`` (a file, folder, glob, or a comma-separated list or sequence of them), a
``schema`` (an Avro schema file path or a parsed schema) and a ``target`` folder, and returns a
DataFrame that reads the written target. They share these options:

``source_format``
    ``text`` for text files, ``lines`` for a Parquet table of landed lines.
``mode``
    ``overwrite`` replaces the target and the quarantine, ``append`` adds to them.
``single_file``
    Write one Avro file instead of one per task.
``quarantine``
    A folder for invalid records, each with its file, position, raw text, ``reason`` and
    ``failed_fields``. If omitted, an invalid record fails the run. In that case, output is first
    staged next to the target, and a replaced target is retained there under a different name.

Schema errors and records that fail the run are detected before the target is modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr

from flatdock.functions.markers import MARKERS
from flatdock.functions.tokens import DELIMITER
from flatdock.operators.conform import (
    IS_INVALID,
    select_valid_records,
    parsed_once,
    rejected,
)
from flatdock.operators.edges import drop_first_lines
from flatdock.parallel import run_together
from flatdock.plans.layouts import (
    HeaderLayout,
    MarkerLayout,
    NamedHeaderLayout,
    PositionLayout,
)
from flatdock.schema import RecordSchema
from flatdock.sinks.avro import read_avro, write_avro, write_with_validation
from flatdock.sizes import fits_one_task
from flatdock.sources.schemas import read_schema
from flatdock.sources.tables import read_line_table
from flatdock.sources.text import (
    SPLIT_KEY,
    Paths,
    cache_if_small_files,
    get_read_session,
    scan_splits,
    split_paths,
    with_line_numbers,
    without_headers,
)
from flatdock.sources.text_records import records_from_scan, scan_for_records
from flatdock.storage import Storage

SOURCE_FORMATS = ("text", "lines")


class BadRecordError(ValueError):
    """Raised for an invalid record; ``record`` holds its position, text and reject reason."""

    def __init__(self, record: Row):
        position_column = "record_no" if "record_no" in record else "line_pos"
        fields_suffix = (
            f" in {', '.join(record.failed_fields)}" if record.failed_fields else ""
        )
        super().__init__(
            f"Bad record ({record.reason}{fields_suffix}): file {record.file_id}, {position_column} {record[position_column]}"
        )
        self.record = record


def run_marker_job(
    spark: SparkSession,
    source: Paths,
    schema: str | RecordSchema,
    target: str,
    *,
    markers: Sequence[str] = MARKERS,
    delimiter: str = DELIMITER,
    keep: str = "right",
    source_format: str = "text",
    mode: str = "overwrite",
    single_file: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Load lines that do not start with any of the ``markers``, dropping extra leading columns."""
    layout = MarkerLayout(read_schema(spark, schema), delimiter, markers, keep)
    _check_paths_disjoint(spark, source, target, quarantine)
    with _open_source(spark, source, source_format) as lines:
        return _write_target(
            spark, layout.parse(lines), lines, target, quarantine, mode, single_file
        )


def run_position_job(
    spark: SparkSession,
    source: Paths,
    schema: str | RecordSchema,
    target: str,
    *,
    head: int = 0,
    tail: int = 0,
    delimiter: str = DELIMITER,
    keep: str = "right",
    multiline: bool = True,
    source_format: str = "text",
    mode: str = "overwrite",
    single_file: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Load all but the first ``head`` and last ``tail`` records of each file.

    ``keep`` selects which side to retain when a record has more columns than the schema.
    """
    layout = PositionLayout(
        read_schema(spark, schema), delimiter, head, tail, keep, multiline
    )
    _check_paths_disjoint(spark, source, target, quarantine)
    if multiline and source_format == "text":
        with cache_if_small_files(
            scan_for_records(get_read_session(spark), source)
        ) as scan:
            df = records_from_scan(scan, delimiter)
            return _write_target(
                spark, layout.parse(df), df, target, quarantine, mode, single_file
            )
    with _open_source(spark, source, source_format) as df:
        if multiline and quarantine is not None:
            # Materialise the parsed records so the two outputs do not each run the shuffle.
            with parsed_once(layout.parse(df), "record_text") as materialised:
                return _write_target(
                    spark, materialised, df, target, quarantine, mode, single_file
                )
        return _write_target(
            spark, layout.parse(df), df, target, quarantine, mode, single_file
        )


def run_header_job(
    spark: SparkSession,
    source: Paths,
    schema: str | RecordSchema,
    target: str,
    *,
    delimiter: str = DELIMITER,
    by_name: bool = False,
    strict: bool = False,
    source_format: str = "text",
    mode: str = "overwrite",
    single_file: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Load the lines after each file's header, mapping columns by position or ``by_name``.

    Parsing is permissive: missing, empty and undecodable tokens become null, and malformed lines
    are skipped even without a quarantine. With ``strict``, lines with column count or type
    mismatches are also invalid, and fail the run as in the other jobs.
    """
    if by_name and strict:
        raise ValueError("A strict load binds columns by position")
    record_schema = read_schema(spark, schema)
    _check_paths_disjoint(spark, source, target, quarantine)
    with _open_source(spark, source, source_format) as lines:
        if by_name:
            parsed = NamedHeaderLayout(record_schema, delimiter).parse(lines)
        else:
            data_lines = (
                without_headers(lines)
                if source_format == "text"
                else drop_first_lines(lines)
            )
            parsed = HeaderLayout(record_schema, delimiter, strict).parse(data_lines)
        if quarantine is None and not strict:
            valid_records = select_valid_records(parsed)
            write_avro(valid_records, target, mode, single_file=single_file)
            return read_avro(spark, target, valid_records.schema)
        return _write_target(
            spark, parsed, lines, target, quarantine, mode, single_file
        )


def require_no_bad_records(parsed: DataFrame) -> None:
    if first_rejected := rejected(parsed).first():
        raise BadRecordError(first_rejected)


def _write_target(
    spark: SparkSession,
    parsed: DataFrame,
    lines: DataFrame,
    target: str,
    quarantine: str | None,
    mode: str,
    single_file: bool,
) -> DataFrame:
    """Write the target and read it back. Invalid records are quarantined or fail the run.

    Invalid records are counted during the target write, so clean input is read only once.
    """
    observation = Observation()
    valid_records = select_valid_records(
        parsed.observe(observation, expr(f"count_if({IS_INVALID}) AS bad"))
    )
    rejected_records = rejected(parsed)
    if set(SPLIT_KEY) <= set(rejected_records.columns):
        rejected_records = with_line_numbers(rejected_records, lines)
    write_valid = partial(
        write_avro, valid_records, target, mode, single_file=single_file
    )

    def get_rejected_records() -> DataFrame:
        return (
            rejected_records.limit(0)
            if observation.get == {"bad": 0}
            else rejected_records
        )

    if quarantine is None:
        write_with_validation(
            valid_records,
            target,
            lambda: require_no_bad_records(get_rejected_records()),
            mode,
            single_file=single_file,
        )
    elif single_file or fits_one_task(parsed):
        # The target write leaves cores idle, so write the quarantine concurrently.
        run_together(
            spark,
            [write_valid, partial(write_avro, rejected_records, quarantine, mode)],
        )
    else:
        write_valid()
        write_avro(get_rejected_records(), quarantine, mode)
    return read_avro(spark, target, valid_records.schema)


def _open_source(
    spark: SparkSession, source: Paths, source_format: str
) -> AbstractContextManager[DataFrame]:
    if source_format not in SOURCE_FORMATS:
        raise ValueError(f"source_format is one of {SOURCE_FORMATS}: {source_format!r}")
    if source_format == "lines":
        return nullcontext(read_line_table(spark, *split_paths(source)))
    return cache_if_small_files(scan_splits(get_read_session(spark), source))


def _check_paths_disjoint(
    spark: SparkSession, source: Paths, *outputs: str | None
) -> None:
    """Raise if overwriting an output folder would delete the input or another output."""
    folders = [Storage(spark, output) for output in outputs if output is not None]
    for folder in folders:
        depth = folder.qualified().count("/") + 1
        paths = [other.root for other in folders if other is not folder]
        for path in split_paths(source):
            # A glob overlaps the folder if its prefix of the same depth matches the folder itself.
            prefix = "/".join(Storage(spark, path).qualified().split("/")[:depth])
            has_balanced_braces = prefix.count("{") == prefix.count("}")
            paths += [
                path,
                *Storage(spark, prefix if has_balanced_braces else path).matches(),
            ]
        for path in filter(folder.contains, paths):
            raise ValueError(f"The output folder {folder.root} must not contain {path}")
