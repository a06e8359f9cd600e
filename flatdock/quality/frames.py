"""Validation of control records: headers, trailers and their declared record counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flatdock.functions.decode import decode
from flatdock.functions.markers import (
    HEADER,
    TRAILER,
    split_control_record,
    has_marker,
    has_record_type,
    header_names,
)
from flatdock.functions.sql import literals
from flatdock.functions.tokens import DELIMITER
from flatdock.operators.columns import aggregate_by, with_columns, with_pushdown_barrier
from flatdock.operators.edges import get_first_lines, get_group_edges
from flatdock.operators.records import assemble_records
from flatdock.operators.running import running_count, with_running_aggregates
from flatdock.schema import RecordSchema


def with_record_roles(
    records: DataFrame, delimiter: str = DELIMITER, text_column: str = "line"
) -> DataFrame:
    """Add ``is_header``, ``is_trailer``, ``is_data``, and a trailer's ``count_token``.

    A header or trailer must be well formed and have exactly ``H`` or ``T`` as its first token,
    quoted or not. Every other non-empty record is data, whether or not it can be loaded.
    """
    is_header = has_record_type("_control", HEADER)
    is_trailer = has_record_type("_control", TRAILER)
    return with_pushdown_barrier(
        records, "_control", split_control_record(text_column, delimiter)
    ).selectExpr(
        "* EXCEPT (_control)",
        f"{is_header} AS is_header",
        f"{is_trailer} AS is_trailer",
        f"NOT {is_header} AND NOT {is_trailer} AND {text_column} != '' AS is_data",
        f"if({is_trailer}, get(_control, 1), NULL) AS count_token",
    )


def with_batch_numbers(lines: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Add the :func:`with_record_roles` columns and ``batch_no``, the count of earlier trailers."""
    numbered = with_running_aggregates(
        with_record_roles(lines, delimiter), trailers=running_count("is_trailer")
    )
    return numbered.withColumnRenamed("trailers_before", "batch_no").drop(
        "trailers_in_file"
    )


def check_trailer_counts(lines: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Compare each trailer's declared count with the number of data lines in its batch.

    Lines after a file's last trailer form an additional batch. ``status`` is ``no_trailer``,
    ``unreadable``, ``mismatch`` or ``ok``.
    """
    batches = aggregate_by(
        with_batch_numbers(lines, delimiter),
        ["file_id", "batch_no"],
        declared=f"max({decode('count_token', 'long')})",
        counted="count_if(is_data)",
        closed="any(is_trailer)",
    )
    status = """CASE
        WHEN NOT closed THEN 'no_trailer'
        WHEN declared IS NULL THEN 'unreadable'
        WHEN declared != counted THEN 'mismatch'
        ELSE 'ok'
    END"""
    return with_columns(batches, status=status).drop("closed")


def check_frames(
    lines: DataFrame, head: int, tail: int, delimiter: str = DELIMITER
) -> DataFrame:
    """Check whether trimming ``head`` and ``tail`` removes exactly each file's control records."""
    records = assemble_records(lines, delimiter).filter("runaway IS NULL")
    header_count = "coalesce(min(if(is_header, NULL, record_no)), count(*))"
    trailer_count = "(count(*) - 1 - max(if(is_trailer, -1, record_no)))"
    counts = aggregate_by(
        with_record_roles(records, delimiter, "record_text"),
        ["file_id"],
        record_count="count(*)",
        leading_headers=header_count,
        closing_trailers=trailer_count,
        inner_controls=f"count_if(is_header OR is_trailer) - {header_count} - {trailer_count}",
    )
    is_exact = (
        f"leading_headers = {head} AND closing_trailers = {tail} AND inner_controls = 0"
    )
    return with_columns(
        counts, safe_to_trim=f"{is_exact} AND record_count > {head + tail}"
    )


def check_header_names(
    lines: DataFrame, schema: RecordSchema, delimiter: str = DELIMITER
) -> DataFrame:
    """Compare each file's header with the schema's field names, which positional mapping ignores.

    ``status`` is ``malformed``, ``match``, ``extended`` (extra trailing columns), ``moved``,
    ``incomplete`` or ``unnamed``.
    """
    expected = f"array({literals(name.lower() for name in schema.names)})"
    status = f"""CASE
        WHEN header_names IS NULL THEN 'malformed'
        WHEN header_names = {expected} THEN 'match'
        WHEN slice(header_names, 1, {schema.width}) = {expected} THEN 'extended'
        WHEN array_size(array_except({expected}, header_names)) = 0 THEN 'moved'
        WHEN arrays_overlap({expected}, header_names) THEN 'incomplete'
        ELSE 'unnamed'
    END"""
    names_expr = f"{header_names('line', delimiter)} AS header_names"
    return with_columns(
        get_first_lines(lines).selectExpr("file_id", names_expr), status=status
    )


def compare_removal_rules(lines: DataFrame, head: int, tail: int) -> DataFrame:
    """Return the lines removed by either the marker rule or the position rule, but not both."""
    lines = lines.select("file_id", "line_pos", "line")
    by_marker = with_columns(lines.filter(has_marker("line")), vote="1")
    by_position = with_columns(
        get_group_edges(lines, ["file_id"], ["line_pos"], head, tail), vote="-1"
    )
    diff = aggregate_by(by_marker.union(by_position), lines.columns, vote="sum(vote)")
    removed_by = "if(vote > 0, 'marker', 'position') AS removed_by"
    return diff.filter("vote != 0").selectExpr(
        "file_id", "line_pos", removed_by, "line"
    )
