"""Audit reports on how a load handles each line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flatdock.functions.markers import (
    HEADER,
    HEADER_MARKER,
    TRAILER,
    TRAILER_MARKER,
    has_marker,
    has_record_type,
)
from flatdock.functions.sql import identifier
from flatdock.functions.times import SECONDS_PER_DAY, epoch_second
from flatdock.functions.tokens import DELIMITER
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.operators.conform import (
    BAD_VALUE,
    IS_INVALID,
    IS_VALID,
    MALFORMED,
    SHORT,
    conform,
    select_valid_records,
    with_tokens,
)
from flatdock.operators.lookup import join_lookup
from flatdock.plans.layouts import MarkerLayout
from flatdock.schema import RecordSchema


def audit_marker_load(
    lines: DataFrame, schema: RecordSchema, delimiter: str = DELIMITER
) -> DataFrame:
    """Count the lines that the marker job removes, rejects and loads for each file.

    The categories sum to ``line_count``.
    """
    return aggregate_by(
        MarkerLayout(schema, delimiter).parse_all(lines),
        ["file_id"],
        line_count="count(*)",
        header_lines=f"count_if({has_marker('line', [HEADER_MARKER])})",
        trailer_lines=f"count_if({has_marker('line', [TRAILER_MARKER])})",
        empty_lines=f"count_if({IS_INVALID} AND line = '')",
        malformed_lines=f"count_if(reason = '{MALFORMED}')",
        short_lines=f"count_if(reason = '{SHORT}' AND line != '')",
        bad_value_lines=f"count_if(reason = '{BAD_VALUE}' AND line != '')",
        loaded_lines=f"count_if({IS_VALID})",
    )


def find_false_drops(
    lines: DataFrame, schema: RecordSchema, delimiter: str = DELIMITER
) -> DataFrame:
    """Find valid records that the marker rule drops because their first value starts with H or T."""
    dropped = with_tokens(lines.filter(has_marker("line")), delimiter)
    is_control = (
        f"{has_record_type('tokens', HEADER)} OR {has_record_type('tokens', TRAILER)}"
    )
    return select_valid_records(
        conform(dropped.filter(f"NOT ({is_control})"), schema), "file_id", "line_pos"
    )


def compare_alignments(
    lines: DataFrame, schema: RecordSchema, delimiter: str = DELIMITER
) -> DataFrame:
    """Report whether left or right alignment best fits the schema, per file with extra columns."""
    wide_records = with_tokens(lines, delimiter).filter(
        f"array_size(tokens) > {schema.width}"
    )
    left_aligned = conform(wide_records, schema, "left").selectExpr(
        "file_id", "tokens", f"{IS_VALID} AS fits_left"
    )
    counts = aggregate_by(
        with_columns(conform(left_aligned, schema, "right"), fits_right=IS_VALID),
        ["file_id"],
        left_only="count_if(fits_left AND NOT fits_right)",
        right_only="count_if(fits_right AND NOT fits_left)",
        both_sides="count_if(fits_left AND fits_right)",
        neither_side="count_if(NOT fits_left AND NOT fits_right)",
    )
    better_side = """CASE
        WHEN left_only > right_only THEN 'left'
        WHEN right_only > left_only THEN 'right'
        ELSE 'undecided'
    END"""
    return with_columns(counts, better_side=better_side)


def sender_quality(
    lines: DataFrame,
    deliveries: DataFrame,
    layout: MarkerLayout,
    time_field: str,
    late_threshold_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Count files, ``loaded`` rows, invalid lines and ``late`` rows per sender and arrival date.

    A row is late if its ``time_field``, in epoch seconds, is more than ``late_threshold_seconds``
    before its file's arrival time. Line text is dropped before the join with ``deliveries``.
    """
    outcomes = layout.parse_all(lines).selectExpr(
        "file_id", "line_pos", "reason", f"record.{identifier(time_field)} AS sent"
    )
    arrivals = deliveries.selectExpr(
        "file_id",
        "sender",
        "date(arrived_at) AS arrival_date",
        f"{epoch_second('arrived_at')} - {late_threshold_seconds} AS late_before",
    )
    return aggregate_by(
        join_lookup(outcomes, arrivals.distinct()),
        ["sender", "arrival_date"],
        file_count="count(DISTINCT file_id)",
        loaded=f"count_if({IS_VALID})",
        bad_lines=f"count_if({IS_INVALID})",
        late=f"count_if({IS_VALID} AND sent < late_before)",
    )
