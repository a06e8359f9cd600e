"""Repair records that the marker job rejects because they were corrupted in transit.

``line_break``
    A value contains raw line breaks, which split the record across several lines.
``backslash_escape``
    Quotes inside a value were escaped with a backslash instead of being doubled.
``unescaped_quote``
    Quotes inside a value were not escaped at all.
``cut_off``
    The record was truncated inside a quoted token. The complete tokens before it are recovered.
    The truncated token is set to null, since a partial number or string would look valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flatdock.functions.decode import decode_field
from flatdock.functions.markers import DATA, HEADER, TRAILER, has_record_type
from flatdock.functions.sql import Sql, literal
from flatdock.functions.tokens import (
    DELIMITER,
    LF,
    QUOTE,
    TWO_QUOTES,
    delimiter_pattern,
    strip_outer_quotes,
    is_enclosed,
    split_tokens,
    unquote,
)
from flatdock.operators.columns import aggregate_by, with_columns, with_pushdown_barrier
from flatdock.operators.conform import (
    IS_INVALID,
    IS_VALID,
    conform,
    select_valid_records,
)
from flatdock.operators.lookup import join_lookup
from flatdock.operators.records import concat_in_order
from flatdock.operators.running import running_last, with_running_aggregates
from flatdock.plans.layouts import MarkerLayout
from flatdock.schema import RecordSchema
from flatdock.storage import cached, checkpoint

LINE_BREAK = "line_break"
BACKSLASH_ESCAPE = "backslash_escape"
UNESCAPED_QUOTE = "unescaped_quote"
CUT_OFF = "cut_off"

_ESCAPED_QUOTE = literal('\\"')
_POSITION_COLUMNS = ("file_id", "line_pos", "line_count")


def repair_records(
    lines: DataFrame, schema: RecordSchema, delimiter: str = DELIMITER
) -> DataFrame:
    """Return one row per record recovered from lines that the marker job rejects.

    Columns: ``file_id``, ``line_pos`` (of the record's first line), ``line_count``, ``damage``,
    ``complete`` (false if values were lost) and the schema's fields. Each rejected line is used
    at most once, and lines that the job loads are never used.
    """
    with cached(_with_repair_roles(lines, schema, delimiter)) as classified:
        width_counts = aggregate_by(
            classified, ["file_id", "width"], lines="count(width)"
        )
        modal_widths = aggregate_by(
            width_counts, ["file_id"], usual_width="max_by(width, struct(lines, width))"
        )
        records = _rejoin_split_records(
            checkpoint(join_lookup(_select_bad_lines(classified), modal_widths))
        )
    repaired = with_pushdown_barrier(records, "reading", _first_valid_repair(delimiter))
    tokens = f"if(reading.damage = '{CUT_OFF}', {_truncated_record_fields(schema)}, reading.tokens)"
    # A well-formed single line that was rejected for invalid values fails validation again here.
    parsed = conform(
        repaired.selectExpr(
            *_POSITION_COLUMNS, "reading.damage", f"{tokens} AS tokens"
        ),
        schema,
    )
    return select_valid_records(
        parsed, *_POSITION_COLUMNS, "damage", f"damage != '{CUT_OFF}' AS complete"
    )


def _with_repair_roles(
    lines: DataFrame, schema: RecordSchema, delimiter: str
) -> DataFrame:
    """Add the token count (``width``) of valid lines and a candidate ``role`` for rejected lines.

    A rejected line that begins like a record is a ``start``, or ``whole`` if it also closes its
    last quote. Any other is an ``end`` if it ends like a record, and otherwise a ``middle``.
    """
    delimiter_sql = literal(delimiter)
    first_token = rf'\A(?:(?:"[^"]*")++|{HEADER}|{DATA}|{TRAILER})'
    start_pattern = literal(rf"{first_token}(?:{delimiter_pattern(delimiter)}|\z)")
    last_value = decode_field(
        unquote(f"substring_index(line, {delimiter_sql}, -1)"), schema.fields[-1]
    )
    role = f"""CASE
        WHEN {IS_INVALID} IS NOT TRUE THEN NULL
        WHEN line RLIKE {start_pattern}
            THEN if(tokens IS NOT NULL AND endswith(line, {QUOTE}), 'whole', 'start')
        WHEN (contains(line, {delimiter_sql}) OR endswith(line, {QUOTE})) AND {last_value} IS NOT NULL
            THEN 'end'
        ELSE 'middle'
    END"""
    parsed = MarkerLayout(schema, delimiter).parse_all(lines)
    return parsed.selectExpr(
        "file_id",
        "line_pos",
        f"if({IS_INVALID}, line, NULL) AS line",
        f"{role} AS role",
        f"if({IS_VALID}, array_size(tokens), NULL) AS width",
    )


def _select_bad_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines with the ``start_pos`` of their record's ``start`` line.

    A line is linked to the preceding ``start`` only if all lines between them are ``middle``.
    """
    with_boundaries = with_running_aggregates(
        classified,
        start=running_last("if(role = 'start', line_pos, NULL)"),
        boundary=running_last("if(role = 'middle', NULL, line_pos)"),
    )
    start_pos = """CASE
        WHEN role = 'start' THEN line_pos
        WHEN start_before = boundary_before THEN start_before
    END"""
    rejects = with_boundaries.filter("role IS NOT NULL")
    return rejects.selectExpr(
        "file_id", "line_pos", "line", "role", f"{start_pos} AS start_pos"
    )


def _rejoin_split_records(bad_lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each record with both a start and an end; keep others separate."""
    keys = ["file_id", "start_pos"]
    end_lines = bad_lines.filter("role = 'end' AND start_pos IS NOT NULL")
    flagged = join_lookup(
        bad_lines, end_lines.selectExpr(*keys, "true AS has_end"), keys=keys
    )
    return aggregate_by(
        with_columns(flagged, record_pos="if(has_end, start_pos, line_pos)"),
        ["file_id", "record_pos"],
        line_count="count(*)",
        usual_width="min(usual_width)",
        text=concat_in_order("line_pos", "line", LF),
    ).withColumnRenamed("record_pos", "line_pos")


def _first_valid_repair(delimiter: str) -> Sql:
    """Build SQL for the ``damage`` and ``tokens`` of the first repair that makes ``text`` parse."""
    separator = literal(f'"{delimiter}"')
    escaped_separator = literal(f'""{delimiter}""')
    escaped_body = f"replace({strip_outer_quotes('text')}, {QUOTE}, {TWO_QUOTES})"
    escaped_text = f"concat({QUOTE}, replace({escaped_body}, {escaped_separator}, {separator}), {QUOTE})"
    is_complete = f"{is_enclosed('text')} AND NOT endswith(text, {separator})"
    repairs = {
        LINE_BREAK: "text",
        BACKSLASH_ESCAPE: f"replace(text, {_ESCAPED_QUOTE}, {TWO_QUOTES})",
        UNESCAPED_QUOTE: f"if({is_complete}, {escaped_text}, NULL)",
        CUT_OFF: f"concat(text, {QUOTE})",
    }
    candidates = ", ".join(
        f"struct('{name}' AS damage, {sql} AS text)" for name, sql in repairs.items()
    )
    parsed_candidate = (
        f"struct(_try.damage, {split_tokens('_try.text', delimiter)} AS tokens)"
    )
    parsed_candidates = f"transform(array({candidates}), _try -> {parsed_candidate})"
    return (
        f"get(filter({parsed_candidates}, _reading -> _reading.tokens IS NOT NULL), 0)"
    )


def _truncated_record_fields(schema: RecordSchema) -> Sql:
    """Build SQL for a truncated record's complete field tokens, null-padded; null if it has none.

    A truncated record cannot be right-aligned. It is assumed to have the most common number of
    extra leading columns among its file's valid lines, and at least one if its first token is ``D``.
    """
    offset = f"greatest(usual_width - {schema.width}, int({has_record_type('reading.tokens', DATA)}))"
    complete_count = f"(array_size(reading.tokens) - 1 - {offset})"
    padding = f"array_repeat(string(NULL), {schema.width} - {complete_count})"
    padded_tokens = (
        f"concat(slice(reading.tokens, {offset} + 1, {complete_count}), {padding})"
    )
    return f"if({complete_count} > 0 AND {complete_count} < {schema.width}, {padded_tokens}, NULL)"
