"""Assemble lines into records with multiline quoted tokens, for files of any size.

Whether a line starts a record depends on all preceding lines, but only through one bit of state:
whether a quote is open. Each line is therefore mapped, before any shuffle, to a state transition
(a *step*) with two cases: *fresh* (starting outside quotes) and *continued* (starting inside).
Each case gives the number of records started and whether a quote is left open. The transitions of
a segment of lines compose into a single step. Resolving the segments determines each one's initial
state without reading any text, and its records are then split in a single pass. Only records that
cross segment boundaries need an aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from flatdock.functions.sql import Sql, bind, literal
from flatdock.functions.tokens import (
    CR_LF,
    DELIMITER,
    LF,
    QUOTE,
    delimiter_pattern,
    open_quote_patterns,
)
from flatdock.operators.blocks import (
    BLOCK_KEYS,
    PRECEDING_ROWS_WINDOW,
    FULL_BLOCK_WINDOW,
    lines_to_steps,
    assign_blocks,
    join_blocks,
    level_bits,
)
from flatdock.operators.columns import aggregate_by, with_columns, with_pushdown_barrier
from flatdock.operators.segments import (
    extract_boundary_lines,
    extract_inner_records,
    summarise_segments,
)
from flatdock.storage import checkpoint

# Segment-level state that is joined onto each row of the segment.
STATE_COLUMNS = (
    "_continued",
    "_open",
    "_starts_before",
    "_starts",
    "file_records",
    "_file_open",
)

_RECORD_KEYS = ("file_id", "record_no", "file_records")
_FILE_TOTAL_COLUMNS = ("file_records", "_file_open")
# Lines of an unclosed record share a chunk if their positions differ only in this many low bits.
_CHUNK_BITS = 16


def assemble_records(
    lines: DataFrame, delimiter: str = DELIMITER, *, join_unclosed: bool = False
) -> DataFrame:
    """Return one row per record, with its lines joined by line feeds.

    Columns: ``file_id``, ``record_no`` (0-based), ``file_records``, ``record_text``, ``runaway``.

    An unclosed quote consumes the rest of its file, producing a record that cannot be loaded and
    may be too large for one row. Unless ``join_unclosed`` is set, that record is split into chunks
    at every multiple of 65,536 in ``line_pos``. The chunks share the same ``record_no``.
    ``runaway`` is null for unsplit records and the first chunk, and increases across later chunks.
    """
    bits = level_bits(lines)
    block_lines = assign_blocks(lines_to_steps(lines), bits).selectExpr(
        *BLOCK_KEYS, "_pos", "coalesce(line, '') line"
    )
    segment_id = "xxhash64(file_id, _block)"

    def get_segment_rows(segment_states: DataFrame) -> DataFrame:
        # Unlike a plain sort, a window stops Spark from splitting a block to handle join skew.
        rank = "row_number() OVER (PARTITION BY file_id, _block ORDER BY _pos)"
        return with_columns(
            join_blocks(block_lines, segment_states, STATE_COLUMNS),
            _segment=segment_id,
            _rank=rank,
        )

    opens_pattern, stays_open_pattern = map(
        literal, open_quote_patterns(delimiter_pattern(delimiter))
    )
    transitions = block_lines.selectExpr(
        "* EXCEPT (line)",
        f"contains(line, {QUOTE}) AND line RLIKE {opens_pattern} AS _open_if_fresh",
        f"NOT contains(line, {QUOTE}) OR line RLIKE {stays_open_pattern} AS _open_if_continued",
    )
    ordered = transitions.repartition(*BLOCK_KEYS).sortWithinPartitions(
        "file_id", "_pos"
    )
    blocks = summarise_segments(
        with_columns(ordered, _segment=segment_id), BLOCK_KEYS, delimiter
    )
    states = checkpoint(
        resolve_quotes(blocks.withColumnRenamed("_block", "_pos"), bits[1:])
    )
    return cut_records(states, get_segment_rows, delimiter, join_unclosed)


def cut_records(
    states: DataFrame,
    get_segment_rows: Callable[[DataFrame], DataFrame],
    delimiter: str,
    join_unclosed: bool = False,
) -> DataFrame:
    """Split resolved segments into records.

    ``get_segment_rows`` returns the rows of the given segments, along with their state columns.
    """
    inner_records = extract_inner_records(get_segment_rows(states), delimiter)
    inner_records = inner_records.selectExpr(
        *_RECORD_KEYS, "record_text", "bigint(NULL) AS runaway"
    )
    boundary_states = states.filter("_continued OR _open")
    if boundary_states.isEmpty():
        return inner_records
    is_unclosed = f"NOT {join_unclosed} AND _file_open AND record_no = file_records - 1"
    chunk_id = f"if({is_unclosed}, shiftright(_pos, {_CHUNK_BITS}), NULL)"
    strip_newline_expr = (
        f"left(_text, length(_text) - if(endswith(_text, {CR_LF}), 2, 1))"
    )
    boundary_records = aggregate_by(
        with_columns(
            extract_boundary_lines(get_segment_rows(boundary_states), delimiter),
            _piece=chunk_id,
        ),
        [*_RECORD_KEYS, "_piece"],
        record_text=bind("_text", concat_in_order("_pos", "line"), strip_newline_expr),
        runaway="if(every(_continued), _piece, NULL)",
    )
    return inner_records.unionByName(boundary_records.drop("_piece"))


def explode_records(files: DataFrame, records_expr: Sql) -> DataFrame:
    """Explode ``records_expr``, an array expression over ``file_text``, into one row per record.

    Replaces ``file_text`` with ``record_no``, ``record_text`` and ``file_records``.
    """
    return (
        with_pushdown_barrier(files, "_records", records_expr)
        .selectExpr(
            "* EXCEPT (file_text)", "bigint(array_size(_records)) AS file_records"
        )
        .selectExpr(
            "* EXCEPT (_records)", "posexplode(_records) AS (_index, record_text)"
        )
        .selectExpr("* EXCEPT (_index)", "bigint(_index) AS record_no")
    )


def concat_in_order(order_by: str, column: str, separator: Sql = "''") -> Sql:
    """Build an aggregate that concatenates ``column`` of a bounded group in ``order_by`` order."""
    return f"array_join(sort_array(collect_list(struct({order_by}, {column}))).{column}, {separator})"


def resolve_quotes(steps: DataFrame, bits: Sequence[int]) -> DataFrame:
    """Resolve each step's quote state, recursing through the block levels defined by ``bits``.

    Adds :data:`STATE_COLUMNS`, the last two of which are file-level values.
    """
    steps = assign_blocks(
        steps, bits, "int(_open_if_fresh AND NOT _open_if_continued) AS _flips"
    )
    continued = _is_continued("_block_continued" if bits else "false")
    starts = _select_outcome("_starts", continued)
    is_open = _select_outcome("_open", continued)
    starts_before = f"coalesce(sum({starts}) OVER {PRECEDING_ROWS_WINDOW}, 0)"
    if bits:
        blocks = resolve_quotes(_summarise_steps(steps), bits[1:])
        block_columns = [
            "_continued AS _block_continued",
            "_starts_before AS _offset",
            *_FILE_TOTAL_COLUMNS,
        ]
        steps = join_blocks(steps, blocks, block_columns)
        totals = {"_starts_before": f"_offset + {starts_before}"}
    else:
        totals = {
            "_starts_before": starts_before,
            "file_records": f"sum({starts}) OVER {FULL_BLOCK_WINDOW}",
            "_file_open": f"last({is_open}) OVER {FULL_BLOCK_WINDOW}",
        }
    return with_columns(
        _track_quote_state(steps),
        _continued=continued,
        _open=is_open,
        _starts=starts,
        **totals,
    )


def _summarise_steps(steps: DataFrame) -> DataFrame:
    """Aggregate each block of steps into a single step at the next level."""
    outcomes = {}
    for case, block_continued in (("fresh", "false"), ("continued", "true")):
        continued = _is_continued(block_continued)
        outcomes[f"_open_if_{case}"] = (
            f"max_by({_select_outcome('_open', continued)}, _pos)"
        )
        outcomes[f"_starts_if_{case}"] = f"sum({_select_outcome('_starts', continued)})"
    return aggregate_by(
        _track_quote_state(steps), BLOCK_KEYS, **outcomes
    ).withColumnRenamed("_block", "_pos")


def _track_quote_state(steps: DataFrame) -> DataFrame:
    """Track the quote state within each block without knowing the block's initial state.

    A step preserves the state, flips it, or resets it to a constant. The state before a step is
    therefore the last reset value, inverted once per subsequent flip. ``_flipped`` is the parity
    of all preceding flips, and ``_settled`` is the last reset value XOR the parity at that step.
    """
    flip_parity = f"coalesce(sum(_flips) OVER {PRECEDING_ROWS_WINDOW}, 0) % 2 = 1"
    reset_state = (
        "if(_open_if_fresh = _open_if_continued, _open_if_fresh != _flipped, NULL)"
    )
    last_reset_state = f"last({reset_state}) IGNORE NULLS OVER {PRECEDING_ROWS_WINDOW}"
    return with_columns(
        with_columns(steps, _flipped=flip_parity), _settled=last_reset_state
    )


def _is_continued(block_continued: Sql) -> Sql:
    return f"(coalesce(_settled, {block_continued}) != _flipped)"


def _select_outcome(column_prefix: str, continued: Sql) -> Sql:
    return f"if({continued}, {column_prefix}_if_continued, {column_prefix}_if_fresh)"
