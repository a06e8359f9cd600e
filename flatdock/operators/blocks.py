"""Partition files into bounded blocks for computations that depend on line order.

A window partitioned by file would process each file in a single task. Instead, adjacent
positions are grouped into blocks, each block is aggregated to one summary row, and the summaries
provide each block's starting state. The summaries are themselves ordered rows, so they are
recursively partitioned into blocks when there may be many of them.

Rows at any level are called *steps* and have a ``file_id`` and a position ``_pos``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flatdock import settings
from flatdock.sizes import is_small_input

BLOCK_KEYS = ("file_id", "_block")

_BLOCK_WINDOW_PREFIX = (
    "PARTITION BY file_id, _block ORDER BY _pos ROWS BETWEEN UNBOUNDED PRECEDING"
)
PRECEDING_ROWS_WINDOW = f"({_BLOCK_WINDOW_PREFIX} AND 1 PRECEDING)"
FULL_BLOCK_WINDOW = f"({_BLOCK_WINDOW_PREFIX} AND UNBOUNDED FOLLOWING)"

# Number of position bits consumed by each summary level.
_SUMMARY_BITS = 17


def level_bits(lines: DataFrame) -> list[int]:
    """Return the number of position bits consumed by each level, starting at the line level.

    Positions are unique within a file, so an n-bit level has at most 2**n steps per block,
    regardless of their distribution. Small inputs have too few blocks to need higher levels.
    """
    base_bits = settings.BLOCK_BITS.get(lines.sparkSession)
    return (
        [base_bits]
        if is_small_input(lines)
        else [base_bits, _SUMMARY_BITS, _SUMMARY_BITS]
    )


def lines_to_steps(lines: DataFrame, *columns: str) -> DataFrame:
    """Convert lines to lowest-level steps and add ``columns``.

    Making the keys explicitly non-null stops Catalyst from inferring that filter on only some
    branches of a plan, which would prevent shuffle reuse.
    """
    position_expr = "coalesce(bigint(line_pos), 0L) AS _pos"
    return lines.filter("file_id IS NOT NULL").selectExpr("*", position_expr, *columns)


def assign_blocks(steps: DataFrame, bits: Sequence[int], *columns: str) -> DataFrame:
    """Add ``_block`` and ``columns`` to each step. If ``bits`` is empty, each file is one block."""
    block_expr = f"shiftright(_pos, {bits[0]})" if bits else "0"
    return steps.selectExpr("*", f"{block_expr} AS _block", *columns)


def join_blocks(
    steps: DataFrame, blocks: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join block-level ``columns`` onto each step. ``_pos`` in ``blocks`` is the block number.

    The join shares its shuffle with the per-block computations, and a hash join avoids a sort.
    """
    block_values = blocks.selectExpr("file_id", "_pos AS _block", *columns)
    return steps.join(block_values.hint("shuffle_hash"), list(BLOCK_KEYS))
