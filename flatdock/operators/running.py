"""Compute line numbers and other running aggregates over files of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flatdock.operators.blocks import (
    BLOCK_KEYS,
    PRECEDING_ROWS_WINDOW,
    FULL_BLOCK_WINDOW,
    lines_to_steps,
    assign_blocks,
    join_blocks,
    level_bits,
)
from flatdock.operators.columns import aggregate_by, with_columns


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the lines of a file.

    ``value`` is the per-line expression, ``aggregate`` reduces the ``{values}`` of many lines,
    and ``merge`` combines the partial aggregates of an ``{earlier}`` and a ``{later}`` range.
    """

    value: str
    aggregate: str
    merge: str


def running_count(condition: str = "true") -> RunningAggregate:
    """Build a running count of the lines that match ``condition``."""
    return RunningAggregate(
        value=f"bigint({condition})",
        aggregate="sum({values})",
        merge="coalesce({earlier}, 0L) + coalesce({later}, 0L)",
    )


def running_last(value: str) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null ``value``."""
    return RunningAggregate(
        value=value,
        aggregate="max_by({values}, if({values} IS NULL, NULL, _pos))",
        merge="coalesce({later}, {earlier})",
    )


def with_running_aggregates(
    lines: DataFrame,
    file_metadata: DataFrame | None = None,
    /,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add two columns per measure: ``NAME_before`` and ``NAME_in_file``.

    The first aggregates the preceding lines of the same file, the second the entire file. Lines
    are shuffled once, by block; block totals are partially aggregated before their shuffle.

    Also adds the columns of ``file_metadata``, which must have at most one row per ``file_id``.
    They are joined to the block totals, which avoids shuffling the lines for another join.
    """
    steps = lines_to_steps(
        lines, *(f"{measure.value} AS _{name}" for name, measure in measures.items())
    )
    totals = _accumulate(steps, measures, file_metadata, level_bits(lines))
    return totals.select(*lines.columns, *_added_columns(measures, file_metadata))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a 0-based ``line_no`` within each file and the file's line count, ``file_lines``."""
    renames = {"lines_before": "line_no", "lines_in_file": "file_lines"}
    return with_running_aggregates(lines, lines=running_count()).withColumnsRenamed(
        renames
    )


def _accumulate(
    steps: DataFrame,
    measures: Mapping[str, RunningAggregate],
    file_metadata: DataFrame | None,
    bits: Sequence[int],
) -> DataFrame:
    steps = assign_blocks(steps, bits)
    aggregates = {
        f"_{name}": measure.aggregate.format(values=f"_{name}")
        for name, measure in measures.items()
    }
    if bits:
        blocks = aggregate_by(steps, BLOCK_KEYS, **aggregates).withColumnRenamed(
            "_block", "_pos"
        )
        blocks = _accumulate(blocks, measures, file_metadata, bits[1:])
        steps = join_blocks(steps, blocks, _added_columns(measures, file_metadata))
    elif file_metadata is not None:
        steps = steps.join(file_metadata, "file_id", "left")

    totals = {}
    for name, measure in measures.items():
        aggregate = aggregates[f"_{name}"]
        totals[f"{name}_before"] = measure.merge.format(
            earlier=f"{name}_before" if bits else "NULL",
            later=f"{aggregate} OVER {PRECEDING_ROWS_WINDOW}",
        )
        if not bits:
            totals[f"{name}_in_file"] = f"{aggregate} OVER {FULL_BLOCK_WINDOW}"
    return with_columns(steps, **totals)


def _added_columns(
    measures: Mapping[str, RunningAggregate], file_metadata: DataFrame | None
) -> list[str]:
    aggregate_columns = [
        f"{name}_{suffix}" for name in measures for suffix in ("before", "in_file")
    ]
    metadata_columns = [] if file_metadata is None else file_metadata.columns
    return [
        *aggregate_columns,
        *(name for name in metadata_columns if name != "file_id"),
    ]
