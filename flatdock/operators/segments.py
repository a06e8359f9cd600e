"""Track quote state across the ordered lines within one task.

A *segment* is a run of consecutive lines from one file: a text file split or a line table block.
Its rows arrive contiguously and in order, with the same ``_segment`` number. Propagating state
between rows in Spark would require several windows, each with a shuffle and a sort. This module
uses a few vectorised operations per Arrow batch instead.

Each row holds one ``line``. If a ``_cut`` column is present, the rows were split only on that line
terminator and may contain multiple lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flatdock.functions.tokens import open_quote_patterns
from flatdock.tasks import Batches, map_batches

TRANSITION_COLUMNS = ("_open_if_fresh", "_open_if_continued")


def summarise_segments(df: DataFrame, keys: Sequence[str], delimiter: str) -> DataFrame:
    """Return each segment's ``keys``, line count (``_lines``) and quote state transition.

    The line text is not required if the rows already have the :data:`TRANSITION_COLUMNS`.
    """
    count_exprs = (
        f"0L AS {name}"
        for name in ("_lines", "_starts_if_fresh", "_starts_if_continued")
    )
    schema = df.selectExpr(
        *keys, *count_exprs, *(f"true AS {name}" for name in TRANSITION_COLUMNS)
    ).schema
    return map_batches(
        df, partial(_iter_segment_summaries, list(keys), delimiter), schema
    )


def extract_inner_records(df: DataFrame, delimiter: str) -> DataFrame:
    """Extract records contained in one segment. Rows must include their resolved segment state."""
    schema = df.selectExpr(
        "file_id", "file_records", "0L record_no", "'' record_text"
    ).schema
    return map_batches(df, partial(_iter_inner_records, delimiter), schema)


def extract_boundary_lines(df: DataFrame, delimiter: str) -> DataFrame:
    """Extract the lines, with terminators, of records skipped by :func:`extract_inner_records`."""
    line_exprs = ("0L record_no", "true _continued", "0L _pos", "'' line")
    schema = df.selectExpr("file_id", "file_records", "_file_open", *line_exprs).schema
    return map_batches(df, partial(_iter_boundary_lines, delimiter), schema)


class _LineBatch:
    """A batch's physical lines, including terminators, and their quote state transitions."""

    def __init__(self, batch: pa.RecordBatch, delimiter: str):
        self._batch = batch
        self._rows = np.arange(len(batch))
        if "line" not in batch.column_names:
            self.opens, self.stays_open = map(self.column, TRANSITION_COLUMNS)
            return
        has_cut_column = "_cut" in batch.column_names
        texts = batch["line"].cast(pa.binary())
        self.texts = pc.binary_join_element_wise(
            texts, batch["_cut"] if has_cut_column else b"\n", b""
        )
        if has_cut_column:
            self._cut_at_all_line_ends()
        match_texts = self.texts
        if not delimiter.isascii():
            # Patterns match bytes. LF only occurs at line ends, so it is a safe one-byte substitute.
            match_texts, delimiter = (
                pc.replace_substring(match_texts, delimiter, "\n"),
                "\n",
            )
        self.opens, self.stays_open = (
            np.asarray(pc.match_substring_regex(match_texts, pattern))
            for pattern in open_quote_patterns(rf"\x{ord(delimiter):02x}", many="*")
        )

    def column(self, name: str) -> np.ndarray:
        return np.asarray(self._batch[name])[self._rows]

    def pick(
        self, indices: np.ndarray, columns: Sequence[str], **extra_columns: object
    ) -> pa.RecordBatch:
        row_indices = self._rows[indices]
        return pa.record_batch(
            {name: self._batch[name].take(row_indices) for name in columns}
            | extra_columns
        )

    def _cut_at_all_line_ends(self) -> None:
        data = np.frombuffer(
            self.texts.buffers()[2], np.uint8, self.texts.total_values_length
        )
        is_lf = data == ord("\n")
        end_offsets = (
            np.flatnonzero(is_lf | ((data == ord("\r")) & ~np.append(is_lf[1:], False)))
            + 1
        )
        if len(end_offsets) != len(self.texts):
            self._rows = np.cumsum(pc.binary_length(self.texts)).searchsorted(
                end_offsets
            )
            self.texts = _split_bytes(data, end_offsets)


class _QuoteStateTracker:
    """Track quote state across consecutive batches, resetting it for each new segment.

    For each line of the latest batch, ``before`` and ``after`` indicate whether a quote is open.
    ``started`` and ``seen`` are the segment's inclusive running counts of record starts and lines.
    """

    def __init__(self) -> None:
        self._segment = None

    def trace(self, lines: _LineBatch, continued: np.ndarray | bool) -> None:
        segments = lines.column("_segment")
        self.resumed, self._segment = segments[0] == self._segment, segments[-1]
        self.lasts = np.flatnonzero(np.append(segments[1:] != segments[:-1], True))
        first_indices = np.append(0, self.lasts[:-1] + 1)
        initial_state = np.broadcast_to(continued, len(segments))[first_indices]
        prior_starts, prior_lines = np.zeros((2, len(first_indices)), np.int64)
        if self.resumed:
            initial_state[0], prior_starts[0], prior_lines[0] = (
                self.after[-1],
                self.started[-1],
                self.seen[-1],
            )

        # Lines preserve, toggle or reset the state. A first line resets it using the initial state.
        opens = lines.opens.copy()
        stays_open = lines.stays_open.copy()
        opens[first_indices] = stays_open[first_indices] = np.where(
            initial_state, stays_open[first_indices], opens[first_indices]
        )
        indices = np.arange(len(segments))
        toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
        last_reset = np.maximum.accumulate(indices * (opens == stays_open))
        self.after = (opens ^ toggle_parity)[last_reset] ^ toggle_parity
        self.before = np.roll(self.after, 1)
        self.before[first_indices] = initial_state

        lengths = self.lasts - first_indices + 1
        start_counts = np.cumsum(~self.before)
        self.started = start_counts + (
            prior_starts + ~initial_state - start_counts[first_indices]
        ).repeat(lengths)
        self.seen = indices + (prior_lines + 1 - first_indices).repeat(lengths)

    def crossing(self, lines: _LineBatch) -> np.ndarray:
        """Return a mask of the lines whose record starts before or ends after their segment."""
        last_inner = lines.column("_starts") - lines.column("_open")
        return (self.started == 0) | (self.started > last_inner)

    def record_nos(self, lines: _LineBatch, indices: np.ndarray) -> np.ndarray:
        return (lines.column("_starts_before") + self.started - 1)[indices]


def _split_bytes(data: np.ndarray | pa.Buffer, end_offsets: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(np.append(0, end_offsets).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(end_offsets), [None, offsets, pa.py_buffer(data)]
    )


def _iter_segment_summaries(
    keys: Sequence[str], delimiter: str, batches: Batches
) -> Batches:
    fresh = _QuoteStateTracker()
    continued = _QuoteStateTracker()
    pending = None
    for batch in filter(len, batches):
        lines = _LineBatch(batch, delimiter)
        fresh.trace(lines, False)
        continued.trace(lines, True)
        if pending is not None:
            yield pending[:-1] if fresh.resumed else pending
        pending = lines.pick(
            fresh.lasts,
            keys,
            _lines=fresh.seen[fresh.lasts],
            _starts_if_fresh=fresh.started[fresh.lasts],
            _starts_if_continued=continued.started[fresh.lasts],
            _open_if_fresh=fresh.after[fresh.lasts],
            _open_if_continued=continued.after[fresh.lasts],
        )
    if pending is not None:
        yield pending


def _iter_inner_records(delimiter: str, batches: Batches) -> Batches:
    tracker, pending_lines = _QuoteStateTracker(), []
    for batch in filter(len, batches):
        lines = _LineBatch(batch, delimiter)
        tracker.trace(lines, lines.column("_continued"))
        inner_indices = np.flatnonzero(~tracker.crossing(lines))
        texts = lines.texts.take(inner_indices)
        end_indices = np.flatnonzero(~tracker.after[inner_indices])
        if len(end_indices):
            combined = pa.concat_arrays([*pending_lines, texts])
            end_offsets = np.cumsum(pc.binary_length(combined))[
                end_indices + len(combined) - len(texts)
            ]
            records = _split_bytes(combined.buffers()[2], end_offsets).view(pa.string())
            yield lines.pick(
                inner_indices[end_indices],
                ["file_id", "file_records"],
                record_no=tracker.record_nos(lines, inner_indices[end_indices]),
                record_text=pc.ascii_rtrim(records, "\r\n"),
            )
            pending_lines = []
            texts = texts[end_indices[-1] + 1 :]
        pending_lines.append(texts)


def _iter_boundary_lines(delimiter: str, batches: Batches) -> Batches:
    tracker = _QuoteStateTracker()
    for batch in filter(len, batches):
        lines = _LineBatch(batch, delimiter)
        tracker.trace(lines, lines.column("_continued"))
        if "_cut" in batch.column_names:
            positions = lines.column("_lines_before") + tracker.seen - 1
        else:
            positions = lines.column("_pos")
        boundary_indices = np.flatnonzero(tracker.crossing(lines))
        yield lines.pick(
            boundary_indices,
            ["file_id", "file_records", "_file_open"],
            record_no=tracker.record_nos(lines, boundary_indices),
            _continued=tracker.before[boundary_indices],
            _pos=positions[boundary_indices],
            line=lines.texts.take(boundary_indices).view(pa.string()),
        )
