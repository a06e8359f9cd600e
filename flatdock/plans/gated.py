"""Loads with quality gates that accept or reject entire files, or entire batches within a file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from flatdock.functions.sql import case_when, literal
from flatdock.functions.tokens import DELIMITER
from flatdock.operators.columns import aggregate_by
from flatdock.operators.conform import (
    IS_INVALID,
    IS_VALID,
    REJECT_REASONS,
    select_valid_records,
    parsed_once,
    rejected,
)
from flatdock.operators.lookup import LookupTable
from flatdock.parallel import run_together
from flatdock.plans.layouts import Layout, MarkerLayout
from flatdock.quality.frames import check_trailer_counts, with_batch_numbers
from flatdock.schema import RecordSchema
from flatdock.sinks.avro import write_avro


def check_file_reject_rates(parsed: DataFrame, max_bad_percent: float = 0) -> DataFrame:
    """Check whether each file's percentage of invalid lines is within ``max_bad_percent``.

    Returns one row per file with ``line_count``, ``bad_lines``, ``accepted``, ``rows_loaded``, and
    the first invalid line's position (``first_bad_pos``) and reject reason (``first_reason``).
    """
    is_accepted = f"count_if({IS_INVALID}) * 100 <= count(*) * {max_bad_percent}"
    first_bad_pos = f"min(if({IS_INVALID}, line_pos, NULL))"
    # One min() per reason keeps the aggregation buffer numeric, which avoids a sort.
    first_reason = case_when(
        (f"min(if(reason = {reason}, line_pos, NULL)) = {first_bad_pos}", reason)
        for reason in map(literal, REJECT_REASONS)
    )
    return aggregate_by(
        parsed,
        ["file_id"],
        line_count="count(*)",
        bad_lines=f"count_if({IS_INVALID})",
        accepted=is_accepted,
        rows_loaded=f"if({is_accepted}, count_if({IS_VALID}), 0)",
        first_bad_pos=first_bad_pos,
        first_reason=first_reason,
    )


def load_accepted_files(
    lines: DataFrame,
    layout: Layout,
    target: str,
    *passthrough: str,
    max_bad_percent: float = 0,
    quarantine: str | None = None,
    refusals: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Load valid lines from accepted files and return the :func:`check_file_reject_rates` results.

    No rows from rejected files are written to the target. ``quarantine`` receives the invalid
    lines of accepted files, and ``refusals`` receives the first invalid line of each rejected file.
    """
    file_checks = LookupTable(
        check_file_reject_rates(layout.parse_all(lines), max_bad_percent)
    )
    checked_lines = file_checks.join(lines, "inner")
    accepted_lines = checked_lines.filter("accepted").select(lines.columns)
    outputs = [
        (select_valid_records(layout.parse(accepted_lines), *passthrough), target)
    ]
    if quarantine is not None:
        candidate_lines = checked_lines.filter(
            "accepted AND line_pos >= first_bad_pos"
        ).select(lines.columns)
        outputs.append((rejected(layout.parse(candidate_lines)), quarantine))
    if refusals is not None:
        first_bad_lines = checked_lines.filter(
            "NOT accepted AND line_pos = first_bad_pos"
        )
        rejection_report = first_bad_lines.selectExpr(
            *lines.columns, "first_reason AS reason", "bad_lines"
        )
        outputs.append((rejection_report, refusals))
    run_together(
        lines.sparkSession, [partial(write_avro, *output, mode) for output in outputs]
    )
    return file_checks.facts


def load_verified_batches(
    lines: DataFrame,
    schema: RecordSchema,
    target: str,
    *,
    quarantine: str,
    delimiter: str = DELIMITER,
    mode: str = "overwrite",
) -> DataFrame:
    """Load only the batches whose record counts match their trailers.

    The same lines that were counted are either loaded, with ``file_id`` and ``batch_no``, or
    quarantined. Returns the results of :func:`flatdock.quality.frames.check_trailer_counts`.
    """
    batch_keys = ("file_id", "batch_no")
    batch_checks = LookupTable(check_trailer_counts(lines, delimiter), batch_keys)
    data_lines = with_batch_numbers(lines, delimiter).filter("is_data")
    verified_lines = batch_checks.join(data_lines, "inner").filter("status = 'ok'")
    parsed = MarkerLayout(schema, delimiter, ()).parse(
        verified_lines.select(*batch_keys, "line_pos", "line")
    )
    with parsed_once(parsed, "line") as records:
        write_valid = partial(
            write_avro, select_valid_records(records, *batch_keys), target, mode
        )
        write_rejected = partial(write_avro, rejected(records), quarantine, mode)
        run_together(lines.sparkSession, [write_valid, write_rejected])
    return batch_checks.facts
