"""Locate quarantined lines for reporting to senders, and replay them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from flatdock.functions.markers import DATA, has_marker, has_record_type
from flatdock.functions.tokens import DELIMITER, split_tokens
from flatdock.operators.columns import with_columns
from flatdock.operators.conform import (
    IS_INVALID,
    IS_VALID,
    conform,
    is_loadable,
    with_tokens,
)
from flatdock.operators.running import number_lines
from flatdock.plans.layouts import MarkerLayout
from flatdock.schema import RecordSchema
from flatdock.sinks.avro import (
    append_once,
    data_files,
    finish_swap,
    read_avro,
    replace_folder,
)
from flatdock.storage import checkpoint


def locate_bad_lines(lines: DataFrame, layout: MarkerLayout) -> DataFrame:
    """Return invalid lines with their ``line_no`` in the file, ``reason`` and ``token_count``.

    All lines are numbered, but only the text of invalid lines is shuffled.
    """
    tokenized = with_columns(lines, _tokens=split_tokens("line", layout.delimiter))
    is_valid = is_loadable("_tokens", layout.schema, layout.keep)
    invalid_text = (
        f"if({has_marker('line', layout.markers)} OR {is_valid}, NULL, line) AS line"
    )
    numbered = number_lines(tokenized.selectExpr("file_id", "line_pos", invalid_text))
    return layout.parse(numbered.filter("line IS NOT NULL")).selectExpr(
        "file_id", "line_no", "line", "reason", "array_size(tokens) AS token_count"
    )


def replay_quarantine(
    spark: SparkSession,
    quarantine: str,
    schema: RecordSchema,
    target: str,
    *,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Reparse the marker job's quarantined lines using the columns after a leading ``D`` token.

    This recovers lines with extra trailing columns. Recovered records are appended to the target,
    removed from the quarantine, and returned with their ``file_id`` and ``line_pos``. An
    interrupted replay can be rerun without creating duplicates.
    """
    finish_swap(spark, quarantine)
    quarantined = read_avro(spark, quarantine)
    lines = quarantined.selectExpr("file_id", "line_pos", "line", "struct(*) AS entry")
    data_tokens = f"if({has_record_type('tokens', DATA)}, slice(tokens, 2, array_size(tokens)), NULL)"
    shifted = with_columns(with_tokens(lines, delimiter), tokens=data_tokens)
    reparsed = conform(shifted, schema, keep="left")

    recovered = checkpoint(
        reparsed.filter(IS_VALID).select("file_id", "line_pos", "record")
    )
    if not recovered.isEmpty():
        # The same files always contain the same lines, so their names form an idempotency key.
        replay_id = hashlib.sha256(
            "/".join(data_files(spark, quarantine)).encode()
        ).hexdigest()
        append_once(recovered.select("record.*"), target, f"replay-{replay_id}")
        replace_folder(reparsed.filter(IS_INVALID).select("entry.*"), quarantine)
    return recovered.select("file_id", "line_pos", "record.*")
