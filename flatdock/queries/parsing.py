"""Queries for the individual steps of a load: scan, filter, tokenize, align, decode and render."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatdock.functions.markers import HEADER_MARKER, TRAILER_MARKER, has_marker
from flatdock.functions.render import render_record
from flatdock.functions.tokens import LF, align_tokens, split_tokens
from flatdock.operators.columns import with_columns
from flatdock.operators.conform import (
    conform,
    select_valid_records,
    filter_complete_records,
    with_tokens,
)
from flatdock.operators.edges import drop_first_lines, trim_groups, trim_lines
from flatdock.operators.records import assemble_records
from flatdock.operators.running import number_lines
from flatdock.operators.whole_files import explode_lines
from flatdock.queries.landing import (
    ACCOUNT,
    HEAD,
    HEADED_POSTS,
    POST,
    TAIL,
    read_account_tokens,
)
from flatdock.sources.tables import read_table


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the inbox files into physical lines, regardless of line ending style."""
    return explode_lines(read_table(spark, data_dir, "inbox_files"))


def scan_indexed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each marked line with its line number and its file's line count."""
    lines = number_lines(read_table(spark, data_dir, "marked_lines"))
    return lines.select("file_id", "line_no", "file_lines", "line")


def scan_headed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse headed files into typed rows with source positions, for querying without a load."""
    data_lines = drop_first_lines(read_table(spark, data_dir, "headed_lines"))
    return select_valid_records(HEADED_POSTS.parse(data_lines), "file_id", "line_pos")


def filter_header_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the marked lines that start with the header marker."""
    lines = read_table(spark, data_dir, "marked_lines")
    return lines.filter(f"NOT {has_marker('line', [HEADER_MARKER])}")


def filter_trailer_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the marked lines that start with the trailer marker."""
    lines = read_table(spark, data_dir, "marked_lines")
    return lines.filter(f"NOT {has_marker('line', [TRAILER_MARKER])}")


def trim_file_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the first two lines and the last line of each marked file longer than three lines."""
    return trim_lines(read_table(spark, data_dir, "marked_lines"), HEAD, TAIL)


def trim_group_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the first and last turn of each conversation with more than two turns."""
    turns = read_table(spark, data_dir, "conversations")
    return trim_groups(turns, ["conv_id"], ["turn", "role", "text"], head=1, tail=1)


def tokenize_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each marked line's exact tokens and token count; both are null if it is malformed."""
    lines = read_table(spark, data_dir, "marked_lines")
    tokenized = lines.selectExpr(
        "file_id", "line_pos", f"{split_tokens('line')} AS tokens"
    )
    return with_columns(tokenized, token_count="array_size(tokens)")


def assemble_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the framed files' lines into records, allowing line breaks in quoted values."""
    records = assemble_records(
        read_table(spark, data_dir, "framed_lines"), join_unclosed=True
    )
    return records.selectExpr(
        "file_id",
        "record_no",
        f"bigint(array_size(split(record_text, {LF}))) AS line_count",
        "record_text",
        f"{split_tokens('record_text')} IS NULL AS malformed",
    )


def align_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last nine tokens of each account line, skipping lines with fewer than nine."""
    lines = filter_complete_records(read_account_tokens(spark, data_dir), ACCOUNT)
    return lines.selectExpr(
        "file_id", "line_pos", f"{align_tokens('tokens', ACCOUNT.width)} AS fields"
    )


def align_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three tokens of each headed line, skipping lines with fewer than three."""
    lines = filter_complete_records(
        with_tokens(read_table(spark, data_dir, "headed_lines")), POST
    )
    fields_expr = align_tokens("tokens", POST.width, keep="left")
    return lines.selectExpr("file_id", "line_pos", f"{fields_expr} AS fields")


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account lines whose nine fields all decode, as typed rows with source positions."""
    return select_valid_records(
        conform(read_account_tokens(spark, data_dir), ACCOUNT), "file_id", "line_pos"
    )


def conform_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode account lines, setting invalid fields to null and naming them in ``failed_fields``."""
    parsed = conform(
        filter_complete_records(read_account_tokens(spark, data_dir), ACCOUNT), ACCOUNT
    )
    return parsed.select("file_id", "line_pos", "record.*", "failed_fields")


def render_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived post as a quoted, delimited record that round-trips losslessly."""
    archive = read_table(spark, data_dir, "post_archive")
    return archive.selectExpr(f"{render_record(archive.dtypes)} AS record_text")
