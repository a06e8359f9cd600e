"""Data quality checks on landed files and audits of how the jobs would process them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatdock.functions.times import utc_day
from flatdock.operators.edges import drop_first_lines
from flatdock.quality.audits import (
    audit_marker_load,
    compare_alignments,
    find_false_drops,
    sender_quality,
)
from flatdock.quality.frames import (
    check_frames,
    check_header_names,
    check_trailer_counts,
    compare_removal_rules,
)
from flatdock.quality.reconcile import reconcile_deliveries, reconcile_rows
from flatdock.quality.repair import repair_records
from flatdock.quality.resends import (
    compare_replacements,
    find_duplicate_files,
    trace_replacements,
)
from flatdock.queries.landing import (
    HEAD,
    MARKED_POSTS,
    POST,
    TAIL,
    read_archived_posts,
    read_all_line_tables,
    posts,
    union_tables,
)
from flatdock.sources.tables import read_table


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that the marker job removes, rejects and loads for each marked file."""
    return audit_marker_load(read_table(spark, data_dir, "marked_lines"), POST)


def trailer_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trailer count with the actual record count for each batch of each marked file."""
    return check_trailer_counts(read_table(spark, data_dir, "marked_lines"))


def file_frame_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the position job would trim exactly the control records of each framed file."""
    return check_frames(read_table(spark, data_dir, "framed_lines"), HEAD, TAIL)


def header_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the column names in each file's header with the post schema."""
    return check_header_names(read_table(spark, data_dir, "headed_lines"), POST)


def marker_false_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid posts that the marker rule drops because their first value starts with H or T."""
    return find_false_drops(read_table(spark, data_dir, "marked_lines"), POST)


def marker_position_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines in the marked files that only one of the marker and position rules removes."""
    return compare_removal_rules(
        read_table(spark, data_dir, "marked_lines"), HEAD, TAIL
    )


def alignment_side_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether post fields are left- or right-aligned in headed files with extra columns."""
    return compare_alignments(
        drop_first_lines(read_table(spark, data_dir, "headed_lines")), POST
    )


def sender_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, posts, bad lines and posts over a day late, by sender and arrival date."""
    lines = read_table(spark, data_dir, "marked_lines")
    deliveries = read_table(spark, data_dir, "deliveries")
    report = sender_quality(lines, deliveries, MARKED_POSTS, "timestamp")
    return report.withColumnsRenamed({"loaded": "posts", "late": "late_posts"})


def delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery notices with no landed lines, and landed files with no delivery notice."""
    lines = union_tables(read_all_line_tables(spark, data_dir))
    return reconcile_deliveries(lines, read_table(spark, data_dir, "deliveries"))


def source_target_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with landed posts, counting matched, missing and extra rows per day."""
    landed = posts(spark, data_dir)
    archive = read_archived_posts(spark, data_dir)
    return reconcile_rows(landed, archive, day=utc_day("timestamp"))


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find marked files that duplicate an earlier file, whose rows an append would load twice."""
    return find_duplicate_files(read_table(spark, data_dir, "marked_lines"))


def resend_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each file in ``deliveries`` through its replacement chain to the original delivery."""
    return trace_replacements(read_table(spark, data_dir, "deliveries"))


def replacement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines kept, added and removed by each marked file that replaces another."""
    lines = read_table(spark, data_dir, "marked_lines")
    return compare_replacements(lines, read_table(spark, data_dir, "deliveries"))


def repair_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover posts from rejected lines and label each with its corruption type."""
    return repair_records(read_table(spark, data_dir, "marked_lines"), POST)
