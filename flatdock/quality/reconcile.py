"""Reconciliation of delivery notifications, landed files and loaded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flatdock.operators.columns import aggregate_by, with_columns


def reconcile_deliveries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return files only in ``deliveries`` (``no_lines``) or only in ``lines`` (``unannounced``)."""
    landed_files = aggregate_by(lines, ["file_id"], line_count="count(*)")
    expected_files = deliveries.selectExpr(
        "file_id", "file_path", "true AS announced"
    ).distinct()
    return (
        landed_files.join(expected_files, "file_id", "full")
        .filter("line_count IS NULL OR announced IS NULL")
        .selectExpr(
            "file_id",
            "if(announced, 'no_lines', 'unannounced') AS status",
            "coalesce(line_count, 0) AS line_count",
            "file_path",
        )
    )


def reconcile_rows(
    source: DataFrame, target: DataFrame, /, **group_by: str
) -> DataFrame:
    """Compare two tables as multisets, counting ``matched``, ``only_source`` and ``only_target``.

    Counts are grouped by the named ``group_by`` expressions. Both sides are counted in one
    aggregation instead of being joined, so duplicate rows cannot cause join fan-out.
    """
    combined = with_columns(source, _is_source="true").unionByName(
        with_columns(target, _is_source="false")
    )
    row_counts = aggregate_by(
        combined,
        source.columns,
        _in_source="count_if(_is_source)",
        _in_target="count_if(NOT _is_source)",
    )
    return aggregate_by(
        with_columns(row_counts, **group_by),
        list(group_by),
        matched="sum(least(_in_source, _in_target))",
        only_source="sum(greatest(_in_source - _in_target, 0))",
        only_target="sum(greatest(_in_target - _in_source, 0))",
    )
