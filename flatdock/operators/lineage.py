"""Add source lineage metadata to lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flatdock.functions.markers import HEADER, split_control_record, has_record_type
from flatdock.functions.sql import bind
from flatdock.functions.tokens import DELIMITER
from flatdock.operators.running import (
    running_count,
    running_last,
    with_running_aggregates,
)


def with_lineage(
    lines: DataFrame, deliveries: DataFrame, delimiter: str = DELIMITER
) -> DataFrame:
    """Add ``line_no``, ``batch_name``, and the delivery notice's ``file_path`` and ``sender``.

    The batch name comes from the nearest preceding header with exactly two tokens. Delivery
    notices are deduplicated.
    """
    batch_name = bind(
        "_control",
        split_control_record("line", delimiter),
        f"if({has_record_type('_control', HEADER)} AND array_size(_control) = 2, _control[1], NULL)",
    )
    file_metadata = deliveries.select("file_id", "file_path", "sender").distinct()
    return (
        with_running_aggregates(
            lines, file_metadata, lines=running_count(), batch=running_last(batch_name)
        )
        .withColumnsRenamed({"lines_before": "line_no", "batch_before": "batch_name"})
        .drop("lines_in_file", "batch_in_file")
    )
