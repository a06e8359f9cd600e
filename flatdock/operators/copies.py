"""Operators for DataFrames that may contain any number of duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flatdock import settings
from flatdock.operators.columns import aggregate_by, with_columns

# Maximum number of splits for the duplicates of a single row.
_MAX_SPLITS = 1 << 16


def deduplicate_keep_first(df: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the ``file_id`` and ``line_pos`` of the first occurrence.

    Adds ``copies`` and ``file_count``. Duplicates are pre-aggregated per file, so a row that
    appears in many files does not send all its occurrences to a single task.
    """
    value_columns = [name for name in df.columns if name not in ("file_id", "line_pos")]
    per_file = aggregate_by(
        df, [*value_columns, "file_id"], line_pos="min(line_pos)", copies="count(*)"
    )
    deduplicated = aggregate_by(
        per_file,
        value_columns,
        file_id="min(file_id)",
        line_pos="min_by(line_pos, file_id)",
        copies="sum(copies)",
        file_count="count(*)",
    )
    return deduplicated.select(
        "file_id", "line_pos", *value_columns, "copies", "file_count"
    )


def subtract_rows(df: DataFrame, to_remove: DataFrame) -> DataFrame:
    """Remove one occurrence from ``df`` for each matching row in ``to_remove``.

    Equivalent to ``exceptAll``, which emits all duplicates of a row from a single task. To avoid
    that skew, rows whose count exceeds the block size are first split across tasks.
    """
    spark = df.sparkSession
    block_size = 1 << settings.BLOCK_BITS.get(spark)
    weighted = with_columns(df, _copies="1L").unionByName(
        with_columns(to_remove, _copies="-1L")
    )
    counts = aggregate_by(weighted, df.columns, _copies="sum(_copies)")

    num_splits = f"least(_copies DIV {block_size}, {_MAX_SPLITS})"
    skewed = with_columns(
        counts.filter(f"_copies > {block_size}"),
        _share=f"explode(sequence(1, {num_splits}))",
    )
    skewed = with_columns(skewed, _copies=f"(_copies + _share - 1) DIV {num_splits}")
    skewed = skewed.repartition(spark.sparkContext.defaultParallelism, "_share").drop(
        "_share"
    )
    balanced = counts.filter(f"_copies > 0 AND _copies <= {block_size}").union(skewed)
    return with_columns(balanced, _copies="explode(sequence(1, _copies))").drop(
        "_copies"
    )
