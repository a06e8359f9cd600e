"""Estimate the input size of a DataFrame from its file listing, without reading the data.

PySpark does not expose these statistics, so they come from the underlying JVM DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flatdock import settings


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of ``df``. Unknown sizes count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    )


def input_file_count(df: DataFrame) -> int:
    """Count the input files without fetching each name from the JVM."""
    return len(df._jdf.inputFiles())


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the input is small enough for one task, making key skew irrelevant."""
    return input_bytes(df) <= settings.BROADCAST_BYTES.get(df.sparkSession)


def is_small_input(df: DataFrame) -> bool:
    return input_bytes(df) <= settings.SMALL_INPUT_BYTES.get(df.sparkSession)
