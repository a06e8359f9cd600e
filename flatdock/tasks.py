"""Helpers for running this package's Python code on Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatdock.storage import Storage, as_uri, new_work_path

Batches = Iterator[pa.RecordBatch]

_PACKAGE = Path(__file__).resolve().parent
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for source in _PACKAGE.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    target = Storage(spark, f"{new_work_path(spark, _PACKAGE.name)}.zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(as_uri(target.qualified()))
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Requires a session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))
