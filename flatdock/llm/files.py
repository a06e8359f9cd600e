"""I/O for files that Spark has no reader or writer for: tokenizer definitions and per-task output."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import BinaryIO

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from flatdock.storage import Storage, as_uri

_BUFFER_BYTES = 1 << 20


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file. A path without a scheme is local to the driver."""
    path = str(path)
    return (
        Storage(spark, path).read_text()
        if ":/" in path
        else Path(path).read_text("utf-8")
    )


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory for task output and return its fully qualified path."""
    output_dir = Storage(spark, path)
    if output_dir.exists():
        raise FileExistsError(path)
    output_dir.make_folder()
    return output_dir.qualified()


@contextmanager
def partition_file(folder: str, suffix: str) -> Iterator[tuple[str, BinaryIO]]:
    """Yield the file name and an output stream for the current task's partition.

    Data is written to a temporary file that is renamed on success. The final name is the same for
    every attempt at a partition, so task retries do not create duplicates.
    """
    fs, path = FileSystem.from_uri(as_uri(folder))
    file_name = f"part-{TaskContext.get().partitionId():08d}{suffix}"
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield file_name, stream
    fs.move(temp_path, f"{path}/{file_name}")


def open_file(qualified_path: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(as_uri(qualified_path))
    return fs.open_input_stream(path, compression=None, buffer_size=_BUFFER_BYTES)
