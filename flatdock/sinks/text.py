"""Write records as UTF-8 text files, terminating each record with a line feed."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from flatdock.functions.sql import Sql
from flatdock.operators.columns import with_columns
from flatdock.sizes import fits_one_task, is_small_input
from flatdock.storage import Storage, as_uri
from flatdock.tasks import Batches, map_batches

_RECORDS_PER_CHUNK = 1 << 10
# The partition value Spark writes for a null or empty file name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_framed_files(
    records: DataFrame, path: str, headers: Sequence[str], trailer: str
) -> None:
    """Overwrite a folder with one file per partition of the single-column DataFrame ``records``.

    Each file starts with ``headers`` and ends with ``trailer``, where ``{count}`` is replaced by
    the record count. SQL expressions cannot detect the end of a partition, so these lines are
    added with ``mapInArrow``, which avoids a shuffle or sort.
    """

    def add_headers_and_trailer(batches: Batches) -> Batches:
        count, schema = 0, None
        for batch in batches:
            if schema is None:
                schema = batch.schema
                yield pa.record_batch([list(headers)], schema=schema)
            count += batch.num_rows
            yield batch
        if schema is not None:
            yield pa.record_batch(
                [[trailer.replace("{count}", str(count))]], schema=schema
            )

    framed_df = records.mapInArrow(add_headers_and_trailer, records.schema)
    framed_df.write.options(maxRecordsPerFile=0).mode("overwrite").text(str(path))


def write_named_files(
    records: DataFrame, path: str, text: Sql, order: Sequence[str]
) -> None:
    """Overwrite a folder with one file per ``file_name``, containing ``text`` sorted by ``order``.

    Each file must be written by a single task. Sorting and formatting run in parallel beforehand,
    so the task that writes a very large file only has to copy preformatted chunks.

    A file becomes visible only when complete. Tasks rename their own output, unless Arrow cannot
    access the filesystem, in which case the files are renamed individually after the write.
    """
    spark = records.sparkSession
    target = Storage(spark, path)
    if not fits_one_task(records):
        records = _sorted_chunks(records, text, order)
        text = "text"
        order = ["chunk"]
    # A small input can still produce many files, so prevent Spark from coalescing its partitions.
    partition_args = (
        [spark.sparkContext.defaultParallelism] if is_small_input(records) else []
    )
    write = _write_in_tasks if _is_arrow_accessible(target) else _write_and_rename
    write(records.repartition(*partition_args, "file_name"), target, text, order)


def _is_arrow_accessible(target: Storage) -> bool:
    try:
        fs, folder = FileSystem.from_uri(as_uri(target.qualified()))
        fs.get_file_info(folder)
    except (OSError, pa.ArrowException):
        return False
    return True


def _write_in_tasks(
    by_file: DataFrame, target: Storage, text: Sql, order: Sequence[str]
) -> None:
    """Write the files directly from the tasks using Arrow.

    Spark's writer receives no rows. It only clears the folder before the tasks run and writes
    the success marker afterwards.
    """
    sorted_df = by_file.sortWithinPartitions("file_name", *order).selectExpr(
        f"coalesce(nullif(string(file_name), ''), '{_HIVE_DEFAULT_PARTITION}') AS file_name",
        f"coalesce({text}, '') AS text",
    )
    with target.scratch("_drafts-") as staging:
        write = partial(_write_files, as_uri(target.qualified()), staging)
        (
            map_batches(sorted_df, write, sorted_df.schema)
            .write.partitionBy("file_name")
            .options(partitionOverwriteMode="static")
            .mode("overwrite")
            .text(target.root)
        )


def _write_files(uri: str, drafts: str, batches: Batches) -> Batches:
    """Write each file under the staging folder ``drafts``, then move it to its final path.

    A retried task replaces whole files, so it leaves no duplicate or partial output.
    """

    def iter_chunks() -> Iterator[tuple[str, pa.Buffer]]:
        for batch in _concat_chunks(batches):
            for name, text in zip(batch["file_name"].to_pylist(), batch["text"]):
                yield name, text.as_buffer()

    fs, folder = FileSystem.from_uri(uri)
    attempt_dir = f"{folder}/{drafts}/{uuid.uuid4().hex}"
    fs.create_dir(attempt_dir)
    for name, chunks in groupby(iter_chunks(), itemgetter(0)):
        with fs.open_output_stream(f"{attempt_dir}/draft", compression=None) as stream:
            for _, chunk in chunks:
                stream.write(chunk)
                stream.write(b"\n")
        if subfolder := posixpath.dirname(name):
            fs.create_dir(f"{folder}/{subfolder}")
        fs.move(f"{attempt_dir}/draft", f"{folder}/{name}")
    yield from ()


def _write_and_rename(
    by_file: DataFrame, target: Storage, text: Sql, order: Sequence[str]
) -> None:
    """Write one partition folder per file name, then move each part file to its final path.

    Spark's writer offers control over folder names but not over file names.
    """
    with target.scratch("staging=") as staging:
        staging_id = staging.removeprefix("staging=")
        # A literal would be optimised out of the sort keys, forcing the writer to sort again.
        prefixed_name = f"concat_ws('', '{staging_id}', string(file_name))"
        staged_df = with_columns(
            by_file, staging=f"left({prefixed_name}, {len(staging_id)})"
        )
        (
            staged_df.sortWithinPartitions("staging", "file_name", *order)
            .selectExpr("staging", "file_name", f"{text} AS text")
            .write.partitionBy("staging", "file_name")
            .options(maxRecordsPerFile=0, partitionOverwriteMode="static")
            .mode("overwrite")
            .text(target.root)
        )
        target.rename_all(
            (
                f"{staging}/{folder}/{part_file}",
                unquote(folder.removeprefix("file_name=")),
            )
            for folder, part_file in target.nested_names(staging)
        )


def _sorted_chunks(records: DataFrame, text: Sql, order: Sequence[str]) -> DataFrame:
    """Sort records and concatenate their ``text`` into chunks with increasing ``chunk`` IDs.

    Chunks are built within the sorted partitions, since an aggregation would add a shuffle.
    """
    # The last sort key acts as a salt, spreading long runs of identical records across tasks.
    salted_df = with_columns(records, _origin="spark_partition_id()")
    sorted_df = salted_df.orderBy("file_name", *order, "_origin").selectExpr(
        "file_name",
        "monotonically_increasing_id() AS chunk",
        f"coalesce({text}, '') AS text",
    )
    return map_batches(
        sorted_df, _concat_chunks, "file_name string, chunk bigint, text string"
    )


def _concat_chunks(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        run_ends = pc.run_end_encode(batch["file_name"]).run_ends.to_numpy()
        offsets = np.union1d(
            run_ends, np.arange(0, len(batch), _RECORDS_PER_CHUNK)
        ).astype(np.int32)
        chunks = pa.ListArray.from_arrays(offsets, batch["text"])
        chunk_texts = pc.binary_join(chunks, pa.scalar("\n", batch["text"].type))
        yield batch.drop_columns("text").take(offsets[:-1]).append_column(
            "text", chunk_texts
        )
