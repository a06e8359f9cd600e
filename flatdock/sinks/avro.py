"""Read and write Avro folders using Spark's built-in Avro file format."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from flatdock.schema import RecordSchema
from flatdock.settings import overridden
from flatdock.sizes import fits_one_task
from flatdock.storage import Storage

# The class is part of Spark SQL. Only its short name "avro" needs the separate spark-avro jar.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
WRITE_MODES = ("overwrite", "append")

# Hidden subfolder of the target where appends are staged and completed loads are tracked.
_LOADS = "_loads"
_INHERITS_LOADS = "_INHERITS_LOADS"
_STORED_AS_INT = re.compile(r"\b(tiny|small)int\b")
_BY_POSITION = {"positionalFieldMatching": "true"}
_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Concurrent appends share a session and must not reset each other's case sensitivity override.
_CASE_SETTING = threading.Lock()


def read_avro(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an Avro folder, inferring the schema from its files if none is given."""
    if schema is None or not _has_case_collision(schema.names):
        return spark.read.load(str(path), AVRO_FORMAT, schema)
    read_schema = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(schema)]
    )
    return spark.read.load(str(path), AVRO_FORMAT, read_schema, **_BY_POSITION).toDF(
        *schema.names
    )


def write_avro(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    *,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Overwrite a folder with ``rows``, or append them to a folder with the same columns.

    ``single_file`` shuffles the rows to one partition only after all upstream work is done.
    ``partition_by`` rebalances them, so a small partition gets one file and a skewed one is
    split across tasks. Tiny inputs, where file creation dominates the cost, use all cores.
    """
    _validate_write_mode(mode)
    if mode == "append":
        finish_swap(rows.sparkSession, path)
        _require_same_columns(rows.drop(*partition_by), path, depth=len(partition_by))
    if single_file:
        rows = rows.repartition(1)
    elif partition_by and fits_one_task(rows):
        rows = rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    elif partition_by:
        rows = rows.hint("rebalance", *partition_by)
    if _has_case_collision(rows.columns):
        options |= {
            "avroSchema": RecordSchema.of_columns(rows.dtypes).to_json(),
            **_BY_POSITION,
        }
        rows = rows.toDF(*(f"_{i}" for i in range(len(rows.columns))))
    rows.write.save(str(path), AVRO_FORMAT, mode, list(partition_by) or None, **options)


def write_and_read_back(
    rows: DataFrame, path: str, mode: str = "overwrite", *, single_file: bool = False
) -> DataFrame:
    """Write ``rows`` to a folder, then read back and return its full contents."""
    write_avro(rows, path, mode, single_file=single_file)
    return read_avro(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    write_avro(rows, path, partition_by=partition_by, partitionOverwriteMode="dynamic")


def write_with_validation(
    rows: DataFrame,
    path: str,
    validate: Callable[[], None],
    mode: str = "overwrite",
    *,
    single_file: bool = False,
) -> None:
    """Write ``rows`` to a staging folder and commit them only if ``validate`` does not raise.

    An overwritten folder is kept as a backup next to the new one, as in :func:`replace_folder`.
    """
    _validate_write_mode(mode)
    spark = rows.sparkSession
    finish_swap(spark, path)
    if mode == "append":
        _require_same_columns(rows, path)
    parent, name = Storage(spark, path).parent()
    with parent.scratch(f"{name}.draft-") as staging:
        write_avro(rows, parent.path(staging), single_file=single_file)
        validate()
        if not parent.exists(name):
            parent.rename(staging, name)
        elif mode == "append":
            parent.rename_all(
                (f"{staging}/{file}", f"{name}/{file}")
                for file in parent.names(staging)
            )
        else:
            _swap_folder(parent, name, staging)


def append_once(rows: DataFrame, path: str, load_id: str) -> None:
    """Append ``rows`` to a folder, using ``load_id`` as the idempotency key.

    Files are staged, marked as complete, and only then moved into the folder. Retrying with the
    same ID completes a load that was interrupted at any point, without duplicating data.
    """
    spark = rows.sparkSession
    if not finish_append(spark, path, load_id):
        _require_same_columns(rows, path)
        write_avro(rows, f"{path}/{_LOADS}/{load_id}", **_MARK_SUCCESS)
        finish_append(spark, path, load_id)


def finish_append(spark: SparkSession, path: str, load_id: str) -> bool:
    """Commit any remaining files of a fully staged load, and return whether such a load exists."""
    finish_swap(spark, path)
    target = Storage(spark, path)
    staging = f"{_LOADS}/{load_id}"
    if not target.exists(f"{staging}/_SUCCESS"):
        return False
    target.rename_all((f"{staging}/{name}", name) for name in target.names(staging))
    return True


def replace_folder(rows: DataFrame, path: str, *, single_file: bool = False) -> str:
    """Replace a folder with ``rows``, which may be read from that same folder.

    The new data is staged in a sibling folder and swapped in only when complete. The load history
    is preserved. Returns the path of the sibling backup folder that holds the previous data.
    """
    parent, name = Storage(rows.sparkSession, path).parent()
    with parent.scratch(f"{name}.draft-") as staging:
        write_avro(rows, parent.path(staging), single_file=single_file)
        parent.write_text("", f"{staging}/{_INHERITS_LOADS}")
        return parent.path(_swap_folder(parent, name, staging))


def finish_swap(spark: SparkSession, path: str) -> None:
    """Complete a folder swap that was interrupted after the old folder was moved to its backup."""
    parent, name = Storage(spark, path).parent()
    if parent.exists(name) or not parent.exists(f"_{name}.swap"):
        return
    swap_id = parent.read_text(f"_{name}.swap")
    incoming_dir = f"{name}.incoming-{swap_id}"
    loads_dir = f"{name}.retired-{swap_id}/{_LOADS}"
    if parent.exists(f"{incoming_dir}/{_INHERITS_LOADS}") and parent.exists(loads_dir):
        parent.rename(loads_dir, f"{incoming_dir}/{_LOADS}")
    if parent.exists(incoming_dir):
        parent.rename(incoming_dir, name)


def compact(spark: SparkSession, path: str, *, single_file: bool = False) -> str:
    """Compact the small files left by appends, and return the backup path of the originals.

    Output files are roughly Spark's advisory partition size unless ``single_file`` is set.
    """
    finish_swap(spark, path)
    rows = read_avro(spark, path)
    return replace_folder(
        rows if single_file else rows.hint("rebalance"), path, single_file=single_file
    )


def data_files(spark: SparkSession, path: str) -> list[str]:
    """List the names of the Avro files in a folder, non-recursively."""
    return [name for name in Storage(spark, path).names() if name.endswith(".avro")]


def _swap_folder(parent: Storage, name: str, staging: str) -> str:
    """Replace a folder with a fully written staging folder, and return the backup's name."""
    swap_id = uuid.uuid4().hex
    parent.rename(staging, f"{name}.incoming-{swap_id}")
    parent.write_text(swap_id, f"_{name}.swap")
    parent.rename(name, f"{name}.retired-{swap_id}")
    finish_swap(parent.spark, parent.path(name))
    return f"{name}.retired-{swap_id}"


def _validate_write_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(f"mode is one of {WRITE_MODES}: {mode!r}")


def _require_same_columns(rows: DataFrame, path: str, depth: int = 0) -> None:
    """Raise ValueError if the column names or types of ``rows`` differ from those at ``path``.

    Readers infer a folder's schema from one file and would read mismatched files as nulls.
    """
    spark = rows.sparkSession
    folder = Storage(rows.sparkSession, path)
    if depth:
        for partition in folder.names()[:1]:
            _require_same_columns(rows, folder.path(partition), depth - 1)
    elif file := folder.any_file(".avro"):
        case_conf = (
            {"spark.sql.caseSensitive": "true"}
            if _has_case_collision(rows.columns)
            else {}
        )
        with _CASE_SETTING, overridden(spark, case_conf):
            existing_dtypes = read_avro(spark, folder.path(file)).dtypes
        new_dtypes = [
            (name, _STORED_AS_INT.sub("int", dtype)) for name, dtype in rows.dtypes
        ]
        if sorted(existing_dtypes) != sorted(new_dtypes):
            raise ValueError(
                f"{path} has the columns {existing_dtypes}; cannot append {new_dtypes}"
            )


def _has_case_collision(names: Sequence[str]) -> bool:
    """Return whether any column names collide when case is ignored.

    Avro is case-sensitive and Spark is not, so such columns must be matched by position.
    """
    return len({name.lower() for name in names}) < len(names)
