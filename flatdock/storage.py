"""Hadoop file system utilities and helpers for the cluster's shared working directory.

This module only handles paths and small control files. Data is always read and written by Spark.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_HADOOP_PATH = "org.apache.hadoop.fs.Path"
_HIDDEN_PREFIXES = ("_", ".")
_MAX_CONCURRENT_RENAMES = 32


class Storage:
    """Wrapper around the Hadoop file system for ``root``. Names are relative to that path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/") or "/"
        self._new_path = getattr(spark._jvm, _HADOOP_PATH)
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str = "") -> str:
        return f"{self.root.rstrip('/')}/{name}" if name else self.root

    def qualified(self) -> str:
        """Return the root as a fully qualified URI."""
        return self._fs.makeQualified(self._at("")).toString()

    def parent(self) -> tuple[Storage, str]:
        """Return the root's parent directory and base name."""
        root = self._fs.makeQualified(self._at(""))
        return Storage(self.spark, root.getParent().toString()), root.getName()

    def contains(self, path: str) -> bool:
        """Return whether ``path`` is the root or one of its descendants."""
        return f"{Storage(self.spark, path).qualified()}/".startswith(
            f"{self.qualified()}/"
        )

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, directory: str = "") -> list[str]:
        """Return a directory's sorted non-hidden entries, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(directory))
        )
        return sorted(name for name in entries if not name.startswith(_HIDDEN_PREFIXES))

    def any_file(self, suffix: str) -> str | None:
        """Find a non-hidden name in the root ending in ``suffix``, without fetching all names."""
        if self.exists():
            statuses = self._fs.listStatus(self._at(""))
            for name in (status.getPath().getName() for status in statuses):
                if name.endswith(suffix) and not name.startswith(_HIDDEN_PREFIXES):
                    return name
        return None

    def matches(self) -> list[str]:
        """Expand the root as a glob pattern and return the fully qualified URIs that match."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._at("")) or ()
        ]

    def nested_names(self, directory: str) -> list[tuple[str, str]]:
        """List the (subdirectory, entry) pairs of a directory containing only subdirectories."""
        subdirs = self.names(directory)
        return [
            (subdir, name)
            for subdir in subdirs
            for name in self.names(f"{directory}/{subdir}")
        ]

    def read_text(self, name: str = "") -> str:
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def read_start(self, n_bytes: int) -> bytes:
        with closing(self._fs.open(self._at(""))) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def write_text(self, text: str, name: str = "") -> None:
        self.write_bytes(text.encode("utf-8"), name)

    def write_bytes(self, content: bytes, name: str = "") -> None:
        with closing(self._fs.create(self._at(name), True)) as stream:
            stream.write(content)

    def make_folder(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def publish_text(self, text: str, name: str) -> None:
        """Create a file atomically by renaming a temporary file, without overwriting."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        self.write_text(text, temp_name)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(
                f"Could not rename {self.path(name)} to {self.path(new_name)}"
            )

    def rename_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Run renames concurrently, since each one is a copy on an object store."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            futures = [pool.submit(self.rename, *move) for move in moves]
        for future in futures:
            future.result()

    @contextmanager
    def scratch(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary name under the root and delete it recursively on exit."""
        name = f"{prefix}{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._new_path(self.path(name))


def as_uri(qualified_path: str) -> str:
    """Percent-encode a fully qualified Hadoop path to make it a valid URI."""
    return quote(qualified_path, safe="/:@")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all machines share, as named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. A cluster must name
    one, since a machine's own disk is lost with it.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    root = tempfile.mkdtemp(prefix="flatdock-")
    spark.conf.set(CHECKPOINT_SETTING, root)
    return root


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for output that outlives the call."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it on exit."""
    shared_storage = Storage(spark, get_shared_root(spark))
    with shared_storage.scratch(f"{label}-") as name:
        yield shared_storage.path(name)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Stage ``rows`` as temporary Parquet in the shared directory for reuse across actions.

    Prefer this to caching for shuffle output: Spark still coalesces small partitions, and
    losing an executor does not force the shuffle to be recomputed.
    """
    spark = rows.sparkSession
    with scratch_folder(spark, "staged") as staging_dir:
        rows.write.parquet(staging_dir, partitionBy=list(partition_by))
        yield spark.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` across actions. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
