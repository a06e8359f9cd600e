"""A versioned Parquet table with atomic, copy-on-write updates.

Each update writes new data files, then commits a manifest of the new version's files with a single
rename. Only files that contain an affected key are rewritten. Previous versions are never
removed; :meth:`VersionedTable.unused_files` lists the files a retention job may delete.
Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from flatdock import settings
from flatdock.functions.sql import identifier, identifiers
from flatdock.operators.lookup import join_lookup
from flatdock.storage import Storage

# The name of a row's data file. Used as a salt, it distributes even identical rows.
DATA_FILE = "_metadata.file_name"


@dataclass(frozen=True)
class Batch:
    """A numbered unit of work from one writer, such as a streaming micro-batch."""

    writer: str
    number: int

    @property
    def load_id(self) -> str:
        return f"{self.writer}-{self.number}"


@dataclass(frozen=True)
class Manifest:
    version: int = 0
    schema: dict | None = None
    files: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A table stored in a folder, with files under ``data`` and manifests under ``versions``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._storage = Storage(spark, path)

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty one with version 0 before the first write."""
        manifest_files = self._storage.names("versions")
        if not manifest_files:
            return Manifest()
        return Manifest(
            **json.loads(self._storage.read_text(f"versions/{manifest_files[-1]}"))
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current version. If ``schema`` is given, an unwritten table reads as empty."""
        current = self.manifest()
        if schema is None and current.schema is None:
            raise FileNotFoundError(
                f"No table has been written to {self._storage.root}"
            )
        return self._scan(current.files, schema or StructType.fromJson(current.schema))

    def overwrite(self, df: DataFrame) -> None:
        """Commit a new version containing only the rows of ``df``."""
        self._publish(self.manifest(), [], df, None)

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        schema: StructType,
        batch: Batch | None = None,
    ) -> str | None:
        """Rewrite the files containing any key in ``keys_df`` by applying ``transform`` to them.

        The files are read in full using ``schema``, so ``transform`` must preserve rows with
        other keys. Returns the name of the new data folder, or None if ``batch`` was skipped
        because it had already been applied.
        """
        current = self.manifest()
        if batch and batch.number <= current.last_batches.get(batch.writer, -1):
            return None
        affected = self._files_holding(keys_df, current.files, schema)
        unaffected = sorted(set(current.files) - set(affected))
        return self._publish(
            current, unaffected, transform(self._scan(affected, schema)), batch
        )

    def unused_files(self) -> list[str]:
        """List the data files that belong only to previous versions or failed writes."""
        all_files = {
            f"data/{folder}/{name}"
            for folder, name in self._storage.nested_names("data")
        }
        return [
            self._storage.path(name)
            for name in sorted(all_files - set(self.manifest().files))
        ]

    def _files_holding(
        self, keys_df: DataFrame, files: list[str], schema: StructType
    ) -> list[str]:
        """Prune ``files`` to those that may contain a key in ``keys_df``.

        Keys are matched by hash, which is compact and null-safe; a collision only causes extra
        files to be rewritten. For an integer key, a min/max filter lets Parquet skip files that
        are out of range.
        """
        if len(files) <= settings.SMALL_TABLE_FILES.get(self.spark):
            return files
        key_hash = f"xxhash64({identifiers(keys_df.columns)}) AS key_hash"
        hashes_df = keys_df.selectExpr(key_hash).distinct()
        df = self._scan(files, schema)
        first_key = identifier(keys_df.columns[0])
        if isinstance(keys_df.schema[0].dataType, IntegralType):
            min_key, max_key = keys_df.selectExpr(
                f"min({first_key})", f"max({first_key})"
            ).first()
            df = df.filter(
                df[first_key].between(min_key, max_key) | df[first_key].isNull()
            )
        df = df.selectExpr(key_hash, f"{DATA_FILE} AS name")
        matched_df = join_lookup(
            df, hashes_df, "left_semi", keys=["key_hash"], spread="name"
        )
        matched_names = {
            row.name for row in matched_df.select("name").distinct().collect()
        }
        return [path for path in files if basename(path) in matched_names]

    def _publish(
        self,
        current: Manifest,
        retained_files: list[str],
        df: DataFrame,
        batch: Batch | None,
    ) -> str:
        folder = uuid.uuid4().hex
        df.write.parquet(self._storage.path(f"data/{folder}"))
        new_manifest = Manifest(
            version=current.version + 1,
            schema=df.schema.jsonValue(),
            files=retained_files + self._files_in(folder),
            last_batches=current.last_batches
            | ({batch.writer: batch.number} if batch else {}),
        )
        manifest_path = f"versions/{new_manifest.version:012d}.json"
        self._storage.publish_text(json.dumps(asdict(new_manifest)), manifest_path)
        return folder

    def _files_in(self, folder: str) -> list[str]:
        return [
            f"data/{folder}/{name}" for name in self._storage.names(f"data/{folder}")
        ]

    def _scan(self, files: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._storage.path, files))
