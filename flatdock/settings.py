"""Performance tuning settings, read from the Spark session config. They never affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a dataset sent in full to a single task: a broadcast table or a tiny input.
BROADCAST_BYTES = Setting("spark.flatdock.broadcastBytes", 32 << 20)
# Number of low bits of the line position that vary within a block (16 gives up to 65,536 lines).
BLOCK_BITS = Setting("spark.flatdock.blockBits", 16)
# Files up to this size may be processed by a single task without splitting.
SHORT_FILE_BYTES = Setting("spark.flatdock.shortFileBytes", 4 << 20)
# Inputs up to this size need only one level of block summaries and are cheap to repartition.
SMALL_INPUT_BYTES = Setting("spark.flatdock.smallInputBytes", 1 << 30)
# Tables with up to this many files are rewritten in full, without file pruning.
SMALL_TABLE_FILES = Setting("spark.flatdock.smallTableFiles", 32)
# Maximum micro-batch size when a stored table is replayed as a stream.
BATCH_BYTES = Setting("spark.flatdock.batchBytes", 64 << 30)


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
