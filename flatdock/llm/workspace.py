"""Materialize intermediate tables in the cluster's shared storage.

Materializing a result truncates its lineage, so losing an executor only reruns its active tasks.
It also gives Spark accurate size statistics and reduces downstream joins to joins of two plain
scans, which is the plan shape that adaptive query execution needs to split skewed keys.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flatdock.settings import overridden
from flatdock.storage import scratch_folder, new_work_path

_WORKSPACE_SPARK_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding a sort, if every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Aggregations here have millions of keys, so the small first-level hash map is just overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


class Workspace:
    def __init__(self, spark: SparkSession, folder: str, label: str):
        self.spark = spark
        self._label = label
        self._paths = (f"{folder}/{index}" for index in itertools.count())

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table that is deleted when the workspace closes."""
        return self._store(df, next(self._paths))

    def publish(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that lazy results can read after the workspace closes."""
        return self._store(df, new_work_path(self.spark, self._label))

    def _store(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    with overridden(spark, _WORKSPACE_SPARK_CONF), scratch_folder(
        spark, label
    ) as folder:
        yield Workspace(spark, folder, label)
