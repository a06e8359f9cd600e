"""Enforce referential integrity by deferring records until all IDs they reference have arrived."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatdock import settings
from flatdock.functions.sql import literal
from flatdock.operators.columns import with_columns
from flatdock.operators.conform import IS_VALID
from flatdock.operators.lookup import LookupTable, join_lookup
from flatdock.operators.whole_files import (
    field_by_name,
    parse_feed_files,
    select_typed_fields,
)
from flatdock.parallel import run_together
from flatdock.plans.feeds import FeedFolders
from flatdock.schema import Field
from flatdock.sinks.avro import append_once, read_avro
from flatdock.sinks.versioned import Batch, VersionedTable
from flatdock.sources.feeds import Feed
from flatdock.storage import Storage, staged

LOADED, HELD = "loaded", "held"

_PLACE = ("file_id", "record_no")
_HELD_COLUMNS = (
    "feed_id bigint, file_id bigint, record_no bigint, fields array<string>, "
    "missing_ids array<bigint>"
)
_WRITER = "runs"


class ReferenceLoad:
    """Loads whole files from multiple feeds; files and referenced IDs may arrive in any order.

    A reference (foreign key) is an int or long field listed in ``names``; feeds without one are
    ignored. A record whose references are all null or known is appended to its feed's Avro target,
    with ``file_id`` and ``record_no`` as leading columns. Other records stay in the ``held`` table
    until their last missing ID arrives. Records rejected by their feed's job are skipped.

    Each run commits its routing decisions with a single rename before applying them, so the next
    run can complete an interrupted one and no file is ingested twice. Assumes a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feeds: Sequence[Feed],
        names: Sequence[str],
    ):
        self.spark = spark
        self.names = list(names)
        self.feeds = [
            feed for feed in feeds if any(map(self._is_reference, feed.schema.fields))
        ]
        self.folders = FeedFolders(root)
        self._storage = Storage(spark, root)
        self._held = VersionedTable(spark, f"{root}/{HELD}")

    def run(self, files: DataFrame, ids: DataFrame) -> None:
        """Ingest new ``files`` and register ``ids`` (a single column) as known reference IDs.

        Files with null text are skipped, so a later run can still ingest them.
        """
        if not self.feeds:
            return
        self._carry_out_last_run()
        ingested = self._earlier("files", "file_id")
        known_ids = self._earlier("ids", "id")
        files = join_lookup(
            files.filter("file_text IS NOT NULL"),
            ingested,
            "left_anti",
            spread="file_id",
        )
        ids = ids.toDF("id").selectExpr("bigint(id) AS id").dropna().distinct()
        records = parse_feed_files(files, self.feeds).filter(IS_VALID)
        id_exprs = ", ".join(
            field_by_name(Field(name, "long"), self.feeds) for name in self.names
        )
        references = f"sort_array(array_distinct(array_compact(array({id_exprs})))) AS missing_ids"
        records = records.selectExpr("feed_id", *_PLACE, "fields", references)

        with self._storage.scratch("draft-") as staging_dir, staged(records) as records:
            path = self._storage.path(staging_dir)
            files.select("file_id").write.parquet(f"{path}/files")
            ids.join(known_ids, "id", "left_anti").write.parquet(f"{path}/ids")
            known_ids = known_ids.union(
                self.spark.read.schema(known_ids.schema).parquet(f"{path}/ids")
            )
            self._decide(records, known_ids).write.parquet(
                f"{path}/records", partitionBy="route"
            )
            self._storage.make_folder("runs")
            self._storage.rename(
                staging_dir, f"runs/{len(self._storage.names('runs')):012d}"
            )
        self._carry_out_last_run()

    def held(self) -> DataFrame:
        """Return held records with their raw ``fields`` and ``missing_ids`` in ascending order."""
        return self._held.read(StructType.fromDDL(_HELD_COLUMNS))

    def state(self) -> DataFrame:
        """Read each record's lineage columns, ``status`` and ``missing_ids`` from storage."""
        dfs = [self.held().selectExpr(*_PLACE, f"'{HELD}' AS status", "missing_ids")]
        for feed in self.feeds:
            target = self.folders.target(feed.feed_id)
            if Storage(self.spark, target).exists():
                ddl = ", ".join(
                    f"{name} bigint" for name in _lineage_column_names(feed).values()
                )
                loaded = read_avro(self.spark, target, StructType.fromDDL(ddl))
                dfs.append(loaded.selectExpr("*", literal(LOADED), "array()"))
        return reduce(DataFrame.union, dfs)

    def _is_reference(self, field: Field) -> bool:
        return field.name in self.names and field.type in ("int", "long")

    def _earlier(self, table: str, column: str) -> DataFrame:
        paths = (
            self._storage.path(f"runs/{run}/{table}")
            for run in self._storage.names("runs")
        )
        return self.spark.read.schema(f"{column} bigint").parquet(*paths)

    def _decide(self, records: DataFrame, known_ids: DataFrame) -> DataFrame:
        """Return new records and held records with newly resolved IDs, each with its ``route``.

        Only distinct IDs are joined against ``known_ids``. If the unknown IDs can be broadcast, no
        records are shuffled; otherwise, the join is salted to spread each ID's records over tasks.
        """
        combined = with_columns(records, was_held="false").unionByName(
            with_columns(self.held(), was_held="true")
        )
        referenced_ids = combined.selectExpr("explode(missing_ids) AS id").distinct()
        unknown_ids = referenced_ids.join(known_ids, "id", "left_anti").selectExpr(
            "id", "id AS unknown"
        )
        unknown_lookup = LookupTable(unknown_ids, ["id"])
        salt_expr = f"struct(file_id, shiftright(record_no, {settings.BLOCK_BITS.get(self.spark)}))"
        unknown_columns = [f"unknown_{index}" for index in range(len(self.names))]
        for index, name in enumerate(unknown_columns):
            keyed = with_columns(combined, id=f"get(missing_ids, {index})")
            combined = unknown_lookup.join(keyed, "left", salt_expr).withColumnRenamed(
                "unknown", name
            )
        missing_ids = f"array_compact(array({', '.join(unknown_columns)}))"
        changed = combined.filter(
            f"NOT was_held OR size({missing_ids}) < size(missing_ids)"
        )
        route = f"if(size({missing_ids}) = 0, string(feed_id), '{HELD}')"
        return with_columns(changed, missing_ids=missing_ids, route=route).drop(
            "id", *unknown_columns
        )

    def _carry_out_last_run(self) -> None:
        """Apply the latest run if incomplete. The held table is updated last to mark completion."""
        runs = self._storage.names("runs")
        batch = Batch(_WRITER, len(runs) - 1)
        if batch.number <= self._held.manifest().last_batches.get(_WRITER, -1):
            return
        reader = self.spark.read.schema(
            f"{_HELD_COLUMNS}, was_held boolean, route string"
        )
        routed = reader.parquet(self._storage.path(f"runs/{runs[-1]}/records"))

        def append_feed(feed: Feed) -> None:
            lineage = (
                f"{name} AS {alias}"
                for name, alias in _lineage_column_names(feed).items()
            )
            df = select_typed_fields(
                routed.filter(f"route = '{feed.feed_id}'"), feed.schema, *lineage
            )
            append_once(df, self.folders.target(feed.feed_id), batch.load_id)

        routes = {row.route for row in routed.select("route").distinct().collect()}
        feeds_to_load = (feed for feed in self.feeds if str(feed.feed_id) in routes)
        run_together(self.spark, [partial(append_feed, feed) for feed in feeds_to_load])

        pending = routed.filter(f"route = '{HELD}'").drop("was_held", "route")
        updated_keys = routed.filter("was_held").select(*_PLACE)
        self._held.rewrite(
            updated_keys,
            lambda existing: pending.unionByName(
                existing.join(updated_keys, list(_PLACE), "left_anti")
            ),
            pending.schema,
            batch,
        )


def _lineage_column_names(feed: Feed) -> dict[str, str]:
    """Map lineage columns to output names, prefixing underscores to avoid field name collisions."""
    field_names, prefix = {name.lower() for name in feed.schema.names}, ""
    while any(prefix + name in field_names for name in _PLACE):
        prefix += "_"
    return {name: prefix + name for name in _PLACE}
