"""Entry point for running all configured feeds over an inbox of whole files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.operators.conform import IS_INVALID, IS_VALID
from flatdock.operators.whole_files import parse_feed_files, select_typed_fields
from flatdock.parallel import run_together
from flatdock.sinks.avro import append_once, read_avro, write_avro
from flatdock.sources.feeds import Feed, FeedCatalog
from flatdock.storage import staged

DONE = "done"

_REJECTED = "rejected"


@dataclass(frozen=True)
class FeedFolders:
    """Output paths for a run of all feeds, under a common root."""

    root: str

    def target(self, feed_id: int) -> str:
        return f"{self.root}/feeds/{feed_id}"

    @property
    def quarantine(self) -> str:
        """Path to the rejected records of all feeds."""
        return f"{self.root}/quarantine"

    @property
    def report(self) -> str:
        """Per-file report path: ``feed_id``, ``file_id``, ``status``, ``loaded``, ``rejected``."""
        return f"{self.root}/report"


def run_feeds(
    files: DataFrame,
    catalog: FeedCatalog,
    folders: FeedFolders,
    load_id: str | None = None,
) -> DataFrame:
    """Load each runnable feed into its own Avro target, and return the report.

    A file's status is ``no_feed``, ``bad_feed``, ``no_text`` or ``done``. Each target uses its
    feed's write mode, while the quarantine and report are overwritten on every run. With a
    ``load_id``, all outputs are instead appended idempotently, exactly once per ID.

    The inbox is parsed once into a staging table partitioned by feed, so each target write reads
    only its own records.
    """
    spark = files.sparkSession
    records = with_columns(
        parse_feed_files(files, catalog.runnable),
        record_text=f"if({IS_VALID}, NULL, record_text)",
        fields=f"if({IS_VALID}, fields, NULL)",
        route=f"if({IS_VALID}, string(feed_id), '{_REJECTED}')",
    )

    def write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
        if load_id is None:
            write_avro(df, path, mode)
        else:
            append_once(df, path, load_id)

    with staged(records, "route") as records:

        def write_feed(feed: Feed) -> None:
            feed_records = select_typed_fields(
                records.filter(f"route = '{feed.feed_id}'"), feed.schema
            )
            write(feed_records, folders.target(feed.feed_id), feed.mode)

        feeds = catalog.runnable
        if load_id is not None:
            # Skip feeds with no records so streaming micro-batches do not write empty files.
            routes = {row.route for row in records.select("route").distinct().collect()}
            feeds = [feed for feed in feeds if str(feed.feed_id) in routes]
        rejected_records = records.filter(f"route = '{_REJECTED}'").drop(
            "fields", "route"
        )
        report = _build_file_report(files, records, catalog)
        shared_writes = [
            partial(write, report, folders.report),
            partial(write, rejected_records, folders.quarantine),
        ]
        run_together(
            spark, [*shared_writes, *(partial(write_feed, feed) for feed in feeds)]
        )
    return read_avro(spark, folders.report, report.schema)


def feed_totals(report: DataFrame) -> DataFrame:
    """Return the counts of processed files, loaded records and rejected records per feed."""
    total_exprs = {
        "file_count": "count(*)",
        "loaded": "sum(loaded)",
        "rejected": "sum(rejected)",
    }
    return aggregate_by(report.filter(f"status = '{DONE}'"), ["feed_id"], **total_exprs)


def _build_file_report(
    files: DataFrame, records: DataFrame, catalog: FeedCatalog
) -> DataFrame:
    is_runnable = files.feed_id.isin([feed.feed_id for feed in catalog.runnable])
    status = (
        when(is_runnable, expr(f"if(file_text IS NULL, 'no_text', '{DONE}')"))
        .when(files.feed_id.isin(list(catalog.problems)), "bad_feed")
        .otherwise("no_feed")
    )
    count_exprs = {
        "loaded": f"count_if({IS_VALID})",
        "rejected": f"count_if({IS_INVALID})",
    }
    statuses = files.select("file_id", "feed_id", status.alias("status"))
    report = statuses.join(
        aggregate_by(records, ["file_id"], **count_exprs), "file_id", "left"
    )
    fill_exprs = {
        name: f"if(status = '{DONE}', coalesce({name}, 0), NULL)"
        for name in count_exprs
    }
    return with_columns(report, **fill_exprs)
