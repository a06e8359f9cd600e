"""Schema validation and ingestion of inbox files using each feed's configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatdock.discovery.catalog import validate_schemas, list_fields
from flatdock.operators.whole_files import (
    explode_field_values,
    align_fields_by_name,
    parse_feed_files,
)
from flatdock.plans.feeds import FeedFolders, run_feeds
from flatdock.plans.references import ReferenceLoad
from flatdock.queries.landing import (
    parse_account_versions,
    read_feed_catalog,
    file_filters_per_run,
)
from flatdock.sinks.avro import write_and_read_back
from flatdock.sources.schemas import load_bundled_schema
from flatdock.sources.tables import read_table
from flatdock.storage import new_work_path


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each schema, reporting the reason and offending field for unusable ones."""
    return validate_schemas(read_table(spark, data_dir, "record_schemas")).drop(
        "fields"
    )


def schema_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of every usable schema, with nullable unions resolved."""
    return list_fields(read_table(spark, data_dir, "record_schemas"))


def ingest_configured_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed into its own target and return the status and counts of each inbox file."""
    files = read_table(spark, data_dir, "inbox_files")
    folders = FeedFolders(new_work_path(spark, "feeds"))
    return run_feeds(files, read_feed_catalog(spark, data_dir), folders).drop("feed_id")


def decode_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed values of all feeds' valid records in long format."""
    feeds = read_feed_catalog(spark, data_dir).runnable
    return explode_field_values(
        parse_feed_files(read_table(spark, data_dir, "inbox_files"), feeds), feeds
    )


def ingest_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posts of all schema versions into one target, matching fields by name."""
    feeds = [
        feed
        for feed in read_feed_catalog(spark, data_dir).runnable
        if feed.subject == "post"
    ]
    records = parse_feed_files(read_table(spark, data_dir, "inbox_files"), feeds)
    aligned = align_fields_by_name(
        records, feeds, load_bundled_schema("post_all_versions")
    )
    return write_and_read_back(aligned, new_work_path(spark, "versions"))


def hold_orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records whose referenced accounts exist, deferring orphans until theirs arrive."""
    files = read_table(spark, data_dir, "inbox_files")
    lines = read_table(spark, data_dir, "account_lines")
    feeds = [
        feed
        for feed in read_feed_catalog(spark, data_dir).runnable
        if feed.subject != "account"
    ]
    load = ReferenceLoad(
        spark, new_work_path(spark, "references"), feeds, ["account_id", "other_id"]
    )
    for file_filter in file_filters_per_run(2):
        load.run(
            files.filter(file_filter),
            parse_account_versions(lines.filter(file_filter)).select("account_id"),
        )
    return load.state()
