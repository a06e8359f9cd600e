"""Incremental loads that update a target table over several runs and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatdock.functions.times import utc_day
from flatdock.plans.merges import (
    ARRIVAL_ORDER,
    apply_deliveries,
    merge_corrections,
    merge_history,
    upsert,
)
from flatdock.plans.resumable import ResumableLoad
from flatdock.queries.landing import (
    ACCOUNT,
    FRAMED_POSTS,
    MARKED_POSTS,
    parse_account_versions,
    read_archived_posts,
    file_filters_per_run,
    posts,
)
from flatdock.sinks.avro import read_avro, replace_partitions, write_avro
from flatdock.sinks.versioned import VersionedTable
from flatdock.sources.tables import read_table
from flatdock.storage import new_work_path

RUNS = 2


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the framed files with the position job, simulating an interruption and a restart.

    The first run writes the rows of a subset of the files and stops before updating the ledger.
    The restart receives all files, completes the interrupted run, and loads the remaining files.
    """
    lines = read_table(spark, data_dir, "framed_lines")
    work_dir = new_work_path(spark, "resume")
    target, ledger, quarantine = (
        f"{work_dir}/{name}" for name in ("target", "ledger", "quarantine")
    )
    position_columns = ["file_id", "record_no"]
    load = ResumableLoad(
        spark,
        FRAMED_POSTS,
        target,
        ledger,
        carry=position_columns,
        quarantine=quarantine,
    )
    load.write_rows(lines.filter(file_filters_per_run(RUNS)[0]))
    load.run(lines)
    return read_avro(spark, target)


def ingest_latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the marked files with their delivery notices, removing rows from superseded files."""
    lines = read_table(spark, data_dir, "marked_lines")
    deliveries = read_table(spark, data_dir, "deliveries")
    work_dir = new_work_path(spark, "deliveries")
    table = VersionedTable(spark, f"{work_dir}/posts")
    superseded = VersionedTable(spark, f"{work_dir}/superseded")
    for file_filter in file_filters_per_run(RUNS):
        apply_deliveries(
            table,
            superseded,
            lines.filter(file_filter),
            deliveries.filter(file_filter),
            MARKED_POSTS,
        )
    return table.read()


def merge_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert posts into the archive so that corrections replace the earlier text."""
    table = VersionedTable(spark, new_work_path(spark, "merge"))
    table.overwrite(read_archived_posts(spark, data_dir))
    return merge_corrections(
        table, posts(spark, data_dir, *ARRIVAL_ORDER), ["username", "timestamp"]
    )


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each account, handling out-of-order arrivals."""
    versions = parse_account_versions(read_table(spark, data_dir, "account_lines"))
    table = VersionedTable(spark, new_work_path(spark, "accounts"))
    for file_filter in file_filters_per_run(RUNS):
        upsert(
            table,
            versions.filter(file_filter),
            ["account_id"],
            order=["updated", *ARRIVAL_ORDER],
        )
    return table.read()


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 history of each account, handling late-arriving versions."""
    lines = read_table(spark, data_dir, "account_lines")
    table = VersionedTable(spark, new_work_path(spark, "history"))
    for file_filter in file_filters_per_run(RUNS):
        merge_history(
            table,
            parse_account_versions(lines.filter(file_filter)),
            ["account_id"],
            "updated",
        )
    value_columns = [
        name for name in ACCOUNT.names if name not in ("account_id", "updated")
    ]
    return table.read().select("account_id", "valid_from", "valid_to", *value_columns)


def reload_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the archive's daily partitions for which posts have landed."""

    def with_day_and_reload_flag(df: DataFrame, reloaded: bool) -> DataFrame:
        return df.selectExpr(
            f"{utc_day('timestamp')} AS day", "*", f"{reloaded} AS reloaded"
        )

    target = new_work_path(spark, "days")
    archive = with_day_and_reload_flag(read_archived_posts(spark, data_dir), False)
    write_avro(archive, target, partition_by=["day"])
    replace_partitions(
        with_day_and_reload_flag(posts(spark, data_dir), True), target, ["day"]
    )
    return read_avro(spark, target, archive.schema).select(archive.columns)
