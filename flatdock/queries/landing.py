"""Schemas, layouts and views shared by the queries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flatdock.functions.sql import Sql, literal
from flatdock.operators.conform import select_valid_records, with_tokens
from flatdock.plans.layouts import HeaderLayout, MarkerLayout, PositionLayout
from flatdock.sources.feeds import FeedCatalog, read_feeds
from flatdock.sources.schemas import load_bundled_schema
from flatdock.sources.tables import LINE_TABLES, read_table

POST = load_bundled_schema("post")
ACCOUNT = load_bundled_schema("account")

# A file typically has two header records (batch header and column names) and one trailer.
HEAD, TAIL = 2, 1

MARKED_POSTS = MarkerLayout(POST)
FRAMED_POSTS = PositionLayout(POST, head=HEAD, tail=TAIL)
HEADED_POSTS = HeaderLayout(POST)
ACCOUNT_LINES = MarkerLayout(ACCOUNT, markers=())


def posts(spark: SparkSession, data_dir: str, *passthrough_columns: str) -> DataFrame:
    return select_valid_records(
        MARKED_POSTS.parse(read_table(spark, data_dir, "marked_lines")),
        *passthrough_columns,
    )


def read_archived_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_archive").withColumnRenamed(
        "epoch_s", "timestamp"
    )


def parse_account_versions(lines: DataFrame) -> DataFrame:
    """Parse valid account lines into typed columns, followed by ``file_id`` and ``line_pos``."""
    position_columns = ("file_id", "line_pos")
    return select_valid_records(ACCOUNT_LINES.parse(lines), *position_columns).select(
        *ACCOUNT.names, *position_columns
    )


def read_account_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_tokens(read_table(spark, data_dir, "account_lines"))


def read_feed_catalog(spark: SparkSession, data_dir: str) -> FeedCatalog:
    return read_feeds(
        read_table(spark, data_dir, "feed_settings"),
        read_table(spark, data_dir, "record_schemas"),
    )


def read_all_line_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in LINE_TABLES}


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, prepending a ``source_table`` column."""
    tagged_dfs = (
        df.selectExpr(f"{literal(name)} AS source_table", "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def file_filters_per_run(num_runs: int) -> list[Sql]:
    """Return one filter per run, hashing ``file_id`` to assign each file to exactly one run."""
    return [f"(pmod(xxhash64(file_id), {num_runs}) = {run})" for run in range(num_runs)]
