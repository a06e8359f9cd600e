"""Read the Parquet tables of a landing area, each stored as ``NAME.parquet`` in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_COLUMNS = "file_id bigint, line_pos bigint, line string"
LINE_TABLES = ("marked_lines", "framed_lines", "headed_lines", "account_lines")

# Timestamps are in UTC and stored without a time zone.
TABLE_COLUMNS = {
    **dict.fromkeys(LINE_TABLES, LINE_COLUMNS),
    "deliveries": (
        "file_id bigint, file_path string, sender string, arrived_at timestamp_ntz, "
        "replaces_file_id bigint"
    ),
    "inbox_files": (
        "file_id bigint, feed_id bigint, file_path string, arrived_at timestamp_ntz, "
        "file_text string"
    ),
    "feed_settings": (
        "feed_id bigint, feed_name string, job string, schema_id bigint, delim string, "
        "header_marker string, trailer_marker string, head_rows int, tail_rows int, "
        "write_mode string"
    ),
    "record_schemas": "schema_id bigint, subject string, version_no int, schema_text string",
    "post_archive": "username string, tweet string, epoch_s bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string, lang string",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_COLUMNS[name]).parquet(table_path(data_dir, name))


def read_line_table(spark: SparkSession, *paths: str) -> DataFrame:
    """Read lines that have already been ingested into Parquet."""
    return spark.read.schema(LINE_COLUMNS).parquet(*paths)
