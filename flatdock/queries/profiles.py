"""Profile the raw files and infer their schemas and load settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatdock.discovery.delimiters import detect_delimiters
from flatdock.discovery.feed_settings import propose_settings
from flatdock.discovery.field_types import propose_fields, to_record_schema
from flatdock.discovery.routing import route_files, train_router
from flatdock.functions.markers import has_marker
from flatdock.operators.columns import with_columns
from flatdock.operators.records import assemble_records
from flatdock.quality.profiles import (
    count_widths,
    estimate_cardinality,
    find_heavy_hitters,
    length_quantiles,
    profile_fields,
    sample_lines,
    top_failing_tokens,
)
from flatdock.queries.landing import (
    ACCOUNT,
    read_account_tokens,
    read_all_line_tables,
    posts,
    union_tables,
)
from flatdock.sources.tables import read_table
from flatdock.storage import Storage, new_work_path


def record_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and files by line table and token count to reveal inconsistent widths."""
    tables = read_all_line_tables(spark, data_dir)
    framed_records = assemble_records(tables["framed_lines"]).filter("runaway IS NULL")
    tables["framed_lines"] = framed_records.withColumnRenamed("record_text", "line")
    records = union_tables(
        {name: df.select("file_id", "line") for name, df in tables.items()}
    )
    return count_widths(records, "source_table")


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each account field: empty tokens, failed casts, maximum length and numeric range."""
    return profile_fields(read_account_tokens(spark, data_dir), ACCOUNT)


def cast_failure_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tokens that fail to cast for each account field."""
    return top_failing_tokens(read_account_tokens(spark, data_dir), ACCOUNT, limit=10)


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each account field to help choose keys before loading."""
    return estimate_cardinality(read_account_tokens(spark, data_dir), ACCOUNT)


def approx_line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line length quantiles per table to set size limits and detect oversized records."""
    lines = union_tables(read_all_line_tables(spark, data_dir))
    return length_quantiles(lines, "source_table", permilles=[500, 900, 990, 999])


def approx_heavy_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames with at least 0.5% of all posts, which would cause data skew in a merge."""
    heavy_hitters = find_heavy_hitters(
        posts(spark, data_dir), "username", min_permille=5
    )
    return heavy_hitters.toDF("username", "posts_estimate", "total_posts")


def sample_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each marked file with a reproducible random sample of five data lines."""
    data_lines = read_table(spark, data_dir, "marked_lines").filter(
        f"NOT {has_marker('line')}"
    )
    return sample_lines(data_lines, size=5).withColumnRenamed(
        "file_lines", "data_lines"
    )


def infer_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field types from the account lines alone and write them as an Avro schema file."""
    inferred_fields = propose_fields(read_account_tokens(spark, data_dir))
    schema = to_record_schema(inferred_fields)
    if schema.fields:
        Storage(spark, new_work_path(spark, "schema")).write_text(
            schema.to_json(), "proposed.avsc"
        )
    return inferred_fields


def detect_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each inbox file's delimiter and most common token count from its contents."""
    return detect_delimiters(read_table(spark, data_dir, "inbox_files"))


def infer_feed_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each inbox file's job type, markers, counts and schema from its contents.

    Use the result as draft settings for files with no feed, or to validate an existing feed's.
    """
    files = read_table(spark, data_dir, "inbox_files")
    return propose_settings(files, read_table(spark, data_dir, "record_schemas"))


def learn_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that predicts a file's feed, then apply it to every inbox file.

    Routed files whose ID is a multiple of five are held out of training for evaluation.
    """
    split_expr = (
        "if(feed_id IS NULL, 'unrouted', if(file_id % 5 = 0, 'holdout', 'train'))"
    )
    files = with_columns(
        read_table(spark, data_dir, "inbox_files"), data_split=split_expr
    )
    training_files = files.filter("data_split = 'train'")
    if training_files.isEmpty():
        return files.selectExpr(
            "file_id", "data_split", "bigint(NULL) AS predicted_feed_id"
        )
    model = train_router(training_files)
    model.save(new_work_path(spark, "router"))
    return route_files(files, model).select(
        "file_id", "data_split", "predicted_feed_id"
    )
