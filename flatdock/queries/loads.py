"""Load the line tables into Avro. Unless noted otherwise, each job returns its target table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatdock.operators.conform import IS_VALID, select_valid_records
from flatdock.operators.copies import deduplicate_keep_first
from flatdock.operators.edges import drop_first_lines
from flatdock.operators.lineage import with_lineage
from flatdock.operators.timelines import join_as_of
from flatdock.plans.gated import load_accepted_files, load_verified_batches
from flatdock.plans.jobs import run_header_job, run_marker_job, run_position_job
from flatdock.plans.layouts import HeaderLayout, NamedHeaderLayout
from flatdock.plans.quarantine import locate_bad_lines, replay_quarantine
from flatdock.queries.landing import (
    ACCOUNT,
    ACCOUNT_LINES,
    FRAMED_POSTS,
    HEAD,
    HEADED_POSTS,
    MARKED_POSTS,
    POST,
    TAIL,
    parse_account_versions,
    read_archived_posts,
    read_all_line_tables,
    posts,
    union_tables,
)
from flatdock.schema import RecordSchema
from flatdock.sinks.avro import (
    compact,
    data_files,
    read_avro,
    write_and_read_back,
    write_avro,
)
from flatdock.sources.tables import read_table, table_path
from flatdock.storage import staged, new_work_path

MAX_BAD_PERCENT = 5


def ingest_marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the marker job: drop header and trailer lines by prefix and quarantine bad lines."""
    return _run_load_job(run_marker_job, spark, data_dir, "marked_lines", POST)


def ingest_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the position job: drop two header records, one trailer and extra leading columns."""
    return _run_load_job(
        run_position_job, spark, data_dir, "framed_lines", POST, head=HEAD, tail=TAIL
    )


def ingest_trimmed_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the position job: drop one header record and extra trailing columns."""
    return _run_load_job(
        run_position_job, spark, data_dir, "headed_lines", POST, head=1, keep="left"
    )


def ingest_untrimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the position job untrimmed, using a schema with all six types and nullable fields."""
    return _run_load_job(run_position_job, spark, data_dir, "account_lines", ACCOUNT)


def ingest_headed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the header job: skip each file's first line and pad short rows with nulls."""
    source = table_path(data_dir, "headed_lines")
    target = new_work_path(spark, "headed")
    return run_header_job(spark, [source], POST, target, source_format="lines")


def ingest_marked_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the marker job in append mode against a target seeded with the archived posts."""
    folder = new_work_path(spark, "append")
    write_avro(read_archived_posts(spark, data_dir), f"{folder}/target")
    return _run_load_job(
        run_marker_job, spark, data_dir, "marked_lines", POST, folder, mode="append"
    )


def ingest_marked_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the marker job as an all-or-nothing load per file and return each file's load status."""
    lines = read_table(spark, data_dir, "marked_lines")
    file_results = load_accepted_files(
        lines, MARKED_POSTS, new_work_path(spark, "strict")
    )
    return file_results.selectExpr(
        "file_id",
        "if(accepted, 'loaded', 'failed') AS status",
        "rows_loaded",
        "first_bad_pos",
        "first_reason AS reason",
    )


def ingest_headed_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the header job, rejecting and recording any file with a column count or type mismatch."""
    folder = new_work_path(spark, "strict")
    load_accepted_files(
        drop_first_lines(read_table(spark, data_dir, "headed_lines")),
        HeaderLayout(POST, strict=True),
        f"{folder}/target",
        "file_id",
        refusals=f"{folder}/refusals",
    )
    return read_avro(spark, f"{folder}/target")


def reject_rate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load account files with at most 5% bad lines and return each file's validation result."""
    folder = new_work_path(spark, "gate")
    file_results = load_accepted_files(
        read_table(spark, data_dir, "account_lines"),
        ACCOUNT_LINES,
        f"{folder}/target",
        max_bad_percent=MAX_BAD_PERCENT,
        quarantine=f"{folder}/quarantine",
    )
    return file_results.select(
        "file_id", "line_count", "bad_lines", "accepted", "rows_loaded"
    )


def ingest_verified_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the batches whose data line count matches the count in their trailer."""
    lines = read_table(spark, data_dir, "marked_lines")
    folder = new_work_path(spark, "verified")
    load_verified_batches(
        lines, POST, f"{folder}/target", quarantine=f"{folder}/quarantine"
    )
    return read_avro(spark, f"{folder}/target")


def ingest_all_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union marked, framed and headed posts into one target, tagged with source table and file."""
    line_tables = read_all_line_tables(spark, data_dir)
    parsed_tables = {
        "marked_lines": MARKED_POSTS.parse(line_tables["marked_lines"]),
        "framed_lines": FRAMED_POSTS.parse(line_tables["framed_lines"]),
        "headed_lines": HEADED_POSTS.parse(
            drop_first_lines(line_tables["headed_lines"])
        ),
    }
    all_posts = union_tables(
        {
            name: select_valid_records(df, "file_id")
            for name, df in parsed_tables.items()
        }
    )
    return write_and_read_back(all_posts, new_work_path(spark, "layouts"))


def ingest_by_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the header job, mapping columns by name to handle reordered and missing columns."""
    parsed = NamedHeaderLayout(POST).parse(read_table(spark, data_dir, "headed_lines"))
    return write_and_read_back(
        select_valid_records(parsed, "file_id", "line_pos"),
        new_work_path(spark, "named"),
    )


def ingest_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load posts with lineage the marker job drops: position, batch, extra columns and sender."""
    deliveries = read_table(spark, data_dir, "deliveries")
    lines = with_lineage(read_table(spark, data_dir, "marked_lines"), deliveries)
    parsed = MARKED_POSTS.parse(lines)
    valid_posts = parsed.filter(IS_VALID).selectExpr(
        "file_id",
        "line_no",
        "record.*",
        "batch_name",
        f"slice(tokens, 1, array_size(tokens) - {POST.width}) AS dropped_tokens",
        "file_path",
        "sender",
    )
    return write_and_read_back(valid_posts, new_work_path(spark, "lineage"))


def ingest_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated posts, each with its first source position and occurrence count."""
    deduplicated = deduplicate_keep_first(posts(spark, data_dir, "file_id", "line_pos"))
    return write_and_read_back(deduplicated, new_work_path(spark, "distinct"))


def quarantine_marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the marker job's quarantine, with line numbers and reasons for senders."""
    bad_lines = locate_bad_lines(
        read_table(spark, data_dir, "marked_lines"), MARKED_POSTS
    )
    return write_and_read_back(bad_lines, new_work_path(spark, "quarantine"))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the marker job, reparse its quarantined lines left-aligned and return recovered rows."""
    folder = new_work_path(spark, "replay")
    _run_load_job(run_marker_job, spark, data_dir, "marked_lines", POST, folder)
    return replay_quarantine(spark, f"{folder}/quarantine", POST, f"{folder}/target")


def sink_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a multi-file copy of the archive; ``data_files`` is the resulting file count."""
    target = f"{new_work_path(spark, 'compact')}/target"
    num_partitions = max(spark.sparkContext.defaultParallelism, 2)
    write_avro(read_archived_posts(spark, data_dir).repartition(num_partitions), target)
    compact(spark, target, single_file=True)
    return read_avro(spark, target).withColumn(
        "data_files", lit(len(data_files(spark, target)))
    )


def _run_load_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: RecordSchema,
    folder: str | None = None,
    **options: object,
) -> DataFrame:
    """Run a job on a line table, writing to ``target`` and ``quarantine`` under ``folder``."""
    folder = folder or new_work_path(spark, table)
    sources = [table_path(data_dir, table)]
    target = f"{folder}/target"
    options |= {"source_format": "lines", "quarantine": f"{folder}/quarantine"}
    return job(spark, sources, schema, target, **options)


def enrich_posts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each post joined to its author's account version as of the post's timestamp."""
    versions = parse_account_versions(read_table(spark, data_dir, "account_lines"))
    position_cols = ("file_id", "line_pos")
    with staged(posts(spark, data_dir, *position_cols)) as parsed:
        enriched = join_as_of(
            parsed,
            versions.filter("username != ''"),
            ["username"],
            time="timestamp",
            since="updated",
            order=position_cols,
            values=["account_id", "followers", "verified", "city", "updated"],
        )
        return write_and_read_back(enriched, new_work_path(spark, "enriched"))
