"""Export typed tables as delimited files and read them back to verify the round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatdock.operators.conform import select_valid_records
from flatdock.plans.exports import export_by_day, export_table
from flatdock.plans.layouts import MarkerLayout, PositionLayout
from flatdock.queries.landing import HEAD, TAIL, read_archived_posts
from flatdock.sources.tables import read_table
from flatdock.sources.text import read_lines
from flatdock.sources.text_records import read_records
from flatdock.storage import new_work_path


def export_marked_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as one framed file per day and return the records read back."""
    output_dir = new_work_path(spark, "export")
    export_by_day(read_archived_posts(spark, data_dir), output_dir, "timestamp")
    records = read_records(spark, [output_dir])
    file_name = "substring_index(file_id, '/', -1) AS file_name"
    return records.selectExpr(file_name, "record_no", "record_text")


def roundtrip_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a wide numeric table as marked files and reload it with the marker layout."""
    output_dir = new_work_path(spark, "lineitem")
    schema = export_table(read_table(spark, data_dir, "lineitem"), output_dir)
    return select_valid_records(
        MarkerLayout(schema).parse(read_lines(spark, [output_dir]))
    )


def roundtrip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export long multiline documents as framed files and reload them with the position layout."""
    output_dir = new_work_path(spark, "documents")
    documents = read_table(spark, data_dir, "documents")
    schema = export_table(documents, output_dir, title="documents", multiline=True)
    records = read_records(spark, [output_dir])
    return select_valid_records(
        PositionLayout(schema, head=HEAD, tail=TAIL).parse(records)
    )
