"""Load messy delimited text into typed Avro tables with Spark."""

from flatdock.plans.feeds import FeedFolders, run_feeds
from flatdock.plans.jobs import (
    BadRecordError,
    run_header_job,
    run_marker_job,
    run_position_job,
)
from flatdock.schema import Field, RecordSchema, SchemaError
from flatdock.sinks.avro import read_avro, write_avro
from flatdock.sources.feeds import read_feeds

__all__ = [
    "BadRecordError",
    "FeedFolders",
    "Field",
    "RecordSchema",
    "SchemaError",
    "read_avro",
    "read_feeds",
    "run_feeds",
    "run_header_job",
    "run_marker_job",
    "run_position_job",
    "write_avro",
]
