"""Read the manually maintained feed settings and validate them before any load runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from flatdock.functions.tokens import is_delimiter
from flatdock.schema import RecordSchema, SchemaError

MARKER_JOB = "marker"
POSITION_JOB = "position"
HEADER_JOB = "header"
JOBS = (MARKER_JOB, POSITION_JOB, HEADER_JOB)


@dataclass(frozen=True)
class Feed:
    """The validated configuration of a runnable feed."""

    feed_id: int
    job: str
    subject: str
    schema: RecordSchema
    delimiter: str
    header_marker: str | None
    trailer_marker: str | None
    head: int
    tail: int
    mode: str


@dataclass(frozen=True)
class FeedCatalog:
    """The runnable feeds, plus the validation error of each invalid feed keyed by ``feed_id``."""

    runnable: list[Feed]
    problems: dict[int, str]


def read_feeds(feed_settings: DataFrame, record_schemas: DataFrame) -> FeedCatalog:
    """Validate each feed and its schema. An invalid feed does not affect the others."""
    rows = feed_settings.join(record_schemas, "schema_id", "left").collect()
    valid_feeds, errors = [], {}
    for row in sorted(rows, key=lambda row: row.feed_id):
        try:
            valid_feeds.append(_feed_from_row(row))
        except ValueError as error:
            errors[row.feed_id] = str(error)
    return FeedCatalog(valid_feeds, errors)


def _feed_from_row(row: Row) -> Feed:
    head = row.head_rows or 0
    tail = row.tail_rows or 0
    if row.job not in JOBS:
        raise ValueError(f"Unknown job {row.job!r}")
    if not is_delimiter(row.delim):
        raise ValueError(f"Unusable delimiter {row.delim!r}")
    if head < 0 or tail < 0:
        raise ValueError(f"Negative head or tail count: {head}, {tail}")
    if row.schema_text is None:
        raise SchemaError("not_json", f"there is no text for schema {row.schema_id}")
    return Feed(
        feed_id=row.feed_id,
        job=row.job,
        subject=row.subject,
        schema=RecordSchema.parse(row.schema_text),
        delimiter=row.delim,
        header_marker=row.header_marker or None,
        trailer_marker=row.trailer_marker or None,
        head=head,
        tail=tail,
        mode="append" if row.write_mode == "append" else "overwrite",
    )
