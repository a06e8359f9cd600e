"""Operators on whole files: one row per file, with ``file_id`` and ``file_text``.

Files from multiple feeds are parsed together, and only records from long files are shuffled. Each
feed's job, markers and schema are joined in as columns, so the query plan does not grow with the
number of feeds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flatdock import settings
from flatdock.functions.decode import (
    decode,
    decode_field,
    empty_as_null,
    is_decode_failure,
)
from flatdock.functions.sql import Sql, bind, case_when, identifier, literal
from flatdock.functions.tokens import (
    align_tokens,
    split_lines,
    split_records,
    split_tokens,
)
from flatdock.operators.columns import with_columns, with_pushdown_barrier
from flatdock.operators.conform import BAD_VALUE, IS_VALID, MALFORMED, SHORT
from flatdock.operators.edges import survives_trim
from flatdock.operators.records import explode_records
from flatdock.schema import NUMERIC_TYPES, Field, RecordSchema
from flatdock.sizes import fits_one_task
from flatdock.sources.feeds import HEADER_JOB, MARKER_JOB, POSITION_JOB, Feed
from flatdock.sources.local import create_local_df

# Schema evolution: the narrower type a field may have had in another schema version.
_NARROWER_TYPES = {"long": "int", "double": "float"}

_IS_DATA = f"""CASE job
    WHEN '{MARKER_JOB}' THEN
        (startswith(record_text, header_marker) OR startswith(record_text, trailer_marker))
        IS NOT TRUE
    WHEN '{HEADER_JOB}' THEN record_no > 0 AND record_text != ''
    ELSE {survives_trim("record_no", "file_records", "head", "tail")}
END"""


def explode_lines(files: DataFrame) -> DataFrame:
    """Return one row per physical line: ``file_id``, zero-based ``line_no`` and ``line``."""
    lines = files.selectExpr(
        "file_id", f"posexplode({split_lines('file_text')}) AS (place, line)"
    )
    return lines.selectExpr("file_id", "bigint(place) AS line_no", "line")


def distribute_records(files: DataFrame, records_expr: Sql) -> DataFrame:
    """Apply :func:`explode_records`, repartitioning the records of long files across all tasks.

    Each file is one row, so a single task splits it. Repartitioning parallelises the parsing.
    """
    short_files, long_files = split_files_by_size(files)
    if fits_one_task(files) and long_files.isEmpty():
        return explode_records(files, records_expr)
    return distribute_long_files(short_files, long_files, records_expr)


def split_files_by_size(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(short_files, long_files)``, where a short file is small enough for one task."""
    is_long = f"(octet_length(file_text) > {settings.SHORT_FILE_BYTES.get(files.sparkSession)})"
    return files.filter(f"{is_long} IS NOT TRUE"), files.filter(is_long)


def distribute_long_files(
    short_files: DataFrame, long_files: DataFrame, records_expr: Sql
) -> DataFrame:
    """Explode and union the records of both inputs, shuffling only those from long files."""
    repartitioned = explode_records(long_files, records_expr).repartition(
        "file_id", "record_no"
    )
    return explode_records(short_files, records_expr).union(repartitioned)


def split_by_row_delimiter(
    delimiters: Iterable[str], split_fn: Callable[[Sql, str], Sql], text: Sql
) -> Sql:
    """Split ``text`` on the row's ``delim``, with patterns compiled once per delimiter."""
    cases = (
        (f"delim = {literal(delim)}", split_fn(text, delim))
        for delim in sorted(set(delimiters))
    )
    return f"cast({case_when(cases)} AS array<string>)"


def parse_feed_files(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse the data records of files that have text and belong to one of ``feeds``.

    Columns: ``feed_id``, ``file_id``, ``record_no`` (index among all records in the file),
    ``record_text``, ``fields`` (tokens aligned to the schema) and ``reason`` (null for valid
    records). For the header job, empty tokens are null and some may be missing.
    """
    delimiters = [feed.delimiter for feed in feeds]
    multiline_expr = split_by_row_delimiter(delimiters, split_records, "file_text")
    records_expr = (
        f"if(job = '{POSITION_JOB}', {multiline_expr}, {split_lines('file_text')})"
    )
    leading_tokens = (
        f"transform(slice(tokens, 1, width), _token -> {empty_as_null('_token')})"
    )
    fields_expr = (
        f"if(job = '{HEADER_JOB}', {leading_tokens}, {align_tokens('tokens', 'width')})"
    )
    reason_expr = f"""CASE
        WHEN tokens IS NULL THEN '{MALFORMED}'
        WHEN job = '{HEADER_JOB}' THEN NULL
        WHEN array_size(tokens) < width THEN '{SHORT}'
        WHEN exists(numbers, _number -> {_is_invalid_number("_number")}) THEN '{BAD_VALUE}'
    END"""

    texts = files.select("feed_id", "file_id", "file_text")
    files_with_settings = texts.join(
        _build_settings_table(files.sparkSession, feeds), "feed_id"
    )
    records = distribute_records(files_with_settings, records_expr).filter(_IS_DATA)
    records = with_pushdown_barrier(
        records,
        "tokens",
        split_by_row_delimiter(delimiters, split_tokens, "record_text"),
    )
    parsed = with_columns(records, fields=fields_expr, reason=reason_expr)
    return parsed.select(
        "feed_id", "file_id", "record_no", "record_text", "fields", "reason"
    )


def select_typed_fields(
    records: DataFrame, schema: RecordSchema, *passthrough: str
) -> DataFrame:
    """Select the ``passthrough`` columns, then the typed ``fields`` of one feed's valid records."""
    columns = [
        f"{_field_value(index, field)} AS {identifier(field.name)}"
        for index, field in enumerate(schema.fields)
    ]
    return records.selectExpr(*passthrough, *columns)


def explode_field_values(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Unpivot valid records to one row per field, with each value in the column for its type."""
    field_catalog = create_local_df(
        records.sparkSession,
        (
            (feed.feed_id, index, field.name, field.type, field.optional)
            for feed in feeds
            for index, field in enumerate(feed.schema.fields)
        ),
        "feed_id bigint, place int, field_name string, type string, optional boolean",
    )

    def decode_as(*types: str) -> Sql:
        return case_when((f"type = '{name}'", decode("token", name)) for name in types)

    per_field = records.filter(IS_VALID).join(field_catalog, "feed_id")
    return with_columns(per_field, token="get(fields, place)").selectExpr(
        "file_id",
        "record_no",
        "field_name",
        f"{decode_as('string')} AS text_value",
        f"{decode_as('int', 'long')} AS long_value",
        f"{decode_as('float', 'double')} AS double_value",
        f"if(optional AND token = '', NULL, {decode_as('boolean')}) AS bool_value",
    )


def align_fields_by_name(
    records: DataFrame, feeds: Sequence[Feed], target_schema: RecordSchema
) -> DataFrame:
    """Align valid records from feeds with different schemas to ``target_schema``.

    Fields are matched by name regardless of position and must have the same or a narrower type.
    Unmatched columns are null.
    """
    columns = (
        f"{field_by_name(field, feeds)} AS {identifier(field.name)}"
        for field in target_schema.fields
    )
    return records.filter(IS_VALID).selectExpr("file_id", "record_no", *columns)


def field_by_name(target_field: Field, feeds: Sequence[Feed]) -> Sql:
    """Build SQL to read ``target_field`` by name, or null unless its type is equal or narrower."""
    compatible_types = (target_field.type, _NARROWER_TYPES.get(target_field.type))
    feed_ids_by_expr = defaultdict(list)
    for feed in feeds:
        for index, field in enumerate(feed.schema.fields):
            if field.name == target_field.name and field.type in compatible_types:
                feed_ids_by_expr[_field_value(index, field)].append(str(feed.feed_id))
    cases = (
        (f"feed_id IN ({', '.join(ids)})", expr)
        for expr, ids in feed_ids_by_expr.items()
    )
    return f"cast({case_when(cases)} AS {target_field.column_type})"


def _field_value(index: int, field: Field) -> Sql:
    return decode_field(f"get(fields, {index})", field)


def _is_invalid_number(field_spec: Sql) -> Sql:
    cases = (
        (f"{field_spec}.type = '{name}'", decode("_token", name))
        for name in NUMERIC_TYPES
    )
    return bind(
        "_token",
        f"element_at(tokens, {field_spec}.place - width)",
        is_decode_failure("_token", case_when(cases), f"{field_spec}.optional"),
    )


def _build_settings_table(spark: SparkSession, feeds: Sequence[Feed]) -> DataFrame:
    def build_row(feed: Feed) -> tuple:
        fields = enumerate(feed.schema.fields)
        numeric_fields = [
            (index, field.type, field.optional)
            for index, field in fields
            if field.numeric
        ]
        framing = (feed.header_marker, feed.trailer_marker, feed.head, feed.tail)
        return (
            feed.feed_id,
            feed.job,
            feed.delimiter,
            *framing,
            feed.schema.width,
            numeric_fields,
        )

    return create_local_df(
        spark,
        map(build_row, feeds),
        "feed_id bigint, job string, delim string, "
        "header_marker string, trailer_marker string, head int, tail int, "
        "width int, numbers array<struct<place: int, type: string, optional: boolean>>",
    )
