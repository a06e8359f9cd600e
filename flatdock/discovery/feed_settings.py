"""Infer the feed settings needed to load an unknown file.

Each record is reduced to its *shape*, a string of token type codes: ``D|ann|hi|1740787200`` has
the shape ``sssi``. Each schema becomes a regex over shapes. The schema matching the most tokens is
selected, and the records before and after the data are treated as the file's header and trailer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flatdock.discovery.catalog import validate_schemas
from flatdock.discovery.delimiters import (
    CANDIDATE_DELIMITERS,
    detect_delimiter_expr,
    detect_delimiters,
)
from flatdock.discovery.field_types import EMPTY, COMPATIBLE_KINDS, TEXT, classify_token
from flatdock.functions.sql import case_when, literal
from flatdock.functions.tokens import DELIMITER, split_records, split_tokens
from flatdock.operators.columns import aggregate_by, with_columns, with_pushdown_barrier
from flatdock.operators.lookup import join_lookup
from flatdock.operators.whole_files import (
    split_by_row_delimiter,
    split_files_by_size,
    distribute_long_files,
)
from flatdock.sources.feeds import HEADER_JOB, MARKER_JOB, POSITION_JOB
from flatdock.storage import checkpoint

# Record type tag: a short first token of capitals or comment characters, e.g. H, "T", HDR or #.
_TYPE_TAG = literal(r'\A\x{FEFF}?("?[A-Z#*%]{1,3}"?[|,;\t])')
_NUMBER_KINDS = COMPATIBLE_KINDS["double"]
_EXPECTED_KINDS = {**COMPATIBLE_KINDS, "float": _NUMBER_KINDS, "string": TEXT + EMPTY}

_JOB_TYPE_EXPR = f"""CASE
    WHEN schema_id IS NULL THEN NULL
    WHEN keep = 'left' THEN '{HEADER_JOB}'
    WHEN head_tag IS NOT NULL OR head = 0 AND tail_tag IS NOT NULL THEN '{MARKER_JOB}'
    WHEN head = 1 AND tail = 0 AND surplus = 0 THEN '{HEADER_JOB}'
    ELSE '{POSITION_JOB}'
END"""


def propose_settings(files: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return one row of proposed settings per file, using the feed settings columns.

    The ratio of ``fitting_records`` to ``record_count`` shows how well the schema matches. ``job``
    and ``schema_id`` are null if the file has no text or no valid schema matches any record.
    """
    shapes = checkpoint(_summarise_record_shapes(files))
    layouts = with_columns(
        _detect_headers_and_trailers(shapes, _select_best_schemas(shapes, schemas)),
        job=_JOB_TYPE_EXPR,
    )
    return (
        files.select("file_id")
        .join(layouts, "file_id", "left")
        .selectExpr(
            "file_id",
            "job",
            "schema_id",
            "delim",
            f"if(job = '{MARKER_JOB}', head_tag, NULL) AS header_marker",
            f"if(job = '{MARKER_JOB}', tail_tag, NULL) AS trailer_marker",
            f"if(job = '{POSITION_JOB}', int(head), NULL) AS head_rows",
            f"if(job = '{POSITION_JOB}', int(tail), NULL) AS tail_rows",
            "coalesce(record_count, 0) AS record_count",
            "coalesce(fitting_records, 0) AS fitting_records",
        )
    )


def _summarise_record_shapes(files: DataFrame) -> DataFrame:
    """Return the record count and first and last record numbers per file, shape and type tag."""
    small_files, large_files = split_files_by_size(files.select("file_id", "file_text"))
    small_files = with_pushdown_barrier(
        small_files, "delim", detect_delimiter_expr("file_text")
    )
    large_files = large_files.join(
        detect_delimiters(large_files).select("file_id", "delim"), "file_id"
    )
    split_expr = split_by_row_delimiter(
        CANDIDATE_DELIMITERS, split_records, "file_text"
    )
    records = distribute_long_files(
        *(df.fillna(DELIMITER, "delim") for df in (small_files, large_files)),
        split_expr,
    )
    tokens = split_by_row_delimiter(CANDIDATE_DELIMITERS, split_tokens, "record_text")
    record_shapes = with_columns(
        records,
        shape=f"array_join(transform({tokens}, _value -> {classify_token('_value')}), '')",
        tag=f"nullif(regexp_extract(record_text, {_TYPE_TAG}, 1), '')",
    )
    return aggregate_by(
        record_shapes,
        ["file_id", "delim", "shape", "tag"],
        records="count(*)",
        first_no="min(record_no)",
        last_no="max(record_no)",
    )


def _build_schema_patterns(schemas: DataFrame) -> DataFrame:
    """Return the field count (``fields``) and shape regex (``pattern``) of each valid schema."""
    cases = (
        (f"_field.type = '{name}'", f"'{kinds}'")
        for name, kinds in _EXPECTED_KINDS.items()
    )
    field_pattern = (
        f"concat('[', {case_when(cases)}, if(_field.optional, '{EMPTY}', ''), ']')"
    )
    pattern = f"array_join(transform(fields, _field -> {field_pattern}), '') AS pattern"
    valid_schemas = validate_schemas(schemas).filter("fields IS NOT NULL")
    return valid_schemas.selectExpr(
        "schema_id", "array_size(fields) AS fields", pattern
    )


def _select_best_schemas(shapes: DataFrame, schemas: DataFrame) -> DataFrame:
    """Select the schema, alignment and record width that match the most tokens in each file."""
    candidates = shapes.selectExpr(
        "*", "length(shape) AS width", "explode(sequence(1, length(shape))) AS fields"
    )
    alignments = "stack(2, 'right', right(shape, fields), 'left', left(shape, fields)) AS (keep, kept)"
    matches = aggregate_by(
        join_lookup(
            candidates,
            _build_schema_patterns(schemas),
            "inner",
            keys=["fields"],
            spread="file_id",
        )
        .selectExpr("*", "width - fields AS surplus", alignments)
        .filter("kept RLIKE pattern"),
        ["file_id", "schema_id", "keep", "width", "surplus"],
        fitting_records="sum(records)",
        first_fit="min(first_no)",
        data_tag="min_by(tag, first_no)",
    )
    match_struct = (
        "struct(schema_id, keep, width, surplus, fitting_records, first_fit, data_tag)"
    )
    # Break ties by fewest extra columns, then prefer right alignment, which two of the jobs use.
    score = "struct(fitting_records * (width - surplus), -surplus, keep, -schema_id)"
    best_matches = aggregate_by(
        matches, ["file_id"], choice=f"max_by({match_struct}, {score})"
    )
    return best_matches.select("file_id", "choice.*")


def _detect_headers_and_trailers(
    shapes: DataFrame, best_matches: DataFrame
) -> DataFrame:
    """Return the header and trailer record counts and type tags of each file.

    An invalid leading or trailing record still counts as data if it has the expected width. A
    leading one must also contain a number, since a row of column names has the same width.
    """
    has_data_width = "length(shape) = width"
    first_data_no = (
        f"min(if({has_data_width} AND shape RLIKE '[{_NUMBER_KINDS}]', first_no, NULL))"
    )
    layouts = aggregate_by(
        shapes.join(best_matches, "file_id", "left"),
        [*best_matches.columns, "delim"],
        record_count="sum(records)",
        head=f"least(first_fit, {first_data_no})",
        tail=f"max(last_no) - max(if({has_data_width}, last_no, NULL))",
        first_tag="min_by(tag, first_no)",
        last_tag="max_by(tag, last_no)",
    )
    return with_columns(
        layouts,
        head_tag="if(head > 0, nullif(first_tag, data_tag), NULL)",
        tail_tag="if(tail > 0, nullif(last_tag, data_tag), NULL)",
    )
