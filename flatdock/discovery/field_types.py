"""Infer a record schema from tokenized records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flatdock.functions.decode import decode
from flatdock.functions.sql import Sql, case_when, literal, literals
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.schema import Field, RecordSchema
from flatdock.storage import checkpoint

# A token's kind is a one-letter code for its narrowest compatible type.
EMPTY, BOOLEAN, INT, LONG, DOUBLE, TEXT = "ebilds"
# The kinds compatible with each type, ordered from the narrowest type to the widest.
COMPATIBLE_KINDS = {
    "boolean": BOOLEAN,
    "int": INT,
    "long": INT + LONG,
    "double": INT + LONG + DOUBLE,
}

_BOOLEAN_PATTERN = literal(r"\A(?i:true|false)\z")


def classify_token(token: Sql) -> Sql:
    in_int_range = f"try_cast({token} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1}"
    return f"""CASE
        WHEN {token} = '' THEN '{EMPTY}'
        WHEN {decode(token, "long")} IS NOT NULL THEN if({in_int_range}, '{INT}', '{LONG}')
        WHEN {decode(token, "double")} IS NOT NULL THEN '{DOUBLE}'
        WHEN {token} RLIKE {_BOOLEAN_PATTERN} THEN '{BOOLEAN}'
        ELSE '{TEXT}'
    END"""


def propose_fields(
    records: DataFrame, min_match_percent: int = 95, max_empty_percent: int = 5
) -> DataFrame:
    """Infer one field per token position from the records with the most common width.

    ``proposed_type`` is the narrowest type matching at least ``min_match_percent`` of non-empty
    tokens. A field is ``optional`` if more than ``max_empty_percent`` of its tokens are empty. All
    widths are aggregated in one pass, and the most common is selected from the result.
    """
    tokens = records.selectExpr(
        "array_size(tokens) AS width", "posexplode(tokens) AS (field_no, token)"
    )
    match_counts = {
        f"fit_{name}": f"count_if(kind IN ({literals(kinds)}))"
        for name, kinds in COMPATIBLE_KINDS.items()
    }
    field_stats = aggregate_by(
        with_columns(tokens, kind=classify_token("token")),
        ["width", "field_no"],
        records="count(*)",
        filled=f"count_if(kind != '{EMPTY}')",
        **match_counts,
    )
    field_stats = checkpoint(field_stats)
    most_common_width = field_stats.selectExpr(
        "max_by(width, struct(records, width))"
    ).scalar()

    type_checks = {
        name: f"filled > 0 AND fit_{name} * 100 >= filled * {min_match_percent}"
        for name in COMPATIBLE_KINDS
    }
    proposed_type = case_when(
        ((check, literal(name)) for name, check in type_checks.items()), "'string'"
    )
    mismatch_count = case_when(
        ((check, f"filled - fit_{name}") for name, check in type_checks.items()), "0"
    )
    return field_stats.filter(field_stats.width == most_common_width).selectExpr(
        "field_no",
        f"{proposed_type} AS proposed_type",
        f"(records - filled) * 100 > records * {max_empty_percent} AS optional",
        "filled",
        f"{mismatch_count} AS misfits",
    )


def to_record_schema(proposed_fields: DataFrame) -> RecordSchema:
    """Convert :func:`propose_fields` output to a schema with fields ``field_0``, ``field_1``, etc."""
    rows = sorted(
        proposed_fields.select("field_no", "proposed_type", "optional").collect()
    )
    return RecordSchema(
        tuple(
            Field(f"field_{i}", avro_type, optional) for i, avro_type, optional in rows
        )
    )
