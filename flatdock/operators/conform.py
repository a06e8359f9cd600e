"""Parse raw records into typed rows and assign a reject reason to invalid records.

A *parsed* DataFrame keeps its input columns and adds:

* ``tokens``: the record's tokens, null if it is malformed;
* ``record``: a struct of the schema's fields, null where a token is missing or fails to decode;
* ``failed_fields``: the names of the fields that failed to decode;
* ``reason``: null for a valid record, else ``malformed``, ``short``, ``long`` or ``bad_value``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from flatdock.functions.decode import decode_field, empty_as_null, is_decode_failure
from flatdock.functions.sql import Sql, any_of, case_when, identifier, literal, literals
from flatdock.functions.tokens import DELIMITER, field_tokens, split_tokens
from flatdock.operators.columns import with_columns, with_pushdown_barrier
from flatdock.schema import RecordSchema
from flatdock.storage import staged

MALFORMED = "malformed"
SHORT = "short"
LONG = "long"
BAD_VALUE = "bad_value"
REJECT_REASONS = (MALFORMED, SHORT, LONG, BAD_VALUE)

IS_VALID = "(reason IS NULL)"
IS_INVALID = f"(reason IN ({literals(REJECT_REASONS)}))"


def with_tokens(
    records: DataFrame, delimiter: str = DELIMITER, text: Sql = "line"
) -> DataFrame:
    """Split ``text`` into a ``tokens`` column."""
    return with_pushdown_barrier(records, "tokens", split_tokens(text, delimiter))


def conform(records: DataFrame, schema: RecordSchema, keep: str = "right") -> DataFrame:
    """Decode the trailing tokens (leading with ``keep="left"``) as the schema's fields.

    Extra tokens are ignored. Every field requires a token that decodes successfully.
    """
    tokens = field_tokens("tokens", schema.width, keep)
    return _parse(records, schema, tokens, (MALFORMED, SHORT, BAD_VALUE))


def conform_leniently(
    records: DataFrame,
    schema: RecordSchema,
    *,
    strict: bool = False,
    places: Sequence[Sql] | None = None,
) -> DataFrame:
    """Decode the leading tokens as the schema's fields; missing and empty tokens become null.

    By default, only malformed records are rejected. ``strict`` also rejects records whose token
    count differs from the schema or whose tokens fail to decode. ``places`` gives each field's
    1-based position in the record and defaults to schema order.
    """
    positions = places or range(1, schema.width + 1)
    tokens = [
        empty_as_null(f"try_element_at(tokens, {position})") for position in positions
    ]
    return _parse(records, schema, tokens, REJECT_REASONS if strict else (MALFORMED,))


def is_loadable(tokens: Sql, schema: RecordSchema, keep: str = "right") -> Sql:
    """Build a predicate for records :func:`conform` accepts, for plans that need no values."""
    field_token_pairs = zip(
        schema.fields, field_tokens(tokens, schema.width, keep), strict=True
    )
    failures = (
        is_decode_failure(token, decode_field(token, field), field.optional)
        for field, token in field_token_pairs
        if field.numeric
    )
    return (
        f"((array_size({tokens}) >= {schema.width} AND NOT {any_of(failures)}) IS TRUE)"
    )


def select_valid_records(parsed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` and the typed fields of valid records.

    Passthrough column names must not conflict with field names.
    """
    if passthrough_columns:
        field_names = {name.lower() for name in parsed.schema["record"].dataType.names}
        if conflicts := sorted(field_names.intersection(passthrough_columns)):
            raise ValueError(
                f"This load adds its own {', '.join(conflicts)}; rename that field"
            )
    return parsed.filter(IS_VALID).selectExpr(*passthrough_columns, "record.*")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return invalid records in their raw form, with ``failed_fields`` and ``reason``."""
    return parsed.filter(IS_INVALID).drop("tokens", "record")


@contextmanager
def parsed_once(parsed: DataFrame, text: str) -> Iterator[DataFrame]:
    """Stage ``parsed`` without ``tokens`` so that multiple actions avoid an expensive reparse.

    Valid records are stored only as typed values and invalid ones only as raw ``text``. Fields
    are stored under positional names because Spark resolves names case-insensitively.
    """
    record_type = parsed.schema["record"].dataType
    positional_ddl = ", ".join(
        f"_{i}: {field.dataType.simpleString()}" for i, field in enumerate(record_type)
    )
    storage_exprs = {
        text: f"if({IS_VALID}, NULL, {text})",
        "record": f"if({IS_VALID}, cast(record AS struct<{positional_ddl}>), NULL)",
    }
    with staged(with_columns(parsed, **storage_exprs).drop("tokens")) as stored:
        yield stored.withColumn("record", stored.record.cast(record_type))


def filter_complete_records(records: DataFrame, schema: RecordSchema) -> DataFrame:
    """Keep well-formed records that have a token for every field."""
    return records.filter(f"array_size(tokens) >= {schema.width}")


def _parse(
    records: DataFrame,
    schema: RecordSchema,
    tokens: Sequence[Sql],
    reasons: Sequence[str],
) -> DataFrame:
    """Decode one token per field and tag each record with the first of ``reasons`` that applies.

    Intermediate values use positional names because Spark resolves names case-insensitively.
    """
    values, fields, failures = [], [], {}
    for index, (field, token) in enumerate(zip(schema.fields, tokens, strict=True)):
        values.append(f"{decode_field(token, field)} AS _{index}")
        fields.append(f"_values._{index} AS {identifier(field.name)}")
        if field.numeric:
            failures[field.name] = is_decode_failure(
                token, f"_values._{index}", field.optional
            )

    reject_rules = {
        MALFORMED: "tokens IS NULL",
        SHORT: f"array_size(tokens) < {schema.width}",
        LONG: f"array_size(tokens) > {schema.width}",
        BAD_VALUE: any_of(failures.values()),
    }
    names = ", ".join(
        f"if({failed}, {literal(name)}, NULL)" for name, failed in failures.items()
    )
    # Tokens of a record rejected as short cannot be mapped to fields, so report no failed fields.
    no_field_errors = any_of(
        [
            f"NOT {reject_rules[BAD_VALUE]}",
            f"{SHORT in reasons} AND {reject_rules[SHORT]}",
        ]
    )
    failed_fields = (
        f"if({no_field_errors}, array(), array_except(array({names}), array(NULL)))"
    )
    return with_pushdown_barrier(
        records, "_values", f"struct({', '.join(values)})"
    ).selectExpr(
        "* EXCEPT (_values)",
        f"struct({', '.join(fields)}) AS record",
        f"cast({failed_fields} AS array<string>) AS failed_fields",
        f"{case_when((reject_rules[reason], literal(reason)) for reason in reasons)} AS reason",
    )
