"""Strict decoding of tokens into typed values.

Spark's casts are too permissive for ingestion: they accept whitespace around numbers, ``NaN``,
``1f`` and ``yes``. Each cast here is guarded, and behaves the same with and without ANSI mode.
"""

from __future__ import annotations

from flatdock.functions.sql import Sql, literal
from flatdock.schema import COLUMN_TYPES, Field

_INTEGER_PATTERN = literal(r"\A[+-]?[0-9]+\z")
_DECIMAL_PATTERN = literal(r"\A[+-]?(?>[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z")
_TRUE_PATTERN = literal(r"\A(?i)true\z")


def decode(token: Sql, avro_type: str) -> Sql:
    """Cast a token to the given Avro type, returning null if it is invalid.

    Integers must be ASCII digits with an optional sign, within the type's range. Floating-point
    numbers must be finite. A boolean is true for ``true`` (case-insensitive), and otherwise false.
    """
    if avro_type == "string":
        return token
    if avro_type == "boolean":
        return f"({token} RLIKE {_TRUE_PATTERN})"
    value = f"try_cast({token} AS {COLUMN_TYPES[avro_type]})"
    if avro_type in ("int", "long"):
        return f"if({token} RLIKE {_INTEGER_PATTERN}, {value}, NULL)"
    return f"if({token} RLIKE {_DECIMAL_PATTERN} AND {is_finite(value)}, {value}, NULL)"


def decode_field(token: Sql, field: Field) -> Sql:
    """Like :func:`decode`, but an empty optional boolean decodes to null instead of false."""
    if field.optional and field.type == "boolean":
        token = empty_as_null(token)
    return decode(token, field.type)


def is_decode_failure(token: Sql, value: Sql, optional: bool | Sql) -> Sql:
    """Check whether a non-null ``token`` decoded to null, ignoring empty optional fields."""
    return f"({value} IS NULL AND {token} IS NOT NULL AND NOT ({optional} AND {token} = ''))"


def empty_as_null(token: Sql) -> Sql:
    return f"if({token} != '', {token}, NULL)"


def is_finite(number: Sql) -> Sql:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return f"(abs({number}) < double('Infinity'))"
