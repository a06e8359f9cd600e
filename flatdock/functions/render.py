"""Serialize values as delimited records."""

from __future__ import annotations

from collections.abc import Iterable

from flatdock.functions.sql import Sql, literal
from flatdock.functions.tokens import CR, DELIMITER, LF, QUOTE, TWO_QUOTES


def render_token(value: Sql, column_type: str = "string") -> Sql:
    """Quote a value, escaping embedded quotes by doubling them.

    Null is written as an unquoted empty token to distinguish it from the empty string.
    """
    if column_type == "string":
        value = f"replace({value}, {QUOTE}, {TWO_QUOTES})"
    return f"coalesce(concat({QUOTE}, string({value}), {QUOTE}), '')"


def render_record(values: Iterable[tuple[Sql, str]], delimiter: str = DELIMITER) -> Sql:
    """Serialize (value, column type) pairs as a record that round-trips through tokenization."""
    tokens = ", ".join(
        render_token(value, column_type) for value, column_type in values
    )
    return f"concat_ws({literal(delimiter)}, {tokens})"


def render_literal_record(values: Iterable[str], delimiter: str = DELIMITER) -> str:
    """Serialize constant values, such as a header, to a plain string instead of an expression."""
    return delimiter.join('"' + value.replace('"', '""') + '"' for value in values)


def replace_line_breaks(text: Sql) -> Sql:
    """Replace each carriage return and line feed with a space."""
    return f"replace(replace({text}, {CR}, ' '), {LF}, ' ')"
