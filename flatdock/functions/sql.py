"""Build Spark SQL expressions as strings.

Spark parses an expression string in one call. Building a load's expressions from ``Column``
objects takes thousands of JVM calls, which a streaming job would repeat in every micro-batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

# A SQL expression string that can be used as an operand without extra parentheses.
Sql = str

# Characters that the SQL parser might read as an escape, a variable or the end of a string.
_SPECIAL_CHAR_PATTERN = re.compile(r"[\\'$\x00-\x1f]")


def literal(text: str) -> Sql:
    """Build a string literal that is safe for any text, regardless of session escape settings."""
    return (
        f"string(x'{text.encode().hex()}')"
        if _SPECIAL_CHAR_PATTERN.search(text)
        else f"'{text}'"
    )


def literals(texts: Iterable[str]) -> str:
    """Build a comma-separated list of string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, texts))


def identifier(name: str) -> Sql:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def identifiers(names: Iterable[str]) -> str:
    """Build a comma-separated list of quoted column names."""
    return ", ".join(map(identifier, names))


def any_of(conditions: Iterable[str]) -> Sql:
    return f"({' OR '.join(conditions) or 'false'})"


def case_when(cases: Iterable[tuple[str, str]], otherwise: Sql = "NULL") -> Sql:
    """Build a ``CASE WHEN`` expression from (condition, value) pairs, evaluated in order."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def bind(name: str, value: str, body: str) -> Sql:
    """Bind ``value`` to ``name`` within ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
