"""Shared schema conventions and helpers for document tables.

A document table has an integer ``doc_id``, a ``text``, and any other columns. Operators that return
documents add their results as columns, replacing any input column of the same name. All other
columns pass through, regardless of name.

Rows with the same id and text are treated as one document and get the same results. Null ids
always sort last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from flatdock.functions.sql import Sql, any_of, bind, literal
from flatdock.operators.columns import with_columns

MAX_DOC_RANK = (1 << 63) - 1

# Non-null composite key that identifies and orders documents.
DOC_KEY = {
    "doc_rank": f"coalesce(bigint(doc_id), {MAX_DOC_RANK}L)",
    "text_hash": "xxhash64(text)",
}
DOC_KEY_COLUMNS = [f"{sql} AS {name}" for name, sql in DOC_KEY.items()]

WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_WHITESPACE_PATTERN = literal(r"[\x20\x09-\x0D]+")
_LINE_END = literal("\n")


def words(text: Sql) -> Sql:
    """Split ``text`` into words on ASCII whitespace. Null gives an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {WORD_PATTERN}, 0)"


def has_word(text: Sql) -> Sql:
    return f"coalesce(ascii({text}) > 32 OR {text} RLIKE {WORD_PATTERN}, false)"


def normalise_whitespace(text: Sql) -> Sql:
    """Collapse and trim whitespace. Cheap substring checks let most texts skip the regex."""
    needs_normalising = any_of(
        f"contains({text}, {literal(space)})" for space in ("  ", *"\t\n\v\f\r")
    )
    return f"trim(if({needs_normalising}, regexp_replace({text}, {_WHITESPACE_PATTERN}, ' '), {text}))"


def lines(text: Sql) -> Sql:
    """Split ``text`` on line feeds. Null or empty text gives one empty line."""
    return f"split(coalesce({text}, ''), {_LINE_END})"


def remove_lines(text: Sql, line_numbers: Sql) -> Sql:
    """Remove the zero-based ``line_numbers`` from ``text``. A null array removes nothing."""
    kept_indices = f"array_except(sequence(0, size(all_lines) - 1), {line_numbers})"
    joined = f"array_join(transform({kept_indices}, i -> all_lines[i]), {_LINE_END})"
    return (
        f"if({line_numbers} IS NULL, {text}, {bind('all_lines', lines(text), joined)})"
    )


def digest(text: Sql) -> Sql:
    """Hash ``text`` with SHA-256, truncated to 128 bits. Null is treated as an empty string."""
    return f"unhex(left(sha2(coalesce({text}, ''), 256), 32))"


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def join_as_struct(
    df: DataFrame, lookup_df: DataFrame, keys: dict[str, Sql]
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` as one nullable struct column. Return the result and the column name.

    ``keys`` maps columns of ``lookup_df`` to non-null expressions over ``df``. These are evaluated
    before the join, so text that is only used to derive a join key is not shuffled.
    """
    struct_col = unused_column_name(df, "facts")
    key_cols = {key: unused_column_name(df, f"{key}_key") for key in keys}
    keyed = with_columns(df, **{key_cols[key]: sql for key, sql in keys.items()})
    join_condition = expr(
        " AND ".join(f"{struct_col}.{key} = {key_cols[key]}" for key in keys)
    )
    joined = keyed.join(
        lookup_df.select(struct("*").alias(struct_col)), join_condition, "left"
    )
    return joined.drop(*key_cols.values()), struct_col
