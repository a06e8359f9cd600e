"""Reusable DuckDB SQL fragments: delimited text parsing expressions and shared subqueries."""

from __future__ import annotations

from flatdock.queries.landing import ACCOUNT
from flatdock.schema import COLUMN_TYPES
from flatdock.sources.tables import LINE_TABLES

PIPE = "'|'"
MARKED = """(starts_with(line, '"H') OR starts_with(line, '"T'))"""


def _delimiter_regex(template: str, delim: str) -> str:
    """Return SQL for a regex, replacing each ``@`` in the template with the delimiter."""
    return rf"replace('{template}', '@', '\x{{' || hex(unicode({delim})) || '}}')"


def tokens(text: str = "line", delim: str = PIPE) -> str:
    """Return SQL that splits a record into a list of tokens, or null if it is malformed."""
    record_regex = _delimiter_regex('(?:(?:"(?:[^"]|"")*"|[^"@][^@]*|)@)*', delim)
    token_regex = _delimiter_regex('("(?:[^"]|"")*"|[^@]*)@', delim)
    return f"""CASE WHEN regexp_full_match({text} || {delim}, {record_regex}) THEN list_transform(
        regexp_extract_all({text} || {delim}, {token_regex}, 1),
        lambda raw: if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)) END"""


def split_into_lines(text: str) -> str:
    """Return SQL that splits a file's text into a list of lines."""
    return rf"""list_transform(
        regexp_extract_all({text}, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+'),
        lambda ended: rtrim(ended, chr(13) || chr(10)))"""


def split_into_records(text: str, delim: str = PIPE) -> str:
    """Return SQL that splits a file's text into records, allowing multiline quoted tokens."""
    token_template = (
        r'(?:"(?:[^"]|"")*(?:"(?:[^"@\r\n][^@\r\n]*)?|$)|[^"@\r\n][^@\r\n]*|)'
    )
    record_regex = _delimiter_regex(
        rf"{token_template}(?:@{token_template})*(?:\r\n|\r|\n|$)", delim
    )
    return rf"""list_transform(
        list_filter(regexp_extract_all({text}, {record_regex}), lambda ended: ended <> ''),
        lambda ended: regexp_replace(ended, '(\r\n|\r|\n)$', ''))"""


def decoded(token: str, avro_type: str = "long") -> str:
    """Return SQL that casts a token to the given Avro type, or null if the cast fails."""
    cast_expr = f"try_cast({token} AS {COLUMN_TYPES[avro_type]})"
    if avro_type in ("int", "long"):
        return (
            f"CASE WHEN regexp_full_match({token}, '[+-]?[0-9]+') THEN {cast_expr} END"
        )
    if avro_type in ("float", "double"):
        number_regex = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        is_number = (
            f"regexp_full_match({token}, '{number_regex}') AND isfinite({cast_expr})"
        )
        return f"CASE WHEN {is_number} THEN {cast_expr} END"
    return f"(lower({token}) = 'true')" if avro_type == "boolean" else token


def epoch_to_date(seconds: str) -> str:
    date_expr = f"DATE '1970-01-01' + ({seconds} // 86400)::int"
    return f"CASE WHEN {seconds} BETWEEN 0 AND 4102444799 THEN {date_expr} END"


def split(table: str) -> str:
    """Return a subquery adding tokens ``t``, ``line_no`` and ``file_lines`` to a line table."""
    return f"""(
    SELECT *, {tokens()} AS t,
        row_number() OVER (PARTITION BY file_id ORDER BY line_pos) - 1 AS line_no,
        count(*) OVER (PARTITION BY file_id) AS file_lines
    FROM {table})"""


def assembled_records(table: str, head: int = 0, tail: int = 0) -> str:
    """Return a subquery of records and tokens ``t``, trimming each file unless that empties it."""
    return f"""(
    WITH texts AS (
        SELECT file_id, string_agg(line || chr(10), '' ORDER BY line_pos) AS text
        FROM {table} GROUP BY file_id),
    lists AS (SELECT file_id, {split_into_records("text")} AS records FROM texts),
    records AS (
        SELECT file_id, len(records) AS n, unnest(range(len(records))) AS record_no,
            unnest(records) AS record_text
        FROM lists)
    SELECT *, {tokens("record_text")} AS t FROM records
    WHERE n <= {head + tail} OR record_no BETWEEN {head} AND n - {tail} - 1)"""


# Post columns, read from the last three tokens or, permissively, from the first three.
RIGHT_ALIGNED_POST_COLUMNS = (
    f"t[-3] AS username, t[-2] AS tweet, {decoded('t[-1]')} AS timestamp"
)
IS_POST = f"len(t) >= 3 AND {decoded('t[-1]')} IS NOT NULL"
LEFT_ALIGNED_POST_COLUMNS = f"nullif(t[1], '') AS username, nullif(t[2], '') AS tweet, {decoded('t[3]')} AS timestamp"

VALIDATED_MARKED_LINES = f"""(
    SELECT *, {RIGHT_ALIGNED_POST_COLUMNS},
        CASE WHEN {MARKED} THEN 'marked' WHEN t IS NULL THEN 'malformed'
            WHEN len(t) < 3 THEN 'short' WHEN timestamp IS NULL THEN 'bad_value' END AS reason
    FROM {split("marked_lines")})"""
POSTS = f"(SELECT * FROM {VALIDATED_MARKED_LINES} WHERE reason IS NULL)"
BATCHED_LINES = f"""(
    SELECT *, coalesce(t[1], '') AS kind, count(*) FILTER (t[1] = 'T') OVER (
        PARTITION BY file_id ORDER BY line_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS batch_no
    FROM {split("marked_lines")})"""
FRAMED_POSTS = f"(SELECT *, {RIGHT_ALIGNED_POST_COLUMNS} FROM {assembled_records('framed_lines', 2, 1)} WHERE {IS_POST})"
HEADED_BODY = (
    f"(SELECT * FROM {split('headed_lines')} WHERE line_no > 0 AND line <> '')"
)
HEADED_POSTS = (
    f"(SELECT *, {LEFT_ALIGNED_POST_COLUMNS} FROM {HEADED_BODY} WHERE t IS NOT NULL)"
)
HEADERS = f"""(
    SELECT file_id, list_transform(t, lambda name: translate(trim(name, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS header_names
    FROM {split("headed_lines")} WHERE line_no = 0)"""
ARCHIVE = "(SELECT username, tweet, epoch_s AS timestamp FROM post_archive)"
DISTINCT_DELIVERIES = "(SELECT DISTINCT * FROM deliveries)"
ALL_LINES = "({})".format(
    " UNION ALL ".join(
        f"SELECT '{name}' AS source_table, * FROM {name}" for name in LINE_TABLES
    )
)

ACCOUNT_COLUMNS = ", ".join(ACCOUNT.names)
_ACCOUNT_TOKENS = {
    field: f"t[{i - ACCOUNT.width}]" for i, field in enumerate(ACCOUNT.fields)
}
_ACCOUNT_FAILURES = {
    field: f"{field.name} IS NULL" + (f" AND {token} <> ''" if field.optional else "")
    for field, token in _ACCOUNT_TOKENS.items()
}
_ACCOUNT_VALUES = ", ".join(
    f"{decoded(t, f.type)} AS {f.name}" for f, t in _ACCOUNT_TOKENS.items()
)
_ACCOUNT_FAILED_FIELDS = ", ".join(
    f"if({failed}, '{f.name}', NULL)" for f, failed in _ACCOUNT_FAILURES.items()
)


def validated_accounts(records: str) -> str:
    """Return a subquery decoding tokens ``t`` as accounts with ``failed_fields`` and ``reason``."""
    return f"""(
    SELECT *, list_filter([{_ACCOUNT_FAILED_FIELDS}], lambda name: name IS NOT NULL) AS failed_fields,
        CASE WHEN t IS NULL THEN 'malformed' WHEN len(t) < 9 THEN 'short'
            WHEN len(failed_fields) > 0 THEN 'bad_value' END AS reason
    FROM (SELECT *, {_ACCOUNT_VALUES} FROM {records}))"""


VALIDATED_ACCOUNT_LINES = validated_accounts(split("account_lines"))
ACCOUNT_VERSIONS = f"(SELECT * FROM {VALIDATED_ACCOUNT_LINES} WHERE reason IS NULL)"
IS_LATEST_VERSION = """row_number() OVER (
    PARTITION BY account_id ORDER BY updated DESC, file_id DESC, line_pos DESC) = 1"""

# Unpivot account lines with at least nine tokens into one row per field.
ACCOUNT_FIELDS = "(WITH wide AS (SELECT * FROM {} WHERE len(t) >= 9) {})".format(
    VALIDATED_ACCOUNT_LINES,
    " UNION ALL ".join(
        f"""SELECT file_id, '{field.name}' AS field_name, {token} AS token,
            {_ACCOUNT_FAILURES[field]} AS failed,
            {field.name if field.numeric else "NULL"}::double AS number
        FROM wide""" for field, token in _ACCOUNT_TOKENS.items()
    ),
)
