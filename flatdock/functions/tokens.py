"""Split text into lines, records and tokens.

A token that starts with a double quote is quoted: it may contain delimiters and line breaks, a
doubled quote is an escaped quote, and the next unescaped quote closes it. Quotes in other tokens
are literal. Whitespace is not trimmed, and backslashes are not escapes. A record is malformed if a
quoted token is unterminated or if other text follows its closing quote.

The patterns use possessive quantifiers on groups, so they run in linear time and constant stack
space regardless of record length.
"""

from __future__ import annotations

from flatdock.functions.sql import Sql, bind, case_when, literal

DELIMITER = "|"
SIDES = ("left", "right")

QUOTE, TWO_QUOTES = literal('"'), literal('""')
LF = literal("\n")
CR = literal("\r")
CR_LF = literal("\r\n")


def is_delimiter(delimiter: str | None) -> bool:
    """Check that a delimiter is a single character other than a quote or line break."""
    return delimiter is not None and len(delimiter) == 1 and delimiter not in '"\r\n'


def delimiter_pattern(delimiter: str) -> str:
    """Escape the delimiter for use in a regex, including inside a character class."""
    if not is_delimiter(delimiter):
        raise ValueError(
            f"A delimiter is one character, no quote or line end: {delimiter!r}"
        )
    return delimiter if delimiter.isalnum() else "\\" + delimiter


def split_lines(text: Sql) -> Sql:
    """Split file contents on LF, CRLF or CR. A trailing line break does not add an empty line."""
    normalised = f"replace(replace({text}, {CR_LF}, {LF}), {CR}, {LF})"
    return bind(
        "_lines",
        f"split(if(contains({text}, {CR}), {normalised}, {text}), {LF})",
        "slice(_lines, 1, array_size(_lines) - int(element_at(_lines, -1) = ''))",
    )


def split_records(text: Sql, delimiter: str = DELIMITER) -> Sql:
    """Split file contents into records, preserving line breaks inside quoted tokens."""
    delim_re = delimiter_pattern(delimiter)
    token_re = rf'(?:"[^"]*(?:"|\z))*+[^{delim_re}\r\n]*'
    record_re = rf"(?!\z)({token_re}(?:{delim_re}{token_re})*+)(?:\r\n|\r|\n|\z)"
    records = f"regexp_extract_all({text}, {literal(record_re)}, 1)"
    return f"if(contains({text}, {QUOTE}), {records}, {split_lines(text)})"


def open_quote_patterns(delim_re: str, many: str = "*+") -> tuple[str, str]:
    """Return two regexes matching lines that end inside a quoted token.

    The first is for lines that start outside a quoted token, the second for those that start inside
    one. ``delim_re`` is the escaped delimiter, and ``many`` is the engine's zero-or-more quantifier.
    """
    quoted_re = f'(?:"[^"]{many}"){many}'
    unclosed_re = f'(?:{quoted_re}(?:[^"{delim_re}][^{delim_re}]{many})?{delim_re}){many}{quoted_re}"[^"]{many}'
    return rf"\A{unclosed_re}\z", rf'\A[^"]{many}(?:"{unclosed_re})?\z'


def split_tokens(record: Sql, delimiter: str = DELIMITER) -> Sql:
    """Split a record of any width into token values, or return null if it is malformed.

    Most records are either unquoted, or fully quoted with no embedded quotes. These take a fast
    path using a plain split, which is several times faster than the general pattern.
    """
    plain_split = f"split({record}, {literal(delimiter_pattern(delimiter))})"
    quoted_start = literal(delimiter + '"')
    has_quoted = f"startswith({record}, {QUOTE}) OR contains({record}, {quoted_start})"
    cases = [
        _split_all_quoted(record, delimiter),
        (has_quoted, _split_general(record, delimiter)),
    ]
    return case_when(cases, otherwise=plain_split)


def count_tokens(record: Sql, delimiter: str = DELIMITER) -> Sql:
    """Return the number of tokens in a record, or null if it is malformed."""
    return f"array_size({split_tokens(record, delimiter)})"


def is_enclosed(text: Sql) -> Sql:
    """Check whether the text is enclosed in a pair of quotes."""
    return f"(startswith({text}, {QUOTE}) AND endswith({text}, {QUOTE}) AND {text} != {QUOTE})"


def strip_outer_quotes(text: Sql) -> Sql:
    """Strip the outer quotes from quoted text, slicing bytes to avoid counting characters."""
    return f"string(substr(binary({text}), 2, octet_length({text}) - 2))"


def unquote(token: Sql) -> Sql:
    """Strip the outer quotes and unescape doubled quotes. Unquoted tokens are left unchanged."""
    value = f"replace({strip_outer_quotes(token)}, {TWO_QUOTES}, {QUOTE})"
    return f"if({is_enclosed(token)}, {value}, {token})"


def align_tokens(tokens: Sql, width: int | Sql, keep: str = "right") -> Sql:
    """Take the last (``keep="right"``) or first (``"left"``) ``width`` tokens; null if too few."""
    start = "1" if _keeps_left(keep) else f"-{width}"
    return (
        f"if(array_size({tokens}) >= {width}, slice({tokens}, {start}, {width}), NULL)"
    )


def field_tokens(tokens: Sql, width: int, keep: str = "right") -> list[Sql]:
    """Like :func:`align_tokens`, but return one expression per token; missing tokens are null."""
    start = 1 if _keeps_left(keep) else -width
    return [f"try_element_at({tokens}, {start + offset})" for offset in range(width)]


def _split_all_quoted(record: Sql, delimiter: str) -> tuple[str, Sql]:
    """Build the (condition, tokens) fast path for fully quoted records with no embedded quotes.

    Splitting such a record on quotes yields alternating values and delimiters. The condition
    checks that re-serializing the values reproduces the record.
    """
    inner = strip_outer_quotes(record)
    separator = literal(f'"{delimiter}"')
    parts = f"split(if({is_enclosed(record)}, {inner}, NULL), {QUOTE})"
    values = f"array_remove({parts}, {literal(delimiter)})"
    # Referencing the values twice in the condition triggers Spark's subexpression elimination,
    # so they are computed once and reused for the result.
    return (
        f"{values} IS NOT NULL AND concat_ws({separator}, {values}) = {inner}",
        values,
    )


def _split_general(record: Sql, delimiter: str) -> Sql:
    delim_re = delimiter_pattern(delimiter)
    # Matching consecutive quoted segments avoids a special case for doubled quotes. A malformed
    # token matches only as a single quote character, which is never a valid token.
    token_re = f'{delim_re}((?:"[^"]*")++(?![^{delim_re}])|"|[^{delim_re}]*)'
    values = f"transform(_raw, _token -> {unquote('_token')})"
    return bind(
        "_raw",
        f"regexp_extract_all(concat({literal(delimiter)}, {record}), {literal(token_re)}, 1)",
        f"if(array_contains(_raw, {QUOTE}), NULL, {values})",
    )


def _keeps_left(keep: str) -> bool:
    if keep not in SIDES:
        raise ValueError(f"keep is one of {SIDES}: {keep!r}")
    return keep == "left"
