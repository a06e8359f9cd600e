"""Detect and parse header and trailer records."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from flatdock.functions.sql import Sql, any_of, literal
from flatdock.functions.tokens import DELIMITER, split_tokens

# The first token of header, data and trailer records.
HEADER, DATA, TRAILER = "H", "D", "T"
# Raw line prefixes that the marker job uses to drop headers and trailers.
HEADER_MARKER, TRAILER_MARKER = '"H', '"T'
MARKERS = (HEADER_MARKER, TRAILER_MARKER)


def has_marker(line: Sql, markers: Iterable[str | None] = MARKERS) -> Sql:
    """Check whether the raw line starts with any of the markers. Empty markers are ignored."""
    return any_of(
        f"startswith({line}, {literal(marker)})" for marker in markers if marker
    )


def split_control_record(record: Sql, delimiter: str = DELIMITER) -> Sql:
    """Tokenize a candidate header or trailer, quoted or not. Return null for other records.

    A prefix check filters out data records so that they are never split.
    """
    is_candidate = has_marker(record, (HEADER, TRAILER, *MARKERS))
    return f"if({is_candidate}, {split_tokens(record, delimiter)}, NULL)"


def has_record_type(tokens: Sql, record_type: str) -> Sql:
    """Check whether the first token equals ``record_type``; false if there are no tokens."""
    return f"(get({tokens}, 0) <=> {literal(record_type)})"


def header_names(line: Sql, delimiter: str = DELIMITER) -> Sql:
    """Extract column names from a header, trimming spaces and lowercasing ASCII letters."""
    normalised = f"translate(trim(_name), '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"transform({split_tokens(line, delimiter)}, _name -> {normalised})"
