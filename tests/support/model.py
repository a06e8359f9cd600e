"""Character-by-character Python reference parser for the text format, used to verify Spark."""

import math
import string

import numpy as np


def read_records(text, delimiter="|", line_ends="\r\n"):
    """Return ``(raw_text, tokens)`` for each record; ``tokens`` is None for malformed records."""
    records, pos = [], 0
    while pos < len(text):
        start, tokens, record_valid = pos, [], True
        while True:
            token, token_valid, pos = _read_token(text, pos, delimiter + line_ends)
            tokens.append(token)
            record_valid &= token_valid
            if text[pos : pos + 1] != delimiter:
                break
            pos += 1
        records.append((text[start:pos], tokens if record_valid else None))
        pos += 2 if text[pos : pos + 2] == "\r\n" else 1
    return records


def _read_token(text, pos, terminators):
    value = ""
    quoted = text[pos : pos + 1] == '"'
    closed = False
    if quoted:
        pos += 1
        while pos < len(text) and not closed:
            if text[pos : pos + 2] == '""':
                value, pos = value + '"', pos + 2
            elif text[pos] == '"':
                closed, pos = True, pos + 1
            else:
                value, pos = value + text[pos], pos + 1
    unquoted_start = pos
    while pos < len(text) and text[pos] not in terminators:
        pos += 1
    return (
        value + text[unquoted_start:pos],
        not quoted or (closed and unquoted_start == pos),
        pos,
    )


def tokenize_record(record, delimiter="|"):
    return read_records(record, delimiter, line_ends="")[0][1] if record else [""]


def split_into_lines(text):
    return [line.decode() for line in text.encode().splitlines()]


def records_from_lines(lines, delimiter="|"):
    """Assemble one file's lines into records and return the raw text of each."""
    records = read_records("".join(line + "\n" for line in lines), delimiter)
    return [text.removesuffix("\n") for text, _ in records]


def decode(token, avro_type):
    if avro_type == "string":
        return token
    if avro_type == "boolean":
        return token.isascii() and token.lower() == "true"
    is_integer = avro_type in ("int", "long")
    if not set(token) <= set(string.digits + ("+-" if is_integer else "+-.eE")):
        return None
    try:
        value = int(token) if is_integer else float(token)
    except ValueError:
        return None
    if is_integer:
        bound = 2 ** (31 if avro_type == "int" else 63)
        return value if -bound <= value < bound else None
    if avro_type == "float":
        with np.errstate(over="ignore"):
            value = float(np.float32(value))
    return value if math.isfinite(value) else None


def trim(items, head, tail):
    return items[head : len(items) - tail] if len(items) > head + tail else items
