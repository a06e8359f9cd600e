"""Tests for column expressions against a character-level reference model, using synthetic text."""

from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatdock import Field, RecordSchema
from flatdock.functions.decode import decode, decode_field
from flatdock.functions.markers import has_marker, header_names
from flatdock.functions.render import render_record
from flatdock.functions.sql import identifier, literal
from flatdock.functions.times import utc_day
from flatdock.functions.tokens import (
    align_tokens,
    count_tokens,
    split_lines,
    split_records,
    split_tokens,
)
from flatdock.operators.conform import is_loadable
from flatdock.schema import COLUMN_TYPES
from flatdock.sources.local import create_local_df
from tests.support import model
from tests.support.frames import evaluate
from tests.support.odd_tables import (
    BOOLEAN_TOKENS,
    DECIMAL_TOKENS,
    INVALID_NUMBER_TOKENS,
    INTEGER_TOKENS,
)
from tests.support.sessions import create_session_with_conf

DELIMITERS = [
    "|",
    "\t",
    " ",
    "\\",
    "^",
    "]",
    "-",
    ".",
    "&",
    "d",
    "1",
    "§",
    "é",
    "😀",
    "\x01",
]
DELIMITERS += ["'", "$"]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize("delimiter", DELIMITERS)
def test_split_tokens_matches_reference_on_all_short_records(spark, delimiter):
    def split_and_count(text):
        return (
            f"struct({split_tokens(text, delimiter)}, {count_tokens(text, delimiter)})"
        )

    texts = generate_all_strings(f'a"{delimiter}\n', 7 if delimiter == "|" else 5)
    for text, (tokens, count) in evaluate(spark, split_and_count, texts).items():
        assert tokens == model.tokenize_record(text, delimiter), text
        assert count == (tokens and len(tokens)), text


@pytest.mark.parametrize("delimiter", DELIMITERS)
def test_split_records_matches_reference_on_all_short_files(spark, delimiter):
    texts = generate_all_strings(f'a"{delimiter}\r\n', 6 if delimiter == "|" else 4)
    for text, records in evaluate(
        spark, lambda column: split_records(column, delimiter), texts
    ).items():
        assert records == [raw for raw, _ in model.read_records(text, delimiter)], text


def test_split_fast_path_handles_embedded_quotes_and_delimiters(spark):
    texts = [
        f'"{text}"'
        for text in (*generate_all_strings('"|', 13), *generate_all_strings('a"|', 8))
    ]
    assert evaluate(spark, split_tokens, texts) == {
        text: model.tokenize_record(text) for text in texts
    }


@pytest.mark.parametrize("escaped_literals", [False, True])
def test_sql_literals_and_identifiers_are_escaped(spark, escaped_literals):
    session = create_session_with_conf(
        spark, {"spark.sql.parser.escapedStringLiterals": escaped_literals}
    )
    texts = [
        "",
        "a",
        "'",
        "\\",
        "\\'",
        "${spark.app.name}",
        "\x00\n",
        '"',
        "é😀",
        "--",
        "/*",
    ]
    assert list(session.range(1).selectExpr(*map(literal, texts)).first()) == texts
    assert session.range(1).selectExpr(f"1 AS {identifier('a.`b` c')}").columns == [
        "a.`b` c"
    ]


def test_only_lf_and_cr_end_a_line(spark):
    texts = generate_all_strings('"\r\n\x85\u2028\x0b', 4)
    assert evaluate(spark, split_lines, texts) == {
        text: model.split_into_lines(text) for text in texts
    }
    assert evaluate(spark, split_lines, [None]) == {None: None}


def test_splitting_handles_very_long_and_wide_records(spark):
    texts = ['"' + 'ab""|\n' * 100_000 + '"', '"a|"|b|' * 50_000, '"' + '""' * 200_000]
    assert evaluate(spark, split_tokens, texts) == {
        text: model.tokenize_record(text) for text in texts
    }
    assert evaluate(spark, split_records, texts) == {text: [text] for text in texts}


@pytest.mark.parametrize("delimiter", ["", "||", '"', "\n", "\r"])
def test_invalid_delimiter_is_rejected(delimiter):
    with pytest.raises(ValueError, match="delimiter"):
        split_tokens("line", delimiter)


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text(), st.text('"|\\\r\n a'), st.none() | st.text()), min_size=20
    )
)
def test_render_and_split_round_trip(spark, rows):
    df = create_local_df(spark, rows, "a string, b string, c string")
    token_rows = df.selectExpr(split_tokens(render_record(df.dtypes))).collect()
    assert [tokens for (tokens,) in token_rows] == [[a, b, c or ""] for a, b, c in rows]


@pytest.mark.parametrize("avro_type", COLUMN_TYPES)
def test_decode_matches_reference(either_spark, avro_type):
    tokens = [
        *INTEGER_TOKENS,
        *DECIMAL_TOKENS,
        *INVALID_NUMBER_TOKENS,
        *BOOLEAN_TOKENS,
        *generate_all_strings("1+-.e ", 4),
        "7\n",
        "true\n",
    ]
    tokens += ["-2147483648", "-2147483649", "0" * 40 + "1"]
    tokens += ["Infinity", "1d", "3.4028235e38", "1_0"]
    expected = {token: model.decode(token, avro_type) for token in tokens}
    assert (
        evaluate(either_spark, lambda token: decode(token, avro_type), tokens)
        == expected
    )


def test_empty_token_is_null_in_optional_non_string_fields(spark):
    def decode_all_types(token):
        values = (
            decode_field(token, Field("a", avro_type, True))
            for avro_type in COLUMN_TYPES
        )
        return f"struct({', '.join(values)})"

    assert evaluate(spark, decode_all_types, [""])[""] == (
        "",
        None,
        None,
        None,
        None,
        None,
    )


@pytest.mark.parametrize("keep", ["left", "right"])
@pytest.mark.parametrize("delimiter", ["|", "-", "."])
def test_is_loadable_matches_reference_validation(spark, keep, delimiter):
    def is_valid(tokens):
        if tokens is None or len(tokens) < 3:
            return False
        a, _, c = tokens[:3] if keep == "left" else tokens[-3:]
        return None not in (model.decode(a or "0", "float"), model.decode(c, "int"))

    def is_loadable_expr(text):
        return is_loadable(split_tokens(text, delimiter), schema, keep)

    schema = RecordSchema(
        (Field("a", "float", True), Field("b", "string"), Field("c", "int"))
    )
    texts = [
        *generate_all_strings(f'1a"{delimiter}', 7),
        f"1{delimiter}{delimiter}{2**31}",
    ]
    expected = {
        text: is_valid(model.tokenize_record(text, delimiter)) for text in texts
    }
    assert evaluate(spark, is_loadable_expr, texts) == expected


def test_align_tokens_keeps_leftmost_or_rightmost_tokens(spark):
    def align_left_and_right(text):
        left, right = (
            align_tokens(split_tokens(text), 2, keep) for keep in ("left", "right")
        )
        return f"array({left}, {right})"

    assert evaluate(spark, align_left_and_right, ["a|b|c", "a"]) == {
        "a|b|c": [["a", "b"], ["b", "c"]],
        "a": [None, None],
    }


def test_markers_are_raw_case_sensitive_prefixes(spark):
    expected = {'"H"|a': True, '"Tom"|a': True}
    expected |= dict.fromkeys(["H|a", ' "H"', '"h"', ""], False)
    assert evaluate(spark, has_marker, expected) == expected
    assert evaluate(spark, lambda line: has_marker(line, ["", None]), ["a"]) == {
        "a": False
    }


def test_header_names_only_trims_spaces_and_lowercases_ascii(spark):
    line = ' Name |"TEXT"|\tÉK'
    assert evaluate(spark, header_names, [line]) == {line: ["name", "text", "\tÉk"]}


def test_day_is_utc_and_null_for_out_of_range_timestamps(large_data_spark):
    expected = {"0": date(1970, 1, 1), "4102444799": date(2099, 12, 31)}
    expected |= dict.fromkeys(["-1", "4102444800", str(2**63 - 1), None])
    assert (
        evaluate(
            large_data_spark, lambda column: utc_day(f"bigint({column})"), expected
        )
        == expected
    )
