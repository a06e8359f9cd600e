import json

import pytest

from flatdock import Field, RecordSchema, SchemaError
from flatdock.discovery.catalog import validate_schemas
from flatdock.sources.local import create_local_df

PRIMITIVE_TYPES = ("string", "int", "long", "float", "double", "boolean")


def record(*fields):
    return json.dumps({"type": "record", "fields": list(fields)})


def make_schema_with_field_type(field_type):
    return record({"name": "ok", "type": "int"}, {"name": "a", "type": field_type})


@pytest.mark.parametrize(
    ("declared", "expected"),
    [
        *((name, Field("a", name)) for name in PRIMITIVE_TYPES),
        (["null", "int"], Field("a", "int", True)),
        (["string", "null"], Field("a", "string", True)),
        ({"type": "int", "logicalType": "date"}, Field("a", "int")),
        (
            ["null", {"type": "long", "logicalType": "timestamp-millis"}],
            Field("a", "long", True),
        ),
    ],
)
def test_supported_types(declared, expected):
    assert (
        RecordSchema.parse(make_schema_with_field_type(declared)).fields[1] == expected
    )


UNSUPPORTED_TYPES = [
    "bytes",
    "null",
    "String",
    None,
    5,
    [],
    ["int"],
    ["int", "long"],
    ["null", "null"],
]
UNSUPPORTED_TYPES += [["null", "int", "long"], [None, "int"], ["null", ["int"]]]
UNSUPPORTED_TYPES += [
    {"type": type_name} for type_name in ("enum", "fixed", "array", "map", "record")
]
UNSUPPORTED_TYPES += [{"type": ["null", "int"]}, {"type": {"type": "int"}}]
INVALID_SCHEMA_CASES = [
    *(
        (text, "not_json", None)
        for text in (None, "", "{", "{} {}", "{'a': 1}", "[1,]", "[NaN]")
    ),
    *(
        (text, "not_record", None)
        for text in ("null", "[]", '"record"', '{"type": "enum"}')
    ),
    ("9" * 5000, "not_record", None),
    *(
        (text, "no_fields", None)
        for text in (record(), '{"type": "record", "fields": {"a": 1}}')
    ),
    *(
        (record({"name": name}), "bad_name", 0)
        for name in ("", "1a", "a b", "é", "a\n", 5, None)
    ),
    (record("a"), "bad_name", 0),
    (
        record({"name": "a", "type": "bytes"}, {"name": "a", "type": "int"}),
        "bad_name",
        1,
    ),
    (record({"name": "a"}), "bad_type", 0),
    *(
        (make_schema_with_field_type(field_type), "bad_type", 1)
        for field_type in UNSUPPORTED_TYPES
    ),
]


@pytest.mark.parametrize(
    ("text", "status", "field_no"), INVALID_SCHEMA_CASES, ids=lambda v: str(v)[-40:]
)
def test_invalid_schema_raises_first_error(text, status, field_no):
    with pytest.raises(SchemaError) as exc_info:
        RecordSchema.parse(text)
    assert (exc_info.value.status, exc_info.value.field_no) == (status, field_no)


def test_validate_schemas_reports_same_errors_as_parser(spark):
    rows = [
        (schema_id, text) for schema_id, (text, _, _) in enumerate(INVALID_SCHEMA_CASES)
    ]
    results_df = validate_schemas(
        create_local_df(spark, rows, "schema_id bigint, schema_text string")
    )
    actual = [
        (row.status, row.bad_field_no)
        for row in results_df.orderBy("schema_id").collect()
    ]
    assert actual == [
        (status, field_no) for _, status, field_no in INVALID_SCHEMA_CASES
    ]


def test_duplicate_json_key_uses_last_value():
    text = '{"type": 1, "type": "record", "fields": [{"name": "a", "type": "map", "type": "int"}]}'
    assert RecordSchema.parse(text).fields == (Field("a", "int"),)


def test_schema_round_trips_through_json():
    schema = RecordSchema((Field("a", "long"), Field("A", "float", True)))
    assert RecordSchema.parse(schema.to_json()) == schema


def test_rejects_unsupported_column_types():
    with pytest.raises(SchemaError, match="date"):
        RecordSchema.of_columns([("a", "bigint"), ("b", "date")])
