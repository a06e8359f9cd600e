"""Validate and flatten a table of Avro schemas."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from flatdock.schema import RecordSchema, SchemaError
from flatdock.tasks import Batches, arrow_schema, map_batches

USABLE = "usable"

_SCHEMA_CHECK_COLUMNS = (
    "schema_id bigint, status string, bad_field_no int, "
    "fields array<struct<field_name: string, type: string, column_type: string, optional: boolean>>"
)


def validate_schemas(schemas: DataFrame) -> DataFrame:
    """Return the ``status``, ``bad_field_no`` and (if valid) ``fields`` of each ``schema_text``.

    Uses the same parser as the load jobs. Spark's JSON functions are not a substitute: they
    accept trailing text and lose element types in mixed arrays.
    """
    output_schema = arrow_schema(_SCHEMA_CHECK_COLUMNS)

    def validate_schema(schema_text: str | None) -> dict:
        try:
            fields = RecordSchema.parse(schema_text).fields
        except SchemaError as error:
            return {"status": error.status, "bad_field_no": error.field_no}
        field_specs = [(f.name, f.type, f.column_type, f.optional) for f in fields]
        return {"status": USABLE, "fields": field_specs}

    def validate_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = [
                row | validate_schema(row["schema_text"]) for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, output_schema)

    return map_batches(
        schemas.select("schema_id", "schema_text"),
        validate_batches,
        _SCHEMA_CHECK_COLUMNS,
    )


def list_fields(schemas: DataFrame) -> DataFrame:
    """Return one row per field of each valid schema."""
    return (
        validate_schemas(schemas)
        .selectExpr("schema_id", "posexplode(fields) AS (field_no, field)")
        .select(
            "schema_id",
            "field_no",
            "field.field_name",
            "field.column_type",
            "field.optional",
        )
    )
