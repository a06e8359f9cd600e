"""Read Avro schema files."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import SparkSession

from flatdock.schema import RecordSchema
from flatdock.storage import Storage


def read_schema(spark: SparkSession, schema: str | RecordSchema) -> RecordSchema:
    """Read a schema from a file path, or return an already parsed schema unchanged."""
    if isinstance(schema, RecordSchema):
        return schema
    schema_file = Storage(spark, schema)
    if not schema_file.exists():
        raise FileNotFoundError(f"There is no schema file {schema}")
    return RecordSchema.parse(schema_file.read_text())


def load_bundled_schema(name: str) -> RecordSchema:
    """Load a schema bundled with the package. Also works when the package is zipped."""
    schema_file = resources.files("flatdock") / "schemas" / f"{name}.avsc"
    return RecordSchema.parse(schema_file.read_text(encoding="utf-8"))
