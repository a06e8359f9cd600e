"""Flat Avro record schemas, which map a record's tokens to named, typed fields."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass

# Supported Avro types and their Spark SQL equivalents.
COLUMN_TYPES = {
    "string": "string",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "boolean": "boolean",
}
NUMERIC_TYPES = ("int", "long", "float", "double")

_FIELD_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


class SchemaError(ValueError):
    """Raised when a schema is invalid or unsupported.

    ``status`` is ``not_json``, ``not_record``, ``no_fields``, ``bad_name`` or ``bad_type``.
    For ``bad_name`` and ``bad_type``, ``field_no`` is the zero-based index of the invalid field.
    """

    def __init__(self, status: str, detail: str, field_no: int | None = None):
        super().__init__(f"Unusable schema ({status}): {detail}")
        self.status = status
        self.field_no = field_no


@dataclass(frozen=True)
class Field:
    """One column of a record. Empty tokens decode to null in optional non-string fields."""

    name: str
    type: str
    optional: bool = False

    @property
    def column_type(self) -> str:
        return COLUMN_TYPES[self.type]

    @property
    def numeric(self) -> bool:
        """Whether the field is numeric. Only numeric fields can fail to decode."""
        return self.type in NUMERIC_TYPES


@dataclass(frozen=True)
class RecordSchema:
    """The ordered fields of a record."""

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def width(self) -> int:
        return len(self.fields)

    @classmethod
    def parse(cls, text: str | None) -> RecordSchema:
        """Parse Avro schema JSON, raising :class:`SchemaError` if it is invalid or unsupported."""
        avro_schema = _parse_json(text)
        if not isinstance(avro_schema, dict) or avro_schema.get("type") != "record":
            raise SchemaError("not_record", "expected an object of type record")
        field_defs = avro_schema.get("fields")
        if not isinstance(field_defs, list) or not field_defs:
            raise SchemaError("no_fields", "expected a non-empty array of fields")
        _validate_field_names(field_defs)
        return cls(
            tuple(
                _field(field_def, field_no)
                for field_no, field_def in enumerate(field_defs)
            )
        )

    @classmethod
    def of_columns(cls, columns: Iterable[tuple[str, str]]) -> RecordSchema:
        """Build an all-nullable schema from DataFrame ``dtypes``, or raise :class:`SchemaError`."""
        avro_types = {
            column_type: avro_type for avro_type, column_type in COLUMN_TYPES.items()
        }
        fields = (
            Field(name, avro_types.get(dtype, dtype), True) for name, dtype in columns
        )
        return cls.parse(cls(tuple(fields)).to_json())

    def to_json(self, name: str = "record") -> str:
        """Serialize to Avro schema JSON that round-trips through :meth:`parse`."""
        field_defs = [
            {
                "name": field.name,
                "type": ["null", field.type] if field.optional else field.type,
            }
            for field in self.fields
        ]
        return json.dumps(
            {"type": "record", "name": name, "fields": field_defs}, indent=2
        )


def _parse_json(text: str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        # Numeric values are unused, so parse integers as floats to avoid Python's int digit limit.
        return json.loads(text or "", parse_constant=reject_constant, parse_int=float)
    except (ValueError, RecursionError) as error:
        raise SchemaError("not_json", str(error)) from error


def _validate_field_names(field_defs: list) -> None:
    seen = set()
    for field_no, field_def in enumerate(field_defs):
        name = field_def.get("name") if isinstance(field_def, dict) else None
        if not isinstance(name, str) or not _FIELD_NAME.fullmatch(name) or name in seen:
            raise SchemaError(
                "bad_name", f"invalid or repeated field name {name!r}", field_no
            )
        seen.add(name)


def _field(field_def: dict, field_no: int) -> Field:
    declared_type = field_def.get("type")
    optional = (
        isinstance(declared_type, list)
        and len(declared_type) == 2
        and "null" in declared_type
    )
    value_type = (
        declared_type[1 - declared_type.index("null")] if optional else declared_type
    )
    type_name = value_type.get("type") if isinstance(value_type, dict) else value_type
    if not isinstance(type_name, str) or type_name not in COLUMN_TYPES:
        detail = f"field {field_def['name']} has the unsupported type {json.dumps(declared_type)}"
        raise SchemaError("bad_type", detail, field_no)
    return Field(field_def["name"], type_name, optional)
