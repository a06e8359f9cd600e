"""File layouts that define which records are data and how their tokens map to fields."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flatdock.functions.markers import MARKERS, has_marker, header_names
from flatdock.functions.sql import Sql, literal, literals
from flatdock.functions.tokens import DELIMITER
from flatdock.operators.columns import with_columns
from flatdock.operators.conform import conform, conform_leniently, with_tokens
from flatdock.operators.edges import (
    validate_trim_counts,
    get_first_lines,
    survives_trim,
    trim_lines,
)
from flatdock.operators.lookup import join_lookup
from flatdock.operators.records import assemble_records
from flatdock.schema import RecordSchema

# Reason code for marker lines, which are neither loaded nor rejected.
MARKED = "marked"


@dataclass(frozen=True)
class Layout(ABC):
    """Base class for parsing lines into records that conform to ``schema``."""

    schema: RecordSchema
    delimiter: str = DELIMITER

    @abstractmethod
    def parse(self, lines: DataFrame) -> DataFrame:
        """Return the data records as a parsed DataFrame (see :mod:`flatdock.operators.conform`)."""

    def parse_all(self, lines: DataFrame) -> DataFrame:
        """Like :meth:`parse`, but retain marker lines with the reason ``marked``."""
        return self.parse(lines)


@dataclass(frozen=True)
class MarkerLayout(Layout):
    """Treats every line that does not start with one of the ``markers`` as a data record.

    Lines are parsed independently, so this layout needs no shuffle and supports streaming.
    """

    markers: Sequence[str] = MARKERS
    keep: str = "right"

    def parse(self, lines: DataFrame) -> DataFrame:
        return self._conform(lines.filter(f"NOT {self._marked}"))

    def parse_all(self, lines: DataFrame) -> DataFrame:
        return with_columns(
            self._conform(lines), reason=f"if({self._marked}, '{MARKED}', reason)"
        )

    @property
    def _marked(self) -> Sql:
        return has_marker("line", self.markers)

    def _conform(self, lines: DataFrame) -> DataFrame:
        return conform(with_tokens(lines, self.delimiter), self.schema, self.keep)


@dataclass(frozen=True)
class PositionLayout(Layout):
    """Treats all but the first ``head`` and last ``tail`` records of a file as data.

    Files with at most ``head + tail`` records are not trimmed. Quoted tokens may span lines; if
    they are known not to, set ``multiline=False`` to parse each line as one record.
    """

    head: int = 0
    tail: int = 0
    keep: str = "right"
    multiline: bool = True

    def __post_init__(self) -> None:
        validate_trim_counts(self.head, self.tail)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse raw lines, or records that were already assembled when reading text files."""
        if not self.multiline:
            records = with_tokens(
                trim_lines(lines, self.head, self.tail), self.delimiter
            )
            return conform(records, self.schema, self.keep)
        records = (
            lines
            if "record_no" in lines.columns
            else assemble_records(lines, self.delimiter)
        )
        trimmed = records.filter(
            survives_trim("record_no", "file_records", self.head, self.tail)
        )
        # Continuation fragments of an unterminated record are malformed regardless of content.
        trimmed = with_columns(trimmed, _text="if(runaway IS NULL, record_text, NULL)")
        tokenized = with_tokens(trimmed, self.delimiter, "_text").drop(
            "_text", "file_records"
        )
        return conform(tokenized, self.schema, self.keep)


@dataclass(frozen=True)
class HeaderLayout(Layout):
    """Treats non-empty lines after the header as data, mapping columns to fields by position.

    The input must exclude each file's first line, because callers may be able to remove it more
    cheaply than :func:`flatdock.operators.edges.drop_first_lines` can.
    """

    strict: bool = False

    def parse(self, lines: DataFrame) -> DataFrame:
        records = with_tokens(lines.filter("line != ''"), self.delimiter)
        return conform_leniently(records, self.schema, strict=self.strict)


@dataclass(frozen=True)
class NamedHeaderLayout(Layout):
    """Like :class:`HeaderLayout`, but maps each field to the leftmost column with the same name.

    The input must contain whole files. Fields missing from the header are null. If the header
    matches no field at all (a title line, for example), columns are mapped by position.
    """

    def parse(self, lines: DataFrame) -> DataFrame:
        field_names = [name.lower() for name in self.schema.names]
        is_named = f"arrays_overlap(_names, array({literals(field_names)}))"
        positions = {
            f"_place_{ordinal}": (
                f"if({is_named}, nullif(int(array_position(_names, {literal(name)})), 0), {ordinal})"
            )
            for ordinal, name in enumerate(field_names, start=1)
        }
        names_expr = f"{header_names('line', self.delimiter)} AS _names"
        headers = get_first_lines(lines).selectExpr(
            "file_id", "line_pos AS _header_pos", names_expr
        )
        joined = join_lookup(
            lines, with_columns(headers, **positions).drop("_names"), "inner"
        )
        records = with_tokens(
            joined.filter("line_pos > _header_pos AND line != ''"), self.delimiter
        )
        parsed = conform_leniently(records, self.schema, places=list(positions))
        return parsed.drop("_header_pos", *positions)
