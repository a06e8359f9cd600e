"""Export typed tables as delimited files in the layout that the load jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flatdock.functions.decode import is_finite
from flatdock.functions.markers import DATA, HEADER, TRAILER
from flatdock.functions.render import (
    replace_line_breaks,
    render_record,
    render_literal_record,
)
from flatdock.functions.sql import Sql, identifier, literal
from flatdock.functions.times import epoch_second, utc_day
from flatdock.functions.tokens import DELIMITER
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.schema import RecordSchema
from flatdock.sinks.text import write_framed_files, write_named_files
from flatdock.sizes import is_small_input


def export_table(
    df: DataFrame,
    path: str,
    *,
    title: str | None = None,
    multiline: bool = False,
    delimiter: str = DELIMITER,
) -> RecordSchema:
    """Write ``df`` as text files with headers and trailers, and return the schema to reload them.

    Each file contains an optional ``title`` header, a column name header, its ``D`` records and a
    trailer with the record count. Timestamps become epoch seconds and non-finite numbers become
    empty tokens. Unless ``multiline`` is set, line breaks in strings are replaced with spaces, as
    the marker job requires.
    """
    if is_small_input(df):
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        df = df.repartition(max(parallelism, 2), *df.columns)
    export_exprs = {
        name: _to_exportable_value(identifier(name), dtype, multiline)
        for name, dtype in df.dtypes
    }
    df = with_columns(df, **export_exprs)
    schema = RecordSchema.of_columns(df.dtypes)
    headers = [[HEADER, title]] if title is not None else []
    write_framed_files(
        df.selectExpr(f"{_render_data_record(df, delimiter)} AS record_text"),
        path,
        [
            render_literal_record(header, delimiter)
            for header in (*headers, [HEADER, *schema.names])
        ],
        render_literal_record([TRAILER, "{count}"], delimiter),
    )
    return schema


def export_by_day(
    df: DataFrame, path: str, time_column: str, delimiter: str = DELIMITER
) -> None:
    """Write one file per UTC day, such as ``2025-01-31.psv``, with headers and a trailer.

    ``time_column`` holds epoch seconds. Rows with a null or out-of-range time go to
    ``undated.psv``. Records are sorted ascending by time and then by the remaining columns, so
    the output is byte-for-byte deterministic.
    """

    def render_control_record(record_type: str, value: Sql) -> Sql:
        return render_record(
            [(literal(record_type), "string"), (value, "string")], delimiter
        )

    day_expr = f"coalesce(string({utc_day(identifier(time_column))}), 'undated')"
    data_records = with_columns(df, file_name=f"{day_expr} || '.psv'", _section="2")
    control_expr = f"""stack(3,
        0, {render_control_record(HEADER, "file_name")},
        1, {literal(render_literal_record([HEADER, *df.columns], delimiter))},
        3, {render_control_record(TRAILER, "string(records)")}) AS (_section, _control)"""
    control_records = aggregate_by(
        data_records, ["file_name"], records="count(*)"
    ).selectExpr("file_name", control_expr)
    write_named_files(
        data_records.unionByName(control_records, allowMissingColumns=True),
        path,
        text=f"coalesce(_control, {_render_data_record(df, delimiter)})",
        order=[
            "_section",
            time_column,
            *(name for name in df.columns if name != time_column),
        ],
    )


def _render_data_record(df: DataFrame, delimiter: str) -> Sql:
    values = ((identifier(name), column_type) for name, column_type in df.dtypes)
    return render_record([(literal(DATA), "string"), *values], delimiter)


def _to_exportable_value(value: Sql, column_type: str, multiline: bool) -> Sql:
    if column_type in ("float", "double"):
        return f"if({is_finite(value)}, {value}, NULL)"
    if column_type == "timestamp_ntz":
        return epoch_second(value)
    if column_type == "timestamp":
        return f"unix_seconds({value})"
    if column_type == "string" and not multiline:
        return replace_line_breaks(value)
    return value
