"""Skew-tolerant as-of joins and next-time lookups per key.

A key's distinct times are treated like a file's line positions and partitioned into the same
bounded blocks. Times are integers of any magnitude and sign.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flatdock.functions.sql import Sql, any_of, identifier, identifiers
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.operators.lookup import join_lookup
from flatdock.operators.running import running_last, with_running_aggregates

_KEY_TIME_COLUMNS = ("_key", "_time")


def with_next_time(
    df: DataFrame, keys: Sequence[str], time: str, output_column: str
) -> DataFrame:
    """Add each key's next ``time`` as ``output_column``, which is null for the key's last row.

    Times must be non-null and unique per key. Null keys are grouped together.
    """
    # Bitwise NOT reverses the sort order and, unlike negation, never overflows.
    reversed_df = df.selectExpr(
        "struct(*) AS _row", *_key_time_exprs(keys, f"~{identifier(time)}")
    )
    return _with_previous_value(reversed_df, f"_row.{identifier(time)}").selectExpr(
        "_row.*", f"_previous AS {identifier(output_column)}"
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    since: str,
    order: Sequence[str],
    values: Sequence[str],
    spread: Sql | None = None,
) -> DataFrame:
    """Join each row to the ``values`` of its key's version in effect at ``time``.

    Uses the version with the latest ``since`` at or before that time, breaking ties by the highest
    ``order``. Unmatched rows get null values; a null key or time never matches.

    Only distinct (key, time) pairs are sorted. The input rows are joined to those pairs once,
    with ``spread`` as in :meth:`flatdock.operators.lookup.Lookup.join`.
    """
    if conflicts := {name.lower() for name in df.columns} & {
        name.lower() for name in values
    }:
        raise ValueError(f"The rows already have the columns {sorted(conflicts)}")
    lookup_times = _drop_nulls(df, [*keys, time]).selectExpr(
        *_key_time_exprs(keys, identifier(time))
    )
    keyed_versions = _drop_nulls(versions, [*keys, since]).selectExpr(
        *_key_time_exprs(keys, identifier(since)),
        f"struct({identifiers(values)}) AS _version",
        f"struct({identifiers(order)}) AS _rank",
    )
    timeline = aggregate_by(
        keyed_versions.unionByName(lookup_times, allowMissingColumns=True),
        _KEY_TIME_COLUMNS,
        _version="max_by(_version, _rank)",
        _is_asked="any(_rank IS NULL)",
    )
    effective_versions = (
        _with_previous_value(timeline, "_version")
        .filter("_is_asked")
        .selectExpr(*_KEY_TIME_COLUMNS, "coalesce(_version, _previous) AS _version")
        .filter("_version IS NOT NULL")
    )
    keyed = df.selectExpr("*", *_key_time_exprs(keys, identifier(time)))
    joined = join_lookup(
        keyed, effective_versions, keys=_KEY_TIME_COLUMNS, spread=spread
    )
    value_exprs = {name: f"_version.{identifier(name)}" for name in values}
    return with_columns(joined, **value_exprs).drop(*_KEY_TIME_COLUMNS, "_version")


def _key_time_exprs(keys: Sequence[str], time: Sql) -> list[str]:
    return [f"struct({identifiers(keys)}) AS _key", f"bigint({time}) AS _time"]


def _drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.filter(f"NOT {any_of(f'{identifier(name)} IS NULL' for name in columns)}")


def _with_previous_value(timeline: DataFrame, value: Sql) -> DataFrame:
    """Add ``_previous``, the key's last non-null ``value`` before the current time."""
    renamed = timeline.withColumnsRenamed({"_key": "file_id", "_time": "line_pos"})
    output_names = {
        "file_id": "_key",
        "line_pos": "_time",
        "latest_before": "_previous",
    }
    return with_running_aggregates(
        renamed, latest=running_last(value)
    ).withColumnsRenamed(output_names)
