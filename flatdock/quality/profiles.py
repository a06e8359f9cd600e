"""Data profiling for raw lines and their tokens.

Functions that accept a schema expect a ``tokens`` column and right-align it to the schema.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from flatdock.functions.decode import empty_as_null, is_decode_failure
from flatdock.functions.sql import Sql, identifier, literal
from flatdock.functions.tokens import DELIMITER, count_tokens, field_tokens
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.operators.conform import IS_INVALID, conform, filter_complete_records
from flatdock.operators.edges import top_n_per_group
from flatdock.schema import Field, RecordSchema

# 2**14 buckets give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# Pre-merge sketches into this many groups so that no single task receives one from every task.
_MERGE_GROUPS = 256


def count_widths(
    records: DataFrame, *group_by: str, delimiter: str = DELIMITER
) -> DataFrame:
    """Count records and files per ``token_count``, which is null for malformed records."""
    return aggregate_by(
        with_columns(records, token_count=count_tokens("line", delimiter)),
        [*group_by, "token_count"],
        record_count="count(*)",
        file_count="count(DISTINCT file_id)",
    )


def profile_fields(records: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return total, empty and failed token counts, maximum length and numeric range per field."""
    aggregates = {}
    for field, token, value in _field_expressions(schema):
        numeric_value = f"double({value if field.numeric else 'NULL'})"
        aggregates[field.name] = [
            "count(*) AS token_count",
            f"count_if({token} = '') AS empty_count",
            f"count_if({is_decode_failure(token, value, field.optional)}) AS failed_count",
            f"max(length({token})) AS max_length",
            f"min({numeric_value}) AS min_value",
            f"max({numeric_value}) AS max_value",
        ]
    return _aggregate_per_field(
        conform(filter_complete_records(records, schema), schema), aggregates
    )


def top_failing_tokens(
    records: DataFrame, schema: RecordSchema, limit: int
) -> DataFrame:
    """Return the ``limit`` most frequent tokens that fail to decode for each field."""
    failure_exprs = ", ".join(
        f"{literal(field.name)}, if({is_decode_failure(token, value, field.optional)}, {token}, NULL)"
        for field, token, value in _field_expressions(schema)
    )
    failed_tokens = (
        conform(filter_complete_records(records, schema), schema)
        .filter(IS_INVALID)
        .selectExpr(
            "file_id", f"stack({schema.width}, {failure_exprs}) AS (field_name, token)"
        )
        .filter("token IS NOT NULL")
    )
    aggregates = {"occurrences": "count(*)", "file_count": "count(DISTINCT file_id)"}
    counts = aggregate_by(failed_tokens, ["field_name", "token"], **aggregates)
    top = top_n_per_group(
        counts, ["field_name"], ["occurrences DESC", "token"], limit, "token_rank"
    )
    return top.select("field_name", "token_rank", "token", *aggregates)


def estimate_cardinality(records: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return each field's exact count and HyperLogLog distinct count of non-empty tokens."""
    partial_aggs, final_aggs = {}, {}
    for index, (field, token, _) in enumerate(_field_expressions(schema)):
        partial_aggs[f"filled_{index}"] = f"count_if({token} != '')"
        partial_aggs[f"sketch_{index}"] = (
            f"hll_sketch_agg({empty_as_null(token)}, {_SKETCH_BITS})"
        )
        final_aggs[field.name] = [
            f"coalesce(sum(filled_{index}), 0) AS filled",
            f"hll_sketch_estimate(hll_union_agg(sketch_{index})) AS distinct_estimate",
        ]
    group_expr = f"spark_partition_id() % {_MERGE_GROUPS}"
    grouped = with_columns(filter_complete_records(records, schema), _group=group_expr)
    return _aggregate_per_field(
        aggregate_by(grouped, ["_group"], **partial_aggs), final_aggs
    )


def length_quantiles(
    lines: DataFrame, group_by: str, permilles: Sequence[int]
) -> DataFrame:
    """Compute quantiles of line length in bytes, plus line count and maximum length, per group.

    Line lengths have low cardinality, so a histogram is both exact and smaller than a sketch.
    """
    lengths = with_columns(lines, length_bytes="bigint(octet_length(line))")
    partition_clause = f"PARTITION BY {identifier(group_by)}"
    histogram = with_columns(
        aggregate_by(lengths, [group_by, "length_bytes"], lines="count(*)"),
        last_rank=f"sum(lines) OVER ({partition_clause} ORDER BY length_bytes)",
        line_count=f"sum(lines) OVER ({partition_clause})",
        max_bytes=f"max(length_bytes) OVER ({partition_clause})",
    )
    target_rank = "greatest((line_count * permille + 999) DIV 1000, 1)"
    return (
        with_columns(
            histogram, permille=f"explode(array({', '.join(map(str, permilles))}))"
        )
        .filter(f"{target_rank} BETWEEN last_rank - lines + 1 AND last_rank")
        .select(group_by, "permille", "length_bytes", "line_count", "max_bytes")
    )


def find_heavy_hitters(df: DataFrame, column: str, min_permille: int) -> DataFrame:
    """Return values that occur in at least ``min_permille`` per thousand rows.

    Each value's ``count`` and the ``total`` are exact and come from one shuffle of partial counts.
    """
    counts = df.groupBy(column).count()
    total = counts.selectExpr("sum(count)").scalar()
    return counts.withColumn("total", total).filter(
        f"count * 1000 >= total * {min_permille}"
    )


def sample_lines(lines: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` lines per file without replacement, adding its line count as ``file_lines``.

    Lines are ranked by a hash of file ID and position, so the sample is independent of partitioning.
    """
    order = [f"xxhash64({seed}, file_id, line_pos)", "line_pos"]
    totals = aggregate_by(lines, ["file_id"], file_lines="count(*)")
    return (
        top_n_per_group(lines, ["file_id"], order, size)
        .select(lines.columns)
        .join(totals, "file_id")
    )


def _field_expressions(schema: RecordSchema) -> Iterator[tuple[Field, Sql, Sql]]:
    """Yield each field with SQL expressions for its raw token and its parsed value."""
    for field, token in zip(
        schema.fields, field_tokens("tokens", schema.width), strict=True
    ):
        yield field, token, f"record.{identifier(field.name)}"


def _aggregate_per_field(
    df: DataFrame, aggregates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the aggregates for all fields in a single pass and return one row per field."""
    field_structs = ", ".join(
        f"struct({literal(name)} AS field_name, {', '.join(exprs)})"
        for name, exprs in aggregates.items()
    )
    return df.selectExpr(f"array({field_structs}) AS fields").selectExpr(
        "inline(fields)"
    )
