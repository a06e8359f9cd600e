"""Find and remove the leading and trailing rows of files or other ordered groups.

Each task selects candidate rows before any shuffle, so groups can be of any size. Trimming
leaves a group unchanged if it would otherwise become empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flatdock.functions.sql import Sql, identifier, identifiers
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.operators.copies import subtract_rows
from flatdock.operators.lookup import join_lookup

_LINE_KEYS = ("file_id", "line_pos")


def validate_trim_counts(head: int, tail: int) -> None:
    if head < 0 or tail < 0:
        raise ValueError(f"Head and tail counts cannot be negative: {head}, {tail}")


def survives_trim(index: Sql, count: Sql, head: int | Sql, tail: int | Sql) -> Sql:
    """Build a predicate for whether trimming ``count`` rows keeps the one at 0-based ``index``."""
    return f"({count} - {head} <= {tail} OR ({index} >= {head} AND {index} < {count} - {tail}))"


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_column: str = "_rank",
) -> DataFrame:
    """Return the first ``limit`` rows per group by the SQL sort keys ``order_by``, with their rank.

    Spark applies small limits in each task before the shuffle. For larger limits, a window
    over each input partition has the same effect.
    """

    def rank_and_limit(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = f"PARTITION BY {identifiers(keys)} ORDER BY {', '.join(order_by)}"
        ranked = with_columns(
            input_df, **{rank_column: f"row_number() OVER ({window})"}
        )
        return ranked.filter(f"{rank_column} <= {limit}")

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = with_columns(df, _part="spark_partition_id()")
        df = rank_and_limit(df, [*group_by, "_part"]).drop("_part")
    return rank_and_limit(df, group_by)


def get_group_edges(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    head: int,
    tail: int,
) -> DataFrame:
    """Return the leading and trailing rows to trim, skipping groups that would become empty.

    Rows are sorted by ``order_by`` ascending, nulls first, with the other columns as tiebreakers.
    """
    validate_trim_counts(head, tail)
    tiebreakers = [name for name in df.columns if name not in (*group_by, *order_by)]
    sort_keys = [identifier(name) for name in (*order_by, *tiebreakers)]
    # Fetch one row more than head + tail to check that the group is large enough to trim.
    leading = top_n_per_group(df, group_by, sort_keys, head + tail + 1)
    trailing = top_n_per_group(df, group_by, [f"{key} DESC" for key in sort_keys], tail)
    return (
        leading.selectExpr("*", f"_rank <= {head} AS _is_edge")
        .union(trailing.selectExpr("*", "true"))
        .selectExpr(
            "*", f"max(_rank) OVER (PARTITION BY {identifiers(group_by)}) AS _longest"
        )
        .filter(f"_is_edge AND _longest > {head + tail}")
        .drop("_rank", "_is_edge", "_longest")
    )


def trim_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    head: int = 0,
    tail: int = 0,
) -> DataFrame:
    """Remove the first ``head`` and last ``tail`` rows per group; duplicates count separately."""
    if head == tail == 0:
        return df
    return subtract_rows(df, get_group_edges(df, group_by, order_by, head, tail))


def trim_lines(lines: DataFrame, head: int = 0, tail: int = 0) -> DataFrame:
    """Remove the first ``head`` and last ``tail`` lines of each file."""
    if head == tail == 0:
        return lines
    to_remove = get_group_edges(
        lines.select(*_LINE_KEYS), ["file_id"], ["line_pos"], head, tail
    )
    return join_lookup(lines, to_remove, "left_anti", keys=_LINE_KEYS)


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file."""
    return aggregate_by(
        lines, ["file_id"], line_pos="min(line_pos)", line="min_by(line, line_pos)"
    )


def drop_first_lines(lines: DataFrame) -> DataFrame:
    """Remove the first line of each file, even if it is the only one."""
    first_positions = aggregate_by(lines, ["file_id"], _first_pos="min(line_pos)")
    return (
        join_lookup(lines, first_positions, "inner")
        .filter("line_pos > _first_pos")
        .drop("_first_pos")
    )
