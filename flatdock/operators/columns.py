"""Add and aggregate columns using SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flatdock.functions.sql import identifier


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace the named columns."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_pushdown_barrier(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column that downstream filters read without re-evaluating its expression.

    Catalyst inlines a projected expression into every predicate it pushes below the projection,
    which would parse a line once per condition. Predicates on generator output are not pushed down.
    """
    projected = df.withColumn(name, expr(expression))
    return projected.withColumn(name, expr(f"explode(array({identifier(name)}))"))


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    agg_exprs = (
        expr(f"{sql} AS {identifier(name)}") for name, sql in aggregates.items()
    )
    return df.groupBy(*map(identifier, keys)).agg(*agg_exprs)
