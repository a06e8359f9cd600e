"""Spark SQL expressions for delimited text. All of them run in the JVM and support streaming.

Each function takes SQL expression strings, usually column names, and returns an expression for
``selectExpr``, ``where`` or ``F.expr``::

    lines.where(f"NOT {has_marker('line')}").selectExpr(split_tokens("line"))
"""
