"""Helpers for building and comparing small DataFrames."""

import re
from collections import Counter

from flatdock.sources.local import create_local_df
from flatdock.sources.tables import LINE_COLUMNS


def as_multiset(rows):
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def make_line_rows(files, gap=10):
    """Build line table rows from ``{file_id: lines}``, with positions ``gap`` apart."""
    return [
        (file_id, gap * i, line)
        for file_id, lines in files.items()
        for i, line in enumerate(lines)
    ]


def make_lines_df(spark, files, gap=10):
    return create_local_df(spark, make_line_rows(files, gap), LINE_COLUMNS)


def evaluate(spark, build_expr, texts):
    """Evaluate the SQL expression from ``build_expr`` on each text and return ``{text: value}``."""
    df = create_local_df(spark, [(text,) for text in texts], "text string").repartition(
        2
    )
    return dict(df.selectExpr("text", f"{build_expr('text')} AS value").collect())


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan_text(df):
    """Execute ``df`` and return its final physical plan, in which a reused shuffle appears once."""
    df.collect()
    return plan_text(df).split("== Initial Plan ==")[0]


def plan_nodes(df):
    """Return the operator names in a DataFrame's physical plan."""
    return re.findall(
        r"^[ :+-]*(?:\*\(\d+\) )?([A-Z]\w+)", plan_text(df), flags=re.MULTILINE
    )


def data_file_mtimes(directory):
    """Return the name and modification time of each data file in a directory."""
    return {(path.name, path.stat().st_mtime_ns) for path in directory.glob("part-*")}


def shuffled_columns(df):
    """Execute ``df`` and return the column names of each shuffle in its plan."""
    df.collect()

    def find_shuffles(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return find_shuffles(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return find_shuffles(node.plan())
        children, columns = node.children(), node.output()
        shuffles = [
            names
            for i in range(children.size())
            for names in find_shuffles(children.apply(i))
        ]
        if node_type == "ShuffleExchangeExec":
            shuffles.append({columns.apply(i).name() for i in range(columns.size())})
        return shuffles

    return find_shuffles(df._jdf.queryExecution().executedPlan())
