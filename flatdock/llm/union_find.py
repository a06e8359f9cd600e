"""Distributed union-find over an edge table, using native Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flatdock.llm.workspace import Workspace
from flatdock.operators.columns import aggregate_by, with_columns


class UnionFind:
    """Disjoint sets of 64-bit nodes, each represented by its smallest node.

    ``parents`` maps every non-root ``node`` to its ``root``. Large sets are never collected in one
    place: edges are partially aggregated before each shuffle, and Spark splits skewed joins.
    """

    def __init__(self, work: Workspace):
        self._work = work
        self.parents = work.spark.sql("SELECT 0L AS node, 0L AS root WHERE false")

    def find(
        self, df: DataFrame, node_col: str = "node", root_col: str = "root"
    ) -> DataFrame:
        """Return ``df`` with the representative of each ``node_col`` value in ``root_col``."""
        return _follow_parent(df, self.parents, node_col, root_col).drop("moved")

    def unite(self, edges: DataFrame) -> None:
        """Merge sets using materialized ``edges`` between their current roots, ``low`` and ``high``.

        Each root is attached to its smallest adjacent root. Every two iterations at least halve
        the number of sets left to merge, so even long chains converge quickly.
        """
        while not (edges := edges.filter("low != high")).isEmpty():
            oriented = edges.selectExpr(
                "least(low, high) AS low", "greatest(low, high) AS high"
            )
            self.attach(aggregate_by(oriented, ["high"], root="min(low)"))
            root_edges = self.find(self.find(oriented, "low", "low"), "high", "high")
            edges = self._work.stage(root_edges.filter("low != high").distinct())

    def attach(self, new_parents: DataFrame) -> None:
        """Attach each root in the first column of ``new_parents`` to the smaller root in the second.

        Pointer jumping then points every node at its new root. Each pass shortens paths by 4x.
        """
        parents = self.parents.union(new_parents)
        while True:
            compressed = parents
            for _ in range(3):
                compressed = _follow_parent(compressed, parents, "root", "root")
            compressed = self._work.stage(compressed)
            parents = compressed.select("node", "root")
            if compressed.filter("moved").isEmpty():
                self.parents = parents
                return


def _follow_parent(
    df: DataFrame, parents: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    joined = df.join(parents.toDF(node_col, "parent"), node_col, "left")
    column_exprs = {
        root_col: f"coalesce(parent, {node_col})",
        "moved": "parent IS NOT NULL",
    }
    return with_columns(joined, **column_exprs).drop("parent")
