"""Partition documents into shards using a k-d tree over their metadata.

Each leaf is a shard covering a bounding box in metadata space, so a reader filtering on a language
or length range opens only a few shards. All nodes at a level are split together. Their exact
weighted medians are found by iterative histogram refinement, without sorting or collecting rows.
The driver holds only the tree and the histograms, whose size is bounded by the number of shards.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from flatdock.functions.sql import Sql, identifier
from flatdock.llm.documents import join_as_struct, unused_column_name
from flatdock.llm.workspace import Workspace, workspace
from flatdock.operators.columns import aggregate_by, with_columns, with_pushdown_barrier

# Storage overhead per row, excluding the text.
ROW_OVERHEAD_BYTES = 16

_ROW_SIZE_EXPR = f"coalesce(bigint(octet_length(text)), 0) + {ROW_OVERHEAD_BYTES}"
# A key packs a coordinate, a text hash and an id hash. The hashes break ties, so a skewed value
# can be split across shards while identical texts stay adjacent.
_COORDINATE_BITS = 16
_TEXT_BITS = 26
_ID_BITS = 20
_TIEBREAKER_BITS = _TEXT_BITS + _ID_BITS
_TIEBREAKER_EXPR = (
    f"shiftleft(shiftrightunsigned(xxhash64(text), {64 - _TEXT_BITS}), {_ID_BITS})"
    f" + shiftrightunsigned(xxhash64(doc_id), {64 - _ID_BITS})"
)
_HISTOGRAM_CELLS = 1 << 14
_ROWS_PER_RUN = 1 << 12


@dataclass
class _KdNode:
    """A k-d tree node covering ``leaves`` shards, numbered from ``first``.

    ``before`` is the total byte size of all preceding shards. During the median search, ``low`` and
    ``high`` bound the candidate keys, and ``below`` is the byte size of the node's rows with keys
    below that range.
    """

    first: int
    leaves: int
    before: int
    dimension: int = 0
    low: int = 0
    high: int = 0
    below: int = 0
    split: int | None = None

    @property
    def middle(self) -> int:
        return self.first + self.leaves // 2

    def children(self) -> list[_KdNode]:
        left = _KdNode(self.first, self.leaves // 2, self.before)
        return [
            left,
            _KdNode(self.middle, self.leaves - left.leaves, self.before + self.below),
        ]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int = 256 << 20,
    shards: int | None = None,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and a zero-based ``slot`` within the shard to ``docs``.

    ``size`` is the UTF-8 byte length of the text plus 16. Nodes are bisected along the widest of
    the ``dimensions``, relative to the whole table, until they hold about ``target_bytes`` or, if
    given, there are ``shards`` leaves. A node with an odd shard count is split proportionally.
    Every shard is within one document of the mean size, so a document larger than the mean can
    leave shards empty.

    Numeric dimensions preserve their order. Other types are ordered by hash, which co-locates equal
    values. Nulls and non-finite numbers sort first. Ties are broken by text and then by id, so a
    skewed source or a large group of duplicates is still distributed evenly. Only rows that also
    share an id always stay in one shard, each with its own slot. Null text counts as zero bytes,
    ids may be null, and empty input produces an empty result.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Sharding needs a dimension, and a positive size or number of shards"
        )
    with workspace(docs.sparkSession, "shards") as work:
        dim_values = (
            f"array({', '.join(_dimension_value(docs, name) for name in dimensions)})"
        )
        points_df = work.stage(
            docs.selectExpr(
                f"{dim_values} measures",
                f"{_TIEBREAKER_EXPR} tie",
                f"{_ROW_SIZE_EXPR} size",
            )
        )
        bound_exprs = (
            f"{agg}(measures[{i}])"
            for i in range(len(dimensions))
            for agg in ("min", "max")
        )
        n_rows, total_bytes, *bounds = points_df.selectExpr(
            "count(*)", "sum(size)", *bound_exprs
        ).first()
        shards = shards or max(math.ceil((total_bytes or 0) / target_bytes), 1)
        points_df = with_columns(points_df, keys=_keys("measures", "tie", bounds))
        levels = _build_kd_tree(points_df, len(dimensions), shards, total_bytes or 0)

        keys_col = unused_column_name(docs, "keys")
        run_col = unused_column_name(docs, "run")
        n_runs = max(math.ceil(n_rows / shards / _ROWS_PER_RUN), 16)
        offsets_df = _compute_run_offsets(
            work, _traverse_tree(points_df, "keys", levels), n_runs
        )
    temp_exprs = {
        keys_col: _keys(dim_values, _TIEBREAKER_EXPR, bounds),
        run_col: f"pmod({_TIEBREAKER_EXPR}, {n_runs})",
    }
    assigned_df = _traverse_tree(
        with_columns(docs, **temp_exprs, size=_ROW_SIZE_EXPR), keys_col, levels
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY shard, {run_col} ORDER BY doc_id, {keys_col})"
    )
    numbered_df, offset_col = join_as_struct(
        with_columns(assigned_df, slot=row_number_expr),
        offsets_df,
        {"shard": "shard", "run": run_col},
    )
    return with_columns(numbered_df, slot=f"{offset_col}.start + slot - 1").drop(
        keys_col, run_col, offset_col
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as one Parquet file per shard, in slot order."""
    sorted_df = assigned_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(str(path), partitionBy="shard")


def _dimension_value(docs: DataFrame, name: str) -> Sql:
    column = identifier(name)
    if isinstance(docs.selectExpr(column).schema[0].dataType, NumericType):
        return f"if(abs(double({column})) < double('Infinity'), double({column}) / 2, NULL)"
    return f"if({column} IS NULL, NULL, double(hash({column})))"


def _keys(dim_values: Sql, tiebreaker: Sql, bounds: Sequence[float | None]) -> Sql:
    keys = []
    for i, (low, high) in enumerate(zip(bounds[::2], bounds[1::2])):
        normalised = (
            f"({dim_values}[{i}] - ({low!r}D)) / {high - low!r}D"
            if low != high
            else "0"
        )
        coordinate = (
            f"coalesce(bigint({normalised} * {(1 << _COORDINATE_BITS) - 2}) + 1, 0)"
        )
        keys.append(f"shiftleft({coordinate}, {_TIEBREAKER_BITS}) + {tiebreaker}")
    return f"array({', '.join(keys)})"


def _lookup_node_value(nodes: Sequence[_KdNode], values: Iterable[int]) -> Sql:
    """Build an expression that looks up a node's value by ``shard``, or null if no node matches."""
    lookup = ["NULL"] * (nodes[-1].first + 1)
    for node, value in zip(nodes, values):
        lookup[node.first] = f"{value}L"
    return f"get(array({', '.join(lookup)}), shard)"


def _split_key(keys: Sql, nodes: Sequence[_KdNode]) -> Sql:
    return f"get({keys}, int({_lookup_node_value(nodes, (node.dimension for node in nodes))}))"


def _traverse_tree(
    df: DataFrame, keys: Sql, levels: Sequence[Sequence[_KdNode]]
) -> DataFrame:
    """Route each row down the tree and set ``shard`` to the first shard of the node it reaches."""
    df = with_columns(df, shard="0")
    for nodes in levels:
        goes_right = f"{_split_key(keys, nodes)} >= {_lookup_node_value(nodes, (n.split for n in nodes))}"
        right_shard = _lookup_node_value(nodes, (node.middle for node in nodes))
        df = with_columns(df, shard=f"if({goes_right}, int({right_shard}), shard)")
    return with_pushdown_barrier(df, "shard", "shard")


def _build_kd_tree(
    points_df: DataFrame, n_dims: int, shards: int, total_bytes: int
) -> list[list[_KdNode]]:
    """Build the k-d tree breadth-first and return its internal nodes grouped by level."""
    levels: list[list[_KdNode]] = []
    nodes = [_KdNode(0, shards, 0)]
    while nodes := [node for node in nodes if node.leaves > 1]:
        assigned_df = _traverse_tree(points_df, "keys", levels)
        if nodes := _choose_split_dimensions(assigned_df, nodes, n_dims):
            levels.append(nodes)
        while pending_nodes := [node for node in nodes if node.split is None]:
            _narrow_median_search(assigned_df, pending_nodes, total_bytes / shards)
        nodes = [child for node in nodes for child in node.children()]
    return levels


def _choose_split_dimensions(
    assigned_df: DataFrame, nodes: list[_KdNode], n_dims: int
) -> list[_KdNode]:
    """Return the non-empty nodes, each initialised for a median search on its widest dimension."""
    extents = ", ".join(f"array(min(keys[{i}]), max(keys[{i}]))" for i in range(n_dims))
    bounding_boxes = dict(
        aggregate_by(assigned_df, ["shard"], box=f"array({extents})").collect()
    )
    nodes = [node for node in nodes if node.first in bounding_boxes]
    for node in nodes:
        widths = [
            (high >> _TIEBREAKER_BITS) - (low >> _TIEBREAKER_BITS)
            for low, high in bounding_boxes[node.first]
        ]
        node.dimension = widths.index(max(widths))
        node.low, node.high = bounding_boxes[node.first][node.dimension]
    return nodes


def _narrow_median_search(
    assigned_df: DataFrame, nodes: list[_KdNode], shard_bytes: float
) -> None:
    """Narrow each node's key range to one histogram bin, and set its split if one key remains."""
    n_bins = max(_HISTOGRAM_CELLS // len(nodes), 8)
    low = _lookup_node_value(nodes, (n.low for n in nodes))
    high = _lookup_node_value(nodes, (n.high for n in nodes))
    keyed_df = with_columns(
        assigned_df, key=_split_key("keys", nodes), low=low, high=high
    )
    binned_df = with_columns(
        keyed_df.filter("key BETWEEN low AND high"),
        cell=f"(key - low) DIV ((high - low) DIV {n_bins} + 1)",
    )
    histogram_df = aggregate_by(
        binned_df, ["shard", "cell"], size="sum(size)", a="min(key)", z="max(key)"
    )
    bins_by_node = itertools.groupby(
        sorted(histogram_df.collect()), lambda bin_row: bin_row[0]
    )
    for node, (_, node_bins) in zip(nodes, bins_by_node, strict=True):
        # Derive the target from a global byte offset so errors do not accumulate across levels.
        target_left_bytes = node.middle * shard_bytes - node.before
        bin_bytes = 0
        for bin_row in node_bins:
            node.below += bin_bytes
            bin_bytes, node.low, node.high = bin_row[2:]
            if node.below + bin_bytes > target_left_bytes:
                break
        if node.low == node.high:
            goes_left = node.below + bin_bytes / 2 <= target_left_bytes
            node.split = node.low + goes_left
            node.below += bin_bytes * goes_left


def _compute_run_offsets(
    work: Workspace, assigned_df: DataFrame, n_runs: int
) -> DataFrame:
    """Compute each run's first slot. Shards are salted into runs so no task numbers a whole shard."""
    salted_df = with_columns(assigned_df, run=f"pmod(tie, {n_runs})")
    counts_df = aggregate_by(salted_df, ["shard", "run"], n="count(*)")
    offset_expr = "sum(n) OVER (PARTITION BY shard ORDER BY run) - n"
    return work.publish(counts_df.selectExpr("shard", "run", f"{offset_expr} AS start"))
