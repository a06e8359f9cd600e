"""Cluster similar texts by verifying candidate pairs from MinHash LSH buckets.

The result matches an all-pairs comparison within each bucket, without enumerating those pairs.
Each text is first compared with just one text that shares a bucket, which is enough to merge most
of a near-duplicate cluster. Then, in buckets that still contain several clusters, a growing
fraction of the members is selected as pivots. Each pivot is compared only with members of other
clusters and is then removed from the bucket. A bucket is resolved when one cluster remains or its
only pair has been compared, so bucket sizes are never capped and no match is lost.

A large near-duplicate cluster fills a bucket in every band. Those buckets share one pool of its
members, so each member is assigned to a tile once and compared with each pivot once, regardless of
how many bands they share.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flatdock.functions.sql import Sql
from flatdock.llm.union_find import UnionFind
from flatdock.llm.workspace import Workspace
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.settings import overridden

_LEAST_GROWTH, _MOST_GROWTH = 4, 64
# Target size of a tile: the subset of a bucket that one task compares with the pivots.
_TILE_MEMBERS = 512
# A bucket uses its largest cluster's pool if it contains at least 1 / _POOL_FACTOR of that cluster.
_POOL_FACTOR = 8
_PAIR = ["low", "high"]
# The JVM won't JIT-compile larger methods, such as a join fused with a predicate on wide sketches.
_SHORT_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@dataclass(frozen=True)
class Jaccard:
    """Match texts whose element sets have a Jaccard similarity of at least ``percent``.

    ``elements`` maps a text to an array of elements, which may contain duplicates. A sketch has
    ``sketch_words`` * 64 bits and is accurate for sets of up to roughly that many elements.
    """

    elements: Callable[[Sql], Sql]
    percent: int
    sketch_words: int

    def verdicts(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Add a ``similar`` flag to ``pairs``, based on the exact Jaccard similarity of their texts.

        Counting duplicate elements can only overestimate similarity, so the arrays are deduplicated
        only for pairs that pass the check with duplicates included.
        """
        # Join the pivot's text first, so the expensive comparison is partitioned by the other node.
        joined = pairs
        for side in _PAIR:
            joined = joined.join(
                texts.selectExpr(f"node AS {side}", f"text AS {side}_text"), side
            )
        sets = with_columns(
            joined, one=self.elements("low_text"), other=self.elements("high_text")
        )
        with_threshold = with_columns(
            sets, needed=f"{100 + self.percent}L * size(array_union(one, other))"
        )
        similar_expr = (
            "100L * (size(one) + size(other)) >= needed AND "
            "100L * (size(array_distinct(one)) + size(array_distinct(other))) >= needed AS similar"
        )
        return with_threshold.selectExpr(*pairs.columns, similar_expr)

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Compute each node's set size and an XOR bitmap in which each element flips one bit."""
        # Spark generates code for exploding a column, but not a lambda expression. explode_outer
        # avoids an inferred filter on empty arrays, which would recompute the sets.
        sets = texts.selectExpr(
            "node", f"array_distinct({self.elements('text')}) AS elements"
        )
        exploded = sets.selectExpr(
            "node", "explode_outer(elements) AS element"
        ).dropna()
        bits = with_columns(
            exploded, bit=f"pmod(hash(element), {64 * self.sketch_words})"
        )
        bitmasks = bits.selectExpr(
            "node", "shiftright(bit, 6) word", "shiftleft(1L, bit & 63) flip"
        )
        word_exprs = ", ".join(
            f"coalesce(bit_xor(flip) FILTER (WHERE word = {word}), 0L)"
            for word in range(self.sketch_words)
        )
        return aggregate_by(
            bitmasks, ["node"], set_size="count(*)", sketch=f"array({word_exprs})"
        )

    def may_hold(self, one: Sql, other: Sql) -> Sql:
        """Build a prefilter on two rows of :meth:`sketches` that has no false negatives.

        Shared elements cancel out, so the Hamming distance between the bitmaps is a lower bound on
        the size of the sets' symmetric difference.
        """
        hamming_distance = " + ".join(
            f"bit_count({one}.sketch[{word}] ^ {other}.sketch[{word}])"
            for word in range(self.sketch_words)
        )
        min_difference = (
            f"greatest(abs({one}.set_size - {other}.set_size), {hamming_distance})"
        )
        limit = f"{100 - self.percent} * ({one}.set_size + {other}.set_size)"
        return f"({100 + self.percent} * {min_difference} <= {limit})"


def link_similar(
    work: Workspace, members: DataFrame, texts: DataFrame, similarity: Jaccard
) -> UnionFind:
    """Cluster all similar nodes that share a bucket.

    ``members`` holds materialised (``bucket``, ``node``) rows, and ``texts`` has each node's ``text``
    at least once. Node ids must be uniformly distributed over the 64-bit range, as hashes are.
    """
    bucket_sizes = aggregate_by(members, ["bucket"], n="count(*)")
    members = work.stage(
        members.join(work.stage(bucket_sizes.filter("n > 1")), "bucket", "left_semi")
    )
    min_nodes = work.stage(aggregate_by(members, ["bucket"], first="min(node)"))
    min_neighbours = work.stage(
        aggregate_by(members.join(min_nodes, "bucket"), ["node"], low="min(first)")
    )
    texts = work.stage(
        texts.join(min_neighbours, "node", "left_semi").dropDuplicates(["node"])
    )
    initial_pairs = min_neighbours.filter("low < node").selectExpr(
        "low", "node AS high"
    )
    compared = work.stage(similarity.verdicts(initial_pairs, texts))
    clusters = UnionFind(work)
    clusters.attach(compared.filter("similar").select("high", "low"))

    if (
        members := _filter_unresolved_buckets(work, clusters, members, compared)
    ) is None:
        return clusters
    unresolved_texts = texts.join(members.select("node").distinct(), "node")
    sketches = work.stage(similarity.sketches(unresolved_texts))
    compared = compared.select(_PAIR)
    n_pivots = 1
    n_texts = min_neighbours.count()
    while members is not None:
        pairs = _find_candidate_pairs(members, sketches, n_pivots, similarity).join(
            compared, _PAIR, "left_anti"
        )
        with overridden(work.spark, _SHORT_METHODS):
            results = work.stage(similarity.verdicts(pairs, texts))
        edges = results.filter("similar").selectExpr(
            "low_root AS low", "high_root AS high"
        )
        clusters.unite(edges)
        compared = compared.union(results.select(_PAIR))
        n_edges = edges.count()
        if (members := members.filter(f"NOT {_is_pivot(n_pivots)}")).isEmpty():
            break
        if n_edges:
            members = _filter_unresolved_buckets(work, clusters, members)
        # More than one edge per text is redundant, so add pivots slowly while they find many edges.
        n_pivots *= min(max(n_texts // (n_edges + 1), _LEAST_GROWTH), _MOST_GROWTH)
    return clusters


def _filter_unresolved_buckets(
    work: Workspace,
    clusters: UnionFind,
    members: DataFrame,
    compared: DataFrame | None = None,
) -> DataFrame | None:
    """Return the members of buckets that contain several clusters, or None if there are none.

    Buckets whose only pair is already in ``compared`` are resolved and excluded. ``n_pooled`` is the
    total size of the bucket's largest cluster if the bucket uses its pool, and null otherwise.
    """
    with_roots = work.stage(clusters.find(members.select("bucket", "node")))
    bucket_stats = aggregate_by(
        aggregate_by(
            with_roots,
            ["bucket", "root"],
            n="count(*)",
            first="min(node)",
            last="max(node)",
        ),
        ["bucket"],
        n_members="sum(n)",
        n_main="max(n)",
        main_root="max_by(root, n)",
        first="min(first)",
        last="max(last)",
    )
    unresolved = bucket_stats.filter("n_main < n_members")
    if compared is not None:
        is_only_pair = expr("n_members = 2 AND first = low AND last = high")
        unresolved = unresolved.join(compared, is_only_pair, "left_anti")
    cluster_sizes = aggregate_by(clusters.parents, ["root"], n_pooled="count(*) + 1")
    pools = cluster_sizes.filter(f"n_pooled > {_TILE_MEMBERS}")
    uses_pool = expr(f"main_root = root AND n_pooled <= {_POOL_FACTOR} * n_main")
    unresolved = work.stage(
        unresolved.join(pools, uses_pool, "left").drop("first", "last", "root")
    )
    return (
        None
        if unresolved.isEmpty()
        else work.stage(with_roots.join(unresolved, "bucket"))
    )


def _is_pivot(n_pivots: int) -> Sql:
    """Build a predicate that selects approximately the ``n_pivots`` smallest nodes in a bucket."""
    return f"(node / pow(2, 64) + 0.5 <= {n_pivots} / n_members)"


def _find_candidate_pairs(
    members: DataFrame, sketches: DataFrame, n_pivots: int, similarity: Jaccard
) -> DataFrame:
    """Pair each pivot with the bucket members from other clusters that pass the sketch prefilter.

    A bucket's largest cluster has dedicated tiles, which its own pivots skip. Once every member is
    a pivot, that cluster probes no tiles, because all other members already probe its tiles.
    """
    n_other_tiles = f"ceil((n_members - n_main) / {_TILE_MEMBERS})"
    n_main_tiles = f"ceil(coalesce(n_pooled, n_main) / {_TILE_MEMBERS})"
    member_tile = f"if(root = main_root, -1 - pmod(node, {n_main_tiles}), pmod(node, {n_other_tiles}))"
    probe_tiles = f"explode(sequence(if(root = main_root, 0, -{n_main_tiles}), {n_other_tiles} - 1))"
    should_probe = (
        f"{_is_pivot(n_pivots)} AND (root != main_root OR n_members > {n_pivots})"
    )
    tiled_pivots = _assign_tiles(
        with_columns(members.filter(should_probe), tile=probe_tiles), sketches
    )
    tiled_members = _assign_tiles(with_columns(members, tile=member_tile), sketches)
    join_condition = (
        "a.pooled = b.pooled AND a.owner = b.owner AND a.tile = b.tile AND a.root != b.root "
        f"AND (a.tile < 0 OR a.node < b.node) AND {similarity.may_hold('a', 'b')} "
        "AND (NOT a.pooled OR arrays_overlap(a.buckets, b.buckets))"
    )
    pairs = tiled_pivots.alias("a").join(tiled_members.alias("b"), expr(join_condition))
    ordered_pairs = pairs.selectExpr(
        "least(a.node, b.node) AS low",
        "greatest(a.node, b.node) AS high",
        "least(a.root, b.root) AS low_root",
        "greatest(a.root, b.root) AS high_root",
    )
    return ordered_pairs.dropDuplicates(_PAIR)


def _assign_tiles(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return one row per node and distinct tile, with the node's sketch.

    A tile's ``owner`` is a bucket or a pool. Pooled rows keep their source ``buckets``, so that
    comparisons can be restricted to nodes that share a bucket.
    """
    nodes = aggregate_by(
        with_columns(members, pooled="tile < 0 AND n_pooled IS NOT NULL"),
        ["node"],
        root="first(root)",
        seats="collect_set(struct(pooled, if(pooled, main_root, bucket) AS owner, tile))",
        buckets="collect_set(bucket) FILTER (WHERE pooled)",
    )
    assignments = (
        nodes.join(sketches, "node").selectExpr("*", "inline(seats)").drop("seats")
    )
    return with_columns(assignments, buckets="if(pooled, buckets, NULL)")
