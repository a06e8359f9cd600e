"""Detect resent files from duplicate content or from replacements declared by the sender."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatdock import settings
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.operators.lookup import LookupTable, salted_join, join_lookup
from flatdock.operators.running import number_lines
from flatdock.storage import checkpoint, staged

# Split a hex SHA-256 digest into four numbers whose per-file sums cannot overflow.
_DIGEST_SUMS = {
    f"sum_{start}": f"sum(cast(conv(substr(digest, {start}, 16), 16, 10) AS decimal(28)))"
    for start in (1, 17, 33, 49)
}
# Broadcast joins run in a single stage, so it is cheap to chain several per iteration.
_STEPS_PER_BROADCAST = 7
_BYTES_PER_WALK = 40


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return the files that are line-for-line duplicates of a file with a lower id.

    A cheap order-independent checksum rules out most files without shuffling any lines. The
    remaining candidates are compared by the sum of the SHA-256 digests of their numbered lines,
    so no file has to be collected into a single partition.
    """
    checksums = aggregate_by(
        lines, ["file_id"], line_count="count(*)", xor="bit_xor(xxhash64(line))"
    )
    candidates = LookupTable(_with_original_file_id(checksums).select("file_id")).join(
        lines, "left_semi"
    )
    digests = with_columns(
        number_lines(candidates), digest="sha2(line_no || ':' || line, 256)"
    )
    fingerprints = aggregate_by(
        digests, ["file_id"], line_count="count(*)", **_DIGEST_SUMS
    )
    return (
        _with_original_file_id(fingerprints)
        .filter("file_id != original_file_id")
        .select("file_id", "original_file_id", "line_count")
    )


def compare_replacements(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count the ``kept_lines``, ``added_lines`` and ``removed_lines`` of each replacement file.

    Both files must have lines, which are compared as multisets. Only the replacement's lines are
    looked up, so a file with many replacements is not read once for each of them.
    """
    pair_columns = ["file_id", "replaces_file_id"]
    pairs = (
        deliveries.filter("replaces_file_id != file_id").select(pair_columns).distinct()
    )
    new_counts = aggregate_by(
        join_lookup(lines, pairs, "inner"), [*pair_columns, "line"], copies="count(*)"
    )

    replaced_ids = pairs.selectExpr("replaces_file_id AS file_id").distinct()
    old_lines = join_lookup(lines, replaced_ids, "left_semi").withColumnRenamed(
        *pair_columns
    )
    old_counts = aggregate_by(
        old_lines, ["replaces_file_id", "line"], old_copies="count(*)"
    )
    old_totals = aggregate_by(old_lines, ["replaces_file_id"], old_lines="count(*)")

    new_totals = aggregate_by(
        join_lookup(
            new_counts, old_counts, keys=["replaces_file_id", "line"], spread="file_id"
        ),
        pair_columns,
        new_lines="sum(copies)",
        kept_lines="sum(least(copies, coalesce(old_copies, 0)))",
    )
    totals = join_lookup(
        new_totals, old_totals, "inner", keys=["replaces_file_id"], spread="file_id"
    )
    return totals.selectExpr(
        *pair_columns,
        "kept_lines",
        "new_lines - kept_lines AS added_lines",
        "old_lines - kept_lines AS removed_lines",
    )


def trace_replacements(deliveries: DataFrame) -> DataFrame:
    """Follow ``replaces_file_id`` to find each file's ``original_file_id`` and chain ``depth``.

    If the chain runs into a cycle, both are null and ``looped`` is true. Each iteration extends
    a file's chain by the entire chain of its current ancestor (pointer jumping), so the number
    of iterations is logarithmic in the length of the longest chain.
    """
    files = deliveries.selectExpr("file_id", "replaces_file_id AS reached").distinct()
    known_ids = files.selectExpr("file_id AS reached")
    edges = join_lookup(
        files.dropna(), known_ids, "left_semi", keys=["reached"], spread="file_id"
    )
    chains = _resolve_chains(
        edges.selectExpr("file_id", "reached", "1L AS depth", "false AS ended")
    )
    return (
        files.select("file_id")
        .join(chains, "file_id", "left")
        .selectExpr(
            "file_id",
            "if(NOT ended, NULL, coalesce(reached, file_id)) AS original_file_id",
            "if(NOT ended, NULL, coalesce(depth, 0)) AS depth",
            "ended IS FALSE AS looped",
        )
    )


def _resolve_chains(chains: DataFrame) -> DataFrame:
    """Extend the chains until no more of them reach a root.

    If any unresolved chain has a root, the shortest such chain reaches it in the next iteration.
    An iteration that resolves none therefore proves that all remaining chains lead to cycles.

    Each iteration is staged as a table. A checkpoint would preserve Spark's size estimate, whose
    digit count would double with every self-join until query planning stalls.
    """
    max_broadcast_rows = (
        settings.BROADCAST_BYTES.get(chains.sparkSession) // _BYTES_PER_WALK
    )
    unresolved = None
    with ExitStack() as stack:
        while True:
            chains, previous_unresolved = (
                stack.enter_context(staged(chains)),
                unresolved,
            )
            total, unresolved = chains.selectExpr(
                "count(*)", "count_if(NOT ended)"
            ).first()
            if unresolved in (0, previous_unresolved):
                return checkpoint(chains)
            chains = _extend_chains(chains, broadcast=total <= max_broadcast_rows)


def _extend_chains(chains: DataFrame, broadcast: bool) -> DataFrame:
    """Run one pointer-jumping iteration. Large joins are salted, as shared ancestors cause skew."""
    next_hops = chains.toDF("reached", "next", "next_depth", "next_ended")
    active = chains.filter("NOT ended")
    for _ in range(_STEPS_PER_BROADCAST if broadcast else 1):
        if broadcast:
            active = active.join(F.broadcast(next_hops), "reached", "left")
        else:
            active = salted_join(
                active, next_hops, ["reached"], "left", spread="file_id"
            )
        active = active.selectExpr(
            "file_id",
            "coalesce(next, reached) AS reached",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_ended, true) AS ended",
        )
    return active.union(chains.filter("ended"))


def _with_original_file_id(fingerprints: DataFrame) -> DataFrame:
    """Return files that match another on all non-id columns, with the lowest id in their group."""
    fingerprints = checkpoint(fingerprints)
    keys = [name for name in fingerprints.columns if name != "file_id"]
    groups = aggregate_by(
        fingerprints, keys, original_file_id="min(file_id)", files="count(*)"
    )
    return join_lookup(
        fingerprints, groups.filter("files > 1"), "inner", keys=keys, spread="file_id"
    )
