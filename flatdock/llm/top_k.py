"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Queries and candidates are hash-partitioned into blocks of bounded size, and each block pair is
processed in one task. The task sorts the candidates by each dimension and scans those lists
sequentially, tightening lower and upper score bounds until no other candidate can enter a query's
top k. Only those k candidates are scored exactly and emitted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flatdock.llm.arrays import unpack_list_array
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.tasks import ship_library

_BLOCK_KEYS = ["query_block", "candidate_block"]
_HIT_COLUMNS = ["query_id", "query_hash", "vec_id", "score"]
_INT64_INFO = np.iinfo(np.int64)
# Small batches keep the score bounds in the CPU cache and let most candidates be pruned early.
_QUERY_BATCH_SIZE = 64


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each x in ``embedding`` to floor(scale * x).

    Rows are dropped if the embedding is null or contains a null or non-finite value.
    Results are clamped to the int64 range.
    """
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('Infinity'), false))"
    )
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x)))"
    return embeddings.filter(is_finite).selectExpr("vec_id", f"{vector_expr} AS vector")


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The score
    is the inner product, with ties broken by the smaller id. ``exclude_own`` skips candidates with
    the query's id. A query with fewer than ``k`` candidates returns all of them, possibly none.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Duplicate candidates can occupy multiple ranks. Queries are deduplicated, but different vectors
    with the same id are ranked separately. Scores are clamped to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(queries.sparkSession)
    counts = [
        max(math.ceil(df.count() / block_rows), 1) for df in (queries, candidates)
    ]
    block_counts = dict(zip(_BLOCK_KEYS, counts))

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_block(query_rows, candidate_rows, k, exclude_own)

    cogrouped = _replicate_across_blocks(queries, block_counts, "query_block").cogroup(
        _replicate_across_blocks(candidates, block_counts, "candidate_block")
    )
    hits = cogrouped.applyInArrow(
        search_block_pair, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
    )
    rank = "row_number() OVER (PARTITION BY query_id, query_hash ORDER BY score DESC, vec_id)"
    return hits.selectExpr("query_id", f"{rank} AS rank", "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _replicate_across_blocks(
    df: DataFrame, block_counts: dict[str, int], block_col: str
):
    """Hash distinct rows into ``block_col`` and replicate them across the other side's blocks."""
    valid_df = df.selectExpr(
        "bigint(vec_id) vec_id", "CAST(vector AS array<bigint>) vector"
    ).filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    distinct_df = aggregate_by(valid_df, ["vec_id", "vector"], copies="count(*)")
    block_exprs = {
        name: f"explode(sequence(0, {count - 1}))"
        for name, count in block_counts.items()
    }
    block_exprs[block_col] = f"int(pmod(row_hash, {block_counts[block_col]}))"
    hashed_df = with_columns(distinct_df, row_hash="xxhash64(vec_id, vector)")
    return with_columns(hashed_df, **block_exprs).groupBy(*_BLOCK_KEYS)


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return pa.table(dict.fromkeys(_HIT_COLUMNS, pa.array([], pa.int64())))
    candidates = candidates.sort_by("vec_id")
    copies = np.minimum(candidates["copies"].to_numpy(), k)
    candidates = candidates.take(np.arange(candidates.num_rows).repeat(copies))
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    weights, values, sentinel = _to_exact_matrices(
        queries["vector"], candidates["vector"]
    )
    sorted_lists = SortedLists(values)
    hits = []
    for start in range(0, len(weights), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        excluded = (query_ids[batch, None] == candidate_ids) & exclude_own
        hits += [
            (start + q, c)
            for q, c in select_best(sorted_lists, weights[batch], excluded, k, sentinel)
        ]
    query_idx, candidate_idx = map(np.concatenate, zip(*hits))
    scores = (
        (weights[query_idx] * values[candidate_idx])
        .sum(axis=1)
        .clip(_INT64_INFO.min, _INT64_INFO.max)
    )
    hashes = queries["row_hash"].to_numpy()
    columns = [
        query_ids[query_idx],
        hashes[query_idx],
        candidate_ids[candidate_idx],
        scores.astype(np.int64),
    ]
    return pa.table(columns, _HIT_COLUMNS)


def _to_exact_matrices(
    *vector_columns: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return both matrices in the fastest exact dtype, plus a sentinel below every score bound."""
    ragged = [unpack_list_array(column.combine_chunks()) for column in vector_columns]
    n_dims = max(int(np.diff(offsets).max(initial=1)) for offsets, _ in ragged)
    matrices = []
    max_magnitude = 4 * n_dims * len(vector_columns[1])
    for offsets, items in ragged:
        matrix = np.zeros((len(offsets) - 1, n_dims), np.int64)
        matrix[np.arange(n_dims) < np.diff(offsets)[:, None]] = items.to_numpy()
        max_magnitude *= max(int(matrix.max()), -int(matrix.min()), 1)
        matrices.append(matrix)
    dtype = (
        np.float64
        if max_magnitude < 2**53
        else np.int64 if max_magnitude < 2**63 else object
    )
    return matrices[0].astype(dtype), matrices[1].astype(dtype), -max_magnitude


class SortedLists:
    """Per-dimension sorted candidate lists and the value bounds derived from scanning them.

    A query needs high values where its weight is positive and low values elsewhere. Queries share
    the lists, so each list is scanned from both ends. Each step reads half of the unread entries.
    """

    def __init__(self, values: np.ndarray):
        self._rows = values.argsort(axis=0)
        self._values = np.take_along_axis(values, self._rows, axis=0)
        self._steps: list[tuple[np.ndarray, np.ndarray]] = []
        self._depth = 0
        self._known = np.zeros_like(values)
        self._unread = np.ones(values.shape, bool)

    def after(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum and difference of each element's upper and lower bounds after ``step``."""
        while len(self._steps) <= step:
            self._read_on()
        return self._steps[step]

    def _read_on(self) -> None:
        length = len(self._values)
        start, self._depth = self._depth, self._depth + max(
            (length - 2 * self._depth) // 4, 1
        )
        for chunk in (
            slice(start, self._depth),
            slice(length - self._depth, length - start),
        ):
            np.put_along_axis(
                self._known, self._rows[chunk], self._values[chunk], axis=0
            )
            np.put_along_axis(self._unread, self._rows[chunk], False, axis=0)
        low = self._values[self._depth - 1]
        high = self._values[length - self._depth]
        sums = np.where(self._unread, high + low, 2 * self._known)
        self._steps.append((sums, np.where(self._unread, high - low, 0)))


def select_best(
    sorted_lists: SortedLists,
    weights: np.ndarray,
    excluded: np.ndarray,
    k: int,
    sentinel: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the top-k (query, candidate) indices for the queries resolved at each scan step."""
    queries = np.arange(excluded.shape[0])
    candidates = np.arange(excluded.shape[1])
    # Scale the scores so that subtracting the candidate index only breaks ties.
    weights = weights * len(candidates)
    step = 0
    while len(queries):
        sums, differences = sorted_lists.after(step)
        midpoint = weights[queries] @ sums[candidates].T - candidates
        radius = abs(weights[queries]) @ differences[candidates].T
        lower = np.where(excluded, sentinel, midpoint - radius)
        upper = midpoint + radius
        kth = max(len(candidates) - k, 0)
        excluded = excluded | (upper < np.partition(lower, kth, axis=1)[:, kth, None])
        resolved = len(candidates) - excluded.sum(axis=1) <= k
        rows, columns = np.nonzero(~excluded[resolved])
        yield queries[resolved][rows], candidates[columns]
        active = ~excluded[~resolved].all(axis=0)
        queries = queries[~resolved]
        candidates = candidates[active]
        excluded = excluded[~resolved][:, active]
        step += 1
