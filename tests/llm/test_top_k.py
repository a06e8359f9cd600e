import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatdock.llm.top_k import SortedLists, quantise, select_best, top_k_search
from flatdock.sources.local import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from tests.support.frames import as_multiset, plan_text


def make_vectors_df(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, vector array<bigint>")


def run_select_best(values, weights, k):
    excluded = np.zeros((len(weights), len(values)), bool)
    return list(select_best(SortedLists(values), weights, excluded, k, -(2**60)))


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 40), st.integers(1, 4), st.integers(1, 6))
def test_sorted_access_finds_top_k_and_breaks_ties_by_position(seed, n_rows, n_dims, k):
    rng = np.random.default_rng(seed)
    values = rng.integers(-2, 3, (n_rows, n_dims))
    weights = rng.integers(-2, 3, (5, n_dims))
    actual = sorted(
        pair for step in run_select_best(values, weights, k) for pair in zip(*step)
    )
    top_indices = np.argsort(-weights @ values.T, axis=1, kind="stable")[:, :k]
    assert actual == sorted(
        (query, row) for query in range(5) for row in top_indices[query]
    )


def test_scan_stops_early_when_no_unseen_row_can_qualify():
    values = np.random.default_rng(0).integers(-5, 6, (1000, 4))
    values[[17, 400]] = 100
    ((_, rows),) = run_select_best(values, np.ones((1, 4), np.int64), 2)
    assert rows.tolist() == [17, 400]


@pytest.mark.parametrize("largest", [2, 10**7, 10**9])
def test_blockwise_search_matches_brute_force(cluster, largest):
    rng = random.Random(largest)
    rows = [
        (i, [rng.randint(-largest, largest) for _ in range(6)]) for i in range(-10, 120)
    ]
    rows += [(200 + i, rows[10][1]) for i in range(60)]
    rows += [(301, [largest] * 6)] * 7 + [(310, []), (320, [largest]), (330, [0] * 6)]
    queries = [row for row in rows if row[0] % 10 == 0]
    invalid_rows = [(None, [largest] * 6), (340, None), (350, [largest, None])]
    result_df = top_k_search(
        make_vectors_df(cluster, queries + queries[:2] + invalid_rows),
        with_conflicting_columns(make_vectors_df(cluster, rows + invalid_rows)),
        5,
        block_rows=16,
    )
    assert as_multiset(result_df) == as_multiset(brute_force.top_k(queries, rows, 5))
    assert "Cartesian" not in plan_text(result_df) and "Broadcast" not in plan_text(
        result_df
    )


def test_few_or_no_candidates(spark):
    pair_df = make_vectors_df(spark, [(1, [2]), (2, [-3])])
    empty_df = make_vectors_df(spark, [])
    assert as_multiset(top_k_search(pair_df, pair_df, 5)) == as_multiset(
        [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert as_multiset(
        top_k_search(pair_df, pair_df, 1, exclude_own=False)
    ) == as_multiset([(1, 1, 1, 4), (2, 1, 2, 9)])
    assert top_k_search(pair_df.limit(1), pair_df.limit(1), 5).collect() == []
    assert (
        top_k_search(pair_df, empty_df, 5).collect()
        == top_k_search(empty_df, pair_df, 5).collect()
        == []
    )


def test_quantise_rounds_down_and_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None]),
        (4, [float("nan")]),
        (5, [-float("inf")]),
    ]
    embeddings_df = create_local_df(
        spark, [*rows, (6, [1e30])], "vec_id bigint, embedding array<float>"
    )
    quantised_df = quantise(embeddings_df)
    assert as_multiset(quantised_df) == as_multiset([(1, [128, -1]), (6, [2**63 - 1])])
    assert {
        row.score for row in top_k_search(quantised_df, quantised_df, 1).collect()
    } == {2**63 - 1}
