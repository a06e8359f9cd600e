from collections import Counter, defaultdict

import pytest

from flatdock.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from flatdock.sources.local import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import plan_nodes

BUDGETS = [0.0, 0.2, 0.21, 1.5, 3.0]
WEIGHTS = {"Zed": 5, "empty": 2, "hot": 1, "long": 5, "~": 2, "é": 1, None: 5}
ROWS = [
    *((i, "w " * (1 + i % 7), "hot") for i in range(6000)),
    *(
        (7000 + i, generate_text(i, 5 + i % 40), ("Zed", "é", None)[i % 3])
        for i in range(300)
    ),
    *((None, text, "~") for text in EDGE_CASE_TEXTS),
    (8000, "said twice", "~"),
    (8000, "said twice", "~"),
    (8001, None, "empty"),
    (8002, generate_text(0, 30_000), "long"),
]


@pytest.fixture(scope="module")
def plan(cluster):
    docs_df = with_conflicting_columns(documents(cluster, ROWS))
    return plan_mix(
        docs_df, assign_cyclic_weights(docs_df, [5, 2, 1]), BUDGETS
    ).collect()


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    assert (
        dict(assign_cyclic_weights(documents(spark, ROWS), [5, 2, 1]).collect())
        == WEIGHTS
    )


@pytest.mark.parametrize("budget", BUDGETS)
def test_sampled_size_per_source_is_within_half_a_document_of_target(plan, budget):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(brute_force.words(text))
    rows = [row for row in plan if row.budget == budget]
    assert len(rows) == len(ROWS) and conflicting_columns_preserved(rows[::100])
    for source, target in brute_force.mix_targets(sizes, WEIGHTS, budget, 2).items():
        source_rows = [row for row in rows if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(row.copies <= (2 if row.size else 0) for row in source_rows)


def test_larger_mix_is_superset_of_smaller_mixes(plan):
    copies = defaultdict(list)
    for row in sorted(plan, key=lambda row: row.budget):
        copies[row.doc_id, row.text].append(row.copies)
    assert all(counts == sorted(counts) for counts in copies.values())


def test_mix_matches_plan_regardless_of_partitioning_without_sorting(spark, plan):
    docs_df = with_conflicting_columns(documents(spark, ROWS[::-1]))
    mixed_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, [5, 2, 1]), 1.5)
    assert mixed_df.columns == docs_df.columns
    assert not {"Sort", "Window", "ArrowEvalPython", "BatchEvalPython"} & set(
        plan_nodes(mixed_df)
    )
    expected = [
        (r.doc_id, r.text) for r in plan if r.budget == 1.5 for _ in range(r.copies)
    ]
    assert Counter(map(tuple, mixed_df.select("doc_id", "text").collect())) == Counter(
        expected
    )


def test_excludes_sources_with_null_or_missing_weight(spark):
    docs_df = documents(spark, [(1, "a b", "x"), (2, "c d", "y"), (3, "e f", "z")])
    weights_df = create_local_df(
        spark, [("x", 1.0), ("y", None)], "source string, weight double"
    )
    assert [row.doc_id for row in mix_sources(docs_df, weights_df).collect()] == [1, 1]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, [1])).collect() == []
