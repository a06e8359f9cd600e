import numpy as np
import pyarrow as pa
import pytest

from flatdock.llm.near_dedup import (
    MinMaxHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import as_multiset

STORY = generate_text("story", 400)
LONG = generate_text("long", 40_000)
BOUNDARY_WORDS = generate_text("edge", 104, vocabulary=10**6).split()
ROWS = [
    *((100 + i, replace_words(STORY, 2 * i)) for i in range(150)),
    *((300 + i, generate_text("copy", 30)) for i in range(100)),
    *(
        (20 - i, " ".join(generate_text("chain", 200).split()[10 * i :][:100]))
        for i in range(8)
    ),
    (30, " ".join(BOUNDARY_WORDS)),
    (31, " ".join(BOUNDARY_WORDS[:79])),
    (32, " ".join(BOUNDARY_WORDS[26:])),
    (40, "Two\tWORDS"),
    (41, " two words\n"),
    (42, "two words more"),
    (43, "ÉCOLE"),
    (44, "école"),
    (50, LONG),
    (51, replace_words(LONG, 5, 39_000)),
    (52, f"{LONG[:100_000]} {generate_text('other', 30_000)}"),
    (60, "said twice"),
    (60, "said twice"),
    (None, "said twice"),
    (None, "nobody's"),
    *((70 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
]


@pytest.fixture(scope="module")
def found(cluster):
    return find_near_duplicates(
        with_conflicting_columns(documents(cluster, ROWS))
    ).collect()


def test_components_match_brute_force(found):
    results = [
        (row.doc_id, row.n_shingles, row.component_id, row.kept) for row in found
    ]
    assert as_multiset(results) == as_multiset(brute_force.near_duplicates(ROWS))
    assert conflicting_columns_preserved(found)


def test_threshold_is_inclusive_and_matches_are_transitive(found):
    components = {row.doc_id: row.component_id for row in found}
    assert [components[i] for i in (31, 32, 20, 41, 44, 51, 52)] == [
        30,
        32,
        13,
        40,
        44,
        50,
        52,
    ]


def test_min_and_max_hashes_give_unbiased_similarity_estimates():
    texts = pa.array([" ".join(BOUNDARY_WORDS[:79]), " ".join(BOUNDARY_WORDS[25:])])
    signatures = (MinMaxHash(seed=seed).signatures(texts)[1] for seed in range(40))
    matches = np.array([left == right for left, right in signatures])
    for half in np.hsplit(matches, 2):
        assert half.mean() == pytest.approx(0.5, abs=0.02)


def test_keeps_exactly_one_row_per_component(spark, found):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert as_multiset(deduped_df.select("doc_id", "text")) == as_multiset(
        {(r.doc_id, r.text) for r in found if r.kept}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
