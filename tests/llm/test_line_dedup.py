from collections import Counter

import pyarrow.parquet as pq
import pytest

from flatdock.llm.line_dedup import (
    LineMinHash,
    drop_repeated_lines,
    find_repeated_lines,
)
from flatdock.llm.workspace import Workspace
from flatdock.sources.local import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import as_multiset, plan_nodes, plan_text

NOTICE = generate_text("notice", 60)
LONG = generate_text("long", 15_000)
BOUNDARY_LINE = generate_text("edge", 30, vocabulary=10**6).replace(" ", "語")[:107]
ROWS = [
    *(
        (
            100 + i,
            f"{generate_text(i, 12)}\n\n{replace_words(NOTICE, i % 60)}\nShare this",
        )
        for i in range(120)
    ),
    (1, "ok\nOK \n\n \nok?\n" + "=" * 30),
    (2, "=" * 3000),
    (3, f"{BOUNDARY_LINE}\nÜBER  ALLES"),
    (4, f"{BOUNDARY_LINE[:87]}\n{BOUNDARY_LINE[21:]}\nüber\talles\r"),
    (5, LONG),
    (6, f"intro\n{replace_words(LONG, 7000)}\noutro\n"),
    (7, "said twice\nok"),
    (7, "said twice\nok"),
    (None, "said twice\nnobody's\nnobody's"),
    *((20 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
]


@pytest.fixture(scope="module")
def found(cluster):
    return find_repeated_lines(
        with_conflicting_columns(documents(cluster, ROWS))
    ).collect()


def test_cleaned_text_matches_brute_force(found):
    expected = brute_force.remove_duplicate_lines(ROWS)
    assert {(row.doc_id, row.text): row.cleaned_text for row in found} == expected
    assert len(found) == len(ROWS) and conflicting_columns_preserved(found)


def test_duplicate_line_references_retained_line(found):
    duplicates = {row.doc_id: list(map(tuple, row.repeated_lines)) for row in found}
    assert duplicates[1] == [(1, 1, 0)]
    assert duplicates[2] == [(0, 1, 5)]
    assert duplicates[4] == [(0, 3, 0), (2, 3, 1)]
    assert duplicates[219] == [(2, 100, 2), (3, 100, 3)]
    assert duplicates[None] == [(0, 7, 0), (2, None, 1)]
    assert duplicates[100] == []


@pytest.mark.parametrize("n_shingles", [10, 50, 400])
def test_lsh_has_high_recall_at_similarity_threshold(spark, n_shingles):
    rows = []
    for pair in range(500):
        line = generate_text(pair, 90, vocabulary=10**6).replace(" ", "-")[
            : n_shingles + 7
        ]
        rows += [(2 * pair, line), (2 * pair + 1, line[n_shingles // 5 :])]
    buckets_df = LineMinHash().buckets(
        create_local_df(spark, rows, "node bigint, text string")
    )
    bucket_counts = Counter((row.node // 2, row.bucket) for row in buckets_df.collect())
    assert (
        len({pair for (pair, _), count in bucket_counts.items() if count == 2}) >= 490
    )
    assert "Python" not in plan_text(buckets_df)


def test_minhash_signatures_use_single_hash_aggregate(spark):
    rows = [(1, "ok"), (2, " OK"), (3, "no")]
    signatures_df = LineMinHash().signed(
        create_local_df(spark, rows, "node bigint, text string")
    )
    # A single hash aggregate limits memory use. Spark plans it as a partial and a final step.
    assert (
        sum(name.endswith("HashAggregate") for name in plan_nodes(signatures_df)) == 2
    )
    buckets = {node: set(buckets) for node, buckets in signatures_df.collect()}
    assert len(buckets[1]) == LineMinHash().bands
    assert buckets[1] == buckets[2] and buckets[1].isdisjoint(buckets[3])


def test_drop_repeated_lines_preserves_columns_and_removes_emptied_documents(
    spark, found
):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(row.doc_id, row.cleaned_text) for row in found if row.doc_id != 2]
    assert as_multiset(deduped_df.select("doc_id", "text")) == as_multiset(expected)


def test_unique_lines_are_staged_once(spark, monkeypatch):
    row_counts, original_stage = [], Workspace.stage

    def stage_spy(ws, df):
        staged_df = original_stage(ws, df)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(Workspace, "stage", stage_spy)
    docs_df = documents(
        spark, [(i, generate_text(i, 30, vocabulary=10**6)) for i in range(200)]
    )
    original_conf = spark.conf.getAll
    assert find_repeated_lines(docs_df).filter("cleaned_text = text").count() == 200
    assert sum(row_counts) == 200
    assert spark.conf.getAll == original_conf


def test_hashes_are_staged_without_dictionary_encoding(spark, monkeypatch):
    has_dictionary = set()
    original_stage = Workspace.stage

    def stage_spy(ws, df):
        staged_df = original_stage(ws, df)
        for footer in map(pq.read_metadata, staged_df.inputFiles()):
            for group in footer.to_dict()["row_groups"]:
                has_dictionary.update(
                    column["has_dictionary_page"] for column in group["columns"]
                )
        return staged_df

    monkeypatch.setattr(Workspace, "stage", stage_spy)
    find_repeated_lines(documents(spark, [(1, NOTICE), (2, NOTICE.upper())]))
    assert has_dictionary == {False}


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_lines(documents(spark, [])).collect() == []
