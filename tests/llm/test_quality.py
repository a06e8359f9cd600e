import pytest

from flatdock.llm.quality import (
    QUALITY_METRICS,
    QualityRules,
    filter_quality,
    evaluate_quality,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import plan_text, shuffled_columns

BANNER = generate_text("banner", 60)
ROWS = [
    *((i, f"Page {i}  of 9\n\n{generate_text(i, 70)}", "news") for i in range(4)),
    (4, f"{generate_text(4, 70)}\n\n\tPAGE 1234 OF 5 \r", "news"),
    *((10 + i, f"Page 1 of 9\n{generate_text(10 + i, 70)}", "blog") for i in range(4)),
    *((20 + i, f"{BANNER}\n{generate_text(20 + i, 58 + i)}", None) for i in range(5)),
    (24, f"{BANNER}\n{generate_text(24, 62)}", None),
    *((30 + i, generate_text("article", 80), "mirror") for i in range(9)),
    (40, generate_text(40, 49), "short"),
    (41, generate_text(41, 50), "short"),
    (
        42,
        " ".join([generate_text(42, 25), generate_text(43, 50), generate_text(42, 25)]),
        "echo",
    ),
    (
        43,
        " ".join([generate_text(42, 25), generate_text(43, 49), generate_text(42, 25)]),
        "echo",
    ),
    (44, "a a a a\nb\n\nb\n \n \nb \na a a a # <b> 5% $|&*", "echo"),
    (45, generate_text(45, 120_000, vocabulary=60), "echo"),
    *((None, text, "odd") for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def judged(cluster):
    return evaluate_quality(
        with_conflicting_columns(documents(cluster, ROWS))
    ).collect()


@pytest.fixture(scope="module")
def by_id(judged):
    return {row.doc_id: row for row in judged}


def test_metrics_match_brute_force(judged):
    assert len(judged) == len(ROWS) and conflicting_columns_preserved(judged)
    for row in judged:
        assert tuple(row[name] for name in QUALITY_METRICS) == brute_force.measures(
            row.text
        )


def test_per_document_threshold_boundaries(by_id):
    rows = [by_id[i] for i in (40, 41, 42, 43, None)]
    assert [row.base_failed for row in rows] == [True, False, False, True, True]
    assert [row.kept for row in rows] == [False, True, True, False, False]


def test_removes_line_only_on_hosts_where_it_is_frequent(by_id):
    assert (by_id[0].removed_lines, by_id[0].cleaned_text) == (
        [0],
        f"\n{generate_text(0, 70)}",
    )
    assert (by_id[4].removed_lines, by_id[4].n_removed_words, by_id[4].kept) == (
        [2],
        4,
        True,
    )
    assert (by_id[10].removed_lines, by_id[10].cleaned_text) == ([], by_id[10].text)


def test_rejects_document_with_more_than_half_its_words_removed(by_id):
    assert [by_id[20 + i].kept for i in range(5)] == [False, False, True, True, True]
    assert by_id[24].n_removed_words == 60


def test_duplicate_articles_are_not_boilerplate(by_id):
    assert all(by_id[30 + i].kept and not by_id[30 + i].removed_lines for i in range(9))


def test_keeps_line_within_host_frequency_limit(spark):
    docs_df = documents(
        spark, [*ROWS[:5], *((50 + i, generate_text(i, 60), "news") for i in range(5))]
    )
    evaluated_df = evaluate_quality(docs_df, QualityRules(max_line_percent=50))
    assert evaluated_df.filter("n_removed_words > 0").count() == 0
    assert "Python" not in plan_text(evaluated_df)


def test_selecting_only_kept_flag_does_not_shuffle_text(cluster, tmp_path):
    documents(cluster, ROWS[:5]).write.parquet(f"{tmp_path}/docs")
    flags_df = evaluate_quality(cluster.read.parquet(f"{tmp_path}/docs")).select(
        "doc_id", "kept"
    )
    shuffles = shuffled_columns(flags_df)
    assert shuffles and not any("text" in columns for columns in shuffles)


def test_filter_preserves_columns_and_drops_rejected_documents(cluster, judged):
    docs_df = with_conflicting_columns(documents(cluster, ROWS)).selectExpr(
        "*", "'mine' AS kept"
    )
    filtered_df = filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        (row.doc_id, row.text, row.kept) for row in filtered_df.collect()
    ) == sorted((row.doc_id, row.cleaned_text, "mine") for row in judged if row.kept)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
