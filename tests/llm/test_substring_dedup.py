import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatdock.llm.substring_dedup import SubstringSettings, remove_repeated_passages
from flatdock.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(rows, min_words):
    expected = brute_force.repeated_positions(
        [(row.doc_id, row.text) for row in rows], min_words
    )
    for row, positions in zip(rows, expected):
        spans = row.removed_spans
        assert [i for span in spans for i in range(span.start, span.stop)] == sorted(
            positions
        )
        assert all(
            span.stop < next_span.start for span, next_span in zip(spans, spans[1:])
        )
        kept_words = [
            word
            for i, word in enumerate(brute_force.words(row.text))
            if i not in positions
        ]
        assert (row.n_removed, brute_force.words(row.cleaned_text)) == (
            len(positions),
            kept_words,
        )
        assert positions or row.cleaned_text == row.text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", max_size=15), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_return_longest_matching_suffix_lengths(passages, probe):
    expected = [
        max(
            n
            for n in range(end + 1)
            if not n or any(probe[end - n : end] in p for p in passages)
        )
        for end in range(1, len(probe) + 1)
    ]
    assert SuffixAutomaton(passages).matching_statistics(probe) == expected


def test_keeps_fifty_word_passages_only_in_first_document(spark):
    passage = generate_text("fifty", 50)
    short_text = generate_text("short", 49)
    long_text = generate_text("long", 50_000)
    rows = [
        (1, f"{passage} then {short_text}"),
        (2, "  before\n" + passage.replace(" ", "\t \n") + "\n\nafter "),
        (3, f"first {short_text} last {passage.upper()}"),
        (4, f"{generate_text('own', 60)} {generate_text('own', 60)}"),
        (5, long_text),
        (6, replace_words(long_text, 49, 100, 30_000)),
        (7, generate_text("twice", 70)),
        (7, generate_text("twice", 70)),
        (7, f"tie {generate_text('twice', 70)}"),
        (None, f"{generate_text('twice', 70)} {generate_text('nobody', 55)}"),
        (None, generate_text("nobody", 55)),
        *((20 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        *(
            (
                100 + i,
                f"{generate_text(i, 4, 3)} {generate_text('hot', 60)} {generate_text(-i, 4, 3)}",
            )
            for i in range(200)
        ),
    ]
    cleaned = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(cleaned) == len(rows) and conflicting_columns_preserved(cleaned)
    assert_matches_brute_force(cleaned, 50)
    assert [row.cleaned_text for row in cleaned if row.doc_id == 2] == [
        "  before\nafter "
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 6000])
def test_result_is_independent_of_partitioning_and_broadcast(cluster, broadcast_bytes):
    # With such a small vocabulary, the document that owns an anchor rarely contains the windows around it.
    rows = [(i // 2, generate_text(i, 80, vocabulary=3)) for i in range(100)]
    dedup_settings = SubstringSettings(
        min_words=8, shard_bytes=2000, broadcast_bytes=broadcast_bytes, probe_bytes=9000
    )
    cleaned = remove_repeated_passages(
        documents(cluster, rows), dedup_settings
    ).collect()
    assert_matches_brute_force(cleaned, 8)
    assert 0 < sum(row.n_removed for row in cleaned) < 7500


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
