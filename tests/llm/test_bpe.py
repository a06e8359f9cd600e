import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flatdock.llm.bpe import ByteBpe, decode_ids, encode_texts
from flatdock.llm.pair_index import MergeRules, PairIndex
from flatdock.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from flatdock.sources.local import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import plan_nodes

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "'s",
    "'",
    "a",
    "the",
    "é",
    "7",
    "<|endoftext|>",
]


def load_tokenizer_definition(name):
    return json.loads(Path(tokenizer_file(name)).read_text("utf-8"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(load_tokenizer_definition(BYTE_TOKENIZER))


def test_merges_apply_by_rank_left_to_right_within_words():
    a, b, aa, ab, aaab = range(5)
    rules = MergeRules(np.array([(a, a, aa), (a, b, ab), (aa, ab, aaab)]), 5)
    symbols = np.array([a, a, a, b, a, a, b, a, a, a, a, a, a])
    positions, ids = PairIndex(rules, symbols, np.array([0, 4, 8, 13])).merge_all()
    assert ids.tolist() == [aaab, aa, b, a, aa, aa, a]
    assert positions.tolist() == [0, 4, 6, 7, 8, 10, 12]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="one merge"):
        MergeRules(np.array([(2, 0, 3), (0, 1, 2)]), 4)
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteBpe(load_tokenizer_definition(WORD_TOKENIZER))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.one_of(st.sampled_from(TEXT_FRAGMENTS), st.text(max_size=3))).map(
            "".join
        )
    )
)
def test_encode_matches_reference_tokenizer(bpe, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert bpe.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(90, 260), st.integers(0, 50_300)))))
def test_decode_matches_reference_tokenizer_including_invalid_utf8(
    bpe, library, id_lists
):
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert bpe.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == expected


def test_encode_decode_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_text(1, 150_000),
        "ab" * 30_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    rows = decode_ids(encode_texts(docs_df, tokenizer_path), tokenizer_path).collect()
    assert len(rows) == len(texts) and conflicting_columns_preserved(rows)
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_null_and_unknown_ids_are_skipped(spark):
    ids_df = create_local_df(
        spark, [(None,), ([None, -1, 64, 99_999],)], "ids array<int>"
    )
    decoded_df = decode_ids(ids_df, tokenizer_file(BYTE_TOKENIZER))
    assert [row.decoded for row in decoded_df.collect()] == ["", "a"]
    assert "Exchange" not in plan_nodes(decoded_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_texts(documents(spark, []), tokenizer_file(BYTE_TOKENIZER)).collect()
        == []
    )
