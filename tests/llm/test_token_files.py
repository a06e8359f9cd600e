import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flatdock.llm import range_coder
from flatdock.llm.arrays import WordCache, slice_batches
from flatdock.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from flatdock.llm.token_files import (
    CorruptBlockError,
    _TextEncoder,
    pack_block,
    read_token_files,
    unpack_blocks,
    write_token_files,
)
from tests.llm.brute_force import rank
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def encoded_bits_per_id(ids, vocab_size):
    """Assert that the IDs round-trip and return the encoded size in bits per ID."""
    ids = np.asarray(ids, np.int32)
    encoded = range_coder.encode(ids, vocab_size)
    assert np.array_equal(range_coder.decode(encoded, len(ids), vocab_size), ids)
    return 8 * len(encoded) / max(len(ids), 1)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 998, 999]), max_size=60), st.integers(1, 20))
def test_token_ids_round_trip(ids, repeats):
    encoded_bits_per_id(ids * repeats, 1000)


@pytest.mark.parametrize("vocabulary", [1, 2, 50_000, range_coder.MAX_VOCAB_SIZE])
def test_encoded_size_of_random_ids_is_close_to_entropy(vocabulary):
    ids = np.random.default_rng(0).integers(vocabulary, size=300_001)
    assert encoded_bits_per_id(ids, vocabulary) < np.log2(vocabulary) + 1.5


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    assert encoded_bits_per_id(rng.choice([7, 300, 900, 4000], 200_000), 4096) < 2.6
    assert encoded_bits_per_id(np.tile(rng.permutation(1000), 200), 1000) < 0.8
    # Each ID is the sum of the previous two, so an order-1 context is a poor predictor.
    fibonacci_ids = [0, 1]
    while len(fibonacci_ids) < 200_000:
        fibonacci_ids.append((fibonacci_ids[-1] + fibonacci_ids[-2]) % 250)
    assert encoded_bits_per_id(fibonacci_ids, 250) < 0.8


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="Token ids"):
        range_coder.encode(np.array([0, 5]), 5)


def make_block(*ids):
    return pack_block(pa.array([1]), np.array([len(ids)]), np.array(ids, np.int32))


def test_block_decodes_independently_of_previous_blocks():
    first = make_block(1, 2, 3)
    second = make_block(9, 8)
    ((_, _, ids),) = unpack_blocks(io.BytesIO((first + second)[len(first) :]))
    assert ids.tolist() == [9, 8]


def test_detects_bit_flips_and_truncation():
    block = make_block(5, 6, 7, 5, 6, 7)
    for position in range(1, len(block)):
        # Inject synthetic corruption.
        flipped = (
            block[:position] + bytes([block[position] ^ 1]) + block[position + 1 :]
        )
        for corrupted in (flipped, block[:position]):
            with pytest.raises(CorruptBlockError):
                list(unpack_blocks(io.BytesIO(corrupted)))


def test_word_cache_returns_correct_ids_after_eviction():
    cache = WordCache(
        lambda misses: pa.array([[len(w)] for w in misses], pa.list_(pa.int32())), 60
    )
    for seed in range(6):
        words = generate_text(seed, 8, vocabulary=12).split()
        assert cache.ids_of(pa.array([words, []])).to_pylist() == [
            list(map(len, words)),
            [],
        ]


@given(
    st.lists(st.one_of(st.none(), st.text("ab", max_size=30)), max_size=20),
    st.integers(1, 40),
)
def test_slice_batches_preserves_rows_and_bounds_slice_size(texts, size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    parts = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch], "text", size)
    ]
    assert sum(parts, []) == texts
    assert all(sum(len(text or "") for text in part[:-1]) <= size for part in parts)


def test_per_word_encoding_matches_full_text_encoding():
    path = tokenizer_file(WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    word_encoder = _TextEncoder(Path(path).read_text("utf-8"), True)
    edge_cases = [*" \n\u00a0\u0301\ufdd0\x01'seΣİ7.", "<|endoftext|>"]
    parts = st.sampled_from(edge_cases) | st.text(max_size=2)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(parts).map("".join), min_size=1))
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert word_encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_encodings_match()


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_files_contain_tokenizer_ids_in_order(cluster, tmp_path, name, by_word):
    rows = [(3 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 - i, generate_text(i, 40)) for i in range(40)]
    rows += [
        (None, "no id"),
        (-5, generate_text(0, 60_000)),
        (7, "tie b"),
        (7, "tie a"),
        (7, "tie a"),
    ]
    output_dir = tmp_path / "a 100% odd name"
    tokenizer_path = tokenizer_file(name)
    docs_df = with_conflicting_columns(documents(cluster, rows))
    write_token_files(
        docs_df, output_dir, tokenizer_path, end_id=2, by_word=by_word, block_bytes=2000
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (rank(row[0]), row[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, ids, zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        list(map(tuple, read_token_files(cluster, output_dir).sort("start").collect()))
        == expected
    )
    assert len(list(output_dir.glob("blocks/*"))) == 3


def test_empty_input_round_trips_and_existing_output_is_rejected(spark, tmp_path):
    args = (documents(spark, []), tmp_path / "ids", tokenizer_file(WORD_TOKENIZER))
    write_token_files(*args, end_id=2)
    assert read_token_files(spark, tmp_path / "ids").collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args, end_id=2)


def test_detects_missing_blocks(spark, tmp_path):
    docs_df = documents(spark, [(1, None)])
    write_token_files(
        docs_df, tmp_path, tokenizer_file(WORD_TOKENIZER), end_id=2, by_word=True
    )
    next(tmp_path.glob("blocks/*.ids")).write_bytes(b"")
    with pytest.raises(Exception, match="lacks blocks"):
        read_token_files(spark, tmp_path).collect()
