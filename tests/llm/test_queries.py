"""Test the built-in queries and pipeline against brute force on the smallest sample corpus."""

import base64
import hashlib
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flatdock.llm import queries
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import as_multiset


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def read_sorted_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return sorted(
        (tuple(row.values()) for row in table.to_pylist()), key=lambda row: row[0]
    )


@pytest.fixture(scope="module")
def docs(data_dir):
    return read_sorted_rows(data_dir, "documents", "doc_id", "text", "source")


def token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_range_coded_tokens(spark, data_dir, docs):
    expected, start = [], 0
    for doc, ids in zip(
        docs, token_ids(queries.WORD_TOKENIZER, [doc[1] for doc in docs])
    ):
        expected.append(
            (doc[0], start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert as_multiset(queries.range_coded_tokens(spark, data_dir)) == as_multiset(
        expected
    )


def test_near_duplicates(spark, data_dir, docs):
    assert as_multiset(queries.near_duplicates(spark, data_dir)) == as_multiset(
        brute_force.near_duplicates(docs)
    )


def test_nearest_embeddings(spark, data_dir):
    embeddings = read_sorted_rows(data_dir, "embeddings", "vec_id", "embedding")
    vectors = [
        (i, [math.floor(256 * x) for x in vector]) for i, vector in embeddings if vector
    ]
    expected = brute_force.top_k(
        [row for row in vectors if row[0] % 50 == 0], vectors, 5
    )
    assert as_multiset(queries.nearest_embeddings(spark, data_dir)) == as_multiset(
        expected
    )


def test_bpe_round_trip(spark, data_dir, docs):
    assert as_multiset(queries.bpe_round_trip(spark, data_dir)) == as_multiset(
        (doc[0], len(ids), sha256(",".join(map(str, ids))), sha256(doc[1]))
        for doc, ids in zip(
            docs, token_ids(queries.BYTE_TOKENIZER, [doc[1] for doc in docs])
        )
    )


def test_kd_tree_shards(spark, data_dir, docs):
    rows = queries.kd_tree_shards(spark, data_dir).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text, _ in docs]
    assert as_multiset((*row[:4], row.grown_shard) for row in rows) == as_multiset(
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in contents
    )
    sizes = [row.size for row in rows]
    shards = [[row for row in rows if row.shard == shard] for shard in range(40)]
    assert sum(map(len, shards)) == len(rows)
    for shard_rows in shards:
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 40) <= max(sizes)


def test_fuzzy_line_dedup(spark, data_dir, docs):
    cleaned = brute_force.remove_duplicate_lines(docs)
    result_df = queries.fuzzy_line_dedup(spark, data_dir).select("doc_id", "text")
    assert as_multiset(result_df) == as_multiset(
        (doc_id, cleaned[doc_id, text]) for doc_id, text, _ in docs
    )


def test_warc_round_trip(spark, data_dir):
    page_ids_by_payload = defaultdict(list)
    for page_id, html in read_sorted_rows(data_dir, "pages", "page_id", "html"):
        page_ids_by_payload[(html or "").encode()].append(page_id)
    expected = []
    for payload, (*duplicate_ids, last_id) in page_ids_by_payload.items():
        size_and_digest = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        expected.append((last_id, *size_and_digest, "response", None))
        expected += [
            (page_id, *size_and_digest, "revisit", last_id) for page_id in duplicate_ids
        ]
    assert as_multiset(queries.warc_round_trip(spark, data_dir)) == as_multiset(
        expected
    )


def test_line_frequency_quality(spark, data_dir, docs):
    rows = queries.line_frequency_quality(spark, data_dir).collect()
    assert as_multiset(row[:6] for row in rows) == as_multiset(
        (i, *brute_force.measures(t)) for i, t, _ in docs
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (
            not row.base_failed and 2 * row.n_removed_words <= row.n_words
        )


def test_repeated_passages(spark, data_dir, docs):
    expected = []
    for (doc_id, text, _), removed in zip(
        docs, brute_force.repeated_positions(docs, 50)
    ):
        kept_words = [
            word for i, word in enumerate(brute_force.words(text)) if i not in removed
        ]
        expected.append(
            (
                doc_id,
                len(kept_words) + len(removed),
                len(removed),
                sha256(" ".join(kept_words)),
            )
        )
    assert as_multiset(queries.repeated_passages(spark, data_dir)) == as_multiset(
        expected
    )


def test_source_mix(spark, data_dir, docs):
    rows = queries.source_mix(spark, data_dir).collect()
    sizes = Counter()
    assert as_multiset(row[:2] for row in rows) == as_multiset(
        (i, len(brute_force.words(t))) for i, t, _ in docs
    )
    for row in rows:
        sizes[row.source] += row.size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    for source, target in brute_force.mix_targets(sizes, weights, 1.5, 2).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 2 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    story = generate_text("story", 200).split()
    quote = generate_text("quote", 10)
    rows = [
        *((i, f"Accept all cookies\n{generate_text(i, 60)}") for i in range(6)),
        (10, f"{quote}\n{generate_text(10, 60)}"),
        (11, f"{quote.upper()}!\n{generate_text(11, 60)}"),
        (20, " ".join(story)),
        (21, f"{' '.join(story[:100])}\n{' '.join(story[100:])}"),
        (30, generate_text(30, 30_000)),
        (30, generate_text(30, 30_000)),
        (None, generate_text(40, 60)),
        *((50, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = with_conflicting_columns(documents(spark, [(*row, None) for row in rows]))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    expected_texts = {i: generate_text(i, 60) for i in (*range(6), 11)} | dict(
        rows[i] for i in (6, 8, 10, 12)
    )
    assert {row.doc_id: row.text for row in result} == expected_texts
    assert set(Counter(row.doc_id for row in result).values()) == {1, 2}
    expected_ids = token_ids(queries.BYTE_TOKENIZER, [row.text for row in result])
    assert [(row.ids, row.n_tokens) for row in result] == [
        (ids, len(ids)) for ids in expected_ids
    ]
    assert conflicting_columns_preserved(result)


def test_stages_preserve_schema_on_empty_input(spark, data_dir):
    empty_df = queries.read_corpus(spark, data_dir).limit(0)
    results = [stage(spark, empty_df, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.count() for result in results] == [0] * 5
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
