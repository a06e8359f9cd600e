"""Queries that run the operators on a corpus directory. Each takes ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``embeddings`` and ``pages``. Large outputs
are returned as digests. Files are written only to new directories under ``spark.checkpoint.dir``.
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flatdock.llm.bpe import decode_ids, encode_texts
from flatdock.llm.documents import words
from flatdock.llm.line_dedup import find_repeated_lines
from flatdock.llm.mixing import assign_cyclic_weights, plan_mix
from flatdock.llm.near_dedup import find_near_duplicates
from flatdock.llm.quality import QUALITY_METRICS, evaluate_quality
from flatdock.llm.sharding import assign_shards
from flatdock.llm.substring_dedup import remove_repeated_passages
from flatdock.llm.token_files import read_token_files, write_token_files
from flatdock.llm.top_k import quantise, top_k_search
from flatdock.llm.warc import read_warc, write_warc
from flatdock.sources.tables import table_path
from flatdock.storage import new_work_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5


def tokenizer_file(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def range_coded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and summarise each document."""
    output_dir = new_work_path(spark, "tokens")
    docs = read_corpus(spark, data_dir)
    write_token_files(
        docs, output_dir, tokenizer_file(WORD_TOKENIZER), end_id=2, by_word=True
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.selectExpr(
        "doc_id", "start", "bigint(size(ids)) AS n_tokens", "ids_crc32"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 75% of their five-word shingles."""
    clusters_df = find_near_duplicates(read_corpus(spark, data_dir))
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by integer inner product, excluding itself."""
    vectors_df = quantise(read_corpus(spark, data_dir, "embeddings"))
    return top_k_search(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with byte-level BPE and decode it again."""
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    return decode_ids(
        encode_texts(read_corpus(spark, data_dir), tokenizer_path), tokenizer_path
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the corpus by language, source and length into 40 shards of similar byte size."""
    docs = read_corpus(spark, data_dir).selectExpr(
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(docs, ["lang", "source", "n_chars"], shards=40).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines and report the location of each retained earlier occurrence."""
    return find_repeated_lines(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(repeated_lines)) AS n_removed",
        "repeated_lines",
        "cleaned_text AS text",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read back each record's metadata."""
    output_dir = new_work_path(spark, "archives")
    write_warc(read_corpus(spark, data_dir, "pages"), output_dir)
    content_length = "bigint(regexp_extract(http_headers, 'Content-Length: ([0-9]+)'))"
    return read_warc(spark, output_dir).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        f"if(headers['warc-type'] = 'revisit', {content_length}, length(payload)) AS payload_bytes",
        "substring_index(headers['warc-payload-digest'], ':', -1) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
    )


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics, per-source boilerplate lines and pass/fail flags for each document."""
    quality_df = evaluate_quality(read_corpus(spark, data_dir))
    result_cols = ["base_failed", "kept", "removed_lines", "n_removed_words"]
    return quality_df.select("doc_id", *QUALITY_METRICS, *result_cols)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word span that also appears in a document with a smaller id."""
    cleaned_df = remove_repeated_passages(read_corpus(spark, data_dir))
    return cleaned_df.selectExpr(
        "doc_id", "n_removed", f"{words('cleaned_text')} AS kept"
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix 1.5 times the corpus size."""
    docs = read_corpus(spark, data_dir)
    plan_df = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET], max_passes=2
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
