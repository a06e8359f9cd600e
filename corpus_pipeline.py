"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Each stage's output is written to shared storage and read
back for the next, so losing an executor never requires recomputing more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatdock.llm.bpe import encode_texts
from flatdock.llm.line_dedup import drop_repeated_lines
from flatdock.llm.mixing import assign_cyclic_weights, mix_sources
from flatdock.llm.near_dedup import drop_near_duplicates
from flatdock.llm.quality import filter_quality
from flatdock.llm.queries import (
    BYTE_TOKENIZER,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    read_corpus,
    tokenizer_file,
)
from flatdock.operators.columns import with_columns
from flatdock.storage import new_work_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate, and drop short, repetitive or heavily stripped documents.

    Null and empty texts count as short. Duplicate rows are either all kept or all dropped.
    """
    return filter_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents that lose all their words.

    Null and empty texts pass through. Null ids sort last, and duplicate rows get the same result.
    """
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, and one copy of duplicate rows.

    Null and empty texts never match other documents and are kept. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its target weight.

    Null is treated as a separate source. Null and empty texts are dropped.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ``ids`` and token count of each row. Null and empty texts have no tokens."""
    encoded = encode_texts(docs, tokenizer_file(BYTE_TOKENIZER))
    return with_columns(encoded, n_tokens="bigint(size(ids))")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Every stage processes full texts, preserves extra columns, and returns no rows for empty input.
    """
    docs = read_corpus(spark, sf_dir)
    work_dir = new_work_path(spark, "pipeline")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
