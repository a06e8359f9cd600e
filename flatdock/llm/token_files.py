"""Read and write a corpus as compressed token ids.

A token directory contains ``blocks``, with one file per document id range, and ``index``, a Parquet
table listing those files. The index is written last, so incomplete output cannot be read.

Each file is a sequence of blocks of whole documents. The range coder resets for each block, so
blocks decode independently and corruption stays isolated. All numbers are little-endian:

    header     "FDT1", then as u32: vocabulary size, document count, encoded size, token id CRC-32
    directory  per document: i64 doc_id, u8 doc_id validity flag, u32 token count
    ids        token ids encoded by :mod:`flatdock.llm.range_coder`
    trailer    u32 CRC-32 of all of the above
"""

from __future__ import annotations

import itertools
import os
import struct
import zlib
from collections.abc import Iterator
from functools import cached_property
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import AddedToken, Tokenizer

from flatdock.llm import range_coder
from flatdock.llm.arrays import (
    WordCache,
    to_list_array,
    to_python_list,
    lengths_to_offsets,
    slice_batches,
    split_words,
    unpack_list_array,
)
from flatdock.llm.files import (
    create_output_dir,
    open_file,
    partition_file,
    read_text_file,
)
from flatdock.storage import Storage
from flatdock.tasks import Batches, map_batches

_INDEX_COLUMNS = "file string, n_documents bigint, n_ids bigint"
_DOCUMENT_COLUMNS = "doc_id bigint, start bigint, ids array<int>, ids_crc32 bigint"

_MAGIC = b"FDT1"
_HEADER = struct.Struct("<4sIIII")
_TRAILER = struct.Struct("<I")
_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<u4")])

# The tokenizer uses roughly 100x its input size in memory.
_TOKENIZER_BYTES = 1 << 14
_WORDS_PER_CALL = 64
# A Unicode noncharacter reserved for internal use, so it rarely appears in real text.
_WORD_BREAK = "\ufdd0"


class CorruptBlockError(ValueError):
    """Raised when a token file is truncated or corrupt."""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    by_word: bool = False,
    block_bytes: int = 6 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``path`` must not exist. ``tokenizer_file`` is a ``tokenizers`` JSON file; special tokens,
    truncation and padding are disabled. ``by_word`` tokenizes each distinct word once instead of
    each full text, which is several times faster and valid for tokenizers that discard whitespace.
    Each block holds documents totalling about ``block_bytes`` of text.

    All rows are written, including duplicates. Ties on id are ordered by text; null ids sort last.
    Null or empty text produces only ``end_id``, and a very long text produces an oversized block.
    Empty input writes no token files. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = read_text_file(spark, tokenizer_file)
    encoder_bc = spark.sparkContext.broadcast(_TextEncoder(tokenizer_json, by_word))
    blocks_dir = create_output_dir(spark, f"{path}/blocks")

    def write_partition(batches: Batches) -> Batches:
        blocks = slice_batches(batches, "text", block_bytes)
        if (first := next(blocks, None)) is None:
            return
        n_documents = n_ids = 0
        with partition_file(blocks_dir, ".ids") as (name, stream):
            for block in itertools.chain([first], blocks):
                offsets, ids = unpack_list_array(encoder_bc.value.encode(block["text"]))
                ids = np.insert(ids.to_numpy(), offsets[1:], end_id)
                stream.write(pack_block(block["doc_id"], np.diff(offsets) + 1, ids))
                n_documents += block.num_rows
                n_ids += len(ids)
        yield pa.record_batch(
            {"file": [name], "n_documents": [n_documents], "n_ids": [n_ids]}
        )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    id_order = texts["doc_id"].asc_nulls_last()
    # A text prefix splits skewed ids across partitions. Full texts would bloat the range sample.
    partitioned = texts.repartitionByRange(id_order, texts["text"].substr(1, 64))
    index = map_batches(
        partitioned.sortWithinPartitions(id_order, "text"),
        write_partition,
        _INDEX_COLUMNS,
    )
    index.write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``ids`` and ``ids_crc32``.

    ``start`` is the document's token offset within the whole dataset. ``ids_crc32`` is the checksum
    of its token ids as little-endian 32-bit integers, which consumers can use to verify their copy.
    A corrupt or truncated file fails the read with a :class:`CorruptBlockError`.
    """
    blocks_dir = Storage(spark, f"{path}/blocks").qualified()
    index = spark.read.schema(_INDEX_COLUMNS).parquet(f"{path}/index")

    def read_partition(batches: Batches) -> Batches:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            start = entry["stop"] - entry["n_ids"]
            with open_file(f"{blocks_dir}/{entry['file']}") as stream:
                for doc_ids, offsets, ids in unpack_blocks(stream):
                    checksums = [
                        _checksum(tokens) for tokens in np.split(ids, offsets[1:-1])
                    ]
                    columns = [
                        doc_ids,
                        start + offsets[:-1],
                        to_list_array(offsets, ids),
                        checksums,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "ids", "ids_crc32"]
                    )
                    start += len(ids)
            if start != entry["stop"]:
                raise CorruptBlockError(
                    f"{entry['file']} lacks blocks that the index counts"
                )

    files = index.selectExpr("file", "n_ids", "sum(n_ids) OVER (ORDER BY file) AS stop")
    return map_batches(
        files.repartition(max(index.count(), 1)), read_partition, _DOCUMENT_COLUMNS
    )


def pack_block(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    directory = np.zeros(len(doc_ids), _ENTRY)
    directory["doc_id"] = doc_ids.fill_null(0).to_numpy()
    directory["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    directory["n_ids"] = lengths
    vocab_size = int(ids.max(initial=0)) + 1
    encoded = range_coder.encode(ids, vocab_size)
    header = _HEADER.pack(
        _MAGIC, vocab_size, len(directory), len(encoded), _checksum(ids)
    )
    content = header + directory.tobytes() + encoded
    return content + _TRAILER.pack(zlib.crc32(content))


def unpack_blocks(
    stream: BinaryIO,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, per-document token offsets and token ids of each block."""
    while header := stream.read(_HEADER.size):
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise CorruptBlockError("A block does not start with a header")
        _, vocab_size, n_documents, encoded_size, ids_checksum = _HEADER.unpack(header)
        body = stream.read(n_documents * _ENTRY.itemsize + encoded_size)
        if stream.read(_TRAILER.size) != _TRAILER.pack(
            zlib.crc32(body, zlib.crc32(header))
        ):
            raise CorruptBlockError("The bytes of a block do not match their checksum")
        directory = np.frombuffer(body, _ENTRY, n_documents)
        offsets = lengths_to_offsets(directory["n_ids"])
        ids = range_coder.decode(body[directory.nbytes :], int(offsets[-1]), vocab_size)
        if _checksum(ids) != ids_checksum:
            raise CorruptBlockError("The ids of a block do not match their checksum")
        yield pa.array(
            directory["doc_id"].copy(), mask=~directory["has_id"]
        ), offsets, ids


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))


class _TextEncoder:
    """Broadcastable tokenizer, initialized once per worker and reused across tasks."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._definition = tokenizer_json
        self._by_word = by_word

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_word:
            return self._cache.ids_of(split_words(texts))
        return _tokenize(self._plain, texts)

    def _build(self, *added_tokens: AddedToken) -> Tokenizer:
        # Each task has one core, so a thread per machine core would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_tokens(list(added_tokens))
        return tokenizer

    @cached_property
    def _plain(self) -> Tokenizer:
        return self._build()

    @cached_property
    def _with_breaks(self) -> Tokenizer:
        return self._build(AddedToken(_WORD_BREAK, normalized=True))

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._tokenize_words)

    def _tokenize_words(self, words: list[str]) -> pa.ListArray:
        """Tokenize words in delimited batches, or individually if any contains the delimiter."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        texts = [
            _WORD_BREAK.join([*words[i : i + _WORDS_PER_CALL], ""]) for i in starts
        ]
        ids = _tokenize(self._with_breaks, pa.array(texts)).flatten().to_numpy()
        is_delimiter = ids == self._with_breaks.token_to_id(_WORD_BREAK)
        if np.count_nonzero(is_delimiter) != len(words):
            return _tokenize(self._plain, pa.array(words))
        end_offsets = np.flatnonzero(is_delimiter) - np.arange(len(words))
        return to_list_array(np.concatenate([[0], end_offsets]), ids[~is_delimiter])


def _tokenize(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    chunks = []
    for batch in slice_batches(
        [pa.record_batch({"text": texts})], "text", _TOKENIZER_BYTES
    ):
        encodings = tokenizer.encode_batch_fast(
            to_python_list(batch["text"]), add_special_tokens=False
        )
        chunks.append(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )
    return pa.concat_arrays(chunks)
