"""Byte-level BPE encoding and decoding that matches the token ids of the tokenizers library.

Both are Arrow UDFs, so no shuffle is needed. Each task deduplicates the words in its partition and
applies the merges to them in batches, using a :class:`~flatdock.llm.pair_index.PairIndex`. The
library is used only for pre-tokenization, which preserves its definition of a Unicode letter.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from flatdock.llm.arrays import (
    WordCache,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
    unpack_text_bytes,
    unpack_list_array,
)
from flatdock.llm.files import read_text_file
from flatdock.llm.pair_index import MergeRules, PairIndex
from flatdock.tasks import ship_library

_SLICE_BYTES = 6 << 20
_SLICE_IDS = 1 << 20

# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(b): b for b in _PRINTABLE_BYTES} | {
    chr(0x100 + i): b for i, b in enumerate(_NON_PRINTABLE_BYTES)
}

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of each ``text``.

    No special tokens are inserted, and there is no truncation or padding. A special token that
    appears literally in a text is encoded as its id. Null or empty text gives an empty array. Rows
    are encoded independently, so duplicates, very long texts and empty input need no special handling.
    """
    encode_udf = _make_tokenizer_udf(
        docs.sparkSession, tokenizer_file, ByteBpe.encode, "array<int>"
    )
    return docs.withColumn("ids", encode_udf("text"))


def decode_ids(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``.

    Special tokens are included in the output. Null and unknown ids are skipped, invalid UTF-8 is
    replaced with U+FFFD, and a null array decodes to an empty string.
    """
    decode_udf = _make_tokenizer_udf(
        df.sparkSession, tokenizer_file, ByteBpe.decode, "string"
    )
    return df.withColumn("decoded", decode_udf("ids"))


def _make_tokenizer_udf(
    spark: SparkSession, tokenizer_file: str, method: Callable, return_type: str
) -> Callable[[str], Column]:
    ship_library(spark)
    broadcast_bpe = spark.sparkContext.broadcast(
        ByteBpe(json.loads(read_text_file(spark, tokenizer_file)))
    )

    def apply_tokenizer(values: pa.Array) -> pa.Array:
        return method(broadcast_bpe.value, values)

    return arrow_udf(apply_tokenizer, return_type)


class ByteBpe:
    """Byte-level BPE tokenizer built from a tokenizer file. Rejects options that would change ids."""

    def __init__(self, config: dict):
        _require_plain_byte_bpe(config)
        vocabulary = config["model"]["vocab"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        vocab_size = max(id_to_token) + 1
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self._rules = MergeRules(np.array(rules, np.int64).reshape(-1, 3), vocab_size)
        self._spellings = pa.array(
            [_token_to_bytes(id_to_token.get(i, "")) for i in range(vocab_size + 1)]
        )
        # Indexed by code point: the byte-level alphabet first, then placeholders for added tokens.
        alphabet = [
            vocabulary.get(chr(code_point), vocab_size)
            for code_point in range(0x100 + len(_NON_PRINTABLE_BYTES))
        ]
        self._symbol_ids = np.array([*alphabet, *self._added.values()], np.int32)
        self._stand_ins = {
            token: chr(len(alphabet) + i) for i, token in enumerate(self._added)
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        chunks = [
            self._cache.ids_of(_split_at_word_ends(batch["text"])) for batch in batches
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        chunks = []
        for batch in slice_batches(
            [pa.record_batch({"ids": id_lists})], "ids", _SLICE_IDS
        ):
            offsets, ids = unpack_list_array(batch["ids"])
            ids = ids.fill_null(unknown_id).to_numpy()
            lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            byte_offsets, data = unpack_text_bytes(self._spellings.take(lookup_ids))
            texts = np.split(data, byte_offsets[offsets[1:-1]])
            chunks.append(
                pa.array([text.tobytes().decode(errors="replace") for text in texts])
            )
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._merge_words)

    def _merge_words(self, words: list[str]) -> pa.ListArray:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        pre_tokens, word_offsets = [], [0]
        for word in words:
            for part in self._added_pattern.split(word):
                if part in self._stand_ins:
                    pre_tokens.append(self._stand_ins[part])
                else:
                    pre_tokens += [pre_token for pre_token, _ in pre_tokenize(part)]
            word_offsets.append(len(pre_tokens))
        pre_token_offsets = lengths_to_offsets(
            [len(pre_token) for pre_token in pre_tokens]
        )
        symbols = self._symbol_ids[
            np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        ]
        positions, ids = PairIndex(self._rules, symbols, pre_token_offsets).merge_all()
        return to_list_array(
            positions.searchsorted(pre_token_offsets[word_offsets]), ids
        )


def _split_at_word_ends(texts: pa.Array) -> pa.ListArray:
    """Split each text where whitespace follows a word. This never splits a pre-token."""
    text_offsets, data = unpack_text_bytes(texts)
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
    spaces = spaces[spaces >= 3]
    # Non-ASCII whitespace has the UTF-8 lead byte C2 or E1 to E3. Don't split after such characters.
    maybe_unicode_space = (data[spaces - 2] == 0xC2) | (
        data[spaces - 3] >> 2 == 0xE0 >> 2
    )
    word_offsets = np.union1d(
        text_offsets, spaces[(data[spaces - 1] > 0x20) & ~maybe_unicode_space]
    )
    buffers = [None, pa.py_buffer(word_offsets.astype(np.int32)), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.string(), len(word_offsets) - 1, buffers)
    return to_list_array(word_offsets.searchsorted(text_offsets), words)


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        model.get("type") == "BPE"
        and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
        and model["vocab"].keys() >= _CHAR_TO_BYTE.keys()
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            any(map(token.get, _UNSUPPORTED_ADDED_TOKEN_OPTIONS))
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE, without a normalizer or affixes, is supported"
        )
