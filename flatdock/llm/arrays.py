"""Arrow and NumPy helpers for the rows inside one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd 64-bit multipliers with well-mixed bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that bound a task's memory.

    The texts or lists in ``column`` of one slice have at most ``size`` bytes or items, not
    counting those of its last row.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch[column]
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        ends = lengths_to_offsets(measure(values).fill_null(0).to_numpy() + 1)
        count = -(-ends[-1] // size)
        cuts = np.unique(
            np.searchsorted(ends, np.arange(count + 1) * ends[-1] // count)
        )
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(bounds: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The inverse of :func:`as_lists`. A null list counts as empty."""
    return (
        lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten(),
    )


def to_python_list(texts: pa.Array) -> list:
    """The same as ``to_pylist``, which takes ten times as long on short texts."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def unpack_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of each text or binary value within their joined bytes, and those bytes."""
    joined = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, content = joined.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(joined) + 1, 8 * joined.offset)
    return (
        bounds - bounds[0],
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """The runs of characters between ASCII white space. A null text has none."""
    bounds, pieces = unpack_list_array(
        pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
    )
    is_word = pc.binary_length(pieces).to_numpy() > 0
    return to_list_array(lengths_to_offsets(is_word)[bounds], pieces.filter(is_word))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of each text's words, and a 64-bit hash of every word."""
    bounds, words = unpack_list_array(split_words(texts))
    coded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(coded.dictionary)), np.uint64
    )
    return bounds, hashes[coded.indices.to_numpy()]


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` neighbouring hashes."""
    count = max(len(hashes) - length + 1, 0)
    runs = np.zeros(count, np.uint64)
    for shift in range(length):
        runs *= _GOLDEN_RATIO_64
        runs += hashes[shift : shift + count]
    runs ^= runs >> np.uint64(31)
    return runs * _MIX_MULTIPLIER


class WordCache:
    """Turns lists of words into lists of ids, asking ``encode`` only about words that are new.

    It holds up to ``capacity`` bytes, and then starts again from the words of the latest call.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], capacity: int = 64 << 20
    ):
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, word_lists: pa.ListArray) -> pa.ListArray:
        bounds, words = unpack_list_array(word_lists)
        coded = words.cast(pa.string()).dictionary_encode()
        id_bounds, ids = unpack_list_array(
            self._look_up(coded.dictionary).take(coded.indices)
        )
        return to_list_array(id_bounds[bounds], ids)

    def _look_up(self, distinct: pa.Array) -> pa.ListArray:
        # The call's words make the hash table, since they are fewer than the known ones.
        found = pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        rows = np.full(len(distinct), -1)
        rows[found[found >= 0]] = np.flatnonzero(found >= 0)
        new_words = distinct.filter(rows < 0)
        rows[rows < 0] = len(self._words) + np.arange(len(new_words))
        portions = slice_batches(
            [pa.record_batch({"word": new_words})], "word", 1 << 20
        )
        new_ids = [
            self._encode(to_python_list(portion["word"])) for portion in portions
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        ids = self._ids.take(rows)
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._words, self._ids = distinct, ids
        return ids
