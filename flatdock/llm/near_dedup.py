"""Near-duplicate document detection using min-max hashing.

Each permutation of the shingles yields two values, the minimum and the maximum. Each matches
between two sets with probability equal to their Jaccard similarity, so a signature needs half the
hashing of MinHash, and the estimate is unbiased with slightly lower variance (Ji, Li, Yan, Tian and
Zhang, "Min-Max Hash for Jaccard Similarity", 2013). LSH banding only generates candidate pairs.
Every match is verified on the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flatdock.functions.sql import Sql, bind
from flatdock.llm.arrays import (
    to_list_array,
    hash_ngrams,
    hash_words,
    lengths_to_offsets,
    slice_batches,
)
from flatdock.llm.documents import (
    DOC_KEY,
    digest,
    has_word,
    join_as_struct,
    unused_column_name,
    words,
)
from flatdock.llm.linking import Jaccard, link_similar
from flatdock.llm.workspace import Workspace, workspace
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.tasks import Batches, map_batches

_SIGNATURE_COLUMNS = (
    "doc_id long, content binary, text_hash long, n_shingles long, buckets array<long>"
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SLICE_BYTES = 4 << 20
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hash LSH for documents, using shingles of ``shingle_words`` words.

    Documents match if their Jaccard similarity is at least ``percent``. With the default bands, the
    false negative rate is about four in a million at exactly 75 percent similarity, and less than
    one in a hundred million at 80.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 64
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bands % 2 or min(self.bands, self.band_rows, self.shingle_words) < 1:
            raise ValueError("Sizes must be positive, and the number of bands even")

    def shingles(self, text: Sql) -> Sql:
        """Return all shingles of ``text``, which must contain at least one word."""
        lowercased = (
            f"translate({text}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"
        )
        starts = f"sequence(1, greatest(size(words) - {self.shingle_words - 1}, 1))"
        shingles_expr = f"transform({starts}, i -> concat_ws(' ', slice(words, i, {self.shingle_words})))"
        return bind("words", words(lowercased), shingles_expr)

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and its signature (minima followed by maxima)."""
        width = self.shingle_words
        offsets, word_hashes = hash_words(pc.ascii_lower(texts))
        # Zero-pad each text so that a short text's only shingle cannot extend into the next text.
        ngram_hashes = hash_ngrams(
            np.insert(word_hashes, offsets[1:].repeat(width - 1), 0), width
        )
        permutations = self._odd_numbers(self.bands * self.band_rows // 2).astype(
            np.uint32
        )
        n_shingles = np.zeros(len(texts), np.int64)
        minima = np.full(
            (len(texts), len(permutations)), np.iinfo(np.uint32).max, np.uint32
        )
        maxima = np.zeros_like(minima)
        for row in np.flatnonzero(n_words := np.diff(offsets)):
            start = offsets[row] + row * (width - 1)
            row_hashes = np.sort(
                ngram_hashes[start : start + max(n_words[row] - width + 1, 1)]
            )
            n_shingles[row] = 1 + np.count_nonzero(row_hashes[1:] != row_hashes[:-1])
            row_hashes = (row_hashes >> np.uint64(32)).astype(np.uint32)
            for batch_start in range(0, len(row_hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    row_hashes[batch_start : batch_start + _SHINGLE_BATCH_SIZE, None]
                    * permutations
                )
                np.minimum(minima[row], permuted.min(axis=0), out=minima[row])
                np.maximum(maxima[row], permuted.max(axis=0), out=maxima[row])
        return n_shingles, np.hstack([minima, maxima])

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band. No band has both a permutation's min and max, so its rows are independent."""
        terms = signatures.astype(np.uint64) * self._odd_numbers(signatures.shape[1])
        return terms.reshape(-1, self.bands, self.band_rows).sum(axis=2).view(np.int64)

    def _odd_numbers(self, count: int) -> np.ndarray:
        """Generate seeded odd multipliers, each of which permutes the fixed-width integers."""
        return np.random.PCG64(self.seed).random_raw(count) | np.uint64(1)


def find_near_duplicates(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` columns to ``docs``.

    Documents are compared by their distinct shingles after ASCII lowercasing. A text shorter than
    the shingle size is a single shingle, and long texts are never truncated. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and the row with that id is flagged as ``kept``.

    A text that is null or has no words has no shingles and matches nothing. A null id represents a
    component only if it has no non-null ids. Rows that tie for the smallest id, such as duplicate
    rows, are all flagged as kept. Empty input gives an empty result.
    """
    with workspace(docs.sparkSession, "near-duplicates") as work:
        texts = _cluster_texts(work, docs, method)
        components = work.stage(
            aggregate_by(texts, ["root"], component_id="min(doc_id)")
        )
        labels = texts.join(components, "root").select(
            "content", "n_shingles", "component_id"
        )
        labelled, label_col = join_as_struct(
            docs, work.publish(labels), {"content": digest("text")}
        )
    component_id = f"coalesce({label_col}.component_id, doc_id)"
    return with_columns(
        labelled,
        n_shingles=f"coalesce({label_col}.n_shingles, 0)",
        component_id=component_id,
        kept=f"doc_id <=> {component_id}",
    ).drop(label_col)


def drop_near_duplicates(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Keep exactly one row, unchanged, per component found by :func:`find_near_duplicates`.

    The row with the smallest id is kept. Ties between duplicate rows are broken arbitrarily.
    """
    with workspace(docs.sparkSession, "near-duplicates") as work:
        texts = with_columns(
            _cluster_texts(work, docs, method), doc_rank=DOC_KEY["doc_rank"]
        )
        min_doc_keys = aggregate_by(
            texts, ["root"], first=f"min(struct({', '.join(DOC_KEY)}))"
        )
        representatives = work.publish(min_doc_keys.select("first.*"))
    key_cols = {name: unused_column_name(docs, name) for name in DOC_KEY}
    keyed = with_columns(docs, **{key_cols[name]: sql for name, sql in DOC_KEY.items()})
    joined, match_col = join_as_struct(
        keyed.dropDuplicates(list(key_cols.values())), representatives, key_cols
    )
    should_keep = f"{match_col} IS NOT NULL OR NOT {has_word('text')}"
    return joined.filter(should_keep).drop(match_col, *key_cols.values())


def _cluster_texts(work: Workspace, docs: DataFrame, method: MinMaxHash) -> DataFrame:
    """Return one row per distinct non-blank text, with its smallest ``doc_id`` and cluster ``root``."""

    def compute_signatures(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            n_shingles, signatures = method.signatures(batch["text"])
            offsets = lengths_to_offsets(np.full(len(n_shingles), method.bands))
            buckets = to_list_array(offsets, method.buckets(signatures).ravel())
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(n_shingles)
            )
            yield with_counts.append_column("buckets", buckets)

    keyed = docs.filter(has_word("text")).selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{digest('text')} AS content",
        f"{DOC_KEY['text_hash']} AS text_hash",
        "text",
    )
    first_value_aggs = {
        name: f"first({name})" for name in ("text_hash", "n_shingles", "buckets")
    }
    doc_signatures = map_batches(keyed, compute_signatures, _SIGNATURE_COLUMNS)
    deduplicated = aggregate_by(
        doc_signatures, ["content"], doc_id="min(doc_id)", **first_value_aggs
    )
    # xxhash64 is bijective on a single 64-bit value, so node ids are unique and uniformly distributed.
    nodes = work.stage(
        with_columns(deduplicated, node="xxhash64(monotonically_increasing_id())")
    )
    members = nodes.selectExpr("node", "explode(buckets) AS bucket")
    texts = keyed.join(nodes, "content").select("node", "text")
    similarity = Jaccard(method.shingles, method.percent, sketch_words=32)
    return link_similar(work, members, texts, similarity).find(nodes)
