"""Remove exact and near-duplicate lines from a corpus using MinHash on character shingles.

Uses only built-in Spark functions. Each distinct line gets one signature, computed with one
permutation hashing: the hash range is split into bins, so each shingle is hashed once regardless of
signature length. Bins that a short line leaves empty are filled from other bins (densification),
which keeps the signature unbiased (Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing", 2017).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flatdock.functions.sql import Sql, bind
from flatdock.llm.documents import (
    DOC_KEY,
    DOC_KEY_COLUMNS,
    MAX_DOC_RANK,
    has_word,
    join_as_struct,
    lines,
    normalise_whitespace,
    remove_lines,
)
from flatdock.llm.linking import Jaccard, link_similar
from flatdock.llm.workspace import Workspace, workspace
from flatdock.operators.columns import aggregate_by, with_columns, with_pushdown_barrier
from flatdock.settings import overridden

_LINE_POSITION_EXPR = f"struct({', '.join(DOC_KEY)}, line_no)"
_CHAR_BYTES = 4
# Number of bins probed to fill an empty bin before the slower fallback over all non-empty bins.
_LENDERS = 6
# Maximum number of signature tasks per configured shuffle partition.
_SIGNATURE_TASKS = 4
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Staging tables hold hashes, for which Parquet would build dictionaries only to discard them.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class LineMinHash:
    """MinHash LSH for lines, using shingles of ``shingle_chars`` characters.

    Lines match if their Jaccard similarity is at least ``percent``. With the default bands, recall
    is about 99.6 percent at exactly 80 percent similarity, and 99.97 percent at 85.
    """

    shingle_chars: int = 8
    percent: int = 80
    bands: int = 14
    band_rows: int = 5

    def shingles(self, line: Sql) -> Sql:
        """Return the 64-bit hash of every shingle in a line."""
        return bind(
            "wide",
            _to_fixed_width(line),
            f"transform({self._starts}, at -> {self._hash})",
        )

    def buckets(self, texts: DataFrame) -> DataFrame:
        """Return one (``node``, ``bucket``) row per band. Rows stay in their node's partition."""
        return _explode_buckets(self.signed(texts))

    def signed(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with an array of LSH ``buckets`` for each distinct ``node``."""
        keys = [name for name in texts.columns if name != "text"]
        rows = range(self.band_rows)
        bands = range(self.bands)
        buckets = (
            f"xxhash64({band}, {', '.join(self._own_or_borrowed(band, row) for row in rows)})"
            for band in bands
        )
        minima = self._minima(texts, keys)
        return minima.selectExpr(*keys, f"array({', '.join(buckets)}) AS buckets")

    @property
    def _starts(self) -> Sql:
        last_start = (
            f"greatest(length(wide) - {_CHAR_BYTES * self.shingle_chars - 1}, 1)"
        )
        return f"sequence(1, {last_start}, {_CHAR_BYTES})"

    @property
    def _hash(self) -> Sql:
        return f"xxhash64(substring(wide, at, {_CHAR_BYTES * self.shingle_chars}))"

    def _minima(self, texts: DataFrame, keys: list[str]) -> DataFrame:
        """Compute ``bins`` for each text: the minimum 32-bit hash per bin, or null for an empty bin.

        Extra groups cost more than extra columns, so shingles are grouped by band row, which has
        lower cardinality than band. A hash aggregate holds memory pages until its task ends, so
        only one is used: the rows are combined as arrays, which needs only a sort aggregate.
        """
        fixed_width = texts.selectExpr(*keys, f"{_to_fixed_width('text')} AS wide")
        exploded = with_columns(fixed_width, at=f"explode_outer({self._starts})")
        binned = exploded.selectExpr(*keys, f"{self._hash} AS hash").selectExpr(
            *keys,
            f"shiftright((hash & 65535) * {self.bands}, 16) AS band",
            f"shiftright((shiftright(hash, 16) & 65535) * {self.band_rows}, 16) AS row",
            "shiftrightunsigned(hash, 32) AS value",
        )
        rows = range(self.band_rows)
        bands = range(self.bands)
        minima = ", ".join(f"min(value) FILTER (WHERE band = {band})" for band in bands)
        by_row = aggregate_by(binned, [*keys, "row"], minima=f"array({minima})")
        empty_bins = f"array_repeat(bigint(NULL), {self.bands})"
        bins = (
            f"coalesce(first(minima) FILTER (WHERE row = {row}), {empty_bins})"
            for row in rows
        )
        return aggregate_by(by_row, keys, bins=f"concat({', '.join(bins)})")

    def _own_or_borrowed(self, band: int, row: int) -> Sql:
        """Return this bin's minimum, falling back to the first non-empty probed bin.

        The fallback is rarely needed, so it is wrapped in a lambda to avoid per-task codegen.
        """
        probes = []
        for attempt in range(1, _LENDERS + 1):
            offset = hashlib.sha256(f"{row} {attempt}".encode()).digest()[0]
            probes.append(
                self._bin(
                    (band + offset) % self.bands, (row + attempt) % self.band_rows
                )
            )
        fallback = f"array_min(transform(bins, low -> nvl2(low, xxhash64({band}, {row}, low), NULL)))"
        densified = bind("bins", "bins", f"coalesce({', '.join(probes)}, {fallback})")
        return f"coalesce({self._bin(band, row)}, {densified})"

    def _bin(self, band: int, row: int) -> Sql:
        return f"get(bins, {row * self.bands + band})"


def _to_fixed_width(line: Sql) -> Sql:
    """Normalise a line and encode it as UTF-32, so shingles can be sliced by offset without a scan."""
    return f"encode(lower({normalise_whitespace(line)}), 'UTF-32')"


def _explode_buckets(signatures: DataFrame) -> DataFrame:
    return signatures.selectExpr("node", "explode_outer(buckets) AS bucket")


def find_repeated_lines(
    docs: DataFrame, method: LineMinHash = LineMinHash()
) -> DataFrame:
    """Add ``repeated_lines`` to ``docs``, plus ``cleaned_text`` with those lines removed.

    Only the first line in each cluster of duplicates is kept, ordered by ``doc_id`` and then line
    number. This also applies within a document. Each removed line is listed with its zero-based
    ``line_no`` and the ``kept_doc_id`` and ``kept_line_no`` of the retained line.

    Whole lines are compared after lowercasing and normalising whitespace. A line shorter than the
    shingle size is a single shingle. Lines or shingles with the same 64-bit hash are treated as
    equal. Every match is verified by exact Jaccard similarity on the full shingle sets. Blank lines
    and null or empty texts are preserved.

    Null ids sort last, and ties on id are broken by text hash. Rows with the same id and text are
    treated as one document and get the same results. Empty input gives an empty result.
    """
    joined, repeats_col = join_as_struct(
        docs, _find_lines_to_remove(docs, method), DOC_KEY
    )
    return with_columns(
        joined,
        repeated_lines=f"coalesce({repeats_col}.repeats, array())",
        cleaned_text=remove_lines("text", f"{repeats_col}.repeats.line_no"),
    ).drop(repeats_col)


def drop_repeated_lines(
    docs: DataFrame, method: LineMinHash = LineMinHash()
) -> DataFrame:
    """Replace ``text`` with the cleaned text from :func:`find_repeated_lines`.

    Documents that lose all of their words are dropped.
    """
    joined, repeats_col = join_as_struct(
        docs, _find_lines_to_remove(docs, method), DOC_KEY
    )
    cleaned = with_pushdown_barrier(
        joined, "text", remove_lines("text", f"{repeats_col}.repeats.line_no")
    )
    return cleaned.filter(f"{repeats_col} IS NULL OR {has_word('text')}").drop(
        repeats_col
    )


def _find_lines_to_remove(docs: DataFrame, method: LineMinHash) -> DataFrame:
    """Return one row per document that has duplicate lines to remove."""
    exploded = docs.selectExpr(*DOC_KEY_COLUMNS, "text").selectExpr(
        *DOC_KEY, f"posexplode({lines('text')}) AS (line_no, line)"
    )
    hashed_lines = with_columns(
        exploded.filter(has_word("line")), node="xxhash64(line)"
    )
    texts = hashed_lines.selectExpr("node", "line AS text")
    similarity = Jaccard(method.shingles, method.percent, sketch_words=16)
    spark = docs.sparkSession
    with overridden(spark, _NO_DICTIONARY_OPTIONS), workspace(
        spark, "repeated-lines"
    ) as work:
        signatures = _compute_line_signatures(work, texts, method)
        clusters = link_similar(work, _explode_buckets(signatures), texts, similarity)
        roots = clusters.parents.selectExpr("root AS node", "root")
        exact_duplicates = clusters.find(signatures.filter("copied").select("node"))
        duplicate_nodes = work.stage(
            clusters.parents.union(roots).union(exact_duplicates).distinct()
        )
        occurrences = work.stage(
            hashed_lines.drop("line").join(duplicate_nodes, "node").drop("node")
        )
        first_occurrences = work.stage(
            aggregate_by(occurrences, ["root"], kept=f"min({_LINE_POSITION_EXPR})")
        )
        repeat_expr = (
            f"struct(line_no, nullif(kept.doc_rank, {MAX_DOC_RANK}L) AS kept_doc_id, "
            "kept.line_no AS kept_line_no)"
        )
        duplicates = occurrences.join(first_occurrences, "root").filter(
            f"{_LINE_POSITION_EXPR} != kept"
        )
        repeats = aggregate_by(
            duplicates, list(DOC_KEY), repeats=f"sort_array(collect_set({repeat_expr}))"
        )
        return work.publish(repeats)


def _compute_line_signatures(
    work: Workspace, texts: DataFrame, method: LineMinHash
) -> DataFrame:
    """Compute ``buckets`` for each distinct line, and set ``copied`` if it has exact duplicates.

    A line's shingles repeatedly hit the same few grouping keys. Spark's two-level aggregate hash
    map speeds this up, provided that tasks are small enough not to fill its fast first level.
    """
    conf = work.spark.conf
    n_partitions = conf.get(_INITIAL_PARTITIONS, None) or conf.get(
        "spark.sql.shuffle.partitions"
    )
    small_task_conf = {
        _INITIAL_PARTITIONS: str(_SIGNATURE_TASKS * int(n_partitions)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "3m",
        "spark.sql.codegen.aggregate.map.twolevel.enabled": "true",
    }
    distinct_lines = aggregate_by(
        texts, ["node"], text="first(text)", copied="count(*) > 1"
    )
    with overridden(work.spark, small_task_conf):
        return work.stage(method.signed(distinct_lines))
