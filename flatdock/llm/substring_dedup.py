"""Exact substring deduplication across documents, using suffix automata over reference shards.

Matching every document against every shard's automaton would be quadratic, so each text fragment
is routed to the only shard that can contain its first occurrence:

1. The *anchor* of a word window is its minimum n-gram hash (a minimizer), so identical windows
   have the same anchor. The first document containing an anchor is its *owner*.
2. For shared anchors, the owner's text is the reference, and text from other documents probes the
   owner's shard. All remaining text is unique and needs no further processing.
3. Probes stream through their shard's automaton, whose matching statistics give the maximal
   matching spans. Automata for the hottest shards are broadcast, up to a size limit, so their
   probes are never shuffled. All other automata are built in the tasks that receive their probes.
4. A window missing from its anchor's owner may still be duplicated among later documents. The
   steps repeat for those windows only, using the full window as the anchor, until none remain.

Hashes are used only for routing. Matches always compare the actual words.
"""

from __future__ import annotations

import itertools
import math
import pickle
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr

from flatdock.llm.arrays import hash_ngrams, hash_words, slice_batches
from flatdock.llm.documents import (
    DOC_KEY,
    DOC_KEY_COLUMNS,
    join_as_struct,
    unused_column_name,
)
from flatdock.llm.suffix_automaton import SuffixAutomaton
from flatdock.llm.workspace import Workspace, workspace
from flatdock.operators.columns import aggregate_by, with_columns
from flatdock.tasks import Batches, arrow_schema, map_batches

# A passage is a sequence of words from a document, beginning at word offset ``start``.
_PASSAGE_KEYS = [*DOC_KEY, "start"]
_PASSAGE_KEY_COLUMNS = ", ".join(f"{name} bigint" for name in _PASSAGE_KEYS)
_ANCHOR_COLUMNS = f"{_PASSAGE_KEY_COLUMNS}, anchor bigint, first int, last int"
_FRAGMENT_COLUMNS = (
    f"{_PASSAGE_KEY_COLUMNS}, text binary, owner_rank bigint, owner_hash bigint"
)
# ``stop`` is set for spans to remove; ``text`` is set for unresolved passages.
_MATCH_RESULT_COLUMNS = f"{_PASSAGE_KEY_COLUMNS}, stop bigint, text binary"
_REMOVAL_COLUMNS = (
    "spans array<struct<start: bigint, stop: bigint>>, n_removed bigint, text string"
)

_SLICE_BYTES = 4 << 20
_WORD_AND_SPACE_PATTERN = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


@dataclass(frozen=True)
class SubstringSettings:
    """Settings for removing duplicate spans of at least ``min_words`` words.

    The byte limits refer to text size and do not affect results. Each automaton indexes about
    ``shard_bytes``, using roughly 80x that in memory to build and 8x once built. Automata covering
    up to ``broadcast_bytes`` in total are broadcast. Probes for the remaining shards are split
    into tasks of about ``probe_bytes``.
    """

    min_words: int = 50
    shard_bytes: int = 512 << 10
    broadcast_bytes: int = 4 << 20
    probe_bytes: int = 8 << 20


def remove_repeated_passages(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Return ``docs`` with ``removed_spans``, ``n_removed`` (a word count) and ``cleaned_text``.

    A word is removed if it is part of a ``min_words``-word sequence that also occurs in the input
    text of a document with a smaller ``doc_id``. Matching is case-sensitive and ignores whitespace
    differences. Spans are maximal, half-open ranges of word offsets, ``[start, stop)``. The cleaned
    text omits those words and their trailing whitespace.

    Repeats within a document are kept, and documents with the same id are not deduplicated against
    each other, so duplicate rows get identical results. Null ids compare equal and sort last. Null,
    empty and short texts are unchanged, long texts are never truncated, and empty input produces
    empty output.
    """
    texts = docs.selectExpr(*DOC_KEY_COLUMNS, "binary(text) AS text")
    # A literal 0 would be optimized out of the join keys, causing a second shuffle of the text.
    passages = with_columns(texts, start="text_hash & 0")
    anchor_words = (settings.min_words + 1) // 2
    with workspace(docs.sparkSession, "repeated-passages") as work:
        results = all_results = _run_match_round(work, passages, anchor_words, settings)
        while not (unresolved := results.filter("stop IS NULL").drop("stop")).isEmpty():
            results = _run_match_round(work, unresolved, settings.min_words, settings)
            all_results = all_results.union(results)
        spans_expr = "sort_array(collect_list(struct(start, stop)))"
        doc_spans = aggregate_by(
            all_results.filter("stop IS NOT NULL"), list(DOC_KEY), spans=spans_expr
        )
        # The span table grows with the corpus, so use a sort-merge join regardless of size.
        joined, match_col = join_as_struct(
            docs, work.publish(doc_spans).hint("merge"), DOC_KEY
        )
    removal_type = pa.struct(arrow_schema(_REMOVAL_COLUMNS))

    @arrow_udf(f"struct<{_REMOVAL_COLUMNS}>")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        removals = (
            _cut(text.as_py(), spans.as_py()) for text, spans in zip(texts, span_lists)
        )
        return pa.array(removals, removal_type)

    removal_col = unused_column_name(joined, "cut")
    affected_text = expr(f"if({match_col} IS NULL, NULL, text)")
    return with_columns(
        joined.withColumn(
            removal_col, remove_spans(affected_text, expr(f"{match_col}.spans"))
        ),
        removed_spans=f"{removal_col}.spans",
        n_removed=f"{removal_col}.n_removed",
        cleaned_text=f"coalesce({removal_col}.text, text)",
    ).drop(match_col, removal_col)


def _run_match_round(
    work: Workspace, passages: DataFrame, anchor_words: int, settings: SubstringSettings
) -> DataFrame:
    """Match each window in ``passages`` against the owner of its anchor."""
    window_size = settings.min_words
    fragments = _find_shared_fragments(work, passages, window_size, anchor_words)
    fragments = with_columns(
        fragments, owns="doc_rank = owner_rank AND text_hash = owner_hash"
    )
    (reference_bytes,) = (
        fragments.filter("owns").selectExpr("coalesce(sum(length(text)), 1)").first()
    )
    n_shards = math.ceil(reference_bytes / settings.shard_bytes)
    fragments = with_columns(
        fragments, shard=f"pmod(xxhash64(owner_rank, owner_hash), {n_shards})"
    )
    size_aggs = {
        "size": "sum(length(text)) FILTER (WHERE owns)",
        "demand": "sum(length(text))",
    }
    shard_stats = work.stage(aggregate_by(fragments, ["shard"], **size_aggs))
    broadcast_shards = _select_broadcast_shards(shard_stats, settings)
    is_broadcast = fragments["shard"].isin(broadcast_shards)
    broadcast_results = _match_by_broadcast(fragments.filter(is_broadcast), window_size)
    shuffle_results = _match_by_shuffle(
        fragments.filter(~is_broadcast), shard_stats, settings
    )
    return work.stage(broadcast_results.union(shuffle_results))


def _find_shared_fragments(
    work: Workspace, passages: DataFrame, window_size: int, anchor_words: int
) -> DataFrame:
    """Return the fragments whose anchors occur in multiple documents, along with their owners."""
    fragment_schema = arrow_schema(_FRAGMENT_COLUMNS)

    def find_anchors(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            yield _compute_anchors(batch, window_size, anchor_words)

    def extract_fragments(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES // 4):
            rows = [
                row
                for passage in batch.to_pylist()
                for row in _iter_fragments(passage, window_size)
            ]
            yield pa.RecordBatch.from_pylist(rows, fragment_schema)

    anchors = work.stage(map_batches(passages, find_anchors, _ANCHOR_COLUMNS))
    owners = aggregate_by(
        anchors,
        ["anchor"],
        owner_rank="min(doc_rank)",
        owner_hash="min_by(text_hash, doc_rank)",
        last_rank="max(doc_rank)",
    )
    shared_anchors = work.stage(
        owners.filter("owner_rank < last_rank").drop("last_rank")
    )
    ranges_expr = "sort_array(collect_set(struct(first, last, owner_rank, owner_hash)))"
    ranges = aggregate_by(
        anchors.join(shared_anchors, "anchor"), _PASSAGE_KEYS, claims=ranges_expr
    )
    with_text = passages.dropDuplicates(_PASSAGE_KEYS).join(ranges, _PASSAGE_KEYS)
    return work.stage(map_batches(with_text, extract_fragments, _FRAGMENT_COLUMNS))


def _select_broadcast_shards(
    shard_stats: DataFrame, settings: SubstringSettings
) -> list[int]:
    """Return the hottest shards whose combined measured size fits the broadcast limit."""
    max_shards = 1 + settings.broadcast_bytes // settings.shard_bytes
    hot_shards = (
        shard_stats.orderBy(desc("demand"), "shard").limit(max_shards).collect()
    )
    totals = itertools.accumulate(row["size"] for row in hot_shards)
    return [
        row.shard
        for row, total in zip(hot_shards, totals)
        if total <= settings.broadcast_bytes
    ]


def _match_by_broadcast(fragments: DataFrame, window_size: int) -> DataFrame:
    schema = arrow_schema(_MATCH_RESULT_COLUMNS)

    def build_shard(references: pa.Table) -> pa.Table:
        pickled = pickle.dumps(_build_automaton(references))
        return pa.table({"shard": references["shard"][:1], "packed": [pickled]})

    def match_probes(batches: Batches) -> Batches:
        automata = {
            shard: pickle.loads(pickled) for shard, pickled in automata_bc.value.items()
        }
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            yield pa.RecordBatch.from_pylist(
                list(_outcomes(batch, automata, window_size)), schema
            )

    automata_df = (
        fragments.filter("owns")
        .groupBy("shard")
        .applyInArrow(build_shard, "shard bigint, packed binary")
    )
    automata_bc = fragments.sparkSession.sparkContext.broadcast(
        dict(automata_df.collect())
    )
    return map_batches(
        fragments.filter("NOT owns"), match_probes, _MATCH_RESULT_COLUMNS
    )


def _match_by_shuffle(
    fragments: DataFrame, shard_stats: DataFrame, settings: SubstringSettings
) -> DataFrame:
    schema = arrow_schema(_MATCH_RESULT_COLUMNS)

    def match_probes(rows: pa.Table) -> pa.Table:
        is_reference = rows["owns"].to_numpy()
        automata = {
            rows["shard"][0].as_py(): _build_automaton(rows.filter(is_reference))
        }
        results = _outcomes(rows.filter(~is_reference), automata, settings.min_words)
        return pa.Table.from_pylist(list(results), schema)

    salt_counts = shard_stats.selectExpr(
        "shard", f"ceil(demand / {settings.probe_bytes}) AS n_lanes"
    )
    joined = fragments.join(salt_counts.filter("n_lanes > 1"), "shard", "left").fillna(
        1, "n_lanes"
    )
    probe_salt = f"array(pmod(xxhash64({', '.join(_PASSAGE_KEYS)}), n_lanes))"
    salted = with_columns(
        joined, lane=f"explode(if(owns, sequence(0, n_lanes - 1), {probe_salt}))"
    )
    return salted.groupBy("shard", "lane").applyInArrow(
        match_probes, _MATCH_RESULT_COLUMNS
    )


def _compute_anchors(
    passages: pa.RecordBatch, window_size: int, anchor_words: int
) -> pa.RecordBatch:
    """Return one row per run of windows sharing an anchor, at passage offsets ``[first, last]``."""
    offsets, hashes = hash_words(passages["text"])
    ngram_hashes = hash_ngrams(hashes, anchor_words).view(np.int64)
    anchors = ngram_hashes[: max(len(hashes) - window_size + 1, 0)].copy()
    for shift in range(1, window_size - anchor_words + 1):
        np.minimum(anchors, ngram_hashes[shift : shift + len(anchors)], out=anchors)
    rows = np.arange(passages.num_rows).repeat(np.diff(offsets))[: len(anchors)]
    valid_starts = np.flatnonzero(
        np.arange(len(anchors)) + window_size <= offsets[rows + 1]
    )
    rows = rows[valid_starts]
    anchors = anchors[valid_starts]
    positions = (valid_starts - offsets[rows]).astype(np.int32)
    is_run_start = (positions == 0) | (anchors != np.roll(anchors, 1))
    keys = passages.select(_PASSAGE_KEYS).take(rows[is_run_start]).columns
    columns = [
        *keys,
        anchors[is_run_start],
        positions[is_run_start],
        positions[np.roll(is_run_start, -1)],
    ]
    return pa.record_batch(columns, [*_PASSAGE_KEYS, "anchor", "first", "last"])


def _iter_fragments(passage: dict, window_size: int) -> Iterator[dict]:
    """Yield the passage's fragments, merging adjacent window ranges with the same owner."""
    merged: list[dict] = []
    for span in passage["claims"]:
        is_adjacent = merged and merged[-1]["last"] + 1 == span["first"]
        if is_adjacent and all(
            span[key] == merged[-1][key] for key in ("owner_rank", "owner_hash")
        ):
            merged[-1]["last"] = span["last"]
        else:
            merged.append(span)
    words = passage["text"].split()
    for span in merged:
        text = b" ".join(words[span["first"] : span["last"] + window_size])
        yield passage | span | {"start": passage["start"] + span["first"], "text": text}


def _build_automaton(references: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton(text.split() for text in references["text"].to_pylist())


def _outcomes(
    probes: pa.Table | pa.RecordBatch,
    automata: Mapping[int, SuffixAutomaton],
    window_size: int,
) -> Iterator[dict]:
    for probe in probes.to_pylist():
        words = probe["text"].split()
        match_lengths = automata[probe["shard"]].matching_statistics(words)[
            window_size - 1 :
        ]
        offset = 0
        for is_match, run in itertools.groupby(
            length >= window_size for length in match_lengths
        ):
            n_windows = len(list(run))
            start = probe["start"] + offset
            stop = offset + n_windows + window_size - 1
            if not is_match:
                yield probe | {"start": start, "text": b" ".join(words[offset:stop])}
            elif probe["owner_rank"] < probe["doc_rank"]:
                yield probe | {
                    "start": start,
                    "stop": probe["start"] + stop,
                    "text": None,
                }
            offset += n_windows


def _cut(text: str | None, spans: Iterable[dict] | None) -> dict:
    """Merge the sorted ``spans`` and return them with their word count and the remaining text."""
    merged: list[dict] = []
    for span in spans or ():
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    if merged:
        words = _WORD_AND_SPACE_PATTERN.findall(text)
        offsets = [
            0,
            *(offset for span in merged for offset in span.values()),
            len(words),
        ]
        segments = (
            "".join(words[start:stop])
            for start, stop in zip(offsets[::2], offsets[1::2])
        )
        text = text[: text.index(words[0])] + "".join(segments)
    n_removed = sum(span["stop"] - span["start"] for span in merged)
    return {"spans": merged, "n_removed": n_removed, "text": text}
