"""Tests for data quality reports that SQL cannot verify. All input and corruption is synthetic."""

import random
from collections import Counter

import pytest

from flatdock import Field, RecordSchema
from flatdock.operators.conform import with_tokens
from flatdock.quality.profiles import estimate_cardinality, sample_lines
from flatdock.quality.repair import repair_records
from flatdock.quality.resends import (
    compare_replacements,
    find_duplicate_files,
    trace_replacements,
)
from flatdock.queries.landing import POST
from flatdock.sources.local import create_local_df
from tests.support.frames import as_multiset, make_lines_df


def quoted(*values, quote='""'):
    return "|".join('"' + str(value).replace('"', quote) + '"' for value in values)


def generate_corrupted_post(rng):
    """Return a random post's raw text, corruption type (or None) and recoverable values."""
    name = rng.choice(["ann", "é😀", ""])
    timestamp = rng.randrange(10**9, 2 * 10**9)
    corruption = rng.choice(
        [None, "line_break", "backslash_escape", "unescaped_quote", "cut_off"]
    )
    if corruption == "line_break":
        tweet = rng.choice(["a\nb", "\nb", 'a\n\n"b" c\nd', "a|b\nc d"])
        return quoted("D", name, tweet, timestamp), corruption, (name, tweet, timestamp)
    if corruption == "cut_off":
        text = quoted("D", name, "some words", timestamp)
        truncated_chars = rng.choice([1, 5, 11, 18])
        return (
            text[:-truncated_chars],
            corruption,
            (name, "some words" if truncated_chars < 12 else None, None),
        )
    tweet = rng.choice(['say "hi" now', 'a | "b" c'])
    quote = {"backslash_escape": '\\"', "unescaped_quote": '"'}.get(corruption, '""')
    return (
        quoted("D", name, tweet, timestamp, quote=quote),
        corruption,
        (name, tweet, timestamp),
    )


def test_repair_recovers_corrupted_records(either_spark):
    rng, files, expected = random.Random(0), {}, []
    for file_id in range(20):
        lines = files[file_id] = [quoted("H", "batch")]
        for _ in range(15):
            text, corruption, values = generate_corrupted_post(rng)
            record_lines = text.split("\n")
            if corruption:
                location = (file_id, len(lines), len(record_lines))
                expected.append(
                    (*location, corruption, corruption != "cut_off", *values)
                )
            lines += record_lines
    assert as_multiset(
        repair_records(make_lines_df(either_spark, files, gap=1), POST)
    ) == as_multiset(expected)


def test_repair_skips_unrecoverable_lines(spark):
    files = {
        1: ["", '"D"', '"D"|"an', '"D"|"a"|"b"|"soon"', 'rest"|"5"', "T|3"],
        2: ['"D"|"', '"D"|"a"|"b"|"1"', 'rest"|"c"|"2"'],
    }
    assert repair_records(make_lines_df(spark, files), POST).count() == 0


def test_repair_excludes_loadable_lines(spark):
    lines = [quoted("D", "bob", "hi", 1), *quoted("D", "ann", "a\nb|c", 2).split("\n")]
    repaired_df = repair_records(make_lines_df(spark, {1: lines}, gap=1), POST)
    assert as_multiset(repaired_df) == as_multiset(
        [(1, 1, 1, "cut_off", False, "ann", None, None)]
    )


def test_cardinality_estimate_is_close_to_exact_count(spark):
    rng = random.Random(0)
    low_cardinality_values = ["7", "007", " 7", "é", "e\u0301", ""]
    rows = [
        (str(rng.randrange(30_000)), rng.choice(low_cardinality_values), "")
        for _ in range(40_000)
    ]
    lines = [
        quoted("D", *row) if i % 2 else "|".join(row) for i, row in enumerate(rows)
    ]
    schema = RecordSchema(tuple(Field(name, "int") for name in ("many", "few", "none")))
    records_df = with_tokens(
        make_lines_df(spark, {1: [*lines, "a|b", '"a|b|c']}).repartition(5)
    )
    estimates = {
        row.field_name: row
        for row in estimate_cardinality(records_df, schema).collect()
    }
    for name, tokens in zip(schema.names, zip(*rows)):
        non_empty_tokens = [token for token in tokens if token]
        assert estimates[name].filled == len(non_empty_tokens)
        assert estimates[name].distinct_estimate == pytest.approx(
            len(set(non_empty_tokens)), rel=0.03
        )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    files = {file_id: ["same"] * (3 if file_id < 10 else 20) for file_id in range(410)}
    lines_df = make_lines_df(spark, files, gap=1)
    sampled_rows = sample_lines(lines_df, 5).collect()
    assert as_multiset(sample_lines(lines_df.repartition(7), 5)) == as_multiset(
        set(sampled_rows)
    )
    assert Counter((row.file_id, row.file_lines) for row in sampled_rows) == {
        (file_id, len(texts)): min(len(texts), 5) for file_id, texts in files.items()
    }
    counts_by_position = Counter(
        row.line_pos for row in sampled_rows if row.file_lines == 20
    )
    assert all(70 <= counts_by_position[position] <= 130 for position in range(20))


def test_duplicate_files_require_same_lines_in_same_order(either_spark):
    files = {
        1: "abc",
        2: "cba",
        3: "abc",
        4: "aa",
        5: "bb",
        6: "cba",
        7: "abc",
        8: ["ab", "c"],
    }
    duplicates_df = find_duplicate_files(make_lines_df(either_spark, files))
    assert as_multiset(duplicates_df) == as_multiset([(3, 1, 3), (7, 1, 3), (6, 2, 3)])


def test_replacements_are_compared_as_multisets_of_lines(spark):
    lines_df = make_lines_df(spark, {1: "aabc", 2: "aaad", 3: "cbaa", 4: "x"})
    pairs = [(2, 1), (2, 1), (3, 1), (4, 4), (5, 1), (1, 9)]
    replacements_df = create_local_df(
        spark, pairs, "file_id bigint, replaces_file_id bigint"
    )
    assert as_multiset(compare_replacements(lines_df, replacements_df)) == as_multiset(
        [(2, 1, 2, 2, 2), (3, 1, 4, 0, 0)]
    )


def test_long_replacement_chains_and_cycles_match_sequential_traversal(either_spark):
    parent_ids = {file_id: file_id - 1 for file_id in range(1, 150)} | {
        200: 201,
        201: 202,
        202: 200,
        300: 300,
    }
    parent_ids |= {file_id: file_id - 1 for file_id in range(203, 240)} | {
        400: None,
        401: 400,
        402: 400,
    }

    def find_root(file_id):
        for depth in range(len(parent_ids)):
            if parent_ids[file_id] not in parent_ids:
                return file_id, depth, False
            file_id = parent_ids[file_id]
        return None, None, True

    schema = "file_id bigint, replaces_file_id bigint"
    replacements_df = create_local_df(either_spark, [*parent_ids.items()] * 2, schema)
    assert as_multiset(trace_replacements(replacements_df)) == as_multiset(
        (file_id, *find_root(file_id)) for file_id in parent_ids
    )
