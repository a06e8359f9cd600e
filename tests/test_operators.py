"""Tests for order-dependent operators against brute-force results on synthetic multi-block files."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest

from flatdock.operators.copies import subtract_rows
from flatdock.operators.edges import (
    drop_first_lines,
    top_n_per_group,
    trim_groups,
    trim_lines,
)
from flatdock.operators.lookup import LookupTable
from flatdock.operators.records import assemble_records
from flatdock.operators.running import (
    running_count,
    running_last,
    number_lines,
    with_running_aggregates,
)
from flatdock.sources.local import create_local_df
from flatdock.sources.tables import LINE_COLUMNS
from tests.support import model
from tests.support.frames import as_multiset, make_lines_df, plan_nodes
from tests.support.sessions import create_session_with_conf

# Lines that preserve the quote state, toggle it, or force it to open or closed.
LINES = [
    "",
    "a|b",
    "a",
    '""',
    '"',
    'a|"b',
    '"a',
    'a"|"b',
    'a"',
    '"a"|"b"',
    'a"b|c',
    '"a"x|"',
]
FACT_COLUMNS = "file_id bigint, fact string"


def generate_random_files(seed, count=150):
    rng = random.Random(seed)
    return {
        file_id: rng.choices(LINES, k=rng.choice([1, 2, 3, 4, 5, 60]))
        for file_id in range(count)
    }


def create_shuffled_lines_df(spark, files):
    """Create a randomly ordered lines DataFrame whose position gaps span every block level."""
    rng, rows = random.Random(0), []
    for file_id, lines in files.items():
        gaps = rng.choices(
            [1, 3, 2**15, 2**22, 2**34, 2**50], [9, 3, 2, 1, 1, 1], k=len(lines)
        )
        positions = accumulate(gaps, initial=rng.choice([0, -5, -(2**63)]))
        rows += [(file_id, position, line) for position, line in zip(positions, lines)]
    rng.shuffle(rows)
    return create_local_df(spark, rows, LINE_COLUMNS)


def test_assemble_records_matches_sequential_parsing(either_spark):
    files = generate_random_files(seed=1)
    records_df = assemble_records(
        create_shuffled_lines_df(either_spark, files), join_unclosed=True
    )
    expected = {
        file_id: model.records_from_lines(lines) for file_id, lines in files.items()
    }
    assert as_multiset(records_df) == as_multiset(
        (file_id, record_no, len(texts), text, None)
        for file_id, texts in expected.items()
        for record_no, text in enumerate(texts)
    )


def test_long_file_in_small_input_is_split_into_blocks(spark):
    conf = {"spark.flatdock.blockBits": 5, "spark.flatdock.shortFileBytes": 1000}
    session = create_session_with_conf(spark, conf)
    files = generate_random_files(seed=5)
    records_df = assemble_records(make_lines_df(session, files), join_unclosed=True)
    assert "Window" in plan_nodes(records_df)
    assert as_multiset(
        records_df.select("file_id", "record_no", "record_text")
    ) == as_multiset(
        (file_id, record_no, text)
        for file_id, lines in files.items()
        for record_no, text in enumerate(model.records_from_lines(lines))
    )


def test_blocks_stay_intact_when_aqe_splits_skewed_joins(spark):
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1,
    }
    lines = random.Random(6).choices(LINES, k=3000)
    lines_df = make_lines_df(
        create_session_with_conf(spark, skew_join_conf), {1: lines}, gap=1
    ).repartition(5)
    records_df = assemble_records(lines_df, join_unclosed=True).select(
        "record_no", "record_text"
    )
    assert as_multiset(records_df) == as_multiset(
        enumerate(model.records_from_lines(lines))
    )


def test_unclosed_record_stays_fragmented_without_data_loss(large_data_spark):
    files = generate_random_files(seed=2) | {999: ["a", '"open', *["b|c|1"] * 100]}
    lines_df = make_lines_df(large_data_spark, files, gap=2**13)
    records = assemble_records(lines_df).orderBy("runaway").collect()
    fragments = defaultdict(list)
    for record in records:
        fragments[record.file_id, record.record_no].append(record.record_text)
    assert max(fragment.count("\n") for fragment in fragments[999, 1]) < 8
    assert sum(record.runaway is None for record in records) == len(fragments)
    assert {
        record_key: "\n".join(texts) for record_key, texts in fragments.items()
    } == {
        (file_id, record_no): text
        for file_id, lines in files.items()
        for record_no, text in enumerate(model.records_from_lines(lines))
    }


def test_lines_are_numbered_without_gaps(either_spark):
    files = generate_random_files(seed=3)
    numbered_df = number_lines(create_shuffled_lines_df(either_spark, files)).drop(
        "line_pos"
    )
    assert as_multiset(numbered_df) == as_multiset(
        (file_id, line, i, len(lines))
        for file_id, lines in files.items()
        for i, line in enumerate(lines)
    )


def test_running_aggregates_cover_preceding_lines_and_whole_file(either_spark):
    def compute_aggregates(lines):
        delimited_lines = [text for text in lines if "|" in text]
        return lines.count(""), delimited_lines[-1] if delimited_lines else None

    files = generate_random_files(seed=4)
    aggregates_df = with_running_aggregates(
        create_shuffled_lines_df(either_spark, files),
        empty=running_count("line = ''"),
        wide=running_last("if(contains(line, '|'), line, NULL)"),
    ).select("file_id", "empty_before", "wide_before", "empty_in_file", "wide_in_file")
    assert as_multiset(aggregates_df) == as_multiset(
        (file_id, *compute_aggregates(lines[:i]), *compute_aggregates(lines))
        for file_id, lines in files.items()
        for i in range(len(lines))
    )


@pytest.mark.parametrize(("head", "tail"), [(0, 0), (1, 0), (0, 2), (2, 1)])
def test_trim_lines_preserves_files_too_short_to_trim(either_spark, head, tail):
    files = {size: [str(i) for i in range(size)] for size in range(1, 7)}
    trimmed_df = trim_lines(
        create_shuffled_lines_df(either_spark, files), head, tail
    ).select("file_id", "line")
    assert as_multiset(trimmed_df) == as_multiset(
        (file_id, line)
        for file_id, lines in files.items()
        for line in model.trim(lines, head, tail)
    )


def test_trim_groups_handles_duplicate_rows_and_null_keys(spark):
    rows = [(1, 5, "a")] * 4 + [(None, None, "a"), (None, 1, "b"), (None, 2, "c")]
    rows += [(2, 0, "x"), (2, 0, "y"), (2, 0, "z"), (3, 0, "a"), (3, 1, "b")]
    trimmed_df = trim_groups(
        create_local_df(spark, rows, "g int, o int, v string"), ["g"], ["o"], 1, 1
    )
    assert as_multiset(trimmed_df) == as_multiset(
        [(1, 5, "a")] * 2 + [(None, 1, "b"), (2, 0, "y"), *rows[-2:]]
    )


def test_subtract_rows_matches_multiset_difference(either_spark):
    rows = [
        (size or None,)
        for size in (0, 1, 2, 8, 9, 10, 17, 100)
        for _ in range(size or 3)
    ]
    rows_to_remove = [(None,), (1,), (2,), (2,), (2,), (9,), (100,), (7,)]
    dfs = (
        create_local_df(either_spark, data, "size int")
        for data in (rows, rows_to_remove)
    )
    assert as_multiset(subtract_rows(*dfs)) == as_multiset(rows) - as_multiset(
        rows_to_remove
    )


def test_trim_lines_rejects_negative_counts(spark):
    with pytest.raises(ValueError, match="negative"):
        trim_lines(make_lines_df(spark, {}), head=-1)


def test_first_line_is_dropped_even_from_single_line_files(either_spark):
    body_df = drop_first_lines(
        create_shuffled_lines_df(either_spark, {1: ["h"], 2: ["", "h", "a"]})
    )
    assert as_multiset(body_df.select("file_id", "line")) == as_multiset(
        [(2, "h"), (2, "a")]
    )


def test_top_n_per_group_above_window_group_limit_threshold(spark):
    session = create_session_with_conf(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 2}
    )
    df = session.range(0, 100, numPartitions=4).selectExpr("id", "id % 2 AS g")
    top_df = top_n_per_group(df, ["g"], ["id DESC"], 3)
    assert plan_nodes(top_df).count("Window") == 2
    assert as_multiset(top_df.select("id")) == as_multiset((i,) for i in range(94, 100))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(either_spark, how):
    lines_df = create_shuffled_lines_df(
        either_spark, {1: ["a"] * 200, 2: ["b"], 3: ["c"] * 5, None: ["d"]}
    )
    lookup_df = create_local_df(
        either_spark, [(1, "x"), (2, None), (4, "y")], FACT_COLUMNS
    )
    assert as_multiset(LookupTable(lookup_df).join(lines_df, how)) == as_multiset(
        lines_df.join(lookup_df, "file_id", how)
    )


@pytest.mark.parametrize(("length", "broadcast"), [(10, True), (2000, False)])
def test_lookup_is_broadcast_only_within_size_threshold(spark, length, broadcast):
    conf = {
        "spark.flatdock.broadcastBytes": 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    session = create_session_with_conf(spark, conf)
    lookup_df = create_local_df(session, [(1, "x" * length)], FACT_COLUMNS)
    joined_df = LookupTable(lookup_df).join(make_lines_df(session, {1: ["a"]}))
    assert ("BroadcastHashJoin" in plan_nodes(joined_df)) == broadcast
