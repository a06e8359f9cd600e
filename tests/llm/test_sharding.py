import random
from collections import defaultdict

import pytest

from flatdock.llm.sharding import assign_shards, write_shards
from flatdock.sources.local import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.frames import as_multiset

COLUMNS = "doc_id bigint, text string, source string, x double, y bigint"


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 16
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_shards_are_balanced_despite_skew_duplicates_and_nulls(spark, cluster):
    rng = random.Random(0)
    rows = [
        (i, "é" * rng.randrange(60), f"s{i % 9}", rng.random(), i) for i in range(900)
    ]
    rows += [(1000 + i, "one text", "hot", 0.5, 5) for i in range(2000)]
    rows += [(None, text, None, None, None) for text in EDGE_CASE_TEXTS]
    rows += [
        (7, "again", "s", x, -(2**63)) for x in (1e308, -1e308, float("inf"), 0.0, 0.0)
    ]
    docs_df = with_conflicting_columns(create_local_df(cluster, rows, COLUMNS))
    assigned = assign_shards(docs_df, ["source", "x", "y"], shards=7).collect()
    assert len(assigned) == len(rows) and conflicting_columns_preserved(assigned)
    shards = group_by_shard(assigned)
    sizes = [row.size for row in assigned]
    assert sorted(shards) == list(range(7))
    for shard_rows in shards.values():
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 7) <= max(sizes)

    reassigned_df = assign_shards(
        create_local_df(spark, rows[::-1], COLUMNS), ["source", "x", "y"], shards=7
    )
    assignments = as_multiset(
        (row.doc_id, row.text, row.shard, row.slot) for row in assigned
    )
    assert (
        as_multiset(reassigned_df.select("doc_id", "text", "shard", "slot"))
        == assignments
    )


def test_splits_widest_dimension_until_leaves_reach_target_size(spark, tmp_path):
    grid = [
        (8 * x + y, "text", "s", float(x), 1000 * y) for x in range(8) for y in range(8)
    ]
    docs_df = create_local_df(spark, grid, COLUMNS)
    assigned_df = assign_shards(docs_df, ["source", "x", "y"], target_bytes=16 * 20)
    assert all(
        row.shard == 2 * (row.x >= 4) + (row.y >= 4000) for row in assigned_df.collect()
    )
    write_shards(assigned_df, tmp_path / "shards")
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 4
    shard_rows = spark.read.parquet(f"{tmp_path}/shards/shard=2").collect()
    assert [row.slot for row in shard_rows] == list(range(16))


def test_oversized_document_gets_dedicated_shard(spark):
    rows = [(i, "x" * (1_000_000 if i == 2 else 5), "s", None, i) for i in range(5)]
    shards = group_by_shard(
        assign_shards(create_local_df(spark, rows, COLUMNS), ["y"], shards=5).collect()
    )
    assert {shard: len(shard_rows) for shard, shard_rows in shards.items()} == {
        0: 2,
        2: 1,
        4: 2,
    }


def test_empty_input_returns_no_rows_and_dimensions_are_required(spark):
    assert (
        assign_shards(create_local_df(spark, [], COLUMNS), ["x"], shards=3).collect()
        == []
    )
    with pytest.raises(ValueError, match="dimension"):
        assign_shards(create_local_df(spark, [], COLUMNS), [])
