import random

import pytest

from flatdock.llm import linking
from flatdock.llm.linking import Jaccard, link_similar
from flatdock.llm.union_find import UnionFind
from flatdock.llm.workspace import workspace
from flatdock.sources.local import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import replace_words, generate_text


def non_roots(labels):
    return {node: root for node, root in labels.items() if node != root}


def test_union_find_merges_chains_stars_and_incremental_edges(spark):
    rng = random.Random(0)
    random_nodes = rng.sample(range(1000, 2000), 60)
    initial_edges = (
        [(i, i + 1) for i in range(40)] + [(500, 400 + i) for i in range(30)] + [(7, 7)]
    )
    new_edges = [*zip(random_nodes, random_nodes[1:]), (410, 33), (33, 410)]
    with workspace(spark, "test") as ws:
        components = UnionFind(ws)
        for edges in (initial_edges, new_edges):
            edges_df = create_local_df(spark, edges, "low bigint, high bigint")
            components.unite(
                components.find(components.find(edges_df, "low", "low"), "high", "high")
            )
        actual = dict(components.parents.collect())
    assert actual == non_roots(
        brute_force.connected_components(range(2000), initial_edges + new_edges)
    )


def test_jaccard_ignores_duplicate_elements(spark):
    texts = [
        "a b c d",
        "a b c",
        "a a a a a a b c",
        "a b a b a b",
        "a b x y",
        "d c b a d c b a",
    ]
    texts_df = create_local_df(spark, enumerate(texts), "node bigint, text string")
    pairs_df = texts_df.filter("node > 0").selectExpr("0L AS low", "node AS high")
    similarity = Jaccard(lambda text: f"split({text}, ' ')", 75, sketch_words=2)
    result_df = similarity.verdicts(pairs_df, texts_df).select("high", "similar")
    assert dict(result_df.collect()) == {1: True, 2: True, 3: False, 4: False, 5: True}
    sketches = {node: rest for node, *rest in similarity.sketches(texts_df).collect()}
    assert sketches[0] == sketches[5] and sketches[1] == sketches[2]


def test_finds_all_links_in_oversized_bucket(spark, monkeypatch):
    monkeypatch.setattr(linking, "_TILE_MEMBERS", 16)
    texts = [
        replace_words(generate_text("copies", 40), i % 40, mark=f"m{i}")
        for i in range(90)
    ]
    texts += [
        f"{generate_text('template', 25)} {generate_text(i, 8)}" for i in range(100)
    ]
    texts += [
        replace_words(generate_text(seed, 28, 10**6), *range(n))
        for seed in "abc"
        for n in (0, 4, 9)
    ]
    rng = random.Random(1)
    nodes = sorted(rng.getrandbits(64) - 2**63 for _ in texts)
    rng.shuffle(texts)
    texts_df = create_local_df(spark, zip(nodes, texts), "node bigint, text string")
    similarity = Jaccard(
        lambda text: f"array_distinct(split({text}, ' '))", 75, sketch_words=2
    )
    with workspace(spark, "test") as ws:
        components = link_similar(
            ws, texts_df.selectExpr("node", "0L AS bucket"), texts_df, similarity
        )
        actual = dict(components.parents.collect())
    expected = brute_force.similar_groups([set(text.split()) for text in texts], 75)
    assert actual == {nodes[i]: nodes[root] for i, root in non_roots(expected).items()}


def test_large_component_is_not_replicated_and_is_compared_only_within_buckets(
    spark, monkeypatch
):
    common_words = [f"w{i}" for i in range(20)]
    texts = [" ".join([*common_words, f"a{i}", f"b{i}", f"c{i}"]) for i in range(40)]
    # Texts 40 and 41 are similar only to 38 and 39, and 41 shares no bucket with 39.
    texts += [text.split(" ", 3)[3] for text in texts[38:]]
    nodes = [i * (2**64 // len(texts)) - 2**63 for i in range(len(texts))]
    members = [
        (node, band) for node in nodes if node != nodes[39] for band in range(16)
    ]
    members += [(node, 16) for node in nodes if node != nodes[41]]
    texts_df = create_local_df(spark, zip(nodes, texts), "node bigint, text string")
    sketch_counts = []
    original_join = type(texts_df).join

    def join_spy(left, right, *args):
        sketch_counts.extend(
            side.count() for side in (left, right) if "sketch" in side.columns
        )
        return original_join(left, right, *args)

    monkeypatch.setattr(type(texts_df), "join", join_spy)
    monkeypatch.setattr(linking, "_TILE_MEMBERS", 16)
    with workspace(spark, "test") as ws:
        components = link_similar(
            ws,
            create_local_df(spark, members, "node bigint, bucket bigint"),
            texts_df,
            Jaccard(lambda text: f"split({text}, ' ')", 75, sketch_words=2),
        )
        assert dict(components.parents.collect()) == dict.fromkeys(
            nodes[1:41], nodes[0]
        )
    assert max(sketch_counts) == 40 + sum(node in nodes[40:] for node, _ in members)


def test_single_pair_buckets_skip_sketching(spark, monkeypatch):
    monkeypatch.setattr(
        Jaccard, "sketches", lambda *_: pytest.fail("Nothing is left to sketch")
    )
    rows = [(1, 0, "a b c d"), (2, 0, "a b x y"), (3, 1, "e f g h"), (4, 1, "e f g")]
    df = create_local_df(spark, rows, "node bigint, bucket bigint, text string")
    similarity = Jaccard(lambda text: f"split({text}, ' ')", 75, sketch_words=2)
    with workspace(spark, "test") as ws:
        components = link_similar(ws, df.drop("text"), df.drop("bucket"), similarity)
        assert dict(components.parents.collect()) == {4: 3}


def test_links_pair_when_both_nodes_have_other_first_candidates(spark):
    texts = [(1, "p q"), (2, "x y"), (3, "a b c d"), (4, "a b c")]
    members = [(1, 0), (3, 0), (2, 1), (4, 1), (3, 2), (4, 2)]
    with workspace(spark, "test") as ws:
        components = link_similar(
            ws,
            create_local_df(spark, members, "node bigint, bucket bigint"),
            create_local_df(spark, texts, "node bigint, text string"),
            Jaccard(lambda text: f"split({text}, ' ')", 75, sketch_words=2),
        )
        assert dict(components.parents.collect()) == {4: 3}


def test_workspace_exit_preserves_published_data_and_session_conf(spark):
    original_conf = spark.conf.getAll
    with workspace(spark, "test") as ws:
        published_df = ws.publish(ws.stage(spark.range(3)))
    assert published_df.count() == 3
    assert spark.conf.getAll == original_conf
