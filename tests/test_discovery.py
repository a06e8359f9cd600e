"""Tests for settings, schema and routing inference: synthetic cases and accuracy checks."""

import random

import pytest
from pyspark.ml import PipelineModel

from flatdock import Field, run_position_job
from flatdock.discovery.delimiters import detect_delimiter_expr, detect_delimiters
from flatdock.discovery.feed_settings import propose_settings
from flatdock.discovery.field_types import propose_fields, to_record_schema
from flatdock.discovery.routing import route_files, train_router
from flatdock.operators.conform import with_tokens
from flatdock.queries.landing import read_feed_catalog
from flatdock.queries.profiles import infer_feed_settings, learn_file_routing
from flatdock.sources.tables import read_table
from flatdock.sources.text import read_lines
from tests.support.frames import as_multiset
from tests.support.inbox import inbox, make_settings_and_schemas

EMPTY_PROPOSAL = (None,) * 7
EXPECTED_PROPOSALS = {
    '"H"|"b"\n"D"|"ann"|"hi"|"1"\n"T"|"1"\n': (
        "marker",
        1,
        "|",
        '"H"|',
        '"T"|',
        None,
        None,
    ),
    "\ufeff#,made today\rann,hi,1\r": ("marker", 1, ",", "#,", None, None, None),
    "who\twhat\twhen\nann\thi\t1\nbob\tyo\tsoon\n": (
        "header",
        1,
        "\t",
        None,
        None,
        None,
        None,
    ),
    "who,what,when,lang\nann,hi,1,en\n": ("header", 1, ",", None, None, None, None),
    'title\n\n"a\nb";true;.5\nc;false;\nend\n': ("position", 2, ";", None, None, 2, 1),
    "ann|hi|1\n": ("position", 1, "|", None, None, 0, 0),
    "a|b\nc|d\n": (None, None, "|", None, None, None, None),
    "": EMPTY_PROPOSAL,
    None: EMPTY_PROPOSAL,
}


def test_settings_are_inferred_from_file_text(either_spark):
    files_df = inbox(
        either_spark,
        [(file_id, None, text) for file_id, text in enumerate(EXPECTED_PROPOSALS)],
    )
    _, schemas_df = make_settings_and_schemas(either_spark)
    proposals_df = propose_settings(files_df, schemas_df).drop(
        "record_count", "fitting_records"
    )
    assert as_multiset(proposals_df) == as_multiset(
        (file_id, *row) for file_id, row in enumerate(EXPECTED_PROPOSALS.values())
    )


def test_inferred_settings_meet_accuracy_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    feeds = {feed.feed_id: feed for feed in read_feed_catalog(spark, data_dir).runnable}
    settings_df = read_table(spark, data_dir, "feed_settings")
    schema_ids = dict(settings_df.select("feed_id", "schema_id").collect())
    routes = dict(
        read_table(spark, data_dir, "inbox_files")
        .select("file_id", "feed_id")
        .collect()
    )
    matches = [
        (row.job, row.schema_id, row.delim, row.head_rows or 0, row.tail_rows or 0)
        == (feed.job, schema_ids[feed.feed_id], feed.delimiter, feed.head, feed.tail)
        for row in infer_feed_settings(spark, data_dir).collect()
        if (feed := feeds.get(routes[row.file_id]))
    ]
    assert len(matches) > 100
    assert sum(matches) >= 0.8 * len(matches)


def test_inferred_schema_loads_source_file(spark, tmp_path):
    source = tmp_path / "in.psv"
    schema_file = tmp_path / "proposed.avsc"
    source.write_text("1|3000000000|.5|TRUE|a||\n-2|4|7|false|5|6|\n")
    schema = to_record_schema(propose_fields(with_tokens(read_lines(spark, source))))
    types = ["int", "long", "double", "boolean", "string", "int", "string"]
    assert schema.fields == tuple(
        Field(f"field_{i}", avro_type, i > 4) for i, avro_type in enumerate(types)
    )
    schema_file.write_text(schema.to_json())
    assert (
        run_position_job(spark, source, str(schema_file), str(tmp_path / "out")).count()
        == 2
    )


def test_saved_router_routes_new_files(spark, tmp_path):
    rng = random.Random(0)
    layouts = {
        7: '"D"|"{name}"|"{n}"\n',
        -3: "{name},{n}\r\n",
        2**40: "{n};{n}.5;{name}\n",
    }

    def generate_files(count):
        return [
            (
                file_id,
                feed_id,
                layout.format(name=rng.choice(["ann", "Bob 2"]), n=rng.randrange(999)),
            )
            for file_id in range(count)
            for feed_id, layout in layouts.items()
        ]

    train_router(inbox(spark, [*generate_files(10), (0, 7, None)])).save(
        str(tmp_path / "model")
    )
    new_files_df = inbox(spark, [*generate_files(5), (0, None, None), (0, None, "")])
    predictions = route_files(
        new_files_df, PipelineModel.load(str(tmp_path / "model"))
    ).collect()
    assert all(
        row.predicted_feed_id == row.feed_id for row in predictions if row.file_text
    )
    assert {row.predicted_feed_id for row in predictions if not row.file_text} == {7}


def test_routing_is_deterministic_and_accurate_on_holdout_set(
    spark, large_data_spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    routes = dict(
        read_table(spark, data_dir, "inbox_files")
        .select("file_id", "feed_id")
        .collect()
    )
    rows = learn_file_routing(spark, data_dir).collect()
    holdout_rows = [row for row in rows if row.data_split == "holdout"]
    accuracy = sum(
        row.predicted_feed_id == routes[row.file_id] for row in holdout_rows
    ) / len(holdout_rows)
    assert len(rows) == len(routes) and len(holdout_rows) >= 25
    assert accuracy == pytest.approx(1, abs=0.2)
    assert as_multiset(learn_file_routing(large_data_spark, data_dir)) == as_multiset(
        rows
    )


def test_delimiter_expr_matches_detect_delimiters_on_short_files(spark, data_root):
    files_df = read_table(spark, str(data_root / "sf0.01"), "inbox_files")
    delimiters_df = files_df.selectExpr("file_id", detect_delimiter_expr("file_text"))
    assert as_multiset(delimiters_df) == as_multiset(
        detect_delimiters(files_df).select("file_id", "delim")
    )
