"""Tests for the query plan properties that large loads depend on."""

import re

import pytest

from flatdock.discovery import feed_settings
from flatdock.functions.tokens import split_lines
from flatdock.operators.conform import select_valid_records
from flatdock.operators.edges import drop_first_lines, trim_groups
from flatdock.operators.records import assemble_records
from flatdock.operators.running import number_lines
from flatdock.operators.whole_files import distribute_records
from flatdock.queries import audits, feeds, parsing
from flatdock.queries.landing import MARKED_POSTS
from flatdock.sinks import text
from flatdock.sources.local import create_local_df
from flatdock.sources.tables import read_table
from tests.support.frames import (
    final_plan_text,
    make_lines_df,
    plan_nodes,
    plan_text,
    shuffled_columns,
)
from tests.support.sessions import LARGE_DATA_CONF, create_session_with_conf

LINE_COUNT = 20_000


def count_rows_per_task(df):
    partition_ids = df.selectExpr("spark_partition_id()", "hash(*)").toArrow()[0]
    return [count["counts"].as_py() for count in partition_ids.value_counts()]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(
    scope="module", params=[{}, LARGE_DATA_CONF], ids=["small data", "large data"]
)
def hot_file(request, spark):
    """Return lines skewed to a single file, with AQE disabled to prevent partition coalescing."""
    conf = {"spark.flatdock.blockBits": 7, "spark.sql.adaptive.enabled": False}
    df = create_session_with_conf(spark, request.param | conf).range(
        0, LINE_COUNT, numPartitions=8
    )
    line_expr = "repeat('a', 250) || '|b|' || id AS line"
    return df.selectExpr("id DIV 1000000 AS file_id", "id AS line_pos", line_expr)


@pytest.mark.parametrize(
    "operator",
    [
        number_lines,
        assemble_records,
        drop_first_lines,
        lambda df: trim_groups(df, ["file_id"], ["line_pos"], 2, 1),
        lambda df: trim_groups(
            df.selectExpr("file_id", "1 AS n"), ["file_id"], ["n"], 2, 1
        ),
    ],
    ids=["numbers", "records", "header", "edges", "copies"],
)
def test_single_file_is_distributed_across_tasks(hot_file, operator):
    row_counts = count_rows_per_task(operator(hot_file))
    assert sum(row_counts) >= LINE_COUNT - 3
    assert max(row_counts) < LINE_COUNT / 4


def test_large_inbox_file_records_are_distributed_across_tasks(spark):
    session = create_session_with_conf(spark, {"spark.sql.adaptive.enabled": False})
    files = [(1, ("a" * 250 + "\n") * LINE_COUNT), (2, "b"), (3, None)]
    inbox_df = create_local_df(session, files, "file_id bigint, file_text string")
    row_counts = count_rows_per_task(
        distribute_records(inbox_df, split_lines("file_text"))
    )
    assert sum(row_counts) == LINE_COUNT + 1
    assert max(row_counts) < LINE_COUNT / 4


def test_record_assembly_shuffles_text_once(large_data_spark, data_dir):
    records_df = assemble_records(
        read_table(large_data_spark, data_dir, "framed_lines")
    )
    assert sum("line" in columns for columns in shuffled_columns(records_df)) == 1


def test_single_line_records_skip_collect_list(spark):
    records_df = assemble_records(make_lines_df(spark, {1: ['a|"b"|1', "", '5" nail']}))
    assert "collect_list" not in final_plan_text(records_df)


def test_settings_inference_does_not_shuffle_small_files(spark, data_dir):
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    shapes_df = feed_settings._summarise_record_shapes(
        read_table(session, data_dir, "inbox_files")
    )
    assert not any(
        {"file_text", "record_text"} & columns
        for columns in shuffled_columns(shapes_df)
    )


def test_export_chunks_are_sorted_and_built_with_one_shuffle(
    large_data_spark, data_dir
):
    posts_df = read_table(large_data_spark, data_dir, "post_archive").selectExpr(
        "*", "'a' file_name"
    )
    assert (
        len(shuffled_columns(text._sorted_chunks(posts_df, "tweet", ["epoch_s"]))) == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        parsing.scan_lines,
        parsing.tokenize_quoted,
        parsing.conform_types,
        parsing.render_delimited,
        audits.marker_false_drops,
        feeds.decode_feed_values,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, data_dir, query):
    nodes = plan_nodes(query(spark, data_dir))
    assert not [
        node for node in nodes if re.search("^Exchange|Python|Arrow|Pandas", node)
    ]


def test_marker_filters_are_pushed_down_and_no_filter_calls_split(spark, data_dir):
    plan = plan_text(
        select_valid_records(
            MARKED_POSTS.parse(read_table(spark, data_dir, "marked_lines"))
        )
    )
    assert re.search(r"PushedFilters: \[[^]]*StringStartsWith", plan)
    assert not re.search(r"Filter .*split\(", plan)


def test_line_count_prunes_text_column(spark, data_dir):
    assert "line:string" not in plan_text(audits.delivery_reconcile(spark, data_dir))


def test_edge_trimming_applies_window_group_limit_before_shuffle(spark, data_dir):
    plan = final_plan_text(parsing.trim_group_edges(spark, data_dir))
    assert len(re.findall(r"WindowGroupLimit .*Partial", plan)) == 2
