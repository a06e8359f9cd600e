"""Check that each query with a reference SQL statement returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flatdock.queries.index import get_all_queries
from tests.support.frames import as_multiset
from tests.support.odd_tables import generate_edge_case_tables, write_tables
from tests.support.statements import SQL_STATEMENTS, run_sql

QUERIES = get_all_queries()
LANDING_AREAS = ("sample", "odd", "odd as large data", "empty")


@pytest.fixture(scope="module")
def areas(spark, large_data_spark, data_root, tmp_path_factory):
    """Map each landing area to its Spark session and data directory."""

    def write_to_temp_dir(tables):
        return write_tables(tmp_path_factory.mktemp("area"), tables)

    return {
        "sample": (spark, str(data_root / "sf0.01")),
        "odd": (spark, write_to_temp_dir(generate_edge_case_tables(seed=2))),
        "odd as large data": (
            large_data_spark,
            write_to_temp_dir(generate_edge_case_tables(seed=1)),
        ),
        "empty": (spark, write_to_temp_dir({})),
    }


@pytest.fixture(scope="module")
def results(request, areas):
    """Run the selected queries concurrently, since each uses only one core on data this small."""

    def run_query(area, name):
        return as_multiset(QUERIES[name](*areas[area]))

    cases = [
        (item.callspec.params["area"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query_gives_the_rows_of_its_statement
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("area", LANDING_AREAS)
def test_query_gives_the_rows_of_its_statement(areas, results, area, name):
    actual_rows = results[area, name].result()
    if SQL_STATEMENTS[name] is not None:
        assert actual_rows == as_multiset(run_sql(SQL_STATEMENTS[name], areas[area][1]))


def test_only_open_ended_queries_lack_reference_sql():
    assert {
        name for name, statement in SQL_STATEMENTS.items() if statement is None
    } == {
        "approx_field_cardinality",
        "infer_feed_settings",
        "learn_file_routing",
        "repair_broken_records",
        "sample_file_lines",
    }
