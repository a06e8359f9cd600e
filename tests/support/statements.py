"""Reference DuckDB statement for each query, or None if the query cannot be expressed in SQL."""

import importlib

import duckdb

from flatdock.queries.index import get_all_queries
from flatdock.sources.tables import TABLE_COLUMNS, table_path

SQL_STATEMENTS = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in get_all_queries().items()
}


def run_sql(statement, data_dir):
    with duckdb.connect() as conn:
        for table in TABLE_COLUMNS:
            conn.sql(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
        return conn.sql(statement).fetchall()
