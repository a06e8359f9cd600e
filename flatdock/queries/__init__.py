"""Ready-to-run jobs and reports for a short-message service's landing zone.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` contains
the tables defined in :mod:`flatdock.sources.tables`. Queries that write output use a new directory
under ``spark.checkpoint.dir`` and return the data they wrote.

A *post* is a line of ``marked_lines`` that the marker job loads with the post schema. The
companion ``MODULE_sql`` modules provide equivalent DuckDB queries for the tests.
"""
