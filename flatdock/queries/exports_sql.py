"""DuckDB reference queries for :mod:`flatdock.queries.exports`."""

from flatdock.queries.landing_sql import epoch_to_date
from flatdock.queries.parsing_sql import render_quoted_record

EXPORT_MARKED_FILES = f"""
WITH named AS (
    SELECT *, coalesce(({epoch_to_date("epoch_s")})::varchar, 'undated') || '.psv' AS file_name
    FROM post_archive),
files AS (SELECT file_name, count(*) AS n FROM named GROUP BY file_name)
SELECT file_name, 1 + row_number() OVER (PARTITION BY file_name
        ORDER BY epoch_s NULLS FIRST, username NULLS FIRST, tweet NULLS FIRST) AS record_no,
    {render_quoted_record("'D'", "username", "tweet", "epoch_s")} AS record_text
FROM named
UNION ALL SELECT file_name, 0, {render_quoted_record("'H'", "file_name")} FROM files
UNION ALL SELECT file_name, 1, '"H"|"username"|"tweet"|"timestamp"' FROM files
UNION ALL SELECT file_name, n + 2, {render_quoted_record("'T'", "n")} FROM files"""

ROUNDTRIP_LINEITEM = r"""
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber,
    if(isfinite(l_quantity), l_quantity, NULL) AS l_quantity,
    if(isfinite(l_extendedprice), l_extendedprice, NULL) AS l_extendedprice,
    if(isfinite(l_discount), l_discount, NULL) AS l_discount,
    if(isfinite(l_tax), l_tax, NULL) AS l_tax,
    coalesce(regexp_replace(l_returnflag, '[\r\n]', ' ', 'g'), '') AS l_returnflag,
    coalesce(regexp_replace(l_linestatus, '[\r\n]', ' ', 'g'), '') AS l_linestatus,
    floor(epoch(l_shipdate))::bigint AS l_shipdate
FROM lineitem"""

ROUNDTRIP_DOCUMENTS = """
SELECT doc_id, coalesce(text, '') AS text, coalesce(lang, '') AS lang FROM documents"""
