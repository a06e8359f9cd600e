"""DuckDB reference queries for :mod:`flatdock.queries.feeds`.

DuckDB's JSON reader keeps the first of any duplicate keys and accepts ``NaN`` and trailing commas,
so these queries are only valid for schema definitions that contain none of those.
"""

from flatdock.queries.landing_sql import (
    ACCOUNT_VERSIONS,
    decoded,
    split_into_lines,
    split_into_records,
    tokens,
)

_SCHEMAS = """
documents AS (
    SELECT schema_id, CASE WHEN json_valid(schema_text) THEN schema_text END::json AS doc
    FROM record_schemas),
entries AS (
    SELECT schema_id, unnest(range(len(items)))::int AS field_no, unnest(items) AS entry
    FROM (SELECT schema_id, json_extract(doc, '$.fields[*]') AS items FROM documents)),
branches AS (
    SELECT schema_id, field_no, json_extract(entry, '$.type') AS declared,
        if(json_type(entry, '$.name') = 'VARCHAR', entry ->> '$.name', NULL) AS field_name,
        CASE WHEN json_type(declared) <> 'ARRAY' THEN declared
            WHEN json_array_length(declared) <> 2 THEN NULL
            WHEN (declared ->> '$[0]') = 'null' THEN json_extract(declared, '$[1]')
            WHEN (declared ->> '$[1]') = 'null' THEN json_extract(declared, '$[0]') END AS branch
    FROM entries),
typed AS (
    SELECT schema_id, field_no, field_name, json_type(declared) = 'ARRAY' AS optional,
        if(json_type(branch) = 'OBJECT', branch ->> '$.type', branch ->> '$') AS type,
        regexp_full_match(field_name, '[A-Za-z_][A-Za-z0-9_]*') AND row_number()
            OVER (PARTITION BY schema_id, field_name ORDER BY field_no) = 1 AS named
    FROM branches),
faults AS (
    SELECT schema_id, count(*) AS width, min(field_no) FILTER (named IS NOT TRUE) AS bad_name,
        min(field_no) FILTER (
            (type IN ('string', 'int', 'long', 'float', 'double', 'boolean')) IS NOT TRUE
        ) AS bad_type
    FROM typed GROUP BY schema_id),
verdicts AS (
    SELECT schema_id, width,
        CASE WHEN doc IS NULL THEN 'not_json'
            WHEN (doc ->> '$.type') IS DISTINCT FROM 'record' THEN 'not_record'
            WHEN width IS NULL THEN 'no_fields'
            WHEN bad_name IS NOT NULL THEN 'bad_name'
            WHEN bad_type IS NOT NULL THEN 'bad_type' ELSE 'usable' END AS status,
        if(status LIKE 'bad%', coalesce(bad_name, bad_type), NULL) AS bad_field_no
    FROM documents LEFT JOIN faults USING (schema_id)),
fields AS (SELECT typed.* FROM typed JOIN verdicts USING (schema_id) WHERE status = 'usable')"""

_FEEDS = f"""{_SCHEMAS},
runnable AS (
    SELECT *, coalesce(head_rows, 0)::bigint AS head, coalesce(tail_rows, 0)::bigint AS tail
    FROM feed_settings JOIN verdicts USING (schema_id)
    WHERE status = 'usable' AND job IN ('marker', 'position', 'header') AND length(delim) = 1
        AND delim NOT IN ('"', chr(10), chr(13)) AND head >= 0 AND tail >= 0),
lists AS (
    SELECT file_id, runnable.*,
        if(job = 'position', {split_into_records("file_text", "delim")}, {split_into_lines("file_text")}) AS texts
    FROM inbox_files JOIN runnable USING (feed_id)),
records AS (
    SELECT * EXCLUDE (texts), len(texts) AS n, unnest(range(len(texts))) AS record_no,
        unnest(texts) AS text
    FROM lists),
data AS (
    SELECT *, {tokens("text", "delim")} AS t FROM records
    WHERE CASE job WHEN 'header' THEN record_no > 0 AND text <> ''
        WHEN 'position' THEN n <= head + tail OR record_no BETWEEN head AND n - tail - 1
        ELSE (starts_with(text, nullif(header_marker, ''))
            OR starts_with(text, nullif(trailer_marker, ''))) IS NOT TRUE END),
cells AS (
    SELECT *, t IS NULL OR job <> 'header' AND len(t) < width AS unsplit,
        if(job = 'header', nullif(t[field_no + 1], ''), t[field_no - width]) AS token
    FROM data JOIN fields USING (schema_id)),
cell_values AS (
    SELECT *, if(type = 'string', token, NULL) AS text_value,
        CASE type WHEN 'int' THEN {decoded("token", "int")}
            WHEN 'long' THEN {decoded("token", "long")} END AS long_value,
        CASE type WHEN 'float' THEN {decoded("token", "float")}
            WHEN 'double' THEN {decoded("token", "double")} END AS double_value,
        if(type = 'boolean' AND NOT (optional AND token = ''),
            {decoded("token", "boolean")}, NULL) AS bool_value
    FROM cells),
judged AS (
    SELECT *, NOT bool_or(unsplit OR job <> 'header' AND type NOT IN ('string', 'boolean')
            AND long_value IS NULL AND double_value IS NULL AND NOT (optional AND token = ''))
        OVER (PARTITION BY file_id, record_no) AS good
    FROM cell_values),
counts AS (
    SELECT file_id, count(*) FILTER (good) AS loaded, count(*) FILTER (NOT good) AS rejected
    FROM judged WHERE field_no = 0 GROUP BY file_id),
statuses AS (
    SELECT file_id, feed_id,
        CASE WHEN feed_id IS NULL OR feed_id NOT IN (SELECT feed_id FROM feed_settings)
            THEN 'no_feed'
            WHEN feed_id NOT IN (SELECT feed_id FROM runnable) THEN 'bad_feed'
            WHEN file_text IS NULL THEN 'no_text' ELSE 'done' END AS status
    FROM inbox_files),
report AS (
    SELECT statuses.*, if(status = 'done', coalesce(loaded, 0), NULL) AS loaded,
        if(status = 'done', coalesce(rejected, 0), NULL) AS rejected
    FROM statuses LEFT JOIN counts USING (file_id))"""

FILE_REPORT = f"(WITH {_FEEDS} SELECT * FROM report)"

SCHEMA_CHECK = f"WITH {_SCHEMAS} SELECT schema_id, status, bad_field_no FROM verdicts"

SCHEMA_FIELDS = f"""
WITH {_SCHEMAS}
SELECT schema_id, field_no, field_name, if(type = 'long', 'bigint', type) AS column_type, optional
FROM fields"""

INGEST_CONFIGURED_FEEDS = f"SELECT file_id, status, loaded, rejected FROM {FILE_REPORT}"

DECODE_FEED_VALUES = f"""
WITH {_FEEDS}
SELECT file_id, record_no, field_name, text_value, long_value, double_value, bool_value
FROM judged WHERE good"""

INGEST_SCHEMA_VERSIONS = f"""
WITH {_FEEDS}
SELECT file_id, record_no,
    max(text_value) FILTER (field_name = 'username') AS username,
    max(text_value) FILTER (field_name = 'tweet') AS tweet,
    max(long_value) FILTER (field_name = 'timestamp') AS timestamp,
    max(text_value) FILTER (field_name = 'lang') AS lang,
    max(long_value) FILTER (field_name = 'likes') AS likes
FROM judged JOIN record_schemas USING (schema_id)
WHERE good AND subject = 'post' GROUP BY file_id, record_no"""

HOLD_ORPHAN_RECORDS = f"""
WITH {_FEEDS},
known AS (SELECT DISTINCT account_id AS known_id FROM {ACCOUNT_VERSIONS}),
referring AS (
    SELECT file_id, record_no, list_sort(list_distinct(
        list(if(known_id IS NULL, long_value, NULL)))) AS missing_ids
    FROM judged JOIN record_schemas USING (schema_id) LEFT JOIN known ON known_id = long_value
    WHERE good AND subject <> 'account' AND field_name IN ('account_id', 'other_id')
        AND type IN ('int', 'long')
    GROUP BY file_id, record_no)
SELECT file_id, record_no, if(len(missing_ids) = 0, 'loaded', 'held') AS status, missing_ids
FROM referring"""
