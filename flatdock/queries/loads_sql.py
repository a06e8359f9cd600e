"""DuckDB reference queries for :mod:`flatdock.queries.loads`."""

from flatdock.queries.landing_sql import (
    ACCOUNT_COLUMNS,
    ACCOUNT_VERSIONS,
    ARCHIVE,
    BATCHED_LINES,
    LEFT_ALIGNED_POST_COLUMNS,
    FRAMED_POSTS,
    HEADED_BODY,
    HEADED_POSTS,
    HEADERS,
    IS_POST,
    VALIDATED_ACCOUNT_LINES,
    VALIDATED_MARKED_LINES,
    RIGHT_ALIGNED_POST_COLUMNS,
    DISTINCT_DELIVERIES,
    POSTS,
    assembled_records,
    decoded,
    validated_accounts,
)

INGEST_MARKED = f"SELECT username, tweet, timestamp FROM {POSTS}"

INGEST_TRIMMED = f"SELECT username, tweet, timestamp FROM {FRAMED_POSTS}"

INGEST_TRIMMED_LEFT = f"""
SELECT t[1] AS username, t[2] AS tweet, {decoded("t[3]")} AS timestamp
FROM {assembled_records("headed_lines", head=1)} WHERE timestamp IS NOT NULL"""

INGEST_UNTRIMMED = f"""
SELECT {ACCOUNT_COLUMNS} FROM {validated_accounts(assembled_records("account_lines"))} WHERE reason IS NULL"""

INGEST_HEADED = f"SELECT username, tweet, timestamp FROM {HEADED_POSTS}"

INGEST_MARKED_APPEND = f"SELECT * FROM {ARCHIVE} UNION ALL {INGEST_MARKED}"

INGEST_MARKED_STRICT = f"""
SELECT file_id, if(first_bad_pos IS NULL, 'loaded', 'failed') AS status,
    if(first_bad_pos IS NULL, good, 0) AS rows_loaded, first_bad_pos, first_reason AS reason
FROM (
    SELECT file_id, count(*) FILTER (reason IS NULL) AS good,
        min(line_pos) FILTER (reason <> 'marked') AS first_bad_pos,
        arg_min(reason, line_pos) FILTER (reason <> 'marked') AS first_reason
    FROM {VALIDATED_MARKED_LINES} GROUP BY file_id)"""

INGEST_HEADED_STRICT = f"""
SELECT file_id, {LEFT_ALIGNED_POST_COLUMNS} FROM {HEADED_BODY}
QUALIFY NOT bool_or(t IS NULL OR len(t) <> 3 OR t[3] <> '' AND {decoded("t[3]")} IS NULL)
    OVER (PARTITION BY file_id)"""

REJECT_RATE_GATE = f"""
SELECT file_id, count(*) AS line_count, count(reason) AS bad_lines,
    20 * bad_lines <= line_count AS accepted, if(accepted, line_count - bad_lines, 0) AS rows_loaded
FROM {VALIDATED_ACCOUNT_LINES} GROUP BY file_id"""

INGEST_VERIFIED_BATCHES = f"""
SELECT file_id, batch_no, {RIGHT_ALIGNED_POST_COLUMNS} FROM {BATCHED_LINES}
WINDOW batch AS (PARTITION BY file_id, batch_no)
QUALIFY kind NOT IN ('H', 'T') AND {IS_POST}
    AND max({decoded("t[2]")}) FILTER (kind = 'T') OVER batch
        = count(*) FILTER (kind NOT IN ('H', 'T') AND line <> '') OVER batch"""

INGEST_ALL_LAYOUTS = f"""
SELECT 'marked_lines' AS source_table, file_id, username, tweet, timestamp FROM {POSTS}
UNION ALL SELECT 'framed_lines', file_id, username, tweet, timestamp FROM {FRAMED_POSTS}
UNION ALL SELECT 'headed_lines', file_id, username, tweet, timestamp FROM {HEADED_POSTS}"""

INGEST_BY_HEADER_NAMES = f"""
WITH bindings AS (
    SELECT file_id, if(list_has_any(header_names, wanted),
        list_transform(wanted, lambda name: list_position(header_names, name)), [1, 2, 3]) AS places
    FROM (SELECT *, ['username', 'tweet', 'timestamp'] AS wanted FROM {HEADERS})),
bound AS (
    SELECT file_id, line_pos, [t[places[1]], t[places[2]], t[places[3]]] AS t
    FROM {HEADED_BODY} JOIN bindings USING (file_id) WHERE t IS NOT NULL)
SELECT file_id, line_pos, {LEFT_ALIGNED_POST_COLUMNS} FROM bound"""

INGEST_WITH_LINEAGE = f"""
WITH batches AS (
    SELECT *, last_value(if(len(t) = 2 AND t[1] = 'H', t[2], NULL) IGNORE NULLS)
        OVER (PARTITION BY file_id ORDER BY line_pos) AS batch_name
    FROM {VALIDATED_MARKED_LINES})
SELECT file_id, line_no, username, tweet, timestamp, batch_name,
    t[:len(t) - 3] AS dropped_tokens, file_path, sender
FROM batches LEFT JOIN {DISTINCT_DELIVERIES} USING (file_id) WHERE reason IS NULL"""

INGEST_WITHOUT_REPEATS = f"""
SELECT min(file_id) AS file_id, first(line_pos ORDER BY file_id, line_pos) AS line_pos,
    username, tweet, timestamp, count(*) AS copies, count(DISTINCT file_id) AS file_count
FROM {POSTS} GROUP BY username, tweet, timestamp"""

QUARANTINE_MARKED = f"""
SELECT file_id, line_no, line, reason, len(t)::int AS token_count
FROM {VALIDATED_MARKED_LINES} WHERE reason <> 'marked'"""

QUARANTINE_REPLAY = f"""
SELECT file_id, line_pos, t[2] AS username, t[3] AS tweet, {decoded("t[4]")} AS timestamp
FROM {VALIDATED_MARKED_LINES}
WHERE reason <> 'marked' AND t[1] = 'D' AND {decoded("t[4]")} IS NOT NULL"""

SINK_SINGLE_FILE = f"SELECT *, 1 AS data_files FROM {ARCHIVE}"

ENRICH_POSTS_AS_OF = f"""
SELECT p.file_id, p.line_pos, p.username, p.tweet, p.timestamp,
    v.account_id, v.followers, v.verified, v.city, v.updated
FROM {POSTS} p LEFT JOIN {ACCOUNT_VERSIONS} v
    ON p.username = v.username AND v.username <> '' AND v.updated <= p.timestamp
QUALIFY row_number() OVER (
    PARTITION BY p.file_id, p.line_pos
    ORDER BY v.updated DESC, v.file_id DESC, v.line_pos DESC) = 1"""
