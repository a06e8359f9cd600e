"""DuckDB reference queries for :mod:`flatdock.queries.incremental`."""

from flatdock.queries.landing_sql import (
    ACCOUNT_COLUMNS,
    ACCOUNT_VERSIONS,
    ARCHIVE,
    FRAMED_POSTS,
    IS_LATEST_VERSION,
    POSTS,
    epoch_to_date,
)

INGEST_RESUME = (
    f"SELECT file_id, record_no, username, tweet, timestamp FROM {FRAMED_POSTS}"
)

INGEST_LATEST_DELIVERIES = f"""
SELECT file_id, line_pos, username, tweet, timestamp FROM {POSTS}
WHERE file_id NOT IN (SELECT replaces_file_id FROM deliveries WHERE replaces_file_id <> file_id)"""

MERGE_POSTS = f"""
WITH archive AS {ARCHIVE},
winners AS (
    SELECT username, tweet, timestamp FROM {POSTS}
    QUALIFY row_number() OVER (
        PARTITION BY username, timestamp ORDER BY file_id DESC, line_pos DESC) = 1)
SELECT *, 'replaced' AS outcome FROM winners SEMI JOIN archive USING (username, timestamp)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN archive USING (username, timestamp)
UNION ALL SELECT *, 'kept' FROM archive ANTI JOIN winners USING (username, timestamp)"""

UPSERT_ACCOUNTS = f"""
SELECT {ACCOUNT_COLUMNS}, file_id, line_pos FROM {ACCOUNT_VERSIONS} QUALIFY {IS_LATEST_VERSION}"""

ACCOUNT_HISTORY = f"""
WITH winners AS (
    SELECT * FROM {ACCOUNT_VERSIONS}
    QUALIFY row_number() OVER (
        PARTITION BY account_id, updated ORDER BY file_id DESC, line_pos DESC) = 1)
SELECT account_id, updated AS valid_from,
    lead(updated) OVER (PARTITION BY account_id ORDER BY updated) AS valid_to,
    username, followers, verified, score, reach, city, listed
FROM winners"""

RELOAD_DAYS = f"""
SELECT {epoch_to_date("timestamp")} AS day, * FROM (
    SELECT username, tweet, timestamp, true AS reloaded FROM {POSTS}
    UNION ALL SELECT *, false FROM {ARCHIVE})
QUALIFY reloaded = bool_or(reloaded) OVER (PARTITION BY day)"""
