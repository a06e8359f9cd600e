"""DuckDB reference queries for the final state of each job in :mod:`flatdock.queries.streams`."""

from flatdock.queries.feeds_sql import FILE_REPORT
from flatdock.queries.landing_sql import (
    ACCOUNT_COLUMNS,
    ACCOUNT_VERSIONS,
    ARCHIVE,
    IS_LATEST_VERSION,
    VALIDATED_ACCOUNT_LINES,
    DISTINCT_DELIVERIES,
    POSTS,
    split,
)

STREAM_INGEST_MARKED = (
    f"SELECT file_id, line_pos, username, tweet, timestamp FROM {POSTS}"
)

STREAM_INGEST_INBOX = f"""
SELECT feed_id, count(*) AS file_count, sum(loaded)::bigint AS loaded,
    sum(rejected)::bigint AS rejected
FROM {FILE_REPORT} WHERE status = 'done' GROUP BY feed_id"""

STREAM_NEW_POSTS = (
    f"SELECT username, tweet, timestamp FROM {POSTS} EXCEPT SELECT * FROM {ARCHIVE}"
)

STREAM_UPSERT_ACCOUNTS = f"""
SELECT {ACCOUNT_COLUMNS}, count(*) OVER (PARTITION BY account_id) AS version_count
FROM {ACCOUNT_VERSIONS} QUALIFY {IS_LATEST_VERSION}"""

STREAM_FILE_COMPLETION = f"""
SELECT file_id, count(*) FILTER (line <> '' AND coalesce(t[1], '') NOT IN ('H', 'T')) AS data_lines,
    count(*) FILTER (t[1] = 'T') AS trailers,
    (sum(try_cast(t[2] AS bigint))
        FILTER (t[1] = 'T' AND regexp_full_match(t[2], '[0-9]{{1,12}}')))::bigint AS declared,
    declared IS NOT DISTINCT FROM data_lines AS complete
FROM {split("marked_lines")} GROUP BY file_id"""

STREAM_REJECT_MONITOR = f"""
SELECT sender, epoch(date_trunc('hour', arrived_at))::bigint AS hour_start,
    count(*) FILTER (reason = 'malformed') AS malformed_lines,
    count(*) FILTER (reason = 'short') AS short_lines,
    count(*) FILTER (reason = 'bad_value') AS bad_value_lines,
    count(*) FILTER (reason IS NULL) AS good_lines
FROM {VALIDATED_ACCOUNT_LINES} LEFT JOIN {DISTINCT_DELIVERIES} USING (file_id) GROUP BY sender, hour_start"""
