"""DuckDB reference queries for :mod:`flatdock.queries.audits`."""

from flatdock.queries.landing_sql import (
    ALL_LINES,
    ARCHIVE,
    BATCHED_LINES,
    HEADED_BODY,
    HEADERS,
    IS_POST,
    VALIDATED_MARKED_LINES,
    MARKED,
    DISTINCT_DELIVERIES,
    POSTS,
    assembled_records,
    epoch_to_date,
    decoded,
    split,
)

LOAD_AUDIT = f"""
SELECT file_id, count(*) AS line_count,
    count(*) FILTER (starts_with(line, '"H')) AS header_lines,
    count(*) FILTER (starts_with(line, '"T')) AS trailer_lines,
    count(*) FILTER (line = '') AS empty_lines,
    count(*) FILTER (reason = 'malformed') AS malformed_lines,
    count(*) FILTER (reason = 'short' AND line <> '') AS short_lines,
    count(*) FILTER (reason = 'bad_value') AS bad_value_lines,
    count(*) FILTER (reason IS NULL) AS loaded_lines
FROM {VALIDATED_MARKED_LINES} GROUP BY file_id"""

TRAILER_COUNT_CHECK = f"""
SELECT file_id, batch_no, max({decoded("t[2]")}) FILTER (kind = 'T') AS declared,
    count(*) FILTER (kind NOT IN ('H', 'T') AND line <> '') AS counted,
    CASE WHEN NOT bool_or(kind = 'T') THEN 'no_trailer' WHEN declared IS NULL THEN 'unreadable'
        WHEN declared <> counted THEN 'mismatch' ELSE 'ok' END AS status
FROM {BATCHED_LINES} GROUP BY file_id, batch_no"""

FILE_FRAME_CHECK = f"""
WITH kinds AS (SELECT *, coalesce(t[1], '') AS kind FROM {assembled_records("framed_lines")}),
runs AS (
    SELECT *, bool_and(kind = 'H') OVER (PARTITION BY file_id ORDER BY record_no) AS leads,
        bool_and(kind = 'T') OVER (PARTITION BY file_id ORDER BY record_no DESC) AS closes
    FROM kinds)
SELECT file_id, count(*) AS record_count, count(*) FILTER (leads) AS leading_headers,
    count(*) FILTER (closes) AS closing_trailers,
    count(*) FILTER (kind IN ('H', 'T') AND NOT leads AND NOT closes) AS inner_controls,
    leading_headers = 2 AND closing_trailers = 1 AND inner_controls = 0 AND record_count > 3
        AS safe_to_trim
FROM runs GROUP BY file_id"""

HEADER_NAME_DRIFT = f"""
SELECT file_id, header_names,
    CASE WHEN header_names IS NULL THEN 'malformed' WHEN header_names = wanted THEN 'match'
        WHEN header_names[:3] = wanted THEN 'extended'
        WHEN list_has_all(header_names, wanted) THEN 'moved'
        WHEN list_has_any(header_names, wanted) THEN 'incomplete' ELSE 'unnamed' END AS status
FROM (SELECT *, ['username', 'tweet', 'timestamp'] AS wanted FROM {HEADERS})"""

MARKER_FALSE_DROPS = f"""
SELECT file_id, line_pos, username, tweet, timestamp FROM {VALIDATED_MARKED_LINES}
WHERE reason = 'marked' AND t[1] NOT IN ('H', 'T') AND {IS_POST}"""

MARKER_POSITION_DIFF = f"""
SELECT file_id, line_pos, if({MARKED}, 'marker', 'position') AS removed_by, line
FROM {split("marked_lines")}
WHERE {MARKED} <> (file_lines > 3 AND (line_no < 2 OR line_no = file_lines - 1))"""

ALIGNMENT_SIDE_CHECK = f"""
WITH wide AS (
    SELECT file_id, {decoded("t[3]")} IS NOT NULL AS l, {decoded("t[-1]")} IS NOT NULL AS r
    FROM {HEADED_BODY} WHERE len(t) > 3)
SELECT file_id, count(*) FILTER (l AND NOT r) AS left_only,
    count(*) FILTER (r AND NOT l) AS right_only, count(*) FILTER (l AND r) AS both_sides,
    count(*) FILTER (NOT l AND NOT r) AS neither_side,
    CASE WHEN left_only > right_only THEN 'left' WHEN right_only > left_only THEN 'right'
        ELSE 'undecided' END AS better_side
FROM wide GROUP BY file_id"""

SENDER_DAILY_QUALITY = f"""
SELECT sender, arrived_at::date AS arrival_date, count(DISTINCT file_id) AS file_count,
    count(*) FILTER (reason IS NULL) AS posts, count(*) FILTER (reason <> 'marked') AS bad_lines,
    count(*) FILTER (reason IS NULL
        AND timestamp < epoch(date_trunc('second', arrived_at))::bigint - 86400) AS late_posts
FROM {VALIDATED_MARKED_LINES} LEFT JOIN {DISTINCT_DELIVERIES} USING (file_id) GROUP BY sender, arrival_date"""

DELIVERY_RECONCILE = f"""
SELECT file_id, 'unannounced' AS status, count(*) AS line_count, NULL::varchar AS file_path
FROM {ALL_LINES} ANTI JOIN deliveries USING (file_id) GROUP BY file_id
UNION ALL
SELECT file_id, 'no_lines', 0, file_path FROM {DISTINCT_DELIVERIES} ANTI JOIN {ALL_LINES} USING (file_id)"""

SOURCE_TARGET_RECONCILE = f"""
WITH source AS (SELECT username, tweet, timestamp FROM {POSTS}), target AS {ARCHIVE},
sides AS (
    SELECT *, 'both' AS side FROM (FROM source INTERSECT ALL FROM target)
    UNION ALL SELECT *, 'source' FROM (FROM source EXCEPT ALL FROM target)
    UNION ALL SELECT *, 'target' FROM (FROM target EXCEPT ALL FROM source))
SELECT {epoch_to_date("timestamp")} AS day, count(*) FILTER (side = 'both') AS matched,
    count(*) FILTER (side = 'source') AS only_source,
    count(*) FILTER (side = 'target') AS only_target
FROM sides GROUP BY day"""

FIND_RESENT_FILES = """
SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_file_id,
    len(content) AS line_count
FROM (SELECT file_id, list(line ORDER BY line_pos) AS content FROM marked_lines GROUP BY file_id)
QUALIFY original_file_id < file_id"""

REPLACEMENT_CHANGES = f"""
WITH copies AS (
    SELECT file_id, line, row_number() OVER (PARTITION BY file_id, line) AS copy_no
    FROM marked_lines),
files AS (SELECT file_id, list(copy_no || ':' || line) AS lines FROM copies GROUP BY file_id)
SELECT notice.file_id, replaces_file_id,
    len(list_intersect(later.lines, earlier.lines)) AS kept_lines,
    len(later.lines) - kept_lines AS added_lines, len(earlier.lines) - kept_lines AS removed_lines
FROM {DISTINCT_DELIVERIES} AS notice JOIN files AS later ON later.file_id = notice.file_id
    JOIN files AS earlier ON earlier.file_id = replaces_file_id
WHERE replaces_file_id <> notice.file_id"""

RESEND_CHAINS = f"""
WITH RECURSIVE notices AS {DISTINCT_DELIVERIES},
chains AS (
    SELECT file_id, file_id AS original_file_id, 0::bigint AS depth FROM notices
    WHERE replaces_file_id IS NULL OR replaces_file_id NOT IN (SELECT file_id FROM notices)
    UNION ALL
    SELECT notices.file_id, original_file_id, depth + 1
    FROM notices JOIN chains ON notices.replaces_file_id = chains.file_id)
SELECT file_id, original_file_id, depth, depth IS NULL AS looped
FROM notices LEFT JOIN chains USING (file_id)"""
