"""DuckDB reference queries that compute exact results for :mod:`flatdock.queries.profiles`."""

from flatdock.queries.landing import ACCOUNT
from flatdock.queries.landing_sql import (
    ACCOUNT_FIELDS,
    ALL_LINES,
    POSTS,
    assembled_records,
    decoded,
    split_into_lines,
    split,
    tokens,
)

RECORD_WIDTH_PROFILE = f"""
WITH records AS (
    SELECT source_table, file_id, {tokens()} AS t FROM {ALL_LINES}
    WHERE source_table <> 'framed_lines'
    UNION ALL SELECT 'framed_lines', file_id, t FROM {assembled_records("framed_lines")})
SELECT source_table, len(t)::int AS token_count, count(*) AS record_count,
    count(DISTINCT file_id) AS file_count
FROM records GROUP BY source_table, token_count"""

FIELD_PROFILE = f"""
SELECT field_name, count(token) AS token_count, count(*) FILTER (token = '') AS empty_count,
    count(*) FILTER (failed) AS failed_count, max(length(token))::int AS max_length,
    min(number) AS min_value, max(number) AS max_value
FROM (SELECT unnest({ACCOUNT.names}) AS field_name) LEFT JOIN {ACCOUNT_FIELDS} USING (field_name)
GROUP BY field_name"""

CAST_FAILURE_TOKENS = f"""
SELECT field_name,
    row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, token)::int AS token_rank,
    token, count(*) AS occurrences, count(DISTINCT file_id) AS file_count
FROM {ACCOUNT_FIELDS} WHERE failed GROUP BY field_name, token QUALIFY token_rank <= 10"""

APPROX_LINE_LENGTHS = f"""
WITH sizes AS (
    SELECT source_table, list(strlen(line) ORDER BY strlen(line)) AS lengths
    FROM {ALL_LINES} GROUP BY source_table)
SELECT source_table, permille, lengths[(len(lengths) * permille + 999) // 1000] AS length_bytes,
    len(lengths) AS line_count, lengths[-1] AS max_bytes
FROM (SELECT *, unnest([500, 900, 990, 999]) AS permille FROM sizes)"""

APPROX_HEAVY_USERNAMES = f"""
SELECT username, count(*) AS posts_estimate, (sum(count(*)) OVER ())::bigint AS total_posts
FROM {POSTS} GROUP BY username QUALIFY posts_estimate * 200 >= total_posts"""

INFER_FIELD_TYPES = f"""
WITH sound AS (SELECT t FROM {split("account_lines")} WHERE t IS NOT NULL),
cells AS (
    SELECT unnest(range(len(t)))::int AS field_no, unnest(t) AS token FROM sound
    WHERE len(t) = (SELECT len(t) FROM sound GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1)),
fits AS (
    SELECT field_no, count(*) AS n, count(*) FILTER (token <> '') AS filled,
        [count(*) FILTER (translate(token, 'TRUEFALS', 'truefals') IN ('true', 'false')),
            count({decoded("token", "int")}), count({decoded("token", "long")}),
            count({decoded("token", "double")}), filled] AS fitting
    FROM cells GROUP BY field_no),
chosen AS (
    SELECT *, if(filled = 0, 5,
        list_position(list_transform(fitting, lambda k: k * 100 >= filled * 95), true)) AS choice
    FROM fits)
SELECT field_no, ['boolean', 'int', 'long', 'double', 'string'][choice] AS proposed_type,
    (n - filled) * 20 > n AS optional, filled, filled - fitting[choice] AS misfits
FROM chosen"""

DETECT_DELIMITER = f"""
WITH lines AS (SELECT file_id, unnest({split_into_lines("file_text")}) AS line FROM inbox_files),
tries AS (
    SELECT *, unnest(['|', ',', ';', chr(9)]) AS delim, unnest(range(4)) AS precedence FROM lines),
votes AS (
    SELECT file_id, delim, len({tokens("line", "delim")})::int AS token_count, count(*) AS support
    FROM tries WHERE token_count > 1 GROUP BY file_id, delim, precedence, token_count
    QUALIFY row_number() OVER (
        PARTITION BY file_id ORDER BY support DESC, token_count DESC, precedence) = 1)
SELECT file_id, delim, token_count, coalesce(support, 0) AS support
FROM inbox_files LEFT JOIN votes USING (file_id)"""
