"""DuckDB reference queries for :mod:`flatdock.queries.parsing`."""

from flatdock.queries.landing_sql import (
    ACCOUNT_COLUMNS,
    ACCOUNT_VERSIONS,
    HEADED_POSTS,
    VALIDATED_ACCOUNT_LINES,
    assembled_records,
    split_into_lines,
    split,
)


def render_quoted_record(*values: str) -> str:
    """Return SQL that joins values into a pipe-delimited record, quoting every non-null value."""
    quoted = (
        f"""coalesce('"' || replace({v}::varchar, '"', '""') || '"', '')"""
        for v in values
    )
    return f"concat_ws('|', {', '.join(quoted)})"


SCAN_LINES = f"""
SELECT file_id, unnest(range(len(lines))) AS line_no, unnest(lines) AS line
FROM (SELECT file_id, {split_into_lines("file_text")} AS lines FROM inbox_files)"""

SCAN_INDEXED_LINES = (
    f"SELECT file_id, line_no, file_lines, line FROM {split('marked_lines')}"
)

SCAN_HEADED = (
    f"SELECT file_id, line_pos, username, tweet, timestamp FROM {HEADED_POSTS}"
)

FILTER_HEADER_MARKER = """
SELECT file_id, line_pos, line FROM marked_lines WHERE NOT starts_with(line, '"H')"""

FILTER_TRAILER_MARKER = """
SELECT file_id, line_pos, line FROM marked_lines WHERE NOT starts_with(line, '"T')"""

TRIM_FILE_EDGES = f"""
SELECT file_id, line_pos, line FROM {split("marked_lines")}
WHERE file_lines <= 3 OR line_no BETWEEN 2 AND file_lines - 2"""

TRIM_GROUP_EDGES = """
SELECT conv_id, turn, role, text FROM (
    SELECT *, count(*) OVER (PARTITION BY conv_id) AS n, row_number() OVER (
        PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS i
    FROM conversations)
WHERE n <= 2 OR i BETWEEN 2 AND n - 1"""

TOKENIZE_QUOTED = f"""
SELECT file_id, line_pos, t AS tokens, len(t)::int AS token_count FROM {split("marked_lines")}"""

ASSEMBLE_MULTILINE = f"""
SELECT file_id, record_no, len(string_split(record_text, chr(10))) AS line_count, record_text,
    t IS NULL AS malformed
FROM {assembled_records("framed_lines")}"""

ALIGN_RIGHT = f"""
SELECT file_id, line_pos, t[-9:] AS fields FROM {split("account_lines")} WHERE len(t) >= 9"""

ALIGN_LEFT = f"""
SELECT file_id, line_pos, t[:3] AS fields FROM {split("headed_lines")} WHERE len(t) >= 3"""

CONFORM_TYPES = f"SELECT file_id, line_pos, {ACCOUNT_COLUMNS} FROM {ACCOUNT_VERSIONS}"

CONFORM_PERMISSIVE = f"""
SELECT file_id, line_pos, {ACCOUNT_COLUMNS}, failed_fields
FROM {VALIDATED_ACCOUNT_LINES} WHERE len(t) >= 9"""

RENDER_DELIMITED = f"""
SELECT {render_quoted_record("username", "tweet", "epoch_s")} AS record_text FROM post_archive"""
