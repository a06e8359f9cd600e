"""A synthetic inbox with one feed per job, an idle feed and two misconfigured feeds."""

from flatdock import Field, RecordSchema, read_feeds
from flatdock.queries.landing import POST
from flatdock.sources.local import create_local_df
from flatdock.sources.tables import TABLE_COLUMNS

NOTE = RecordSchema(
    (
        Field("note", "string"),
        Field("seen", "boolean"),
        Field("score", "float", optional=True),
    )
)
SCHEMAS = [(1, "post", 1, POST.to_json()), (2, "note", 1, NOTE.to_json())]
SETTINGS = [
    (1, "marked", "marker", 1, "|", "#", None, None, None, "overwrite"),
    (2, "framed", "position", 2, ";", None, None, 1, 1, "append"),
    (3, "headed", "header", 1, ",", None, None, None, None, "replace"),
    (4, "idle", "header", 1, "|", None, None, None, None, "overwrite"),
    (5, "two delimiters", "marker", 1, "||", None, None, None, None, "append"),
    (6, "no schema", "marker", None, "|", None, None, None, None, "append"),
]
FILE_COLUMNS = "file_id bigint, feed_id bigint, file_text string"
FILES = [
    (1, 1, "# note\nD|ann|hi|1\na|b\n"),
    (2, 2, 'head\r\n"a\r\nb";TRUE;\r\nc;no;NaN\r\ntail'),
    (3, 3, 'names\rbob,,x\r"\r\r'),
    (4, 1, ""),
    (5, 1, None),
    (6, 5, "a||b||1"),
    (7, None, "a|b|1"),
    (8, 99, "a|b|1"),
]


def make_settings_and_schemas(spark):
    return (
        create_local_df(spark, SETTINGS, TABLE_COLUMNS["feed_settings"]),
        create_local_df(spark, SCHEMAS, TABLE_COLUMNS["record_schemas"]),
    )


def make_feed_catalog(spark):
    return read_feeds(*make_settings_and_schemas(spark))


def inbox(spark, files):
    return create_local_df(spark, files, FILE_COLUMNS)
