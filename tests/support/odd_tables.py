"""A small landing area of edge-case rows. All data, including the corruption, is synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatdock.queries.landing import ACCOUNT, POST
from flatdock.sources.tables import TABLE_COLUMNS, table_path

TEXTS = ["ann", "Hal", "Tom", "H", "T", "", " a ", "a|b", 'say "hi"', '"', "\\"]
TEXTS += ["é😀", "\x00\x85\u2028"]
INTEGER_TOKENS = [
    "0",
    "7",
    "007",
    "+7",
    "-1",
    "1740787200",
    "1740873599",
    "4102444799",
    "4102444800",
]
INTEGER_TOKENS += ["2147483648", "9223372036854775807", "-9223372036854775808"]
DECIMAL_TOKENS = ["0.5", ".5", "1.", "-0", "2e-3", "1E38", "1e39", "1e999"]
INVALID_NUMBER_TOKENS = [
    "",
    " 7",
    "7 ",
    "1.5",
    "x",
    "9223372036854775808",
    "٣",
    "NaN",
    "1f",
    "0x1",
    "+",
]
INVALID_NUMBER_TOKENS += ["7\x85"]
BOOLEAN_TOKENS = ["true", "TRUE", "false", "yes", "1", ""]
MALFORMED_LINES = ["", '"', '""', '"open', 'shut"', '"a"b|c|1', "|", "||", '"|"']
MALFORMED_LINES += [
    "T|2",
    '"T"',
    '"T"|"x"',
    "H|b",
    '"T"|"+3"',
    '"H"|""',
    '"H"|"a"x',
    '\ufeff"H"|"b"',
]
MALFORMED_LINES += ["|" * 70 + "5", 'x"|"y', 'D|a|"b']
HEADERS = [
    "username|tweet|timestamp",
    '"USERNAME"| Tweet |timestamp|lang',
    "timestamp|username|tweet",
    "tweet|tweet",
    "a title",
    '"username',
    "",
    "username|tweet|tİmestamp",
    "\tusername|x",
]


def write_tables(data_dir, tables):
    """Write ``{name: rows}`` as a landing area; omitted tables are written empty."""
    for name, columns in TABLE_COLUMNS.items():
        schema = to_arrow_schema(StructType.fromDDL(columns))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(data_dir, name))
    return str(data_dir)


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    tables = {
        "marked_lines": _generate_line_table(
            rng, 100, lambda: _generate_file_with_header_trailer(rng, quote_all=True)
        ),
        "framed_lines": _generate_line_table(
            rng, 200, lambda: _generate_file_with_header_trailer(rng, breaks=True)
        ),
        "headed_lines": _generate_line_table(
            rng, 300, lambda: [rng.choice(HEADERS), *_generate_data_records(rng, POST)]
        ),
        "account_lines": _generate_line_table(
            rng, 400, lambda: _generate_data_records(rng, ACCOUNT, dirt=0.02)
        ),
        "post_archive": _rows(
            rng, 150, TEXTS, [*TEXTS, "a\r\nb\r", "\n"], [*map(int, INTEGER_TOKENS)]
        ),
        "conversations": [
            (rng.randrange(40), *turn)
            for turn in _rows(rng, 120, [0, 1], ["a"], ["\uffff", "😀"])
        ],
        "documents": [
            (doc_id, *row)
            for doc_id, row in enumerate(
                _rows(rng, 60, [*TEXTS, '\r"T"|"1"\r\n\n"', "\n"], TEXTS)
            )
        ],
    }
    file_ids = [base + i for base in (100, 200, 300, 400) for i in range(45)]
    # Timestamps around a daylight saving time transition and before the Unix epoch.
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 2),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    timestamps += [ts + timedelta(microseconds=999_999) for ts in timestamps]
    deliveries = [
        (
            file_id,
            f"in/{file_id}",
            rng.choice([None, "a", "A"]),
            rng.choice(timestamps),
            replaced_id,
        )
        for file_id in rng.sample(file_ids, 150)
        for replaced_id in [
            rng.choice(
                [
                    None,
                    None,
                    None,
                    file_id - 1,
                    file_id - 1,
                    file_id,
                    rng.choice(file_ids),
                ]
            )
        ]
    ]
    tables["deliveries"] = deliveries + rng.sample(deliveries, 20)
    doubles = [0.1, -0.0, 1e300, 5e-324, 2e-3, float("nan"), float("-inf")]
    item_columns = [[-(2**63)], [2], [3], *[doubles] * 4, TEXTS, ["a\r\n"], timestamps]
    tables["lineitem"] = [(1, *row) for row in _rows(rng, 60, *item_columns)]
    return tables | _generate_inbox_tables(rng, timestamps[0])


def _rows(rng, count, *choices):
    return [
        tuple(rng.choice([None, *values]) for values in choices) for _ in range(count)
    ]


def _generate_line_table(rng, first_id, make_file):
    files = ["\n".join(make_file()).split("\n") for _ in range(36)]
    files += [files[0], files[0], files[1][::-1], files[2] * 3]
    rows = []
    for file_id, lines in enumerate(files, first_id):
        position = rng.choice([0, 5, -20, -(2**62)])
        for line in lines:
            rows.append((file_id, position, line))
            position += rng.choice([1, 1, 1, 1, 2, 9, 2**21, 2**40])
    rng.shuffle(rows)
    return rows


def _generate_file_with_header_trailer(rng, **options):
    body = _generate_data_records(rng, POST, lead=["D"], **options)
    control_records = [
        ["H", rng.choice(TEXTS)],
        ["H", *POST.names],
        ["T", str(len(body))],
    ]
    *headers, trailer = (
        _render_record(rng, tokens, "|", options.get("quote_all"))
        for tokens in control_records
    )
    return (
        headers[rng.choice([0, 0, 0, 1, 2]) :]
        + body
        + [trailer] * rng.choice([1, 1, 1, 0, 2])
    )


def _generate_data_records(
    rng, schema, lead=(), delimiter="|", quote_all=False, breaks=False, dirt=0.08
):
    valid_tokens = {
        "string": TEXTS + ["a\nb", '\n"T"|1\n'] * breaks,
        "boolean": BOOLEAN_TOKENS,
    }
    valid_tokens |= {
        "int": INTEGER_TOKENS[:7],
        "long": INTEGER_TOKENS,
        "float": DECIMAL_TOKENS[:6],
        "double": DECIMAL_TOKENS[:7],
    }
    records = []
    for _ in range(rng.choice([0, 1, 2, 3, 8, 40])):
        tokens = [
            rng.choice(
                INVALID_NUMBER_TOKENS + DECIMAL_TOKENS + INTEGER_TOKENS
                if rng.random() < dirt
                else valid_tokens[field.type]
            )
            for field in schema.fields
        ]
        tokens = [
            "" if field.optional and rng.random() < 0.3 else token
            for field, token in zip(schema.fields, tokens)
        ]
        malformed_variants = [tokens, [*lead, *tokens, "x"], ["1", *tokens]]
        tokens = rng.choice([[*lead, *tokens]] * 12 + malformed_variants)
        record = _render_record(rng, tokens, delimiter, quote_all)
        records.append(
            rng.choice(MALFORMED_LINES).replace("|", delimiter)
            if rng.random() < dirt
            else record
        )
    return records


def _render_record(rng, tokens, delimiter, quote_all):
    def render_token(token):
        needs_quotes = token.startswith('"') or delimiter in token or "\n" in token
        quoted = '"' + token.replace('"', '""') + '"'
        return quoted if needs_quotes or quote_all or rng.random() < 0.1 else token

    return delimiter.join(map(render_token, tokens))


def _generate_inbox_tables(rng, arrived_at):
    def make_schema_json(**fields):
        entries = [
            {"name": name, "type": avro_type} for name, avro_type in fields.items()
        ]
        return json.dumps({"type": "record", "fields": entries})

    schemas = {
        1: ("post", POST.to_json()),
        2: (
            "post",
            make_schema_json(
                likes=["int", "null"], tweet="long", Tweet="string", timestamp="int"
            ),
        ),
        3: ("account", ACCOUNT.to_json()),
        4: ("Post", make_schema_json(flag=["null", "boolean"])),
        5: ("post", make_schema_json(tags={"type": "array", "items": "string"})),
        6: ("post", None),
    }
    feeds = [
        (1, "marker", 1, "|", '"H', "T|", None, None),
        (2, "position", 2, "\\", None, None, 1, 2),
        (3, "header", 2, ";", "a", None, 5, None),
        (4, "marker", 3, "\t", "", None, None, None),
        (5, "position", 4, "^", None, None, 2**31 - 1, 2**31 - 1),
        (6, "header", 3, "😀", None, None, None, None),
        (7, "position", 1, ",", None, None, None, 1),
        (8, "marker", 5, "|", None, None, None, None),
        (9, "marker", 6, "|", None, None, None, None),
        (10, "Marker", 1, "|", None, None, None, None),
        (11, "header", 1, '"', None, None, None, None),
        (12, "marker", 1, "|", None, None, None, -1),
        (13, "header", 99, "|", None, None, None, None),
    ]
    files = []
    for file_id in range(90):
        feed_id, _, schema_id, delimiter, *_ = rng.choice(feeds[:7])
        records = _generate_data_records(
            rng, POST.parse(schemas[schema_id][1]), delimiter=delimiter, breaks=True
        )
        newline = rng.choice(["\n", "\r\n", "\r"])
        text = rng.choice(
            [newline.join(records) + rng.choice(["", newline, newline * 2])] * 12
            + [None]
        )
        feed_id = rng.choice([feed_id] * 5 + [None, rng.randrange(8, 16)])
        files.append((file_id, feed_id, f"in/{file_id}", arrived_at, text))
    return {
        "record_schemas": [
            (key, subject, 1, text) for key, (subject, text) in schemas.items()
        ],
        "feed_settings": [
            (key, "feed", *settings, "append") for key, *settings in feeds
        ],
        "inbox_files": files,
    }
