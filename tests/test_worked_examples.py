"""Test queries on small synthetic landing tables against hand-computed expected rows."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flatdock.queries import audits, feeds, loads, profiles
from flatdock.sources.tables import LINE_TABLES, TABLE_COLUMNS, table_path
from flatdock.tasks import arrow_schema
from tests.support.frames import as_multiset, make_line_rows

# Half a second past epoch second 172,800.
ARRIVAL_TIME = datetime(1970, 1, 3, 0, 0, 0, 500_000)
ACCOUNT_LINE = "1|ann|2|true|0.5|1e1|Oslo|3|4"


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables. Line tables are ``{file_id: lines}``, with positions 10 apart."""

    def run_query(query, **tables):
        for name, columns in TABLE_COLUMNS.items():
            rows = (
                make_line_rows(tables.get(name, {}))
                if name in LINE_TABLES
                else tables.get(name, [])
            )
            schema = arrow_schema(columns)
            records = [dict(zip(schema.names, row)) for row in reversed(rows)]
            pq.write_table(
                pa.Table.from_pylist(records, schema), table_path(tmp_path, name)
            )
        return as_multiset(query(spark, str(tmp_path)))

    return run_query


def schema_text(**field_types):
    fields = [
        {"name": name, "type": field_type} for name, field_type in field_types.items()
    ]
    return json.dumps({"type": "record", "fields": fields})


def inbox(*files):
    return [
        (i, feed_id, "path", ARRIVAL_TIME, text)
        for i, (feed_id, text) in enumerate(files, 1)
    ]


def test_load_audit_counts_each_line_under_first_failed_check(run):
    lines = [
        '"H"',
        '"Hal"|b|1',
        '"T',
        "",
        '"a"b',
        "a|b",
        "a|b| 1",
        "a|b|1",
        "a|b|1",
        '"h"|b|+2',
    ]
    assert run(audits.load_audit, marked_lines={1: lines, 2: ["H|x"]}) == as_multiset(
        [(1, 10, 2, 1, 1, 1, 1, 1, 3), (2, 1, 0, 0, 0, 0, 1, 0, 0)]
    )


def test_trailer_counts_are_validated_per_batch(run):
    lines = [
        "H",
        "a",
        "a",
        "",
        '"T"|"+2"',
        '"Tom"',
        '"T"x',
        "T|1",
        "T",
        "T|x",
        "H|only",
    ]
    assert run(
        audits.trailer_count_check, marked_lines={1: lines, 2: ["a"]}
    ) == as_multiset(
        [
            (1, 0, 2, 2, "ok"),
            (1, 1, 1, 2, "mismatch"),
            (1, 2, None, 0, "unreadable"),
            (1, 3, None, 0, "unreadable"),
            (1, 4, None, 0, "no_trailer"),
            (2, 0, None, 1, "no_trailer"),
        ]
    )


def test_frame_check_passes_only_if_trimming_removes_exactly_the_control_records(run):
    files = {
        1: ['H|"two', 'lines"', '"H"', 'a|"b', "T|1", '"', "T|1"],
        2: ["H", "H", "T"],
        3: ["H", "H", "a", "T", ""],
        4: ["H", "H", "a", "H", "T", "T"],
        5: ["H", "H", '"open', "T"],
    }
    assert run(audits.file_frame_check, framed_lines=files) == as_multiset(
        [
            (1, 4, 2, 1, 0, True),
            (2, 3, 2, 1, 0, False),
            (3, 5, 2, 0, 1, False),
            (4, 6, 2, 2, 1, False),
            (5, 3, 2, 0, 0, False),
        ]
    )


def test_header_drift_reports_first_matching_status(run):
    standard_columns = ["username", "tweet", "timestamp"]
    cases = [
        ('" UserName "|tweet |TIMESTAMP', standard_columns, "match"),
        ("username|tweet|timestamp|tweet", [*standard_columns, "tweet"], "extended"),
        ("id|username|tweet|timestamp", ["id", *standard_columns], "moved"),
        ("tweet|\tusername|É", ["tweet", "\tusername", "É"], "incomplete"),
        ("", [""], "unnamed"),
        ('"username', None, "malformed"),
    ]
    files = {i: [case[0], "|".join(standard_columns)] for i, case in enumerate(cases)}
    expected = [(i, *case[1:]) for i, case in enumerate(cases)]
    assert run(audits.header_name_drift, headed_lines=files) == as_multiset(expected)


def test_false_drops_are_marker_lines_that_parse_as_data(run):
    lines = [
        '"Tom"|b|1',
        '"Tom"|b|1',
        '"T"|b|1',
        '"Hal"|b',
        '"Hal"|b|c',
        "Hal|b|1",
        '"Ho"|x||-2',
    ]
    assert run(audits.marker_false_drops, marked_lines={1: lines}) == as_multiset(
        [(1, 0, "Tom", "b", 1), (1, 10, "Tom", "b", 1), (1, 60, "x", "", -2)]
    )


def test_marker_position_diff_reports_lines_removed_by_exactly_one_rule(run):
    files = {1: ['"H"', "", '"Tom"', "a", '"T"'], 2: ['"H"', "a", "b"]}
    assert run(audits.marker_position_diff, marked_lines=files) == as_multiset(
        [(1, 10, "position", ""), (1, 20, "marker", '"Tom"'), (2, 0, "marker", '"H"')]
    )


def test_alignment_check_selects_side_with_more_exclusive_matches(run):
    left = "a|b|1|x"
    right = "x|a|b|1"
    both = "a|b|1|2"
    neither = "a|b|c|d"
    files = {
        1: [right, left, left, right, both, neither, "a|b|1", '"a"x|b|1|x'],
        2: ["", left, right],
        3: ["", right],
        4: [left, "a|b|1"],
    }
    assert run(audits.alignment_side_check, headed_lines=files) == as_multiset(
        [
            (1, 2, 1, 1, 1, "left"),
            (2, 1, 1, 0, 0, "undecided"),
            (3, 0, 1, 0, 0, "right"),
        ]
    )


def test_post_is_late_only_if_delay_exceeds_one_day(run):
    files = {
        1: ["a|b|86400", "a|b|86399", "a|b|86399", ""],
        2: ['"H"'],
        3: ["a|b|-99999", "x"],
    }
    deliveries = [
        (1, "p", "ann", ARRIVAL_TIME),
        (1, "p", "ann", ARRIVAL_TIME),
        (2, "q", "ann", ARRIVAL_TIME),
    ]
    deliveries += [(9, "r", "bob", ARRIVAL_TIME)]
    assert run(
        audits.sender_daily_quality, marked_lines=files, deliveries=deliveries
    ) == as_multiset([("ann", date(1970, 1, 3), 2, 3, 1, 2), (None, None, 1, 1, 1, 0)])


def test_delivery_reconcile_reports_only_unmatched_files(run):
    deliveries = [
        (1, "both", None, ARRIVAL_TIME, 2),
        *[(3, "lost", None, ARRIVAL_TIME)] * 2,
    ]
    tables = {"marked_lines": {1: ["a"], 2: [""]}, "account_lines": {2: ["a", "a"]}}
    assert run(
        audits.delivery_reconcile, deliveries=deliveries, **tables
    ) == as_multiset([(2, "unannounced", 3, None), (3, "no_lines", 0, "lost")])


def test_source_target_reconcile_matches_duplicates_one_to_one(run):
    lines = ["a|b|0"] * 3 + ["a||86399", "a|b|4102444799", "a|b|4102444800"]
    archive = [
        ("a", "b", 0),
        ("a", None, 86399),
        ("a", "b", None),
        *[("a", "b", 4102444800)] * 2,
    ]
    actual = run(
        audits.source_target_reconcile, marked_lines={1: lines}, post_archive=archive
    )
    assert actual == as_multiset(
        [(date(1970, 1, 1), 1, 3, 1), (date(2099, 12, 31), 0, 1, 0), (None, 1, 0, 2)]
    )


def test_width_profile_parses_multiline_records_only_in_framed_table(run):
    files = {1: ['a|"b', 'c"', "", "x|y"], 2: ["x|y", '"open', "z"]}
    assert run(
        profiles.record_width_profile, framed_lines=files, headed_lines=files
    ) == as_multiset(
        [
            ("framed_lines", 2, 3, 2),
            ("framed_lines", 1, 1, 1),
            ("framed_lines", None, 1, 1),
            ("headed_lines", 2, 2, 2),
            ("headed_lines", 1, 3, 2),
            ("headed_lines", None, 2, 2),
        ]
    )


def test_fields_are_profiled_independently(run):
    lines = [ACCOUNT_LINE, ACCOUNT_LINE, "D|-7|é😀é😀||maybe|1e39|.25|||x", "1|2", '"']
    assert run(profiles.field_profile, account_lines={1: lines}) == as_multiset(
        [
            ("account_id", 3, 0, 0, 2, -7.0, 1.0),
            ("username", 3, 0, 0, 4, None, None),
            ("followers", 3, 1, 1, 1, 2.0, 2.0),
            ("verified", 3, 0, 0, 5, None, None),
            ("score", 3, 0, 1, 4, 0.5, 0.5),
            ("reach", 3, 0, 0, 3, 0.25, 10.0),
            ("city", 3, 1, 0, 4, None, None),
            ("listed", 3, 1, 0, 1, 3.0, 3.0),
            ("updated", 3, 0, 1, 1, 4.0, 4.0),
        ]
    )


def test_cast_failure_tokens_rank_by_count_then_code_point(run):
    def make_lines_with_followers(*tokens):
        return [f"1|ann|{token}|true|0.5|1||3|4" for token in tokens]

    files = {
        1: make_lines_with_followers("z", "z", "é", *"abcdefgh", "Z"),
        2: make_lines_with_followers('"z"', "7"),
    }
    singleton_rows = [
        ("followers", rank, token, 1, 1) for rank, token in enumerate("Zabcdefgh", 2)
    ]
    actual = run(profiles.cast_failure_tokens, account_lines=files)
    assert actual == as_multiset([("followers", 1, "z", 3, 2), *singleton_rows])


def test_line_length_quantiles_count_bytes(run):
    lines = [""] * 600 + ["é"] * 350 + ["abc"] * 45 + ["😀😀"] * 5
    expected = {500: 0, 900: 2, 990: 3, 999: 8}
    assert run(profiles.approx_line_lengths, headed_lines={1: lines}) == as_multiset(
        ("headed_lines", permille, length, 1000, 8)
        for permille, length in expected.items()
    )


def test_heavy_hitter_usernames_require_at_least_half_a_percent(run):
    usernames = [""] * 5 + ["Ann"] * 3 + ["ann"] * 989 + ["ann "] * 3
    lines = [f"{name}|b|1" for name in usernames] + ["Ann|b|bad"] * 9
    actual = run(profiles.approx_heavy_usernames, marked_lines={1: lines})
    assert actual == as_multiset([("", 5, 1000), ("ann", 989, 1000)])


def test_detect_delimiter_breaks_ties_by_token_count_then_candidate_order(run):
    texts = ["a;b\ra;b\r\nx|y|z", "a|b\na\tb\tc", "a;b,c", '"a|b",c', '"a,b', "", None]
    assert run(
        profiles.detect_delimiter, inbox_files=inbox(*((None, t) for t in texts))
    ) == as_multiset(
        [
            (1, ";", 2, 2),
            (2, "\t", 3, 1),
            (3, ",", 2, 1),
            (4, ",", 2, 1),
            *((file_id, None, None, 0) for file_id in (5, 6, 7)),
        ]
    )


def test_fields_of_valid_schemas_are_listed_in_order(run):
    date_type = {"type": "int", "logicalType": "date"}
    valid_schema = schema_text(
        Id="long", day=date_type, a=["null", "float"], b=["boolean", "null"]
    )
    schemas = [
        (1, "s", 1, valid_schema),
        (2, "s", 2, schema_text(a="int", b="bytes")),
        (3, "s", 3, None),
    ]
    assert run(feeds.schema_fields, record_schemas=schemas) == as_multiset(
        [
            (1, 0, "Id", "bigint", False),
            (1, 1, "day", "int", False),
            (1, 2, "a", "float", True),
            (1, 3, "b", "boolean", True),
        ]
    )


def test_ingest_applies_layout_specific_parsing_rules(run):
    files = {1: ['"H"|x|0', "a|b|1", "D|c||2", "short", "e|f|3"]}
    tables = dict.fromkeys(("marked_lines", "framed_lines", "headed_lines"), files)
    assert run(loads.ingest_all_layouts, **tables) == as_multiset(
        [
            ("marked_lines", 1, "a", "b", 1),
            ("marked_lines", 1, "c", "", 2),
            ("marked_lines", 1, "e", "f", 3),
            ("framed_lines", 1, "c", "", 2),
            ("headed_lines", 1, "a", "b", 1),
            ("headed_lines", 1, "D", "c", None),
            ("headed_lines", 1, "short", None, None),
            ("headed_lines", 1, "e", "f", 3),
        ]
    )


def test_lineage_uses_latest_preceding_batch_header_in_same_file(run):
    lines = ["a|b|1", '"H"|one', '"H"|x|y', '"T"|1', "D|x|a|b|2", "H|two", "a|b|3"]
    files = {1: lines, 2: ["c|d|4"]}
    deliveries = [(1, "in/1", "ann", ARRIVAL_TIME)] * 2
    assert run(
        loads.ingest_with_lineage, marked_lines=files, deliveries=deliveries
    ) == as_multiset(
        [
            (1, 0, "a", "b", 1, None, [], "in/1", "ann"),
            (1, 4, "a", "b", 2, "one", ["D", "x"], "in/1", "ann"),
            (1, 6, "a", "b", 3, "two", [], "in/1", "ann"),
            (2, 0, "c", "d", 4, None, [], None, None),
        ]
    )


def test_ingest_deduplicates_by_parsed_values_and_keeps_first_occurrence(run):
    files = {2: ['D|"a"|b|+01', "A|b|1"], 1: ["x", "a|b|1", "a|b|1"]}
    assert run(loads.ingest_without_repeats, marked_lines=files) == as_multiset(
        [(1, 10, "a", "b", 1, 3, 2), (2, 10, "A", "b", 1, 1, 1)]
    )


def test_quarantine_preserves_source_line_numbers(run):
    overflow_line = f"D|a|b|{2**63}"
    lines = ['"H', "", "a|b|1", '"a', overflow_line, "a|1", "a|1"]
    assert run(loads.quarantine_marked, marked_lines={1: lines}) == as_multiset(
        [
            (1, 1, "", "short", 1),
            (1, 3, '"a', "malformed", None),
            (1, 4, overflow_line, "bad_value", 4),
            (1, 5, "a|1", "short", 2),
            (1, 6, "a|1", "short", 2),
        ]
    )


FEED_TABLES = {
    "record_schemas": [
        (1, "post", 1, schema_text(likes="int", username="string")),
        (2, "post", 2, schema_text(lang="string", timestamp="double")),
        (3, "Post", 1, schema_text(tweet="boolean")),
    ],
    "feed_settings": [
        (1, "marked", "marker", 1, ";", "#"),
        (2, "headed", "header", 2, ","),
        (3, "framed", "position", 3, "|", None, None, 1, 0),
        (4, "broken", "Marker", 1, ";"),
    ],
    "inbox_files": inbox(
        (1, "#;7;skipped\nD;5;\nx;bob\nshort"),
        (2, "names\n\nen,.5,extra\n,x"),
        (3, '"two\nlines"\nTRUE'),
        (4, "5;ann"),
        (1, None),
        (None, "5;ann"),
    ),
}


def test_schema_versions_map_fields_to_columns_by_name_and_type(run):
    assert run(feeds.ingest_schema_versions, **FEED_TABLES) == as_multiset(
        [
            (1, 1, "", None, None, None, 5),
            (2, 2, None, None, None, "en", None),
            (2, 3, None, None, None, None, None),
        ]
    )


def test_feed_values_are_decoded_into_typed_columns(run):
    assert run(feeds.decode_feed_values, **FEED_TABLES) == as_multiset(
        [
            (1, 1, "likes", None, 5, None, None),
            (1, 1, "username", "", None, None, None),
            (2, 2, "lang", "en", None, None, None),
            (2, 2, "timestamp", None, None, 0.5, None),
            (2, 3, "lang", None, None, None, None),
            (2, 3, "timestamp", None, None, None, None),
            (3, 1, "tweet", None, None, None, True),
        ]
    )
