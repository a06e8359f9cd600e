"""Tests for the three text-to-Avro load jobs, using synthetic valid and corrupt files."""

import json

import pytest

from flatdock import (
    BadRecordError,
    Field,
    RecordSchema,
    SchemaError,
    read_avro,
    run_header_job,
    run_marker_job,
    run_position_job,
)
from flatdock.queries.landing import ACCOUNT, POST
from flatdock.sinks.avro import data_files
from tests.support.frames import as_multiset, make_lines_df
from tests.support.sessions import create_session_with_conf

EXPECTED_ROWS = [("ann", "two  blanks?", 1740787200), ("bob", " a|b ", -5)]
SAMPLES = {
    "quoted": (
        '"H"|"batch"\n"H"|"who"|"what"|"when"\n"D"|"ann"|"two  blanks?"|"1740787200"\n'
        '"D"|"bob"|" a|b "|"-5"\n"T"|"2"'
    ),
    "titled": '"a title"\n"ann"|"two  blanks?"|"1740787200"\n"bob"|" a|b "|"-5"\n',
    "bare": 'H|batch\nH|who|what|when\nD|ann|two  blanks?|1740787200\nD|bob|" a|b "|-5\nT|2',
}
SHIFTED_ROWS = [
    ("H", "who", None),
    ("D", "ann", None),
    ("D", "bob", None),
    ("T", "2", None),
]
HEADER_TRAILER_OPTIONS = {"head": 2, "tail": 1}
JOBS = [run_marker_job, run_position_job, run_header_job]


@pytest.fixture
def load(spark, tmp_path):
    """Return a helper that writes the given text and schema to files and runs a job on them."""

    def run(job, text, schema=POST, **options):
        source = tmp_path / "in.psv"
        schema_file = tmp_path / "schema.avsc"
        source.write_bytes(text.encode())
        schema_file.write_text(schema if isinstance(schema, str) else schema.to_json())
        return job(
            spark, str(source), str(schema_file), str(tmp_path / "out"), **options
        )

    return run


@pytest.mark.parametrize(
    ("job", "sample", "options", "expected"),
    [
        (run_marker_job, "quoted", {}, EXPECTED_ROWS),
        (run_marker_job, "bare", {"markers": ["H|", "T|"]}, EXPECTED_ROWS),
        (run_position_job, "quoted", HEADER_TRAILER_OPTIONS, EXPECTED_ROWS),
        (run_position_job, "titled", {"head": 1, "keep": "left"}, EXPECTED_ROWS),
        (
            run_position_job,
            "bare",
            {**HEADER_TRAILER_OPTIONS, "multiline": False},
            EXPECTED_ROWS,
        ),
        (run_header_job, "quoted", {}, SHIFTED_ROWS),
        (run_header_job, "titled", {"strict": True}, EXPECTED_ROWS),
        (run_header_job, "bare", {}, SHIFTED_ROWS),
    ],
)
def test_job_loads_sample(load, job, sample, options, expected):
    assert as_multiset(load(job, SAMPLES[sample], **options)) == as_multiset(expected)


@pytest.mark.parametrize(
    ("job", "sample", "options", "fault"),
    [
        (run_marker_job, "titled", {}, r"\(short\).*in.psv, line_pos 0"),
        (run_marker_job, "bare", {}, "short"),
        (
            run_position_job,
            "quoted",
            {**HEADER_TRAILER_OPTIONS, "keep": "left"},
            "bad_value in timestamp",
        ),
        (run_header_job, "bare", {"strict": True}, "long"),
    ],
)
def test_bad_record_fails_job_and_leaves_target_unchanged(
    spark, tmp_path, load, job, sample, options, fault
):
    load(run_marker_job, SAMPLES["quoted"])
    with pytest.raises(BadRecordError, match=fault):
        load(job, SAMPLES[sample], **options)
    assert as_multiset(read_avro(spark, tmp_path / "out")) == as_multiset(EXPECTED_ROWS)


@pytest.mark.parametrize("job", [run_marker_job, run_position_job])
def test_single_file_load_fails_when_all_records_are_invalid(
    spark, tmp_path, load, job
):
    load(run_marker_job, SAMPLES["quoted"])
    with pytest.raises(BadRecordError, match="short"):
        load(job, "x\n", single_file=True)
    assert as_multiset(read_avro(spark, tmp_path / "out")) == as_multiset(EXPECTED_ROWS)
    assert load(job, "", single_file=True).count() == 0


def test_bad_lines_are_quarantined_with_line_numbers(spark, tmp_path, load):
    text = '"H"\na|b|1\n\na|"b"c|1\na|b| 1\n||2'
    target_df = load(run_marker_job, text, quarantine=str(tmp_path / "bad"))
    assert as_multiset(target_df) == as_multiset([("a", "b", 1), ("", "", 2)])
    assert as_multiset(
        read_avro(spark, tmp_path / "bad").drop("file_id")
    ) == as_multiset(
        [
            (2, "", [], "short"),
            (3, 'a|"b"c|1', [], "malformed"),
            (4, "a|b| 1", ["timestamp"], "bad_value"),
        ]
    )


@pytest.mark.parametrize("job", JOBS)
def test_large_load_always_overwrites_quarantine(large_data_spark, tmp_path, job):
    source, target, quarantine = (tmp_path / name for name in ("in", "out", "bad"))
    header = "names\n" if job is run_header_job else ""
    for body, loaded_count, quarantined_count in (
        ('"a"b\n', 0, 1),
        ("a|b|1\n", 1, 0),
        ("", 0, 0),
    ):
        source.write_text(body and header + body)
        assert (
            job(large_data_spark, source, POST, target, quarantine=quarantine).count()
            == loaded_count
        )
        assert read_avro(large_data_spark, quarantine).count() == quarantined_count


def test_position_job_counts_records_not_lines(load):
    text = '"two\nlines"\n\na|"b\r\nT|1\r"|1\r\nc|5" nail|2\rT|"3\n"\n'
    expected = [("a", "b\r\nT|1\r", 1), ("c", '5" nail', 2)]
    assert as_multiset(load(run_position_job, text, head=2, tail=1)) == as_multiset(
        expected
    )


@pytest.mark.parametrize("source_format", ["text", "lines"])
@pytest.mark.parametrize(
    ("neighbour_lines", "block_bits"), [(0, 16), (0, 2), (50_000, 16)]
)
def test_unclosed_quote_is_quarantined_regardless_of_input_and_block_size(
    spark, tmp_path, source_format, neighbour_lines, block_bits
):
    conf = {
        "spark.flatdock.blockBits": block_bits,
        "spark.sql.files.maxPartitionBytes": (
            16 << block_bits if source_format == "text" else "1g"
        ),
    }
    session = create_session_with_conf(spark, conf)
    unclosed_lines = ['a|"b|2', *["a|b|3"] * 70]
    files = {
        1: ["a|b|1", *unclosed_lines],
        2: [f"other|{'x' * 100}|0"] * neighbour_lines,
    }
    source, target, quarantine = (tmp_path / name for name in ("in", "out", "bad"))
    if source_format == "lines":
        make_lines_df(spark, files).write.parquet(str(source))
    else:
        source.mkdir()
        for name, lines in files.items():
            (source / str(name)).write_text("".join(f"{line}\n" for line in lines))
    run_position_job(
        session,
        source,
        POST,
        target,
        quarantine=quarantine,
        source_format=source_format,
    )
    assert as_multiset(
        read_avro(spark, target).filter("username = 'a'")
    ) == as_multiset([("a", "b", 1)])
    quarantined_df = read_avro(spark, quarantine).select(
        "record_no", "record_text", "reason"
    )
    assert as_multiset(quarantined_df) == as_multiset(
        [(1, "\n".join(unclosed_lines), "malformed")]
    )


@pytest.mark.parametrize("job", [run_marker_job, run_header_job])
def test_clean_input_is_read_once_and_not_shuffled(large_data_spark, tmp_path, job):
    (tmp_path / "in").write_text('"H"\na|b|1\n')
    sc = large_data_spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    target_df = job(large_data_spark, tmp_path / "in", POST, tmp_path / "out")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert as_multiset(target_df) == as_multiset([("a", "b", 1)])
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup(str(tmp_path))
    assert len(tracker.getJobInfo(job_id).stageIds) == 1


@pytest.mark.parametrize("quarantine", [None, "bad"])
def test_append_with_schema_mismatch_is_rejected(spark, tmp_path, load, quarantine):
    load(run_marker_job, SAMPLES["quoted"])
    mismatched_schema = RecordSchema((Field("id", "int"), Field("name", "string")))
    quarantine = quarantine and tmp_path / quarantine
    with pytest.raises(ValueError, match="cannot append"):
        load(
            run_marker_job,
            "1|a",
            mismatched_schema,
            mode="append",
            quarantine=quarantine,
        )
    assert as_multiset(read_avro(spark, tmp_path / "out")) == as_multiset(EXPECTED_ROWS)


def test_header_job_loads_missing_values_as_null(load):
    text = 'h\nh\n\n""||\na|b|x|extra\n"broken\n'
    expected = [("h", None, None), (None, None, None), ("a", "b", None)]
    assert as_multiset(load(run_header_job, text)) == as_multiset(expected)


def test_header_job_maps_columns_by_name(load):
    text = "x; TimeStamp ;username;username\nskip;5;ann;bob\n"
    assert as_multiset(
        load(run_header_job, text, by_name=True, delimiter=";")
    ) == as_multiset([("ann", None, 5)])


@pytest.mark.parametrize("job", JOBS)
def test_overwrite_and_append_write_modes(spark, tmp_path, load, job):
    text = "a|b|1\na|b|1\n"
    initial_count = load(job, text).count()
    assert load(job, text, mode="append").count() == 2 * initial_count
    assert load(job, text, single_file=True).count() == initial_count
    assert len(data_files(spark, tmp_path / "out")) == 1


@pytest.mark.parametrize("job", JOBS)
def test_unsupported_schema_is_rejected_before_writing(tmp_path, load, job):
    schema = '{"type": "record", "fields": [{"name": "a", "type": "bytes"}]}'
    with pytest.raises(SchemaError, match="bad_type"):
        load(job, "a\n", schema)
    assert not (tmp_path / "out").exists()


def test_all_six_types_are_written_as_nullable_avro_fields(tmp_path, load):
    target_df = load(run_position_job, "D|+1|ann|2|yes|.5|1e3|||3\n", ACCOUNT)
    assert as_multiset(target_df) == as_multiset(
        [(1, "ann", 2, False, 0.5, 1000.0, "", None, 3)]
    )
    content = next((tmp_path / "out").glob("*.avro")).read_bytes().decode("latin-1")
    writer_schema, _ = json.JSONDecoder().raw_decode(content, content.index('{"type"'))
    assert content.startswith("Obj\x01")
    assert [(field["name"], field["type"]) for field in writer_schema["fields"]] == [
        (field.name, [field.type, "null"]) for field in ACCOUNT.fields
    ]


@pytest.mark.parametrize("job", [run_marker_job, run_position_job])
def test_job_accepts_any_valid_field_name(load, job):
    names = ["line", "reason", "record", "tokens", "file_id", "_0", "a", "A"]
    schema = RecordSchema(tuple(Field(name, "int") for name in names))
    target_df = load(job, "0|1|2|3|4|5|6|7\n", schema)
    assert (target_df.columns, as_multiset(target_df)) == (
        names,
        as_multiset([range(8)]),
    )


@pytest.mark.parametrize(
    ("target", "quarantine"), [("in", "bad"), (".", "bad"), ("out", "out/bad")]
)
def test_overlapping_source_target_or_quarantine_paths_are_rejected(
    spark, tmp_path, target, quarantine
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.psv").write_text("a|b|1\n")
    source = f"{tmp_path}/in/*.psv"
    quarantine_path = f"{tmp_path}/{quarantine}"
    with pytest.raises(ValueError, match="must not contain"):
        run_marker_job(
            spark, source, POST, f"{tmp_path}/{target}", quarantine=quarantine_path
        )
    assert (tmp_path / "in" / "a.psv").exists()


@pytest.mark.parametrize(
    "glob", ["*/*.psv", "*", "{in,other}/a.psv", "{in/a,b}.psv", "i?"]
)
def test_source_glob_overlapping_target_is_rejected(spark, tmp_path, glob):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.psv").write_text("a|b|1\n")
    with pytest.raises(ValueError, match="must not contain"):
        run_marker_job(spark, f"{tmp_path}/{glob}", POST, tmp_path / "in")
    assert (tmp_path / "in" / "a.psv").exists()


@pytest.fixture
def small_files(tmp_path):
    """Create 600 files, each with a long header, a valid record and an unclosed quote."""
    folder = tmp_path / "small"
    folder.mkdir()
    for n in range(600):
        (folder / f"{n}.psv").write_text(f'"H"|{"-" * 20_000}\nann|hi|{n}\nbob|"open\n')
    return folder


def get_bytes_read(spark):
    """Return the total bytes the session's JVM has read from the local file system."""
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(
        stats.getBytesRead() for stats in fs_stats if stats.getScheme() == "file"
    )


@pytest.mark.parametrize(
    ("job", "options"),
    [(run_position_job, {"head": 1}), (run_header_job, {}), (run_marker_job, {})],
)
def test_small_files_share_tasks_and_are_read_once(
    spark, tmp_path, small_files, job, options
):
    session = create_session_with_conf(spark, {"spark.sql.files.minPartitionNum": 2})
    target = tmp_path / "target"
    quarantine = tmp_path / "quarantine"
    conf_before = session.conf.getAll
    bytes_before = get_bytes_read(spark)
    loaded_df = job(
        session, small_files, POST, target, quarantine=quarantine, **options
    )
    input_bytes = sum(path.stat().st_size for path in small_files.iterdir())
    assert input_bytes <= get_bytes_read(spark) - bytes_before < 1.5 * input_bytes
    assert len(data_files(spark, target)) <= 4
    assert as_multiset(loaded_df) == as_multiset(("ann", "hi", n) for n in range(600))
    assert read_avro(spark, quarantine).count() == 600
    assert loaded_df.sparkSession is session and session.conf.getAll == conf_before
