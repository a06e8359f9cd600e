"""Command-line interface: ``python -m flatdock COMMAND ...``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from flatdock.functions.tokens import SIDES
from flatdock.plans.feeds import FeedFolders, feed_totals, run_feeds
from flatdock.plans.jobs import (
    SOURCE_FORMATS,
    run_header_job,
    run_marker_job,
    run_position_job,
)
from flatdock.plans.quarantine import replay_quarantine
from flatdock.queries.index import get_all_queries
from flatdock.sinks.avro import WRITE_MODES, compact
from flatdock.sources.feeds import read_feeds
from flatdock.sources.schemas import read_schema


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The master and all other Spark settings come from ``spark-submit``."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    handler = options.pop("run")
    if handler is _list_queries:
        handler()
        return 0
    try:
        handler(
            SparkSession.builder.appName(f"flatdock {command}").getOrCreate(), **options
        )
    except (ValueError, FileNotFoundError) as error:
        print(f"flatdock: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Omitted options are suppressed so that library defaults apply."""
    parser = argparse.ArgumentParser(
        "flatdock", description="Load delimited text into Avro."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(run=handler)
        return subparser

    marker = add_command(
        "marker", run_marker_job, "drop header and trailer lines by their prefix"
    )
    _add_load_arguments(marker)
    marker.add_argument(
        "--markers", nargs="*", help='the prefixes to drop (default: "H and "T)'
    )

    position = add_command(
        "position", run_position_job, "drop each file's first and last records"
    )
    position.add_argument(
        "head", type=int, nargs="?", default=0, help="leading records to drop"
    )
    position.add_argument(
        "tail", type=int, nargs="?", default=0, help="closing records to drop"
    )
    _add_load_arguments(position)
    position.add_argument(
        "--single-line",
        dest="multiline",
        action="store_false",
        help="no value holds a line break",
    )
    for job_parser in (marker, position):
        job_parser.add_argument(
            "--keep", choices=SIDES, help="the side of the kept columns"
        )

    header = add_command("header", run_header_job, "drop the first line of each file")
    _add_load_arguments(header)
    header.add_argument(
        "--by-name", action="store_true", help="bind columns by header names"
    )
    header.add_argument(
        "--strict", action="store_true", help="refuse ragged and mistyped lines"
    )

    feeds = add_command(
        "feeds", _run_feeds, "run every configured feed over an inbox of whole files"
    )
    for table in ("inbox", "settings", "schemas"):
        feeds.add_argument(table, help="a Parquet table")
    feeds.add_argument(
        "root", help="the folder for the targets, the quarantine and the report"
    )

    replay = add_command(
        "replay", _replay, "retry a quarantine with the other column alignment"
    )
    for name in ("quarantine", "schema", "target"):
        replay.add_argument(name)
    replay.add_argument("--delimiter")

    compaction = add_command(
        "compact", _compact, "merge the small Avro files of a target"
    )
    compaction.add_argument("target")
    compaction.add_argument(
        "--single-file", action="store_true", help="leave just one file"
    )

    add_command("queries", _list_queries, "list the ready-made jobs and reports")
    query = add_command(
        "query", _run_query, "run a ready-made job or report on a landing area"
    )
    query.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="see: queries"
    )
    query.add_argument("data_dir", help="the folder of the landing tables")
    query.add_argument(
        "--output", help="write the result there as Parquet instead of showing it"
    )
    return parser


def _add_load_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="a file, folder, glob or comma list")
    parser.add_argument("schema", help="an Avro schema file")
    parser.add_argument("target", help="the Avro folder to write")
    parser.add_argument("--delimiter", help="one character (default: |)")
    parser.add_argument("--source-format", choices=SOURCE_FORMATS, help="default: text")
    parser.add_argument("--mode", choices=WRITE_MODES, help="default: overwrite")
    parser.add_argument(
        "--single-file", action="store_true", help="write just one Avro file"
    )
    parser.add_argument(
        "--quarantine", help="set bad records aside in this folder instead of failing"
    )


def _run_feeds(
    spark: SparkSession, inbox: str, settings: str, schemas: str, root: str
) -> None:
    catalog = read_feeds(spark.read.parquet(settings), spark.read.parquet(schemas))
    for feed_id, problem in catalog.problems.items():
        print(f"Feed {feed_id} is skipped. {problem}", file=sys.stderr)
    report = run_feeds(spark.read.parquet(inbox), catalog, FeedFolders(root))
    feed_totals(report).orderBy("feed_id").show(len(catalog.runnable))


def _replay(
    spark: SparkSession, quarantine: str, schema: str, target: str, **options: str
) -> None:
    recovered = replay_quarantine(
        spark, quarantine, read_schema(spark, schema), target, **options
    )
    print(f"Recovered {recovered.count()} records")


def _compact(spark: SparkSession, target: str, **options: bool) -> None:
    print(f"The earlier files are kept in {compact(spark, target, **options)}")


def _list_queries() -> None:
    for name, query in get_all_queries().items():
        print(f"{name:26}{query.__doc__.splitlines()[0]}")


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    result = get_all_queries()[name](spark, data_dir)
    if output is None:
        result.show(truncate=60)
    else:
        result.write.parquet(output)
