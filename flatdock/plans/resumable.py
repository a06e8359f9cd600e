"""Incremental directory loads that can resume after an interruption at any point."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flatdock.operators.conform import select_valid_records, rejected
from flatdock.operators.lookup import join_lookup
from flatdock.plans.jobs import require_no_bad_records
from flatdock.plans.layouts import Layout
from flatdock.sinks.avro import append_once, finish_append
from flatdock.storage import Storage


class ResumableLoad:
    """Appends each file to an Avro target exactly once, even if it is submitted repeatedly.

    The ``ledger`` has one directory per run. A run stores its input file IDs, writes a
    ``_PLANNED`` marker, appends the rows, and finally writes a ``_FINISHED`` marker. An
    interrupted run is completed with the same files and load ID before a new one begins.

    Invalid records go to ``quarantine``. If none is configured, they fail the run, which stays
    open until corrected files are submitted.
    """

    def __init__(
        self,
        spark: SparkSession,
        layout: Layout,
        target: str,
        ledger: str,
        *,
        carry: Sequence[str] = ("file_id",),
        quarantine: str | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self.target = target
        self.carry = carry
        self.quarantine = quarantine
        self._ledger = Storage(spark, ledger)

    def run(self, lines: DataFrame) -> None:
        """Load the unprocessed files in ``lines``, which must contain every line of each file."""
        if self._open_run() is not None:
            self.write_rows(lines)
            self.record_finished()
        self.write_rows(lines)
        self.record_finished()

    def write_rows(self, lines: DataFrame) -> None:
        """Resume the open run or plan one for the new files, then append its rows (phase one)."""
        open_run = self._open_run()
        run = open_run or self._plan(lines)
        load_id = self._ledger.read_text(f"{run}/_PLANNED")
        if finish_append(self.spark, self.target, load_id):
            return
        planned_files = self._files_of([run], lines)
        if open_run:
            input_files = lines.select("file_id").distinct()
            if missing_file := planned_files.join(
                input_files, "file_id", "left_anti"
            ).first():
                raise ValueError(
                    f"The stopped {run} needs file {missing_file.file_id} once more"
                )
        parsed = self.layout.parse(
            join_lookup(
                lines, planned_files, "left_semi", spread=_block_expression(lines)
            )
        )
        if self.quarantine is None:
            require_no_bad_records(parsed)
        else:
            append_once(rejected(parsed), self.quarantine, load_id)
        append_once(select_valid_records(parsed, *self.carry), self.target, load_id)

    def record_finished(self) -> None:
        """Mark the open run's files as loaded (phase two)."""
        run = self._open_run()
        if run is not None:
            self._ledger.write_text("", f"{run}/_FINISHED")

    def _plan(self, lines: DataFrame) -> str:
        finished_runs = self._planned_runs()
        run = f"run-{len(finished_runs):09d}"
        input_files = lines.select("file_id").distinct()
        new_files = input_files.join(
            self._files_of(finished_runs, lines), "file_id", "left_anti"
        )
        new_files.write.parquet(self._ledger.path(run), mode="overwrite")
        self._ledger.publish_text(uuid.uuid4().hex, f"{run}/_PLANNED")
        return run

    def _planned_runs(self) -> list[str]:
        """List runs marked ``_PLANNED``. Only the last can be incomplete, so only it is checked."""
        runs = self._ledger.names()
        return (
            runs
            if not runs or self._ledger.exists(f"{runs[-1]}/_PLANNED")
            else runs[:-1]
        )

    def _open_run(self) -> str | None:
        runs = self._planned_runs()
        return (
            runs[-1]
            if runs and not self._ledger.exists(f"{runs[-1]}/_FINISHED")
            else None
        )

    def _files_of(self, runs: Sequence[str], lines: DataFrame) -> DataFrame:
        reader = self.spark.read.schema(lines.select("file_id").schema)
        return reader.parquet(*map(self._ledger.path, runs))


def _block_expression(df: DataFrame) -> str | None:
    """Return the salt expression for records in skewed files, or None so lines use the default."""
    return "shiftright(record_no, 16)" if "record_no" in df.columns else None
