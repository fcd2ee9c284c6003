"""Tests that streaming output is the same regardless of arrival order or interrupted runs."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from careloom import sources
from careloom.jobs import JOBS
from careloom.sinks import Table
from careloom.streaming import runner
from tests.awkward import generate_edge_case_tables
from tests.rows import notice, order, session
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    get_input_files,
    stopped_at,
    write_rows,
)

STREAMED_SOURCES = {
    "stream_session_enrichment": [sources.SESSIONS],
    "stream_help_bursts": [sources.SESSIONS],
    "stream_contacts_hourly": [sources.CONTACTS],
    "stream_csat_daily": [sources.RESPONSES],
    "stream_fail_rate_alerts": [sources.ORDERS],
    "stream_order_issue_state": [sources.NOTICES],
    "stream_rejected_in_chat": [sources.CONTACTS, sources.REJECTIONS],
}
NUM_PARTS = 3


class IncrementalSource:
    """An input directory whose streamed tables arrive in parts, out of order, with duplicates."""

    def __init__(self, input_dir: Path, name: str):
        self.folder = str(input_dir)
        self.waiting = {}
        for source, rows in generate_edge_case_tables(seed=2).items():
            if source in STREAMED_SOURCES[name]:
                random.Random(3).shuffle(rows)
                Path(source.path(input_dir)).mkdir(parents=True)
                self.waiting[source] = rows
            else:
                write_rows(Path(source.path(input_dir)), source, rows)

    def deliver(self, *parts: int) -> None:
        for source, rows in self.waiting.items():
            for part in parts:
                path = Path(source.path(self.folder), f"part-{part}.parquet")
                write_rows(path, source, rows[part::NUM_PARTS])
                # Simulate late-arriving files by giving later parts older modification times.
                mtime = path.stat().st_mtime - part * 30 * 86_400
                os.utime(path, (mtime, mtime))


def delete_checkpoint_commit(output_dir: Path, batch: int) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    for path in output_dir.glob(f"_checkpoints/*/commits/*{batch}*"):
        path.unlink()


@pytest.mark.parametrize("name", STREAMED_SOURCES)
def test_handles_late_data_duplicates_and_restarts(spark, tmp_path, name):
    feed = IncrementalSource(tmp_path / "in", name)
    output_dir = tmp_path / "out"

    def run_job():
        return JOBS[name](spark, feed.folder, str(output_dir))

    assert run_job().isEmpty()
    feed.deliver(0)
    assert_matches_definition(run_job(), name, feed.folder)

    feed.deliver(1)
    with stopped_at(Table, "publish", lambda table, _: table.folder == str(output_dir)):
        run_job()
    run_job()
    delete_checkpoint_commit(output_dir, batch=1)

    feed.deliver(2)
    assert_matches_definition(run_job(), name, feed.folder)


def test_processes_backlog_in_multiple_batches(spark, tmp_path, monkeypatch):
    name = "stream_help_bursts"
    feed = IncrementalSource(tmp_path / "in", name)
    output_dir = tmp_path / "out"
    feed.deliver(2, 0, 1)
    monkeypatch.setattr(runner, "BATCH_BYTES", 1)
    assert_matches_definition(
        JOBS[name](spark, feed.folder, str(output_dir)), name, feed.folder
    )
    assert len(list(output_dir.glob("_checkpoints/*/commits/[0-9]"))) == NUM_PARTS


def test_late_session_merges_bursts_across_weekly_partitions(spark, tmp_path):
    monday = datetime(2024, 7, 8)

    def ingest_sessions(*minute_offsets: int):
        common_fields = {"order_id": "7", "stakeholder": "Customer"}
        rows = [
            common_fields
            | {
                "session_id": f"s{offset}",
                "created_at": monday + timedelta(minutes=offset),
            }
            for offset in minute_offsets
        ]
        path = Path(sources.SESSIONS.path(tmp_path), f"part{minute_offsets[0]}.parquet")
        write_rows(path, sources.SESSIONS, rows)
        return JOBS["stream_help_bursts"](
            spark, str(tmp_path), tmp_path / "out"
        ).select("sessions")

    assert_rows_equal(ingest_sessions(-50, -20, 40, 45), [(2,), (2,)])
    assert_rows_equal(ingest_sessions(10), [(5,)])


def test_lost_checkpoint_does_not_double_count(spark, tmp_path):
    name = "stream_fail_rate_alerts"
    feed = IncrementalSource(tmp_path / "in", name)
    output_dir = tmp_path / "out"
    feed.deliver(0)
    JOBS[name](spark, feed.folder, str(output_dir))
    (output_dir / "_checkpoints").rename(output_dir / "_lost")
    feed.deliver(1)
    assert_matches_definition(
        JOBS[name](spark, feed.folder, str(output_dir)), name, feed.folder
    )


@pytest.mark.parametrize(
    "name", ["stream_session_enrichment", "stream_order_issue_state"]
)
def test_rows_scanned_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, name
):
    original_scan, scanned_row_counts = Table.scan, []

    def scan_and_count(*args):
        df = original_scan(*args)
        scanned_row_counts.extend(
            pq.read_metadata(path).num_rows for path in get_input_files(df)
        )
        return df

    def ingest_batch(part_name: str, days: range, id_offsets: range) -> int:
        day_id_pairs = [
            (day, day * 10**6 + offset) for day in days for offset in id_offsets
        ]
        tables = {
            sources.ORDERS: [order(n, day) for day, n in day_id_pairs],
            sources.SESSIONS: [
                session(str(n), day * 86_400, order_id=str(n))
                for day, n in day_id_pairs
            ],
            sources.NOTICES: [
                notice(str(n), day * 86_400, "absent") for day, n in day_id_pairs
            ],
            sources.REASONS: [],
            sources.PARTNERS: [],
        }
        for source, rows in tables.items():
            write_rows(
                Path(source.path(tmp_path), f"{part_name}.parquet"), source, rows
            )
        scanned_row_counts.clear()
        output_row_count = JOBS[name](spark, str(tmp_path), tmp_path / "out").count()
        return sum(scanned_row_counts) - output_row_count

    monkeypatch.setattr(Table, "scan", scan_and_count)
    ingest_batch("short history", range(1, 3), range(100))
    baseline_rows_scanned = ingest_batch("first batch", range(2, 3), range(100, 105))
    ingest_batch("long history", range(3, 21), range(100))
    assert (
        0
        < ingest_batch("second batch", range(20, 21), range(100, 105))
        == baseline_rows_scanned
    )
