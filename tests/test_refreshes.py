"""Test what full and incremental refreshes rewrite and how they resume after an interruption."""

from datetime import date
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from careloom.definitions import load_sql_definition
from careloom.plans import latest_legs
from careloom.plans.extracts import dashboard_extracts
from careloom.plans.late_sessions import merge_session_rows, session_level_late_rows
from careloom.plans.refresh import REPORTS, refresh_all_reports
from careloom.reports import session_level
from careloom.sinks import Table
from careloom.sources import (
    CONTACTS,
    LEGS,
    ORDERS,
    REASONS,
    RESPONSES,
    SESSIONS,
    DateWindow,
)
from tests.awkward import generate_edge_case_tables
from tests.rows import leg, date_at, response
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    data_files,
    create_source_df,
    active_data_files,
    query_table,
    stopped_at,
    write_tables,
)


def assert_reports_match_definitions(spark, source_dir: str, output_dir: Path) -> None:
    for report in REPORTS:
        actual = Table(spark, output_dir, report.layout).read()
        assert_matches_definition(actual, report.layout.name, source_dir)


def test_refresh_resumes_only_interrupted_runs(spark, awkward_dir, tmp_path):
    refresh_all_reports(
        spark, awkward_dir, tmp_path, date(2024, 6, 1), date(2025, 3, 1)
    )

    with stopped_at(
        Table, "publish", lambda table, _: table.layout.name == "fail_rate_v3"
    ):
        refresh_all_reports(spark, awkward_dir, tmp_path)
    before = {
        report.layout.name: data_files(tmp_path / report.layout.name)
        for report in REPORTS
    }

    summary = refresh_all_reports(spark, awkward_dir, tmp_path, database="care")
    rebuilt = [
        name for name, files in before.items() if data_files(tmp_path / name) != files
    ]
    assert rebuilt == ["fail_rate_v3", "overall_follow"]
    assert_matches_definition(summary, "refresh_all_reports", awkward_dir)
    assert_reports_match_definitions(spark, awkward_dir, tmp_path)
    assert {table.name for table in spark.catalog.listTables("care")} >= set(before)
    assert_matches_definition(
        spark.table("care.fail_rate_v3"), "fail_rate_v3", awkward_dir
    )


def test_incremental_refresh_matches_full_refresh(spark, tmp_path):
    since = date(2024, 11, 20)
    output_dir = tmp_path / "out"
    tables = generate_edge_case_tables(seed=3)
    complete_dir = write_tables(tmp_path / "complete", tables)
    # The initial load omits half of the recent rows: those that no earlier row depends on.
    responded_session_ids = {row["session_id"] for row in tables[RESPONSES]}
    omit_predicates = {
        ORDERS: lambda row: row["order_id"] in range(100, 200),
        SESSIONS: lambda row: row["session_id"] not in responded_session_ids,
        CONTACTS: lambda row: True,
        RESPONSES: lambda row: row["csat"] == 5,
    }
    for source, should_omit in omit_predicates.items():
        omitted = [
            row
            for row in tables[source]
            if row[source.dated_by] > since and should_omit(row)
        ]
        tables[source] = [row for row in tables[source] if row not in omitted]
    refresh_all_reports(
        spark, write_tables(tmp_path / "partial", tables), output_dir, since=since
    )
    historical_files = {
        path: mtime
        for path, mtime in data_files(output_dir).items()
        if path.parent.name[-10:] < str(since)
    }

    refresh_all_reports(spark, complete_dir, output_dir, since=since)
    assert (
        historical_files and historical_files.items() <= data_files(output_dir).items()
    )
    assert_reports_match_definitions(spark, complete_dir, output_dir)


def test_session_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, awkward_dir, tmp_path
):
    sessions, *lookups = (
        source.read(spark, awkward_dir) for source in session_level.INPUTS
    )
    is_late = col("session_id").isin([f"s{i}" for i in range(12)])
    initial_df, late_df = (
        session_level.build_session_level(
            sessions.filter(condition), *lookups, session_level.WINDOW
        )
        for condition in (~is_late, is_late)
    )
    table = Table(spark, tmp_path, session_level.LAYOUT).replace(initial_df)
    before = {day: active_data_files(table, [day]) for day in table.dates()}

    for _ in range(2):
        rewritten = merge_session_rows(table, late_df)
        assert_matches_definition(table.read(), "session_level", awkward_dir)
    changed = [
        day
        for day in table.dates()
        if active_data_files(table, [day]) != before.get(day)
    ]
    assert changed == rewritten
    assert 0 < len(rewritten) < len(before)


def test_interrupted_late_session_merge_resumes_without_rebuild(
    spark, awkward_dir, tmp_path
):
    table = Table(spark, tmp_path, session_level.LAYOUT)
    with stopped_at(Table, "publish", lambda table, _: table.status() is not None):
        session_level_late_rows(spark, awkward_dir, tmp_path)
    oldest_files = active_data_files(table, table.dates()[:1])
    summary = session_level_late_rows(spark, awkward_dir, tmp_path)
    assert_matches_definition(summary, "session_level_late_rows", awkward_dir)
    assert_matches_definition(table.read(), "session_level", awkward_dir)
    assert oldest_files and oldest_files.items() <= active_data_files(table).items()


def test_merge_legs_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path
):
    legs = LEGS.read(spark, awkward_dir)
    table = Table(spark, tmp_path, latest_legs.LAYOUT)
    for quarter in (1, 3, 4, 3, 2):
        batch = legs.filter(F.quarter("created_date_mvd") == quarter)
        latest_legs.merge_legs(table, batch)
    assert_matches_definition(
        table.read().select(legs.columns), "ops_contacts_upsert", awkward_dir
    )


def test_upsert_loads_legs_with_sentinel_dates(spark, tmp_path):
    legs = [
        {
            "contact_id": str(created_date),
            "created_date_mvd": created_date,
            "service": "Customer",
        }
        for created_date in (date.min, date.max)
    ]
    input_dir = write_tables(tmp_path, {LEGS: legs})
    actual = latest_legs.ops_contacts_upsert(spark, input_dir)
    assert_matches_definition(actual, "ops_contacts_upsert", input_dir)


def test_upsert_resumes_from_last_committed_quarter(spark, awkward_dir, tmp_path):
    table = Table(spark, tmp_path, latest_legs.LAYOUT)
    with stopped_at(Table, "publish", lambda _, status: len(status.marks) == 3):
        latest_legs.ops_contacts_upsert(spark, awkward_dir, tmp_path)
    assert len(table.marks()) == 2
    actual = latest_legs.ops_contacts_upsert(spark, awkward_dir, tmp_path)
    assert_matches_definition(actual, "ops_contacts_upsert", awkward_dir)
    assert len(table.marks()) == 4


def test_upsert_detects_changes_with_same_row_count_and_skips_unchanged_quarters(
    spark, tmp_path
):
    def upsert(*legs: dict):
        input_dir = write_tables(tmp_path / "in", {LEGS: list(legs)})
        return latest_legs.ops_contacts_upsert(spark, input_dir, tmp_path).select("lob")

    assert_rows_equal(
        upsert(leg("a", 0, "food"), leg("b", 0, "food")), [("food",), ("food",)]
    )
    assert_rows_equal(
        upsert(leg("a", 1, "shops"), leg("b", 0, "food")), [("shops",), ("food",)]
    )
    files = data_files(tmp_path / latest_legs.LAYOUT.name)
    upsert(leg("b", 0, "food"), leg("a", 1, "shops"))
    assert data_files(tmp_path / latest_legs.LAYOUT.name) == files


def test_incremental_refresh_drops_partitions_outside_window(spark, tmp_path):
    [report] = (report for report in REPORTS if report.layout.name == "csat_attributes")
    table = Table(spark, tmp_path, report.layout)
    responses = [response(str(day), 5, created_date=date_at(day)) for day in range(6)]
    sources = {
        RESPONSES: create_source_df(spark, RESPONSES, *responses),
        REASONS: create_source_df(spark, REASONS),
    }
    for start, end, since in [(0, 4, 3), (1, 4, 3), (1, 2, 4), (1, 5, 5), (1, 3, 3)]:
        report.refresh(
            table, sources, DateWindow(date_at(start), date_at(end)), date_at(since)
        )
        assert table.dates() == [date_at(day) for day in range(start, end + 1)]


def test_extract_control_totals_match_reports(spark, awkward_dir):
    expected = []
    for name in (report.layout.name for report in REPORTS):
        report = query_table(awkward_dir, load_sql_definition(name))
        for column, values in report.to_pydict().items():
            non_null = [value for value in values if value is not None]
            num_chars = (
                sum(map(len, non_null)) if report[column].type == "string" else None
            )
            num_distinct = len(set(map(repr, non_null)))
            expected.append(
                (name, column, len(values), values.count(None), num_distinct, num_chars)
            )
    assert_rows_equal(dashboard_extracts(spark, awkward_dir), expected)
