"""Test that refreshes and exports limit scans of large inputs without changing their results."""

from contextlib import contextmanager
from datetime import date
from itertools import count
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import Observation, SparkSession

from careloom.operators.repeats import count_sparse_duplicates
from careloom.plans import recent_inputs, shared_steps
from careloom.plans.extracts import control_totals
from careloom.plans.refresh import REPORTS, refresh_all_reports, load_report_sources
from careloom.reports import fail_rate
from careloom.reports.order_traits import (
    ReferencedOrders,
    condense_orders,
    build_order_traits,
)
from careloom.reports.overall_follow import build_order_metrics
from careloom.reports.session_level import session_level
from careloom.sinks import Layout, Table, extract
from careloom.sinks.extract import (
    MONTH_COLUMN,
    CsvLayout,
    LossyExtractError,
    export_monthly,
)
from careloom.sources import (
    CONTACTS,
    NOTICES,
    ORDERS,
    PARTNERS,
    REJECTIONS,
    RESPONSES,
    SESSIONS,
    DateWindow,
)
from careloom.storage import Scratch, materialise
from tests.awkward import generate_edge_case_tables
from tests.rows import (
    AUGUST,
    HOUR,
    JULY,
    timestamp_at,
    contact,
    failed,
    notice,
    date_at,
    order,
    rejection,
    response,
    session,
)
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    create_source_df,
    create_df,
    collect_tuples,
    write_tables,
)

NOTES_SCHEMA = "text string, day date"


@contextmanager
def counting_input(spark: SparkSession):
    """Count the rows that jobs in the block read from files; set `rows` to the total on exit."""
    sc = spark.sparkContext
    tag = uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    metrics.rows = sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def test_export_scans_table_and_output_files_once_each(spark, tmp_path):
    notes = [("ab", JULY), ("", JULY), ("NULL", AUGUST), (None, AUGUST)] * 250
    table = Table(spark, tmp_path, Layout("notes", "day")).replace(
        create_df(spark, NOTES_SCHEMA, notes)
    )
    with counting_input(spark) as metrics:
        totals_df = export_monthly(table.read(), tmp_path, "t", "day", control_totals)
        assert_rows_equal(
            totals_df, [("text", 1000, 250, 3, 1500), ("day", 1000, 0, 2, None)]
        )
    assert metrics.rows // len(notes) == 2
    with counting_input(spark) as metrics:
        export_monthly(table.read(), tmp_path, "t", "day")
    assert metrics.rows == 2 * len(notes)


def test_export_returns_control_totals_for_empty_table(spark, tmp_path):
    table = Table(spark, tmp_path, Layout("notes", "day")).replace(
        create_df(spark, NOTES_SCHEMA, [])
    )
    totals_df = export_monthly(table.read(), tmp_path, "t", "day", control_totals)
    assert_rows_equal(totals_df, [("text", 0, 0, 0, 0), ("day", 0, 0, 0, None)])


@pytest.mark.parametrize("lost", ["spaces", "a copy", "all rows"])
def test_export_with_control_totals_rejects_lossy_extract(
    spark, tmp_path, monkeypatch, lost
):
    original_load = CsvLayout.load
    if lost == "spaces":
        monkeypatch.setitem(extract.CSV_OPTIONS, "ignoreLeadingWhiteSpace", "true")
    elif lost == "a copy":
        monkeypatch.setattr(
            CsvLayout, "load", lambda *args: original_load(*args).distinct()
        )
    else:
        monkeypatch.setattr(
            CsvLayout, "load", lambda *args: original_load(*args).filter("text = 'b'")
        )
    df = create_df(spark, NOTES_SCHEMA, [(" a", JULY)] * 2)
    with pytest.raises(LossyExtractError):
        export_monthly(df, tmp_path, "t", "day", control_totals)
    assert Table(spark, tmp_path, CsvLayout("t", MONTH_COLUMN)).status() is None


def test_export_tolerates_double_counted_task_observations(
    spark, tmp_path, monkeypatch
):
    digests = count()
    monkeypatch.setattr(
        Observation, "get", property(lambda _: {"digest": next(digests)})
    )
    df = create_df(spark, NOTES_SCHEMA, [("a", JULY)])
    assert_rows_equal(export_monthly(df, tmp_path, "t", "day"), [("a", JULY)])


def test_refresh_limits_order_scans(spark, tmp_path):
    orders = [order(order_id) for order_id in range(5000)]
    tables = {
        ORDERS: orders,
        REJECTIONS: [rejection("7")],
        SESSIONS: [session("s", order_id="1")],
        CONTACTS: [contact("c", order_id="2")],
        RESPONSES: [response("r", 5, order_id="3")],
    }
    source_dir = write_tables(tmp_path / "in", tables)
    with counting_input(spark) as metrics:
        refresh_all_reports(spark, source_dir, tmp_path / "out")
    assert metrics.rows // len(orders) == 3
    with counting_input(spark) as metrics:
        refresh_all_reports(spark, source_dir, tmp_path / "out", since=JULY)
    assert metrics.rows // len(orders) == 5


@pytest.mark.parametrize(
    "build", [fail_rate.build_fail_rate_v3, fail_rate.build_fail_rate_v2]
)
def test_preaggregating_orders_preserves_fail_rates(spark, build):
    base_rows = [order(1000 + n, n % 9, ["XA", "XB", None][n % 3]) for n in range(600)]
    base_rows += [
        failed(2000 + n, 2, name=["Old", "New", None][n % 3]) for n in range(30)
    ]
    base_rows += [order(3000 + n, 3, registered_date=date_at(n)) for n in range(9)]
    duplicates = [failed(1, 2)] * 3 + [failed(500, 3)] * 2
    conflicts = [order(2, 2), order(2, 2), failed(2, 3, "XB"), failed(2, 8)]
    nulls = [
        failed(None, 2),
        order(None, 3),
        order(4, 2, registered_at=None),
        {"order_id": 5},
    ]
    orders_df = create_source_df(
        spark,
        ORDERS,
        *base_rows,
        *duplicates,
        *conflicts,
        *nulls,
        order(6, 2, country=None),
    )
    raw_ids = ["1", " 01", "2", "1003", "x", None]
    rejections = [
        rejection(raw_id, registered_date=date_at(2), reject_reason=raw_id)
        for raw_id in raw_ids
    ]
    event_dfs = [
        create_source_df(spark, REJECTIONS, *rejections, *rejections),
        create_source_df(
            spark,
            NOTICES,
            *(notice(raw_id, 200_000, "absent") for raw_id in [*raw_ids, "1012"]),
        ),
    ]
    subwindow = DateWindow(date_at(2), date_at(5))
    with Scratch(spark) as scratch:
        agg_df = scratch.keep(
            fail_rate.preaggregate_orders(
                orders_df, *event_dfs, DateWindow(date_at(0), date_at(8))
            )
        )
        assert agg_df.count() < len(base_rows) / 4
        assert_rows_equal(
            build(agg_df, *event_dfs, subwindow),
            collect_tuples(build(orders_df, *event_dfs, subwindow)),
        )


@pytest.mark.parametrize("since", [None, date_at(1), date_at(2)])
def test_shared_order_traits_match_per_report_lookups(spark, since):
    orders = [order(n, restaurant_id=[1, 2, 3, None][n % 4]) for n in range(12)]
    orders += [
        order(1),
        failed(2),
        order(None),
        order(20, 30),
        order(21, business_type=None),
    ]
    partners = [(1, True), (1, True), (2, False), (2, True), (None, True)]
    edge_case_ids = ["1", "1", "007", "20", "99", "", None]
    sessions = [
        session(f"s{raw_id}", 24 * HOUR, order_id=raw_id)
        for raw_id in [*edge_case_ids, "2", "21"]
    ]
    contacts = [
        contact(f"c{raw_id}", 24 * HOUR, order_id=raw_id)
        for raw_id in [*edge_case_ids, "2", "3"]
    ]
    responses = [
        response(raw_id, 5, order_id=raw_id, created_date=date_at(1))
        for raw_id in [*edge_case_ids, "5"]
    ]
    sources = {
        ORDERS: create_source_df(spark, ORDERS, *orders),
        PARTNERS: create_df(spark, PARTNERS.columns, partners),
        SESSIONS: create_source_df(
            spark, SESSIONS, *sessions, session("early", order_id="8")
        ),
        CONTACTS: create_source_df(
            spark, CONTACTS, *contacts, contact("early", order_id="9")
        ),
        RESPONSES: create_source_df(
            spark, RESPONSES, *responses, response("early", 5, order_id="10")
        ),
    }
    step = shared_steps.for_order_traits
    window = DateWindow(date_at(0), date_at(5))
    windows = {
        report.layout: window for report in REPORTS if report.shared_step is step
    }
    with Scratch(spark) as scratch:
        shared_inputs = step(scratch, sources, windows, since)
        for layout, source in zip(
            windows, [SESSIONS, CONTACTS, RESPONSES], strict=True
        ):
            referencing_df = sources[source].filter(
                f"created_date >= '{since or JULY}'"
            )
            expected_df = build_order_traits(
                sources[ORDERS], sources[PARTNERS], window, referencing_df
            )
            assert_rows_equal(
                shared_inputs[layout]["traits"], collect_tuples(expected_df)
            )


def test_incremental_refresh_uses_all_orders_for_tables_needing_full_build(
    spark, awkward_dir, tmp_path
):
    session_level(spark, awkward_dir, tmp_path)
    fail_rate.fail_rate_v3(spark, awkward_dir, tmp_path)
    refresh_all_reports(spark, awkward_dir, tmp_path, since=date(2024, 11, 20))
    for report in REPORTS:
        result_df = Table(spark, tmp_path, report.layout).read()
        assert_matches_definition(result_df, report.layout.name, awkward_dir)


def test_incremental_refresh_scans_date_window_once(spark, tmp_path):
    ids, offset_seconds = range(5000), 24 * HOUR * 155
    tables = {
        ORDERS: [*map(order, ids), failed(9000, 155)],
        REJECTIONS: [rejection(str(n)) for n in [*ids, 9000]],
        NOTICES: [notice(str(n), 0, "absent") for n in [*ids, 9000]],
        SESSIONS: [
            *(session(f"s{n}") for n in ids),
            session("s", offset_seconds, order_id="1"),
        ],
        CONTACTS: [
            *(contact(f"c{n}") for n in ids),
            contact("c", offset_seconds, order_id="2"),
        ],
        RESPONSES: [
            response("r", 5, order_id="3", session_id="s1", created_date=date_at(155))
        ],
    }
    refresh_args = (
        spark,
        write_tables(tmp_path / "in", tables),
        tmp_path / "out",
        date_at(0),
        date_at(160),
    )
    refresh_all_reports(*refresh_args)
    with counting_input(spark) as metrics:
        refresh_all_reports(*refresh_args, since=date_at(155))
    # Scans: five large sources, the session table, and rejections again for the contact report.
    assert metrics.rows // len(ids) == 7


def test_incremental_refresh_matches_full_build_on_edge_cases(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    offset_seconds = 24 * HOUR * 155
    tables[ORDERS] += [
        *[order(9001, 3)] * 2,
        failed(9001, 4, vertical="Shop"),
        *[failed(9002, 155)] * 2,
        failed(9003, 156, registered_date=date_at(20)),
        order(9004, 20, registered_at_utc=timestamp_at(days=156)),
        order(9005, 153),
        order(9006, 155, registered_at=None),
        order(9007, 155, registered_at_utc=None, country=None),
        order(9008, 160, registered_date=date_at(161)),
        order(None, 155),
    ]
    for raw_id in ["9001", "9001", "9002", " 09002", "9003", "9008", "", None]:
        tables[SESSIONS] += [
            session(
                f"s{raw_id}", offset_seconds, order_id=raw_id, created_date=date_at(-1)
            )
        ]
        tables[SESSIONS] += [session(f"old{raw_id}", order_id=raw_id)]
        tables[CONTACTS] += [contact(f"c{raw_id}", offset_seconds, order_id=raw_id)]
        tables[RESPONSES] += [
            response(
                raw_id,
                5,
                order_id=raw_id,
                session_id=f"old{raw_id}",
                created_date=date_at(155),
            )
        ]
        tables[REJECTIONS] += [
            rejection(raw_id, registered_date=date_at(n)) for n in (0, 161, 162)
        ]
        tables[NOTICES] += [
            notice(raw_id, 0, "absent"),
            notice(raw_id, offset_seconds, None),
        ]
    refresh_args = (
        spark,
        write_tables(tmp_path / "in", tables),
        tmp_path / "out",
        date_at(0),
        date_at(160),
    )
    report_tables = [
        Table(spark, tmp_path / "out", report.layout) for report in REPORTS
    ]
    refresh_all_reports(*refresh_args)
    full_build_rows = [collect_tuples(table.read()) for table in report_tables]
    refresh_all_reports(*refresh_args, since=date_at(155))
    for table, expected_rows in zip(report_tables, full_build_rows):
        assert len(table.status().by_version()) == 2
        assert_rows_equal(table.read(), expected_rows)


def test_prefilter_materialises_sources_only_for_small_fraction_of_window(
    spark, empty_dir
):
    sources = load_report_sources(spark, empty_dir)
    window = DateWindow(date_at(0), date_at(160))
    assert (
        recent_inputs.prefilter_report_sources(sources, window, date_at(70)) is sources
    )
    orders_df = recent_inputs.prefilter_report_sources(sources, window, date_at(155))[
        ORDERS
    ]
    assert orders_df.isEmpty() and not orders_df.inputFiles()


@pytest.mark.parametrize(
    "texts", [["1", "2", "3", "4", "5", "6", "1003", "007", "", None], []]
)
def test_condense_orders_preserves_traits_and_daily_counts(spark, texts):
    base_rows = [
        order(1000 + n, n % 7, restaurant_id=[1, 2, None, n][n % 4]) for n in range(600)
    ]
    duplicates = [order(1, 2)] * 3 + [order(500, 3, restaurant_id=2)] * 2
    conflicts = [
        order(2, 2),
        order(2, 2),
        failed(2, 3, "XB", restaurant_id=2),
        failed(2, 30),
    ]
    nulls = [order(None, 2), order(3, 2, registered_at_utc=None), {"order_id": 4}]
    nulls += [order(5, 2, country=None, business_type=None, restaurant_id=None)]
    orders_df = create_source_df(
        spark, ORDERS, *base_rows, *duplicates, *conflicts, *nulls, order(6, 6)
    )
    partners = [(1, True), (1, True), (2, False), (2, True), (3, False), (None, True)]
    args = create_df(spark, PARTNERS.columns, partners), DateWindow(
        date_at(2), date_at(5)
    )
    referencing_df = create_df(
        spark, "order_id string", [(raw_id,) for raw_id in texts]
    )
    referenced_orders = ReferencedOrders(referencing_df)
    condensed_df = materialise(condense_orders(orders_df, *args, referenced_orders))
    assert condensed_df.count() < len(base_rows) / 4
    assert_rows_equal(
        build_order_metrics(condensed_df, *args),
        collect_tuples(build_order_metrics(orders_df, *args)),
    )
    expected_traits = collect_tuples(
        build_order_traits(orders_df, *args, referencing_df)
    )
    assert_rows_equal(
        build_order_traits(condensed_df, *args, named=referenced_orders),
        expected_traits,
    )


def test_count_sparse_duplicates_finds_duplicates_once_when_reused(spark):
    unique_rows = [(f"s{n}", n) for n in range(1000)]
    duplicates = [("a", 1), ("a", 1), ("", None), ("", 2), (None, 3), (None, 4)]
    with Scratch(spark) as scratch:
        df = scratch.keep(
            create_df(spark, "id string, n long", unique_rows + duplicates)
        )
        counts_df = count_sparse_duplicates(df, "id", reused=True)
        with counting_input(spark) as metrics:
            actual = collect_tuples(counts_df)
        assert metrics.rows == len(unique_rows + duplicates)
        assert_rows_equal(
            actual,
            [
                *((*row, 1) for row in unique_rows),
                ("a", 1, 2),
                ("", 2, 2),
                (None, 4, 2),
            ],
        )
        assert count_sparse_duplicates(df.filter("n < 0"), "id", reused=True).isEmpty()


@pytest.mark.parametrize("size", [0, 500])
def test_fail_rate_v3_scans_preaggregated_orders_once(spark, size):
    edge_cases = (
        [failed(1), failed(1), order(None), order(9000, country=None)] if size else []
    )
    sources = {
        ORDERS: create_source_df(
            spark, ORDERS, *(order(n, n % 9) for n in range(size)), *edge_cases
        ),
        REJECTIONS: create_source_df(
            spark, REJECTIONS, *(rejection(str(n)) for n in range(0, size, 3))
        ),
        NOTICES: create_source_df(
            spark, NOTICES, notice("2", 0, "absent"), notice(None, 0, None)
        ),
    }
    (orders_df, *event_dfs), layout, window = (
        sources.values(),
        fail_rate.V3_LAYOUT,
        fail_rate.V3_WINDOW,
    )
    with Scratch(spark) as scratch:
        shared_inputs = shared_steps.for_fail_rates(
            scratch, sources, {layout: window}, None
        )
        agg_df = shared_inputs[layout]["orders"]
        with counting_input(spark) as metrics:
            actual = collect_tuples(
                fail_rate.build_fail_rate_v3(agg_df, *event_dfs, window)
            )
        assert metrics.rows == agg_df.count()
        assert_rows_equal(
            actual,
            collect_tuples(fail_rate.build_fail_rate_v3(orders_df, *event_dfs, window)),
        )
