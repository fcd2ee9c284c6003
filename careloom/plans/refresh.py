"""Refresh all six report tables in dependency order."""

import uuid
from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from careloom.operators.joins import union_by_name
from careloom.plans import recent_inputs, shared_steps
from careloom.plans.shared_steps import SharedInputs, Sources
from careloom.reports import contact_performance as contacts
from careloom.reports import csat_attributes as attributes
from careloom.reports import fail_rate
from careloom.reports import overall_follow as follow
from careloom.reports import session_level as sessions
from careloom.session import run_concurrently
from careloom.sinks import Layout, Marks, Table
from careloom.sinks.catalog import register_view
from careloom.sources import ORDERS, DateWindow, Source, check_frames, read_sources
from careloom.storage import Location, Scratch, resolve_output_dir


@dataclass(frozen=True)
class Report:
    """Definition of a report table and how to build it.

    `build` takes the upstream tables in `builds_on`, the sources in `inputs`, and a date window.
    `narrow` takes the same DataFrames and a start date, and filters them for an incremental refresh.
    A `shared_step` runs only once when the reports that use it are refreshed together.
    """

    layout: Layout
    window: DateWindow
    inputs: tuple[Source, ...]
    build: Callable[..., DataFrame]
    narrow: Callable[..., list[DataFrame]]
    builds_on: tuple[Layout, ...] = ()
    shared_step: Callable[..., SharedInputs] | None = None

    def refresh(
        self,
        table: Table,
        sources: Sources,
        window: DateWindow,
        since: date | None = None,
        marks: Marks | None = None,
        orders: DataFrame | None = None,
        narrowed: list[DataFrame] | None = None,
        **build_kwargs: DataFrame,
    ) -> None:
        """Overwrite the table, or only partitions from `since` on if earlier ones match `window`.

        A shared step may pass `orders` to override that source, `narrowed` to supply inputs already
        filtered for `since`, or extra keyword arguments for `build`.
        """
        inputs = {source: sources[source] for source in self.inputs}
        check_frames(inputs)
        if orders is not None:
            inputs[ORDERS] = orders
        dfs = [
            Table(table.spark, table.folder, layout).read() for layout in self.builds_on
        ]
        dfs += inputs.values()
        marks = {**window.marks(), **(marks or {})}
        if since is None or not _matches_window_before(table.marks(), window, since):
            table.replace(self.build(*dfs, window, **build_kwargs), marks)
            return
        report_df = self.build(
            *(narrowed or self.narrow(*dfs, since)), window, **build_kwargs
        )
        recent = report_df.filter(col(self.layout.partition_by) >= since)
        table.replace_partitions(
            recent, [day for day in table.dates() if day >= since], marks
        )


REPORTS = (
    Report(
        sessions.LAYOUT,
        sessions.WINDOW,
        sessions.INPUTS,
        sessions.build_session_level,
        recent_inputs.for_sessions,
        shared_step=shared_steps.for_order_traits,
    ),
    Report(
        contacts.LAYOUT,
        contacts.WINDOW,
        contacts.INPUTS,
        contacts.build_contact_performance,
        recent_inputs.for_contacts,
        shared_step=shared_steps.for_order_traits,
    ),
    Report(
        attributes.LAYOUT,
        attributes.WINDOW,
        attributes.INPUTS,
        attributes.build_csat_attributes,
        recent_inputs.for_attributes,
    ),
    Report(
        fail_rate.V3_LAYOUT,
        fail_rate.V3_WINDOW,
        fail_rate.INPUTS,
        fail_rate.build_fail_rate_v3,
        recent_inputs.for_fail_rates,
        shared_step=shared_steps.for_fail_rates,
    ),
    Report(
        fail_rate.V2_LAYOUT,
        fail_rate.V2_WINDOW,
        fail_rate.INPUTS,
        fail_rate.build_fail_rate_v2,
        recent_inputs.for_fail_rates_with_totals,
        shared_step=shared_steps.for_fail_rates,
    ),
    Report(
        follow.LAYOUT,
        follow.WINDOW,
        follow.INPUTS,
        follow.build_overall_follow,
        recent_inputs.for_follow_up,
        builds_on=(sessions.LAYOUT, contacts.LAYOUT),
        shared_step=shared_steps.for_order_traits,
    ),
)


def refresh_all_reports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    since: date | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild all six report tables and return their daily row counts.

    `first_day` and `last_day` default to each report's own window. Nothing is written unless all
    sources pass schema validation. If the last run into `output_dir` had the same arguments and was
    interrupted, this run resumes it and skips completed tables; otherwise all tables are rebuilt.

    With `since`, only partitions from that date onwards are rebuilt and earlier ones are unchanged.
    A table is fully rebuilt if it is missing or its earlier partitions cover a different window.
    With `database`, the tables are also registered as views in the session catalog.
    """
    sources = load_report_sources(spark, source_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    tables = refresh_tables(
        spark,
        sources,
        base_dir,
        first_day,
        last_day,
        since,
        database,
        origin=source_dir,
    )
    return union_by_name(map(rows_per_day, tables))


def load_report_sources(
    spark: SparkSession, source_dir: str
) -> dict[Source, DataFrame]:
    """Read every source used by the reports and validate it against its declared schema."""
    sources = list(
        dict.fromkeys(source for report in REPORTS for source in report.inputs)
    )
    return dict(zip(sources, read_sources(spark, source_dir, sources)))


def refresh_tables(
    spark: SparkSession,
    sources: Sources,
    base_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    since: date | None = None,
    database: str | None = None,
    origin: str = "",
) -> list[Table]:
    """Refresh the tables from the given DataFrames, as described in `refresh_all_reports`.

    An interrupted run is resumed only if it had the same `origin`.
    """
    windows = {
        report: DateWindow(
            first_day or report.window.first_day, last_day or report.window.last_day
        )
        for report in REPORTS
    }
    check_frames(sources)
    status_file = Location(spark, f"{base_dir}/_status/_refresh.json")
    run = _start_or_resume_run(
        status_file, [str(arg) for arg in (origin, first_day, last_day, since)]
    )
    marks = {"refresh": run["id"]}
    tables = {report: Table(spark, base_dir, report.layout) for report in REPORTS}
    pending = [report for report in REPORTS if not tables[report].holds(marks)]
    steps = {report.shared_step for report in pending if report.shared_step}
    incremental = {
        r
        for r in pending
        if since and _matches_window_before(tables[r].marks(), windows[r], since)
    }
    if pending and incremental.issuperset(pending):
        combined_window = DateWindow.spanning([windows[report] for report in pending])
        sources = recent_inputs.prefilter_report_sources(
            sources, combined_window, since
        )

    def run_shared_step(step: Callable[..., SharedInputs]) -> SharedInputs:
        consumers = [report for report in pending if report.shared_step is step]
        if len(consumers) == 1:
            return {}
        step_windows = {report.layout: windows[report] for report in consumers}
        return step(
            scratch,
            sources,
            step_windows,
            since if incremental.issuperset(consumers) else None,
        )

    def refresh_report(report: Report) -> None:
        if report in pending:
            kwargs = shared_inputs.get(report.layout, {})
            report.refresh(
                tables[report], sources, windows[report], since, marks, **kwargs
            )
        if database:
            register_view(tables[report], database)

    with Scratch(spark) as scratch:
        shared_inputs = ChainMap(
            *run_concurrently(
                spark, *(partial(run_shared_step, step) for step in steps)
            )
        )
        run_concurrently(
            spark, *(partial(refresh_report, r) for r in REPORTS if not r.builds_on)
        )
        run_concurrently(
            spark, *(partial(refresh_report, r) for r in REPORTS if r.builds_on)
        )
    status_file.write_json({**run, "finished": True})
    return list(tables.values())


def rows_per_day(table: Table) -> DataFrame:
    return (
        table.read()
        .groupBy(col(table.layout.partition_by).alias("partition_date"))
        .agg(count("*").alias("row_count"))
        .select(lit(table.layout.name).alias("report"), "*")
    )


def _matches_window_before(marks: Marks, window: DateWindow, since: date) -> bool:
    """Return whether the table's stored window and `window` cover the same dates before `since`."""
    stored_window = DateWindow.from_marks(marks)
    previous_day = since - timedelta(days=1)
    return (
        stored_window is not None
        and stored_window.first_day == window.first_day
        and min(stored_window.last_day, previous_day)
        == min(window.last_day, previous_day)
    )


def _start_or_resume_run(status_file: Location, run_args: list[str]) -> dict:
    run = status_file.read_json()
    if run is None or run["finished"] or run["request"] != run_args:
        run = {"id": uuid.uuid4().hex, "request": run_args, "finished": False}
        status_file.write_json(run)
    return run
