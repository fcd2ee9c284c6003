"""Filter each report's inputs for an incremental refresh from `since` onwards.

The main input is filtered by date. A recent row may join to a row of any age, so the other inputs
are filtered by the recent rows' join keys instead. Shuffle size then scales with the refreshed
dates rather than the full window. Orders need no filter for a single report, because
`build_order_traits` applies its own.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame

from careloom.functions.dates import day
from careloom.functions.ids import parse_integer, parse_canonical_integer
from careloom.operators.bloom import KeyFilter
from careloom.operators.joins import union_by_name
from careloom.reports.overall_follow import SESSION_COLUMNS
from careloom.sources import CONTACTS, ORDERS, RESPONSES, SESSIONS, DateWindow, Source
from careloom.storage import materialise

# Materialising reads every column, so it is only worthwhile for a small fraction of the window.
MAX_PERSISTED_FRACTION = 1 / 4


def prefilter_report_sources(
    sources: Mapping[Source, DataFrame], window: DateWindow, since: date
) -> Mapping[Source, DataFrame]:
    """Filter the most frequently scanned sources to the rows needed by any report in `window`.

    Spark cannot skip Parquet files on a timestamp without a time zone, so each scan of recent
    orders or sessions would read the full window. Filter once and materialise the result instead.
    """
    period_start = _period_start(since)
    if (
        window.last_day - period_start
        > (window.last_day - window.first_day) * MAX_PERSISTED_FRACTION
    ):
        return sources

    def prefilter(source: Source, predicate: Column) -> DataFrame:
        return materialise(
            sources[source].filter(window.padded().holds(source.dated_by) & predicate)
        )

    recent = {
        SESSIONS: prefilter(SESSIONS, day("created_at") >= since),
        CONTACTS: prefilter(CONTACTS, day("created_date") >= since),
        RESPONSES: prefilter(RESPONSES, day("created_date") >= since),
    }
    order_ids = union_by_name(
        df.select(parse_canonical_integer("order_id").alias("id"))
        for df in recent.values()
    )
    is_referenced = KeyFilter(order_ids, "id").might_hold("order_id")
    is_in_period = (day("registered_at") >= period_start) | (
        day("registered_at_utc") >= since
    )
    return {
        **sources,
        **recent,
        ORDERS: prefilter(ORDERS, is_in_period | is_referenced),
    }


def for_sessions(
    sessions: DataFrame,
    reasons: DataFrame,
    facts: DataFrame,
    orders: DataFrame,
    partners: DataFrame,
    since: date,
) -> list[DataFrame]:
    recent = sessions.filter(day("created_at") >= since)
    facts = facts.filter(KeyFilter(recent, "session_id").might_hold("session_id"))
    return [recent, reasons, facts, orders, partners]


def for_contacts(
    contacts: DataFrame,
    legs: DataFrame,
    verdicts: DataFrame,
    rejections: DataFrame,
    orders: DataFrame,
    partners: DataFrame,
    since: date,
) -> list[DataFrame]:
    recent = contacts.filter(day("created_date") >= since)
    contact_filter = KeyFilter(recent, "contact_id")
    return [
        recent,
        legs.filter(contact_filter.might_hold("contact_id")),
        verdicts.filter(contact_filter.might_hold("ticket_id")),
        rejections.filter(KeyFilter(recent, "order_id").might_hold("order_id")),
        orders,
        partners,
    ]


def for_attributes(
    responses: DataFrame, reasons: DataFrame, since: date
) -> list[DataFrame]:
    return [responses.filter(day("created_date") >= since), reasons]


def for_fail_rates(
    orders: DataFrame, rejections: DataFrame, notices: DataFrame, since: date
) -> list[DataFrame]:
    recent = orders.filter(day("registered_at") >= since)
    order_filter = KeyFilter(recent, "order_id")
    return [
        recent,
        order_filter.thin_out(rejections, parse_integer("order_id")),
        order_filter.thin_out(notices, parse_integer("content.order_id")),
    ]


def for_fail_rates_with_totals(
    orders: DataFrame, rejections: DataFrame, notices: DataFrame, since: date
) -> list[DataFrame]:
    """Filter the fail-rate inputs, keeping earlier orders needed for weekly and monthly ratios."""
    _, *other_inputs = for_fail_rates(orders, rejections, notices, since)
    return [orders.filter(day("registered_at") >= _period_start(since)), *other_inputs]


def for_follow_up(
    session_rows: DataFrame,
    contact_rows: DataFrame,
    orders: DataFrame,
    partners: DataFrame,
    responses: DataFrame,
    reasons: DataFrame,
    since: date,
) -> list[DataFrame]:
    is_recent = day("created_date") >= since
    response_filter = KeyFilter(responses.filter(is_recent), "session_id")
    required_sessions = session_rows.filter(
        is_recent | response_filter.might_hold("session_id")
    )
    return [
        materialise(required_sessions.select(*SESSION_COLUMNS)),
        contact_rows.filter(is_recent),
        orders,
        partners,
        responses.filter(is_recent),
        reasons,
    ]


def _period_start(since: date) -> date:
    return min(since.replace(day=1), since - timedelta(days=since.weekday()))
