"""Intermediate results shared by reports, computed once per refresh in a scratch directory.

Each step takes the reports' date windows, plus `since` if all of them are refreshed incrementally.
It returns extra keyword arguments for `Report.refresh`, keyed by report layout.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from careloom.functions.dates import day
from careloom.plans import recent_inputs
from careloom.reports import (
    contact_performance,
    fail_rate,
    overall_follow,
    session_level,
)
from careloom.reports.order_traits import (
    ReferencedOrders,
    condense_orders,
    build_order_traits,
)
from careloom.sinks import Layout
from careloom.sources import (
    CONTACTS,
    ORDERS,
    PARTNERS,
    RESPONSES,
    SESSIONS,
    DateWindow,
    Source,
)
from careloom.storage import Scratch, materialise

Sources = Mapping[Source, DataFrame]
SharedInputs = dict[Layout, dict[str, DataFrame | list[DataFrame]]]


def for_fail_rates(
    scratch: Scratch,
    sources: Sources,
    windows: Mapping[Layout, DateWindow],
    since: date | None,
) -> SharedInputs:
    """Pre-aggregate orders once for both fail-rate tables and the v2 totals.

    With `since`, the rejections and notices for recent orders are also filtered only once.
    """
    combined_window = DateWindow.spanning(windows.values())
    orders, rejections, notices = (sources[source] for source in fail_rate.INPUTS)
    if since:
        orders, rejections, notices = recent_inputs.for_fail_rates_with_totals(
            orders, rejections, notices, since
        )
        rejections = materialise(
            rejections.filter(combined_window.padded().holds("registered_date"))
        )
        notices = materialise(notices.filter(combined_window.holds("event_timestamp")))
    orders_agg = fail_rate.preaggregate_orders(
        orders, rejections, notices, combined_window
    )
    orders_agg = scratch.keep_apart(orders_agg, fail_rate.IN_DOUBT)
    if not since:
        return {layout: {"orders": orders_agg} for layout in windows}
    recent = orders_agg.filter(day("registered_at") >= since)
    return {
        fail_rate.V3_LAYOUT: {"narrowed": [recent, rejections, notices]},
        fail_rate.V2_LAYOUT: {"narrowed": [orders_agg, rejections, notices]},
    }


def for_order_traits(
    scratch: Scratch,
    sources: Sources,
    windows: Mapping[Layout, DateWindow],
    since: date | None,
) -> SharedInputs:
    """Build traits in one scan for the orders referenced by sessions, contacts or responses.

    Each report receives only the orders it references, so its join inputs don't grow. On a full
    refresh, the same scan also counts orders for the follow-up table.
    """
    window, *other_windows = set(windows.values())
    if other_windows:
        return {}
    sessions, contacts, responses = overall_follow.get_rows_referencing_orders(
        sources[SESSIONS], sources[CONTACTS], sources[RESPONSES], window
    )
    if since:
        sessions = sessions.filter(day("created_at") >= since)
        contacts = contacts.filter(day("created_date") >= since)
        responses = responses.filter(day("created_date") >= since)
    refs_by_layout = {
        session_level.LAYOUT: sessions,
        contact_performance.LAYOUT: contacts,
        overall_follow.LAYOUT: responses,
    }
    refs = [refs_by_layout[layout] for layout in windows]
    flags = [layout.name for layout in windows]
    referenced_orders = ReferencedOrders(*refs, flags=flags)
    orders, partners = sources[ORDERS], sources[PARTNERS]
    if overall_follow.LAYOUT in windows and not since:
        orders = materialise(
            condense_orders(orders, partners, window, referenced_orders)
        )
    traits = scratch.keep(
        build_order_traits(orders, partners, window, named=referenced_orders)
    )
    return {
        layout: {"orders": orders, "traits": traits.filter(layout.name).drop(*flags)}
        for layout in windows
    }
