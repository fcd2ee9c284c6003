"""Test the report behaviour that dashboards depend on, using small hand-written inputs."""

from datetime import date, datetime, timedelta

import pytest

from careloom import sources as S
from careloom.quality.quarantine import (
    CLEAN_LAYOUT,
    QUARANTINE_LAYOUT,
    contact_quarantine,
)
from careloom.reports.contact_performance import contact_performance
from careloom.reports.csat_attributes import csat_attributes
from careloom.reports.fail_rate import fail_rate_v2, fail_rate_v3
from careloom.reports.overall_follow import overall_follow
from careloom.reports.session_level import session_level
from careloom.sinks import Table
from tests.support import assert_rows_equal, collect_tuples, write_tables

DAY = date(2023, 3, 15)
NOON = datetime(2023, 3, 15, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a report job for `DAY` only."""
    output_dir = tmp_path / "out"
    return lambda job, tables: job(
        spark, write_tables(tmp_path, tables), output_dir, DAY, DAY
    )


def after_noon(seconds: float = 0, days: int = 0) -> datetime:
    return NOON + timedelta(days, seconds)


def order(number: int, **overrides) -> dict:
    time_fields = {
        "registered_at": NOON,
        "registered_at_utc": NOON,
        "registered_date": DAY,
    }
    country = {"country_code": "XA", "country_name_en": "Alba"}
    return {
        "order_id": number,
        **time_fields,
        "country": country,
        "restaurant_id": 1,
    } | overrides


def session(name: str, **overrides) -> dict:
    time_fields = {"created_at": NOON, "created_date": DAY}
    return {"session_id": name, **time_fields, "stakeholder": "Customer"} | overrides


def contact(name: str, **overrides) -> dict:
    defaults = {"stakeholder": "Customer", "contact_resolution_skill": "general"}
    return {
        "contact_id": name,
        "created_date": DAY,
        "creation_timestamp": NOON,
        **defaults,
    } | overrides


def response(name: str | None, **overrides) -> dict:
    defaults = {"stakeholder": "Customer", "survey_type": "After Contact"}
    return {"response_id": name, "created_date": DAY, **defaults} | overrides


def rejection(order_id: str, seconds: float, **overrides) -> dict:
    return {
        "order_id": order_id,
        "registered_date": DAY,
        "rejected_at": after_noon(seconds),
    } | overrides


def notice(order_id: str, seconds: float, notification_type: str) -> dict:
    content = {"order_id": order_id, "customer_notification_type": notification_type}
    return {"event_timestamp": after_noon(seconds), "content": content}


def test_session_level_joins_on_string_order_id_and_fans_out_on_duplicates(run):
    tables = {
        S.SESSIONS: [
            *[session("twice", order_id="7")] * 2,
            session("padded", order_id="007"),
            session("unlisted partner", order_id="8"),
            session("filed next day", created_date=after_noon(days=1).date()),
            session("filed too late", created_date=after_noon(days=2).date()),
            session("begun next day", created_at=after_noon(days=1)),
            session("rider", stakeholder="Rider"),
        ],
        S.ORDERS: [order(7), order(8, restaurant_id=2)],
        S.PARTNERS: [{"partner_id": 1, "is_darkstore": flag} for flag in (True, None)],
    }
    assert_rows_equal(
        run(session_level, tables).select("session_id", "ccr1", "oorder", "isdmart"),
        [
            *[("twice", "NULL", 7, "Yes"), ("twice", "NULL", 7, "No")] * 2,
            ("padded", "NULL", None, None),
            ("unlisted partner", "NULL", 8, "No"),
            ("filed next day", "NULL", None, None),
        ],
    )


def test_contact_performance_joins_latest_leg_and_all_verdicts(run):
    leg = {
        "contact_id": "c",
        "created_date_mvd": DAY,
        "service": "Customer",
        "lob": "food",
    }
    verdict = {"ticket_id": "c", "partition_date": DAY}
    tables = {
        S.CONTACTS: [
            contact("c"),
            contact("bare"),
            contact("x", contact_resolution_skill=None),
        ],
        S.LEGS: [
            {**leg, "created_at_mvd": after_noon(1), "payment_method": "cash"},
            {**leg, "created_at_mvd": after_noon(2), "payment_method": "card"},
            {**leg, "created_at_mvd": after_noon(3), "service": "Rider"},
        ],
        S.VERDICTS: [{**verdict, "is_fcr": 1}, {**verdict, "ranking_recontact": 2}],
    }
    result_df = run(contact_performance, tables)
    assert_rows_equal(
        result_df.select("contact_id", "lob", "frc_base", "is_fcr", "recontact"),
        [
            ("c", "card", 1, 1, 0),
            ("c", "card", 1, None, 1),
            ("bare", None, 0, None, None),
        ],
    )


def test_rejected_in_this_chat_uses_whole_second_precision(run):
    cases = {
        "same second": (after_noon(10.9), after_noon(10.1), True),
        "ended before": (after_noon(0), after_noon(9.99), False),
        "begun after": (after_noon(11), after_noon(99), False),
        "still open": (after_noon(0), None, False),
    }
    tables = {
        S.CONTACTS: [
            contact(
                name, order_id="7", creation_timestamp=start, resolution_timestamp=end
            )
            for name, (start, end, _) in cases.items()
        ],
        S.REJECTIONS: [rejection("7", 10.5, accionador_level2="CUSTOMER SERVICE")],
    }
    assert_rows_equal(
        run(contact_performance, tables).select("contact_id", "rejected_in_this_chat"),
        [(name, expected) for name, (_, _, expected) in cases.items()],
    )


def test_overall_follow_unions_metrics_from_each_source(run):
    tables = {
        S.ORDERS: [order(7, delivery_type="Pickup")] * 2,
        S.SESSIONS: [session("s", order_id="7")],
        S.SESSION_FACTS: [{"session_id": "s", "created_date": DAY, "csat_trigger": 1}],
        S.CONTACTS: [contact("c")],
        S.RESPONSES: [response("r", session_id="s", csat=6)],
    }
    dimension_cols = ["delivery_type", "isdmart", "order_related", "ccr1"]
    metric_cols = [
        "orders",
        "sessions",
        "csat_triggered_ssf",
        "contacts",
        "csat_positive_response_all",
    ]
    assert_rows_equal(
        run(overall_follow, tables).select(
            *dimension_cols, *metric_cols, "csat_response_all"
        ),
        [
            ("Pickup", "No", "Order related", "NULL", 2, None, None, None, None, None),
            ("Pickup", "No", "Order related", "NULL", None, 1, 2, None, None, None),
            (None, None, "Non order related", None, None, None, None, 1, None, None),
            ("Pickup", None, "Order related", "NULL", None, None, None, None, 1, 0),
        ],
    )


def test_csat_attributes_are_split_on_commas_without_normalisation(run):
    responses = [
        *[response("r", csat=6, qneutral="a, B,,")] * 2,
        response("empty", csat=3, qneutral=""),
        response(None, csat=5),
    ]
    result_df = run(csat_attributes, {S.RESPONSES: responses})
    flag_cols = ["csat_response_ac", "csat_positive_response_ac"]
    assert_rows_equal(
        result_df.select("response_id", "atributo_individual", *flag_cols),
        [("r", ["a", " B", "", ""], 0, 1), ("empty", [""], 1, 0), (None, None, 0, 0)],
    )


FAIL_RATE_TABLES = {
    S.ORDERS: [
        *[order(7, order_status="REJECTED")] * 2,
        order(8, order_status="CONFIRMED"),
        order(9, order_status="CONFIRMED", country=None),
    ],
    S.REJECTIONS: [
        rejection("7", 1, reject_reason="early"),
        rejection("7", 2, reject_reason="late"),
        rejection("07", 0, reject_reason="other spelling"),
    ],
    S.NOTICES: [notice("7", 1, "first"), notice("7", 2, "last")],
}


def test_fail_rate_v3_uses_latest_record_per_raw_order_id(run):
    result_df = run(fail_rate_v3, FAIL_RATE_TABLES)
    assert_rows_equal(
        result_df.select(
            "country_name", "reject_reason", "customer_issue", "total_orders"
        ),
        [
            ("XA", "late", "last", 1),
            ("XA", "other spelling", "last", 1),
            ("XA", None, None, 1),
            (None, None, None, 1),
        ],
    )


def test_fail_rate_v2_counts_all_rejections_and_duplicate_orders(run):
    result_df = run(fail_rate_v2, FAIL_RATE_TABLES)
    failed_rows = [
        (reason, "first", 2, 2 / 3, 1.0)
        for reason in ("early", "late", "other spelling")
    ]
    assert_rows_equal(
        result_df.select(
            "reject_reason", "customer_issue", "fail_order", "fr_day", "fr_day_c"
        ),
        [*failed_rows, (None, None, 0, 0.0, 0.0)],
    )


def test_fail_rate_v2_duplicates_rows_when_country_has_two_names(run):
    renamed_country_order = order(
        3, country={"country_code": "XA", "country_name_en": "New Alba"}
    )
    result_df = run(
        fail_rate_v2, {S.ORDERS: [order(1), order(2), renamed_country_order]}
    )
    assert_rows_equal(
        result_df.select("country_name", "total_orders"), [("XA", 3), ("XA", 3)]
    )


def test_clean_and_quarantined_rows_reconcile_with_distinct_contacts(
    spark, awkward_dir, tmp_path
):
    contact_quarantine(spark, awkward_dir, tmp_path)
    clean_df, invalid_df = (
        Table(spark, tmp_path, layout).read()
        for layout in (CLEAN_LAYOUT, QUARANTINE_LAYOUT)
    )
    assert not clean_df.isEmpty() and not invalid_df.isEmpty()
    contacts_df = S.CONTACTS.read(spark, awkward_dir).distinct()
    assert_rows_equal(
        clean_df.union(invalid_df.drop("broken_rules")), collect_tuples(contacts_df)
    )
