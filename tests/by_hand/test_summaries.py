"""Tests for the summaries that accompany the report tables, against hand-computed results."""

from careloom import sources as S
from tests.rows import (
    MONDAY,
    timestamp_at,
    contact,
    session_fact,
    failed,
    notice,
    date_at,
    order,
    reason,
    rejection,
    response,
    session,
    verdict,
)
from tests.support import assert_rows_equal


def test_daily_scores_take_store_from_response_and_other_order_fields_from_session(run):
    tables = {
        S.ORDERS: [
            order(1, restaurant_id=2, delivery_type="Vendor"),
            order(2),
            order(3, registered_at_utc=timestamp_at(days=-1)),
        ],
        S.PARTNERS: [{"partner_id": 1, "is_darkstore": True}],
        S.SESSIONS: [session("s", order_id="1")],
        S.REASONS: [reason("live", "Live Order Process", None, "x")],
        S.RESPONSES: [
            response("a", 6, session_id="s", order_id="2", global_ccr_code="live"),
            *(
                response("b", n, order_id="3", survey_type="Self Service")
                for n in (3, 4, 4)
            ),
            response(None, 5),
        ],
    }
    live_dims = (
        "Food",
        "Vendor",
        "Yes",
        "Order related",
        "Live Contact",
        "Live Order Process",
    )
    non_live_dims = (None, None, None, "Non order related", "Non Live Contact", "NULL")
    assert_rows_equal(
        run("survey_daily_scores", tables),
        [
            (MONDAY, "XA", *live_dims, "NULL", "x", 1, 0, 0, 0, 1, 0),
            (MONDAY, "XA", *non_live_dims, "NULL", "NULL", 1, 1, 0, 1, 0, 1),
        ],
    )


def test_order_totals_group_by_country_name_within_padded_window(run):
    orders = [
        order(1, -2),
        order(2, -1),
        order(3),
        order(3),
        order(4, name="New"),
        order(5, 7),
    ]
    assert_rows_equal(
        run("order_totals_by_period", {S.ORDERS: [*orders, order(6, country=None)]}),
        [
            (date_at(-1), "XA", 1, 1, 1, 1, 1, 1),
            (date_at(0), "XA", 3, 3, 4, 1, 1, 2),
            (date_at(0), "XA", 3, 3, 4, 1, 1, 1),
            (date_at(0), None, 3, 3, 4, 1, 1, 1),
            (date_at(7), "XA", 1, 1, 4, 1, 1, 2),
        ],
    )


def test_weekly_kpis_are_ratios_of_sums_and_null_without_denominator(run):
    tables = {
        S.ORDERS: [order(1), order(2, 1), order(3, 1), order(4, 6)],
        S.SESSIONS: [session("a"), session("b")],
        S.SESSION_FACTS: [session_fact("a")],
        S.CONTACTS: [contact("c")],
        S.VERDICTS: [verdict("c", 1), verdict("c", 0, 1)],
        S.RESPONSES: [response("r", 5), response("unscored", 6)],
    }
    expected = (MONDAY, "XA", 4, 2, 1, 0.5, 0.25, 2.0, 2.0, None, 0.0, 0.5, 0.5)
    assert_rows_equal(run("care_kpis_weekly", tables), [expected])


def test_care_journey_has_one_row_per_order(run):
    tables = {
        S.ORDERS: [failed(1), order(2), order(3, order_status=None)] * 2,
        S.SESSIONS: [
            session(order_id, 9, order_id=order_id) for order_id in ("1", "2", "03")
        ],
        S.CONTACTS: [contact("a", 5, order_id="1"), contact("b", 20, order_id="1")] * 2,
        S.RESPONSES: [response("r", 6, order_id="1"), response(None, 2, order_id="2")],
    }
    assert_rows_equal(
        run("order_care_journey", tables),
        [
            (1, MONDAY, True, 1, 2, 1, timestamp_at(5), None, "repeat_contact"),
            (2, MONDAY, False, 1, 0, 0, timestamp_at(9), 2, "self_service"),
            (3, MONDAY, False, 0, 0, 0, None, None, "none"),
        ],
    )


def test_failed_order_details_keep_latest_rejection_per_raw_order_id(run):
    records = [("1", 0, "old"), ("1", 1, "new"), ("01", 0, "other")]
    tables = {
        S.ORDERS: [failed(1), failed(1), failed(2), order(3), failed(4, -1)],
        S.REJECTIONS: [
            rejection(n, second, reject_reason=reject_reason)
            for n, second, reject_reason in records
        ],
        S.NOTICES: [notice("1", 0, "first"), notice("01", 1, "last")],
    }
    assert_rows_equal(
        run("failed_order_details", tables).select(
            "order_id", "reject_reason", "customer_issue"
        ),
        [(1, "new", "last"), (1, "other", "last"), (2, None, None)],
    )
