"""Tests for the failed-order analyses against hand-computed results."""

from careloom import sources as S
from tests.rows import (
    AUGUST,
    JULY,
    timestamp_at,
    contact,
    failed,
    notice,
    date_at,
    order,
    rejection,
    session,
)
from tests.support import assert_rows_equal


def test_mix_and_rate_effects_include_added_and_removed_verticals(run):
    july = [failed(1), order(2), failed(3, vertical=None), failed(4, vertical=None)]
    august = [failed(5, 31, vertical="food"), order(6, 31, vertical="Shops")]
    assert_rows_equal(
        run("fail_rate_mix_shift", {S.ORDERS: [*july, *august, order(7, 31, "XB")]}),
        [
            ("XA", AUGUST, "FOOD", 0.5, 0.5, 1.0, 0.5, 0.0, 0.25),
            ("XA", AUGUST, None, 0.0, 0.5, 0.0, 1.0, -0.5, 0.0),
            ("XA", AUGUST, "SHOPS", 0.5, 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_root_causes_require_baseline_within_four_weeks(run):
    orders = [order(1), failed(2), failed(3, 28), failed(4, 28, "XB"), failed(5, 63)]
    result_df = run("fail_rate_root_causes", {S.ORDERS: orders})
    assert_rows_equal(
        result_df.filter("position IN (1, 2, 10, 11)"),
        [
            (date_at(28), 1, "delivery=NULL", 2, 2, 0.5, 1.0),
            (date_at(28), 2, "delivery=NULL&hour=12", 2, 2, 0.5, 1.0),
            (date_at(28), 10, "vertical=FOOD", 2, 2, 0.5, 1.0),
        ],
    )


def test_worst_partners_ranks_smaller_partner_first_on_tied_failures(run):
    orders = [
        failed(1),
        order(2),
        failed(3, restaurant_id=2),
        failed(4, restaurant_id=None),
    ]
    partners = [{"partner_id": 1, "is_darkstore": flag} for flag in (False, True)]
    assert_rows_equal(
        run("worst_partners", {S.ORDERS: orders, S.PARTNERS: partners}),
        [
            (JULY, "XA", 1, 2, 1, 1, 1.0, 0.5, False),
            (JULY, "XA", 2, 1, 2, 1, 0.5, 0.5, True),
        ],
    )


def test_failure_streaks_count_only_store_cancellations(run):
    actors_by_partner = {
        1: ["USER", "USER", "USER"],
        2: ["STORE", "USER", "STORE", "STORE"],
        3: ["STORE", "STORE", None, "STORE"],
        4: ["STORE", "STORE", "STORE"],
    }
    orders = []
    rejections = [rejection("042", 1, accionador_level1="USER")]
    for partner_id, actors in actors_by_partner.items():
        for i, actor in enumerate(actors):
            order_id = 10 * partner_id + i
            make_order = failed if actor else order
            orders += [
                make_order(
                    order_id,
                    restaurant_id=partner_id,
                    registered_at_utc=timestamp_at(i),
                )
            ] * 2
            rejections.append(rejection(str(order_id), accionador_level1=actor))
    streaks_df = run(
        "partner_failure_streaks", {S.ORDERS: orders, S.REJECTIONS: rejections}
    )
    assert_rows_equal(streaks_df, [(2, timestamp_at(0), timestamp_at(3), 3)])


def test_support_load_joins_order_ids_as_strings(run):
    tables = {
        S.ORDERS: [failed(1), order(2), order(3, restaurant_id=None)],
        S.PARTNERS: [{"partner_id": 1, "is_darkstore": True}] * 2,
        S.SESSIONS: [session("a", order_id="1"), session("b", order_id="1")] * 2,
        S.CONTACTS: [contact("c", order_id="1"), contact("d", order_id="02")],
    }
    assert_rows_equal(
        run("darkstore_support_load", tables),
        [
            (JULY, "Yes", None, 2, 1, 1, 1, 2, 1, 0.5),
            (JULY, "No", None, 1, 0, 0, 0, 0, 0, 0.0),
        ],
    )


def test_timing_buckets_exclude_upper_bound(run):
    rejections = [
        rejection("1", minutes_to_cancel=-3, rider_status="queued"),
        rejection(" 1", minutes_to_cancel=4, rider_status="queued"),
        rejection("1", minutes_to_cancel=5, rider_status="Queued"),
        rejection("2", minutes_to_cancel=60, rider_status="pending", rejected_at=None),
        rejection(
            "3",
            cancel_moment_customer_facing="6-After dropoff",
            rider_status="cancelled",
        ),
    ]
    orders = [failed(1), order(2, order_status=None), order(3), failed(4)]
    assert_rows_equal(
        run("rejection_timing", {S.ORDERS: orders, S.REJECTIONS: rejections}),
        [
            (JULY, "c. queued", "1. 00 to 05 min", 1),
            (JULY, None, "2. 05 to 10 min", 1),
            (JULY, None, "8. over 60 min", 1),
            (JULY, "l. cancelled", None, 1),
        ],
    )


def test_cancellation_types_count_each_distinct_raw_order_id(run):
    cancel_request = {
        "customer_request_cancel": True,
        "vendor_accepted_before_reject": False,
    }
    rejections = [
        rejection("1", 0, **cancel_request, accionador_level2="TIMER"),
        rejection("1", 1, **cancel_request, accionador_level2="USER SELF MANAGED"),
        rejection("01", **cancel_request),
        rejection("2", customer_request_cancel=False),
        rejection("3"),
        rejection(None, **cancel_request),
    ]
    assert_rows_equal(
        run("cancellation_types", {S.REJECTIONS: rejections}),
        [
            (JULY, "self_cancel_bf_vendor_acceptance", 1, 0.25),
            (JULY, "other", 1, 0.25),
            (JULY, None, 2, 0.5),
        ],
    )


def test_null_issue_sorts_first_among_tied_notices(run):
    notices = [
        notice("1", 0, "absent"),
        notice("01", 0, "absent"),
        notice("1", 0, None),
    ]
    notices += [notice("2", 0, None), notice("2", 1, "absent"), notice("9", 0, "rude")]
    tables = {S.ORDERS: [failed(1), order(2), order(3)], S.NOTICES: notices}
    assert_rows_equal(
        run("customer_issue_outcomes", tables), [(None, "absent", 2, 1, 0.5, 4)]
    )


def test_support_cost_is_averaged_over_all_failed_orders(run):
    contacts = [
        contact(contact_id, order_id=order_id, handling_time_secs=secs)
        for contact_id, order_id, secs in [
            ("a", "1", 1800),
            ("b", "1", -1),
            ("c", "4", 60),
        ]
    ]
    tables = {
        S.ORDERS: [failed(1), failed(2), failed(3), order(4)],
        S.REJECTIONS: [
            rejection(n, fr_owner="Store", reject_reason="Closed") for n in "124"
        ],
        S.CONTACTS: contacts * 2,
    }
    assert_rows_equal(
        run("failure_support_cost", tables),
        [
            (JULY, "Store", "Closed", 2, 1, 2, 0.5, 15.0),
            (JULY, None, None, 1, 0, 0, 0.0, 0.0),
        ],
    )
