"""Tests for the source data quality audits against hand-computed results."""

from datetime import date

from careloom import sources as S
from tests.rows import (
    JULY,
    MONDAY,
    timestamp_at,
    contact,
    session_fact,
    failed,
    date_at,
    order,
    reason,
    rejection,
    response,
    session,
    verdict,
)
from tests.support import assert_rows_equal


def make_daily_orders(days, per_day: int = 50) -> list[dict]:
    return [order(day * per_day + n, day) for day in days for n in range(per_day)]


def test_order_ids_are_classified_by_first_matching_rule(run):
    ids = ["7", "7", " +7", "007", "8", "9" * 20, "ord-7", None]
    tables = {
        S.ORDERS: [order(7)] * 2,
        S.SESSIONS: [session(str(i), order_id=i) for i in ids],
    }
    assert_rows_equal(
        run("order_id_match_audit", tables).drop("source"),
        [
            ("exact", 2, 1, 0.25),
            ("integer_only", 2, 2, 0.25),
            ("unknown", 1, 1, 0.125),
            ("unreadable", 2, 2, 0.25),
            ("null", 1, 0, 0.125),
        ],
    )


def test_join_fanout_counts_duplicates_on_both_sides(run):
    tables = {
        S.ORDERS: [order(7), order(7), order(8, restaurant_id=None)],
        S.PARTNERS: [{"partner_id": 1}] * 3,
        S.REJECTIONS: [rejection("8"), rejection("08"), rejection(None)],
        S.SESSIONS: [session("a", last_leaf_ccr="x")],
        S.REASONS: [reason("x", category="Rider")],
        S.SESSION_FACTS: [session_fact("a")],
    }
    assert_rows_equal(
        run("join_fanout_audit", tables),
        [
            ("order_partner", 3, 1, 2, 3, 7),
            ("order_rejection", 3, 2, 1, 2, 4),
            ("session_reason", 1, 1, 0, 0, 1),
            ("session_fact", 1, 0, 0, 1, 1),
            ("contact_fcr", 0, 0, 0, 0, 0),
        ],
    )


def test_unmapped_codes_are_classified_by_most_likely_cause(run):
    codes = ["late", " LATE", "pay", "what", None]
    tables = {
        S.SESSIONS: [session(str(code), last_leaf_ccr=code) for code in codes] * 2,
        S.REASONS: [
            reason("late"),
            reason(" LATE", category="Rider"),
            reason("pay", category=None),
        ],
    }
    causes = {" LATE": "spelling", "pay": "other_category", "what": "unknown"}
    expected = [
        ("hc_sessions", code, 2, MONDAY, MONDAY, cause)
        for code, cause in causes.items()
    ]
    assert_rows_equal(run("unmapped_reason_codes", tables), expected)


def test_padding_covers_positive_and_negative_lags(run):
    orders = [order(lag, registered_date=date_at(lag)) for lag in (-1, 0, 1, 3)]
    assert_rows_equal(
        run("filing_lag_audit", {S.ORDERS: orders}).drop("source"),
        [
            (0, 1, 0.25, 0.75),
            (-1, 1, 0.25, 0.25),
            (1, 1, 0.25, 0.25),
            (3, 1, 0.25, 0.0),
        ],
    )


def test_outage_in_second_week_is_flagged_as_gap(run):
    daily_df = run(
        "source_volume_gaps", {S.ORDERS: make_daily_orders([*range(8), 9])}
    ).drop("source")
    first_week = [(date_at(day), 50, None, False) for day in range(7)]
    second_week = [
        (date_at(7), 50, 50.0, False),
        (date_at(8), 0, 50.0, True),
        (date_at(9), 50, 50.0, False),
    ]
    assert_rows_equal(daily_df, first_week + second_week)


def test_prolonged_source_outage_stays_flagged(run):
    tables = {
        S.ORDERS: make_daily_orders(range(14)),
        S.VERDICTS: [verdict("a", 1, days=73)],
    }
    gaps_df = run("source_volume_gaps", tables).filter("is_gap")
    assert_rows_equal(
        gaps_df, [("fact_orders", date_at(day), 0, 50.0, True) for day in range(14, 74)]
    )


def test_coverage_distinguishes_missing_from_conflicting_records(run):
    rejections = [
        rejection("1", fr_owner="a"),
        rejection("01", fr_owner="b"),
        rejection("4"),
    ]
    tables = {
        S.ORDERS: [failed(1), failed(2), failed(3), order(4), order(5)],
        S.REJECTIONS: [*rejections, rejection("2", 0), rejection("2", 1)],
    }
    assert_rows_equal(
        run("rejection_record_coverage", tables), [(JULY, "XA", 3, 1, 1, 1, 2 / 3)]
    )


def test_orders_are_counted_by_local_utc_and_registered_date(run):
    orders = [
        order(n, registered_at_utc=timestamp_at(days=1), registered_date=date_at(n))
        for n in (2, 3)
    ]
    assert_rows_equal(
        run("local_utc_day_shift", {S.ORDERS: orders * 2}).drop("country_code"),
        [
            (date_at(0), 2, 0, 0, 0),
            (date_at(1), 0, 2, 0, 1),
            (date_at(2), 0, 0, 1, 0),
            (date_at(3), 0, 0, 1, 0),
        ],
    )


def test_crosswalk_keeps_orders_without_derived_type(run):
    flag_sets = [
        {"business_type_id": 9, "is_take_out": 1},
        {"is_take_out": 1},
        {"is_take_out": 0},
        {},
    ]
    orders = [
        order(n, delivery_type="Pickup", **flags) for n, flags in enumerate(flag_sets)
    ]
    assert_rows_equal(
        run("delivery_type_crosswalk", {S.ORDERS: orders}).drop(
            "country_code", "recorded_type"
        ),
        [("COURIER", 1, 0.25), ("PICK_UP", 1, 0.25), (None, 2, 0.5)],
    )


def test_country_name_history_detects_overlapping_date_ranges(run):
    orders = [order(1, 0, name="Old"), order(2, 1, name="Old"), order(3, 1, name=None)]
    assert_rows_equal(
        run("country_name_history", {S.ORDERS: [*orders, order(4, 0, None)]}),
        [
            ("XA", "Old", date_at(0), date_at(1), 2, 1),
            ("XA", None, date_at(1), date_at(1), 1, 1),
        ],
    )


def test_fail_rate_versions_differ_on_duplicates_and_null_countries(run):
    tables = {
        S.ORDERS: [failed(1), failed(2, 0, None), order(3, 0, "XB")],
        S.REJECTIONS: [rejection("1")] * 2,
    }
    assert_rows_equal(
        run("fail_rate_version_diff", tables).drop("order_date"),
        [
            ("XA", 1, 2, 1, 1, 0, 1, False),
            (None, 0, 0, 1, 1, -1, -1, False),
            ("XB", 1, 0, 1, 0, 0, 0, True),
        ],
    )


def test_reconciliation_assigns_each_source_row_first_matching_outcome(run):
    tables = {
        S.SESSIONS: [
            session("early", -86_400, stakeholder=None),
            session("rider", stakeholder="Rider", created_date=date_at(-2)),
            session("misfiled", created_date=date_at(-2)),
            session("doubled", created_date=date_at(-1)),
        ],
        S.SESSION_FACTS: [session_fact("doubled", "x"), session_fact("doubled", "y")],
        S.CONTACTS: [contact("a", contact_resolution_skill=None)],
        S.RESPONSES: [response("a", 5)],
        S.ORDERS: [order(1), order(1), order(2, registered_date=date_at(-1))],
    }
    assert_rows_equal(
        run("report_reconciliation", tables),
        [
            ("session_level", date(2024, 6, 1), 1, 1, 0, 0, 0, 0, 0, 0),
            ("session_level", JULY, 3, 0, 1, 0, 1, 1, 2, 1),
            ("contact_performance", JULY, 1, 0, 0, 1, 0, 0, 0, 0),
            ("csat_attributes", JULY, 1, 1, 0, 0, 0, 0, 0, 0),
            ("fail_rate_v3", JULY, 3, 0, 0, 0, 1, 2, 1, -1),
        ],
    )


def test_label_drift_uses_previous_four_weeks_as_baseline(run):
    statuses = [
        (0, "A"),
        (6, "B"),
        (28, "A"),
        (28, "a"),
        (28, "a"),
        (28, None),
        (63, "B"),
    ]
    orders = [
        order(n, day, order_status=status) for n, (day, status) in enumerate(statuses)
    ]
    assert_rows_equal(
        run("source_label_drift", {S.ORDERS: orders}),
        [
            ("fact_orders", "order_status", date_at(0), 2, 0, 2, 2, 0, None),
            ("fact_orders", "order_status", date_at(28), 4, 1, 1, 2, 1, 0.75),
            ("fact_orders", "order_status", date_at(63), 1, 0, 0, 0, 0, None),
        ],
    )
