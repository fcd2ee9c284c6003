"""Test the contact analyses against hand-computed results."""

from careloom import sources as S
from tests.rows import (
    HOUR,
    JULY,
    MONDAY,
    timestamp_at,
    contact,
    leg,
    notice,
    date_at,
    order,
    rejection,
    verdict,
)
from tests.support import assert_rows_equal

DAY, WEEK = 24 * HOUR, 7 * 24 * HOUR
NO_REASON = "Contact without CR"


def make_contacts_with_reasons(
    reasons: list[str | None], start: float = 0
) -> list[dict]:
    return [
        contact(f"{start}-{i}", start, contact_reason_l3=reason)
        for i, reason in enumerate(reasons)
    ]


def test_subtotals_count_distinct_orders_at_each_level(run):
    contacts = [
        contact("a", order_id="7", handling_time_secs=10, contact_reason_l1=NO_REASON),
        contact("b", order_id="7", handling_time_secs=-1),
        contact("c", order_id="0"),
        contact("d", contact_resolution_skill=None),
    ]
    assert_rows_equal(
        run("contact_subtotals", {S.CONTACTS: contacts * 2}),
        [
            (0, None, None, None, None, 3, 1, 10.0),
            (1, JULY, None, None, None, 3, 1, 10.0),
            (2, JULY, "XA", None, None, 3, 1, 10.0),
            *((depth, JULY, "XA", "NULL", None, 1, 1, 10.0) for depth in (3, 4)),
            *((depth, JULY, "XA", None, None, 2, 1, None) for depth in (3, 4)),
        ],
    )


def test_pareto_top_excludes_reason_after_exactly_80_percent(run):
    result = run(
        "contact_reason_pareto",
        {S.CONTACTS: make_contacts_with_reasons(["b", "b", None, NO_REASON, "a"])},
    )
    assert_rows_equal(
        result.drop("month", "country_name", "ccr1", "ccr2"),
        [
            ("NULL", 2, 1, 0.4, 0.4, True),
            ("b", 2, 2, 0.4, 0.8, True),
            ("a", 1, 3, 0.2, 1.0, False),
        ],
    )


def test_movers_compare_with_previous_calendar_week(run):
    contacts = (
        make_contacts_with_reasons(["a", "b"])
        + make_contacts_with_reasons(["a", "a", "a", "b", None], WEEK)
        + make_contacts_with_reasons(["a"], 3 * WEEK)
    )
    assert_rows_equal(
        run("contact_reason_movers", {S.CONTACTS: contacts}),
        [
            (date_at(7), "XA", 1, "a", 3, 1, 2, 2.0),
            (date_at(7), "XA", 2, "NULL", 1, 0, 1, None),
            (date_at(21), "XA", 1, "a", 1, 0, 1, None),
        ],
    )


def test_fcr_uses_latest_verdict_and_breaks_ties_by_max_value(run):
    contacts = [*map(contact, "abc"), contact("d", contact_reason_l1=NO_REASON)]
    verdicts = [
        verdict("a", 1),
        verdict("a", 0, 2, days=1),
        verdict("b", None, 5),
        verdict("b", 1),
    ]
    assert_rows_equal(
        run("fcr_by_reason", {S.CONTACTS: contacts, S.VERDICTS: verdicts}),
        [
            (JULY, None, None, 3, 2, 1, 1, 0.5, 0.5),
            (JULY, "NULL", None, 1, 0, 0, 0, None, None),
        ],
    )


def test_percentiles_interpolate_and_skip_null_or_negative_durations(run):
    durations = {"a": (0, -1), "b": (0, None), "c": (100, None), "d": (-1, 7)}
    contacts = [
        contact(
            contact_id,
            handling_time_secs=handling_secs,
            first_reply_time_secs=reply_secs,
        )
        for contact_id, (handling_secs, reply_secs) in durations.items()
    ]
    assert_rows_equal(
        run("handling_time_percentiles", {S.CONTACTS: contacts * 2}),
        [
            (JULY, "XA", None, "aht", 3, 100 / 3, 0.0, 80.0, 98.0, 100),
            (JULY, "XA", None, "frt", 1, 7.0, 7.0, 7.0, 7.0, 7),
        ],
    )


def test_open_contacts_are_counted_but_have_no_resolution_time(run):
    contacts = [
        contact("a", 0, 0),
        contact("b", 0, 100),
        contact("open"),
        contact("odd", 0, -1),
    ]
    result = run("resolution_times", {S.CONTACTS: contacts})
    expected = (3, 1, 50.0, 90.0, 2 / 3)
    columns = ["contacts", "still_open", "median_secs", "p90_secs", result.columns[5]]
    assert_rows_equal(result.select(columns), [expected])


def test_service_levels_use_latest_leg_and_skip_nulls(run):
    legs = [
        leg("a", 0, "food", is_sla30_fa_ind=0),
        leg("a", None, "food"),
        leg("a", 1, "shops", is_sla30_fa_ind=1, queue_time=10),
        leg("b", 0, "shops", queue_time=20, is_transf_chat_ind=0),
        leg("c", 0, "shops", service="Rider"),
        leg(None, 0, "shops"),
    ]
    assert_rows_equal(
        run("sla_by_line", {S.LEGS: legs}), [(MONDAY, "shops", 2, 1.0, 0.0, 15.0, None)]
    )


def test_transfers_include_customer_contact_legs_in_any_service(run):
    legs = [leg("a", 0.9), leg("a", 0.9, "x"), leg("a", 1.1, "x"), leg("a", None, "z")]
    legs += [leg(contact_id, 5, "y", service="Rider") for contact_id in "ab"] + [
        leg("b", 6, service="Rider")
    ]
    assert_rows_equal(
        run("contact_transfers", {S.LEGS: legs * 2}),
        [
            (None, "x", 1, 1, 0.0, 1.0),
            ("x", "x", 1, 1, 1.0, 0.5),
            ("x", "y", 1, 1, 4.0, 0.5),
        ],
    )


def test_backlog_carries_over_and_adjacent_contacts_do_not_overlap(run):
    contacts = [
        contact("a", 0, 60),
        contact("b", 60, 3 * HOUR),
        contact("never open", 5, 5),
    ]
    contacts += [contact("c", HOUR), contact("d", HOUR + 1, 5 * HOUR + 1)]
    assert_rows_equal(
        run("contact_backlog_hourly", {S.CONTACTS: contacts * 2}),
        [
            ("XA", timestamp_at(0), 2, 1, 1, 1),
            ("XA", timestamp_at(HOUR), 2, 0, 3, 3),
            ("XA", timestamp_at(3 * HOUR), 0, 1, 2, 2),
            ("XA", timestamp_at(5 * HOUR), 0, 1, 1, 2),
        ],
    )


def test_cancellation_matches_latest_open_contact_at_second_precision(run):
    intervals = {"a": (0, 10.1), "b": (10.9, 20), "open": (0, None), "late": (11, 20)}
    tables = {
        S.CONTACTS: [
            contact(contact_id, *interval, order_id="7")
            for contact_id, interval in intervals.items()
        ],
        S.REJECTIONS: [
            rejection(order_id, 10.5, accionador_level2="CUSTOMER SERVICE")
            for order_id in ("7", "07")
        ],
    }
    assert_rows_equal(
        run("agent_cancellations", tables),
        [
            ("7", timestamp_at(10.5), 2, "b", 0),
            ("07", timestamp_at(10.5), 0, None, None),
        ],
    )


def test_notice_at_contact_start_counts_as_before_contact(run):
    notices = [
        notice("7", 0, "z"),
        notice("07", 5, "a"),
        notice("7", 5, None),
        notice("7", 6, "b"),
    ]
    contacts = [
        contact("a", 5, order_id=" 7"),
        contact("b", -1, order_id="7"),
        contact("c"),
    ]
    assert_rows_equal(
        run("notice_before_contact", {S.CONTACTS: contacts, S.NOTICES: notices}),
        [("a", 7, timestamp_at(5), "a", 0, 2), ("b", 7, None, None, None, 0)],
    )


def test_episode_continues_after_gap_of_exactly_one_day(run):
    contacts = [
        contact("b", 0, order_id="7", handling_time_secs=-1, contact_reason_l3="x"),
        contact("a", 0, order_id="7", handling_time_secs=30, contact_reason_l3="x"),
        contact("c", DAY, order_id="7"),
        contact("d", 2 * DAY + 0.001, order_id="7"),
        *(contact(contact_id, order_id="0") for contact_id in "ef"),
    ]
    episodes = run("repeat_contact_episodes", {S.CONTACTS: contacts * 2})
    assert_rows_equal(
        episodes, [("a", "7", "c", timestamp_at(0), timestamp_at(DAY), 3, 1, 30)]
    )


def test_time_to_first_contact_thresholds_are_inclusive(run):
    contact_starts = [("1", -1), ("1", 900), ("1", 5000), ("2", 3601), ("03", 1)]
    tables = {
        S.ORDERS: [order(order_id) for order_id in (1, 2, 3, 4)],
        S.CONTACTS: [
            contact(f"{order_id}@{start}", start, order_id=order_id)
            for order_id, start in contact_starts
        ],
    }
    result = run("time_to_first_contact", tables)
    assert_rows_equal(result, [(JULY, "FOOD", 4, 2, 0.25, 0.25, 0.5, 2250.5)])


def test_staffing_plan_uses_all_contacts_by_default(run):
    contacts = [
        contact(str(weeks), weeks * WEEK, handling_time_secs=60) for weeks in (-1, 98)
    ]
    plan = run("agent_staffing_plan", {S.CONTACTS: contacts})
    assert_rows_equal(plan.select("weekday", "hour", "arrivals"), [(0, 12, 2 / 100)])
