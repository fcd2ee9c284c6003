"""Test column expressions against manually calculated values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from careloom.functions import dates, ids, labels, rejections, scores, text
from careloom.sources import ORDERS, REJECTIONS
from tests.support import create_source_df, create_df, collect_tuples


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against `(*column_values, expected)` cases."""

    def assert_expression(expression, schema: str, *cases: tuple) -> None:
        actual = collect_tuples(create_df(spark, schema, cases).select(expression))
        assert [(*case[:-1], value) for case, (value,) in zip(cases, actual)] == list(
            cases
        )

    return assert_expression


def test_parse_integer(check):
    check(
        ids.parse_integer("id"),
        "id string",
        ("7", 7),
        (" 007 ", 7),
        ("+7", 7),
        ("-7", -7),
        ("0" * 40 + "7", 7),
        ("9223372036854775807", 2**63 - 1),
        ("-9223372036854775808", -(2**63)),
        *(
            (bad, None)
            for bad in ("9223372036854775808", "7.0", "1e3", "0x1A", "ord-7", "- 7")
        ),
        *((bad, None) for bad in ("7\n", "\t7", "٧", "", " ", None)),
    )


def test_parse_canonical_integer_accepts_only_canonical_form(check):
    check(
        ids.parse_canonical_integer("id"),
        "id string",
        ("7", 7),
        ("0", 0),
        ("-7", -7),
        *((bad, None) for bad in ("007", " 7", "+7", "-0", "7\n", "", None)),
    )


def test_entity_country_extracts_entity_id_suffix(check):
    cases = [("MK_XA", "XA"), ("mk_xa", "xa"), ("X", "X"), ("", ""), (None, None)]
    check(ids.entity_country(), "global_entity_id string", *cases)


def test_seconds_between_counts_wall_clock_second_boundaries(check):
    check(
        dates.seconds_between("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        (
            datetime(2024, 7, 1, 0, 0, 0, 900_000),
            datetime(2024, 7, 1, 0, 0, 1, 100_000),
            1,
        ),
        (
            datetime(2024, 7, 1, 0, 0, 0, 900_000),
            datetime(2024, 7, 1, 0, 0, 0, 100_000),
            0,
        ),
        (datetime(1969, 12, 31, 23, 59, 59, 500_000), datetime(1970, 1, 1), 1),
        (datetime(2024, 9, 7, 23, 30), datetime(2024, 9, 8, 1, 30), 7200),
    )


def test_truncate_to_hour_ignores_session_timezone_dst_gap(check):
    dst_gap_time = datetime(2024, 9, 8, 0, 30)
    check(
        dates.truncate_to_hour("at"),
        "at timestamp_ntz",
        (dst_gap_time, datetime(2024, 9, 8)),
    )


def test_week_starts_on_monday_across_year_boundaries(check):
    check(
        dates.week("day"),
        "day date",
        (date(2024, 7, 7), date(2024, 7, 1)),
        (date(2024, 7, 8), date(2024, 7, 8)),
        (date(2025, 1, 1), date(2024, 12, 30)),
    )


def test_agent_reason_maps_placeholder_to_null_string_and_preserves_nulls(check):
    cases = [("Contact without CR", "NULL"), ("Money", "Money"), (None, None)]
    check(labels.agent_reason(1), "contact_reason_l1 string", *cases)


def test_labels_handle_missing_values(check):
    check(labels.live_contact_label("ccr1"), "ccr1 string", (None, "Non Live Contact"))
    check(
        labels.dark_store_label(), "is_darkstore boolean", (None, "No"), (True, "Yes")
    )
    check(
        labels.is_rejected(), "order_status string", (None, False), ("rejected", False)
    )
    order_related_cases = [("", "Order related"), (None, "Non order related")]
    check(labels.order_related("id"), "id string", *order_related_cases)


def test_fulfilment_type(check):
    check(
        labels.fulfilment_type(),
        "business_type_id bigint, is_take_out int, with_logistics boolean",
        (9, 1, True, "COURIER"),
        (11, None, None, "COURIER"),
        (None, 1, None, "PICK_UP"),
        (1, 0, True, "OWN_DELIVERY"),
        (1, 0, False, "VENDOR_DELIVERY"),
        (1, 0, None, None),
        (1, 2, True, None),
    )


def test_vertical_preserves_accents(spark):
    orders = create_source_df(
        spark, ORDERS, {"business_type": {"business_type_name": "Café"}}, {}
    )
    assert collect_tuples(orders.select(labels.vertical())) == [("CAFÉ",), (None,)]


def test_rider_stage(spark):
    rejected_at = datetime(2024, 7, 1)
    statuses = ["pending", "picked_up", "cancelled", "Pending", None]
    rows = [{"rider_status": status, "rejected_at": rejected_at} for status in statuses]
    df = create_source_df(spark, REJECTIONS, *rows, {"rider_status": "pending"})
    actual = [stage for (stage,) in collect_tuples(df.select(rejections.rider_stage()))]
    assert actual == ["a. pending", "h. picked_up", "l. cancelled", None, None, None]


def test_rejection_band(check):
    check(
        rejections.rejection_band(),
        "minutes_to_cancel bigint, cancel_moment_customer_facing string",
        (-2, None, "1. 00 to 05 min"),
        (4, None, "1. 00 to 05 min"),
        (5, None, "2. 05 to 10 min"),
        (59, None, "7. 50 to 60 min"),
        (60, None, "8. over 60 min"),
        (None, None, None),
        (None, "6-After dropoff", "9. delivered"),
    )


def test_band_is_not_masked_when_order_status_is_null(check):
    cases = [("REJECTED", "b", "b"), (None, "b", "b"), ("CONFIRMED", "b", None)]
    check(
        rejections.mask_band_if_not_rejected("band"),
        "order_status string, band string",
        *cases,
    )


def test_cancellation_type(check):
    self_service = "USER SELF MANAGED"
    agent = "CUSTOMER SERVICE"
    delivered = "6-After dropoff"
    check(
        rejections.cancellation_type(),
        """customer_request_cancel boolean, accionador_level2 string,
        vendor_accepted_before_reject boolean, cancel_moment_customer_facing string,
        rejected_pdt_state string""",
        (False, self_service, False, None, None, None),
        (None, self_service, False, None, None, None),
        (True, self_service, False, None, None, "self_cancel_bf_vendor_acceptance"),
        (True, self_service, True, delivered, None, "self_cancel_delivered"),
        (True, agent, True, "on the way", "3.Late", "cs_cancel_delay"),
        (True, "TIMER", True, "on the way", "early", "cs_cancel_af_vendor_acceptance"),
        (True, None, False, None, None, "other"),
        (True, agent, None, delivered, "3.Late", "other"),
        (True, agent, True, None, "3.Late", "other"),
        (True, agent, True, "on the way", None, "other"),
    )


def test_wilson_interval(spark):
    counts = create_df(spark, "hits long, trials long", [(0, 9), (9, 9), (81, 263)])
    bounds = scores.wilson_interval(col("hits"), col("trials"))
    no_hits, all_hits, some_hits = collect_tuples(counts.select(*bounds))
    assert (no_hits[0], all_hits[1]) == (0.0, 1.0)
    assert some_hits == pytest.approx((0.2553, 0.3662), abs=1e-4)


def test_words_normalizes_case_and_unicode(check):
    # These comments are synthetic test data.
    check(
        text.words("comment", shortest=3),
        "comment string",
        ("¡RÁPIDO y rápido!", ["rápido", "rápido"]),
        ("mal_todo10veces 👍\nfin", ["mal", "todo", "veces", "fin"]),
        ("ay " * 20_000 + "final", ["final"]),
        (None, []),
    )


def test_parse_selected_attributes(check):
    check(
        text.parse_selected_attributes(),
        "qneutral string",
        (" Speed ,wait time,,speed", ["speed", "wait time"]),
        ("a,\tb", ["a", "\tb"]),
        (" , ", []),
        (None, []),
    )
