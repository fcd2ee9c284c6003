"""Tests for the CSAT analyses against hand-computed results. Survey comments are synthetic."""

from careloom import sources as S
from tests.rows import JULY, contact, session_fact, reason, response, session, verdict
from tests.support import assert_rows_equal


def test_confidence_intervals_reach_exactly_zero_and_one(run):
    responses = [response("a", score, global_ccr_code="late") for score in (1, 4)]
    responses += [response("b", 3), response("unscored", 6), response(None, 5)]
    tables = {S.RESPONSES: responses, S.REASONS: [reason("late", "Order", None)] * 2}
    assert_rows_equal(
        run("csat_by_reason", tables),
        [
            (JULY, "After Contact", "Order", "NULL", 1, 1, 1.0, 1 / 4.8416, 1.0),
            (JULY, "After Contact", "NULL", "NULL", 1, 0, 0.0, 0.0, 3.8416 / 4.8416),
        ],
    )


def test_wait_time_buckets_include_upper_bound(run):
    wait_times = {"a": 30, "b": 31, "c": 601, "d": -1}
    tables = {
        S.RESPONSES: [response(n, 5 if n == "a" else 2, session_id=n) for n in "abcde"],
        S.SESSIONS: [
            session(n, first_contact_id=n, stakeholder="Rider") for n in "abcde"
        ],
        S.CONTACTS: [
            contact(contact_id, first_reply_time_secs=secs)
            for contact_id, secs in wait_times.items()
        ],
        S.VERDICTS: [verdict("a", 1), verdict("a", 0, days=1), verdict("b", None)],
    }
    assert_rows_equal(
        run("csat_by_wait", tables),
        [
            ("up_to_30s", True, 1, 1, 1.0),
            ("up_to_2m", False, 1, 0, 0.0),
            ("over_10m", None, 1, 0, 0.0),
            ("unknown", None, 1, 0, 0.0),
        ],
    )


def test_layout_response_rate_counts_only_self_service_surveys(run):
    tables = {
        S.SESSIONS: [session(session_id) for session_id in "abc"],
        S.SESSION_FACTS: [
            session_fact("a", "x"),
            session_fact("b", "x"),
            session_fact("b"),
            session_fact("c", "x", 0),
            session_fact("z"),
        ],
        S.RESPONSES: [
            response("1", 4, session_id="a", survey_type="Self Service"),
            response("2", 6, session_id="b", survey_type="Self Service"),
            response("3", 5, session_id="b"),
        ],
    }
    assert_rows_equal(
        run("survey_response_by_layout", tables),
        [(JULY, "x", 2, 1, 1, 0.5, 1.0), (JULY, None, 1, 0, 0, 0.0, None)],
    )


def test_attributes_rank_by_negative_responses(run):
    answers = [("a", 3, " Slow,,slow , cold"), ("b", 4, "slow,kind")]
    answers += [("c", 5, "kind"), ("d", 1, None)]
    responses = [
        response(response_id, score, qneutral=attrs)
        for response_id, score, attrs in answers
    ]
    assert_rows_equal(
        run("csat_attribute_ranking", {S.RESPONSES: responses}).drop(
            "month", "survey_type"
        ),
        [("slow", 2, 1, 0.5, 1), ("cold", 1, 1, 0.25, 2), ("kind", 2, 0, 0.5, 3)],
    )


def test_attribute_baskets_group_rows_by_response_and_sentiment(run):
    answers = [("1", 1, "a"), ("1", 3, "B"), ("1", 5, "c")]
    answers += [("2", 2, "b,a"), ("3", 2, "c"), ("4", 2, "")]
    responses = [
        response(response_id, score, qneutral=attrs)
        for response_id, score, attrs in answers
    ]
    pairs_df = run("csat_attribute_pairs", {S.RESPONSES: responses})
    assert_rows_equal(pairs_df, [("negative", "a", "b", 2, 2, 2, 1.5)])


def test_comment_terms_require_five_responses_after_normalization(run):
    comments = ["fría", "FRÍA!", "fri\u0301a fría", "ya fría", "muy-fría", "fria", "ok"]
    responses = [
        response(str(n), 1 if n < 2 else 5, qcomment=c) for n, c in enumerate(comments)
    ]
    assert_rows_equal(
        run("csat_comment_terms", {S.RESPONSES: responses}), [("fría", 5, 2, 0.4, 1.2)]
    )
