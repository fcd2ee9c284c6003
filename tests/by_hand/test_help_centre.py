"""Tests for the help centre analyses against hand-computed results."""

from careloom import sources as S
from tests.rows import HOUR, JULY, MONDAY, contact, session_fact, reason, session, step
from tests.support import assert_rows_equal


def make_session_steps(session_id: str, *pages: str) -> list[dict]:
    """Build the steps of a session that opens a contact on its last page."""
    steps = [step(session_id, second, page) for second, page in enumerate(pages)]
    return [*steps, step(session_id, len(pages) - 1, pages[-1], "c")]


def test_self_service_excludes_sessions_with_contact_within_24_hours(run):
    sessions = [
        session("escalated", order_id="1", first_contact_id="x"),
        session("came back", order_id="1"),
        session("came too late", order_id="2"),
        session("placeholder", order_id="0"),
    ]
    starts = {"1": 24 * HOUR, "2": 24 * HOUR + 0.001, "0": 1}
    contacts = [
        contact(order_id, start, order_id=order_id)
        for order_id, start in starts.items()
    ]
    rates_df = run("self_service_rate", {S.SESSIONS: sessions, S.CONTACTS: contacts})
    assert_rows_equal(rates_df, [(JULY, "NULL", "NULL", 4, 1, 1, 0.5)])


def test_deflection_ignores_contacts_before_article_view(run):
    steps = [
        *make_session_steps("a", "article_1"),
        *make_session_steps("b", "home"),
        step("b", 1, "article_1", None),
    ]
    result_df = run("article_deflection", {S.STEPS: steps})
    assert_rows_equal(
        result_df, [("article_1", 2, 1, 0.5, 0.094529, 0.905471)], tolerance=1e-4
    )


def test_layout_escalation_effect_controls_for_contact_reason(run):
    visits = {"a": ("hard", "x"), "b": ("hard", None), "c": ("easy", None)}
    tables = {
        S.SESSIONS: [
            session(session_id, last_leaf_ccr=code, first_contact_id=contact_id)
            for session_id, (code, contact_id) in visits.items()
        ],
        S.SESSION_FACTS: [
            session_fact("a", "old"),
            session_fact("a", "old"),
            session_fact("b", "new"),
            session_fact("c", None),
        ],
    }
    assert_rows_equal(
        run("layout_escalation_effect", tables),
        [("old", 1, 1, 0.5, 2.0), ("new", 1, 0, 0.5, 0.0), (None, 1, 0, 0.0, None)],
    )


def test_each_funnel_stage_requires_previous_stage(run):
    steps = [
        *make_session_steps("whole", "home", "article_1", "chat_form"),
        *make_session_steps("form first", "home", "chat_form", "article_1"),
        *make_session_steps("no article", "home", "chat_form"),
        step("tied", 0, "home"),
        step("tied", 0, "chat_form", None),
        step("tied", 0, "article_2"),
        step("tied", -1, None),
    ]
    assert_rows_equal(
        run("help_centre_funnel", {S.STEPS: steps}),
        [(MONDAY, "home", 3, 2, 1, 1, 1 / 3), (MONDAY, "article_2", 1, 1, 1, 0, 0.0)],
    )


def test_transitions_include_reloads_and_exits(run):
    steps = [step("a", second, "home") for second in (0.9, 1.1, 5)] + [
        step("a", 5, "search")
    ]
    assert_rows_equal(
        run(
            "navigation_transitions", {S.STEPS: [*steps, *steps, step("b", 0, "home")]}
        ),
        [
            ("home", "home", 2, 1, 0.5, 2.5),
            ("home", "search", 1, 1, 0.25, 0.0),
            ("home", None, 1, 1, 0.25, None),
            ("search", None, 1, 1, 1.0, None),
        ],
    )


def test_paths_are_grouped_by_concatenated_string(run):
    steps = [
        *make_session_steps("1", "a", "a", "b"),
        *make_session_steps("2", "a > b"),
        *make_session_steps("3", "b", "a"),
        *make_session_steps("4", "a"),
    ]
    assert_rows_equal(
        run(
            "top_paths_to_contact",
            {S.STEPS: [*steps, step("4", 9, "afterwards")]},
            top=2,
        ),
        [(1, "a > b", 2, 0.5), (2, "a", 1, 0.25)],
    )


def test_tied_paths_with_long_common_prefix_sort_by_suffix(run):
    prefix = ["article_one", "article_two"] * 60
    steps = [
        row for suffix in "dbca" for row in make_session_steps(suffix, *prefix, suffix)
    ]
    assert_rows_equal(
        run("top_paths_to_contact", {S.STEPS: steps}, top=2),
        [
            (1, " > ".join([*prefix, "a"]), 1, 0.25),
            (2, " > ".join([*prefix, "b"]), 1, 0.25),
        ],
    )


def test_retyping_compares_with_first_step_referencing_contact(run):
    tables = {
        S.CONTACTS: [
            contact(contact_id, contact_reason_l3="Refund") for contact_id in "abc"
        ],
        S.STEPS: [
            step("s", 0, "first", "a", None, contact_reason_level_3="late"),
            step("s", 1, "second", "a", "b", contact_reason_level_3="unlisted"),
        ],
        S.REASONS: [reason("late", "", "", "Delay"), reason("late", "", "", None)],
    }
    assert_rows_equal(
        run("contact_retyping", tables),
        [
            ("a", "s", "first", "Delay", "Refund", 1),
            ("b", "s", "second", None, "Refund", 0),
            ("c", None, None, None, "Refund", 0),
        ],
    )


def test_retyping_matrix_excludes_unknown_codes(run):
    visits = [
        ("1", "late", "a"),
        ("2", "late", "a"),
        ("3", "late", "b"),
        ("4", "unlisted", "a"),
    ]
    tables = {
        S.SESSIONS: [
            session(n, last_leaf_ccr=code, first_contact_id=c) for n, code, c in visits
        ],
        S.CONTACTS: [contact("a", contact_reason_l2="Delay"), contact("b")],
        S.REASONS: [
            reason("late", "", "Delay"),
            reason("unlisted", "", "Pay", category="Rider"),
        ],
    }
    assert_rows_equal(
        run("reason_retyping_matrix", tables),
        [("Delay", "Delay", 1, 0.5, False), ("Delay", "NULL", 1, 0.5, True)],
    )
