"""Test jobs whose exact results are hard to express in SQL against brute-force implementations."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import lit

from careloom.contacts.cases import care_cases
from careloom.contacts.staffing import agent_staffing_plan, min_required_agents
from careloom.definitions import load_sql_definition
from careloom.help_centre.navigation import (
    page_escalation_probability,
    top_paths_to_contact,
)
from careloom.models.attribute_effects import csat_attribute_drivers
from careloom.satisfaction.scores import csat_response_weighting
from careloom.sources import CONTACTS, RESPONSES, SESSIONS, STEPS
from tests.brute_force import groups_linked_by
from tests.support import assert_rows_equal, query, create_df, source_rows, write_tables


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_customer_rows(source_dir: str, source) -> list[dict]:
    return [
        row
        for row in source_rows(source_dir, source)
        if row["stakeholder"] == "Customer"
    ]


def test_care_cases_match_connected_components(spark, source_dir):
    contacts, sessions, steps = (
        read_customer_rows(source_dir, s) for s in (CONTACTS, SESSIONS, STEPS)
    )
    contact_nodes = {("contact", row["contact_id"]) for row in contacts}
    edges = [(contact, contact) for contact in contact_nodes]
    edges += [
        (("contact", row["contact_id"]), ("order", row["order_id"])) for row in contacts
    ]
    for row in sessions:
        for node in (("order", row["order_id"]), ("contact", row["first_contact_id"])):
            edges.append((("session", row["session_id"]), node))
    for row in steps:
        for entry in filter(None, row["contacts_created"] or []):
            edges.append(
                (("session", row["session_id"]), ("contact", entry["contact_id"]))
            )

    def is_valid_node(kind: str, key: str | None) -> bool:
        return (
            key not in (None, "", "0")
            if kind == "order"
            else (kind, key) in contact_nodes
        )

    expected = []
    for case in groups_linked_by(edge for edge in edges if is_valid_node(*edge[1])):
        counts = Counter(kind for kind, _ in case)
        members = [key for kind, key in case if kind == "contact"]
        for key in members:
            expected.append(
                (key, min(members), len(members), counts["session"], counts["order"])
            )
    assert_rows_equal(care_cases(spark, source_dir), expected)


def test_page_escalation_matches_fixed_point_iteration(spark, source_dir):
    paths = defaultdict(list)
    sql = f"SELECT session_id, page_id, opens_contact FROM ({load_sql_definition('page_views')})"
    for session, page, opens_contact in query(source_dir, f"{sql} ORDER BY step"):
        if "<contact>" not in paths[session]:
            paths[session] += [page, "<contact>"] if opens_contact else [page]
    transitions = defaultdict(Counter)
    for path in paths.values():
        for page, next_state in zip(path, [*path[1:], "<exit>"]):
            transitions[page][next_state] += 1
    del transitions["<contact>"]

    def weighted_mean(values: dict, page: str) -> float:
        counts = transitions[page]
        return (
            sum(values.get(state, 0) * n for state, n in counts.items())
            / counts.total()
        )

    probs, lengths = {}, {}
    for _ in range(1000):
        probs = {
            page: weighted_mean({**probs, "<contact>": 1}, page) for page in transitions
        }
        lengths = {page: 1 + weighted_mean(lengths, page) for page in transitions}
    expected = [
        (page, counts.total(), probs[page], lengths[page])
        for page, counts in transitions.items()
    ]
    assert_rows_equal(page_escalation_probability(spark, source_dir), expected)


def test_top_paths_are_independent_of_read_factor(spark, small_dir, monkeypatch):
    monkeypatch.setattr("careloom.help_centre.navigation.PATH_READ_FACTOR", 3)
    expected = query(small_dir, load_sql_definition("top_paths_to_contact"))
    assert_rows_equal(top_paths_to_contact(spark, small_dir), expected)


def test_response_weighting_matches_in_memory_raking(spark, source_dir):
    sessions = query(
        source_dir,
        f"""SELECT country_name, device_type, session_segmentation_l1, (
            SELECT bool_or(csat > 3) FROM ({load_sql_definition("scored_responses")}) AS given
            WHERE given.session_id = visit.session_id)
        FROM ({load_sql_definition("customer_sessions")}) AS visit""",
    )
    respondents = [row for row in sessions if row[3] is not None]
    observed_levels = [{row[dim] for row in respondents} for dim in range(3)]
    population = [
        row for row in sessions if all(row[d] in observed_levels[d] for d in range(3))
    ]
    weights = {row[:3]: 1.0 for row in respondents}
    for dim in [0, 1, 2] * 20:
        targets, weighted_totals = Counter(row[dim] for row in population), Counter()
        for row in respondents:
            weighted_totals[row[dim]] += weights[row[:3]]
        weights = {
            c: w * targets[c[dim]] / weighted_totals[c[dim]] for c, w in weights.items()
        }
    counts = Counter(row[:3] for row in respondents)
    positives = Counter(row[:3] for row in respondents if row[3])
    expected = [
        (*c, counts[c], positives[c], w, w * positives[c]) for c, w in weights.items()
    ]
    assert_rows_equal(csat_response_weighting(spark, source_dir), expected)


def test_attribute_effects_match_newtons_method(spark, source_dir):
    observations = query(
        source_dir,
        f"""SELECT flatten(list(attributes)), bool_or(csat > 3)
        FROM ({load_sql_definition("scored_responses")}) GROUP BY response_id""",
    )
    names = sorted({name for selected, _ in observations for name in selected})
    x = np.array(
        [[1.0, *(name in selected for name in names)] for selected, _ in observations]
    )
    y = np.array([positive for _, positive in observations])
    penalty = np.diag([0.0] + [1.0] * len(names))
    beta = np.zeros(len(names) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ beta
        )
    expected = zip(names, map(int, x.sum(axis=0)[1:]), np.exp(beta[1:]).tolist())
    assert_rows_equal(
        csat_attribute_drivers(spark, source_dir), list(expected), tolerance=1e-6
    )


def test_attributes_have_no_effect_when_all_responses_are_positive(spark, tmp_path):
    rows = [
        {"response_id": r, "stakeholder": "Customer", "csat": 5, "qneutral": r}
        for r in "ab"
    ]
    effects = csat_attribute_drivers(spark, write_tables(tmp_path, {RESPONSES: rows}))
    assert_rows_equal(effects, [("a", 1, 1.0), ("b", 1, 1.0)])


def brute_force_erlang_staffing(
    load: float, wait_ratio: float, target: float
) -> tuple[int, float]:
    """Return the minimum agent count that meets `target`, and the resulting service level.

    Runs a linear search with the textbook Erlang C formula, using Decimal to avoid overflow.
    """
    agents, term, total = 0, Decimal(1), Decimal(0)
    while True:
        agents, total = agents + 1, total + term
        term *= Decimal(load) / agents
        if agents > load:
            queueing = term * agents / Decimal(agents - load)
            service_level = 1 - float(queueing / (total + queueing)) * math.exp(
                (load - agents) * wait_ratio
            )
            if service_level >= target:
                return agents, service_level


@pytest.mark.parametrize("patience, target", [(0.1, 0.8), (0.0, 0.999999)])
def test_min_required_agents_matches_erlang_c_across_loads(spark, patience, target):
    loads = [1e-6, 0.4, 1.0, 10.0, 333.3, 60_000.5]
    df = create_df(spark, "load double", [(load,) for load in loads])
    actual = df.withColumn("team", min_required_agents("load", lit(patience), target))
    expected = [
        (load, *brute_force_erlang_staffing(load, patience, target)) for load in loads
    ]
    assert_rows_equal(actual.select("load", "team.*"), expected)


def test_staffing_averages_over_all_matching_weekdays_in_window(spark, tmp_path):
    def make_contact(
        contact_id: str, day: int, secs: int | None, entity: str = "MK_XA"
    ) -> dict:
        return {
            "contact_id": contact_id,
            "creation_timestamp": datetime(2024, 7, day, 9)
            + timedelta(seconds=len(contact_id)),
            "handling_time_secs": secs,
            "global_entity_id": entity,
            "stakeholder": "Customer",
            "contact_resolution_skill": "general",
        }

    rows = [make_contact(f"c{i}", 3, 180) for i in range(398)] * 2
    rows += [
        make_contact("unmeasured", 10, -1),
        make_contact("open", 10, None),
        make_contact("thursday", 4, 180),
    ]
    rows += [
        make_contact("outside", 11, 9999),
        make_contact("never timed", 3, None, "MK_XB"),
    ]
    input_dir = write_tables(tmp_path, {CONTACTS: rows})
    assert_rows_equal(
        agent_staffing_plan(
            spark, input_dir, date(2024, 7, 3), date(2024, 7, 10), answer_secs=18
        ),
        [
            (
                "XA",
                2,
                9,
                200.0,
                180.0,
                10.0,
                *brute_force_erlang_staffing(10, 0.1, 0.8),
            ),
            (
                "XA",
                3,
                9,
                1.0,
                180.0,
                0.05,
                *brute_force_erlang_staffing(0.05, 0.1, 0.8),
            ),
        ],
    )
