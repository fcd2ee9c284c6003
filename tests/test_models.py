"""Test model accuracy on holdout data and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest

from careloom.definitions import load_sql_definition
from careloom.models.handling_time import handling_time_estimate
from careloom.models.order_rejection import order_rejection_risk
from careloom.models.partner_segments import partner_failure_segments
from careloom.models.reason_suggestion import contact_reason_suggestion
from careloom.models.sentiment import comment_sentiment
from careloom.models.session_escalation import session_escalation_risk
from careloom.models.store import get_current_version_path, new_version
from careloom.models.topics import comment_topics
from careloom.models.volume_forecast import contact_volume_forecast
from careloom.sources import CONTACTS, LEGS, ORDERS, REJECTIONS, RESPONSES, SESSIONS
from tests.awkward import generate_edge_case_tables
from tests.brute_force import area_under_roc
from tests.rows import contact, failed, date_at, rejection, response
from tests.support import (
    assert_rows_equal,
    query,
    collect_dicts,
    collect_tuples,
    write_tables,
)

CARE_CONTACTS = f"({load_sql_definition('care_contacts')})"


def test_rejection_risk_ranks_holdout_orders_and_saves_model(
    spark, medium_dir, tmp_path
):
    rows = collect_tuples(order_rejection_risk(spark, medium_dir, tmp_path))
    ids, labels, risks = zip(*rows)
    holdout_sql = (
        "SELECT DISTINCT order_id FROM fact_orders WHERE registered_at >= '2025-01-01'"
    )
    assert_rows_equal([(order_id,) for order_id in ids], query(medium_dir, holdout_sql))
    assert area_under_roc(labels, risks) > 0.69
    assert fmean(risks) == pytest.approx(fmean(labels), abs=0.01)

    rescored = order_rejection_risk(
        spark, medium_dir, tmp_path, date(2024, 1, 1), train=False
    )
    assert set(rows) < set(collect_tuples(rescored))


def test_escalation_risk_ranks_holdout_sessions_and_saves_model(
    spark, medium_dir, tmp_path
):
    rows = collect_tuples(session_escalation_risk(spark, medium_dir, tmp_path))
    _, labels, risks = zip(*rows)
    assert area_under_roc(labels, risks) > 0.75
    assert fmean(risks) == pytest.approx(fmean(labels), abs=0.03)

    rescored = session_escalation_risk(
        spark, medium_dir, tmp_path, date(2024, 1, 1), train=False
    )
    assert set(rows) < set(collect_tuples(rescored))


def test_partially_saved_model_does_not_become_current_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_current_version_path(spark, tmp_path)
    with new_version(spark, tmp_path) as committed_path:
        pass
    with pytest.raises(OSError), new_version(spark, tmp_path):
        raise OSError
    assert get_current_version_path(spark, tmp_path) == committed_path


def test_sentiment_ranks_holdout_comments(spark, medium_dir):
    rows = [
        row
        for row in collect_tuples(comment_sentiment(spark, medium_dir))
        if row[2] is not None
    ]
    _, _, labels, scores = zip(*rows)
    assert area_under_roc(labels, scores) > 0.88


def test_handling_time_beats_median_baseline(spark, medium_dir):
    [(median,)] = query(
        medium_dir,
        f"""SELECT median(handling_time_secs) FROM {CARE_CONTACTS}
        WHERE created_date < '2025-01-01' AND handling_time_secs >= 0""",
    )
    rows = collect_tuples(handling_time_estimate(spark, medium_dir).dropna())
    error = sum(abs(actual - predicted) for _, actual, predicted in rows)
    assert error < 0.87 * sum(abs(actual - median) for _, actual, _ in rows)


def test_forecast_beats_recent_mean_baseline(spark, large_dir):
    baseline_sql = f"""SELECT country_name, count(*) / 28 FROM {CARE_CONTACTS}
        WHERE created_date BETWEEN '2024-12-30' AND '2025-01-26' GROUP BY 1"""
    means = dict(query(large_dir, baseline_sql))
    rows = collect_tuples(contact_volume_forecast(spark, large_dir))
    assert set(Counter(row[0] for row in rows).values()) == {28}
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert error < 0.93 * sum(abs(row[2] - means.get(row[0], 0)) for row in rows)


LEAKAGE_CASES = {
    order_rejection_risk: (ORDERS, "registered_at", {"order_status": "REJECTED"}),
    session_escalation_risk: (
        SESSIONS,
        "created_at",
        {
            "first_contact_id": "c1",
            "last_order_status": "z",
            "session_experience_l1": "z",
        },
    ),
    comment_sentiment: (RESPONSES, "created_date", {"csat": 1}),
    handling_time_estimate: (
        CONTACTS,
        "created_date",
        {
            "handling_time_secs": 9999,
            "first_reply_time_secs": 9999,
            "resolution_timestamp": None,
        },
    ),
    contact_volume_forecast: (CONTACTS, "created_date", {"stakeholder": "Rider"}),
}


@pytest.mark.parametrize("job", LEAKAGE_CASES, ids=lambda job: job.__name__)
def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path, job):
    source, date_col, overrides = LEAKAGE_CASES[job]
    tables = generate_edge_case_tables(seed=1)
    tables[source] = [
        row | overrides if str(row[date_col]) >= "2025-01-27" else row
        for row in tables[source]
    ]
    before, after = (
        collect_tuples(job(spark, d))
        for d in (awkward_dir, write_tables(tmp_path, tables))
    )
    assert {row[:-1] for row in before} != {row[:-1] for row in after}
    assert all(0 <= row[-1] < float("inf") for row in before)
    assert_rows_equal(
        *([(*row[:-2], row[-1]) for row in rows] for rows in (before, after)), 1e-12
    )


def failure_profiles(source_dir: str) -> dict[int, np.ndarray]:
    rejections = query(
        source_dir,
        f"""SELECT DISTINCT restaurant_id, reject_reason, order_number
        FROM fact_orders JOIN ({load_sql_definition("numbered_rejections")})
            ON order_number = fact_orders.order_id
        WHERE order_status = 'REJECTED' AND restaurant_id NOTNULL AND reject_reason NOTNULL""",
    )
    counts = defaultdict(Counter)
    for partner, reason, _ in rejections:
        counts[partner][reason] += 1
    reasons = {reason for _, reason, _ in rejections}
    return {
        partner: np.array([reason_counts[reason] for reason in reasons])
        / reason_counts.total()
        for partner, reason_counts in counts.items()
        if reason_counts.total() >= 5
    }


def test_partner_segments_are_compact_and_independent_of_partitioning(
    spark, medium_dir, tmp_path
):
    profiles = failure_profiles(medium_dir)
    rows = collect_tuples(partner_failure_segments(spark, medium_dir))
    partners, _, segments, distances = map(np.array, zip(*rows))
    assert sorted(partners) == sorted(profiles)
    points = np.array([profiles[partner] for partner in partners])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (centroid_distances.argmin(axis=1) == segments).all()
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert (distances**2).sum() < 0.5 * ((points - points.mean(axis=0)) ** 2).sum()

    for source in (ORDERS, REJECTIONS):
        source.read(spark, medium_dir).repartition(5).write.parquet(
            source.path(tmp_path)
        )
    assert_rows_equal(partner_failure_segments(spark, str(tmp_path)), rows)


@pytest.mark.parametrize("profiles", [1, 2, 4])
def test_few_distinct_profiles_get_separate_segments(spark, tmp_path, profiles):
    orders = [
        {"order_id": i, "restaurant_id": i // 5, "order_status": "REJECTED"}
        for i in range(500)
    ]
    rejections = [
        {"order_id": str(i), "reject_reason": f"reason {min(i // 5, profiles - 1)}"}
        for i in range(500)
    ]
    input_dir = write_tables(tmp_path, {ORDERS: orders, REJECTIONS: rejections})
    rows = collect_dicts(partner_failure_segments(spark, input_dir))
    assert {row["segment"] for row in rows} == set(range(profiles))
    assert {row["distance"] for row in rows} == {0.0}


def test_partner_segments_distinguish_high_cardinality_reasons(spark, tmp_path):
    reasons = [f"reason {i}" for i in range(600)]
    tables = {
        ORDERS: [failed(i, restaurant_id=i // 150) for i in range(1200)],
        REJECTIONS: [
            rejection(str(i), reject_reason=reason)
            for i, reason in enumerate(reasons * 2)
        ],
    }
    rows = collect_dicts(
        partner_failure_segments(spark, write_tables(tmp_path, tables))
    )
    assert len({(row["restaurant_id"] % 4, row["segment"]) for row in rows}) == 4
    assert {row["segment"] for row in rows} == {0, 1, 2, 3}
    assert max(row["distance"] for row in rows) < 1e-6


def test_old_volume_spike_still_affects_forecast(spark, tmp_path):
    baseline = [contact(str(day), created_date=date_at(day)) for day in range(7 * 40)]
    spike = [contact(f"rush {i}", created_date=date_at(8)) for i in range(50)]
    totals = [
        sum(
            row[3]
            for row in collect_tuples(
                contact_volume_forecast(spark, input_dir, date_at(7 * 40))
            )
        )
        for input_dir in (
            write_tables(tmp_path, {CONTACTS: rows})
            for rows in (baseline, baseline + spike)
        )
    ]
    assert totals[0] == pytest.approx(28) and totals[1] != pytest.approx(28)


def test_reason_suggestion_meets_accuracy_threshold_and_saves_model(
    spark, medium_dir, tmp_path
):
    reason_cols = ", ".join(f"contact_reason_l{level}" for level in (1, 2, 3))
    contacts = query(
        medium_dir, f"SELECT contact_id, {reason_cols} FROM {CARE_CONTACTS}"
    )
    ground_truth = {contact_id: tuple(reasons) for contact_id, *reasons in contacts}
    rows = collect_tuples(contact_reason_suggestion(spark, medium_dir, tmp_path))
    labelled = [row for row in rows if row[1]]
    accuracy = fmean(ground_truth[row[0]] == row[2:5] for row in labelled)
    assert accuracy > 0.42
    assert fmean(row[5] for row in labelled) == pytest.approx(accuracy, abs=0.08)

    rescored = contact_reason_suggestion(
        spark, medium_dir, tmp_path, date(2024, 1, 1), train=False
    )
    assert set(rows) < set(collect_tuples(rescored))


def test_reason_suggestion_handles_single_class_and_empty_training_set(spark, tmp_path):
    reasons = {f"contact_reason_l{level}": "x" for level in (1, 2, 3)}
    input_dir = write_tables(
        tmp_path, {CONTACTS: [contact("a", **reasons), contact("b")]}
    )
    assert_rows_equal(
        contact_reason_suggestion(spark, input_dir), [("b", False, "x", "x", "x", 1.0)]
    )
    untrained_result = contact_reason_suggestion(spark, input_dir, cutoff=date_at(0))
    assert_rows_equal(
        untrained_result, [("a", True, *[None] * 4), ("b", False, *[None] * 4)]
    )


def test_topics_allow_single_term_and_count_every_comment(spark, tmp_path):
    # These comments are synthetic test data.
    texts = ["Estafa"] * 100 + ["comida fría", "Hola, gracias", "👍"]
    responses = [
        response(None, 1, qcomment=t, session_id=str(n)) for n, t in enumerate(texts)
    ]
    actual = comment_topics(spark, write_tables(tmp_path, {RESPONSES: responses * 2}))
    expected = [("estafa", 100), ("comida, fría", 1), ("no theme", 2)]
    assert_rows_equal(actual.select("terms", "comments"), expected)


def test_small_corpus_gets_one_topic_per_comment(spark, tmp_path):
    # These comments are synthetic test data.
    texts = ["comida fría", "repartidor amable", "cupón vencido"]
    base_row = {"stakeholder": "Customer", "created_date": date(2024, 7, 1)}
    input_dir = write_tables(
        tmp_path, {RESPONSES: [base_row | {"qcomment": text} for text in texts]}
    )
    assert sorted(
        row["example"] for row in collect_dicts(comment_topics(spark, input_dir))
    ) == sorted(texts)


def test_topics_separate_themes_and_detect_emerging_topic(spark, tmp_path):
    # These comments are synthetic test data. The last theme first appears in the fourth week.
    themes = [
        "la comida llegó fría",
        "el repartidor fue amable",
        "el cupón figura vencido",
    ]
    rng, start = random.Random(5), date(2024, 7, 1)
    responses, legs = [], []
    for i in range(400):
        day = start + timedelta(weeks=i % 4)
        theme = rng.choice(themes if i % 4 == 3 else themes[:2])
        text = f"Hola. {rng.choice([theme, theme.upper(), theme + ' ayer'])}, gracias"
        responses.append(
            {"response_id": f"r{i}", "created_date": day, "qcomment": text}
        )
        legs.append(
            {"contact_id": f"c{i}", "created_date_mvd": day, "sat_comment": text}
        )
    tables = {
        RESPONSES: [row | {"stakeholder": "Customer"} for row in responses * 2],
        LEGS: [row | {"service": "Customer"} for row in legs],
    }
    rows = collect_dicts(
        comment_topics(spark, write_tables(tmp_path, tables), topics=3)
    )
    assert {row["example"] for row in rows} == set(themes)
    assert sum(row["comments"] for row in rows) == 800
    assert sum(row["share"] for row in rows) == pytest.approx(4)
    emerging_topic = max(rows, key=lambda row: row["lift"])
    assert (emerging_topic["week"], emerging_topic["example"]) == (
        date(2024, 7, 22),
        themes[2],
    )
    assert emerging_topic["lift"] == pytest.approx(4)
