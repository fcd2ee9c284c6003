"""Test DataFrame operators against brute-force implementations on small random datasets."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from careloom.operators import absorption
from careloom.operators.absorption import compute_expected_totals
from careloom.operators.bloom import KeyFilter
from careloom.operators.components import connected_components
from careloom.operators.copies import (
    MAX_LOCAL_COPIES,
    COPIES_PER_BATCH,
    count_copies,
    multiply_copy_counts,
    explode_copies,
)
from careloom.operators.counting import count_integer_ids, count_distinct_by_condition
from careloom.operators.intervals import (
    FEW_INTERVALS,
    aggregate_covering_intervals,
    points_in_intervals,
)
from careloom.operators.joins import null_safe_join, skew_safe_join
from careloom.operators.quantiles import duration_summary
from careloom.operators.raking import rake
from careloom.operators.ranking import earliest_per_key, latest_per_key, with_row_index
from careloom.operators.timelines import (
    aggregate_as_of,
    with_followed_flag,
    with_next_event,
)
from tests.brute_force import groups_linked_by
from tests.support import assert_rows_equal, settings, create_df, collect_tuples


@pytest.fixture
def dice():
    return random.Random(7)


def generate_keyed_timestamps(rng, count: int) -> list[tuple[str, datetime]]:
    """Generate (key, timestamp) pairs on a coarse grid so ties and bucket boundaries are common."""
    start = datetime(2024, 9, 7, 20)
    return [
        (rng.choice("aaabc"), start + timedelta(minutes=20 * rng.randrange(60)))
        for _ in range(count)
    ]


def test_latest_and_earliest_break_ties_by_column_order_with_nulls_lowest(spark):
    rows = [
        ("k", "z", 1, 9),
        ("k", None, 2, 9),
        ("k", "a", 2, None),
        ("k", "q", None, 0),
    ]
    df = create_df(spark, "key string, label string, at int, rest int", rows)
    assert collect_tuples(latest_per_key(df, "key", "at")) == [("k", "a", 2, None)]
    assert collect_tuples(earliest_per_key(df, "key", "at", keep=["label"])) == [
        ("k", "q")
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_safe_join_matches_regular_join(spark, dice, how):
    rows = [(dice.choice([1, 1, 1, 2, 3, None]), i) for i in range(40)]
    left = create_df(spark, "key int, id int", rows)
    right = create_df(
        spark, "key int, label string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert_rows_equal(
        skew_safe_join(left, right, "key", how, "id"),
        collect_tuples(left.join(right, "key", how)),
    )


def test_skew_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_safe_join(
            create_df(spark, "key int", []), create_df(spark, "key long", []), "key"
        )


def test_null_safe_join_matches_null_keys(spark):
    left = create_df(spark, "g string, a int", [(None, 1), ("x", 2)])
    right = create_df(spark, "g string, b int", [(None, 3), ("y", 4)])
    assert_rows_equal(
        null_safe_join(left, right, ["g"], "left"), [(None, 1, 3), ("x", 2, None)]
    )


def test_join_with_copy_counts_matches_regular_join(spark):
    left = create_df(spark, "key int, a string", [(1, "x")] * 7 + [(2, "y")] * 2)
    right = create_df(spark, "key int, b string", [(1, "p")] * 3 + [(1, "q")])
    joined = count_copies(left).join(count_copies(right, "matches"), "key", "left")
    exploded = explode_copies(multiply_copy_counts(joined, "matches"))
    assert_rows_equal(exploded, collect_tuples(left.join(right, "key", "left")))


def test_explode_copies_is_exact_at_batch_boundaries(spark):
    limits = (1, MAX_LOCAL_COPIES, MAX_LOCAL_COPIES + COPIES_PER_BATCH)
    rows = [(limit + offset,) * 2 for limit in limits for offset in (0, 1)]
    exploded = explode_copies(create_df(spark, "id long, copies long", rows))
    assert_rows_equal(exploded.groupBy("id").count(), rows)


def test_count_integer_ids_returns_exact_distinct_counts(spark, dice):
    id_pool = [*range(-130, 130), -(2**63), 2**63 - 1, 2**32, 2**32 + 64]
    rows = [(dice.choice(["a", "b", None]), dice.choice(id_pool)) for _ in range(3000)]
    actual = count_integer_ids(create_df(spark, "g string, id long", rows), "id", "g")
    assert_rows_equal(actual, list(Counter(group for group, _ in set(rows)).items()))


def test_distinct_counts_skip_null_ids_but_keep_their_group(spark):
    rows = [("a", "r1", 5), ("a", "r1", 1), ("a", "r2", None), ("b", None, 5)]
    df = create_df(spark, "g string, id string, score int", rows)
    conditions = {"high": col("score") > 3, "any": lit(True)}
    assert_rows_equal(
        count_distinct_by_condition(df, ["g"], "id", conditions),
        [("a", 1, 2), ("b", 0, 0)],
    )


def test_quantiles_are_exact(spark, dice):
    values = {
        size: [dice.randrange(30) ** 2 for _ in range(size)] for size in (1, 2, 11, 500)
    }
    rows = [(size, value) for size in values for value in [*values[size], None]]
    df = create_df(spark, "g int, secs long", rows)
    actual = duration_summary(
        df, ["g"], "secs", {"p50": 0.5, "p99": 0.99}, {"quick": 100}
    )
    expected = [
        (
            size,
            size + 1,
            size,
            float(np.mean(v)),
            max(v),
            *np.quantile(v, [0.5, 0.99]).tolist(),
        )
        + (sum(value <= 100 for value in v),)
        for size, v in values.items()
    ]
    assert_rows_equal(actual, expected)


def test_next_event_is_found_across_time_buckets(spark, dice):
    rows = sorted(
        {(*event, dice.choice("xy")) for event in generate_keyed_timestamps(dice, 120)}
    )
    df = create_df(spark, "key string, at timestamp_ntz, page string", rows)
    expected = [
        (*row, *(next_row[1:] if next_row and next_row[0] == row[0] else (None, None)))
        for row, next_row in zip(rows, [*rows[1:], None])
    ]
    with_next_df = with_next_event(df, "key", "at", "page")
    actual = with_next_df.select("key", "at", "page", "next.*").toDF(*"abcde")
    assert_rows_equal(actual, expected)


def test_aggregate_as_of_includes_events_at_or_before_probe_time(spark, dice):
    probes = [*generate_keyed_timestamps(dice, 60), ("never", datetime(2024, 9, 9))]
    events = [
        (*event, 1, dice.randrange(999))
        for event in generate_keyed_timestamps(dice, 60)
    ]
    actual = aggregate_as_of(
        create_df(spark, "key string, at timestamp_ntz", probes),
        create_df(spark, "key string, at timestamp_ntz, n int, size int", events),
        "key",
        "at",
        {"n": F.sum, "size": F.max},
    )
    expected = []
    for key, ts in probes:
        sizes = [size for k, event_ts, _, size in events if k == key and event_ts <= ts]
        expected.append((key, ts, len(sizes) or None, max(sizes, default=None)))
    assert_rows_equal(actual, expected)


def test_followed_flag_uses_inclusive_window_bounds(spark, dice):
    probes = generate_keyed_timestamps(dice, 150)
    events = generate_keyed_timestamps(dice, 25)
    window = timedelta(hours=1)
    dfs = [
        create_df(spark, "key string, at timestamp_ntz", r) for r in (probes, events)
    ]
    expected = [
        (
            key,
            ts,
            any(k == key and ts <= event_ts <= ts + window for k, event_ts in events),
        )
        for key, ts in probes
    ]
    assert_rows_equal(with_followed_flag(*dfs, "key", "at", window), expected)


def test_range_join_and_aggregation_handle_sparse_and_hot_keys(spark, dice):
    sizes = {"none": 0, "quiet": FEW_INTERVALS, "crowded": 12 * FEW_INTERVALS}
    points = [(key, at) for key in sizes for at in [*range(0, 140), 2**39]]
    intervals = [
        (
            key,
            first,
            first + dice.choice([-1, 0, 1, 2, 7, 8, 31, 64, 2**40]),
            1,
            interval_id,
        )
        for key, size in sizes.items()
        for interval_id, first in enumerate(dice.choices(range(130), k=size))
    ]
    dfs = (
        create_df(spark, "key string, at long", points),
        create_df(spark, "key string, first long, last long, n int, id int", intervals),
    )
    matches = {
        (key, at): [
            id
            for k, first, last, _, id in intervals
            if k == key and first <= at <= last
        ]
        for key, at in points
    }
    assert_rows_equal(
        points_in_intervals(*dfs, "key").select("key", "at", "id"),
        [(*point, id) for point, ids in matches.items() for id in ids],
    )
    assert_rows_equal(
        aggregate_covering_intervals(*dfs, "key", {"n": F.sum, "id": F.max}),
        [
            (*point, len(ids) or None, max(ids, default=None))
            for point, ids in matches.items()
        ],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, dice):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(3000)]
    edges += [("hub", f"spoke{n}") for n in range(500)]
    edges += [
        (f"n{dice.randrange(400)}", f"m{dice.randrange(400)}") for _ in range(350)
    ]
    edges_df = create_df(
        spark, "a string, b string", [*edges, *edges[:9], ("loop", "loop")]
    )
    members = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(edges_df.repartition(5))
    ):
        members[component].add(node)
    assert all(component in nodes for component, nodes in members.items())
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, groups_linked_by(edges))
    )


def test_expected_totals_converge_quickly_on_large_chain_with_cycle(
    spark, dice, monkeypatch
):
    num_states = 2100
    matrix = np.zeros((num_states, num_states))
    matrix[0, 1], matrix[1, 0] = 1.0, 0.99
    for state in range(2, num_states):
        matrix[state, [0, *dice.sample(range(2, num_states), 3)]] = 0.1
    transitions = [
        (int(src), int(dst), matrix[src, dst]) for src, dst in zip(*matrix.nonzero())
    ]
    with_images, calls = absorption._with_images, []
    monkeypatch.setattr(
        absorption, "_with_images", lambda *a: calls.append(a) or with_images(*a)
    )
    actual = compute_expected_totals(
        create_df(
            spark,
            "state long, visits double",
            [(state, 1.0) for state in range(num_states)],
        ),
        create_df(spark, "state long, to long, probability double", transitions),
        ["visits"],
    )
    expected = np.linalg.solve(np.identity(num_states) - matrix, np.ones(num_states))
    assert_rows_equal(actual, list(enumerate(expected.tolist())))
    assert len(calls) < 30


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    filtered = df.where(KeyFilter(df.where("id % 50 = 0"), "id").might_hold("id"))
    assert filtered.where("id % 50 = 0").count() == 2000
    assert filtered.count() < 4000
    assert df.where(KeyFilter(df.limit(0), "id").might_hold("id")).isEmpty()


def test_row_index_is_contiguous_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = with_row_index(spark.range(500), desc("id"))
    assert_rows_equal(actual, [(499 - i, i) for i in range(500)])


def test_expected_totals_for_markov_chain_with_cycle(spark):
    rewards = [("a", 0.0, 1.0), ("b", 0.5, 1.0), ("dead end", 0.0, 1.0)]
    transitions = [("a", "b", 0.02), ("a", "dead end", 0.5), ("b", "a", 0.01)]
    transitions.append(("dead end", "dead end", 0.999))
    actual = compute_expected_totals(
        create_df(spark, "state string, wins double, visits double", rewards),
        create_df(spark, "state string, to string, probability double", transitions),
        ["wins", "visits"],
    )
    wins, visits = 0.01 / 0.9998, 501.02 / 0.9998
    expected = [("a", wins, visits), ("b", 0.5 + wins / 100, 1 + visits / 100)]
    assert_rows_equal(actual, [*expected, ("dead end", 0.0, 1000.0)])


def test_distributed_raking_matches_in_memory_raking(spark):
    rows = [
        ("a", "x", 50, 5),
        ("a", None, 30, 1),
        (None, "x", 15, 0),
        (None, None, 9, 4),
    ]
    nonresponse_cell = ("c", "x", 70, 0)
    cells = create_df(
        spark,
        "p string, q string, population long, respondents long",
        [*rows, nonresponse_cell],
    )
    weights = dict.fromkeys(rows, 1.0)
    for dim in (0, 1) * 2:
        targets, weighted_totals = Counter(), Counter()
        for row in rows:
            targets[row[dim]] += row[2]
            weighted_totals[row[dim]] += row[3] * weights[row]
        weights = {
            row: weights[row] * targets[row[dim]] / weighted_totals[row[dim]]
            for row in rows
        }
    expected = [(*row, weights[row]) for row in rows if row[3]]
    assert_rows_equal(rake(cells, ["p", "q"], sweeps=2), expected)
    assert sum(row[3] * row[4] for row in expected) == pytest.approx(104)


def test_raking_does_not_collect_small_input_to_driver(spark, monkeypatch):
    cells = create_df(
        spark, "p string, population long, respondents long", [("a", 6, 2)]
    )
    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(
                type(cells), action, lambda *_: pytest.fail("The cells were collected.")
            )
        raked = rake(cells, ["p"], sweeps=1)
    assert_rows_equal(raked, [("a", 6, 2, 3.0)])
