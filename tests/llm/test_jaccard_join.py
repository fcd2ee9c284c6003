"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations, product

import pytest

from careloom.llm import set_linking
from careloom.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from careloom.llm.prefix_filter import PrefixFilter
from careloom.llm.stars import as_stars
from careloom.operators.components import connected_components
from tests.brute_force import groups_linked_by
from tests.llm.corpus import make_edge_case_rows, create_texts_df, words
from tests.support import assert_rows_equal, create_df, collect_tuples


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    edges = [(i, i) for i in range(len(rows))]
    for (a, x), (b, y) in combinations(enumerate(sets), 2):
        if x and y and 100 * len(x & y) >= 80 * (len(x) + len(y) - len(x & y)):
            edges.append((a, b))
    return [
        (
            rows[i][0],
            len(sets[i]),
            min({rows[j][0] for j in group} - {None}, default=None),
        )
        for group in groups_linked_by(edges)
        for i in group
    ]


def apply_random_edits(rng, original: list[str], num_edits: int) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


@pytest.mark.parametrize(
    "percent, bounds", [*product([30, 80, 100], [(), (3,), (2, 6)]), (80, (2, 4, 8))]
)
def test_similar_sets_always_share_prefix_tokens_and_a_signature(dice, percent, bounds):
    prefix_filter = PrefixFilter(percent, bounds)
    for size in (1, 2, 5, 9, 20, 41, 130):
        pool = [dice.getrandbits(64) - 2**63 for _ in range(size + size // 4)]
        sizes = [dice.randint(size * 3 // 4 + 1, len(pool)) for _ in range(12)]
        sets = [set(dice.sample(pool, set_size)) for set_size in sizes]
        counts = Counter(token for tokens in sets for token in tokens)

        def compute_signatures(tokens: set) -> dict:
            shared = sorted(
                (t for t in tokens if counts[t] > 1), key=lambda t: (counts[t], t)
            )
            return prefix_filter.signatures(
                len(tokens), shared, [counts[t] for t in shared]
            )

        for (x, x_sigs), (y, y_sigs) in combinations(
            zip(sets, map(compute_signatures, sets)), 2
        ):
            if 100 * len(x & y) >= percent * len(x | y):
                prefixes = [
                    set(sorted(s)[: prefix_filter.head(len(s))[0]]) for s in (x, y)
                ]
                assert all(
                    len(prefixes[0] & prefixes[1]) >= prefix_filter.head(len(s))[1]
                    for s in (x, y)
                )
                assert max(
                    min(x_sigs[s], y_sigs[s]) for s in x_sigs.keys() & y_sigs
                ) >= len(x & y)


def test_only_rare_tokens_are_indexed_individually():
    tokens = [1 << bit | bit for bit in range(8, 48)]
    assert list(PrefixFilter().signatures(40, tokens, [2] * 40)) == tokens[:9]
    assert PrefixFilter().signatures(40, tokens, [100] * 40).keys().isdisjoint(tokens)


def test_near_duplicate_groups_match_brute_force(spark, dice):
    passage, texts = words(dice, 60), []
    for size in (3, 6, 12, 40, 90, 200):
        variants = [words(dice, size)]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    dice, dice.choice(variants), dice.randint(0, 1 + size // 25)
                )
            )
        texts += variants
    texts += [passage + words(dice, dice.randint(3, 14)) for _ in range(40)]
    rows = list(enumerate(" ".join(text) for text in dice.sample(texts, len(texts))))
    rows += [
        *make_edge_case_rows(),
        (900, "ONE\ttwo"),
        (901, " one two\n"),
        (902, "É"),
        (903, "é"),
    ]
    groups_df = near_duplicate_groups(
        create_texts_df(spark, rows), similarity=PrefixFilter(80, (4, 20))
    )
    assert_rows_equal(groups_df.drop("is_first"), brute_force_groups(rows))


def test_candidate_count_is_linear_for_large_cluster(spark, dice, monkeypatch):
    original = words(dice, 150)
    rows = [
        (doc_id, " ".join(apply_random_edits(dice, original, 1)))
        for doc_id in range(1500)
    ]
    original_verify = set_linking._verified
    candidate_counts = []

    def verify_spy(pairs_df, *args):
        candidate_counts.append(
            pairs_df.select("block", "other.block").distinct().count()
        )
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(set_linking, "_verified", verify_spy)
    groups_df = near_duplicate_groups(create_texts_df(spark, rows))
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, 1500)])
    assert sum(candidate_counts) < 15 * len(rows)


def test_connected_components_merge_edges_across_partitions(spark, dice, monkeypatch):
    monkeypatch.setattr("careloom.llm.stars.LINKS_PER_TASK", 100)
    edges = [(node, node + 1) for node in dice.sample(range(400), 400) if node % 150]
    edges_df = create_df(spark, "a long, b long", edges).repartition(4)
    components_df = connected_components(edges_df, as_stars)
    members = collect_tuples(
        components_df.groupBy("component").agg({"node": "collect_list"})
    )
    expected = sorted(map(sorted, groups_linked_by(edges)))
    assert sorted(sorted(nodes) for _, nodes in members) == expected


def test_deduplication_matches_at_exact_threshold_and_keeps_one_row_per_group(spark):
    nine_words = "a b c d e f g h i"
    eight_words = "a b c d e f g h"
    seven_words = "c d e f g h i"
    rows = [
        (2, nine_words, "x"),
        (1, eight_words, "z"),
        (1, eight_words, "y"),
        (3, seven_words, "x"),
        (4, "", "x"),
    ]
    docs_df = create_df(
        spark, "doc_id long, text string, key string", [*rows, (5, "", None)]
    )
    assert_rows_equal(drop_near_duplicates(docs_df), [*rows[2:], (5, "", None)])
