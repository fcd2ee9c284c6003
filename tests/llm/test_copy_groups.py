"""Tests for duplicate groups and deduplicated document frequency. All text is synthetic."""

from careloom.llm import copy_groups as grouping
from careloom.llm.blocks import BLOCK_BYTES
from careloom.llm.toxicity import _partial_word_counts, _count_document_frequency
from tests.llm.corpus import create_texts_df
from tests.support import assert_rows_equal, collect_dicts, create_df


def make_passage(prefix: str, start: int) -> str:
    """Build a 100-shingle passage. Starts at most 11 words apart give Jaccard similarity >= 0.8."""
    return " ".join(f"{prefix}{n}" for n in range(start, start + 104))


def test_jaccard_join_runs_only_on_oversized_lsh_buckets(spark, monkeypatch):
    clusters = {
        "chain": [make_passage("chain", start) for start in (0, 11, 22)],
        "crowd": [make_passage("crowd", start) for start in (*range(8), 18, 29)],
        "equal": [make_passage("equal", 0)] * 6,
        "empty": [None, ""],
    }
    singletons = [make_passage("apart", 0), make_passage("apart", 12), " "]
    docs_df = create_texts_df(spark, enumerate(sum(clusters.values(), singletons)))
    original_join = grouping.near_duplicate_groups
    joined_texts = []

    def join_spy(texts_df, *args):
        joined_texts.extend(row["text"] for row in collect_dicts(texts_df))
        return original_join(texts_df, *args)

    monkeypatch.setattr(grouping, "near_duplicate_groups", join_spy)
    groups_df = docs_df.select(grouping.text_id(), "text").join(
        grouping.find_duplicate_groups(docs_df), "text_id"
    )
    texts_by_group = {}
    for row in collect_dicts(groups_df):
        texts_by_group.setdefault(row["group"], set()).add(row["text"])
    assert set(map(frozenset, texts_by_group.values())) == set(
        map(frozenset, clusters.values())
    )
    assert joined_texts and set(joined_texts) <= set(clusters["crowd"])


def test_words_count_once_per_group_and_only_large_groups_emit_separate_rows(spark):
    small, large = (1, 10), (2, BLOCK_BYTES + 1)
    rows = [
        ("a b", *small),
        ("c a", *small),
        ("a d", *large),
        ("a d e", *large),
        ("a", None, None),
    ]
    counts_df = _partial_word_counts(
        create_df(spark, "text string, group long, group_bytes long", rows)
    )
    assert {row["group"] for row in collect_dicts(counts_df)} == {None, 2}
    assert_rows_equal(
        _count_document_frequency(counts_df, "n"),
        [("", 3), ("a", 3), *((word, 1) for word in "bcde")],
    )
