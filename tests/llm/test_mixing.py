"""Test source mixing against iterative target redistribution and sequential allocation in Python."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, lit, xxhash64

from careloom.llm.mixing import (
    allocate_documents,
    mix_with_cyclic_weights,
    explode_epochs,
    word_count,
)
from tests.support import assert_rows_equal, collect_dicts, create_df, collect_tuples

SIZES_SCHEMA = "doc_id long, source string, size long"
TARGETS_SCHEMA = "source string, target double"


def redistribute_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        per_weight = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3.0 * sizes[s]
            for s in uncapped
            if uncapped[s] * per_weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * per_weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_allocation_matches_each_source_budget_exactly(spark, dice):
    counts = {
        "hot": 3000,
        "Z": 300,
        "a": 3,
        "é": 900,
        "\uffff": 40,
        "😀": 200,
        None: 500,
        "": 1,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, dice.randint(0, 50) if source != "" else None)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = create_df(spark, SIZES_SCHEMA, rows)
    sort_key = xxhash64(lit(0), "doc_id", coalesce("size", lit(0))).alias("key")
    mixed_rows = sorted(
        collect_dicts(mix_with_cyclic_weights(docs_df).select("*", sort_key)),
        key=lambda row: row["key"],
    )
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size or 0
    assert len(mixed_rows) == len(rows)
    for source, target in redistribute_targets(sizes).items():
        source_rows = [row for row in mixed_rows if row["source"] == source]
        remaining = int(target + 0.5)
        allocated = Counter()
        for row in source_rows * 3:
            allocated[row["doc_id"]] += (amount := min(remaining, row["size"] or 0))
            remaining -= amount
        assert remaining == 0
        assert {row["doc_id"]: row["taken"] for row in source_rows} == allocated
        assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
            sizes[source],
            pytest.approx(target),
        )


def test_allocation_depends_on_seed_but_not_partitioning(spark, capsys):
    docs_df = create_df(
        spark, SIZES_SCHEMA, [(doc_id, "a", 10) for doc_id in range(100)]
    )
    targets_df = create_df(spark, TARGETS_SCHEMA, [("a", 505.0)])
    allocated_df = allocate_documents(docs_df, targets_df)
    assert_rows_equal(
        allocate_documents(docs_df.repartition(5), targets_df),
        collect_tuples(allocated_df),
    )
    assert set(collect_tuples(allocate_documents(docs_df, targets_df, seed=1))) != set(
        collect_tuples(allocated_df)
    )
    allocated_df.explain()
    assert not re.search("Python|SinglePartition", capsys.readouterr().out)


def test_duplicates_split_allocation_and_sources_without_targets_get_zero(spark):
    docs_df = create_df(spark, SIZES_SCHEMA, [(None, "a", 10)] * 3 + [(1, "b", 10)])
    allocated_df = allocate_documents(
        docs_df, create_df(spark, TARGETS_SCHEMA, [("a", 44.0), ("absent", 5.0)])
    )
    assert_rows_equal(
        allocated_df, [(None, "a", 10, 30, 44.0, 14)] * 3 + [(1, "b", 10, 10, 0.0, 0)]
    )


def test_last_epoch_is_truncated_to_remaining_word_budget(spark):
    rows = [(" one  two\nthree ", 8), ("left out", 0), (None, 0), ("whole", 1)]
    allocated_df = create_df(spark, "text string, taken long", rows).withColumn(
        "size", word_count()
    )
    assert_rows_equal(
        explode_epochs(allocated_df).select("text", "epoch"),
        [(rows[0][0], 0), (rows[0][0], 1), (" one  two", 2), ("whole", 0)],
    )
