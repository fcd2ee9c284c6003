"""Test prefix token counts against encoding each prefix separately with SentencePiece."""

import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence

from careloom.llm import token_counts
from careloom.llm.token_counts import (
    DEFAULT_MODEL,
    PrefixCounter,
    count_prefix_tokens,
    longest_prefix,
    tokens_in_prefix,
    total_tokens,
)
from tests.llm.corpus import make_edge_case_rows, create_texts_df
from tests.support import assert_rows_equal

FRAGMENTS = [*" \n\r\t▁.=-aeost1é梦😀\0\U0001fae8"]
FRAGMENTS += ["   ", "the", "ing", "<s>", "</s>", "<0x0A>", ");"]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def tokens(model_path):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return lambda text: len(tokenizer.encode(text or ""))


@pytest.fixture(scope="module")
def counter(model_path) -> PrefixCounter:
    return PrefixCounter.from_model(model_path)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_prefix_counts_match_sentencepiece(counter, tokens, texts):
    expected = [[tokens(text[:end]) for end in range(len(text) + 1)] for text in texts]
    assert counter.count(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("unit", [" ", "a", "=", "ab", "\n ", "acgt"])
def test_counts_for_long_runs_are_exact_with_small_cache(
    counter, tokens, monkeypatch, unit
):
    monkeypatch.setattr(token_counts, "REMEMBERED_RUNS", 1)
    text = unit * 150
    expected = [tokens(text[:end]) for end in range(len(text) + 1)]
    assert counter.count(pa.array([text])).to_pylist() == [expected]


def test_total_tokens_handles_edge_cases(spark, tokens):
    counts_df = count_prefix_tokens(create_texts_df(spark, make_edge_case_rows()))
    totals_df = counts_df.select("doc_id", total_tokens(col("prefix_tokens")))
    assert_rows_equal(
        totals_df, [(doc_id, tokens(text)) for doc_id, text in make_edge_case_rows()]
    )


def test_stored_counts_support_any_prefix_length_or_token_budget(
    spark, tokens, tmp_path
):
    text = "Internationalisation 😀\U0001fae8 is understandable"
    count_prefix_tokens(create_texts_df(spark, [(1, text)])).write.parquet(
        str(tmp_path / "counts")
    )
    budgets_df = spark.read.parquet(str(tmp_path / "counts")).withColumn(
        "n", explode(sequence(lit(0), lit(50)))
    )
    counts, n = col("prefix_tokens"), col("n")
    max_prefix_lengths = [
        max(e for e in range(len(text) + 1) if tokens(text[:e]) <= n) for n in range(51)
    ]
    assert_rows_equal(
        budgets_df.select(n, tokens_in_prefix(counts, n), longest_prefix(counts, n)),
        [(n, tokens(text[:n]), max_prefix_lengths[n]) for n in range(51)],
    )
