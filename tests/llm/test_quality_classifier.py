"""Test the accuracy of the co-trained quality classifier on documents with held-out labels."""

from statistics import fmean

import numpy as np
import pytest

from careloom.llm.jobs import read_table
from careloom.llm.linear import fit_logistic, sigmoid
from careloom.llm.quality_classifier import co_train
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document_rows,
    generate_junk_text,
    generate_prose,
)
from tests.support import assert_rows_equal, collect_dicts, create_df, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def test_logistic_regression_recovers_coefficients_from_soft_labels():
    features = np.random.default_rng(0).normal(size=(5000, 3))
    model = fit_logistic(features, sigmoid(features @ [2, -1, 0] + 0.5), counts=1000.0)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0.5], abs=1e-3)


def test_holdout_predictions_are_accurate_and_calibrated(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = co_train(docs_df, labels_df.filter("doc_id % 4 = 0"))
    rows = collect_dicts(
        model.score(docs_df.join(labels_df.filter("doc_id % 4 > 0"), "doc_id")).drop(
            "text"
        )
    )
    assert fmean(row["kept"] == row["quality"] for row in rows) > 0.99
    assert fmean(row["score"] - row["quality"] for row in rows) == pytest.approx(
        0, abs=0.01
    )


def test_both_views_receive_pseudo_labels_and_training_is_deterministic(spark, dice):
    prose_rows = [
        (n, generate_prose(dice), "en", "library", 500) for n in range(0, 1200, 2)
    ]
    junk_rows = [
        (n, generate_junk_text(dice), None, "spam", None) for n in range(1, 1200, 2)
    ]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, prose_rows + junk_rows)
    seed_labels = [(n, 1 - n % 2) for n in range(200)]
    labels_df = create_df(spark, LABELS_SCHEMA, [*seed_labels, (None, 0), (300, None)])
    model, repartitioned_model = (
        co_train(df, labels_df, rounds=2, confidence=0.9)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert min(model.received.values()) > 800
    scored_df = model.score(docs_df)
    assert all(
        row["kept"] == (row["doc_id"] % 2 == 0) for row in collect_dicts(scored_df)
    )
    assert_rows_equal(repartitioned_model.score(docs_df), collect_tuples(scored_df))


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (1, 0), (1, 1)]])
def test_drops_only_blank_texts_without_negative_examples(spark, dice, labels):
    texts = [generate_prose(dice), generate_prose(dice), None, " "]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, make_document_rows(enumerate(texts)))
    scored_df = co_train(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), rounds=1
    ).score(docs_df)
    assert_rows_equal(
        scored_df.select("doc_id", "kept"),
        [(0, True), (1, True), (2, False), (3, False)],
    )
