"""Test weak supervision: the label model on simulated votes and the classifier on unseen texts.

All toxic texts are synthetic test data.
"""

from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from careloom.llm.label_model import fit_label_model
from careloom.llm.linear import Sparse, fit_logistic, fit_sparse_logistic
from careloom.llm.toxicity import train_toxicity
from careloom.llm.toxicity_voters import Voters
from tests.llm.corpus import make_edge_case_rows, create_texts_df, words
from tests.support import collect_dicts, create_df

LABELS_SCHEMA = "doc_id long, toxic int"
LISTED_TOXIC_WORDS = "idiot moron stupid worthless scum vermin bastard crap".split()
UNLISTED_TOXIC_WORDS = "grobnik zarful mivvox plonkur".split()


def generate_text_with_words(rng, extra_words: list[str]) -> str:
    all_words = words(rng, 60) + extra_words
    return " ".join(rng.sample(all_words, len(all_words)))


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(100_000) < 0.2
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.02, 0.01, 0.05, 0.01, 0.2]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    correlated_votes = votes[:, 4] ^ (rng.random(len(votes)) < 0.02)
    votes = np.column_stack([votes, correlated_votes, np.zeros(len(votes))]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    precisions = [true_labels[fired == 1].mean() for fired in votes.T[:6]]
    assert model.accuracies[:6] == pytest.approx(precisions, abs=0.02)
    [dependent_voter] = [voter for voter in (4, 5) if model.parents[voter] == 9 - voter]
    assert (model.correlations[:, dependent_voter] > 0.9).all()
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 0]])) < 0.05


def test_voters_match_patterns_and_case_insensitive_whole_words():
    voters = Voters()
    texts = ["“IDIOT”, shut up", "idiotypic scumble", "", "crétin, ordure"]
    fired = [
        np.array(voters.names)[row == 1].tolist()
        for row in voters.votes(pa.array(texts))
    ]
    assert fired == [["insults", "dismissal"], [], [], ["french", "barrage"]]


def test_learns_toxic_words_from_cooccurrence_without_labels(spark, dice):
    toxic_texts = [
        generate_text_with_words(
            dice,
            dice.sample(LISTED_TOXIC_WORDS, 4) + dice.sample(UNLISTED_TOXIC_WORDS, 2),
        )
        for _ in range(150)
    ]
    docs_df = create_texts_df(
        spark,
        enumerate(
            toxic_texts + [generate_text_with_words(dice, []) for _ in range(850)]
        ),
    )
    model = train_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, []))
    unseen_texts = [
        generate_text_with_words(dice, toxic_words)
        for toxic_words in (LISTED_TOXIC_WORDS[:3], UNLISTED_TOXIC_WORDS, [])
    ] + ["", None]
    scored_rows = collect_dicts(
        model.score(create_texts_df(spark, enumerate(unseen_texts))).orderBy("doc_id")
    )
    assert [row["score"] >= 0.7 for row in scored_rows] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert scored_rows[-1]["score"] == scored_rows[-2]["score"] > 0


def test_learns_unlisted_toxic_words_from_labels(spark, dice):
    rows = [
        (
            n,
            generate_text_with_words(
                dice, dice.sample(UNLISTED_TOXIC_WORDS, 2 * (n % 8 == 0))
            ),
        )
        for n in range(1200)
    ]
    labels = [
        *((n, int(n % 8 == 0)) for n in range(400)),
        (None, 1),
        (-5, None),
        (8, 0),
    ]
    docs_df = create_texts_df(spark, rows + make_edge_case_rows())
    scored_rows = collect_dicts(
        train_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, labels)).score(docs_df)
    )
    unlabelled_rows = [row for row in scored_rows if (row["doc_id"] or 0) >= 400]
    assert (
        fmean(
            (row["score"] >= 0.7) == (row["doc_id"] % 8 == 0) for row in unlabelled_rows
        )
        > 0.995
    )
    assert all(
        0 <= row["score"] < 0.3 for row in scored_rows if (row["doc_id"] or 0) < 0
    )


def test_sparse_logistic_fit_matches_dense_fit():
    rng = np.random.default_rng(2)
    dense = rng.random((300, 40)) * (rng.random((300, 40)) < 0.1)
    labels = rng.random(300)
    counts = rng.integers(1, 50, 300)
    sparse = Sparse(*np.nonzero(dense), dense[dense != 0], dense.shape)
    expected = fit_logistic(dense, labels, counts).logits(dense)
    actual = fit_sparse_logistic(sparse, labels, counts).logits(sparse)
    assert actual == pytest.approx(expected, abs=1e-6)


def test_learns_all_toxic_words_when_a_third_of_rows_are_near_duplicates(spark, dice):
    toxic_words = [f"grobnik{n}" for n in range(600)]
    neutral_words = [f"plain{n}" for n in range(700)]
    toxic_texts = [
        generate_text_with_words(
            dice, toxic_words[n % 50 :: 50] + neutral_words[n::200]
        )
        for n in range(200)
    ]
    toxic_texts += [
        generate_text_with_words(dice, toxic_words[n::50]) for n in range(50)
    ]
    template_words = neutral_words + LISTED_TOXIC_WORDS
    toxic_texts += [" ".join(template_words)] * 500
    toxic_texts += [
        " ".join([*template_words[:n], "edited", *template_words[n + 1 :]])
        for n in range(200)
    ]
    rows = list(
        enumerate(
            toxic_texts + [generate_text_with_words(dice, []) for _ in range(1150)]
        )
    )
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n < len(toxic_texts))) for n, _ in rows]
    )
    model = train_toxicity(create_texts_df(spark, rows), labels_df)
    assert set(toxic_words) <= set(model.voters.terms)
    assert set(toxic_words) <= set(model.vocabulary.lexicons["companions"])
    assert set(neutral_words).isdisjoint(model.vocabulary.terms)
    unseen_texts = [
        generate_text_with_words(dice, toxic_words[n : n + 12])
        for n in range(0, 600, 12)
    ] + [" ".join(neutral_words)]
    scored_rows = collect_dicts(
        model.score(create_texts_df(spark, enumerate(unseen_texts))).orderBy("doc_id")
    )
    assert [row["score"] >= 0.7 for row in scored_rows] == [True] * 50 + [False]


def test_learns_words_from_documents_outside_training_sample(spark, dice):
    labelled_words, cooccurring_words = (
        [f"{stem}{n}" for n in range(20)] for stem in UNLISTED_TOXIC_WORDS[:2]
    )
    toxic_texts = [
        generate_text_with_words(dice, [word, *dice.sample(LISTED_TOXIC_WORDS, 4)])
        for word in labelled_words * 6
    ]
    toxic_texts += [
        generate_text_with_words(dice, [word, *dice.sample(LISTED_TOXIC_WORDS, 4)])
        for word in cooccurring_words * 6
    ]
    docs_df = create_texts_df(
        spark,
        enumerate(
            toxic_texts + [generate_text_with_words(dice, []) for _ in range(1260)]
        ),
    )
    labels = [(n, 1) for n in range(120)] + [(n, 0) for n in range(900, 1500)]
    model = train_toxicity(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), max_examples=50
    )
    assert set(labelled_words) <= set(model.voters.terms)
    assert set(cooccurring_words) <= set(model.vocabulary.lexicons["companions"])
