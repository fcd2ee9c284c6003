"""Test language identification and language shares on unseen text in synthetic languages."""

import random

import pytest

from careloom.llm.language_id import fit_language_model
from tests.llm.corpus import SYLLABLES, generate_prose, create_texts_df
from tests.support import assert_rows_equal, collect_dicts, create_df

EXAMPLES_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [
        (generate_prose(rng, 200, lang), lang) for lang in SYLLABLES for _ in range(10)
    ]
    rows += [("unlabelled", None), (None, "en")]
    return fit_language_model(create_df(spark, EXAMPLES_SCHEMA, rows))


def test_identifies_language_of_short_unseen_texts(spark, model, dice):
    rows = [
        (generate_prose(dice, 6, lang).upper(), lang)
        for lang in SYLLABLES
        for _ in range(50)
    ]
    predictions = collect_dicts(model.identify(create_df(spark, EXAMPLES_SCHEMA, rows)))
    assert model.languages == ["de", "en", "ru"]
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1
        for row in predictions
    )


def test_language_shares_cover_full_text_and_ignore_single_foreign_word(
    spark, model, dice
):
    english = generate_prose(dice, 30_000, "en")
    german = generate_prose(dice, 70_000, "de")
    rows = [
        (1, f"{english}\n{german}"),
        (2, generate_prose(dice, 400, "en") + " schung"),
    ]
    bilingual, mostly_english = collect_dicts(
        model.identify(create_texts_df(spark, rows)).orderBy("doc_id")
    )
    german_share = len(german.encode()) / len(rows[0][1].encode())
    assert bilingual["languages"] == [
        {"lang": "de", "share": pytest.approx(german_share, abs=0.02)},
        {"lang": "en", "share": pytest.approx(1 - german_share, abs=0.02)},
    ]
    assert mostly_english["languages"] == [{"lang": "en", "share": 1.0}]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 3 …😀", "a", "梦"]
    predictions = collect_dicts(
        model.identify(create_texts_df(spark, enumerate(texts))).orderBy("doc_id")
    )
    assert [(row["lang_pred"], row["score"]) for row in predictions[:4]] == [
        ("und", 0.0)
    ] * 4
    assert all(row["lang_pred"] in SYLLABLES for row in predictions[4:])


@pytest.mark.parametrize(
    "langs, expected", [([], ("und", 0.0)), (["b", "a"], ("a", 0.5))]
)
def test_handles_empty_training_set_and_tied_languages(spark, langs, expected):
    model = fit_language_model(
        create_df(spark, EXAMPLES_SCHEMA, [("same text", lang) for lang in langs])
    )
    predictions_df = model.identify(create_texts_df(spark, [(1, "same text")]))
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [expected])
