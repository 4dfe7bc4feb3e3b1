from random import Random

import numpy as np
import pytest

from tests.llm.corpus import collect_sorted_by_id, documents, generate_prose
from tickloom.llm import language

ALPHABETS = {"aa": "abcdefghe", "bb": "defghiklm", "cc": "aeйклмнöß"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(9)
    rows = [
        (generate_prose(rng, 300, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(30)
    ]
    rows += [(None, "aa"), ("", "bb"), ("zzz " * 999, None)]
    return language.fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_identifies_language_of_unseen_monolingual_texts(spark, model):
    rng = Random(10)
    expected_langs = list(ALPHABETS) * 30
    texts = [
        generate_prose(rng, rng.choice([8, 200, 5000]), ALPHABETS[lang])
        for lang in expected_langs
    ]
    rows = collect_sorted_by_id(
        language.identify_languages(documents(spark, texts, score="old"), model)
    )
    assert [[entry.lang for entry in row.languages] for row in rows] == [
        [lang] for lang in expected_langs
    ]
    assert all(
        row.lang_pred == lang and 0.5 < row.score <= 1
        for row, lang in zip(rows, expected_langs)
    )


def test_estimates_multilingual_proportions_from_full_text(spark, model):
    rng = Random(11)
    mixes = [{"aa": 300, "bb": 700}, {"cc": 40_000, "bb": 10_000, "aa": 50_000}]
    texts = [
        " ".join(generate_prose(rng, n, ALPHABETS[lang]) for lang, n in mix.items())
        for mix in mixes
    ]
    for row, mix in zip(
        collect_sorted_by_id(
            language.identify_languages(documents(spark, texts), model)
        ),
        mixes,
    ):
        expected_proportions = {lang: n / sum(mix.values()) for lang, n in mix.items()}
        assert dict(map(tuple, row.languages)) == pytest.approx(
            expected_proportions, abs=0.03
        )
        assert row.lang_pred == max(mix, key=mix.get)


def test_em_matches_maximum_likelihood_grid_search():
    likelihoods = np.random.default_rng(2).random((2, 200)) ** 4
    proportions, log_likelihood = language.estimate_mixture_proportions(
        likelihoods, np.array([200]), np.ones((1, 2), bool)
    )
    grid = np.linspace(0.001, 0.999, 999)
    grid_scores = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(axis=1)
    assert (proportions[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=0.01
    )


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 ½ $$ 😀 \u0301", "漢", "a"]
    rows = collect_sorted_by_id(
        language.identify_languages(documents(spark, texts), model)
    )
    assert [(row.lang_pred, row.score, row.languages) for row in rows[:4]] == [
        ("und", 0, [])
    ] * 4
    assert all(row.lang_pred in ALPHABETS and 0 < row.score <= 1 for row in rows[4:])


def test_training_and_prediction_handle_empty_input(spark, model):
    empty_model = language.fit_language_model(
        spark.createDataFrame([], LABELLED_SCHEMA)
    )
    predictions = language.identify_languages(documents(spark, ["ab"]), empty_model)
    assert predictions.first().lang_pred == "und"
    assert language.identify_languages(documents(spark, []), model).count() == 0
