from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted_by_id,
    documents,
    generate_prose,
)
from tickloom.llm import quality


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_signals_match_python_reference(spark):
    rng = Random(14)
    fragments = [
        "a",
        "b",
        "é",
        "😀",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "|",
        "\u00a0",
        "a b c ",
    ]
    texts = [*EDGE_CASE_TEXTS, generate_prose(rng, 100_000, "abc")]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    rows = collect_sorted_by_id(
        quality.text_signals(documents(spark, texts, words="w", n_words="n"))
    )
    assert [tuple(row)[1:6] for row in rows] == list(map(plain_counts, texts))


def test_em_recovers_simulated_rule_accuracies(spark):
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = rng.random((20_000, 1)) < 0.7
    votes = np.where((rng.random((20_000, 5)) < accuracies) == true_labels, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    votes_df = spark.createDataFrame(
        [(row,) for row in votes.tolist()], "votes array<int>"
    )
    model = quality.fit_label_model(votes_df, 5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_em_updates_match_per_document_reference(spark):
    votes = np.random.default_rng(4).choice([-1, 0, 1], (500, 4), p=[0.2, 0.3, 0.5])
    class_prior = 0.5
    accuracies = np.full(4, quality.PRIOR_ACCURACY)
    for _ in range(3):
        odds = (
            class_prior
            / (1 - class_prior)
            * ((accuracies / (1 - accuracies)) ** votes).prod(axis=1)
        )
        posteriors = odds / (1 + odds)
        correct_votes = posteriors @ (votes > 0) + (1 - posteriors) @ (votes < 0)
        correct_votes += quality.PRIOR_ACCURACY * quality.PRIOR_VOTES
        accuracies = np.maximum(
            0.5, correct_votes / (np.abs(votes).sum(axis=0) + quality.PRIOR_VOTES)
        )
        class_prior = (posteriors.sum() + 1) / (len(votes) + 2)
    votes_df = spark.createDataFrame(
        [(row,) for row in votes.tolist()], "votes array<int>"
    )
    model = quality.fit_label_model(votes_df, 4, max_iterations=3)
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [class_prior, *accuracies]
    )


def test_rejects_low_quality_texts_but_tolerates_one_failed_rule(spark):
    rng = Random(15)
    good_texts = [generate_prose(rng, rng.randint(60, 900)) for _ in range(200)]
    good_texts.append(generate_prose(rng, 300) + "\nchorus" * 3)
    # Deliberately corrupted texts.
    bad_texts = [
        generate_prose(rng, 200).replace(" ", separator)
        for separator in ("### ", " | ", "$$$ ")
    ]
    bad_texts += [
        generate_prose(rng, 200).upper().replace(" ", "!! "),
        generate_prose(rng, 49),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        quality.score_quality(documents(spark, good_texts + bad_texts))
    )
    assert [row.kept for row in rows] == [True] * len(good_texts) + [False] * len(
        bad_texts
    )
    assert -1 in rows[len(good_texts) - 1].votes
    assert not any(row.base_failed for row in rows[: len(good_texts) + 4])


def test_empty_input_returns_no_scores(spark):
    assert quality.score_quality(documents(spark, [])).count() == 0
