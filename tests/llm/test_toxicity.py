from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)
from tickloom.llm import toxicity
from tickloom.llm.sampling import sample_texts, sample_keys

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic placeholders for toxic terms: a unigram, a bigram of harmless words, and a skip-gram.
INSULTS = ["zorgle", "sour plum", "wet {} sock"]


@pytest.fixture(scope="module")
def corpus():
    rng = Random(12)
    vocabulary = generate_prose(rng, 400).split()

    def generate_text(is_toxic: bool) -> str:
        parts = [
            " ".join(rng.choices(vocabulary, k=rng.randint(3, 40))) for _ in range(6)
        ]
        insult = rng.choice(INSULTS).format(generate_prose(rng, 1)) if is_toxic else ""
        return "{} sour {} plum {} {insult} {} sock {} wet {}".format(
            *parts, insult=insult
        )

    labels = [int(rng.random() < 0.15) for _ in range(1500)]
    return [generate_text(label) for label in labels], labels


@pytest.fixture(scope="module")
def model(spark, corpus):
    texts, labels = corpus
    train_labels = [
        *enumerate(labels[:1000]),
        (0, None),
        (None, 1),
        (1, labels[1]),
        (10**9, 1),
    ]
    return toxicity.fit_toxicity_model(
        documents(spark, texts), spark.createDataFrame(train_labels, LABELS_SCHEMA)
    )


def test_model_learns_unigrams_bigrams_and_skip_grams(spark, corpus, model):
    texts, labels = corpus
    rows = collect_sorted_by_id(
        toxicity.score_toxicity(documents(spark, texts[1000:], score="old"), model)
    )
    assert (
        np.mean([row.predicted == label for row, label in zip(rows, labels[1000:])])
        > 0.99
    )
    assert len(model.features) < 200


def test_flags_toxic_term_at_end_of_long_text_but_not_edge_cases(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, generate_prose(Random(13), 150_000) + " ZORGLE!"],
        score="mine",
    )
    rows = collect_sorted_by_id(toxicity.score_toxicity(docs_df, model))
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1]
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        collect_sorted_by_id(toxicity.drop_toxic(docs_df, model))
        == collect_sorted_by_id(docs_df)[:-1]
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1), (1, 0), (2, 0)]])
def test_drops_no_rows_with_insufficient_labels(spark, labels):
    docs_df = documents(spark, [None, "", "some words"])
    model = toxicity.fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert toxicity.drop_toxic(docs_df, model).count() == 3
    assert toxicity.score_toxicity(docs_df.limit(0), model).count() == 0


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    keys = sample_keys(spark.range(50_000), 100).collect()
    assert len(set(keys)) == 100
    assert sample_keys(spark.range(50_000).repartition(7), 100).collect() == keys
    docs_df = documents(spark, [f"{i:010}" for i in range(500)] + ["copy"] * 500)
    sample = set(sample_texts(docs_df, "text", max_rows=100, max_bytes=10**6).collect())
    assert len(sample) == 100
    assert (
        set(sample_texts(docs_df.repartition(7), "text", 100, 10**6).collect())
        == sample
    )
    byte_limited_sample = sample_texts(
        docs_df, "text", max_rows=100, max_bytes=255
    ).collect()
    assert sum(len(row.text) for row in byte_limited_sample) in range(245, 256)
