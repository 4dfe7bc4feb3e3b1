"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., 2013).

Features are the unigrams, bigrams and skip-grams present anywhere in a text, hashed to 32 bits.
Every feature has its own learning rate, and L1 regularisation keeps nearly all weights at exactly
zero. The model stores only the non-zero weights, which are broadcast to score full texts in a
single scan.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import CHUNK_BYTES, changes, per_text, slice_by_size
from tickloom.llm.columns import stash_columns, restore_columns
from tickloom.llm.sampling import sample_texts, sample_keys
from tickloom.llm.words import KeyIndex, combine_hashes, split_words
from tickloom.operators.joins import union_all
from tickloom.sources.scratch import materialize, materialize_with_metric

THRESHOLD = 0.5

# Maximum number of words skipped in a skip-gram.
MAX_SKIP = 2

# Longer words also emit a prefix of this length, so that inflected forms share a weight.
STEM_LENGTH = 5

# Smoothing prior: each feature starts with this many pseudo-examples of average toxicity.
PRIOR_EXAMPLES = 10

# Log-odds assigned to every text when either class has no training examples.
DEFAULT_BIAS = -5.0

_MODEL_SCHEMA = "features array<long>, weights array<double>, bias double"


@dataclass(frozen=True)
class TrainingConfig:
    """Per-class limits on the training sample, and FTRL hyperparameters."""

    max_examples: int = 6_000
    max_bytes: int = 12 << 20
    epochs: int = 10
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding the sorted subset of the sample's `features` with non-zero `weights`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text_col: str) -> Column:
        """Return the probability that `text_col` is toxic. Nulls are scored as empty text."""
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))
        bias = self.bias

        def predict_proba(texts: list[str]) -> pa.Array:
            features, weights = broadcast_model.value
            rows, hashes = _hash_features(texts)
            matches, feature_indices = KeyIndex(features).find(hashes)
            rows, feature_indices = _distinct_per_row(rows[matches], feature_indices)
            return pa.array(
                _sigmoid(bias + np.bincount(rows, weights[feature_indices], len(texts)))
            )

        return per_text(predict_proba, text_col, "double")


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the `docs` labelled 0 or 1 in `labels` (`doc_id, toxic`).

    Sampling is stratified by label so that rare toxic texts are all included, and the bias is then
    corrected for the sampling rates. Duplicate labels resolve to the maximum, and null labels are
    ignored. If either class has no examples, the model classifies every text as clean.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    valid_labels, totals = materialize_with_metric(
        valid_labels,
        "toxicity-labels",
        F.expr("array(count_if(toxic = 0), count_if(toxic = 1))"),
    )
    sampled_keys = (
        sample_keys(valid_labels.filter(f"toxic = {label}"), training.max_examples)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(union_all(sampled_keys)), "doc_id"
    )
    texts = materialize(texts, "labelled-texts")
    limits = training.max_examples, training.max_bytes
    sample = union_all(
        sample_texts(texts.filter(texts.toxic == label), "text", *limits).withColumn(
            "toxic", label
        )
        for label in map(F.lit, (0, 1))
    )
    model_rows = (
        sample.repartition(1)
        .sortWithinPartitions("toxic", "ticket")
        .mapInArrow(
            partial(_fit_sample, totals=totals, training=training), _MODEL_SCHEMA
        )
        .collect()
    )
    features, weights, bias = model_rows[0] if model_rows else ([], [], DEFAULT_BIAS)
    return ToxicityModel(np.array(features, np.uint32), np.array(weights), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 and a `predicted` label, which is 1 for scores of at least 0.5.

    Only `text` is scored. Null and empty texts are scored on the bias alone. Existing `score` and
    `predicted` columns are overwritten.
    """
    scored = stash_columns(docs, model.score(docs.sparkSession, "text").alias("score"))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return restore_columns(
        scored.withColumn("predicted", predicted), docs, "score", "predicted"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of `docs` that score below 0.5, unchanged."""
    return docs.filter(model.score(docs.sparkSession, "text") < THRESHOLD)


def extract_feature_sets(texts: Sequence[str]) -> list[np.ndarray]:
    """Return the distinct hashed features of each text."""
    feature_sets = []
    for chunk in slice_by_size(
        np.array([len(text) + 1 for text in texts]), CHUNK_BYTES
    ):
        rows, hashes = _distinct_per_row(*_hash_features(texts[chunk]))
        feature_sets += np.split(
            hashes, np.searchsorted(rows, np.arange(1, chunk.stop - chunk.start))
        )
    return feature_sets


def fit_ftrl(
    examples: Sequence[np.ndarray],
    labels: Sequence[int],
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Run FTRL-proximal on `extract_feature_sets` output. Requires at least one toxic example."""
    features, values = _select_features(examples, labels)
    index = KeyIndex(features)
    values = np.append(values, 1.0)
    active_indices = [
        np.append(index.find(example)[1], len(features)).astype(np.int32)
        for example in examples
    ]

    z = np.zeros(len(values))
    n = np.zeros(len(values))

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        thresholded = np.sign(z[indices]) * np.maximum(
            np.abs(z[indices]) - training.l1, 0
        )
        return -thresholded / (
            (training.beta + np.sqrt(n[indices])) / training.alpha + training.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(training.epochs):
        for i in rng.permutation(len(examples)):
            indices = active_indices[i]
            weights = compute_weights(indices)
            x = values[indices]
            prev_n = n[indices]
            gradient = (_sigmoid((weights * x).sum()) - labels[i]) * x
            n[indices] = prev_n + gradient**2
            z[indices] += (
                gradient
                - (np.sqrt(n[indices]) - np.sqrt(prev_n)) / training.alpha * weights
            )
    final_weights = compute_weights(slice(None)) * values
    nonzero = np.flatnonzero(final_weights[:-1])
    return ToxicityModel(
        features[nonzero], final_weights[nonzero], float(final_weights[-1])
    )


def _fit_sample(
    batches: Iterator[pa.RecordBatch], totals: list[int], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Fit on sampled `text, toxic` rows. `totals` holds the pre-sampling clean and toxic counts."""
    examples, labels = [], []
    for batch in batches:
        examples += extract_feature_sets(batch["text"].to_pylist())
        labels += batch["toxic"].to_pylist()
    if len(set(labels)) == 2:
        model = fit_ftrl(examples, labels, training)
        clean_weight, toxic_weight = (
            (total + 1) / (labels.count(label) + 1)
            for label, total in enumerate(totals)
        )
        yield pa.record_batch(
            {
                "features": pa.array([model.features.tolist()], pa.list_(pa.int64())),
                "weights": pa.array([model.weights], pa.list_(pa.float64())),
                "bias": [model.bias + math.log(toxic_weight / clean_weight)],
            }
        )


def _hash_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every unigram, stem, bigram and skip-gram."""
    words = split_words(texts)
    text_indices = words.texts
    long_word_indices, stems = words.stems(STEM_LENGTH)
    rows = [text_indices, text_indices[long_word_indices]]
    hashes = [words.hashes, stems]
    for offset in range(1, MAX_SKIP + 2):
        same_text = text_indices[offset:] == text_indices[:-offset]
        rows.append(text_indices[offset:][same_text])
        hashes.append(
            combine_hashes(words.hashes[:-offset], words.hashes[offset:], offset)[
                same_text
            ]
        )
    return np.concatenate(rows), np.concatenate(hashes).astype(np.uint32)


def _distinct_per_row(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | values)
    pairs = pairs[changes(pairs)]
    return pairs >> 32, pairs.astype(np.uint32)


def _select_features(
    examples: Sequence[np.ndarray], labels: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features associated with toxicity and each one's input value when present.

    A few words can make a long text toxic, and thousands of others would dilute that signal, so
    features are scaled by their smoothed log-count ratio (Wang and Manning, 2012), cubed to increase
    separation. Features more common in clean texts are dropped so that benign padding cannot mask
    abuse. Features that occur in only one toxic text are dropped to avoid overfitting.
    """
    toxic_features = np.concatenate(list(compress(examples, labels)))
    toxic_features.sort()
    is_first = changes(toxic_features)
    index = KeyIndex(toxic_features[:-1][is_first[:-1] & ~is_first[1:]])
    clean_counts, toxic_counts = counts = np.zeros((2, len(index.keys)))
    for example, label in zip(examples, labels):
        counts[label, index.find(example)[1]] += 1
    toxic_share = (len(toxic_features) + 1) / (sum(map(len, examples)) + 2)
    log_ratio = np.log(
        (toxic_counts / toxic_share + PRIOR_EXAMPLES)
        / (clean_counts / (1 - toxic_share) + PRIOR_EXAMPLES)
    )
    return index.keys[log_ratio > 0], (log_ratio[log_ratio > 0] / 2) ** 3


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
