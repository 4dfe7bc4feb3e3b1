"""Language identification with support for multilingual documents.

Each word's likelihood under each language is computed from its character n-grams. A document is
modelled as a mixture in which every word comes from one language, with proportions estimated by
expectation-maximisation (EM). The selected language set maximises the likelihood after a
per-language penalty (cf. Lui, Lau and Baldwin, 2014).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    CHUNK_BYTES,
    lengths_to_offsets,
    lengths_to_segment_ids,
    per_text,
    ranges,
    slice_by_size,
    make_struct_array,
)
from tickloom.llm.columns import null_to_empty, with_struct_fields
from tickloom.llm.words import TokenizedTexts, combine_hashes, split_words

UNDETERMINED = "und"
MAX_ORDER = 4

# The model stores one value per language and n-gram bucket, so these limits cap it at 128 MiB.
NUM_BUCKETS = 1 << 17
MAX_LANGUAGES = 256

# Weight for interpolating each language's n-gram frequencies with the cross-language average.
SMOOTHING = 0.01

# Each additional language must improve the log-likelihood by this value times log(word count).
PENALTY = 2.0

# EM has converged for a document once no proportion changes by more than this.
TOLERANCE = 1e-3
MAX_ITERATIONS = 100

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams, with one row for each of the sorted `languages`."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit an n-gram model on the full `text` of rows with a non-null `lang`, including duplicates."""
    labelled_df = docs.filter("lang IS NOT NULL").select(
        "lang", null_to_empty("text").alias("text")
    )
    language_rows = (
        labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    languages = tuple(sorted(row.lang for row in language_rows))
    totals = (
        labelled_df.mapInArrow(
            partial(_count_ngrams, languages=languages), "cell long, n long"
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), NUM_BUCKETS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mean_freqs = (freqs.sum(axis=0) + 1 / NUM_BUCKETS) / (len(languages) + 1)
    return LanguageModel(
        languages, np.log((1 - SMOOTHING) * freqs + SMOOTHING * mean_freqs)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Add `lang_pred`, `score` and `languages` to each row of `docs`, using only its full `text`.

    `languages` lists the selected languages and their word shares in descending order, and
    `lang_pred` is the first. `score` is that language's share in the mixture over all languages.
    Null text, text with no letters, or a model with no languages yields `und`, 0 and an empty list.
    Ties are broken by language name. Existing columns with the output names are overwritten.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = np.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: list[str]) -> pa.Array:
        shares, scores = np.zeros((2, len(texts), len(labels)))
        valid_idx = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
        if valid_idx and len(labels) > 1:
            words = split_words([texts[i] for i in valid_idx], str.isalpha)
            likelihoods = _word_likelihoods(words, broadcast_log_probs.value)
            shares[valid_idx, :-1], scores[valid_idx, :-1] = _select_languages(
                likelihoods, words.per_text, penalty
            )
        order = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, order, axis=1)
        top_idx = np.where(sorted_shares[:, 0] > 0, order[:, 0], -1)
        selected = make_struct_array(
            lang=labels[order[sorted_shares > 0]],
            share=sorted_shares[sorted_shares > 0],
        )
        return make_struct_array(
            lang_pred=labels[top_idx],
            score=np.minimum(scores[np.arange(len(texts)), top_idx], 1),
            languages=pa.ListArray.from_arrays(
                lengths_to_offsets((sorted_shares > 0).sum(axis=1)), selected
            ),
        )

    return with_struct_fields(docs, per_text(predict_batch, "text", _RESULT_SCHEMA))


def estimate_mixture_proportions(
    likelihoods: np.ndarray, lengths: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run batched EM and return each document's language proportions and log-likelihood.

    `likelihoods` has shape (languages, words), for concatenated documents of `lengths` words each.
    `language_mask` has shape (documents, languages) and marks each document's allowed languages.
    """
    shares = (language_mask / language_mask.sum(axis=1, keepdims=True)).T.astype(
        likelihoods.dtype
    )
    active_idx = np.arange(len(lengths))
    active_likelihoods = likelihoods
    for _ in range(MAX_ITERATIONS):
        sizes = lengths[active_idx]
        posterior = active_likelihoods * np.repeat(shares[:, active_idx], sizes, axis=1)
        posterior /= posterior.sum(axis=0)
        new_shares = (
            np.add.reduceat(posterior, lengths_to_offsets(sizes)[:-1], axis=1) / sizes
        )
        unconverged = np.abs(new_shares - shares[:, active_idx]).max(axis=0) > TOLERANCE
        shares[:, active_idx] = new_shares
        if not unconverged.any():
            break
        active_idx = active_idx[unconverged]
        active_likelihoods = active_likelihoods.compress(
            np.repeat(unconverged, sizes), axis=1
        )
    word_log_probs = np.log(
        (likelihoods * np.repeat(shares, lengths, axis=1)).sum(axis=0)
    )
    return shares.T, np.add.reduceat(
        word_log_probs, lengths_to_offsets(lengths)[:-1], dtype=np.float64
    )


def _select_languages(
    likelihoods: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's proportions over its best language subset and over all languages.

    The candidates are the top-k languages of the full mixture, for k = 1, 2, ... The full mixture's
    likelihood is an upper bound, so a document's search stops once that bound minus the penalty
    cannot beat its best score.
    """
    full_mask = np.ones((len(lengths), len(likelihoods)), bool)
    full_shares, upper_bound = estimate_mixture_proportions(
        likelihoods, lengths, full_mask
    )
    rank = np.argsort(np.argsort(-full_shares, axis=1, kind="stable"), axis=1)
    language_cost = penalty * np.log(lengths + 1)
    offsets = lengths_to_offsets(lengths)
    best_shares = np.zeros_like(full_shares)
    best_scores = np.full(len(lengths), -np.inf)
    for k in range(1, len(likelihoods) + 1):
        active_idx = np.flatnonzero(upper_bound - k * language_cost > best_scores)
        if not len(active_idx):
            break
        active_likelihoods = likelihoods.take(
            ranges(offsets[active_idx], lengths[active_idx]), axis=1
        )
        shares, scores = estimate_mixture_proportions(
            active_likelihoods, lengths[active_idx], rank[active_idx] < k
        )
        scores -= k * language_cost[active_idx]
        improved = scores > best_scores[active_idx]
        best_shares[active_idx[improved]], best_scores[active_idx[improved]] = (
            shares[improved],
            scores[improved],
        )
    return best_shares, full_shares


def _word_likelihoods(
    words: TokenizedTexts, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return a (languages, words) likelihood matrix, relative to each word's most likely language.

    N-grams of different orders cover the same characters, so the orders are averaged.
    """
    _, unique_idx, inverse_idx = np.unique(
        words.hashes, return_index=True, return_inverse=True
    )
    log_likelihoods = np.zeros((len(log_probabilities), len(unique_idx)))
    for word_ids, buckets in _hash_ngrams(words, unique_idx):
        log_likelihoods += [
            np.bincount(word_ids, row[buckets], len(unique_idx))
            for row in log_probabilities
        ]
    log_ratios = np.maximum(
        (log_likelihoods - log_likelihoods.max(axis=0)) / MAX_ORDER, -20
    )
    return np.exp(log_ratios).astype(np.float32).take(inverse_idx, axis=1)


def _hash_ngrams(
    words: TokenizedTexts, selected_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word IDs and hash buckets for the n-grams of the selected words, padded at both ends."""
    for chunk in slice_by_size(words.lengths[selected_idx], CHUNK_BYTES):
        padded_lengths = words.lengths[selected_idx[chunk]] + 2
        codes = words.codes[
            ranges(words.starts[selected_idx[chunk]] - 1, padded_lengths)
        ]
        word_ids = lengths_to_segment_ids(padded_lengths) + chunk.start
        hashes = np.ones(len(codes) + 1, np.uint64)
        for offset in range(MAX_ORDER):
            hashes = combine_hashes(hashes[:-1], codes[offset:])
            within_word = word_ids[offset:] == word_ids[: len(hashes)]
            yield word_ids[offset:][within_word], (
                hashes[within_word] & (NUM_BUCKETS - 1)
            ).view(np.int64)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    counts_by_language = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            bucket_counts = counts_by_language.setdefault(
                language, np.zeros(NUM_BUCKETS)
            )
            for chunk in slice_by_size(
                pc.binary_length(texts).to_numpy() + 1, CHUNK_BYTES
            ):
                words = split_words(texts[chunk].to_pylist(), str.isalpha)
                _, unique_idx, word_counts = np.unique(
                    words.hashes, return_index=True, return_counts=True
                )
                for word_ids, buckets in _hash_ngrams(words, unique_idx):
                    bucket_counts += np.bincount(
                        buckets, word_counts[word_ids], NUM_BUCKETS
                    )
    for language, bucket_counts in counts_by_language.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        flat_idx = languages.index(language) * NUM_BUCKETS + nonzero_buckets
        yield pa.record_batch(
            {"cell": flat_idx, "n": bucket_counts[nonzero_buckets].astype(np.int64)}
        )
