"""Detect benchmark contamination in training documents.

Each document is split into overlapping passages, long enough for an item to fit entirely in one.
Each passage queries a BM25 index of the items. High-scoring candidates are then verified by the
n-gram overlap of their question and answer with the passage. Items are grouped by length, with a
passage size per group, because a long passage contains most of the words of any short item.

The index is broadcast, so the corpus is scanned without a shuffle. A benchmark too large for one
broadcast is partitioned, with one index and one corpus scan per partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import lengths_to_offsets, per_text
from tickloom.llm.bm25 import ItemIndex, build_weighted_postings
from tickloom.llm.columns import (
    WORD_PATTERN,
    stash_columns,
    null_to_empty,
    restore_columns,
)
from tickloom.llm.words import TokenizedTexts, split_words
from tickloom.operators.joins import union_all
from tickloom.sources.scratch import materialize

# Word n-gram size used to measure overlap, ignoring case and punctuation.
NGRAM_WORDS = 3

# Minimum stride between passages, in words. A passage is two strides long.
MIN_STRIDE = 64

# Items share a stride if their length is at most this multiple of the stride the shortest needs.
LENGTH_RATIO = 3

_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_LEAKS_SCHEMA = """array<struct<item_id: long, score: double, question_overlap: double,
    answer_overlap: double, start: long, end: long>>"""


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying a benchmark item as leaked.

    An item is a candidate if its BM25 score, normalised by its self-score, is at least `min_score`.
    It has leaked if its question and answer both reach `min_overlap`, or if either does with at
    least `min_words_alone` matched words. Each broadcast index covers about `index_bytes` of item
    text.
    """

    min_score: float = 0.5
    min_overlap: float = 0.6
    min_words_alone: int = 8
    index_bytes: int = 8 << 20


def split_items(benchmark_df: DataFrame, answer_fraction: float = 0.25) -> DataFrame:
    """Split each item's `text`, which ends with its answer, into `item_id, question, answer`.

    The answer starts after the first word that ends in a question mark. If there is none, the
    answer is the last `answer_fraction` of the words.
    """
    words = F.col("words")
    question_mark_pos = F.array_position(
        F.transform(words, lambda word: word.endswith("?")), True
    )
    question_length = F.when(question_mark_pos > 0, question_mark_pos).otherwise(
        F.ceil(F.size(words) * (1 - answer_fraction))
    )
    return benchmark_df.select(
        "item_id",
        F.regexp_extract_all(null_to_empty("text"), F.lit(WORD_PATTERN), 0).alias(
            "words"
        ),
    ).select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    docs_df: DataFrame, items_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add `contaminated` and `leaks` columns to `docs_df`, given `item_id, question, answer` items.

    `leaks` holds the best passage for each leaked item: `item_id`, `score`, both overlaps, and the
    `start` and `end` of the match in code points. Null and empty texts are never contaminated, and
    items without words never match. A question or answer without words has a null overlap and is
    not required to match. Items are deduplicated. Input columns with the same names as the output
    columns are replaced.
    """
    spark = docs_df.sparkSession
    partitions = _partition_items(items_df, rules.index_bytes)
    if len(partitions) == 1:
        annotated_df = stash_columns(
            docs_df,
            _build_leaks_column(spark, partitions[0].collect(), rules).alias("leaks"),
        )
    else:
        digest = F.sha2(null_to_empty("text"), 256).alias("digest")
        scan_dfs = (
            docs_df.select(
                digest,
                F.explode(
                    _build_leaks_column(spark, partition_df.collect(), rules)
                ).alias("leak"),
            )
            for partition_df in partitions
        )
        leaks_df = (
            union_all([materialize(scan_df, "leaks") for scan_df in scan_dfs])
            .groupBy("digest")
            .agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
        )
        annotated_df = (
            stash_columns(docs_df, digest)
            .join(materialize(leaks_df, "leaks"), "digest", "left")
            .withColumn("leaks", F.coalesce("leaks", F.array().cast(_LEAKS_SCHEMA)))
        )
    flagged_df = annotated_df.withColumn("contaminated", F.size("leaks") > 0)
    return restore_columns(flagged_df, docs_df, "contaminated", "leaks")


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows of `docs_df` that contain a leaked item, leaving the rest unchanged."""
    return restore_columns(
        find_leaks(stash_columns(docs_df, "text"), items_df, rules).filter(
            "NOT contaminated"
        ),
        docs_df,
    )


class LeakFinder:
    """Searches chunks of documents for leaks, using BM25 indexes and the items' word hashes."""

    def __init__(self, items: list[Row], rules: LeakRules):
        words = split_words(
            [part for item in items for part in (item.question, item.answer)]
        )
        self.rules = rules
        self.item_ids = [item.item_id for item in items]
        self.words = words.hashes
        self.parts = lengths_to_offsets(words.per_text)
        postings = build_weighted_postings(words.hashes, words.texts // 2, len(items))
        self.indexes = {
            stride: ItemIndex(postings.of_items(item_mask), rules.min_score)
            for stride, item_mask in _group_by_stride(np.diff(self.parts[::2]))
        }

    def __call__(self, texts: list[str]) -> pa.Array:
        words = split_words(texts)
        best_leaks = [{} for _ in texts]
        for row, start, stop, item, score in self.retrieve(words):
            if verified := self._verify(item, words.hashes[start:stop].tolist()):
                n_matched, overlaps, first, last = verified
                char_start, char_end = (
                    words.starts[[start + first, start + last]] - words.text_starts[row]
                )
                char_end += words.lengths[start + last]
                leak = (self.item_ids[item], score, *overlaps, char_start, char_end)
                if n_matched > best_leaks[row].get(item, (0,))[0]:
                    best_leaks[row][item] = n_matched, leak
        return pa.array(
            [[leak for _, leak in doc_leaks.values()] for doc_leaks in best_leaks],
            pa.list_(_LEAK_TYPE),
        )

    def retrieve(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (text index, passage start, passage stop, item index, score) for each BM25 hit."""
        word_offsets = lengths_to_offsets(words.per_text)
        text_ids = words.texts
        for stride, index in self.indexes.items():
            passage_offsets = lengths_to_offsets(words.per_text // stride + 2)
            positions, terms = index.terms.find(words.hashes)
            rows = text_ids[positions]
            passages = (
                passage_offsets[rows] + (positions - word_offsets[rows]) // stride
            )
            queries = np.concatenate([passages, passages + 1]), np.tile(terms, 2)
            for passage, item, score in index.search(*queries):
                row = np.searchsorted(passage_offsets, passage, side="right") - 1
                midpoint = word_offsets[row] + (passage - passage_offsets[row]) * stride
                start = max(midpoint - stride, word_offsets[row])
                yield row, start, min(
                    midpoint + stride, word_offsets[row + 1]
                ), item, score

    def _verify(self, item: int, passage: list[int]) -> tuple | None:
        """Check a candidate's n-gram overlap with `passage`, returning None if it is not a leak.

        Otherwise return the matched word count, both overlaps, and the positions of the first and
        last matched words in the passage.
        """
        counts, overlaps, positions = [], [], []
        for part in (2 * item, 2 * item + 1):
            words = self.words[self.parts[part] : self.parts[part + 1]].tolist()
            ngram_size = min(NGRAM_WORDS, len(words))
            ngram_index = {
                ngram: pos
                for pos, ngram in reversed(list(_enumerate_ngrams(passage, ngram_size)))
            }
            matches = [
                (pos, ngram_index[ngram])
                for pos, ngram in _enumerate_ngrams(words, ngram_size)
                if ngram in ngram_index
            ]
            counts.append(
                len({pos + k for pos, _ in matches for k in range(ngram_size)})
            )
            overlaps.append(counts[-1] / len(words) if words else None)
            positions += [
                passage_pos + k
                for _, passage_pos in matches
                for k in (0, ngram_size - 1)
            ]
        required = [
            (n, overlap) for n, overlap in zip(counts, overlaps) if overlap is not None
        ]
        passing = [n for n, overlap in required if overlap >= self.rules.min_overlap]
        if (
            len(passing) < len(required)
            and max(passing, default=0) < self.rules.min_words_alone
        ):
            return None
        return (
            (sum(counts), overlaps, min(positions), max(positions))
            if positions
            else None
        )


def _group_by_stride(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(stride, item_mask)` groups with no item longer than its stride. Skip empty items."""
    stride = 0
    while (remaining := lengths > stride).any():
        item_mask = remaining & (
            lengths <= LENGTH_RATIO * max(lengths[remaining].min(), MIN_STRIDE)
        )
        stride = int(lengths[item_mask].max(initial=MIN_STRIDE))
        yield stride, item_mask


def _enumerate_ngrams(words: list[int], ngram_size: int) -> Iterator[tuple[int, tuple]]:
    return enumerate(zip(*(words[k:] for k in range(ngram_size))))


def _partition_items(items_df: DataFrame, partition_bytes: int) -> list[DataFrame]:
    """Hash-partition items into deduplicated, sorted DataFrames of about `partition_bytes` each."""
    texts_df = items_df.select(
        "item_id",
        null_to_empty("question").alias("question"),
        null_to_empty("answer").alias("answer"),
    )
    (total_bytes,) = texts_df.agg(
        F.sum(F.octet_length(F.concat("question", "answer")) + 16)
    ).first()
    n_partitions = (total_bytes or 0) // partition_bytes + 1
    partition_id = F.pmod(F.xxhash64(*texts_df.columns), n_partitions)
    return [
        texts_df.filter(partition_id == k).distinct().orderBy(*texts_df.columns)
        for k in range(n_partitions)
    ]


def _build_leaks_column(
    spark: SparkSession, items: list[Row], rules: LeakRules
) -> Column:
    broadcast_finder = spark.sparkContext.broadcast(
        cloudpickle.dumps(LeakFinder(items, rules))
    )
    finder_cache = []

    def search(texts: list[str]) -> pa.Array:
        if not finder_cache:
            finder_cache.append(cloudpickle.loads(broadcast_finder.value))
        return finder_cache[0](texts)

    return F.sort_array(per_text(search, "text", _LEAKS_SCHEMA))
