import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Row

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)
from tickloom.llm import bm25
from tickloom.llm.decontamination import (
    LeakFinder,
    LeakRules,
    drop_contaminated,
    find_leaks,
    split_items,
)
from tickloom.llm.words import split_words

ITEMS_SCHEMA = "item_id long, question string, answer string"


def reference_bm25_scores(items: list[list[int]], query: set[int]) -> list[float]:
    doc_freqs = Counter(term for item in items for term in set(item))
    avg_length = sum(map(len, items)) / len(items)
    scores = []
    for item in items:
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(item) / avg_length)
        weights = {
            term: math.log(
                1 + (len(items) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (term_freq * (bm25.K1 + 1) / (term_freq + length_norm))
            for term, term_freq in Counter(item).items()
        }
        scores.append(
            sum(weights[term] for term in query & weights.keys())
            / sum(weights.values())
        )
    return scores


def flat(term_lists):
    list_indices = np.repeat(np.arange(len(term_lists)), list(map(len, term_lists)))
    return (
        np.array([term for terms in term_lists for term in terms], np.uint64),
        list_indices,
    )


@pytest.mark.parametrize("common_share", [0, bm25.COMMON_SHARE, 0.99])
@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.7])
def test_wand_search_matches_brute_force_scoring(threshold, common_share, monkeypatch):
    monkeypatch.setattr(bm25, "COMMON_SHARE", common_share)
    monkeypatch.setattr(bm25, "BOUND_BUDGET", 2000)
    rng = np.random.default_rng(0)
    items = [(rng.zipf(1.3, rng.integers(1, 30)) % 300).tolist() for _ in range(90)]
    queries = [(rng.zipf(1.3, rng.integers(0, 80)) % 300).tolist() for _ in range(60)]

    index = bm25.ItemIndex(
        bm25.build_weighted_postings(*flat(items), len(items)), threshold
    )
    hashes, passage_ids = flat(queries)
    in_vocabulary, term_ids = index.terms.find(hashes)
    actual = {
        (p, item_id): score
        for p, item_id, score in index.search(passage_ids[in_vocabulary], term_ids)
    }
    expected = {
        (p, item_id): score
        for p, query in enumerate(queries)
        for item_id, score in enumerate(reference_bm25_scores(items, set(query)))
        if score >= threshold
    }
    assert expected and actual == pytest.approx(expected)


def test_terms_common_to_all_items_are_not_scanned():
    items = [[0, 1, 2, *range(10 * i, 10 * i + 6)] for i in range(1, 2000)]
    index = bm25.ItemIndex(bm25.build_weighted_postings(*flat(items), len(items)), 0.5)
    assert index.rare_lists.sizes.max() == 1


def test_detects_long_item_without_widening_passages_for_short_items():
    rng = Random(16)
    vocabulary = sorted(set(generate_prose(rng, 3000).replace(".", "").split()))

    def generate_text(num_words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=num_words))

    question_lengths = [*[30] * 50, 400, 8000]
    items = [
        Row(item_id=i, question=generate_text(n), answer=generate_text(5))
        for i, n in enumerate(question_lengths)
    ]
    finder = LeakFinder(items, LeakRules())
    assert {
        hit[3] for hit in finder.retrieve(split_words([generate_text(20_000)]))
    } <= {51}
    leaked_texts = [
        f"{generate_text(5000)} {items[i].question} {items[i].answer} {generate_text(9)}"
        for i in (7, 50, 51)
    ]
    detected_ids = [
        [leak["item_id"] for leak in leaks]
        for leaks in finder(leaked_texts).to_pylist()
    ]
    assert detected_ids == [[7], [50], [51]]


@pytest.mark.parametrize("index_bytes", [1 << 20, 4000])
def test_detects_leaks_at_any_offset_without_false_positives(spark, index_bytes):
    rng = Random(6)
    rows = [
        (i, generate_prose(rng, rng.randint(12, 70)), generate_prose(rng, 5))
        for i in range(30)
    ]
    items = spark.createDataFrame(
        [*rows, rows[0], (98, None, None), (99, "", "?!")], ITEMS_SCHEMA
    )

    def pad_with_prose(text: str, num_prefix_words: int) -> str:
        return (
            f"{generate_prose(rng, num_prefix_words)} {text} {generate_prose(rng, 40)}"
        )

    leaked_texts = [
        pad_with_prose(f"{question} {answer}", 9 * i) for i, question, answer in rows
    ]
    leaked_texts[1] = leaked_texts[1].upper().replace(" ", "!! ")
    leaked_texts[2] = pad_with_prose(rows[2][1], 50_000)
    leaked_texts[3] = leaked_texts[3].replace(f" {rows[3][1].split()[6]} ", " changed ")
    reordered_texts = [
        pad_with_prose(" ".join(sorted(f"{q} {a}".split())), 5) for _, q, a in rows
    ]
    clean_texts = [*EDGE_CASE_TEXTS, *reordered_texts, pad_with_prose(rows[4][2], 10)]

    docs = documents(spark, [*leaked_texts, *clean_texts], leaks="old", digest="d")
    actual = collect_sorted_by_id(
        find_leaks(docs, items, LeakRules(index_bytes=index_bytes))
    )
    expected = [[i] for i in range(30)] + [[]] * len(clean_texts)
    assert [[leak.item_id for leak in row.leaks] for row in actual] == expected
    assert [row.contaminated for row in actual] == list(map(bool, expected))
    assert (actual[2].leaks[0].question_overlap, actual[2].leaks[0].answer_overlap) == (
        1,
        0,
    )
    leak = actual[5].leaks[0]
    assert leaked_texts[5][leak.start : leak.end] == " ".join(rows[5][1:]).rstrip(".")


def test_splits_item_text_into_question_and_answer(spark):
    rows = list(enumerate(["why? a b", "a b\nc d", "a", None]))
    items = collect_sorted_by_id(
        split_items(spark.createDataFrame(rows, ["item_id", "text"])), "item_id"
    )
    assert items == [(0, "why?", "a b"), (1, "a b c", "d"), (2, "a", ""), (3, "", "")]


def test_drop_contaminated_preserves_columns_and_handles_empty_input(spark):
    docs = documents(
        spark, ["what is six times seven? 42", "other", None], contaminated="mine"
    )
    items = spark.createDataFrame(
        [(None, "What is six times seven", "42")], ITEMS_SCHEMA
    )
    assert (
        collect_sorted_by_id(drop_contaminated(docs, items))
        == collect_sorted_by_id(docs)[1:]
    )
    assert drop_contaminated(docs, items.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), items).count() == 0
