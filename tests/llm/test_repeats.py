import os
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tickloom.llm import anchors, repeats
from tickloom.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array


def reference_remove_repeats(rows, window: int) -> list[tuple]:
    """Compute the expected `(doc_id, spans, kept)` rows with a dictionary lookup per window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for i in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[i : i + window], doc_id)
    results = []
    for doc_id, data in texts:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[i : i + window]] < doc_id:
                removed_mask[i : i + window] = True
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if removed
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append((doc_id, [(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return sorted(results, key=repr)


def assert_matches_reference(spark, rows, window: int, **options):
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    result_rows = repeats.remove_repeats(docs_df, window, **options).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == reference_remove_repeats(rows, window)
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in result_rows)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), min_size=1, max_size=60
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    order, rank = build_suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert build_lcp_array(data, order, rank, 21).tolist() == [
        0,
        *np.minimum(lcp_lengths, 21),
    ]


@given(
    st.lists(
        st.dictionaries(
            st.binary(min_size=2, max_size=2), st.integers(0, 9), min_size=1
        )
    )
)
def test_merge_runs_keeps_min_value_per_key(tables):
    tables.append({b"a\0": 5})
    runs = [
        (np.array(sorted(t), "S2"), np.array([t[key] for key in sorted(t)]))
        for t in tables
    ]
    keys, values = merge_runs(runs)
    expected = sorted({key for table in tables for key in table})
    assert keys.tobytes() == b"".join(expected)
    assert values.tolist() == [
        min(table.get(key, 9) for table in tables) for key in expected
    ]


def test_duplicates_repeated_passages_and_edge_cases_match_reference(spark):
    rng = Random(3)
    base = generate_prose(rng, 900, "aéb漢cd")
    passage = generate_prose(rng, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base[:900] + "#" + base[900:],
        base[2000:2049] + "!",
    ]
    texts += [
        f"{generate_prose(rng, 5)} {passage[: rng.randint(40, 90)]}"
        for _ in range(4000)
    ]
    texts += ["x" * 49, "x" * 50, "x" * 51, generate_prose(rng, 30_000) + base]
    texts += ["ab " * 100_000, "ab " * 50_000 + "#" + "ab " * 50_000, passage * 3000]
    ids = rng.sample(range(-500, 5000), len(texts))
    rows = [*zip(ids, texts), (ids[20], base), (ids[21], passage * 2), (None, base)]
    assert_matches_reference(spark, rows, 50)


@pytest.mark.parametrize("window", [1, 7, 16])
def test_matches_reference_when_small_alphabet_splits_anchors_across_shards(
    spark, window
):
    rng = Random(window)
    texts = ["".join(rng.choices("ab\0", [9, 9, 1], k=length)) for length in range(300)]
    assert_matches_reference(
        spark, list(enumerate(texts))[::-1], window, shard_bytes=2000
    )


def test_hot_passage_is_distributed_across_small_shards(spark):
    text = generate_prose(Random(4), 40).encode()
    texts_df = spark.createDataFrame(
        [(i, text) for i in range(30_000)], "doc_id long, content binary"
    )
    routed = anchors.routes(texts_df, 50, buckets=8).collect()
    shard_ids = np.concatenate(
        [
            np.frombuffer(ranges, anchors.WINDOW_RANGE_DTYPE)["home"]
            for _, ranges in routed
        ]
    )
    assert len(routed) == 30_000
    assert np.unique(shard_ids, return_counts=True)[1].max() <= 4 * anchors.GROUP_PIECES


def test_handles_empty_input_unique_text_and_column_name_collisions(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
    text = generate_prose(Random(5), 50)
    row = repeats.remove_repeats(
        documents(spark, [text], content="c", kept="k")
    ).first()
    assert (row.content, bytes(row.kept), row.spans) == ("c", text.encode(), [])
