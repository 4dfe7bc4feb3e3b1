from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted_by_id,
    documents,
    generate_prose,
)
from tickloom.llm import simhash


def reference_fingerprint(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    parent = list(range(num_nodes))

    def find_root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return [find_root(i) for i in range(num_nodes)]


def reference_duplicate_groups(fingerprints: list[int], max_distance: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return reference_connected_components(
        len(fingerprints), np.argwhere(adjacency).tolist()
    )


def test_groups_match_all_pairs_comparison(spark):
    rng = Random(1)
    long_texts = [generate_prose(rng, 2500) for _ in range(4)]
    edited = [
        f"{text} {generate_prose(rng, n)}" for text in long_texts for n in range(1, 12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_texts,
        *edited,
        long_texts[0].upper(),
        *["hot copy"] * 700,
    ]
    rows = collect_sorted_by_id(
        simhash.find_near_duplicate_groups(
            documents(spark, texts, fingerprint="x", root="y")
        )
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == reference_duplicate_groups(
        fingerprints, 2
    )
    assert len({row.component_id for row in rows}) < len(set(fingerprints))


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(0, 256), (1, 2), (2, 256), (2, 3), (3, 20)]
)
def test_spanning_edges_preserve_components_for_any_cell_size(
    spark, distance, cell_size
):
    rng = Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    while len(fingerprints) < 1500:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted(set(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    node_ids = {value: i for i, value in enumerate(signed)}
    edges = simhash.find_spanning_edges(fingerprints_df, distance, cell_size).collect()
    actual = reference_connected_components(
        len(fingerprints), ((node_ids[a], node_ids[b]) for a, b in edges)
    )
    assert actual == reference_duplicate_groups(fingerprints, distance)


def test_edge_count_is_linear_in_dense_group_size(spark):
    dense_df = spark.range(4096).toDF("fingerprint")
    assert simhash.find_spanning_edges(dense_df, 2).count() < 28 * 4096


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b c d", "x"),
        (1, "A B  C d", "y"),
        (1, "A B  C d", "y"),
        (None, "z", "n"),
    ]
    rows += [(5, None, "p"), (6, "", "q"), (7, "alone here", "r")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, place string")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.place for row in collect_sorted_by_id(deduplicated_df)] == [
        "y",
        "p",
        "r",
        "n",
    ]


def test_empty_input_has_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).count() == 0
