"""Near-duplicate detection with SimHash and a byte-position inverted index.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their bytes. The index
keeps a posting list for each (position, byte). Matching bytes are counted per pair from those
lists, and only candidates with at least 8 - d matches get an exact distance check.

A global index would have posting lists of n / 256 entries, so fingerprints are bucketed by subsets
of their bytes, chosen so that every near-duplicate pair shares a bucket. Fingerprints are
deduplicated first, and oversized buckets are split further so that all but d bytes are fixed. This
bounds the bucket size at 256 ** d entries, regardless of the corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    changes,
    per_text,
    ranges,
    slice_by_size,
    rebatch_by_group,
)
from tickloom.llm.columns import stash_columns, restore_columns
from tickloom.operators.joins import join_salted
from tickloom.operators.network.rings import ring_roots
from tickloom.session import get_shuffle_partition_count
from tickloom.sources.scratch import materialize

FINGERPRINT_BYTES = 8
HASH_SEED = 42

# Larger buckets are split on additional byte positions. This does not affect the results.
BUCKET_SIZE = 256

# Number of index entries processed per vectorised step.
BIT_COUNT_BUDGET = 1 << 20


def fingerprint(text_col: str, shingle_words: int = 3) -> Column:
    """Return the SimHash of `text_col` as a signed 64-bit integer.

    Text is lower-cased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, including duplicates. A text shorter than
    `shingle_words` words forms a single shingle. Null texts and texts without words hash to 0.
    """
    return per_text(
        partial(_compute_fingerprints, shingle_words=shingle_words), text_col, "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for each row of `docs`, including duplicates.

    `component_id` is the minimum `doc_id` in the connected component, where edges link fingerprints
    within Hamming distance `max_distance`. Texts without words share fingerprint 0 and are linked
    as usual. Rows with a null `doc_id` are also linked, but never supply the component ID. Other
    input columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")),
        "simhashes",
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-simhashes",
    )
    edges = materialize(
        find_spanning_edges(distinct_fingerprints, max_distance, bucket_size),
        "simhash-links",
    )
    roots = ring_roots(edges.toDF("login1", "login2")).selectExpr(
        "login AS fingerprint", "root"
    )
    component_ids = (
        roots.join(distinct_fingerprints, "fingerprint")
        .groupBy("root")
        .agg(F.min("first_id").alias("linked_id"))
    )
    components = distinct_fingerprints.join(
        join_salted(roots, component_ids, ["root"], "fingerprint"),
        "fingerprint",
        "left",
    ).selectExpr("fingerprint", "coalesce(linked_id, first_id) AS component_id")
    return join_salted(fingerprints, components, ["fingerprint"], "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each near-duplicate group, with all its columns.

    Rows that share a `doc_id` are deduplicated to the one whose text sorts first. Rows with a null
    `doc_id` cannot be identified, so they are all kept.
    """
    canonical_ids = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    stashed = stash_columns(docs, "doc_id")
    text_col = f"carried_{[name.lower() for name in docs.columns].index('text')}"
    deduplicated = (
        stashed.join(canonical_ids, "doc_id", "left_semi")
        .withColumn(
            "place",
            F.expr(f"row_number() OVER (PARTITION BY doc_id ORDER BY {text_col})"),
        )
        .filter("place = 1")
        .drop("place")
    )
    return restore_columns(
        deduplicated.unionByName(stashed.filter("doc_id IS NULL")), docs
    )


def find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return fingerprint edges that give the same connected components as all near-duplicate pairs.

    Each bucket emits a spanning forest, so it has fewer edges than fingerprints no matter how many
    of its pairs match.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    masks = _build_bucket_masks(max_distance)
    sub_bucket_masks = F.create_map(
        *(_long_literal(item) for pair in masks.items() for item in pair)
    )
    bucket_key = F.expr("fingerprint & mask")
    entries = distinct_fingerprints.select(
        "fingerprint", F.explode(_long_literal(list(masks))).alias("mask")
    )
    entries = entries.withColumn("fixed", bucket_key)
    oversized_buckets = materialize(
        entries.groupBy("mask", "fixed").count().filter(F.col("count") > bucket_size),
        "crowded-cells",
    )
    final_masks = F.when(F.col("count").isNull(), F.array("mask")).otherwise(
        sub_bucket_masks[F.col("mask")]
    )
    return (
        entries.join(oversized_buckets, ["mask", "fixed"], "left")
        .select("fingerprint", F.explode(final_masks).alias("mask"))
        .withColumn("fixed", bucket_key)
        .repartition(
            get_shuffle_partition_count(distinct_fingerprints.sparkSession),
            "mask",
            "fixed",
        )
        .sortWithinPartitions("mask", "fixed", "fingerprint")
        .mapInArrow(
            partial(_find_edges_in_buckets, max_distance=max_distance),
            "one long, other long",
        )
    )


def _compute_fingerprints(texts: list[str], shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), 8 * FINGERPRINT_BYTES), bool)
    for row, text in enumerate(texts):
        words = text.encode().lower().split()
        shingles = zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
        digests = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
        )
        hash_bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, 8 * FINGERPRINT_BYTES
        )
        bits[row] = 2 * hash_bits.sum(axis=0, dtype=np.uint32) > len(hash_bits)
    return pa.array(np.packbits(bits).view(">i8").astype(np.int64))


def _long_literal(value: int | list[int]) -> Column:
    if isinstance(value, list):
        return F.array(*map(_long_literal, value))
    return F.lit(value).cast("long")


def _build_bucket_masks(max_distance: int) -> dict[int, list[int]]:
    """Map each bucket's byte mask to the masks used to split it when it is oversized.

    If a fingerprint is divided into d + 2 blocks, d differing bits leave at least two unchanged.
    """

    def to_mask(positions: set[int]) -> int:
        mask_bytes = bytes(
            255 * (position in positions) for position in range(FINGERPRINT_BYTES)
        )
        return int.from_bytes(mask_bytes, "little", signed=True)

    blocks = [
        set(block.tolist())
        for block in np.array_split(np.arange(FINGERPRINT_BYTES), max_distance + 2)
    ]
    byte_subsets = [
        set(subset)
        for subset in combinations(
            range(FINGERPRINT_BYTES), FINGERPRINT_BYTES - max_distance
        )
    ]
    return {
        to_mask(left | right): [
            to_mask(subset) for subset in byte_subsets if left | right <= subset
        ]
        for left, right in combinations(blocks, 2)
    }


def _find_edges_in_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "mask", "fixed"):
        batch = batch.filter(changes(*(column.to_numpy() for column in batch.columns)))
        fingerprints, masks, bucket_keys = (
            column.to_numpy() for column in batch.columns
        )
        roots = np.arange(len(fingerprints))
        bucket_ids = np.cumsum(changes(masks, bucket_keys))
        for left, right in _find_candidate_pairs(
            fingerprints, masks, bucket_ids, FINGERPRINT_BYTES - max_distance
        ):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            _union_components(roots, left[is_match], right[is_match])
        is_child = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {"one": fingerprints[roots[is_child]], "other": fingerprints[is_child]}
        )


def _find_candidate_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, bucket_ids: np.ndarray, min_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of same-bucket pairs that match in at least `min_bytes` byte positions."""
    byte_values = fingerprints.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
    is_indexed = masks.view(np.uint8).reshape(-1, FINGERPRINT_BYTES) == 0
    # If the bucket key alone has enough bytes, index one of them so that every pair is emitted.
    all_pairs_rows = np.flatnonzero((~is_indexed).sum(axis=1) >= min_bytes)
    is_indexed[all_pairs_rows, is_indexed[all_pairs_rows].argmin(axis=1)] = True
    required_matches = min_bytes - (~is_indexed).sum(axis=1)

    rows, positions = np.nonzero(is_indexed)
    terms = (bucket_ids[rows] * FINGERPRINT_BYTES + positions) * 256 + byte_values[
        rows, positions
    ]
    order = np.argsort(terms, kind="stable")
    postings = rows[order]
    tail_starts = np.argsort(order) + 1
    tail_lengths = np.searchsorted(terms[order], terms, side="right") - tail_starts

    for chunk in slice_by_size(
        np.bincount(rows, tail_lengths, len(fingerprints)).astype(np.int64),
        BIT_COUNT_BUDGET,
    ):
        entries = slice(*np.searchsorted(rows, [chunk.start, chunk.stop]))
        matched_rows = postings[ranges(tail_starts[entries], tail_lengths[entries])]
        pair_keys = (
            np.repeat(rows[entries], tail_lengths[entries]) * len(fingerprints)
            + matched_rows
        )
        unique_pairs, match_counts = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(unique_pairs, len(fingerprints))
        is_candidate = match_counts >= required_matches[left]
        yield left[is_candidate], right[is_candidate]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, pointing every row at its component's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
