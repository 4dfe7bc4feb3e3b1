"""Assign text to suffix-array shards so that identical windows are co-located.

A window is a fixed-length byte range starting at any offset in a document. Its *anchor*, or
minimizer, is the minimum hash of its k-grams (winnowing; Schleimer, Wilkerson and Aiken, 2003).
Identical windows share an anchor, and adjacent windows usually do; such a run is a *piece*.

A piece whose anchor occurs in no other document cannot be a duplicate and is dropped. An anchor's
remaining pieces form *groups* of bounded size. Each group is routed by the shard key (`home`) of
its first piece, a hash of that piece's document and page. Copies of a passage therefore reach the
same task as long contiguous ranges. An anchor with multiple groups is flagged as `split`, and only
its windows need merging across tasks. Hash collisions send extra text to the shards but never
cause a missed match.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.batches import (
    changes,
    lengths_to_offsets,
    pack_records,
    apply_per_bucket,
    run_starts,
    mix64,
    slice_by_size,
    unpack_records,
)

GROUP_PIECES = 1024
PAGE_BYTES = 1024

# An anchor with at least this many pieces in a batch is grouped map-side, before the shuffle.
LOCAL_GROUP_PIECES = 64

# Bytes of text per emitted batch of pieces, and per vectorised hashing step.
EMIT_BATCH_BYTES = 8 << 20
HASH_SEGMENT_BYTES = 1 << 17

# (document id, byte offset in the document, content starting at that offset)
Segment = tuple[int, int, bytes]

_HASH_BASE = 0x9E3779B97F4A7C15

_LOCATION_FIELDS = [("doc_id", "i8"), ("start", "u4"), ("windows", "u2")]

# A piece with zero windows is a marker that its anchor has another group elsewhere. An anchor's
# high 32 bits determine its bucket, so only the low 32 bits are shuffled.
PIECE_DTYPE = np.dtype([("anchor", "u8"), *_LOCATION_FIELDS])
_SHUFFLE_PIECE_DTYPE = np.dtype([("anchor", "u4"), *_LOCATION_FIELDS])
_ROUTED_PIECE_DTYPE = np.dtype([*_LOCATION_FIELDS, ("home", "i8"), ("split", "?")])
WINDOW_RANGE_DTYPE = np.dtype(
    [("start", "u4"), ("windows", "u4"), ("home", "i8"), ("split", "?")]
)


def routes(texts_df: DataFrame, window: int, buckets: int) -> DataFrame:
    """Return the candidate duplicate ranges of `content` for each `doc_id` that has any.

    The `stretches` column holds the ranges as packed `WINDOW_RANGE_DTYPE` records.

    Pieces are shuffled as packed records, by anchor and then by document. Frequent anchors are
    grouped map-side to limit skew, so each sends only a few pieces per `EMIT_BATCH_BYTES` to its
    bucket. Sorting within partitions keeps the groups deterministic across task retries.
    """
    pieces_df = texts_df.sortWithinPartitions("doc_id", "content").mapInArrow(
        partial(_emit_pieces, window=window, buckets=buckets),
        "bucket long, pieces binary",
    )
    routed_df = apply_per_bucket(
        pieces_df, lambda table: _route_bucket(table, buckets), pieces_df.schema
    )
    return apply_per_bucket(
        routed_df, _merge_adjacent_pieces, "doc_id long, stretches binary"
    )


def split_into_pieces(segments: list[Segment], window: int) -> np.ndarray:
    """Split segments into `PIECE_DTYPE` records. Each segment must contain at least one window."""
    doc_ids, doc_offsets, contents = zip(*segments)
    data = np.frombuffer(b"".join(contents), np.uint8)
    offsets = lengths_to_offsets(np.array([len(content) for content in contents]))
    # Longer k-grams give fewer chance matches but produce more pieces.
    kgram_size = (3 * window + 4) // 5
    hashes = _sliding_reduce(data.astype(np.uint64), kgram_size, _combine_hashes)
    anchors = _sliding_reduce(
        mix64(hashes), window - kgram_size + 1, lambda a, b, _: np.minimum(a, b)
    )

    # Also split at fixed intervals to cap piece length, and where windows cross a segment boundary.
    is_boundary = np.append(changes(anchors), True)
    is_boundary[:: PAGE_BYTES * 16] = True
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - window + 1] = True
    bounds = np.flatnonzero(is_boundary)
    segment_ids = np.repeat(
        np.arange(len(contents)), np.diff(np.searchsorted(bounds[:-1], offsets))
    )
    in_segment = bounds[:-1] + window <= offsets[segment_ids + 1]
    starts = bounds[:-1][in_segment]
    segment_ids = segment_ids[in_segment]

    pieces = np.empty(len(starts), PIECE_DTYPE)
    pieces["anchor"], pieces["doc_id"] = (
        mix64(anchors[starts]),
        np.array(doc_ids)[segment_ids],
    )
    pieces["start"], pieces["windows"] = (
        starts + (doc_offsets - offsets[:-1])[segment_ids],
        np.diff(bounds)[in_segment],
    )
    return pieces


def _sliding_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `length` values, doubling the covered span on each pass."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    return left * np.uint64(pow(_HASH_BASE, covered, 1 << 64)) + right


def _emit_pieces(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["content"]).to_numpy(), EMIT_BATCH_BYTES
        ):
            segments = [
                (
                    doc_id,
                    start,
                    content[start : start + HASH_SEGMENT_BYTES + window - 1],
                )
                for doc_id, content in zip(*batch[row_slice].to_pydict().values())
                for start in range(0, len(content) - window + 1, HASH_SEGMENT_BYTES)
            ]
            chunks = slice_by_size(
                np.array([len(segment[2]) for segment in segments]), HASH_SEGMENT_BYTES
            )
            unsalted = np.concatenate(
                [split_into_pieces(segments[chunk], window) for chunk in chunks]
            )
            pieces = _salt_frequent_anchors(unsalted)
            bucket_ids = (pieces["anchor"] >> 32) * np.uint64(buckets) >> 32
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
            )
            shuffle_records = pieces.take(order).astype(_SHUFFLE_PIECE_DTYPE)
            yield pa.record_batch(
                pack_records(bucket_ids[order], shuffle_records), ["bucket", "pieces"]
            )


def _salt_frequent_anchors(pieces: np.ndarray) -> np.ndarray:
    """Re-key each group of a frequent anchor, adding markers for the original and new anchors."""
    indices, counts = _find_shared_anchors(pieces, min_pieces=LOCAL_GROUP_PIECES)
    group_starts = indices[_group_start_indices(counts)]
    originals = pieces[indices[lengths_to_offsets(counts)[:-1]]]
    pieces["anchor"][indices] = _hash_location(pieces[group_starts], 1)
    markers = np.concatenate([originals, pieces[np.unique(group_starts)]])
    markers["windows"] = 0
    return np.concatenate([pieces, markers])


def _route_bucket(table: pa.Table, buckets: int) -> pa.Table:
    pieces = unpack_records(table["pieces"], _SHUFFLE_PIECE_DTYPE)
    indices, counts = _find_shared_anchors(pieces, min_pieces=2)
    has_windows = pieces["windows"][indices] > 0
    non_marker_counts = np.add.reduceat(
        has_windows, lengths_to_offsets(counts)[:-1], dtype=np.int64
    )
    pieces = pieces.take(indices[has_windows])

    routed = np.empty(len(pieces), _ROUTED_PIECE_DTYPE)
    for name, _ in _LOCATION_FIELDS:
        routed[name] = pieces[name]
    routed["home"] = _hash_location(pieces, PAGE_BYTES)[
        _group_start_indices(non_marker_counts)
    ].view(np.int64)
    routed["split"] = np.repeat(
        (non_marker_counts < counts) | (non_marker_counts > GROUP_PIECES),
        non_marker_counts,
    )
    bucket_ids = mix64(pieces["doc_id"].astype(np.uint64)) % np.uint64(buckets)
    order = np.lexsort([pieces["start"], pieces["doc_id"], bucket_ids])
    return pa.table(
        pack_records(bucket_ids[order], routed.take(order)), ["bucket", "pieces"]
    )


def _merge_adjacent_pieces(table: pa.Table) -> pa.Table:
    """Sort each document's pieces by offset and merge adjacent pieces with the same routing."""
    pieces = unpack_records(table["pieces"], _ROUTED_PIECE_DTYPE)
    pieces = pieces.take(np.lexsort([pieces["start"], pieces["doc_id"]]))
    is_start = changes(pieces["doc_id"], pieces["home"], pieces["split"])
    is_start[1:] |= pieces["start"][1:] != (pieces["start"] + pieces["windows"])[:-1]
    merged = pieces[is_start][list(WINDOW_RANGE_DTYPE.names)].astype(WINDOW_RANGE_DTYPE)
    merged["windows"] = np.add.reduceat(
        pieces["windows"], np.flatnonzero(is_start), dtype=np.int64
    )
    return pa.table(
        pack_records(pieces["doc_id"][is_start], merged), ["doc_id", "stretches"]
    )


def _find_shared_anchors(
    pieces: np.ndarray, min_pieces: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find anchors with at least `min_pieces` pieces that span multiple documents or have a marker.

    Return their row indices, sorted by anchor and location, and the row count for each anchor.
    """
    indices = np.argsort(pieces["anchor"])
    counts = np.diff(run_starts(pieces["anchor"][indices]), append=len(indices))
    indices, counts = (
        indices[np.repeat(counts >= min_pieces, counts)],
        counts[counts >= min_pieces],
    )
    indices = indices[
        np.lexsort([pieces[field][indices] for field in ("start", "doc_id", "anchor")])
    ]
    bounds = lengths_to_offsets(counts)
    doc_ids = pieces["doc_id"][indices]
    has_marker = np.logical_or.reduceat(pieces["windows"][indices] == 0, bounds[:-1])
    is_shared = has_marker | (doc_ids[bounds[:-1]] != doc_ids[bounds[1:] - 1])
    return indices[np.repeat(is_shared, counts)], counts[is_shared]


def _group_start_indices(run_lengths: np.ndarray) -> np.ndarray:
    """Split each run into groups of up to `GROUP_PIECES` and return each element's group start."""
    positions = np.arange(run_lengths.sum())
    return (
        positions
        - (positions - np.repeat(lengths_to_offsets(run_lengths)[:-1], run_lengths))
        % GROUP_PIECES
    )


def _hash_location(pieces: np.ndarray, page_bytes: int) -> np.ndarray:
    return mix64(
        mix64(pieces["doc_id"].astype(np.uint64)) + pieces["start"] // page_bytes
    )
