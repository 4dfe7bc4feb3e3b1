"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

1. `anchors.routes` partitions candidate text into shards, co-locating identical windows.
2. Each shard builds its suffix array and longest common prefix (LCP) array. Adjacent suffixes that
   share a full window are matches, and all occurrences outside the earliest document are duplicates.
3. A window that may also occur in other shards is emitted only once per shard, in a sorted run. The
   runs are merged by binary search: first within a task, for shards with the same partition key
   (`home`), and then across the cluster, for windows routed to multiple keys.

Matches are always determined by comparing the actual bytes, so the result is exact.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.anchors import EMIT_BATCH_BYTES, WINDOW_RANGE_DTYPE, routes
from tickloom.llm.batches import (
    changes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_records,
    apply_per_bucket,
    run_starts,
    mix64,
    slice_by_size,
    make_struct_array,
    rebatch_by_group,
)
from tickloom.llm.columns import stash_columns, null_to_empty, restore_columns
from tickloom.llm.steps import shuffle_cleanup
from tickloom.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from tickloom.session import configured, get_shuffle_partition_count
from tickloom.sources.scratch import materialize

# Bytes of text per suffix array, small enough to sort within the CPU cache.
SHARD_BYTES = 1 << 17

# Bytes of corpus text per bucket when shuffling by anchor and by window.
BUCKET_BYTES = 8 << 20

# Number of windows a task buffers and merges locally before emitting them.
RUN_WINDOWS = 1 << 17

Spans = dict[str, np.ndarray]

_END_OFFSET_BYTES = 4
_SPANS_SCHEMA = "doc_id long, version long, start long, end long, recurs boolean"
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "version", "start", "end"), pa.int64())
    | {"recurs": pa.bool_(), "bucket": pa.int64(), "run": pa.binary()}
)


def remove_repeats(
    docs: DataFrame, window: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return every row of `docs` with `n_bytes`, `n_removed`, removed `spans` and `kept` bytes.

    A byte of the UTF-8 `text` is removed if it is part of a `window`-byte substring that also occurs
    in a document with a smaller `doc_id`. Substrings are matched against the original input and may
    overlap. `spans` lists the maximal removed ranges as `start, end`. A range can end inside a
    multi-byte character, so `kept` is binary.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and
    rows with a null id are excluded from matching. Output columns replace input columns of the same
    name.
    """
    content = null_to_empty("text").cast("binary").alias("content")
    version = F.xxhash64(content).alias("version")
    texts_df = docs.select(F.col("doc_id").cast("long"), content, version).filter(
        f"doc_id IS NOT NULL AND length(content) >= {window}"
    )
    spark = docs.sparkSession
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with shuffle_cleanup(spark), configured(
        spark, batch_bytes_key, str(EMIT_BATCH_BYTES // 2)
    ):
        spans_df = materialize(
            _find_repeated_spans(texts_df, window, shard_bytes), "repeated-spans"
        )

    spans_type = "array<struct<start: long, end: long>>"
    remove_spans_udf = F.arrow_udf(_remove_spans, f"kept binary, spans {spans_type}")
    result_df = (
        stash_columns(docs, "doc_id", content, version)
        .join(spans_df, ["doc_id", "version"], "left")
        .withColumn(
            "cut", remove_spans_udf(F.expr("if(found IS NULL, NULL, content)"), "found")
        )
        .withColumns(
            {"kept": F.coalesce("cut.kept", "content"), "spans": F.col("cut.spans")}
        )
        .withColumn("n_bytes", F.length("content").cast("long"))
        .withColumn("n_removed", F.col("n_bytes") - F.length("kept"))
    )
    return restore_columns(result_df, docs, "n_bytes", "n_removed", "spans", "kept")


def _find_repeated_spans(
    texts_df: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the duplicate spans of each `doc_id, version` in `found`. Spans may overlap."""
    n_partitions = get_shuffle_partition_count(texts_df.sparkSession)
    (total_bytes,) = texts_df.agg(F.sum(F.length("content"))).first()
    buckets = n_partitions * math.ceil((total_bytes or 1) / BUCKET_BYTES / n_partitions)
    routes_df = materialize(
        routes(texts_df.drop("version"), window, buckets), "shard-routes"
    )
    shard_results_df = materialize(
        texts_df.join(routes_df, "doc_id")
        .mapInArrow(
            partial(_extract_window_ranges, window=window),
            "home long, doc_id long, version long, start long, split boolean, content binary",
        )
        .repartition(n_partitions, "home")
        .sortWithinPartitions("home", "doc_id", "version", "start")
        .mapInArrow(
            partial(
                _search_shards, window=window, shard_bytes=shard_bytes, buckets=buckets
            ),
            f"{_SPANS_SCHEMA}, bucket long, run binary",
        ),
        "shard-findings",
    )

    def merge_bucket(table: pa.Table) -> pa.Table:
        runs = [
            np.frombuffer(run, _occurrence_dtype(window))
            for run in table["run"].to_pylist()
        ]
        return pa.table(_windows_to_spans(_merge_and_deduplicate_runs(runs)[1], window))

    runs_df = shard_results_df.filter("bucket IS NOT NULL").select("bucket", "run")
    cross_shard_spans_df = apply_per_bucket(runs_df, merge_bucket, _SPANS_SCHEMA)
    return (
        shard_results_df.filter("bucket IS NULL")
        .select(cross_shard_spans_df.columns)
        .union(cross_shard_spans_df)
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("start", "end", "recurs")).alias("found"))
    )


def _occurrence_dtype(window: int) -> np.dtype:
    """Return the dtype for a window's bytes and location.

    If `recurs` is set, the record also represents identical windows in the same text.
    """
    location_fields = [("doc_id", "i8"), ("version", "i8"), ("start", "i8")]
    return np.dtype(
        [("bytes", f"S{window}"), *location_fields, ("split", "?"), ("recurs", "?")]
    )


def _extract_window_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["content"]).to_numpy(), 8 * SHARD_BYTES
        ):
            docs = batch[row_slice]
            doc_ranges = [
                np.frombuffer(packed, WINDOW_RANGE_DTYPE)
                for packed in docs["stretches"].to_pylist()
            ]
            ranges = np.concatenate(doc_ranges)
            doc_indices = lengths_to_segment_ids([len(r) for r in doc_ranges])
            contents, starts = docs["content"].to_pylist(), ranges["start"].astype(
                np.int64
            )
            ends = starts + ranges["windows"] + window - 1
            byte_ranges = zip(doc_indices.tolist(), starts.tolist(), ends.tolist())
            yield pa.record_batch(
                {
                    "home": ranges["home"].copy(),
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "version": docs["version"].take(doc_indices),
                    "start": starts,
                    "split": ranges["split"].copy(),
                    "content": [
                        contents[i][start:end] for i, start, end in byte_ranges
                    ],
                }
            )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    runs = []
    for batch in rebatch_by_group(batches, "home"):
        group_offsets = np.append(run_starts(batch["home"].to_numpy()), len(batch))
        group_sizes = np.add.reduceat(
            pc.binary_length(batch["content"]).to_numpy(), group_offsets[:-1]
        )
        for group_slice in slice_by_size(group_sizes, shard_bytes):
            ranges = batch[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ]
            spans, run = _search_partitions(ranges, window, shard_bytes)
            yield from map(_make_result_batch, spans)
            runs += [run] if len(run) else []
            if sum(map(len, runs)) > RUN_WINDOWS:
                yield from _emit_runs(runs, window, buckets)
                runs = []
    if runs:
        yield from _emit_runs(runs, window, buckets)


def _search_partitions(
    ranges: pa.RecordBatch, window: int, shard_bytes: int
) -> tuple[list[Spans], np.ndarray]:
    """Search complete `home` partitions for duplicates.

    Return the duplicate spans and a sorted run of the remaining windows flagged as `split`.
    """
    shard_slices = list(
        slice_by_size(pc.binary_length(ranges["content"]).to_numpy(), shard_bytes)
    )
    spans, runs = [], []
    for shard_slice in shard_slices:
        shard = _ShardIndex(ranges[shard_slice], window)
        spans.append(shard.repeated_spans())
        runs.append(shard.sorted_run(split_only=len(shard_slices) == 1))
    if len(shard_slices) == 1:
        return spans, runs[0]
    run, duplicates = _merge_and_deduplicate_runs(runs)
    return [*spans, _windows_to_spans(duplicates, window)], run[run["split"]]


class _ShardIndex:
    """Suffix array index of the windows in a batch of text ranges.

    `positions` holds window offsets in suffix order. Identical windows share a group id in `kinds`.
    """

    def __init__(self, ranges: pa.RecordBatch, window: int):
        self.window = window
        self.doc_ids, self.versions, self.starts, self.split = (
            ranges[name].to_numpy(zero_copy_only=False)
            for name in ("doc_id", "version", "start", "split")
        )
        # Append each range's index as a sentinel to end common prefixes, saving prefix-doubling passes.
        contents = enumerate(ranges["content"].to_pylist())
        terminated = [
            content + i.to_bytes(_END_OFFSET_BYTES, "little") for i, content in contents
        ]
        lengths = np.array(list(map(len, terminated)))
        self.data = np.frombuffer(b"".join(terminated), np.uint8)
        self.bounds = lengths_to_offsets(lengths)
        self.stretch_at = lengths_to_segment_ids(lengths)

        suffix_array, rank = build_suffix_array(self.data)
        group_ids = np.cumsum(
            build_lcp_array(self.data, suffix_array, rank, window) < window
        )
        in_bounds = (
            suffix_array + window + _END_OFFSET_BYTES
            <= self.bounds[self.stretch_at[suffix_array] + 1]
        )
        self.positions = suffix_array[in_bounds]
        self.kinds = group_ids[in_bounds]
        doc_ids = self.doc_ids[self.stretch_at[self.positions]]
        group_starts = run_starts(self.kinds)
        min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)
        self.is_repeat = doc_ids > np.repeat(
            min_doc_ids, np.diff(group_starts, append=len(doc_ids))
        )

    def repeated_spans(self) -> Spans:
        """Return spans of consecutive windows that also occur in an earlier document in this shard."""
        is_duplicate = np.zeros(len(self.data), bool)
        is_duplicate[self.positions[self.is_repeat]] = True
        starts, stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        spans = self._places(starts)
        ends = spans["start"] + stops - starts + self.window - 1
        return spans | {"end": ends, "recurs": np.zeros(len(ends), bool)}

    def sorted_run(self, split_only: bool) -> np.ndarray:
        """Return a sorted run of non-duplicate windows, with one record per window and text.

        If `split_only` is set, include only windows flagged as `split`.
        """
        range_ids = self.stretch_at[self.positions]
        indices = np.flatnonzero(
            ~self.is_repeat & (self.split[range_ids] | (not split_only))
        )
        indices = indices[
            np.lexsort([self.versions[range_ids[indices]], self.kinds[indices]])
        ]
        group_starts = run_starts(
            self.versions[range_ids[indices]], self.kinds[indices]
        )
        positions = self.positions[indices[group_starts]]
        run = np.empty(len(positions), _occurrence_dtype(self.window))
        run["bytes"] = _sliding_windows(self.data, self.window)[positions]
        run["split"] = self.split[self.stretch_at[positions]]
        run["recurs"] = np.diff(group_starts, append=len(indices)) > 1
        for name, values in self._places(positions).items():
            run[name] = values
        return run

    def _places(self, positions: np.ndarray) -> Spans:
        range_ids = self.stretch_at[positions]
        start = self.starts[range_ids] + positions - self.bounds[range_ids]
        return {
            "doc_id": self.doc_ids[range_ids],
            "version": self.versions[range_ids],
            "start": start,
        }


def _sliding_windows(data: np.ndarray | bytes, window: int) -> np.ndarray:
    """Return a zero-copy view of all sliding windows over `data`."""
    return np.ndarray(max(len(data) - window + 1, 0), f"S{window}", data, strides=(1,))


def _merge_and_deduplicate_runs(
    runs: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs, keeping each window's earliest document. Return the run and duplicates."""
    distinct_runs = [run[changes(run["bytes"])] for run in runs]
    windows, min_doc_ids = merge_runs(
        [(distinct["bytes"], distinct["doc_id"]) for distinct in distinct_runs]
    )
    records = np.concatenate(runs)
    indices = np.searchsorted(windows, records["bytes"])
    is_earliest = records["doc_id"] == min_doc_ids[indices]
    return (
        records[is_earliest].take(np.argsort(indices[is_earliest], kind="stable")),
        records[~is_earliest],
    )


def _emit_runs(
    runs: list[np.ndarray], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    run, duplicates = _merge_and_deduplicate_runs(runs)
    yield _make_result_batch(_windows_to_spans(duplicates, window))
    hashes = np.zeros(len(run), np.uint64)
    for byte in np.ascontiguousarray(run["bytes"]).view(np.uint8).reshape(-1, window).T:
        hashes = hashes * np.uint64(257) + byte
    bucket_ids = mix64(hashes) % np.uint64(buckets)
    order = np.argsort(bucket_ids, kind="stable")
    yield _make_result_batch(
        dict(zip(("bucket", "run"), pack_records(bucket_ids[order], run.take(order))))
    )


def _windows_to_spans(windows: np.ndarray, window: int) -> Spans:
    """Merge adjacent or overlapping duplicate windows into spans, leaving `recurs` ones unmerged."""
    records = windows[["recurs", "doc_id", "version", "start"]]
    records = records[
        np.lexsort([records[name] for name in reversed(records.dtype.names)])
    ]
    recurs, doc_ids, versions, starts = (records[name] for name in records.dtype.names)
    is_span_start = (
        recurs | changes(doc_ids, versions) | (np.diff(starts, prepend=0) > window)
    )
    ends = np.maximum.reduceat(starts, np.flatnonzero(is_span_start)) + window
    return {name: records[name][is_span_start] for name in records.dtype.names} | {
        "end": ends
    }


def _make_result_batch(columns: dict) -> pa.RecordBatch:
    """Build a batch of spans or runs in their shared schema, filling missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type))
        for field in _SEARCH_RESULT_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_SEARCH_RESULT_SCHEMA)


def _remove_spans(contents: pa.Array, found: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(found.value_lengths().fill_null(0).to_numpy())
    fields = [
        field.to_numpy(zero_copy_only=False) for field in found.flatten().flatten()
    ]
    kept_bytes = [None] * len(contents)
    span_counts = np.zeros(len(contents), int)
    all_bounds = [offsets[:0]]
    for row in np.flatnonzero(np.diff(offsets)):
        content = contents[row].as_py()
        bounds = _compute_removal_ranges(
            content, *(field[offsets[row] : offsets[row + 1]] for field in fields)
        )
        kept_bounds = [0, *bounds.tolist(), None]
        kept_bytes[row] = b"".join(
            content[start:end]
            for start, end in zip(kept_bounds[::2], kept_bounds[1::2])
        )
        span_counts[row] = len(bounds) // 2
        all_bounds.append(bounds)
    all_bounds = np.concatenate(all_bounds)
    spans = make_struct_array(start=all_bounds[::2].copy(), end=all_bounds[1::2].copy())
    return make_struct_array(
        kept=pa.array(kept_bytes, pa.binary()),
        spans=pa.ListArray.from_arrays(lengths_to_offsets(span_counts), spans),
    )


def _compute_removal_ranges(
    content: bytes, starts: np.ndarray, ends: np.ndarray, recurs: np.ndarray
) -> np.ndarray:
    """Merge spans and their recurrences into maximal ranges, as interleaved start and end offsets."""
    if recurs.any():
        window = (ends - starts)[recurs][0]
        windows = _sliding_windows(content, window)
        targets = np.unique(windows[starts[recurs]])
        is_match = np.zeros(len(windows), bool)
        for offset in range(0, len(windows), SHARD_BYTES):
            chunk = windows[offset : offset + SHARD_BYTES]
            is_match[offset : offset + len(chunk)] = (
                targets[targets[:-1].searchsorted(chunk)] == chunk
            )
        match_bounds = np.flatnonzero(np.diff(is_match, prepend=False, append=False))
        starts = np.append(starts, match_bounds[::2])
        ends = np.append(ends, match_bounds[1::2] + window - 1)
    order = np.argsort(starts)
    sorted_starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(sorted_starts[1:] > max_ends[:-1])
    return np.column_stack(
        [sorted_starts[np.append(0, gaps + 1)], max_ends[np.append(gaps, -1)]]
    ).ravel()
