"""Helpers for running NumPy code in Spark tasks, in chunks that fit in worker memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm.columns import null_to_empty
from tickloom.session import get_shuffle_partition_count

# Bytes of text per vectorised step. A longer text is not split and gets its own chunk.
CHUNK_BYTES = 1 << 19


def per_text(
    func: Callable[[list[str]], pa.Array], text_col: str, return_type: str
) -> Column:
    """Apply `func` to `text_col` as an Arrow UDF, in size-bounded chunks of whole texts.

    Nulls become empty strings, and invalid UTF-8 bytes become replacement characters.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(pc.binary_length(texts).to_numpy() + 64, CHUNK_BYTES)
        return pa.concat_arrays([func(texts[chunk].to_pylist()) for chunk in chunks])

    return F.arrow_udf(apply_in_chunks, return_type)(
        F.make_valid_utf8(null_to_empty(text_col))
    )


def apply_per_bucket(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply `func` to the rows of each `bucket` id, spreading buckets evenly across partitions."""
    return (
        df.withColumn("bucket", F.col("bucket").cast("int"))
        .repartitionById(get_shuffle_partition_count(df.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(func, schema)
    )


def make_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.record_batch(fields).to_struct_array()


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. Oversized items get their own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        limit = ends[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(start, stop)
        start = stop


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by numeric `keys` so that no group spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_starts(*(combined[key].to_numpy() for key in keys))[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def pack_records(keys: np.ndarray, records: np.ndarray) -> list[pa.Array]:
    """Return a key column and a binary column of `records`, with one row per run of equal `keys`.

    This lets Spark shuffle one row per run instead of one per record.
    """
    starts = run_starts(keys)
    offsets = np.append(starts, len(keys)) * records.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return [pa.array(keys[starts].astype(np.int64)), values.cast(pa.binary())]


def unpack_records(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode all records from a binary column produced by `pack_records`."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal `keys`."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal `keys`."""
    return np.flatnonzero(changes(*keys))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of the concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values, using the SplitMix64 multipliers."""
    mixed = values * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 29
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 32
    return mixed
