"""Replay stored tables as streams in event-time order, regardless of their file order."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.joins import union_all
from tickloom.sources.files import Location
from tickloom.sources.landing import BACKLOG_BATCH_BYTES, Landing
from tickloom.sources.scratch import new_scratch_path

MIN_SLICES = 3


def replay_in_order(
    sources: Mapping[str, tuple[Landing, Column]],
    start_query: Callable[..., StreamingQuery],
    slice_bytes: int = BACKLOG_BATCH_BYTES,
) -> None:
    """Run `start_query(**streams)` over all rows of the named `sources`, one time slice per batch.

    Each source is paired with a numeric event-time column. Rows are staged in the shared scratch
    directory in slices of about `slice_bytes`, then moved to the streams' input one slice at a
    time. Equal timestamps arrive together, even across sources, and null timestamps arrive first.
    """
    spark = next(iter(sources.values()))[0].spark
    total_bytes = sum(
        Location(spark, source.path).size() for source, _ in sources.values()
    )
    num_slices = max(MIN_SLICES, math.ceil(total_bytes / slice_bytes))
    times = union_all(
        source.read().select(ts.alias("time")) for source, ts in sources.values()
    )
    quantiles = [k / num_slices for k in range(1, num_slices)]
    bounds = (
        times.agg(F.percentile_approx("time", quantiles, 10 * num_slices)).first()[0]
        or []
    )

    folder = Location(spark, new_scratch_path(spark, "replay"))
    streams: dict[str, DataFrame] = {}
    for name, (source, ts) in sources.items():
        staged = source.read().withColumn("slice", ts)
        staged = staged.withColumn("slice", _get_slice_index(F.col("slice"), bounds))
        staged.write.partitionBy("slice").parquet((folder / "staged" / name).path)
        (folder / name).make_folder()
        streams[name] = Landing(
            spark, (folder / name / "*").path, source.schema
        ).stream()
    for index in range(num_slices):
        slice_dirs = {
            name: folder / "staged" / name / f"slice={index}" for name in sources
        }
        if sources_with_data := [
            name for name, loc in slice_dirs.items() if loc.exists()
        ]:
            for name in sources_with_data:
                slice_dirs[name].move_to(folder / name / str(index))
            start_query(**streams).awaitTermination()


def _get_slice_index(ts: Column, bounds: list[int], offset: int = 0) -> Column:
    """Return `offset` plus the number of sorted `bounds` below `ts`, using binary search."""
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    upper = _get_slice_index(ts, bounds[mid + 1 :], offset + mid + 1)
    return F.when(ts > bounds[mid], upper).otherwise(
        _get_slice_index(ts, bounds[:mid], offset)
    )
