"""Helpers for writing streams to tables with exactly-once semantics."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partition_count
from tickloom.sources.files import Location
from tickloom.sources.scratch import scratch_scope
from tickloom.sources.table import Table

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# Session config is shared across threads, so queries that modify it must start one at a time.
_query_start_lock = threading.Lock()


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: Location,
    handler: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, label)` for each micro-batch.

    After a restart, Spark replays the uncommitted batch with the same label. A handler that labels
    each of its table writes is therefore idempotent: it runs the missing writes and skips the rest.
    """
    writer_id = _get_or_create_writer_id(checkpoint)
    trigger = {"processingTime": every} if every else {"availableNow": True}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, f"{writer_id}-{batch_id}")

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def aggregate_into(
    agg_df: DataFrame, table: Table, checkpoint: Location, every: str | None = None
) -> StreamingQuery:
    """Start a streaming aggregation that upserts its updated rows into `table`."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.has_label(label):
            # Already committed, but the state store advances only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, label)

    with _query_start_lock, _use_state_store_defaults(agg_df.sparkSession):
        return for_each_batch(agg_df, checkpoint, upsert_batch, every, "update")


def _get_or_create_writer_id(checkpoint: Location) -> str:
    """Return a stable ID unique to this checkpoint, as a new checkpoint restarts batch IDs at 0."""
    folder = checkpoint / "writer"
    if not folder.children():
        (folder / uuid.uuid4().hex[:12]).create()
    return folder.children()[0]


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Default unset configs during query startup: RocksDB state, partitioned across all cores."""
    defaults = {
        _STATE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
        _CHANGELOG_CHECKPOINTING_KEY: "true",
        SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partition_count(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
