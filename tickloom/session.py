"""SparkSession defaults and helpers for running multiple Spark actions within one job."""

import os
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Results do not depend on these settings or on the session time zone.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat the same plans, so let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Without its native library, Hadoop spawns a process for each local file it writes.
_LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC" + (
    " -Djdk.lang.Process.launchMechanism=vfork" if sys.platform == "linux" else ""
)


def build_session(
    app_name: str = "tickloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. Master and resources come from `spark-submit`."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def build_local_session(
    cores: int | None = None,
    memory: str = "6g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a local-mode session, using all of this machine's cores by default."""
    cores = cores or os.cpu_count()
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": f"-Xms{memory} {_LOCAL_JVM_OPTIONS}",
        "spark.buffer.pageSize": "4m",
        "spark.ui.showConsoleProgress": "false",
        SHUFFLE_PARTITIONS_KEY: str(cores),
    }
    return build_session(settings={**local_settings, **(settings or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return a partition count, at least one per core, for shuffles that AQE must not coalesce."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores for expensive parsing if it uses at most half of them."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_in_parallel(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run `action` on a few independent items concurrently, so their jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
