"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickloom.session import is_local
from tickloom.sources.files import NO_SUCCESS_FILE, Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_locations: ContextVar[list[Location]] = ContextVar("made_in_scope")
_materialized_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the folder named by `spark.checkpoint.dir`."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{_get_checkpoint_dir(spark)}/tickloom-{app_id}/{name}-{uuid.uuid4().hex[:12]}"
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a scratch table and read it back.

    This truncates the lineage and gives the planner accurate size statistics for later joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.options(**NO_SUCCESS_FILE).parquet(path, mode="errorifexists")
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_locations[materialized_df] = Location(spark, path)
    _scoped_locations.get([]).append(_materialized_locations[materialized_df])
    return materialized_df


def materialize_with_metric(
    df: DataFrame, name: str, metric: Column
) -> tuple[DataFrame, object]:
    """Materialize `df` and return it with an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")), name)
    return materialized_df, observation.get["value"]


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing DataFrames returned by `materialize`, ignoring others."""
    for df in dfs:
        if location := _materialized_locations.pop(df, None):
            _delete_scratch_table(location)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, which also freezes its partitioning and row order."""
    checkpoint_dir = _get_checkpoint_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch tables that `materialize` created within this scope.

    DataFrames built in the scope must not be used afterwards. Scratch tables created outside any
    scope are not cleaned up automatically.
    """
    locations: list[Location] = []
    token = _scoped_locations.set(locations)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for location in locations:
            _delete_scratch_table(location)


def _delete_scratch_table(location: Location) -> None:
    file_system, path = location.resolve()
    file_system.delete(path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")
