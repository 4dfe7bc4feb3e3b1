"""Repartitioning with a partition count that scales with the input size."""

import math
from statistics import mean
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tickloom.session import get_shuffle_partition_count
from tickloom.sources.files import Location

# Target input file bytes per task, on the order of a hundred thousand trades.
TASK_BYTES = 8 << 20

# Approximate number of files sampled to estimate the mean file size.
_MEASURED_FILES = 64

# Maximum partition count, unless the session's shuffle partition setting is higher.
_WIDEST = 1 << 16


def in_small_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys`, scaling the partition count with the input to keep tasks small.

    Adaptive query execution sizes tasks by compressed shuffle bytes. A task that sorts its rows
    several times holds all those copies at once, which takes dozens of times as much memory.
    Inputs that are not file-based use the session's shuffle partition count.
    """
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    num_partitions = get_shuffle_partition_count(spark)
    if files:
        sampled_files = files[:: math.ceil(len(files) / _MEASURED_FILES)]
        input_bytes = len(files) * mean(
            Location(spark, unquote(file)).size() for file in sampled_files
        )
        target_partitions = max(
            spark.sparkContext.defaultParallelism, math.ceil(input_bytes / TASK_BYTES)
        )
        num_partitions = min(target_partitions, max(num_partitions, _WIDEST))
    return rows.repartition(num_partitions, *keys)
