"""Shuffle file cleanup that limits a multi-step job's disk usage to that of its largest step."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from tickloom.session import configured


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes each write's shuffle files as soon as it finishes."""
    return configured(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
