"""Measure the size of a query's intermediate results using Spark SQL row count metrics."""

import re
from collections.abc import Iterator
from contextlib import contextmanager


@contextmanager
def largest_row_count(spark) -> Iterator[list[int]]:
    """Track the maximum output row count of any operator executed within the block.

    Yields a single-element list that is updated with the result on exit.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return list(
            as_java(
                status_store.executionsList(
                    max(status_store.executionsCount() - 30, 0), 30
                )
            )
        )

    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    max_rows = [0]
    yield max_rows
    for execution in get_recent_executions():
        if execution.executionId() > baseline_id:
            metric_ids = re.findall(
                r"number of output rows,(\d+)", execution.metrics().toString()
            )
            metrics_text = status_store.executionMetrics(
                execution.executionId()
            ).mkString(";")
            metric_values = dict(re.findall(r"(\d+) -> ([\d,]+)", metrics_text))
            row_counts = (
                int(metric_values.get(metric_id, "0").replace(",", ""))
                for metric_id in metric_ids
            )
            max_rows[0] = max([max_rows[0], *row_counts])
