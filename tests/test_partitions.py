"""Partition count scales with input size, so partition size stays bounded."""

from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.test_skew import generate_openings
from tickloom.operators import partitions
from tickloom.operators.trades.opposite_counts import (
    PairRule,
    count_pairs_by_later_opening,
)


def test_pairs_per_partition_stay_bounded_as_input_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "TASK_BYTES", 20_000)

    def get_max_partition_pairs(num_pairs: int) -> int:
        path = str(tmp_path / f"{num_pairs} pairs + 5%")
        generate_openings(
            spark, 2 * num_pairs, "id div 2", "id % 2", "id"
        ).write.parquet(path)
        counts_df = count_pairs_by_later_opening(
            spark.read.parquet(path), pairs=PairRule()
        )
        partition_counts = collect_sorted_rows(
            counts_df.groupBy(F.spark_partition_id()).sum("pairs")
        )
        assert sum(count for _, count in partition_counts) == num_pairs
        return max(count for _, count in partition_counts)

    base_pairs = 1000 * spark.sparkContext.defaultParallelism
    assert get_max_partition_pairs(8 * base_pairs) < 1.5 * get_max_partition_pairs(
        base_pairs
    )
