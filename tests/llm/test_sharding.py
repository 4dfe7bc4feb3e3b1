from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS
from tickloom.llm import sharding


def assert_shards_balanced_and_contiguous(rows, num_shards: int):
    sizes = [
        (len(rows) + num_shards - 1 - shard) // num_shards
        for shard in range(num_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize(
    ("count", "partitions"), [(0, 2), (1, 1), (5, 9), (1000, 1), (1013, 7)]
)
def test_rows_get_unique_slots_in_balanced_shards(spark, count, partitions):
    rows = sharding.shuffle_into_shards(
        spark.range(0, count, 1, partitions), 24
    ).collect()
    assert sorted(row.id for row in rows) == list(range(count))
    assert_shards_balanced_and_contiguous(rows, 24)


@pytest.mark.parametrize("shards", [1, 2, 16, 17, 3000])
def test_shards_are_balanced_for_any_shard_count(spark, shards):
    rows = sharding.shuffle_into_shards(spark.range(0, 7001, 1, 3), shards).collect()
    assert sorted(row.id for row in rows) == list(range(7001))
    assert_shards_balanced_and_contiguous(rows, shards)


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [(None, text, "r", "p", "old") for text in EDGE_CASE_TEXTS] * 20
    schema = "doc_id long, text string, rank string, `parti.tion` string, Shard string"
    result_df = sharding.shuffle_into_shards(spark.createDataFrame(rows, schema), 3)
    assert result_df.columns == [
        "doc_id",
        "text",
        "rank",
        "parti.tion",
        "shard",
        "slot",
    ]
    assert Counter(tuple(row)[:4] for row in result_df.collect()) == Counter(
        row[:4] for row in rows
    )
    assert_shards_balanced_and_contiguous(result_df.collect(), 3)


def test_shuffle_is_random_and_reproducible_by_seed(spark):
    def get_assignments(seed):
        sharded_df = sharding.shuffle_into_shards(spark.range(0, 6000, 1, 5), 4, seed)
        return np.array(sorted(sharded_df.collect()))

    baseline = get_assignments(1)
    assert (baseline == get_assignments(1)).all()
    assert (baseline[:, 1] == get_assignments(2)[:, 1]).mean() == pytest.approx(
        0.25, abs=0.03
    )
    assert np.abs(np.corrcoef(baseline.T)[0, 1:]).max() < 0.05
    assert (baseline[1:, 1] == baseline[:-1, 1]).mean() == pytest.approx(0.25, abs=0.03)


def drawn(
    spark, successes: int, population: int, draws: int, num_samples: int
) -> np.ndarray:
    params = (F.lit(n).cast("long") for n in (successes, population, draws))
    sample_col = sharding.sample_hypergeometric(*params, F.col("id"))
    return np.array(spark.range(num_samples).select(sample_col).collect()).ravel()


def test_samples_follow_hypergeometric_distribution(spark):
    frequencies = np.bincount(drawn(spark, 7, 20, 15, 20_000), minlength=8) / 20_000
    expected_pmf = [comb(7, k) * comb(13, 15 - k) / comb(20, 15) for k in range(8)]
    assert frequencies == pytest.approx(expected_pmf, abs=0.012)


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    counts = drawn(spark, 10**8, 4 * 10**10, 2 * 10**10, 64)
    assert counts.mean() == pytest.approx(5e7, abs=2_500)
    assert counts.std() == pytest.approx(5_000, rel=0.3)


def test_communication_matrix_has_exact_marginals_for_many_partitions(spark):
    partitions_df = spark.range(600).selectExpr(
        "int(id) AS partition", "1 + id % 7 * 30 AS count"
    )
    matrix = sorted(sharding.communication_matrix(partitions_df, 5, seed=3).collect())
    counts = np.array([row.counts for row in matrix])
    assert counts.sum(axis=1).tolist() == [1 + i % 7 * 30 for i in range(600)]
    assert np.ptp(counts.sum(axis=0)) <= 1
    assert counts.min() >= 0


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = sharding.shuffle_into_shards(spark.range(100), 3)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=20)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(stored_df.select(sharded_df.columns).collect()) == sorted(
        sharded_df.collect()
    )
    assert len(stored_df.inputFiles()) == 6
