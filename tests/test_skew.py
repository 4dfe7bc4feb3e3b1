"""Skewed accounts and buckets: results stay exact and avoid unnecessary quadratic work."""

import statistics
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.effort import largest_row_count
from tests.rows import frame
from tickloom.operators import joins, ordered
from tickloom.operators.trades import (
    account_pairs,
    matching,
    mirrors,
    opposite_counts,
    opposite_pairs,
    similarity,
    sliding_pairs,
)
from tickloom.plans.accounts import similar_accounts

# A pairwise comparison of this many rows would take hours.
SKEWED_ROW_COUNT = 300_000


def generate_openings(spark, num_rows, login, action, micros):
    return spark.range(num_rows).selectExpr(
        f"bigint({login}) AS login",
        "id AS trade_id",
        f"TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 MICROSECOND * ({micros}) AS open_time",
        "'EURUSD' AS symbol",
        f"int({action}) AS action",
        "'MT5' AS platform",
    )


def test_counts_burst_pairs_without_materializing_them(spark):
    burst_df = generate_openings(
        spark, SKEWED_ROW_COUNT, login=1, action="id % 2", micros="id div 3"
    )
    counts_df = opposite_counts.count_pairs_by_later_opening(
        burst_df, pairs=opposite_counts.PairRule()
    )
    assert collect_sorted_rows(counts_df.agg(F.sum("pairs"))) == [
        ((SKEWED_ROW_COUNT // 2) ** 2,)
    ]


def test_one_sided_burst_yields_only_opposite_pairs(spark):
    burst_df = generate_openings(
        spark, SKEWED_ROW_COUNT, login=1, action="if(id < 2, 1, 0)", micros="id"
    )
    assert opposite_pairs.opposite_pairs(burst_df).count() == 2 * (SKEWED_ROW_COUNT - 2)


def test_continuous_burst_is_matched_one_to_one(spark):
    burst_df = generate_openings(
        spark, SKEWED_ROW_COUNT, login=1, action="id % 3 = 0", micros="id * 1000000"
    )
    num_sells = SKEWED_ROW_COUNT // 3
    assert_rows_equal(
        matching.count_one_to_one_matches(burst_df),
        [(1, "EURUSD", 2 * num_sells, num_sells, num_sells)],
    )


def test_skewed_bucket_yields_only_qualifying_pairs(spark):
    openings_df = generate_openings(
        spark, SKEWED_ROW_COUNT, "if(id < 8, id % 2, id)", "id % 2", micros="id"
    )
    assert_rows_equal(account_pairs.account_pairs(openings_df), [(0, 1)])
    assert_rows_equal(
        sliding_pairs.find_sliding_account_pairs(openings_df), [(0, 1, 16)]
    )
    top_buckets_df = account_pairs.crowded_buckets(openings_df).select("opposite_pairs")
    assert collect_sorted_rows(top_buckets_df) == [((SKEWED_ROW_COUNT // 2) ** 2,)]


def test_hot_account_is_not_rescanned_per_counterparty(spark):
    login = "if(id % 2 = 0, 0, id)"
    micros = f"id * id div {SKEWED_ROW_COUNT} * 200"
    openings_df = generate_openings(spark, SKEWED_ROW_COUNT, login, "id % 2", micros)
    times = np.arange(SKEWED_ROW_COUNT, dtype=np.int64) ** 2 // SKEWED_ROW_COUNT * 200
    hot_times, window_micros = times[::2], 30_000_000
    max_pairs = dict(
        collect_sorted_rows(
            sliding_pairs.find_sliding_account_pairs(openings_df).select(
                "login2", "max_pairs"
            )
        )
    )
    assert len(max_pairs) == SKEWED_ROW_COUNT // 2
    for counterparty in Random(9).sample(sorted(max_pairs), 40):
        starts = np.append(hot_times, times[counterparty])
        starts = starts[
            (starts > times[counterparty] - window_micros)
            & (starts <= times[counterparty])
        ]
        window_counts = np.searchsorted(
            hot_times, starts + window_micros
        ) - np.searchsorted(hot_times, starts)
        assert max_pairs[counterparty] == window_counts.max()


def reference_best_windows(rows: list[tuple]) -> list[tuple]:
    """Slide a window over `login, action, micros` rows, starting it at every opening."""
    logins, actions, times = np.array(rows).T
    max_pairs = Counter()
    for start in set(times):
        in_window = (times >= start) & (times < start + 30_000_000)
        counts = np.zeros((logins.max() + 1, actions.max() + 1), int)
        np.add.at(counts, (logins[in_window], actions[in_window]), 1)
        pair_counts = np.triu(
            np.outer(counts.sum(axis=1), counts.sum(axis=1)) - counts @ counts.T, 1
        )
        max_pairs |= Counter(
            {
                (a, b): int(pair_counts[a, b])
                for a, b in np.argwhere(pair_counts > 10).tolist()
            }
        )
    return [(*pair, count) for pair, count in max_pairs.items()]


def test_shared_and_per_pair_scans_match_reference_windows(spark):
    rng = Random(7)
    account_profiles = [
        ([0, 1, 2], 300),
        ([0], 200),
        *[([1], 14)] * 40,
        *[([0, 1], 2)] * 40,
    ]
    account_profiles += [([0, 1, 3], 25)] * 4
    rows = [
        (login, rng.choice(sides), rng.randrange(-40, 60) * 10**6 + rng.randrange(2))
        for login, (sides, count) in enumerate(account_profiles)
        for _ in range(count)
    ]
    column_exprs = (
        f"array({', '.join(map(str, column))})[id]" for column in zip(*rows)
    )
    openings_df = generate_openings(spark, len(rows), *column_exprs)
    assert_rows_equal(
        sliding_pairs.find_sliding_account_pairs(openings_df),
        reference_best_windows(rows),
    )


def openings_to_trades(openings_df):
    return openings_df.selectExpr(
        "*",
        "trade_id AS ticket",
        "action AS cmd",
        "open_time + INTERVAL 5 SECOND AS close_time",
    )


def mirrors_in_five_news_trades(spark, logins):
    openings_df = generate_openings(
        spark, 5 * logins, "id div 5", "id div 5 % 2", "id % 5 * 1e9 + id"
    )
    return mirrors.find_mirrored_accounts(openings_to_trades(openings_df)), 0


def a_hub_that_mirrors_a_crowd(spark, logins):
    openings_df = generate_openings(
        spark, 2 * logins, "id % 2 * id", "id % 2", micros="id"
    )
    return (
        mirrors.find_mirrored_accounts(openings_to_trades(openings_df)).filter(
            f"trades1 = {logins}"
        ),
        logins,
    )


def similar_in_four_news_trades(spark, logins):
    bucket = "if(id % 6 < 4, id % 6, id)"
    openings_df = generate_openings(
        spark, 6 * logins, "id div 6", 0, f"{bucket} * 30000000"
    )
    return similarity.find_similar_logins(openings_df), 0


def crowds_just_a_window_apart(spark, logins):
    side = "id div 4 % 2"
    openings_df = generate_openings(
        spark, 4 * logins, "id div 4", side, f"1000000 + {side} * 30000000"
    )
    return sliding_pairs.find_sliding_account_pairs(openings_df), 0


def a_busy_login_with_active_partners(spark, logins):
    num_counterparties = logins // 10
    login = "if(id % 2 = 0, -1, id div 80)"
    openings_df = generate_openings(
        spark, 80 * num_counterparties, login, "id % 2", "pmod(hash(id), 50000000)"
    )
    return sliding_pairs.find_sliding_account_pairs(openings_df), num_counterparties


def one_position_on_both_sides(spark, deals):
    burst_df = generate_openings(spark, deals, login=1, action="id % 2", micros="id")
    burst_df = burst_df.withColumns(
        {"deal": F.col("trade_id"), "trade_id": F.expr("sign(trade_id)")}
    )
    return opposite_pairs.opposite_pairs(burst_df, row_id="deal"), deals // 2


@pytest.mark.parametrize(
    "crowded",
    [
        mirrors_in_five_news_trades,
        a_hub_that_mirrors_a_crowd,
        similar_in_four_news_trades,
        crowds_just_a_window_apart,
        a_busy_login_with_active_partners,
        one_position_on_both_sides,
    ],
)
def test_intermediate_row_count_scales_linearly_under_skew(spark, crowded):
    def measure_peak_rows(size: int) -> int:
        with largest_row_count(spark) as peak_rows:
            result_df, expected_count = crowded(spark, size)
            assert result_df.count() == expected_count
        return peak_rows[0]

    assert measure_peak_rows(100_000) < 100 * 1.5 * measure_peak_rows(1000)


def test_shared_news_trades_do_not_create_candidate_pairs(spark):
    bucket = "if(id % 6 < 2, id % 6, if(id < 12, id % 6, id))"
    openings_df = generate_openings(
        spark, SKEWED_ROW_COUNT, "id div 6", action=0, micros=f"{bucket} * 30000000"
    )
    assert_rows_equal(similarity.find_similar_logins(openings_df), [(0, 1, 6, 1.0)])


def test_coincidental_mirror_pairs_are_not_materialized(spark):
    openings_df = generate_openings(
        spark, SKEWED_ROW_COUNT, "if(id < 8, id % 2, id)", "id % 2", micros="id"
    )
    assert_rows_equal(
        mirrors.find_mirrored_accounts(openings_to_trades(openings_df)),
        [(0, 1, 16, 4, 4)],
    )


def test_pair_counts_include_trades_pruned_from_candidate_generation(spark):
    micros = "if(id % 11 < 10 OR id < 22, id % 11, id) * 1000000000"
    openings_df = generate_openings(
        spark, 11 * 2000, "id div 11", "id div 11 % 2", micros
    )
    assert_rows_equal(
        mirrors.find_mirrored_accounts(openings_to_trades(openings_df)),
        [(0, 1, 11, 11, 11)],
    )


def test_prefix_filter_preserves_all_similar_pairs(spark, regular_dir, monkeypatch):
    results = []
    for threshold in (0, 10**9):
        monkeypatch.setattr(similarity, "SMALL_CELL", threshold)
        results.append(collect_sorted_rows(similar_accounts(spark, regular_dir)))
    assert results[0] and results[0] == results[1]


def test_range_join_matches_naive_join(spark):
    points_df = spark.range(3000).selectExpr(
        "id % 2 AS key", "id * id % 97 - 40 AS at", "id"
    )
    ranges_df = spark.range(60).selectExpr(
        "id % 3 AS key", "id - 45 AS low", "id - 46 + id % 9 high"
    )
    expected_df = ranges_df.join(points_df, "key").filter("at BETWEEN low AND high")
    assert_rows_equal(
        joins.join_in_range(ranges_df, points_df, ["key"]),
        collect_sorted_rows(expected_df),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(40_000).selectExpr("if(id % 5 > 0, 0, id) AS key", "id")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_salted(skewed_df, lookup_df, ["key"], "id", "left")
    assert_rows_equal(
        joined_df, collect_sorted_rows(skewed_df.join(lookup_df, "key", "left"))
    )
    assert (
        max(
            n
            for _, n in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 12_000
    )


def test_large_cell_pairs_are_fully_expanded_across_partitions(spark):
    members_df = spark.range(4000).selectExpr("int(id < 2500) AS cell", "id")
    cell_pairs_df = frame(
        spark, [(1, 0, 2500, 1500)], "cell1 int, cell2 int, size1 long, size2 long"
    )
    pairs_df = joins.expand_cell_pairs(members_df, cell_pairs_df, [])
    by_partition = pairs_df.groupBy(F.spark_partition_id())
    partition_stats = collect_sorted_rows(
        by_partition.agg(F.count("*"), F.expr("sum(id1 * id2)"))
    )
    assert sum(count for _, count, _ in partition_stats) == 2500 * 1500
    assert sum(product for _, _, product in partition_stats) == sum(range(2500)) * sum(
        range(2500, 4000)
    )
    assert max(count for _, count, _ in partition_stats) < 2500 * 1500 / 2


def test_summary_join_triggers_aqe_skew_optimization(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    skewed_df = spark.range(SKEWED_ROW_COUNT).selectExpr(
        "if(id % 5 > 0, 0, id) AS key", "id"
    )
    joined_df = joins.join_summary(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "inner"
    )
    assert joined_df.toArrow().num_rows == SKEWED_ROW_COUNT
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_running_sums_carry_across_sections(spark):
    rng = Random(1)
    steps = {key: [rng.randrange(-5, 6) for _ in range(60)] for key in ("a", "b", None)}
    rows = [
        (key, i, i // 7, step) for key in steps for i, step in enumerate(steps[key])
    ]
    df = frame(spark, rows, "key string, at int, section int, step int")
    result_df = ordered.with_running_sums(df, ["key"], ["at"], {"total": "step"})
    assert_rows_equal(
        result_df.select("key", "at", "total"),
        [
            (key, i, total)
            for key in steps
            for i, total in enumerate(accumulate(steps[key]))
        ],
    )


def test_ties_share_a_rank_and_leave_a_gap(spark):
    rng = Random(2)
    rows = [(rng.randrange(-9, 9) / 8, rng.randrange(3)) for _ in range(200)]
    ranked_df = ordered.with_rank(
        frame(spark, rows, "a double, b int"), ["a", "b"], "rank", 0.3
    )
    assert_rows_equal(
        ranked_df, [(*row, 1 + sum(other > row for other in rows)) for row in rows]
    )


@pytest.mark.parametrize("spread", [0.001, 10, 1e9])
def test_medians_are_exact(spark, spread):
    rng = Random(3)
    rows = [
        (key, 5 + spread * rng.randrange(-20, 20), rng.randrange(1, 4))
        for key in range(40)
        for _ in range(key + 1)
    ]
    df = frame(spark, rows, "key int, x double, copies int")
    expected = [
        (
            key,
            float(
                statistics.median(x for k, x, n in rows if k == key for _ in range(n))
            ),
        )
        for key in range(40)
    ]
    assert_rows_equal(
        ordered.compute_exact_medians(df, ["key"], "x", "median", "copies"), expected
    )
