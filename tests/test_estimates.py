"""Approximate results stay within their stated error bounds of the exact results."""

import math
from random import Random

from tests.compare import collect_sorted_rows, run_sql
from tests.rows import day, logs, make_trade
from tickloom.jobs import trade_reports
from tickloom.operators.trades import activity, openings, similarity
from tickloom.plans import accounts, trades
from tickloom.plans.accounts_sql import ALL_SIMILAR_PAIRS
from tickloom.plans.shared_sql import CLOSED_TRADES_CTES, OPENINGS_CTES, UNMARKED_CTES
from tickloom.sources.inputs import read_trade_logs

WEEKLY_OPENINGS_SQL = f"""WITH {OPENINGS_CTES}
SELECT symbol, date_trunc('week', open_time)::DATE AS week, login FROM openings
WHERE login IS NOT NULL AND symbol IS NOT NULL AND open_time IS NOT NULL"""


def assert_account_estimates(actual: list[tuple], exact: list[tuple]) -> None:
    assert [row[:-1] for row in actual] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(actual, exact):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_estimates_active_accounts_per_week_and_overall(spark, any_dir):
    sql = f"""SELECT symbol, week, count(*), count(DISTINCT login) FROM ({WEEKLY_OPENINGS_SQL})
    GROUP BY symbol, ROLLUP (week)"""
    actual_df = trades.approx_active_accounts(spark, any_dir)
    assert_account_estimates(
        collect_sorted_rows(actual_df), collect_sorted_rows(run_sql(any_dir, sql))
    )


def test_stored_sketches_estimate_accounts_for_week_range(spark, large_dir, tmp_path):
    table = trade_reports.account_sketch_table(spark, str(tmp_path))
    trade_reports.refresh_account_sketches(read_trade_logs(spark, large_dir), table)
    actual_df = activity.estimate_active_accounts(
        table.read(), (day("2024-02-05"), day("2024-04-01"))
    )
    sql = f"""SELECT symbol, count(*), count(DISTINCT login) FROM ({WEEKLY_OPENINGS_SQL})
    WHERE week BETWEEN '2024-02-05' AND '2024-04-01' GROUP BY ALL"""
    assert_account_estimates(
        collect_sorted_rows(actual_df), collect_sorted_rows(run_sql(large_dir, sql))
    )


def test_hold_quantiles_are_within_rank_error(spark, any_dir):
    sql = f"""WITH {UNMARKED_CTES}, {CLOSED_TRADES_CTES}
    SELECT platform, close_time::DATE, list(hold ORDER BY hold) FROM closed GROUP BY ALL"""
    actual = collect_sorted_rows(trades.approx_hold_quantiles(spark, any_dir))
    exact = collect_sorted_rows(run_sql(any_dir, sql))
    assert [row[:3] for row in actual] == [
        (platform, date, len(h)) for platform, date, h in exact
    ]
    for (_, _, count, *estimates), (_, _, hold_times) in zip(actual, exact):
        for quantile, estimate in zip((0.1, 0.5, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert hold_times[min_rank - 1] <= estimate <= hold_times[max_rank - 1]


def assert_heavy_hitters(actual: list[tuple], exact: list[tuple]) -> None:
    heavy_hitters = {(symbol, login): counts for symbol, login, *counts in actual}
    assert len(heavy_hitters) == len(actual) and heavy_hitters.keys() <= {
        row[:2] for row in exact
    }
    for symbol, login, deal_count, total in exact:
        if (symbol, login) in heavy_hitters:
            estimate, symbol_deals = heavy_hitters[symbol, login]
            assert symbol_deals == total
            assert deal_count >= 0.01 * total >= abs(estimate - deal_count)
        else:
            assert deal_count <= 0.02 * total


def test_heavy_accounts_are_within_error_bounds(spark, any_dir):
    sql = """SELECT symbol, login, count(*), (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT
    FROM mt5_deals WHERE symbol IS NOT NULL AND login IS NOT NULL GROUP BY symbol, login"""
    actual_df = trades.heavy_accounts(spark, any_dir)
    assert_heavy_hitters(
        collect_sorted_rows(actual_df), collect_sorted_rows(run_sql(any_dir, sql))
    )


def test_finds_heavy_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    login_expr = (
        "CASE WHEN id <= 4000 THEN -1 WHEN id % 101 = 0 THEN -2 ELSE id END AS login"
    )
    deals_df = spark.range(200_000).selectExpr("'EURUSD' AS symbol", login_expr)
    exact_df = deals_df.groupBy("symbol", "login").count().selectExpr("*", "200000")
    assert_heavy_hitters(
        collect_sorted_rows(activity.find_dominant_accounts(deals_df)),
        collect_sorted_rows(exact_df),
    )


def test_similar_accounts_have_high_recall_and_no_false_positives(spark, any_dir):
    actual = collect_sorted_rows(accounts.similar_accounts(spark, any_dir))
    exact = set(collect_sorted_rows(run_sql(any_dir, ALL_SIMILAR_PAIRS)))
    assert len(set(actual)) == len(actual) and set(actual) <= exact
    assert len(exact) - len(actual) <= math.ceil(0.05 * len(exact))


def test_similar_pairs_at_both_thresholds_have_high_recall(spark):
    buckets = iter(Random(7).sample(range(100_000), 6000))
    rows = []
    for pair in range(500):
        unshared_count = 5 if pair < 400 else 6
        for logins in [(0, 1)] * 5 + [(i % 2,) for i in range(unshared_count)]:
            open_time = 30 * next(buckets)
            rows += [make_trade(2 * pair + login, open_time) for login in logins]
    openings_df = openings.select_unmarked_openings(logs(spark, mt4_trades=rows))
    actual = set(collect_sorted_rows(similarity.find_similar_logins(openings_df)))
    assert actual <= {(2 * pair, 2 * pair + 1, 5, 0.5) for pair in range(400)}
    assert len(actual) >= 380
