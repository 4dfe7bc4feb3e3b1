"""Boundary tests for the surveillance rules, using cases small enough to verify by hand."""

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.rows import at, day, deal, logs, make_trade
from tickloom.operators.trades import (
    account_pairs,
    activity,
    exposure,
    holds,
    hygiene,
    marks,
    metrics,
    mirrors,
    openings,
    positions,
    sliding_pairs,
)
from tickloom.operators.trades.metrics import MetricRules


def make_trade_burst(login, num_trades, open_time, cmd, **kwargs) -> list[tuple]:
    return [make_trade(login, open_time, cmd, **kwargs) for _ in range(num_trades)]


def test_only_mark_types_starting_with_ascii_one_exclude_trades(spark):
    mark_types = ["1", "10", "1 latency", "01", " 1", "１", "", None]
    trade_logs = logs(
        spark,
        mt4_trades=[make_trade(7, 0, ticket=ticket) for ticket in range(1, 10)],
        mt4_marks=[*enumerate(mark_types, start=1), (99, "1")],
        mt5_marks=[(9, "1")],
    )
    unmarked_df = openings.select_unmarked_openings(trade_logs).select("trade_id")
    assert collect_sorted_rows(unmarked_df) == [(ticket,) for ticket in range(4, 10)]


def test_deal_with_null_position_is_kept_only_without_exclusions(spark):
    for mark_type, expected_count in (("2", 1), ("1", 0)):
        trade_logs = logs(
            spark, mt5_deals=[deal(7, 0, position=None)], mt5_marks=[(5, mark_type)]
        )
        assert (
            marks.filter_unmarked_positions(
                trade_logs.mt5_deals, trade_logs.mt5_marks
            ).count()
            == expected_count
        )


def test_short_hold_is_non_negative_and_under_one_minute(spark):
    trades = [
        make_trade(7, 0, cmd=6, closed=hold_seconds)
        for hold_seconds in (-1, 0, 59.999999, 60, None)
    ]
    trades += [make_trade(None, 0, closed=1), make_trade(None, 0, cmd=1, closed=1)]
    report_df = metrics.trading_metrics(logs(spark, mt4_trades=trades))
    assert_rows_equal(report_df, [(7, 2, 0), (None, 2, 0)])


def test_counts_opposite_pairs_within_account(spark):
    trades = [
        *[make_trade(1, 0, 0), make_trade(1, 30, 1)],
        *[make_trade(2, 0, 0), make_trade(2, 30.000001, 1)],
        *make_trade_burst(3, 3, 0, 0) + make_trade_burst(3, 4, 0, 1),
        *[make_trade(4, 0, 0), make_trade(4, 5, 2)],
        *[make_trade(5, 0, 0), make_trade(5, 5, 1, symbol="eurusd")],
    ]
    deals = [
        *[deal(4, 0, action=0), deal(4, 5, action=2)],
        *[
            deal(6, 0, 0, position=1),
            deal(6, 1, 0, position=1),
            deal(6, 2, 1, position=2),
        ],
        *[
            deal(7, 0, 0, position=3),
            deal(7, 1, 1, position=3),
            deal(7, 2, 1, position=None),
        ],
    ]
    result_df = metrics.compute_platform_metrics(
        logs(spark, mt4_trades=trades, mt5_deals=deals)
    )
    assert_rows_equal(
        result_df,
        [("MT4", 1, 0, 1), ("MT4", 3, 0, 12), ("MT5", 4, 0, 1), ("MT5", 6, 0, 2)],
    )


def test_marked_mt5_pairs_are_counted_unless_excluded_by_rules(spark):
    trade_logs = logs(
        spark,
        mt5_deals=[deal(7, 0, 0, position=1), deal(7, 5, 1)],
        mt5_marks=[(1, "1")],
    )
    assert_rows_equal(metrics.trading_metrics(trade_logs), [(7, 0, 1)])
    assert_rows_equal(
        metrics.trading_metrics(trade_logs, MetricRules(marks_apply_to_mt5_pairs=True)),
        [],
    )


def test_thresholds_are_configurable(spark):
    trades = [
        make_trade(7, 0, 0, closed=0.4),
        make_trade(7, 900, 1, closed=900.5),
        make_trade(7, 901, 1),
    ]
    rules = MetricRules(max_hold_seconds=0.5, pair_window_seconds=900)
    assert_rows_equal(
        metrics.trading_metrics(logs(spark, mt4_trades=trades), rules), [(7, 1, 1)]
    )


def test_login_on_both_platforms_yields_two_rows(spark):
    deals = [deal(7, 0, position=1), deal(7, 1, entry=1, position=1)]
    trade_logs = logs(spark, mt4_trades=[make_trade(7, 0, closed=1)], mt5_deals=deals)
    assert_rows_equal(metrics.trading_metrics(trade_logs), [(7, 1, 0), (7, 1, 0)])


def test_pair_spanning_midnight_is_counted_on_later_date(spark):
    midnight = 22 * 3600
    trade_logs = logs(
        spark, mt4_trades=[make_trade(7, midnight - 30, 0), make_trade(7, midnight, 1)]
    )
    later = day("2024-03-11")
    earlier = day("2024-03-10")
    assert_rows_equal(
        metrics.daily_metrics(trade_logs, (later, later)), [("MT4", 7, later, 0, 1)]
    )
    assert_rows_equal(metrics.daily_metrics(trade_logs, (earlier, earlier)), [])


def test_position_spans_first_open_to_last_close(spark):
    deals = [
        deal(7, time, entry=entry, position=1)
        for time, entry in [(0, 0), (5, 0), (20, 1)]
    ]
    deals += [
        deal(7, 70, entry=1, position=1),
        deal(7, 99, entry=2, position=1),
        deal(7, 0),
    ]
    periods_df = positions.compute_position_periods(
        logs(spark, mt5_deals=deals).mt5_deals
    )
    assert_rows_equal(periods_df, [(1, 7, at(0), at(70))])
    assert holds.count_short_trades(periods_df).isEmpty()


def test_time_buckets_use_wall_clock_time_in_dst_gap(spark):
    openings_df = openings.select_unmarked_openings(
        logs(spark, mt4_trades=[make_trade(7, 1840), make_trade(7, None)])
    )
    assert_rows_equal(
        openings.with_time_bucket(openings_df).select("time_bucket"),
        [(at(1830),), (None,)],
    )


def test_account_pair_threshold_applies_per_bucket_and_symbol(spark):
    trades = [
        *make_trade_burst(1, 2, 0, 0) + make_trade_burst(2, 5, 0, 1),
        *make_trade_burst(3, 1, 100, 0) + make_trade_burst(4, 11, 100, 1),
        *make_trade_burst(5, 4, 209, 0) + make_trade_burst(6, 4, 211, 1),
        *make_trade_burst(7, 2, 300, 0)
        + make_trade_burst(8, 3, 300, 1)
        + make_trade_burst(7, 2, 330, 0)
        + make_trade_burst(8, 3, 330, 1),
        *make_trade_burst(9, 4, 400, 0),
    ]
    deals = [deal(10, 400, action=13, position=1) for _ in range(3)]
    openings_df = openings.select_unmarked_openings(
        logs(spark, mt4_trades=trades, mt5_deals=deals)
    )
    assert_rows_equal(account_pairs.account_pairs(openings_df), [(3, 4), (9, 10)])
    assert_rows_equal(
        sliding_pairs.find_sliding_account_pairs(openings_df),
        [(3, 4, 11), (5, 6, 16), (9, 10, 12)],
    )


def test_mirrored_trades_open_and_close_together(spark):
    trades = make_trade_burst(1, 3, 0, 0, closed=100) + make_trade_burst(
        2, 4, 30, 1, closed=70
    )
    trades += make_trade_burst(3, 4, 0, 1, closed=130.000001) + make_trade_burst(
        1, 4, 0, 1, closed=100
    )
    result_df = mirrors.find_mirrored_accounts(
        logs(spark, mt4_trades=trades).mt4_trades
    )
    assert_rows_equal(result_df, [(1, 2, 12, 3, 4)])


def test_adjacent_hedges_merge_and_adjacent_trades_do_not_overlap(spark):
    trades = [
        make_trade(7, 0, 0, closed=20000),
        *[make_trade(7, 10, 1, closed=9000), make_trade(7, 9000, 1, closed=9010)],
        *[make_trade(7, 19999.5, 1, closed=30000), make_trade(7, 50, 1, closed=50)],
    ]
    trade_logs = logs(spark, mt4_trades=trades)
    assert_rows_equal(
        exposure.summarize_hedged_intervals(trade_logs.mt4_trades),
        [(7, "EURUSD", 9000.5, 2, 9000.0)],
    )
    assert_rows_equal(
        exposure.peak_open(holds.closed_trades(trade_logs)), [(7, 2, at(10))]
    )


def test_gap_of_exactly_thirty_minutes_continues_session(spark):
    trades = [
        make_trade(7, 1),
        make_trade(7, 1801, 1, symbol=None),
        make_trade(7, 3601.000001),
    ]
    sessions_df = activity.sessionize(
        openings.select_unmarked_openings(logs(spark, mt4_trades=trades))
    )
    second_start = at(3601.000001)
    assert_rows_equal(
        sessions_df,
        [(7, at(1), at(1801), 2, 1, 1, 1), (7, second_start, second_start, 1, 1, 0, 1)],
    )


def test_symbol_normalization_strips_only_known_suffixes(spark):
    symbol_pairs = [
        (".US30", ".DE40"),
        ("BRK.A", "BRK.B"),
        (".m", ""),
        ("EURUSD.m", "eurusd "),
    ]
    trades = [
        make_trade(login, 0, cmd, symbol=symbol)
        for login, symbols in enumerate(symbol_pairs)
        for cmd, symbol in enumerate(symbols)
    ]
    result_df = hygiene.count_symbol_variant_pairs(
        openings.select_unmarked_openings(logs(spark, mt4_trades=trades))
    )
    assert_rows_equal(result_df, [("MT4", 3, 1)])
