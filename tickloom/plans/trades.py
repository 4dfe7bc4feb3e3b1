"""Queries on individual accounts and their trades."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import trade_reports
from tickloom.operators.rates.pricing import with_asof_rates
from tickloom.operators.trades import (
    activity,
    exposure,
    holds,
    hygiene,
    lateness,
    marks,
    matching,
    metrics,
    openings,
    opposite_counts,
    opposite_pairs,
    positions,
    profits,
)
from tickloom.plans.shared import (
    read_closed_trades,
    read_openings,
    read_unmarked_trades,
)
from tickloom.rules import MT5
from tickloom.sources.inputs import read_input, read_ledgers, read_trade_logs
from tickloom.sources.scratch import new_scratch_path


def trading_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export counts of trades held under a minute and opposite pairs per account and platform."""
    logs = read_trade_logs(spark, data_dir)
    return trade_reports.export_metrics(logs, new_scratch_path(spark, "reports"))


def trading_metrics_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rows of the metrics report."""
    return metrics.trading_metrics(read_trade_logs(spark, data_dir)).limit(5)


def unmarked_trading_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics labelled by platform, also applying exclusion marks to MT5 opposite pairs."""
    rules = metrics.MetricRules(marks_apply_to_mt5_pairs=True)
    return metrics.compute_platform_metrics(read_trade_logs(spark, data_dir), rules)


def daily_trading_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both account metrics per day to a date-partitioned table."""
    table = trade_reports.daily_metrics_table(
        spark, new_scratch_path(spark, "daily-metrics")
    )
    trade_reports.refresh_daily_metrics(read_trade_logs(spark, data_dir), table)
    return table.read()


def account_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the risk signal count for each account in the metrics or account pairs report."""
    logs = read_trade_logs(spark, data_dir)
    return trade_reports.export_watchlist(logs, new_scratch_path(spark, "reports"))


def mt4_unmarked_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MT4 trades that have no exclusion mark, with their holding times."""
    return holds.with_hold_seconds(read_unmarked_trades(spark, data_dir))


def mt5_unmarked_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MT5 deals whose position has no exclusion mark."""
    deals = read_input(spark, data_dir, "mt5_deals")
    return marks.filter_unmarked_positions(
        deals, read_input(spark, data_dir, "mt5_marks")
    )


def mt5_position_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first open time and last close time of each unmarked MT5 position."""
    periods = positions.compute_position_periods(
        read_input(spark, data_dir, "mt5_deals")
    )
    return marks.filter_unmarked_positions(
        periods, read_input(spark, data_dir, "mt5_marks")
    )


def mt4_short_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmarked MT4 trades held under a minute per account, with the latest close time."""
    return holds.count_short_trades(read_unmarked_trades(spark, data_dir))


def mt5_short_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmarked MT5 positions held under a minute per account, with the latest close time."""
    closed_trades = read_closed_trades(spark, data_dir)
    return holds.count_short_trades(closed_trades.filter(f"platform = '{MT5}'"))


def unified_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmarked openings from both platforms with their 30-second time buckets."""
    return openings.with_time_bucket(read_openings(spark, data_dir))


def mt5_opposite_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of opposite MT5 opening deals within 30 seconds, per account and symbol."""
    return opposite_pairs.find_opposite_deal_pairs(
        read_input(spark, data_dir, "mt5_deals")
    )


def opposite_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opposite pairs per account and platform, with and without exclusion marks applied."""
    return opposite_counts.count_pairs_by_mark_status(read_trade_logs(spark, data_dir))


def pair_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opposite pairs for window sizes ranging from 1 to 300 seconds."""
    return opposite_counts.sweep_pair_windows(read_openings(spark, data_dir))


def cross_platform_opposite_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opposite MT4/MT5 pairs opened within 30 seconds, per account and symbol."""
    return opposite_counts.count_cross_platform_pairs(read_openings(spark, data_dir))


def one_to_one_opposite_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opposite pairs per account and symbol, matching each opening at most once."""
    return matching.count_one_to_one_matches(read_openings(spark, data_dir))


def hold_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed trades per platform and holding-time bucket."""
    return holds.compute_hold_distribution(read_closed_trades(spark, data_dir))


def approx_hold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of holding time per platform and day."""
    return holds.estimate_daily_hold_quantiles(read_closed_trades(spark, data_dir))


def short_trade_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by their share of trades held under a minute."""
    return holds.rank_by_short_share(read_closed_trades(spark, data_dir))


def short_trade_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's profit on trades held under a minute and on its other trades."""
    logs = read_trade_logs(spark, data_dir)
    ledgers = read_ledgers(spark, data_dir)
    return profits.summarize_profits_by_hold(
        profits.compute_closed_trade_profits(logs, ledgers)
    )


def late_booking_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bookings each watermark delay would drop if trades arrived in booking order."""
    logs = read_trade_logs(spark, data_dir)
    ledgers = read_ledgers(spark, data_dir)
    return lateness.profile_lateness(lateness.compute_booking_lateness(logs, ledgers))


def hedged_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each MT4 account held overlapping buys and sells of the same symbol."""
    return exposure.summarize_hedged_intervals(read_unmarked_trades(spark, data_dir))


def peak_open_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently open trades per account."""
    return exposure.peak_open(read_closed_trades(spark, data_dir))


def trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's openings, splitting on inactivity gaps over 30 minutes."""
    return activity.sessionize(read_openings(spark, data_dir))


def symbol_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count openings and active accounts by platform, symbol and month, with subtotals."""
    return activity.roll_up_activity(read_openings(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly account sketches per symbol and estimate distinct account counts from them."""
    table = trade_reports.account_sketch_table(
        spark, new_scratch_path(spark, "account-sketches")
    )
    trade_reports.refresh_account_sketches(read_trade_logs(spark, data_dir), table)
    return activity.estimate_active_accounts_by_week(table.read())


def heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with more than about 2% of a symbol's MT5 deals."""
    return activity.find_dominant_accounts(read_input(spark, data_dir, "mt5_deals"))


def position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report MT5 positions with inconsistent deals and the checks they fail."""
    return positions.audit_positions(read_input(spark, data_dir, "mt5_deals"))


def mark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched rows, affected accounts and orphan marks per mark type."""
    return marks.audit_marks(read_trade_logs(spark, data_dir))


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trades and deals booked under different IDs, which inflate pair counts."""
    return hygiene.find_duplicate_bookings(read_trade_logs(spark, data_dir))


def cross_spelling_opposite_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opposite pairs the reports miss because an instrument has multiple symbol variants."""
    return hygiene.count_symbol_variant_pairs(read_openings(spark, data_dir))


def trades_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join unmarked MT4 crypto trades to the latest daily rates before open and close."""
    trades = openings.filter_market_trades(read_unmarked_trades(spark, data_dir))
    priced_trades = with_asof_rates(trades, read_input(spark, data_dir, "rate_history"))
    return priced_trades.drop("open_time", "close_time", "cmd")
