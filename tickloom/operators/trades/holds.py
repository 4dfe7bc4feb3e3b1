"""Hold-time statistics for trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import seconds_between
from tickloom.operators.ordered import compute_exact_medians, with_rank
from tickloom.operators.trades.marks import exclude_marked, filter_unmarked_trades
from tickloom.operators.trades.positions import compute_position_periods
from tickloom.rules import MT4, MT5, SHORT_HOLD_SECONDS
from tickloom.sources.inputs import TradeLogs
from tickloom.sources.scratch import materialize

# Lower bound of each band of the hold-time distribution, in seconds.
HOLD_BANDS = (0, 1, 10, 30, 60, 300, 3600, 86400)


def with_hold_seconds(periods: DataFrame) -> DataFrame:
    """Add `hold_seconds`: `close_time - open_time`, negative if the close comes first."""
    return periods.withColumn(
        "hold_seconds", seconds_between("open_time", "close_time")
    )


def is_short(max_hold: float = SHORT_HOLD_SECONDS) -> Column:
    """Check whether the hold time is in [0, `max_hold`) seconds; null if either timestamp is null."""
    return F.expr(
        f"close_time >= open_time AND close_time - open_time < INTERVAL '{max_hold}' SECOND"
    )


def closed_trades(logs: TradeLogs) -> DataFrame:
    """Return the unmarked MT4 trades and MT5 positions with `close_time >= open_time`.

    The columns are `platform, login, open_time, close_time, hold_seconds`.
    """
    trades = filter_unmarked_trades(logs.mt4_trades, logs.mt4_marks)
    periods = compute_position_periods(logs.mt5_deals.filter("positionid IS NOT NULL"))
    positions = exclude_marked(periods, logs.mt5_marks, "positionid")
    mt4, mt5 = (
        df.selectExpr(f"'{platform}' AS platform", "login", "open_time", "close_time")
        for platform, df in ((MT4, trades), (MT5, positions))
    )
    return with_hold_seconds(mt4.unionByName(mt5).filter("close_time >= open_time"))


def count_short_trades(
    periods: DataFrame, max_hold: float = SHORT_HOLD_SECONDS
) -> DataFrame:
    """Return the count and latest close time of short-hold trades per login. Supports streaming."""
    return (
        periods.filter(is_short(max_hold))
        .groupBy("login")
        .agg(
            F.count("*").alias("deals_1_minute"),
            F.max("close_time").alias("last_close_time"),
        )
    )


def compute_hold_distribution(
    trades: DataFrame, bands: Sequence[int] = HOLD_BANDS
) -> DataFrame:
    """Count trades and accounts per platform and hold-time band, with the cumulative trade share."""
    band_cases = " ".join(
        f"WHEN hold_seconds >= {start} THEN {start}" for start in reversed(bands)
    )
    platform_window = Window.partitionBy("platform")
    cumulative_trades = F.sum("trades").over(platform_window.orderBy("from_seconds"))
    return (
        trades.groupBy("platform", F.expr(f"CASE {band_cases} END AS from_seconds"))
        .agg(F.count("*").alias("trades"), F.count_distinct("login").alias("accounts"))
        .withColumn(
            "cumulative_share",
            cumulative_trades / F.sum("trades").over(platform_window),
        )
    )


def estimate_daily_hold_quantiles(
    trades: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the 10th, 50th and 99th percentiles of hold time per platform and close date.

    The estimates come from mergeable sketches of bounded size. Their rank is off by at most
    `rank_error` times the day's trade count.
    """
    accuracy = round(1 / rank_error)
    return (
        trades.groupBy("platform", F.expr("date(close_time) AS close_date"))
        .agg(
            F.count("*").alias("trades"),
            F.percentile_approx("hold_seconds", [0.1, 0.5, 0.99], accuracy).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "platform",
            "close_date",
            "trades",
            "quantiles[0] AS p10_seconds",
            "quantiles[1] AS p50_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )


def rank_by_short_share(
    trades: DataFrame, max_hold: float = SHORT_HOLD_SECONDS
) -> DataFrame:
    """Rank logins by their share of short-hold trades, and add their median hold time."""
    hold_times = materialize(
        trades.filter("login IS NOT NULL").select("login", "hold_seconds"), "holds"
    )
    shares = (
        hold_times.groupBy("login")
        .agg(
            F.count("*").alias("closed_trades"),
            F.expr(f"count_if(hold_seconds < {max_hold}) AS short_trades"),
        )
        .withColumn("short_share", F.expr("short_trades / closed_trades"))
    )
    ranked = with_rank(
        shares, ["short_share", "short_trades"], "short_rank", section_width=0.001
    )
    medians = compute_exact_medians(
        hold_times, ["login"], "hold_seconds", "median_hold_seconds"
    )
    return ranked.join(medians, "login").select(
        *shares.columns, "median_hold_seconds", "short_rank"
    )
