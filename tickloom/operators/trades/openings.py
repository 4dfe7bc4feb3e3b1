"""Trade openings (market entries), normalized to a common schema for MT4 and MT5.

The columns are `login, trade_id, open_time, symbol, action, platform`. `trade_id` is the MT4
ticket or the MT5 position id, and `action` is the side.
"""

from pyspark.sql import DataFrame

from tickloom.functions.clock import time_bucket, ntz_to_micros
from tickloom.operators.trades.marks import (
    filter_unmarked_positions,
    filter_unmarked_trades,
)
from tickloom.rules import BUCKET_SECONDS, BUY, ENTRY_IN, MT4, MT5, SELL
from tickloom.sources.inputs import TradeLogs

IS_BUY = f"action = {BUY}"
IS_SELL = f"action = {SELL}"
IS_BUY_OR_SELL = f"action IN ({BUY}, {SELL})"


def filter_market_trades(trades: DataFrame) -> DataFrame:
    """Keep MT4 buys and sells, excluding pending orders and balance operations."""
    return trades.filter(f"cmd IN ({BUY}, {SELL})")


def select_mt4_openings(trades: DataFrame) -> DataFrame:
    """Return one opening per MT4 buy or sell."""
    return filter_market_trades(trades).selectExpr(
        "login",
        "ticket AS trade_id",
        "open_time",
        "symbol",
        "cmd AS action",
        f"'{MT4}' AS platform",
    )


def select_mt5_openings(deals: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one opening per MT5 opening deal, regardless of action, with any `extra_cols`."""
    return deals.filter(f"entry = {ENTRY_IN}").selectExpr(
        "login",
        "positionid AS trade_id",
        "time AS open_time",
        "symbol",
        "action",
        f"'{MT5}' AS platform",
        *extra_cols,
    )


def select_unmarked_openings(logs: TradeLogs) -> DataFrame:
    """Return the MT4 and MT5 openings that have no exclusion mark."""
    mt4 = select_mt4_openings(filter_unmarked_trades(logs.mt4_trades, logs.mt4_marks))
    mt5 = select_mt5_openings(filter_unmarked_positions(logs.mt5_deals, logs.mt5_marks))
    return mt4.unionByName(mt5)


def filter_pairable(openings: DataFrame) -> DataFrame:
    """Drop openings with a null login, symbol, open time or action, as they cannot be paired."""
    return openings.filter(
        "login IS NOT NULL AND symbol IS NOT NULL AND open_time IS NOT NULL AND action IS NOT NULL"
    )


def with_time_bucket(
    openings: DataFrame, bucket_seconds: float = BUCKET_SECONDS
) -> DataFrame:
    """Add `time_bucket`, the start of the fixed-width bucket containing `open_time`."""
    return openings.withColumn("time_bucket", time_bucket("open_time", bucket_seconds))


def with_micros(df: DataFrame, **time_cols: str) -> DataFrame:
    """For each `name=column`, add `name` with that column's wall-clock time in microseconds."""
    return df.withColumns(
        {name: ntz_to_micros(time_col) for name, time_col in time_cols.items()}
    )
