"""Trading activity aggregations by account, symbol and time."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import time_bucket
from tickloom.operators.trades.openings import IS_BUY, IS_SELL

SESSION_GAP_SECONDS = 1800

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_SKETCH_LOG_REGISTERS = 14

_COUNT_COLUMNS = ("openings", "buys", "sells")


def sessionize(
    openings: DataFrame, gap_seconds: float = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each login's openings into sessions separated by more than `gap_seconds` of inactivity.

    A time slot of `gap_seconds` cannot contain a session boundary, so openings are pre-aggregated
    by slot. The window then processes one row per slot, regardless of the login's trade count.
    """
    valid_openings = openings.filter("login IS NOT NULL AND open_time IS NOT NULL")
    slots_by_symbol = (
        valid_openings.withColumn("slot", time_bucket("open_time", gap_seconds))
        .groupBy("login", "slot", "symbol")
        .agg(
            F.min("open_time").alias("first"),
            F.max("open_time").alias("last"),
            *_side_count_aggs(),
        )
    )
    login_window = Window.partitionBy("login").orderBy("slot")
    max_gap = F.expr(f"INTERVAL '{gap_seconds}' SECOND")
    is_same_session = F.col("first") - F.lag("last").over(login_window) <= max_gap
    session_starts = (
        slots_by_symbol.groupBy("login", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("start", F.when(is_same_session, None).otherwise(F.col("first")))
        .select(
            "login", "slot", F.max("start").over(login_window).alias("session_start")
        )
    )
    return (
        slots_by_symbol.join(session_starts, ["login", "slot"])
        .groupBy("login", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.count_distinct("symbol").alias("symbols"),
        )
    )


def roll_up_activity(openings: DataFrame) -> DataFrame:
    """Roll up openings and exact account counts by platform, symbol and month, with all subtotals."""
    dimensions = ["platform", "symbol", "month_start"]
    grains_sql = "array('month', 'symbol', 'platform', 'all')"
    per_login = (
        openings.withColumn("month_start", F.expr("trunc(date(open_time), 'month')"))
        .groupBy(*dimensions, "login")
        .agg(*_side_count_aggs())
    )
    # Add a row of zeros so the grand total is emitted even for empty input.
    zero_row = openings.sparkSession.sql(
        "SELECT 0L AS openings, 0L AS buys, 0L AS sells"
    )
    return (
        per_login.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            F.expr(f"{grains_sql}[bit_count(grouping_id())] AS grain"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.count_distinct("login").alias("accounts"),
        )
        .filter("openings > 0 OR grain = 'all'")
        .select("grain", *dimensions, *_COUNT_COLUMNS, "accounts")
    )


def build_weekly_account_sketches(openings: DataFrame) -> DataFrame:
    """Count openings and build a mergeable HyperLogLog `sketch` of logins per symbol and week."""
    return (
        openings.filter(
            "login IS NOT NULL AND open_time IS NOT NULL AND symbol IS NOT NULL"
        )
        .groupBy("symbol", F.expr("trunc(date(open_time), 'week') AS week_start"))
        .agg(
            F.count("*").alias("openings"),
            F.hll_sketch_agg("login", _SKETCH_LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_active_accounts(
    sketches: DataFrame, week_range: tuple[datetime.date, datetime.date] | None = None
) -> DataFrame:
    """Sum openings and estimate accounts per symbol, over all weeks or the inclusive `week_range`."""
    if week_range:
        sketches = sketches.filter(F.col("week_start").between(*map(str, week_range)))
    return sketches.groupBy("symbol").agg(
        F.sum("openings").alias("openings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts"),
    )


def estimate_active_accounts_by_week(sketches: DataFrame) -> DataFrame:
    """Estimate accounts per symbol and week, plus a per-symbol total with a null `week_start`."""
    weekly = sketches.withColumn("accounts", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )
    return weekly.unionByName(
        estimate_active_accounts(sketches), allowMissingColumns=True
    )


def find_dominant_accounts(
    deals: DataFrame, min_share: float = 0.02, max_error: float = 0.005
) -> DataFrame:
    """Find heavy hitters in a single pass: logins with more than `min_share` of a symbol's deals.

    Tasks shuffle fixed-size frequent-item sketches instead of per-login counts. The estimation
    error is below `max_error` as a fraction of the symbol's deals, so the result includes every
    login above `min_share` and none below `min_share - 2 * max_error`.
    """
    max_items_tracked = round(5 / max_error)
    return (
        deals.filter("login IS NOT NULL AND symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.expr(
                f"approx_top_k(login, {max_items_tracked}, {max_items_tracked}) AS leaders"
            ),
            F.count("*").alias("symbol_deals"),
        )
        .selectExpr(
            "symbol", "inline(leaders) AS (login, estimated_deals)", "symbol_deals"
        )
        .filter(f"estimated_deals >= {min_share - max_error}D * symbol_deals")
    )


def _side_count_aggs() -> list:
    return [
        F.count("*").alias("openings"),
        F.expr(f"count_if({IS_BUY}) AS buys"),
        F.expr(f"count_if({IS_SELL}) AS sells"),
    ]
