"""Marks: compliance annotations on trades, some of which exclude a trade from the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.rules import EXCLUDING_MARK_PREFIX, MT4, MT5
from tickloom.sources.inputs import TradeLogs


def excludes(type_col: str, prefix: str = EXCLUDING_MARK_PREFIX) -> Column:
    """Check whether the mark type excludes its trade; false for a null type."""
    return F.isnotnull(type_col) & F.col(type_col).startswith(prefix)


def get_excluded_keys(
    marks: DataFrame, key: str, prefix: str = EXCLUDING_MARK_PREFIX
) -> DataFrame:
    """Return the tickets or position ids excluded by `marks`."""
    return marks.filter(excludes("type", prefix)).select(key)


def exclude_marked(
    df: DataFrame, marks: DataFrame, key: str, prefix: str = EXCLUDING_MARK_PREFIX
) -> DataFrame:
    """Drop the rows whose `key` has an excluding mark. Rows with a null key are kept."""
    return df.join(get_excluded_keys(marks, key, prefix), key, "left_anti").select(
        *df.columns
    )


def filter_unmarked_trades(trades: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the MT4 trades that have no excluding mark."""
    return exclude_marked(trades, marks, "ticket")


def filter_unmarked_positions(df: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the MT5 deals or positions that are known not to be excluded.

    A row with a null position id could belong to any marked position. Following SQL `NOT IN`
    semantics, it is kept only if no position is excluded.
    """
    any_excluded = get_excluded_keys(marks, "positionid").exists()
    candidates = df.filter(F.isnotnull("positionid") | ~any_excluded)
    return exclude_marked(candidates, marks, "positionid")


def union_marks(logs: TradeLogs) -> DataFrame:
    """Union both platforms' marks as `platform, trade_id, type`."""
    mt4 = logs.mt4_marks.selectExpr(
        f"'{MT4}' AS platform", "ticket AS trade_id", "type"
    )
    mt5 = logs.mt5_marks.selectExpr(
        f"'{MT5}' AS platform", "positionid AS trade_id", "type"
    )
    return mt4.unionByName(mt5)


def select_markable_rows(logs: TradeLogs) -> DataFrame:
    """Select `platform, trade_id, login` for every trade and deal that a mark can reference."""
    mt4 = logs.mt4_trades.selectExpr(
        f"'{MT4}' AS platform", "ticket AS trade_id", "login"
    )
    mt5 = logs.mt5_deals.selectExpr(
        f"'{MT5}' AS platform", "positionid AS trade_id", "login"
    )
    return mt4.unionByName(mt5).filter("trade_id IS NOT NULL")


def select_marked_rows(marks: DataFrame, logs: TradeLogs) -> DataFrame:
    """Return the rows of `select_markable_rows` whose `platform, trade_id` is in `marks`."""
    matched = select_markable_rows(logs).join(
        marks, ["platform", "trade_id"], "left_semi"
    )
    # Rebalance because Spark does not split a partition skewed by a hot position if the next step
    # could reuse the join's partitioning.
    return matched.hint("rebalance")


def audit_marks(logs: TradeLogs) -> DataFrame:
    """Count marks, orphan marks, and matched rows and accounts per platform and mark type."""
    marks = union_marks(logs)
    matched = select_markable_rows(logs).join(marks, ["platform", "trade_id"])
    return (
        matched.unionByName(marks.drop("trade_id"), allowMissingColumns=True)
        .groupBy("platform", "type")
        .agg(
            F.expr("count_if(trade_id IS NULL) AS marks"),
            F.count_distinct("trade_id").alias("marks_with_hits"),
            F.count("trade_id").alias("rows_hit"),
            F.count_distinct("login").alias("accounts_hit"),
        )
        .select(
            "platform",
            "type",
            excludes("type").alias("excludes"),
            "marks",
            F.expr("marks - marks_with_hits AS orphan_marks"),
            "rows_hit",
            "accounts_hit",
        )
    )


def find_frequently_marked_logins(logs: TradeLogs, min_excluded: int = 10) -> DataFrame:
    """Find logins with at least `min_excluded` excluded tickets and positions across both platforms."""
    return (
        select_marked_rows(union_marks(logs).filter(excludes("type")), logs)
        .filter("login IS NOT NULL")
        .groupBy("login")
        .agg(F.count_distinct("platform", "trade_id").alias("marked"))
        .filter(f"marked >= {min_excluded}")
        .select("login")
    )
