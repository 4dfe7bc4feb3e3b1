"""Preprocessed input DataFrames shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.trades.account_pairs import account_pairs
from tickloom.operators.trades.holds import closed_trades
from tickloom.operators.trades.marks import filter_unmarked_trades
from tickloom.operators.trades.openings import select_unmarked_openings
from tickloom.sources.inputs import read_input, read_trade_logs
from tickloom.sources.scratch import materialize


def read_unmarked_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read MT4 trades that have no exclusion mark."""
    trades = read_input(spark, data_dir, "mt4_trades")
    return filter_unmarked_trades(trades, read_input(spark, data_dir, "mt4_marks"))


def read_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unmarked openings from both platforms."""
    return select_unmarked_openings(read_trade_logs(spark, data_dir))


def read_closed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unmarked closed trades and positions from both platforms."""
    return closed_trades(read_trade_logs(spark, data_dir))


def read_account_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize opposite-trading account pairs as edges for the graph algorithms."""
    return materialize(account_pairs(read_openings(spark, data_dir)), "links")
