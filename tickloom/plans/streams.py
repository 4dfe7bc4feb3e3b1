"""Queries that read input files as streams and return the resulting sink tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import ntz_to_micros
from tickloom.jobs.rate_steps import bootstrap_hourly
from tickloom.schemas import HOURLY_RATES
from tickloom.sources.inputs import read_input, read_trade_logs
from tickloom.sources.landing import BACKLOG_BATCH_BYTES, get_landing_source
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.stores import MonitorStore, RateStore
from tickloom.streaming import rates, trades
from tickloom.streaming.replay import replay_in_order


def stream_raw_quote_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming live responses to the raw log exactly once."""
    store = _create_rate_store(spark)
    rates.stream_raw_log(
        _read_input_stream(spark, data_dir, "live_responses"), store
    ).awaitTermination()
    return store.raw.read()


def stream_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming quotes into the hourly table, keeping the first poll per pair and hour."""
    store = _create_rate_store(spark)
    bootstrap_hourly(read_input(spark, data_dir, "hourly_rates"), store)
    live_source = get_landing_source(spark, data_dir, "live_responses")
    replay_in_order(
        {"responses": (live_source, F.unix_micros("fetched_at"))},
        lambda responses: rates.stream_hourly(responses, store),
    )
    return store.hourly.read().select(*HOURLY_RATES.names)


def stream_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each currency pair's daily average rate after the local day ends."""
    store = _create_rate_store(spark)
    replay_in_order(
        {
            "hourly": (
                get_landing_source(spark, data_dir, "hourly_rates"),
                F.unix_micros("date_time"),
            )
        },
        lambda hourly: rates.stream_daily(hourly, store),
    )
    return store.history.read().drop("written_at")


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rate per currency pair as responses arrive."""
    store = _create_rate_store(spark)
    rates.stream_latest(
        _read_input_stream(spark, data_dir, "live_responses"), store
    ).awaitTermination()
    return store.latest.read()


def stream_short_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of short-duration trades per MT4 account."""
    store = _create_monitor_store(spark)
    marks = read_input(spark, data_dir, "mt4_marks")
    trade_stream = _read_input_stream(spark, data_dir, "mt4_trades")
    trades.stream_short_counts(trade_stream, marks, store).awaitTermination()
    return store.short_counts.read()


def stream_position_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming MT5 deals into positions."""
    store = _create_monitor_store(spark)
    marks = read_input(spark, data_dir, "mt5_marks")
    deal_stream = _read_input_stream(spark, data_dir, "mt5_deals")
    trades.stream_positions(deal_stream, marks, store).awaitTermination()
    return store.positions.read()


def stream_opposite_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each pair of opposite MT4 trades within an account as soon as both have arrived."""
    store = _create_monitor_store(spark)
    marks = read_input(spark, data_dir, "mt4_marks")
    trades.stream_pairs(
        _read_input_stream(spark, data_dir, "mt4_trades"), marks, store
    ).awaitTermination()
    return store.opposite_pairs.read()


def stream_account_pair_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per opposite-trading account pair from the MT4 and MT5 streams."""
    store = _create_monitor_store(spark)
    static_logs = read_trade_logs(spark, data_dir)
    replay_in_order(
        {
            name: (get_landing_source(spark, data_dir, name), ntz_to_micros(time_col))
            for name, time_col in (("mt4_trades", "open_time"), ("mt5_deals", "time"))
        },
        lambda **streams: trades.stream_alerts(replace(static_logs, **streams), store),
    )
    trades.flush_open_buckets(store)
    return store.alerts.read()


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return get_landing_source(spark, data_dir, name).stream(
        bytes_per_batch=BACKLOG_BATCH_BYTES
    )


def _create_rate_store(spark: SparkSession) -> RateStore:
    return RateStore(spark, new_scratch_path(spark, "rate-store"))


def _create_monitor_store(spark: SparkSession) -> MonitorStore:
    return MonitorStore(spark, new_scratch_path(spark, "monitor-store"))
