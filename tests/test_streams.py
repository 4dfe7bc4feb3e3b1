"""Streaming queries produce the same tables regardless of batching, interruptions and restarts."""

import dataclasses
import datetime
from itertools import groupby, pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.rows import (
    at,
    day,
    deal,
    frame,
    write_landing_file,
    logs,
    make_trade,
    parse_utc,
)
from tests.stops import run_with_stops
from tickloom.jobs.rate_steps import bootstrap_hourly
from tickloom.plans import rates_sql, streams_sql
from tickloom.schemas import HOURLY_RATES, INPUT_TABLES, RATE_HISTORY
from tickloom.sources.inputs import read_input, read_trade_logs
from tickloom.sources.landing import Landing, get_landing_source
from tickloom.sources.stores import MonitorStore, RateStore
from tickloom.streaming import rates, trades
from tickloom.streaming.replay import replay_in_order
from tickloom.streaming.runner import for_each_batch

ROWS = awkward.tables(seed=1)
REJECTED_LIVE_SQL = f"FROM ({rates_sql.REJECTED_RESPONSES}) WHERE feed = 'live'"


class FileStreamFeed:
    """Per-table landing directories, streamed one file per micro-batch."""

    def __init__(self, spark, landing_dir):
        self.spark, self.folder = spark, landing_dir

    def add(self, name: str, rows: list[tuple]) -> None:
        write_landing_file(self.folder / name, rows, INPUT_TABLES[name])

    def stream(self, name: str):
        return Landing(self.spark, str(self.folder / name), INPUT_TABLES[name]).stream(
            1
        )

    def deliver(self, start_query, **batches_by_table: list[list[tuple]]) -> None:
        """Run the query on each of three batches, injecting interruptions during the second."""
        for index, run in enumerate(
            (lambda job: job(), run_with_stops, lambda job: job())
        ):
            for name, batches in batches_by_table.items():
                self.add(name, batches[index])
            run(lambda: start_query().awaitTermination())


def make_shuffled_batches(name: str) -> list[list[tuple]]:
    rows = Random(8).sample(ROWS[name], len(ROWS[name]))
    return [rows[i::3] for i in range(3)]


def make_time_ordered_batches(name: str) -> list[list[tuple]]:
    sorted_rows = sorted(ROWS[name], key=lambda row: row[0])
    timestamp_groups = [
        list(rows) for _, rows in groupby(sorted_rows, key=lambda row: row[0])
    ]
    groups_per_batch = len(timestamp_groups) // 3 + 1
    return [
        sum(timestamp_groups[i * groups_per_batch : (i + 1) * groups_per_batch], [])
        for i in range(3)
    ]


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamFeed:
    return FileStreamFeed(spark, tmp_path / "landing")


@pytest.fixture
def store(spark, tmp_path) -> RateStore:
    return RateStore(spark, tmp_path / "rates")


@pytest.fixture
def monitors(spark, tmp_path) -> MonitorStore:
    return MonitorStore(spark, tmp_path / "monitors")


@pytest.fixture
def stored(spark, awkward_dir):
    return read_trade_logs(spark, awkward_dir)


def test_raw_log(feed, store, awkward_dir):
    feed.deliver(
        lambda: rates.stream_raw_log(feed.stream("live_responses"), store),
        live_responses=make_shuffled_batches("live_responses"),
    )
    assert_matches_sql(store.raw.read(), awkward_dir, streams_sql.STREAM_RAW_QUOTE_LOG)
    assert_matches_sql(store.rejected_responses.read(), awkward_dir, REJECTED_LIVE_SQL)


def test_hourly_rates(spark, feed, store, awkward_dir):
    def start_query():
        return rates.stream_hourly(feed.stream("live_responses"), store)

    bootstrap_hourly(read_input(spark, awkward_dir, "hourly_rates"), store)
    batches = make_time_ordered_batches("live_responses")
    feed.deliver(start_query, live_responses=batches)
    assert_matches_sql(store.rejected_responses.read(), awkward_dir, REJECTED_LIVE_SQL)
    feed.add("live_responses", batches[1])
    start_query().awaitTermination()
    hourly_df = store.hourly.read().select(*HOURLY_RATES.names)
    assert_matches_sql(hourly_df, awkward_dir, streams_sql.STREAM_HOURLY_RATES)


def test_daily_rates(feed, store, awkward_dir):
    feed.deliver(
        lambda: rates.stream_daily(feed.stream("hourly_rates"), store),
        hourly_rates=make_time_ordered_batches("hourly_rates"),
    )
    history_df = store.history.read().drop("written_at")
    assert_matches_sql(history_df, awkward_dir, streams_sql.STREAM_DAILY_RATES)


def test_day_is_finalized_when_any_pair_reaches_next_day(spark, feed, store):
    backfilled_row = (day("2024-06-14"), "A", 7.0)
    store.history.append(frame(spark, [backfilled_row], RATE_HISTORY))
    for time, pair, rate, expected_rows in [
        ("2024-06-14T10:00", "A", 5.0, []),
        ("2024-06-15T10:00", "A", 1.0, []),
        ("2024-06-15T20:00", "A", 2.0, []),
        ("2024-06-15T21:00", "B", 9.0, [(day("2024-06-15"), "A", 1.5, 2, None)]),
    ]:
        feed.add("hourly_rates", [(parse_utc(time), pair, rate)])
        rates.stream_daily(feed.stream("hourly_rates"), store).awaitTermination()
        assert_rows_equal(
            store.history.read(), [(*backfilled_row, None, None), *expected_rows]
        )


def test_latest_rates(feed, store, awkward_dir):
    feed.deliver(
        lambda: rates.stream_latest(feed.stream("live_responses"), store),
        live_responses=make_shuffled_batches("live_responses"),
    )
    assert_matches_sql(
        store.latest.read(), awkward_dir, streams_sql.STREAM_LATEST_RATES
    )


def test_short_trade_counts(feed, monitors, stored, awkward_dir):
    feed.deliver(
        lambda: trades.stream_short_counts(
            feed.stream("mt4_trades"), stored.mt4_marks, monitors
        ),
        mt4_trades=make_shuffled_batches("mt4_trades"),
    )
    counts_df = monitors.short_counts.read()
    assert_matches_sql(counts_df, awkward_dir, streams_sql.STREAM_SHORT_TRADE_COUNTS)


def test_positions(feed, monitors, stored, awkward_dir):
    feed.deliver(
        lambda: trades.stream_positions(
            feed.stream("mt5_deals"), stored.mt5_marks, monitors
        ),
        mt5_deals=make_shuffled_batches("mt5_deals"),
    )
    assert_matches_sql(
        monitors.positions.read(), awkward_dir, streams_sql.STREAM_POSITION_PERIODS
    )


def test_opposite_pairs(feed, monitors, stored, awkward_dir):
    feed.deliver(
        lambda: trades.stream_pairs(
            feed.stream("mt4_trades"), stored.mt4_marks, monitors
        ),
        mt4_trades=make_shuffled_batches("mt4_trades"),
    )
    pairs_df = monitors.opposite_pairs.read()
    assert_matches_sql(pairs_df, awkward_dir, streams_sql.STREAM_OPPOSITE_PAIRS)


def test_pair_stream_handles_sentinel_date_and_fully_filtered_batch(
    spark, feed, monitors
):
    sentinel_time = datetime.datetime.min
    for ticket, cmd in [(1, 0), (2, 6), (3, 1)]:
        feed.add("mt4_trades", [(ticket, 7, sentinel_time, None, "EURUSD", cmd)])
    stream_df = feed.stream("mt4_trades")
    marks_df = logs(spark).mt4_marks
    trades.stream_pairs(stream_df, marks_df, monitors).awaitTermination()
    assert_rows_equal(
        monitors.opposite_pairs.read(),
        [(1, 3, 7, "EURUSD", sentinel_time, sentinel_time)],
    )


def start_alert_stream(feed, trade_logs, monitors):
    streams = {name: feed.stream(name) for name in ("mt4_trades", "mt5_deals")}
    return trades.stream_alerts(dataclasses.replace(trade_logs, **streams), monitors)


def test_alerts(feed, monitors, stored, awkward_dir):
    feed.deliver(
        lambda: start_alert_stream(feed, stored, monitors),
        mt4_trades=make_shuffled_batches("mt4_trades"),
        mt5_deals=make_shuffled_batches("mt5_deals"),
    )
    trades.flush_open_buckets(monitors)
    assert_matches_sql(
        monitors.alerts.read(), awkward_dir, streams_sql.STREAM_ACCOUNT_PAIR_ALERTS
    )


def test_alert_is_emitted_once_with_final_bucket_count(spark, feed, monitors):
    feed.add("mt4_trades", [make_trade(1, 0), make_trade(1, 1)])
    alert = (1, 2, at(0), "EURUSD", 14)
    for time, num_sells, expected_alerts in [
        (9, 6, []),
        (9, 1, []),
        (31, 1, [alert]),
        (61, 1, [alert]),
    ]:
        feed.add("mt5_deals", [deal(2, time, action=1) for _ in range(num_sells)])
        start_alert_stream(feed, logs(spark), monitors).awaitTermination()
        assert_rows_equal(monitors.alerts.read(), expected_alerts)
    trades.flush_open_buckets(monitors)
    assert spark.read.parquet(monitors.alerts.location.path).count() == 1


def test_late_rows_for_finalized_day_are_quarantined(feed, store):
    for day_of_month in (1, 3, 2, 4):
        feed.add(
            "hourly_rates",
            [(parse_utc(f"2024-06-0{day_of_month}T10:00"), "A", float(day_of_month))],
        )
        rates.stream_daily(feed.stream("hourly_rates"), store).awaitTermination()
    assert_rows_equal(store.history.read().select("rate"), [(1.0,), (3.0,)])
    assert_rows_equal(
        store.late_hours.read(), [(parse_utc("2024-06-02T10:00"), "A", 2.0)]
    )


def test_replay_emits_bounded_batches_in_event_time_order(spark, awkward_dir, store):
    source = get_landing_source(spark, awkward_dir, "hourly_rates")
    batches = []

    def start_query(hourly):
        def record_batch(batch_df, label):
            batches.append([row[0] for row in collect_sorted_rows(batch_df)])

        return for_each_batch(hourly, store.checkpoint("replayed"), record_batch)

    size_bytes = Path(source.path).stat().st_size
    replay_in_order(
        {"hourly": (source, F.unix_micros("date_time"))},
        start_query,
        size_bytes // 6 + 1,
    )
    assert sum(batches, []) == sorted(row[0] for row in ROWS["hourly_rates"])
    assert all(
        prev_batch[-1] < next_batch[0] for prev_batch, next_batch in pairwise(batches)
    )
    assert max(map(len, batches)) < len(ROWS["hourly_rates"]) / 4


def test_micro_batch_prunes_files_by_day_and_position_range(spark, feed, monitors):
    trade_logs = logs(spark)
    for day_offset in range(3):
        time, position = day_offset * 86400 + 3600, day_offset << 30
        feed.add("mt4_trades", [make_trade(7, time, 0), make_trade(7, time + 1, 1)])
        feed.add(
            "mt5_deals",
            [deal(7, time, 0, entry, position=position) for entry in (0, 1)],
        )
        trades.stream_pairs(
            feed.stream("mt4_trades"), trade_logs.mt4_marks, monitors
        ).awaitTermination()
        deals_df = feed.stream("mt5_deals")
        trades.stream_positions(
            deals_df, trade_logs.mt5_marks, monitors
        ).awaitTermination()
        last_commit_df = monitors.positions.read_label(
            monitors.positions.commits()[-1].label
        )
        assert_rows_equal(last_commit_df.select("positionid", "deals"), [(position, 2)])
        for table in (monitors.seen_openings, monitors.positions):
            for file in Path(table.location.path).rglob("*.parquet"):
                file.write_bytes(b"made unreadable for the test")
    assert monitors.opposite_pairs.read().count() == 3


def test_stream_keeps_running_with_processing_time_trigger(spark, feed, monitors):
    feed.add("mt4_trades", [make_trade(7, 0, closed=1)])
    stream_df = feed.stream("mt4_trades")
    marks_df = logs(spark).mt4_marks
    query = trades.stream_short_counts(
        stream_df, marks_df, monitors, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        feed.add("mt4_trades", [make_trade(7, 5, closed=9)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(monitors.short_counts.read(), [(7, 2, at(9))])
