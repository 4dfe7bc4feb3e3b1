"""Rate jobs are idempotent and recover from interruptions without losing or duplicating rows."""

from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.rows import day, frame, write_landing_file, quote, timeframe, parse_utc
from tests.stops import run_with_stops
from tickloom.jobs import rate_loads, rate_steps
from tickloom.operators.rates.hourly import with_day_key
from tickloom.plans import rates_sql
from tickloom.schemas import HOURLY_RATES, RATE_HISTORY, RESPONSES
from tickloom.sources.inputs import read_input
from tickloom.sources.landing import Landing, get_landing_source
from tickloom.sources.stores import RateStore


@pytest.fixture
def store(spark, tmp_path) -> RateStore:
    return RateStore(spark, tmp_path / "store")


def history(store):
    return store.history.read().select(*RATE_HISTORY.names)


def test_live_and_daily_jobs_recover_from_failure_at_every_write(
    spark, awkward_dir, store
):
    feeds = ("live_responses", "timeframe_responses")
    sources = [get_landing_source(spark, awkward_dir, feed) for feed in feeds]
    assert (
        run_with_stops(lambda: rate_loads.run_live_and_daily_jobs(*sources, store)) == 8
    )
    rate_loads.run_live_and_daily_jobs(*sources, store)
    assert_matches_sql(store.raw.read(), awkward_dir, rates_sql.RAW_QUOTE_LOG)
    assert_matches_sql(
        store.rejected_responses.read(), awkward_dir, rates_sql.REJECTED_RESPONSES
    )
    assert_matches_sql(history(store), awkward_dir, rates_sql.RATE_STORE_FIRST_RUN)
    all_quotes_sql = (
        f"WITH {rates_sql.LIVE_CTES} SELECT date_time, currency_pair, rate FROM quotes"
    )
    assert_matches_sql(
        store.hourly.read().select(*HOURLY_RATES.names), awkward_dir, all_quotes_sql
    )


def test_incremental_run_appends_only_new_hours(spark, store, tmp_path):
    def run_job(*rows):
        rate_loads.run_live_job(
            Landing(spark, write_landing_file(tmp_path / "live", rows, RESPONSES)),
            store,
        )

    first_quote = quote("2024-06-15T09:02", 1)
    run_job(first_quote, first_quote, quote("2024-06-15T09:30", 2))
    store.raw.compact()
    late_quote = quote("2024-06-10T06:00", 4, fetched="2024-06-16")
    run_job(first_quote, quote("2024-06-15T09:40", 3, asset="ETH"), late_quote)
    nine_am = parse_utc("2024-06-15T09:00")
    assert store.raw.read().count() == 6
    assert_rows_equal(
        store.hourly.read().select(*HOURLY_RATES.names, "day_key"),
        [
            *[(nine_am, "BTCUSD", rate, 20240615) for rate in (1.0, 1.0, 2.0)],
            (nine_am, "ETHUSD", 3.0, 20240615),
            (parse_utc("2024-06-10T06:00"), "BTCUSD", 4.0, 20240610),
        ],
    )


def test_daily_job_never_overwrites_existing_days(spark, store, tmp_path):
    def run_job(responses, rates):
        rates_df = frame(
            spark,
            [(parse_utc(time), pair, rate) for time, pair, rate in rates],
            HOURLY_RATES,
        )
        store.hourly.append(with_day_key(rates_df))
        source = Landing(
            spark, write_landing_file(tmp_path / "timeframe", responses, RESPONSES)
        )
        rate_loads.run_daily_job(source, store)

    run_job(
        [timeframe("2024-06-02", {"2024-06-01": 1.005})],
        [("2024-06-03T09:00", "BTCUSD", 2.0)],
    )
    run_job(
        [timeframe("2024-06-04", {"2024-05-31": 5}, asset) for asset in ("BTC", "ETH")],
        [(f"2024-06-0{n}T10:00", "BTCUSD", 3.0) for n in (1, 2, 3, 4)]
        + [("2024-01-01T10:00", "NEWUSD", 4.0)],
    )
    assert_rows_equal(
        history(store),
        [
            (day("2024-06-01"), "BTCUSD", 1.005),
            (day("2024-06-03"), "BTCUSD", 2.0),
            (day("2024-06-04"), "BTCUSD", 3.0),
            (day("2024-05-31"), "ETHUSD", 5.0),
            (day("2024-01-01"), "NEWUSD", 4.0),
        ],
    )


def test_backfill_runs_only_when_history_is_empty(spark, store):
    def run_backfill(asset, rate):
        failed_response = (parse_utc("2024-06-01"), "BTC", 503, None)
        rows = [
            failed_response,
            failed_response,
            timeframe("2024-06-02", {"2024-06-01": rate}, asset),
        ]
        return rate_loads.backfill_if_empty(frame(spark, rows, RESPONSES), store)

    assert [run_backfill("BTC", 0), run_backfill("BTC", 1), run_backfill("ETH", 2)] == [
        True,
        True,
        False,
    ]
    assert_rows_equal(history(store), [(day("2024-06-01"), "BTCUSD", 1.0)])
    assert store.rejected_responses.read().count() == 2


def test_incremental_catch_up_matches_scheduled_history(spark, awkward_dir, store):
    live_df = read_input(spark, awkward_dir, "live_responses")
    for run_time in (parse_utc("2024-03-08T19:00"), parse_utc("2024-03-11T19:00")):
        rate_loads.catch_up_history(
            live_df.filter(live_df.fetched_at <= run_time), store, until=run_time
        )
        assert max(collect_sorted_rows(store.history.read().select("written_at"))) == (
            run_time,
        )
    run_with_stops(lambda: rate_loads.catch_up_history(live_df, store))
    assert_matches_sql(
        store.history.read(), awkward_dir, rates_sql.HISTORY_SCHEDULED_RUNS
    )


def test_compaction_is_idempotent_and_row_counts_reconcile(spark, awkward_dir, store):
    rates_df = read_input(spark, awkward_dir, "hourly_rates")
    rate_steps.bootstrap_hourly(rates_df, store)
    run_with_stops(lambda: rate_loads.compact_hourly(store))
    compacted_df = store.hourly.read().drop("day_key")
    assert_matches_sql(compacted_df, awkward_dir, rates_sql.HOURLY_TABLE_COMPACTION)
    quote_count = compacted_df.groupBy().sum("quote_count").first()[0]
    assert quote_count + store.placeholders.read().count() == rates_df.count()


def test_daily_job_averages_compacted_hours(spark, store, tmp_path):
    quotes = [quote("2024-06-15T09:02", 10), quote("2024-06-15T12:02", 0)]
    live_source = Landing(
        spark, write_landing_file(tmp_path / "live", quotes, RESPONSES)
    )
    empty_source = Landing(
        spark, write_landing_file(tmp_path / "timeframe", [], RESPONSES)
    )
    rate_loads.run_live_job(live_source, store)
    rate_loads.compact_hourly(store)
    for folder in store.hourly.unused_folders():
        for file in Path(folder).rglob("*.parquet"):
            file.write_bytes(b"made unreadable for the test")
    rate_loads.run_daily_job(empty_source, store)
    assert_rows_equal(history(store), [(day("2024-06-15"), "BTCUSD", 10.0)])


def test_daily_maintenance_recovers_from_failure_at_every_write(
    spark, awkward_dir, store
):
    rate_steps.bootstrap_hourly(read_input(spark, awkward_dir, "hourly_rates"), store)
    rate_steps.bootstrap_history(read_input(spark, awkward_dir, "rate_history"), store)
    feeds = ("live_responses", "timeframe_responses")
    sources = [get_landing_source(spark, awkward_dir, feed) for feed in feeds]
    run_with_stops(lambda: rate_loads.run_daily_maintenance(*sources, store))
    assert_matches_sql(history(store), awkward_dir, rates_sql.RATE_STORE_UPKEEP)


def test_restatement_is_idempotent(spark, awkward_dir, store):
    rate_steps.bootstrap_history(read_input(spark, awkward_dir, "rate_history"), store)
    rates_df = read_input(spark, awkward_dir, "hourly_rates")
    run_with_stops(lambda: rate_loads.restate_history(rates_df, store))
    restated_sql = (
        f"SELECT date, currency_pair, rate FROM ({rates_sql.HISTORY_RESTATEMENT})"
    )
    assert_matches_sql(history(store), awkward_dir, restated_sql)
