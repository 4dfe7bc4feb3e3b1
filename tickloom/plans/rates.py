"""Queries that load, validate and analyse the exchange-rate feed."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import rate_loads, rate_steps
from tickloom.operators.joins import union_all
from tickloom.operators.rates import history, hourly, quality, responses, series
from tickloom.schemas import HOURLY_RATES, RATE_HISTORY, TEXT, columns
from tickloom.session import spread
from tickloom.sources.csv_files import read_csv
from tickloom.sources.inputs import read_input
from tickloom.sources.landing import get_landing_source
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.stores import RateStore


def live_quote_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three-hourly job against the stored hourly table, and return the updated table."""
    store = _create_store(spark)
    rate_steps.bootstrap_hourly(_read_hourly_rates(spark, data_dir), store)
    rate_loads.run_live_job(
        get_landing_source(spark, data_dir, "live_responses"), store
    )
    return store.hourly.read().select(*HOURLY_RATES.names)


def rate_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job against the stored history, and return the updated history."""
    store = _create_store(spark)
    rate_steps.bootstrap_history(_read_rate_history(spark, data_dir), store)
    timeframe_source = get_landing_source(spark, data_dir, "timeframe_responses")
    rate_loads.run_daily_job(
        timeframe_source, store, _read_hourly_rates(spark, data_dir)
    )
    return store.history.read().select(*RATE_HISTORY.names)


def rate_store_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the raw, hourly and daily tables, and return the history."""
    store = _create_store(spark)
    rate_loads.run_live_and_daily_jobs(
        get_landing_source(spark, data_dir, "live_responses"),
        get_landing_source(spark, data_dir, "timeframe_responses"),
        store,
    )
    return store.history.read().select(*RATE_HISTORY.names)


def rate_store_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load live quotes into a populated store, compact the hourly table, and extend the history."""
    store = _create_store(spark)
    rate_steps.bootstrap_hourly(_read_hourly_rates(spark, data_dir), store)
    rate_steps.bootstrap_history(_read_rate_history(spark, data_dir), store)
    rate_loads.run_daily_maintenance(
        get_landing_source(spark, data_dir, "live_responses"),
        get_landing_source(spark, data_dir, "timeframe_responses"),
        store,
    )
    return store.history.read().select(*RATE_HISTORY.names)


def history_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history that per-poll loads and daily 19:00 UTC runs would have written."""
    store = _create_store(spark)
    rate_loads.catch_up_history(_read_live_responses(spark, data_dir), store)
    return store.history.read()


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty history table from the multi-day responses."""
    store = _create_store(spark)
    rate_loads.backfill_if_empty(_read_timeframe_responses(spark, data_dir), store)
    return store.history.read().select(*RATE_HISTORY.names)


def history_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's average into the stored history, and return each row's outcome."""
    store = _create_store(spark)
    rate_steps.bootstrap_history(_read_rate_history(spark, data_dir), store)
    return rate_loads.restate_history(_read_hourly_rates(spark, data_dir), store)


def hourly_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored hourly table, deduplicating to one row per pair and hour."""
    store = _create_store(spark)
    rate_steps.bootstrap_hourly(_read_hourly_rates(spark, data_dir), store)
    rate_loads.compact_hourly(store)
    return store.hourly.read().drop("day_key")


def raw_quote_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every successful live response verbatim, partitioned by day."""
    store = _create_store(spark)
    store.raw.append(_build_raw_log_rows(spark, data_dir))
    return store.raw.read()


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses from both feeds with their rejection reasons."""
    rejected_live = responses.build_quarantine_rows(
        responses.parse_live(_read_live_responses(spark, data_dir)), responses.LIVE
    )
    checked_timeframe = responses.check_responses(
        _read_timeframe_responses(spark, data_dir)
    )
    quarantine = _create_store(spark).rejected_responses
    quarantine.append(
        rejected_live.unionByName(
            responses.build_quarantine_rows(checked_timeframe, responses.TIMEFRAME)
        )
    )
    return quarantine.read()


def quote_tables_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three rate tables as CSV, and read them back with time columns as strings."""
    folders = rate_loads.export_rate_tables(
        _build_raw_log_rows(spark, data_dir),
        _read_hourly_rates(spark, data_dir),
        _read_rate_history(spark, data_dir),
        new_scratch_path(spark, "exports"),
    )

    def read_export(table_name: str) -> DataFrame:
        schema = rate_loads.EXPORT_SCHEMAS[table_name]
        time_col, *value_cols = schema.names
        read_schema = columns(columns(**{time_col: TEXT}), schema[1:])
        df = read_csv(spark, folders[table_name], read_schema, multi_line=True)
        return df.selectExpr(
            f"'{table_name}' AS table_name", f"{time_col} AS time_text", *value_cols
        )

    return union_all(map(read_export, folders))


def hourly_quotes_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each accepted response to an hourly row, replacing invalid fields with defaults."""
    return responses.select_quotes_with_defaults(
        responses.parse_live(_read_live_responses(spark, data_dir))
    )


def daily_average_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the hourly rates per pair and local day."""
    return history.compute_daily_averages(_read_hourly_rates(spark, data_dir))


def pending_hourly_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the three-hourly job would append (dry run)."""
    quotes = responses.select_valid_quotes(
        responses.parse_live(_read_live_responses(spark, data_dir))
    )
    return hourly.filter_new_hours(
        quotes.select(*HOURLY_RATES.names), _read_hourly_rates(spark, data_dir)
    )


def pending_history_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily averages that would be appended to the stored history (dry run)."""
    averages = daily_average_rates(spark, data_dir)
    return history.filter_new_days(averages, _read_rate_history(spark, data_dir))


def daily_rate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLC bars and the mean rate per pair and local day."""
    return series.compute_daily_bars(_read_hourly_rates(spark, data_dir))


def hourly_rate_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each pair to an hourly series, forward-filling rates for up to a day."""
    return series.forward_fill_hours(_read_hourly_rates(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's hourly cross rate against the main coin."""
    return series.compute_cross_rates(_read_hourly_rates(spark, data_dir))


def rolling_rate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, volatility and drawdown over the daily history."""
    return series.compute_rolling_statistics(_read_rate_history(spark, data_dir))


def next_day_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pair's next daily rate using linear regression on its daily returns."""
    return series.forecast_next_day(_read_rate_history(spark, data_dir))


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which an asset had no successful poll."""
    return quality.find_missed_polls(
        responses.check_responses(_read_live_responses(spark, data_dir))
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing from the history, and how much the hourly table could backfill."""
    return quality.find_missing_dates(
        _read_rate_history(spark, data_dir), _read_hourly_rates(spark, data_dir)
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, duplicate and stale polls per asset and day."""
    return quality.compute_daily_feed_health(
        responses.parse_live(_read_live_responses(spark, data_dir))
    )


def provider_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily average of polled quotes with the provider's daily rate."""
    provider_rates = responses.select_provider_days(
        responses.parse_timeframe(_read_timeframe_responses(spark, data_dir))
    )
    return quality.reconcile_with_provider(
        _read_hourly_rates(spark, data_dir), provider_rates
    )


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly rates that are outliers relative to neighbouring rates."""
    return quality.detect_spikes(_read_hourly_rates(spark, data_dir))


def frozen_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive identical rates in the feed."""
    return quality.detect_frozen_runs(_read_hourly_rates(spark, data_dir))


def _create_store(spark: SparkSession) -> RateStore:
    return RateStore(spark, new_scratch_path(spark, "rate-store"))


def _read_live_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_input(spark, data_dir, "live_responses"))


def _read_timeframe_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_input(spark, data_dir, "timeframe_responses"))


def _read_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "hourly_rates")


def _read_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "rate_history")


def _build_raw_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.build_raw_log_rows(
        responses.check_responses(_read_live_responses(spark, data_dir))
    )
