"""Scheduled loads and maintenance jobs for a rate store."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.jobs import rate_steps
from tickloom.operators.rates import history, hourly, responses
from tickloom.rules import BACKFILL_DAYS, LOCAL_ZONE
from tickloom.session import cached, run_in_parallel
from tickloom.sources.csv_files import export_csv
from tickloom.sources.landing import BACKLOG_BATCH_BYTES, Landing
from tickloom.sources.scratch import materialize
from tickloom.sources.stores import RateStore
from tickloom.streaming.rates import stream_raw_log
from tickloom.streaming.runner import for_each_batch

EXPORT_SCHEMAS = {
    "raw": schemas.RAW_LOG,
    "hourly": schemas.HOURLY_RATES,
    "history": schemas.RATE_HISTORY,
}


def run_live_job(live: Landing, store: RateStore) -> None:
    """Run the three-hourly job: append new responses to the raw log, then load new hourly rates."""
    store.create()
    stream_raw_log(
        live.stream(bytes_per_batch=BACKLOG_BATCH_BYTES), store
    ).awaitTermination()
    rate_steps.load_logged_quotes(store)


def run_daily_job(
    timeframe: Landing,
    store: RateStore,
    hourly_df: DataFrame | None = None,
    days: int = BACKFILL_DAYS,
) -> None:
    """Run the daily job: backfill currency pairs without history, then append new daily averages.

    Averages are computed from `hourly_df` if given, otherwise from the store's hourly table.
    """
    store.create()
    for_each_batch(
        timeframe.stream(),
        store.checkpoint("backfill"),
        lambda batch_df, label: rate_steps.backfill_new_pairs(
            batch_df, store, label, days
        ),
    ).awaitTermination()
    if hourly_df is None:
        rate_steps.append_incremental_daily_averages(store)
    else:
        rate_steps.append_daily_averages(hourly_df, store)


def run_live_and_daily_jobs(
    live: Landing, timeframe: Landing, store: RateStore
) -> None:
    """Update the raw, hourly and history tables, creating them if needed."""
    run_live_job(live, store)
    run_daily_job(timeframe, store)


def run_daily_maintenance(live: Landing, timeframe: Landing, store: RateStore) -> None:
    """Run the live job, compact the hourly table, then run the daily job on the compacted data."""
    run_live_job(live, store)
    compact_hourly(store)
    run_daily_job(timeframe, store)


def backfill_if_empty(
    timeframe_df: DataFrame, store: RateStore, days: int = BACKFILL_DAYS
) -> bool:
    """Backfill the history table if it is missing or empty. Return whether the backfill ran."""
    if not store.history.read().isEmpty():
        return False
    with cached(responses.parse_timeframe(timeframe_df, days)) as parsed_df:
        store.rejected_responses.append_missing(
            responses.build_quarantine_rows(parsed_df, responses.TIMEFRAME)
        )
        store.history.append(
            history.build_backfill_rows(responses.select_provider_days(parsed_df))
        )
    return True


def catch_up_history(
    live_df: DataFrame, store: RateStore, until: datetime.datetime | None = None
) -> None:
    """Append the history rows that missed daily runs up to `until` would have written.

    `live_df` holds all responses to date. Without `until`, runs are replayed to cover every quote.
    """
    quotes_df = responses.select_valid_quotes(responses.parse_live(live_df), store.zone)
    daily_df = history.compute_scheduled_history(quotes_df, store.zone)
    if until:
        daily_df = daily_df.filter(F.col("written_at") <= until)
    store.history.append(history.filter_new_days(daily_df, store.history.read()))


def compact_hourly(store: RateStore) -> None:
    """Compact the hourly table to one row per pair and hour, and quarantine placeholder rows."""
    hourly_df = store.hourly.read()
    version = "".join(commit.id for commit in store.hourly.commits()[-1:])
    store.placeholders.append(
        hourly_df.filter(hourly.is_placeholder()), f"hourly-{version}"
    )
    compacted_df = hourly.compact_hourly_rates(
        hourly_df.filter(~hourly.is_placeholder())
    )
    store.hourly.replace(hourly.with_day_key(compacted_df, store.zone))


def restate_history(hourly_df: DataFrame, store: RateStore) -> DataFrame:
    """Upsert daily averages of `hourly_df` to account for late-arriving quotes and skipped days.

    Return the updated history with each row's `outcome` and the number of `old_rows` it replaced.
    """
    averages_df = history.compute_daily_averages(hourly_df, store.zone)
    changes_df = materialize(
        history.restatements(store.history.read(), averages_df), "restatements"
    )
    store.history.upsert(changes_df)
    return (
        store.history.read()
        .join(
            changes_df.select(*history.PAIR_DATE_KEYS, "old_rows"),
            history.PAIR_DATE_KEYS,
            "left",
        )
        .selectExpr(
            *schemas.RATE_HISTORY.names,
            """CASE WHEN old_rows IS NULL THEN 'kept' WHEN old_rows = 0 THEN 'inserted'
            ELSE 'replaced' END AS outcome""",
            "coalesce(old_rows, 0) AS old_rows",
        )
    )


def export_rate_tables(
    raw_df: DataFrame,
    hourly_df: DataFrame,
    days: DataFrame,
    output: str,
    zone: str = LOCAL_ZONE,
) -> dict[str, str]:
    """Export the raw, hourly and history tables as CSV, and return output paths by table name."""
    tables = dict(zip(EXPORT_SCHEMAS, (raw_df, hourly_df, days)))

    def export_table(name: str) -> str:
        return export_csv(
            tables[name].select(*EXPORT_SCHEMAS[name].names), output, name, zone
        )

    return dict(zip(tables, run_in_parallel(raw_df.sparkSession, export_table, tables)))
