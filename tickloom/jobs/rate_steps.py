"""Rate store write steps shared by the scheduled and streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.operators.rates import history, hourly, responses
from tickloom.rules import BACKFILL_DAYS
from tickloom.session import cached, spread
from tickloom.sources.stores import RateStore
from tickloom.sources.table import Table

_BOOTSTRAP_LABEL = "adopted"


def bootstrap_hourly(hourly_df: DataFrame, store: RateStore) -> None:
    """Bootstrap the hourly table from existing data. Subsequent calls are no-ops."""
    store.hourly.append(hourly.with_day_key(hourly_df, store.zone), _BOOTSTRAP_LABEL)


def bootstrap_history(history_df: DataFrame, store: RateStore) -> None:
    """Bootstrap the history table from existing data. Subsequent calls are no-ops."""
    store.history.append(history_df, _BOOTSTRAP_LABEL)


def log_responses(live_df: DataFrame, store: RateStore, label: str) -> None:
    """Append the accepted responses to the raw log, and quarantine those that yield no quote."""
    store.raw.create()
    with cached(responses.parse_live(spread(live_df))) as parsed_df:
        store.raw.append(responses.build_raw_log_rows(parsed_df, store.zone), label)
        store.rejected_responses.append(
            responses.build_quarantine_rows(parsed_df, responses.LIVE), label
        )


def append_new_hours(quotes_df: DataFrame, store: RateStore, label: str) -> None:
    """Append quotes whose currency pair and hour are not yet in the hourly table.

    `quotes_df` should be materialized or cached. Only the affected day partitions are read. The
    collected partition list stays small because it has at most one entry per calendar day.
    """
    hourly_df = hourly.with_day_key(
        quotes_df.select(*hourly.PAIR_HOUR_KEYS, "rate"), store.zone
    )
    day_keys = [row.day_key for row in hourly_df.select("day_key").distinct().collect()]
    store.hourly.append(
        hourly.filter_new_hours(hourly_df, store.hourly.read(partitions=day_keys)),
        label,
    )


def load_logged_quotes(store: RateStore) -> None:
    """Append new hourly rates from the quotes added to the raw log since the last load."""

    def load_batch(raw_df: DataFrame, label: str) -> None:
        quote_expr = "coalesce(quote, raise_error('a response was logged without being parsed')) quote"
        quotes_df = (
            raw_df.selectExpr(quote_expr)
            .select("quote.*")
            .filter("date_time IS NOT NULL")
        )
        append_new_hours(quotes_df, store, label)

    _load_incrementally(store.raw, store.hourly, load_batch)


def backfill_new_pairs(
    timeframe_df: DataFrame, store: RateStore, label: str, days: int = BACKFILL_DAYS
) -> None:
    """Backfill currency pairs that have no history yet, and quarantine the failed responses."""
    with cached(responses.parse_timeframe(spread(timeframe_df), days)) as parsed_df:
        store.rejected_responses.append(
            responses.build_quarantine_rows(parsed_df, responses.TIMEFRAME), label
        )
        existing_pairs_df = store.history.read().select("currency_pair").distinct()
        backfill_df = responses.select_provider_days(parsed_df).join(
            existing_pairs_df, "currency_pair", "left_anti"
        )
        store.history.append(history.build_backfill_rows(backfill_df), label)


def append_daily_averages(
    hourly_df: DataFrame, store: RateStore, label: str = ""
) -> None:
    """Append daily averages of `hourly_df` for dates after each pair's latest history date."""
    averages_df = history.compute_daily_averages(hourly_df, store.zone)
    store.history.append(
        history.filter_new_days(averages_df, store.history.read()), label
    )


def append_incremental_daily_averages(store: RateStore) -> None:
    """Run `append_daily_averages` on the rows added to the hourly table since the last load.

    Older rows can be skipped: the run that processed them advanced their pair's history past their
    date. After compaction, all rows count as new and the replaced rows no longer exist.
    """
    _load_incrementally(
        store.hourly,
        store.history,
        lambda batch_df, label: append_daily_averages(batch_df, store, label),
    )


def _load_incrementally(
    source: Table, target: Table, load_batch: Callable[[DataFrame, str], None]
) -> None:
    """Call `load_batch(df, label)` with the rows added since the last load and still in `source`.

    The label identifies the last processed commit, so `target` stores its own high-water mark.
    """
    high_water_mark = target.last_label("through").removeprefix("through-")
    for latest_commit in source.commits()[-1:]:
        if latest_commit.id > high_water_mark:
            load_batch(
                source.read_since(high_water_mark), f"through-{latest_commit.id}"
            )
