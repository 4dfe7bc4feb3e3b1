"""Streaming jobs that keep a rate store up to date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import local_date
from tickloom.functions.numbers import round_to_cents, total
from tickloom.jobs.rate_steps import append_new_hours, log_responses
from tickloom.operators.rates.history import filter_new_days
from tickloom.operators.rates.hourly import get_first_polls, get_latest_rates
from tickloom.operators.rates.responses import (
    LIVE,
    parse_live,
    build_quarantine_rows,
    select_valid_quotes,
)
from tickloom.session import cached, spread
from tickloom.sources.scratch import materialize_with_metric
from tickloom.sources.stores import RateStore
from tickloom.streaming.runner import aggregate_into, for_each_batch


def stream_raw_log(
    responses: DataFrame, store: RateStore, every: str | None = None
) -> StreamingQuery:
    """Append accepted live responses to the raw log, and quarantine those that yield no quote."""
    return for_each_batch(
        responses,
        store.checkpoint("raw_log"),
        lambda batch_df, label: log_responses(batch_df, store, label),
        every,
    )


def stream_hourly(
    responses: DataFrame, store: RateStore, every: str | None = None
) -> StreamingQuery:
    """Load live responses, which must arrive in fetch order, into the hourly table.

    Deduplicates by currency pair and hour, keeping the first poll. The table itself is the state,
    so an arbitrarily late quote still loads if its hour is missing.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        rejected_body = F.when(F.isnotnull("reason"), F.col("body"))
        with cached(
            parse_live(spread(batch_df)).withColumn("body", rejected_body)
        ) as parsed:
            store.rejected_responses.append(build_quarantine_rows(parsed, LIVE), label)
            append_new_hours(
                get_first_polls(select_valid_quotes(parsed, store.zone)), store, label
            )

    return for_each_batch(responses, store.checkpoint("hourly"), process_batch, every)


def stream_daily(
    hourly: DataFrame, store: RateStore, every: str | None = None, grace_days: int = 0
) -> StreamingQuery:
    """Append each currency pair's daily average to the history once the local day has closed.

    `hourly` rows are expected in event-time order. A day closes when a row dated more than
    `grace_days` later arrives, and is then final. Its late rows go to `store.late_hours`;
    `restate_history` can backfill them. The state table holds one sum and count per pair and open
    day.
    """
    date = local_date("date_time", store.zone)

    def is_closed(day: Column, max_day: int | None) -> Column:
        return (
            F.lit(False) if max_day is None else F.unix_date(day) < max_day - grace_days
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if store.open_days.has_label(label):
            return
        incoming = batch_df.select(
            date.alias("date"),
            "currency_pair",
            F.expr("rate AS total"),
            F.expr("1 AS quote_count"),
        )
        state = store.open_days.read().withColumn("carried", F.col("date"))
        daily, (prev_max_day, min_day, max_day) = materialize_with_metric(
            incoming.unionByName(state, allowMissingColumns=True)
            .groupBy("date", "currency_pair")
            .agg(
                total("total"), total("quote_count"), F.max("carried").alias("carried")
            ),
            "daily-totals",
            F.array(
                *map(F.unix_date, (F.max("carried"), F.min("date"), F.max("date")))
            ),
        )
        if prev_max_day is not None and min_day < prev_max_day - grace_days:
            store.late_hours.append(
                batch_df.filter(is_closed(date, prev_max_day)), label
            )
        closed = daily.filter(
            is_closed(daily.date, max_day) & ~is_closed(daily.date, prev_max_day)
        )
        averages = closed.withColumn("rate", round_to_cents("(total / quote_count)"))
        store.history.append(filter_new_days(averages, store.history.read()), label)
        store.open_days.replace(daily.filter(~is_closed(daily.date, max_day)), label)

    return for_each_batch(hourly, store.checkpoint("daily"), process_batch, every)


def stream_latest(
    responses: DataFrame, store: RateStore, every: str | None = None
) -> StreamingQuery:
    """Upsert each pair's latest quote into the latest-rate table. The state is one row per pair."""
    latest_rates = get_latest_rates(
        select_valid_quotes(parse_live(responses), store.zone)
    )
    return aggregate_into(latest_rates, store.latest, store.checkpoint("latest"), every)
