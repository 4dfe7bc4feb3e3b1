"""Daily rate history, backfilled once from the provider and then extended with daily averages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY, HOUR, local_date
from tickloom.functions.numbers import round_to_cents
from tickloom.rules import DAILY_RUN_UTC_HOUR, LOCAL_ZONE

PAIR_DATE_KEYS = ["date", "currency_pair"]


def build_backfill_rows(provider_days: DataFrame) -> DataFrame:
    """Return unrounded daily rates from each pair's first valid response (smallest body on ties)."""
    return (
        provider_days.groupBy("currency_pair")
        .agg(F.min_by("days", F.struct("fetched_at", "body")).alias("days"))
        .select(F.inline("days"), "currency_pair")
        .select(*PAIR_DATE_KEYS, "rate")
    )


def compute_daily_averages(hourly: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the mean rate, rounded to cents, and the quote count per local date and pair."""
    return hourly.groupBy(
        local_date("date_time", zone).alias("date"), "currency_pair"
    ).agg(round_to_cents("avg(rate)").alias("rate"), F.count("*").alias("quote_count"))


def get_latest_dates(history: DataFrame) -> DataFrame:
    """Return each pair's high-water mark as `latest_date`."""
    return history.groupBy("currency_pair").agg(F.max("date").alias("latest_date"))


def filter_new_days(daily_rates: DataFrame, history: DataFrame) -> DataFrame:
    """Keep rows after their pair's latest date in `history`, and all rows of new pairs."""
    return (
        daily_rates.join(get_latest_dates(history), "currency_pair", "left")
        .filter("latest_date IS NULL OR date > latest_date")
        .select(*daily_rates.columns)
    )


def restatements(history: DataFrame, averages: DataFrame) -> DataFrame:
    """Add `old_rows`, the number of history rows that each daily average would replace."""
    existing_counts = history.groupBy(*PAIR_DATE_KEYS).agg(
        F.count("*").alias("old_rows")
    )
    return averages.join(existing_counts, PAIR_DATE_KEYS, "left").fillna(
        0, ["old_rows"]
    )


def compute_scheduled_history(
    quotes: DataFrame, zone: str = LOCAL_ZONE, run_utc_hour: int = DAILY_RUN_UTC_HOUR
) -> DataFrame:
    """Compute the history that an hourly load after each poll and one daily run would produce.

    Runs are not replayed. A date can only be written by the first run that has data for it, and is
    skipped if an earlier run had data for a later date. `written_at` is the time of the writing run.
    """
    run_offset_sql = f"unix_micros(fetched_at) - {run_utc_hour * HOUR}"
    next_run_sql = (
        f"timestamp_micros(unix_micros(fetched_at) + pmod(-({run_offset_sql}), {DAY}))"
    )
    polls = quotes.groupBy("currency_pair", "date_time", "fetched_at").agg(
        F.sum("rate").alias("total"), F.count("*").alias("quote_count")
    )
    totals_by_run = (
        _get_earliest_records(polls, ["currency_pair", "date_time"], "fetched_at")
        .groupBy(
            local_date("date_time", zone).alias("date"),
            "currency_pair",
            F.expr(next_run_sql).alias("written_at"),
        )
        .agg(F.sum("total").alias("total"), F.sum("quote_count").alias("quote_count"))
    )
    date_desc_window = Window.partitionBy("currency_pair").orderBy(F.desc("date"))
    return (
        totals_by_run.withColumn(
            "first_run", F.min("written_at").over(date_desc_window)
        )
        .filter("written_at = first_run")
        .select(
            *PAIR_DATE_KEYS,
            round_to_cents("(total / quote_count)").alias("rate"),
            "quote_count",
            "written_at",
        )
    )


def _get_earliest_records(df: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.min_by(name, time_col).alias(name) for name in value_cols)
    )
