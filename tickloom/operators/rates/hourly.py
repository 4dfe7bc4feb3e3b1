"""The hourly rate table: one row per loaded quote, with the quote time truncated to the hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import day_key
from tickloom.functions.numbers import is_positive_finite
from tickloom.operators.joins import join_summary
from tickloom.rules import LOCAL_ZONE, QUOTE_CURRENCY

PAIR_HOUR_KEYS = ["date_time", "currency_pair"]


def with_day_key(hourly: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add the partition column `day_key`, derived from the local date."""
    return hourly.withColumn("day_key", day_key("date_time", zone))


def filter_new_hours(quotes: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep all quotes, including duplicates, whose pair and hour are not in `existing`."""
    return join_summary(
        quotes, existing.select(*PAIR_HOUR_KEYS).distinct(), PAIR_HOUR_KEYS, "left_anti"
    )


def get_first_polls(quotes: DataFrame) -> DataFrame:
    """Return all quotes with the earliest fetch time for each pair and hour."""
    earliest_fetches = quotes.groupBy(*PAIR_HOUR_KEYS).agg(
        F.min("fetched_at").alias("fetched_at")
    )
    return quotes.join(earliest_fetches, [*PAIR_HOUR_KEYS, "fetched_at"], "left_semi")


def get_latest_rates(quotes: DataFrame) -> DataFrame:
    """Return each pair's latest quote, breaking ties by latest fetch time, then highest rate."""
    latest_quote = F.max(F.struct("quoted_at", "fetched_at", "rate")).alias("newest")
    return (
        quotes.groupBy("currency_pair")
        .agg(latest_quote)
        .select("currency_pair", "newest.*")
    )


def is_placeholder(currency: str = QUOTE_CURRENCY) -> Column:
    """Return a predicate matching hourly rows with a defaulted hour, pair or rate."""
    return (
        ~is_positive_finite("rate")
        | (F.unix_micros("date_time") == 0)
        | (F.col("currency_pair") == currency)
    )


def compact_hourly_rates(hourly: DataFrame) -> DataFrame:
    """Aggregate each pair and hour to its mean `rate`, `quote_count` and `distinct_rates`.

    Previously compacted rows are weighted by their existing counts.
    """
    counts_by_rate = hourly.groupBy(*PAIR_HOUR_KEYS, "rate").agg(
        F.expr("sum(coalesce(quote_count, 1)) AS quotes"),
        F.expr("max(coalesce(distinct_rates, 1)) AS rates"),
    )
    return counts_by_rate.groupBy(*PAIR_HOUR_KEYS).agg(
        F.expr("if(count(*) = 1, min(rate), sum(rate * quotes) / sum(quotes)) AS rate"),
        F.sum("quotes").alias("quote_count"),
        F.sum("rates").alias("distinct_rates"),
    )
