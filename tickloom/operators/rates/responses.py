"""Parse the provider's landed JSON responses into rates.

A live response contains one quote:
    {"success": true, "timestamp": 1718506923, "source": "BTC", "quotes": {"BTCUSD": 35375.79}}
A timeframe response contains one rate per day:
    {"success": true, "quotes": {"2024-01-31": {"BTCUSD": 36120.5}, ...}}
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import json_values as json
from tickloom.functions.clock import (
    SECOND,
    day_key,
    floor_timestamp,
    local_date,
    local_hour,
)
from tickloom.functions.numbers import is_finite
from tickloom.operators.once import with_columns_once
from tickloom.rules import BACKFILL_DAYS, LOCAL_ZONE, QUOTE_CURRENCY
from tickloom.schemas import RESPONSES

LIVE, TIMEFRAME = "live", "timeframe"

# Quote times are unsigned 32-bit epoch seconds, which rules out millisecond timestamps.
MAX_EPOCH_SECONDS = 4294967295

# Response body schemas. Rates are read as strings because they may arrive as quoted numbers.
_OUTCOME_SCHEMA = "success: VARIANT"
_LIVE_BODY_SCHEMA = "timestamp: VARIANT, source: VARIANT, quotes: MAP<STRING, STRING>"
_TIMEFRAME_BODY_SCHEMA = "quotes: MAP<STRING, MAP<STRING, STRING>>"


def check_responses(responses: DataFrame) -> DataFrame:
    """Validate responses, adding the parsed body as `document` and a `failure` code.

    `failure` is null, or the first of 'bad_status', 'not_json' and 'not_success' that applies.
    A failure excludes the response from the raw log. Duplicate JSON keys resolve to the last value.
    """
    json.allow_duplicate_json_keys(responses.sparkSession)
    failure = (
        F.when(F.expr("http_status IS DISTINCT FROM 200"), "bad_status")
        .when(F.isnull("outcome"), "not_json")
        .when(json.as_boolean("outcome.success"), None)
        .otherwise("not_success")
    )
    parsed_responses = with_columns_once(
        responses, document=json.parse_json_document("body")
    )
    with_outcome = with_columns_once(
        parsed_responses,
        outcome=json.extract_object_fields("document", _OUTCOME_SCHEMA),
    )
    return with_columns_once(with_outcome, failure=failure).drop("outcome")


def parse_live(responses: DataFrame, currency: str = QUOTE_CURRENCY) -> DataFrame:
    """Parse live responses, adding `failure, quoted_at, source, currency_pair, rate, reason`.

    `reason` is null for a valid quote. Otherwise it is the `failure` code, or the first of
    'bad_timestamp', 'no_source' and 'no_rate' that applies.
    """
    reason = F.expr(
        """CASE WHEN failure IS NOT NULL THEN failure WHEN quoted_at IS NULL THEN 'bad_timestamp'
        WHEN coalesce(source, '') = '' THEN 'no_source' WHEN rate IS NULL THEN 'no_rate' END"""
    )
    return _with_quote(check_responses(responses), currency).withColumn(
        "reason", reason
    )


def select_valid_quotes(
    parsed_responses: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Select valid quotes from `parse_live` output. `date_time` uses quote time, not fetch time."""
    return parsed_responses.filter("reason IS NULL").select(
        local_hour("quoted_at", zone).alias("date_time"),
        "currency_pair",
        "rate",
        "quoted_at",
        "fetched_at",
    )


def select_quotes_with_defaults(
    parsed_responses: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return one hourly row per accepted response, replacing invalid fields with defaults.

    The timestamp defaults to the Unix epoch, the source to an empty string and the rate to 0.
    """
    return parsed_responses.filter("failure IS NULL").select(
        local_hour("coalesce(quoted_at, timestamp_seconds(0))", zone).alias(
            "date_time"
        ),
        "currency_pair",
        F.expr("coalesce(rate, 0) AS rate"),
        F.expr("quoted_at IS NULL OR source IS NULL OR rate IS NULL AS defaulted"),
    )


def build_raw_log_rows(
    checked_responses: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each accepted response's raw body, fetch time in whole seconds and local day key.

    `parse_live` output also keeps its hourly row in a `quote` struct to avoid parsing the body
    twice. An invalid quote has a null `date_time`.
    """
    quote_hour = F.when(F.isnull("reason"), local_hour("quoted_at", zone))
    quote = F.struct(quote_hour.alias("date_time"), "currency_pair", "rate").alias(
        "quote"
    )
    return checked_responses.filter("failure IS NULL").select(
        floor_timestamp("fetched_at", SECOND).alias("date_time"),
        F.col("body").alias("raw_response"),
        day_key("fetched_at", zone).alias("day_key"),
        *([quote] if "reason" in checked_responses.columns else []),
    )


def build_quarantine_rows(checked_responses: DataFrame, feed: str) -> DataFrame:
    """Build quarantine rows for responses rejected by `parse_live` or `check_responses`."""
    reason_col = "reason" if "reason" in checked_responses.columns else "failure"
    return checked_responses.filter(f"{reason_col} IS NOT NULL").selectExpr(
        f"'{feed}' AS feed", *RESPONSES.names, f"{reason_col} AS reason"
    )


def parse_timeframe(
    responses: DataFrame,
    lookback_days: int = BACKFILL_DAYS,
    currency: str = QUOTE_CURRENCY,
) -> DataFrame:
    """Parse timeframe responses, adding `failure`, the requested `currency_pair` and `days`.

    For accepted responses, `days` is an array of `date, rate` structs holding the pair's finite,
    non-zero rates from the `lookback_days` days before the UTC fetch date.
    """
    checked_responses = check_responses(responses).withColumns(
        {
            "currency_pair": F.concat("asset", F.lit(currency)),
            "fetched_on": local_date("fetched_at", "UTC"),
        }
    )
    daily_rates = F.transform(
        F.map_entries(
            json.extract_object_fields("document", _TIMEFRAME_BODY_SCHEMA).quotes
        ),
        lambda entry: F.struct(
            json.parse_iso_date(entry.key).alias("date"),
            json.parse_decimal_number(
                F.try_element_at(entry.value, "currency_pair")
            ).alias("rate"),
        ),
    )

    def is_valid_day(day: Column) -> Column:
        age_days = F.datediff("fetched_on", day.date)
        return (
            age_days.between(1, lookback_days) & is_finite(day.rate) & (day.rate != 0)
        )

    valid_days = F.when(F.isnull("failure"), F.filter(daily_rates, is_valid_day))
    return with_columns_once(checked_responses, days=valid_days).drop(
        "document", "fetched_on"
    )


def select_provider_days(parsed_responses: DataFrame) -> DataFrame:
    """Select `currency_pair, fetched_at, body, days` from `parse_timeframe` rows that have rates."""
    return parsed_responses.filter("size(days) > 0").select(
        "currency_pair", "fetched_at", "body", "days"
    )


def _with_quote(checked_responses: DataFrame, currency: str) -> DataFrame:
    with_fields = with_columns_once(
        with_columns_once(
            checked_responses,
            payload=json.extract_object_fields("document", _LIVE_BODY_SCHEMA),
        ),
        epoch=json.as_integer("payload.timestamp"),
        source=json.as_text("payload.source"),
    ).withColumn("currency_pair", F.concat_ws("", "source", F.lit(currency)))
    parsed_rate = json.parse_decimal_number(
        F.try_element_at("payload.quotes", "currency_pair")
    )
    is_valid_epoch = F.col("epoch").between(0, MAX_EPOCH_SECONDS)
    return (
        with_columns_once(with_fields, number=parsed_rate)
        .withColumns(
            {
                "quoted_at": F.when(is_valid_epoch, F.timestamp_seconds("epoch")),
                "rate": F.when(is_finite(F.col("number")), F.col("number")),
            }
        )
        .drop("document", "payload", "epoch", "number")
    )
