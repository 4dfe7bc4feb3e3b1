"""Lateness of out-of-order trade bookings, used to choose a streaming watermark delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR, SECOND, floor_div
from tickloom.operators.joins import join_summary
from tickloom.operators.ordered import with_preceding_max
from tickloom.operators.trades.openings import with_micros
from tickloom.rules import MT4, MT5
from tickloom.sources.inputs import Ledgers, TradeLogs
from tickloom.sources.scratch import materialize

ALLOWED_LATENESS_SECONDS = (0, 60, 3600, 21600, 86400, 604800)


def compute_booking_lateness(logs: TradeLogs, ledgers: Ledgers) -> DataFrame:
    """Return `platform, login, lateness` for each trade and deal with an event and a booking time.

    `lateness` is how many microseconds the event time lags the maximum event time booked earlier on
    the same platform, or 0 if the event is not late.
    """
    mt4 = logs.mt4_trades.join(ledgers.mt4, "ticket").selectExpr(
        f"'{MT4}' AS platform", "login", "open_time AS time", "booked_at"
    )
    mt5 = logs.mt5_deals.join(ledgers.mt5, "deal").selectExpr(
        f"'{MT5}'", *mt4.columns[1:]
    )
    timestamped = mt4.union(mt5).filter("time IS NOT NULL AND booked_at IS NOT NULL")
    bookings = materialize(
        with_micros(timestamped, event="time", booked="booked_at").drop(
            "time", "booked_at"
        ),
        "bookings",
    )
    max_event_times = (
        bookings.groupBy("platform", "booked")
        .agg(F.max("event").alias("newest"))
        .withColumn("section", floor_div("booked", HOUR))
    )
    preceding_max = with_preceding_max(
        max_event_times, ["platform"], ["booked"], {"seen": "newest"}
    )
    return join_summary(
        bookings, preceding_max, ["platform", "booked"], "inner"
    ).selectExpr("platform", "login", "greatest(seen - event, 0) AS lateness")


def profile_lateness(
    bookings: DataFrame, thresholds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the bookings a watermark would drop, and their accounts, per platform and threshold."""
    platforms = bookings.sparkSession.sql(
        f"VALUES ('{MT4}'), ('{MT5}') AS platforms(platform)"
    )
    stack_args = ", ".join(f"{seconds}, late_{seconds}" for seconds in thresholds)
    return (
        bookings.groupBy("platform", "login")
        .agg(
            F.count("*").alias("bookings"),
            F.max("lateness").alias("lateness"),
            *(
                F.expr(f"count_if(lateness > {s * SECOND}) AS late_{s}")
                for s in thresholds
            ),
        )
        .unionByName(platforms, allowMissingColumns=True)
        .selectExpr(
            "*", f"stack({len(thresholds)}, {stack_args}) AS (allowed_seconds, late)"
        )
        .groupBy("platform", "allowed_seconds")
        .agg(
            F.expr("coalesce(sum(bookings), 0) AS bookings"),
            F.expr("coalesce(sum(late), 0) AS late_bookings"),
            F.expr("count_if(late > 0 AND login IS NOT NULL) AS late_accounts"),
            F.expr(f"coalesce(max(lateness), 0) / {SECOND} AS max_lateness_seconds"),
        )
    )
