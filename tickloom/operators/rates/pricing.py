"""As-of join of trades to the daily rates known at their open and close times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import join_salted
from tickloom.operators.rates.series import aggregate_daily_rates, currency_pair_window
from tickloom.sources.scratch import materialize


def with_asof_rates(trades: DataFrame, history: DataFrame) -> DataFrame:
    """Join trades to the last daily rate before their open and close; drop symbols without rates.

    Adds `open_rate_date`, `open_rate` and `close_rate`. The history is forward-filled first, so
    the as-of lookup is an equi-join on symbol and date and avoids sorting each symbol's trades.
    """
    calendar = materialize(_build_rate_calendar(history), "rate-calendar")
    horizons = calendar.filter("day = horizon").select("symbol", "horizon")
    open_rates = calendar.selectExpr(
        "symbol", "day AS open_day", "date AS open_rate_date", "rate AS open_rate"
    )
    close_rates = calendar.selectExpr(
        "symbol", "day AS close_day", "rate AS close_rate"
    )
    return (
        join_salted(trades, horizons, ["symbol"], spread_by="open_time")
        .selectExpr(
            "*",
            "if(open_time IS NOT NULL, least(date(open_time), horizon), NULL) AS open_day",
            "if(close_time >= open_time, least(date(close_time), horizon), NULL) AS close_day",
        )
        .join(open_rates, ["open_day", "symbol"], "left")
        .join(close_rates, ["close_day", "symbol"], "left")
        .select(*trades.columns, "open_rate_date", "open_rate", "close_rate")
    )


def _build_rate_calendar(history: DataFrame) -> DataFrame:
    """Map each `day` to the last prior rate, through `horizon` (the pair's latest date plus one)."""
    return (
        aggregate_daily_rates(history)
        .withColumns(
            {
                "next": F.lead("date").over(currency_pair_window("date")),
                "horizon": F.max("date").over(Window.partitionBy("currency_pair")) + 1,
            }
        )
        .selectExpr(
            "currency_pair AS symbol",
            "explode(sequence(unix_date(date) + 1, unix_date(coalesce(next, horizon)))) AS day",
            "date",
            "rate",
            "horizon",
        )
        .withColumn("day", F.date_from_unix_date("day"))
    )
