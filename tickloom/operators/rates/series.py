"""Time-series analytics over the hourly and daily rate tables."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR, floor_div, local_date
from tickloom.functions.numbers import is_positive_finite
from tickloom.rules import BASE_PAIR, LOCAL_ZONE


def aggregate_hourly_rates(hourly: DataFrame) -> DataFrame:
    """Average the positive, finite rates for each pair and `date_time`."""
    return _average_valid_rates(hourly, "date_time")


def aggregate_daily_rates(history: DataFrame) -> DataFrame:
    """Average the positive, finite rates for each pair and `date`."""
    return _average_valid_rates(history, "date")


def currency_pair_window(order_by: str) -> WindowSpec:
    """Return a window partitioned by currency pair and ordered by a SQL expression."""
    return Window.partitionBy("currency_pair").orderBy(F.expr(order_by))


def compute_daily_bars(hourly: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute OHLC and mean rates per pair and local date, weighting each hour equally."""
    return (
        aggregate_hourly_rates(hourly)
        .groupBy("currency_pair", local_date("date_time", zone).alias("date"))
        .agg(
            F.min_by("rate", "date_time").alias("open_rate"),
            F.max("rate").alias("high_rate"),
            F.min("rate").alias("low_rate"),
            F.max_by("rate", "date_time").alias("close_rate"),
            F.avg("rate").alias("mean_rate"),
            F.count("*").alias("hours_quoted"),
        )
    )


def forward_fill_hours(hourly: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Forward-fill rates to each whole hour in a pair's time range, for up to `max_age_hours`."""
    next_quote_micros = F.lead("at").over(currency_pair_window("at"))
    valid_to = F.least(
        F.coalesce(next_quote_micros - 1, "at"), F.col("at") + max_age_hours * HOUR
    )
    return (
        aggregate_hourly_rates(hourly)
        .withColumnRenamed("date_time", "quoted_at")
        .withColumn("at", F.unix_micros("quoted_at"))
        .withColumn("valid_to", valid_to)
        .withColumns(
            {"first": -floor_div("-at", HOUR), "last": floor_div("valid_to", HOUR)}
        )
        .withColumn(
            "hour", F.expr("explode(if(first <= last, sequence(first, last), NULL))")
        )
        .selectExpr(
            "currency_pair",
            f"timestamp_micros(hour * {HOUR}) AS date_time",
            "rate",
            "quoted_at",
            f"at < hour * {HOUR} AS filled",
        )
    )


def compute_cross_rates(
    hourly: DataFrame, base_pair: str = BASE_PAIR, max_age_hours: int = 6
) -> DataFrame:
    """Divide each non-base pair's hourly rate by the as-of base rate, at most `max_age_hours` old.

    Each base rate is exploded to the hours it can cover, making the as-of lookup an equi-join.
    """
    is_base = F.col("currency_pair") == base_pair
    epoch_hour = floor_div("unix_micros(date_time)", HOUR)
    hour_window = Window.partitionBy("hour").orderBy("base_time")
    base_rates = (
        aggregate_hourly_rates(hourly.filter(is_base))
        .select(
            F.col("date_time").alias("base_time"),
            F.col("rate").alias("base_rate"),
            F.explode(F.sequence(epoch_hour, epoch_hour + max_age_hours)).alias("hour"),
        )
        .withColumn("next", F.lead("base_time").over(hour_window))
    )
    is_current = F.expr(
        f"""unix_micros(date_time) - unix_micros(base_time) BETWEEN 0 AND {max_age_hours * HOUR}
        AND (next IS NULL OR date_time < next)"""
    )
    return (
        aggregate_hourly_rates(hourly.filter(~is_base))
        .join(
            base_rates.hint("rebalance"),
            (epoch_hour == F.col("hour")) & is_current,
            "left",
        )
        .selectExpr(
            "currency_pair",
            "date_time",
            "rate",
            "base_time",
            "rate / base_rate AS cross_rate",
        )
    )


def compute_daily_returns(history: DataFrame) -> DataFrame:
    """Return daily rates with a day-over-day `log_return`, null if the previous day is missing."""
    previous_rate = F.max("rate").over(_trailing_days_window(1, 1))
    return aggregate_daily_rates(history).withColumn(
        "log_return", F.ln(F.col("rate") / previous_rate)
    )


def compute_rolling_statistics(history: DataFrame) -> DataFrame:
    """Compute moving averages, volatility and the ratio to the running peak over calendar days."""
    window_7d = _trailing_days_window(6)
    window_30d = _trailing_days_window(29)
    return compute_daily_returns(history).select(
        "currency_pair",
        "date",
        "rate",
        F.avg("rate").over(window_7d).alias("mean_7d"),
        F.avg("rate").over(window_30d).alias("mean_30d"),
        F.stddev_samp("log_return").over(window_30d).alias("volatility_30d"),
        (
            F.col("rate") / F.max("rate").over(currency_pair_window("unix_date(date)"))
        ).alias("share_of_peak"),
    )


def forecast_next_day(history: DataFrame, min_examples: int = 30) -> DataFrame:
    """Fit a least-squares AR(1) model to each pair's log returns and forecast the next daily rate."""
    previous_return = F.max("log_return").over(_trailing_days_window(1, 1))
    return (
        compute_daily_returns(history)
        .withColumn("earlier", F.when(F.isnotnull("log_return"), previous_return))
        .groupBy("currency_pair")
        .agg(
            F.count("earlier").alias("examples"),
            F.expr("min(earlier) < max(earlier) AS varies"),
            F.regr_intercept("log_return", "earlier").alias("intercept"),
            F.regr_slope("log_return", "earlier").alias("slope"),
            F.expr("max(date) + 1 AS forecast_date"),
            F.max_by("rate", "date").alias("last_rate"),
            F.expr("max_by(coalesce(log_return, 0), date) AS last_return"),
        )
        .filter(f"examples >= {min_examples} AND varies")
        .withColumn(
            "forecast_rate", F.expr("last_rate * exp(intercept + slope * last_return)")
        )
        .drop("varies", "last_rate", "last_return")
    )


def _average_valid_rates(rates: DataFrame, time_col: str) -> DataFrame:
    valid_rates = rates.filter(is_positive_finite("rate"))
    return valid_rates.groupBy("currency_pair", time_col).agg(
        F.avg("rate").alias("rate")
    )


def _trailing_days_window(max_lag: int, min_lag: int = 0) -> WindowSpec:
    return currency_pair_window("unix_date(date)").rangeBetween(-max_lag, -min_lag)
