"""Data quality checks for rates: gaps, stale or frozen quotes, spikes and provider mismatches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR, floor_div, local_date
from tickloom.functions.numbers import is_positive_finite
from tickloom.operators.ordered import compute_exact_medians
from tickloom.operators.rates.history import PAIR_DATE_KEYS
from tickloom.operators.rates.series import aggregate_hourly_rates, currency_pair_window
from tickloom.rules import LOCAL_ZONE, POLL_HOURS
from tickloom.sources.scratch import materialize


def find_missed_polls(
    checked_responses: DataFrame, poll_hours: int = POLL_HOURS
) -> DataFrame:
    """Find each asset's runs of polling slots with no accepted response, up to the feed's last slot."""
    slot_micros = poll_hours * HOUR
    slots = materialize(
        checked_responses.groupBy(
            "asset", floor_div("unix_micros(fetched_at)", slot_micros).alias("slot")
        ).agg(
            F.expr("bool_or(failure IS NULL) AS served"),
            F.count("*").alias("responses"),
        ),
        "poll-slots",
    )
    gaps = _find_gaps(slots, "asset", "slot", present="served", tally="responses")
    return (
        gaps.withColumn(
            "end", F.coalesce("next_present", slots.agg(F.max("slot") + 1).scalar())
        )
        .filter("first_absent < end")
        .selectExpr(
            "asset",
            f"timestamp_micros(first_absent * {slot_micros}) AS gap_start",
            f"timestamp_micros(end * {slot_micros}) AS gap_end",
            "end - first_absent AS missed_slots",
            "tally AS failed_responses",
            "next_present IS NULL AS ongoing",
        )
    )


def find_missing_dates(
    history: DataFrame, hourly: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Find date gaps in each pair's history and count the days that the hourly table can fill."""
    history_dates = history.selectExpr("currency_pair", "date", "true AS stored")
    polled_dates = hourly.select(
        "currency_pair", local_date("date_time", zone), F.lit(False)
    )
    dates = (
        history_dates.union(polled_dates)
        .groupBy(*PAIR_DATE_KEYS)
        .agg(F.bool_or("stored").alias("stored"))
    )
    return (
        _find_gaps(dates, "currency_pair", "date", present="stored", tally="1")
        .filter("last_present IS NOT NULL AND first_absent < next_present")
        .selectExpr(
            "currency_pair",
            "first_absent AS first_missing",
            "next_present - 1 AS last_missing",
            "bigint(datediff(next_present, first_absent)) AS missing_days",
            "tally AS fillable_days",
        )
    )


def compute_daily_feed_health(
    parsed_responses: DataFrame, zone: str = LOCAL_ZONE, stale_seconds: int = 3600
) -> DataFrame:
    """Summarize responses, valid quotes, duplicates and quote age per asset and local fetch date."""
    group_keys = ["asset", "date"]
    age_seconds = F.unix_seconds("fetched_at") - F.unix_seconds("quoted_at")
    # Deduplicate on a hash of the body to avoid shuffling the full payload.
    distinct_responses = parsed_responses.groupBy(
        "asset",
        "fetched_at",
        "http_status",
        F.expr("unhex(sha2(body, 256))"),
        F.when(F.isnull("reason"), age_seconds).alias("age"),
    ).agg(F.count("*").alias("responses"))
    counts_by_age = materialize(
        distinct_responses.groupBy(
            "asset", local_date("fetched_at", zone).alias("date"), "age"
        ).agg(
            F.sum("responses").alias("responses"),
            F.expr("sum(responses - 1) AS repeats"),
        ),
        "quote-ages",
    )
    count_exprs = {
        "responses": "sum(responses)",
        "quote_count": "sum(if(age IS NOT NULL, responses, 0))",
        "repeats": "sum(repeats)",
        "stale_quotes": f"sum(if(age > {stale_seconds}, responses, 0))",
    }
    medians = compute_exact_medians(
        counts_by_age, group_keys, "age", "median_age_seconds", weight="responses"
    )
    return (
        counts_by_age.groupBy(*group_keys)
        .agg(
            *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
            F.max("age").alias("max_age_seconds"),
        )
        .join(medians, group_keys, "left")
        .select(*group_keys, *count_exprs, "median_age_seconds", "max_age_seconds")
    )


def reconcile_with_provider(
    hourly: DataFrame,
    provider_days: DataFrame,
    zone: str = LOCAL_ZONE,
    ratio_bounds: tuple[float, float] = (0.99, 1.01),
) -> DataFrame:
    """Compare each day's mean polled rate with the provider's most recently fetched rate for it."""
    polled_rates = (
        hourly.filter(is_positive_finite("rate"))
        .groupBy("currency_pair", local_date("date_time", zone).alias("date"))
        .agg(F.avg("rate").alias("polled_rate"))
    )
    provider_rates = (
        provider_days.select("currency_pair", "fetched_at", F.inline("days"))
        .groupBy("currency_pair", "date")
        .agg(F.expr("max(struct(fetched_at, rate)).rate AS provider_rate"))
    )
    match_status = (
        F.when(F.isnull("ratio"), "no_provider_rate")
        .when(F.col("ratio").between(*ratio_bounds), "agrees")
        .otherwise("differs")
    )
    return (
        polled_rates.join(provider_rates, ["currency_pair", "date"], "left")
        .withColumn("ratio", F.expr("polled_rate / provider_rate"))
        .withColumn("verdict", match_status)
    )


def detect_spikes(
    hourly: DataFrame,
    radius_hours: int = 12,
    min_neighbours: int = 3,
    ratio_bounds: tuple[float, float] = (0.8, 1.25),
) -> DataFrame:
    """Find hourly rates whose ratio to the median of their neighbours is outside `ratio_bounds`."""
    pair_window = currency_pair_window("unix_micros(date_time)")
    radius_micros = radius_hours * HOUR
    preceding_rates = F.collect_list("rate").over(
        pair_window.rangeBetween(-radius_micros, -1)
    )
    following_rates = F.collect_list("rate").over(
        pair_window.rangeBetween(1, radius_micros)
    )
    min_ratio, max_ratio = ratio_bounds
    return (
        aggregate_hourly_rates(hourly)
        .withColumn("around", F.sort_array(F.concat(preceding_rates, following_rates)))
        .selectExpr(
            "currency_pair",
            "date_time",
            "rate",
            "bigint(size(around)) AS neighbours",
            """(get(around, int((size(around) - 1) / 2)) + get(around, int(size(around) / 2))) / 2
            AS neighbour_median""",
        )
        .filter(f"neighbours >= {min_neighbours}")
        .filter(
            f"rate < {min_ratio}D * neighbour_median OR rate > {max_ratio}D * neighbour_median"
        )
        .withColumn("ratio", F.expr("rate / neighbour_median"))
    )


def detect_frozen_runs(hourly: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find runs of successive quoted hours in which a pair's maximum rate is exactly unchanged."""
    pair_window = currency_pair_window("date_time")
    is_unchanged = F.col("rate") == F.lag("rate").over(pair_window)
    return (
        hourly.filter(is_positive_finite("rate"))
        .groupBy("currency_pair", "date_time")
        .agg(F.max("rate").alias("rate"))
        .withColumn("start", F.when(is_unchanged, None).otherwise(F.col("date_time")))
        .withColumn("run_start", F.max("start").over(pair_window))
        .groupBy("currency_pair", "run_start")
        .agg(
            F.max("date_time").alias("run_end"),
            F.max("rate").alias("rate"),
            F.count("*").alias("hours_quoted"),
        )
        .filter(f"hours_quoted >= {min_hours}")
    )


def _find_gaps(
    periods: DataFrame, key: str, period_col: str, present: str, tally: str
) -> DataFrame:
    """Return candidate gaps per key: one after each present period, plus any leading gap.

    Periods in [`first_absent`, `next_present`) are missing; `tally` is summed over their rows.
    """
    period_window = Window.partitionBy(key).orderBy(period_col)
    return (
        periods.withColumn(
            "last_present",
            F.expr(f"max(if({present}, {period_col}, NULL))").over(period_window),
        )
        .groupBy(key, "last_present")
        .agg(
            F.expr(f"coalesce(last_present + 1, min({period_col})) AS first_absent"),
            F.expr(f"sum(if({present}, 0, {tally})) AS tally"),
        )
        .withColumn(
            "next_present",
            F.lead("last_present").over(
                Window.partitionBy(key).orderBy("last_present")
            ),
        )
    )
