"""Detect account pairs over sliding windows, including windows that span a fixed bucket boundary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import to_micros
from tickloom.operators.joins import join_in_range, join_summary, suffix_columns
from tickloom.operators.trades.account_pairs import (
    ACCOUNT_PAIR_KEYS,
    BUCKET_KEYS,
    build_candidate_profiles,
)
from tickloom.operators.trades.lopsided_windows import find_best_windows
from tickloom.operators.trades.openings import (
    filter_pairable,
    with_micros,
    with_time_bucket,
)
from tickloom.operators.trades.quiet_windows import find_low_activity_windows
from tickloom.operators.trades.stretches import (
    PARTY_KEYS,
    cap_interval_counts,
    opposite_pair_count_expr,
    build_intervals,
)
from tickloom.rules import BUCKET_SECONDS, PAIR_THRESHOLD
from tickloom.sources.scratch import materialize, materialize_with_metric

# Buckets with more openings than this in one symbol are treated as skewed and split across tasks.
CROWDED_BUCKET = 1024


def find_sliding_account_pairs(
    openings: DataFrame,
    seconds: float = BUCKET_SECONDS,
    threshold: int = PAIR_THRESHOLD,
) -> DataFrame:
    """Return account pairs with more than `threshold` opposite trade pairs in any sliding window.

    Each row has `login1 < login2` and `max_pairs`, the highest count in one symbol and window.
    Windows are grouped by their start bucket. Splitting a bucket across tasks costs about twenty
    shuffles, so that path is only used for windows that can overlap a skewed bucket. All other
    windows need a single shuffle. Both paths give exact results.
    """
    window_micros = to_micros(seconds)
    pairable = filter_pairable(openings).select(
        "symbol", "login", "action", "open_time"
    )
    bucketed = with_time_bucket(materialize(pairable, "openings"), seconds)
    skewed_buckets = (
        bucketed.groupBy(*BUCKET_KEYS)
        .count()
        .filter(f"count > {CROWDED_BUCKET}")
        .drop("count")
    )
    skewed_start_buckets, has_skew = materialize_with_metric(
        _replicate_to_start_buckets(skewed_buckets, seconds).distinct(),
        "crowded-buckets",
        F.count("*") > 0,
    )
    activity = _replicate_to_start_buckets(bucketed, seconds)
    counts = find_low_activity_windows(
        activity.join(skewed_start_buckets, BUCKET_KEYS, "left_anti"),
        window_micros,
        threshold,
    )
    if has_skew:
        skewed_activity = activity.join(skewed_start_buckets, BUCKET_KEYS, "left_semi")
        counts = counts.union(
            _find_high_activity_windows(skewed_activity, window_micros, threshold)
        )
    return counts.groupBy(*ACCOUNT_PAIR_KEYS).agg(
        F.max("pair_count").alias("max_pairs")
    )


def _replicate_to_start_buckets(bucketed: DataFrame, seconds: float) -> DataFrame:
    """Assign each row to its own bucket and the previous one, as its windows can start in either."""
    start_buckets = F.expr(
        f"explode(array(time_bucket, time_bucket - INTERVAL '{seconds}' SECOND))"
    )
    return bucketed.withColumn("time_bucket", start_buckets)


def _find_high_activity_windows(
    activity: DataFrame, window_micros: int, threshold: int
) -> DataFrame:
    """Return `login1, login2, pair_count` rows whose maximum per pair is its peak window count.

    Two logins qualify when their intervals (see the `stretches` module) overlap and the pair count
    exceeds `threshold`. Capping each side's count at `threshold + 1` does not change which logins
    qualify and leaves few distinct holdings to compare per bucket. Only qualifying overlaps are
    generated. Their counts are exact unless a side reached the cap, in which case the account pair
    is recomputed from the uncapped intervals.
    """
    instants = materialize(_select_candidate_instants(activity, threshold), "instants")
    intervals = materialize(build_intervals(instants, window_micros), "stretches")
    capped_intervals = cap_interval_counts(
        intervals, threshold + 1, window_micros
    ).filter("size(holding) > 0")
    episodes, any_capped = materialize_with_metric(
        _find_qualifying_overlaps(materialize(capped_intervals, "holdings"), threshold)
        .groupBy(*BUCKET_KEYS, *ACCOUNT_PAIR_KEYS)
        .agg(
            F.max("pair_count").alias("pair_count"),
            F.bool_or("is_capped").alias("is_capped"),
        ),
        "window-episodes",
        F.bool_or("is_capped"),
    )
    counts = episodes.select(*ACCOUNT_PAIR_KEYS, "pair_count")
    if any_capped:
        counts = counts.union(
            find_best_windows(episodes.filter("is_capped"), intervals)
        )
    return counts


def _select_candidate_instants(activity: DataFrame, threshold: int) -> DataFrame:
    """Count `openings` per side and timestamp `at` for each login that could qualify in a bucket."""
    instants = activity.groupBy(*PARTY_KEYS, "action", "open_time").agg(
        F.count("*").alias("openings")
    )
    candidates = join_summary(
        instants, build_candidate_profiles(instants, threshold), PARTY_KEYS, "left_semi"
    )
    return with_micros(candidates, at="open_time").drop("open_time")


def _find_qualifying_overlaps(intervals: DataFrame, threshold: int) -> DataFrame:
    """Find overlaps above `threshold` with a range join, as one interval must start within the other."""
    distinct_holdings = intervals.groupBy(*BUCKET_KEYS, "holding").agg(
        F.min("low").alias("first_start"), F.max("low").alias("last_start")
    )
    holding_pairs = (
        suffix_columns(distinct_holdings, "1", BUCKET_KEYS)
        .join(suffix_columns(distinct_holdings, "2", BUCKET_KEYS), BUCKET_KEYS)
        .withColumn("pair_count", opposite_pair_count_expr("holding1", "holding2"))
        .filter(f"pair_count > {threshold}")
    )
    is_capped = f"array_max(concat(holding1.openings, holding2.openings)) > {threshold}"
    ranges = (
        intervals.withColumnRenamed("holding", "holding1")
        .join(holding_pairs, [*BUCKET_KEYS, "holding1"])
        .filter("low <= last_start2 AND high >= first_start2")
        .selectExpr(
            *PARTY_KEYS,
            "holding2",
            "low",
            "high",
            "pair_count",
            f"{is_capped} AS is_capped",
        )
    )
    starts = intervals.selectExpr(
        *BUCKET_KEYS, "holding AS holding2", "low AS at", "login AS partner"
    )
    return (
        join_in_range(ranges, starts, [*BUCKET_KEYS, "holding2"])
        .filter("login != partner")
        .selectExpr(
            *BUCKET_KEYS,
            "least(login, partner) AS login1",
            "greatest(login, partner) AS login2",
            "pair_count",
            "is_capped",
        )
    )
