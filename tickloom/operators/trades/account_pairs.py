"""Detect account pairs that trade on opposite sides, or the same side, in a symbol and time bucket.

The number of trade pairs between two accounts in a bucket depends only on their profiles: their
opening counts per side. During news events a bucket can contain many accounts but only a few
distinct profiles. Profiles are therefore compared instead of accounts, and only profile pairs above
the threshold are expanded, so every generated account pair belongs to the result.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import total
from tickloom.operators.joins import join_summary, expand_cell_pairs, suffix_columns
from tickloom.operators.trades.openings import (
    IS_BUY,
    IS_BUY_OR_SELL,
    IS_SELL,
    filter_pairable,
    with_time_bucket,
)
from tickloom.rules import BUCKET_SECONDS, PAIR_THRESHOLD
from tickloom.sources.scratch import materialize

BUCKET_KEYS = ["time_bucket", "symbol"]
ACCOUNT_PAIR_KEYS = ["login1", "login2"]


def bucket_openings(
    openings: DataFrame, bucket_seconds: float = BUCKET_SECONDS
) -> DataFrame:
    """Return one activity row per pairable opening: `time_bucket, symbol, login, action, openings`."""
    bucketed = with_time_bucket(filter_pairable(openings), bucket_seconds)
    return bucketed.selectExpr(*BUCKET_KEYS, "login", "action", "1L AS openings")


def sum_by_side(activity: DataFrame) -> DataFrame:
    """Sum openings by bucket, symbol, login and side."""
    return activity.groupBy(*BUCKET_KEYS, "login", "action").agg(
        F.sum("openings").alias("openings")
    )


def episodes(
    activity: DataFrame, threshold: int = PAIR_THRESHOLD, same_side: bool = False
) -> DataFrame:
    """Find episodes: buckets and symbols where two logins have more than `threshold` trade pairs.

    Trades pair on different sides, or on the same side if `same_side` is set. Returns
    `login1, login2, time_bucket, symbol, pair_count`, with `login1 < login2`.
    """
    profiles = materialize(
        build_candidate_profiles(activity, threshold, same_side), "profiles"
    )
    cell_sizes = profiles.groupBy(*BUCKET_KEYS, "cell").agg(F.count("*").alias("size"))
    qualifying_pairs = (
        suffix_columns(
            cell_sizes.filter(_is_high_activity_sql("cell.total", threshold)),
            "1",
            BUCKET_KEYS,
        )
        .join(suffix_columns(cell_sizes, "2", BUCKET_KEYS), BUCKET_KEYS)
        .withColumn("pair_count", _count_profile_pairs(same_side))
        .filter(f"cell1 >= cell2 AND pair_count > {threshold}")
    )
    return (
        expand_cell_pairs(profiles, qualifying_pairs, BUCKET_KEYS)
        .filter("login1 < login2 OR cell1 != cell2")
        .selectExpr(
            "least(login1, login2) AS login1",
            "greatest(login1, login2) AS login2",
            *BUCKET_KEYS,
            "pair_count",
        )
    )


def build_candidate_profiles(
    activity: DataFrame, threshold: int, same_side: bool = False
) -> DataFrame:
    """Build per-bucket profiles (`cell`) for high-activity logins and their potential matches.

    Nearly all openings are buys or sells, tracked by two counters. Other sides stay in separate
    rows until the final aggregation, so no logins are pruned from a bucket that contains one.
    """
    other_side = F.expr(f"if({IS_BUY_OR_SELL}, NULL, action) AS other")
    counts = activity.groupBy(*BUCKET_KEYS, "login", other_side).agg(
        F.sum("openings").alias("total"),
        F.expr(f"sum(if({IS_BUY}, openings, 0)) AS buys"),
        F.expr(f"sum(if({IS_SELL}, openings, 0)) AS sells"),
    )
    is_high_activity = _is_high_activity_sql("total", threshold)
    upper_bounds = (
        counts.filter(f"{is_high_activity} OR other IS NOT NULL")
        .groupBy(*BUCKET_KEYS)
        .agg(
            F.expr(
                f"max({_matching_openings_sql('total', 'buys', same_side)}) AS per_buy"
            ),
            F.expr(
                f"max({_matching_openings_sql('total', 'sells', same_side)}) AS per_sell"
            ),
            F.expr("count(other) > 0 AS has_others"),
        )
    )
    other_sides_sql = "collect_list(struct(other action, total openings)) FILTER (WHERE other IS NOT NULL)"
    return (
        join_summary(counts, upper_bounds, BUCKET_KEYS, "inner")
        .filter(
            f"has_others OR {is_high_activity} OR buys * per_buy + sells * per_sell > {threshold}"
        )
        .groupBy(*BUCKET_KEYS, "login")
        .agg(
            *map(total, ("total", "buys", "sells")),
            F.expr(f"sort_array({other_sides_sql}) AS others"),
        )
        .selectExpr(*BUCKET_KEYS, "login", "struct(total, buys, sells, others) AS cell")
    )


def find_opposite_episodes(
    openings: DataFrame,
    bucket_seconds: float = BUCKET_SECONDS,
    threshold: int = PAIR_THRESHOLD,
) -> DataFrame:
    """Find buckets and symbols where two logins have more than `threshold` opposite-side pairs."""
    return episodes(bucket_openings(openings, bucket_seconds), threshold)


def account_pairs(
    openings: DataFrame,
    bucket_seconds: float = BUCKET_SECONDS,
    threshold: int = PAIR_THRESHOLD,
) -> DataFrame:
    """Return distinct account pairs (`login1 < login2`) with at least one opposite-side episode."""
    return (
        find_opposite_episodes(openings, bucket_seconds, threshold)
        .select(*ACCOUNT_PAIR_KEYS)
        .distinct()
    )


def summarize_episodes(pair_episodes: DataFrame) -> DataFrame:
    """Summarize each account pair's episode count, trade pair counts, time range and symbols."""
    per_symbol = pair_episodes.groupBy(*ACCOUNT_PAIR_KEYS, "symbol").agg(
        F.count("*").alias("episodes"),
        F.sum("pair_count").alias("total_pairs"),
        F.max("pair_count").alias("max_pairs"),
        F.min("time_bucket").alias("first_bucket"),
        F.max("time_bucket").alias("last_bucket"),
    )
    return per_symbol.groupBy(*ACCOUNT_PAIR_KEYS).agg(
        F.sum("episodes").alias("episodes"),
        F.count("*").alias("symbols"),
        F.sum("total_pairs").alias("total_pairs"),
        F.max("max_pairs").alias("max_pairs"),
        F.min("first_bucket").alias("first_bucket"),
        F.max("last_bucket").alias("last_bucket"),
        F.expr("min(struct(-episodes, symbol)).symbol AS top_symbol"),
    )


def compute_pair_exclusivity(
    openings: DataFrame,
    bucket_seconds: float = BUCKET_SECONDS,
    threshold: int = PAIR_THRESHOLD,
) -> DataFrame:
    """Compute, per account pair, the share of each login's active buckets traded against the other.

    Two high shares suggest accounts dedicated to trading against each other. A very low share
    suggests a high-activity account that matches many others by chance.
    """
    activity = bucket_openings(openings, bucket_seconds)
    bucket_counts = activity.groupBy("login").agg(
        F.count_distinct(*BUCKET_KEYS).alias("buckets")
    )
    return (
        episodes(activity, threshold)
        .groupBy(*ACCOUNT_PAIR_KEYS)
        .agg(F.count("*").alias("episodes"))
        .selectExpr("*", "explode(array(login1, login2)) AS login")
        .transform(join_summary, bucket_counts, ["login"], "inner")
        .groupBy(*ACCOUNT_PAIR_KEYS, "episodes")
        .agg(
            F.expr("episodes / min_by(buckets, login) AS share1"),
            F.expr("episodes / max_by(buckets, login) AS share2"),
        )
    )


def get_first_episodes(pair_episodes: DataFrame) -> DataFrame:
    """Return each account pair's first episode, breaking ties by smallest symbol, then most pairs."""
    return (
        pair_episodes.groupBy(*ACCOUNT_PAIR_KEYS)
        .agg(F.expr("min(struct(time_bucket, symbol, -pair_count AS fewer)) AS first"))
        .selectExpr(
            *ACCOUNT_PAIR_KEYS,
            "first.time_bucket",
            "first.symbol",
            "-first.fewer AS pair_count",
        )
    )


def find_same_side_pairs(
    openings: DataFrame,
    bucket_seconds: float = BUCKET_SECONDS,
    threshold: int = PAIR_THRESHOLD,
) -> DataFrame:
    """Find account pairs that buy or sell together, with episode, trade pair and day counts."""
    activity = bucket_openings(openings.filter(IS_BUY_OR_SELL), bucket_seconds)
    return (
        episodes(activity, threshold, same_side=True)
        .groupBy(*ACCOUNT_PAIR_KEYS)
        .agg(
            F.count("*").alias("episodes"),
            F.sum("pair_count").alias("total_pairs"),
            F.expr("count(DISTINCT date(time_bucket)) AS active_days"),
        )
    )


def crowded_buckets(
    openings: DataFrame, bucket_seconds: float = BUCKET_SECONDS, top_n: int = 10
) -> DataFrame:
    """Return each symbol's `top_n` buckets by opposite-side pairs between different logins.

    By inclusion-exclusion, the ordered pairs that differ in both login and side are all pairs,
    minus same-login pairs, minus same-side pairs, plus pairs with the same login and side.
    """
    marginal_counts = (
        sum_by_side(bucket_openings(openings, bucket_seconds))
        .groupingSets(
            [[*BUCKET_KEYS, "login"], [*BUCKET_KEYS, "action"]],
            *BUCKET_KEYS,
            "login",
            "action",
        )
        .agg(
            F.sum("openings").alias("n"),
            F.expr(
                "sum(CAST(openings AS DECIMAL(18)) * openings) AS same_login_and_side"
            ),
        )
    )
    bucket_totals = marginal_counts.groupBy(*BUCKET_KEYS).agg(
        F.expr("sum(n) FILTER (WHERE login IS NULL) AS openings"),
        F.count("login").alias("accounts"),
        F.expr("sum(CAST(n AS DECIMAL(18)) * n) AS same_login_or_side"),
        F.expr(
            "sum(same_login_and_side) FILTER (WHERE login IS NULL) AS counted_twice"
        ),
    )
    ordered_pairs_sql = (
        "CAST(openings AS DECIMAL(18)) * openings - same_login_or_side + counted_twice"
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        F.desc("opposite_pairs"), "time_bucket"
    )
    return (
        bucket_totals.withColumn(
            "opposite_pairs", F.expr(f"({ordered_pairs_sql}) div 2")
        )
        .filter("accounts > 1 AND opposite_pairs > 0")
        .withColumn("bucket_rank", F.row_number().over(rank_window))
        .filter(f"bucket_rank <= {top_n}")
        .select(
            "symbol",
            "bucket_rank",
            "time_bucket",
            "openings",
            "accounts",
            "opposite_pairs",
        )
    )


def _is_high_activity_sql(total_col: str, threshold: int) -> str:
    """Build a SQL predicate for totals above the square root of `threshold`.

    The product of two totals can exceed the threshold only if the square of the larger one does.
    """
    return f"{total_col} > {math.isqrt(threshold)}"


def _matching_openings_sql(total_col: str, side_count_sql: str, same_side: bool) -> str:
    """Build SQL counting a login's openings that pair with another login's opening on a given side."""
    return side_count_sql if same_side else f"({total_col} - {side_count_sql})"


def _count_profile_pairs(same_side: bool) -> Column:
    def pair_count_sql(left: str, right: str) -> str:
        return f"{left} * {_matching_openings_sql('cell2.total', right, same_side)}"

    side_count_sql = (
        "coalesce(get(filter(cell2.others, b -> b.action = a.action), 0).openings, 0)"
    )
    other_pairs_sql = f"coalesce(aggregate(cell1.others, 0L, (n, a) -> n + {pair_count_sql('a.openings', side_count_sql)}), 0)"
    return F.expr(
        f"{pair_count_sql('cell1.buys', 'cell2.buys')} + {pair_count_sql('cell1.sells', 'cell2.sells')} + {other_pairs_sql}"
    )
