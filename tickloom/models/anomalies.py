"""Anomaly scoring and ranking of accounts by trading behaviour.

Each feature is scored by its empirical upper-tail probability across all accounts: a value that
only one account in a thousand reaches adds ln(1000) to the score. This needs no training, no assumed
distribution and no weighting of features with different units (compare ECOD, Li et al., 2022).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import total
from tickloom.operators.joins import union_all
from tickloom.operators.network.iteration import symmetrize_links
from tickloom.operators.ordered import with_rank
from tickloom.operators.trades.account_pairs import account_pairs
from tickloom.operators.trades.holds import closed_trades
from tickloom.operators.trades.openings import select_unmarked_openings
from tickloom.operators.trades.opposite_counts import (
    PairRule,
    count_pairs_by_later_opening,
)
from tickloom.rules import SHORT_HOLD_SECONDS
from tickloom.sources.inputs import TradeLogs
from tickloom.sources.scratch import materialize, materialize_with_metric

ANOMALY_FEATURES = ("short_share", "pairs_per_opening", "partners", "odd_hours")

# Smooth each account with this many normal trades, so a single outlier trade can't rank it first.
_PRIOR_TRADES = 10

# Features are binned in steps of 0.001 in ln(1 + value), which bounds the size of each histogram.
_LEVELS_PER_LOG_UNIT = 1000

_HOURS = range(24)


def compute_account_features(logs: TradeLogs) -> DataFrame:
    """Compute the `openings` count and `ANOMALY_FEATURES` for each login from unmarked trades.

    `odd_hours` is the share of an account's openings that would have to move to another hour of the
    day to match the hourly distribution across all accounts.
    """
    hourly_totals_expr = F.array(
        *(F.expr(f"coalesce(sum(by_hour[{hour}]), 0)") for hour in _HOURS)
    )
    counts, hourly_totals = materialize_with_metric(
        _count_account_activity(logs), "account-counts", hourly_totals_expr
    )
    baseline_shares = ", ".join(
        f"{openings / (sum(hourly_totals) or 1)}D" for openings in hourly_totals
    )
    deviations = f"zip_with(by_hour, array({baseline_shares}), (own, share) -> abs(own - openings * share))"
    total_deviation = f"aggregate({deviations}, 0D, (total, one) -> total + one)"
    return counts.selectExpr(
        "login",
        "openings",
        f"short / (closed + {_PRIOR_TRADES}) AS short_share",
        f"pairs / (openings + {_PRIOR_TRADES}) AS pairs_per_opening",
        "partners",
        f"{total_deviation} / 2 / (openings + {_PRIOR_TRADES}) AS odd_hours",
    )


def score_anomalies(features: DataFrame) -> DataFrame:
    """Add each account's `score`, top contributing feature (`main_sign`) and 1-based `queue_rank`."""
    bin_exprs = {
        feature: f"ceil(log1p({feature}) * {_LEVELS_PER_LOG_UNIT})"
        for feature in ANOMALY_FEATURES
    }
    stack_args = ", ".join(
        f"'{feature}', {bin_expr}" for feature, bin_expr in bin_exprs.items()
    )
    feature_window = Window.partitionBy("sign")
    tail_count = F.sum("count").over(feature_window.orderBy(F.desc("level")))
    tail_scores = materialize(
        features.selectExpr(
            f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (sign, level)"
        )
        .groupBy("sign", "level")
        .count()
        .withColumn("rarity", F.ln(F.sum("count").over(feature_window) / tail_count)),
        "sign-rarity",
    )
    joined = features
    for feature, bin_expr in bin_exprs.items():
        lookup = tail_scores.filter(f"sign = '{feature}'").selectExpr(
            "level", f"struct(rarity, sign) AS {feature}_verdict"
        )
        joined = joined.withColumn("level", F.expr(bin_expr)).join(lookup, "level")
    score_cols = [f"{feature}_verdict" for feature in ANOMALY_FEATURES]
    score_expr = " + ".join(f"{score_col}.rarity" for score_col in score_cols)
    scored = joined.selectExpr(
        *features.columns,
        f"round({score_expr}, 6) AS score",
        f"if({score_expr} > 0, greatest({', '.join(score_cols)}).sign, NULL) AS main_sign",
    )
    return with_rank(
        materialize(scored, "scores"), ["score"], "queue_rank", section_width=0.05
    )


def _count_account_activity(logs: TradeLogs) -> DataFrame:
    openings = select_unmarked_openings(logs)
    activity_dfs = [
        openings.selectExpr("login", "hour(open_time) AS hour", "1 AS openings"),
        closed_trades(logs).selectExpr(
            "login", "1 AS closed", f"int(hold_seconds < {SHORT_HOLD_SECONDS}) AS short"
        ),
        count_pairs_by_later_opening(openings, pairs=PairRule()),
        symmetrize_links(account_pairs(openings)).selectExpr("login", "1 AS partners"),
    ]
    counts = map(total, ("openings", "closed", "short", "pairs", "partners"))
    hourly_counts = (F.expr(f"count_if(hour = {hour})") for hour in _HOURS)
    return (
        union_all(activity_dfs)
        .filter("login IS NOT NULL")
        .groupBy("login")
        .agg(*counts, F.array(*hourly_counts).alias("by_hour"))
    )
