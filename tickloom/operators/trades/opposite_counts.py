"""Count opposite pairs: one account's openings in one symbol, on different sides, seconds apart.

A burst of n openings contains up to n^2/4 pairs, so pairs are never materialized here. Instead,
running sums count the opposite-side openings within each opening's time window. Time is partitioned
into slices that overlap by that window, which spreads a skewed account over thousands of tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, floor_div, explode_buckets, to_micros
from tickloom.functions.numbers import total
from tickloom.operators.partitions import in_small_tasks
from tickloom.operators.trades.marks import get_excluded_keys
from tickloom.operators.trades.openings import (
    select_mt4_openings,
    select_mt5_openings,
    filter_pairable,
    with_micros,
)
from tickloom.rules import MT4, MT5, PAIR_WINDOW_SECONDS
from tickloom.sources.inputs import TradeLogs

SWEEP_SECONDS = (1, 5, 10, 30, 60, 300)

_MIN_SLICE = 5 * MINUTE
_REACHES_PER_SLICE = 10


class PairRule(NamedTuple):
    """Pairing criteria: the maximum gap in seconds and a SQL predicate both openings must meet."""

    within: float = PAIR_WINDOW_SECONDS
    among: str = "true"


def count_pairs_by_later_opening(openings: DataFrame, **rules: PairRule) -> DataFrame:
    """Count same-platform opposite pairs by `platform, login, open_time` of the later opening.

    Each rule produces a column of the same name with partial counts to be summed. Deals of one MT5
    position don't pair, so the pairs within each position are subtracted. Rows are shuffled once.
    """
    keys = ["login", "symbol", "platform"]
    weight_cols = {rule.among: f"weight{i}" for i, rule in enumerate(rules.values())}
    weighted = (
        filter_pairable(openings)
        .filter("trade_id IS NOT NULL")
        .withColumns(
            {
                name: F.expr(f"int(({predicate}) IS TRUE)")
                for predicate, name in weight_cols.items()
            }
        )
    )

    def count_pairs(rule: PairRule) -> Column:
        weight_col = weight_cols[rule.among]
        behind = to_micros(rule.within)
        same_position_count = _sum_opposite_in_range(
            weight_col, [*keys, "trade_id"], behind
        )
        return F.col(weight_col) * (
            _sum_opposite_in_range(weight_col, keys, behind) - same_position_count
        )

    max_window_micros = to_micros(max(rule.within for rule in rules.values()))
    return (
        _replicate_to_slices(weighted, keys, behind=max_window_micros)
        .withColumns({name: count_pairs(rule) for name, rule in rules.items()})
        .filter("at_home")
        .filter(" OR ".join(f"{name} != 0" for name in rules))
        .select("platform", "login", "open_time", *rules)
    )


def count_pairs_by_mark_status(
    logs: TradeLogs, window_seconds: float = PAIR_WINDOW_SECONDS
) -> DataFrame:
    """Count all opposite pairs, and those without exclusion marks, per platform and login."""

    def flag_marked(openings: DataFrame, marks: DataFrame, key: str) -> DataFrame:
        excluded = get_excluded_keys(marks, key).selectExpr(
            f"{key} AS trade_id", "true AS marked"
        )
        return openings.join(excluded, "trade_id", "left")

    mt4 = flag_marked(select_mt4_openings(logs.mt4_trades), logs.mt4_marks, "ticket")
    mt5 = flag_marked(select_mt5_openings(logs.mt5_deals), logs.mt5_marks, "positionid")
    rules = {
        "all_pairs": PairRule(window_seconds),
        "unmarked_pairs": PairRule(window_seconds, "marked IS NULL"),
    }
    return (
        _count_pairs_per_login(mt4.unionByName(mt5), rules)
        .filter("all_pairs > 0")
        .orderBy(F.desc("all_pairs"), "platform", "login")
    )


def sweep_pair_windows(
    openings: DataFrame, windows: Sequence[int] = SWEEP_SECONDS
) -> DataFrame:
    """Count pairs, and accounts with at least one, per platform and window size in one pass."""
    rules = {f"within_{seconds}": PairRule(seconds) for seconds in windows}
    platforms = openings.sparkSession.sql(
        f"VALUES ('{MT4}'), ('{MT5}') AS platforms(platform)"
    )
    stack_args = ", ".join(f"{seconds}, within_{seconds}" for seconds in windows)
    return (
        _count_pairs_per_login(openings, rules)
        .unionByName(platforms, allowMissingColumns=True)
        .selectExpr(
            "platform",
            f"stack({len(windows)}, {stack_args}) AS (window_seconds, pairs)",
        )
        .groupBy("platform", "window_seconds")
        .agg(
            F.expr("coalesce(sum(pairs), 0) AS pair_count"),
            F.expr("count_if(pairs > 0) AS accounts"),
        )
    )


def count_cross_platform_pairs(
    openings: DataFrame, window_seconds: float = PAIR_WINDOW_SECONDS
) -> DataFrame:
    """Return the count and time range of cross-platform opposite pairs per login and symbol."""
    keys = ["login", "symbol"]
    window_micros = to_micros(window_seconds)
    opening_counts = (
        filter_pairable(openings)
        .groupBy(*keys, "action", "open_time")
        .agg(
            F.expr(f"count_if(platform = '{MT4}') AS mt4"),
            F.expr(f"count_if(platform = '{MT5}') AS mt5"),
        )
    )
    opposite_counts = {
        f"{name}_near": _sum_opposite_in_range(name, keys, window_micros, window_micros)
        for name in ("mt4", "mt5")
    }
    return (
        _replicate_to_slices(
            opening_counts, keys, behind=window_micros, ahead=window_micros
        )
        .withColumns(opposite_counts)
        .filter("at_home AND mt4 * mt5_near + mt5 * mt4_near > 0")
        .groupBy(*keys)
        .agg(
            F.expr("sum(mt4 * mt5_near) AS pair_count"),
            F.min("open_time").alias("first_time"),
            F.max("open_time").alias("last_time"),
        )
    )


def _count_pairs_per_login(
    openings: DataFrame, rules: dict[str, PairRule]
) -> DataFrame:
    partial_counts = count_pairs_by_later_opening(openings, **rules)
    return partial_counts.groupBy("platform", "login").agg(*map(total, rules))


def _replicate_to_slices(
    df: DataFrame, keys: list[str], behind: int, ahead: int = 0
) -> DataFrame:
    """Assign each row to its own time slice (`at_home`) and any adjacent slice within range.

    Most slices contain only one side, so they have no pairs and are dropped. The rest are sorted
    once for each kind of running sum, all in the same task, so the tasks are kept small.
    """
    slice_width = max(_MIN_SLICE, _REACHES_PER_SLICE * (behind + ahead))
    slice_window = Window.partitionBy("slice", *keys)
    return (
        with_micros(df, at="open_time")
        .withColumn(
            "slice", explode_buckets(f"at - {ahead}", f"at + {behind}", slice_width)
        )
        .transform(in_small_tasks, "slice", *keys)
        .withColumn(
            "contested",
            F.min("action").over(slice_window) < F.max("action").over(slice_window),
        )
        .filter("contested")
        .withColumn("at_home", F.col("slice") == floor_div("at", slice_width))
    )


def _sum_opposite_in_range(
    weight_col: str, keys: list[str], behind: int, ahead: int | None = None
) -> Column:
    """Sum `weight_col` over other sides, from `behind` microseconds before a row to `ahead` after.

    Without `ahead` the frame ends at the current row, so two rows with the same timestamp are
    paired exactly once. Spark recomputes a sliding frame for every row, whereas the difference of
    two cumulative sums takes a single pass.
    """
    start = Window.unboundedPreceding
    weight_sum = F.sum(weight_col)

    def sum_in_range(*partition_cols: str) -> Column:
        window = Window.partitionBy("slice", *partition_cols).orderBy("at")
        cumulative_frame = (
            window.rowsBetween(start, 0)
            if ahead is None
            else window.rangeBetween(start, ahead)
        )
        expired_frame = window.rangeBetween(start, -behind - 1)
        return weight_sum.over(cumulative_frame) - F.coalesce(
            weight_sum.over(expired_frame), F.lit(0)
        )

    return sum_in_range(*keys) - sum_in_range(*keys, "action")
