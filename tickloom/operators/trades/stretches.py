"""Per-account opening counts in a sliding window, as a step function of the window start time.

An *interval* is a range of window starts, `low` to `high` in microseconds, over which a login's
`holding` is constant. `holding` counts the window's openings as a sorted array of `action, openings`.
Window starts are grouped by time bucket, which a login's intervals cover without gaps or overlaps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import ntz_to_micros
from tickloom.operators.trades.account_pairs import BUCKET_KEYS

PARTY_KEYS = [*BUCKET_KEYS, "login"]


def build_intervals(instants: DataFrame, window_micros: int) -> DataFrame:
    """Build intervals per bucket and login from in-range `openings` per `action` and timestamp `at`."""
    bucket_start = ntz_to_micros("time_bucket")
    deltas = (
        instants.withColumn("first", bucket_start)
        .selectExpr(
            *PARTY_KEYS,
            "action",
            "first",
            f"""stack(3, first, 0L, greatest(at - {window_micros} + 1, first), openings, at + 1, -openings)
            AS (low, change)""",
        )
        .filter(f"low < first + {window_micros}")
    )
    sides = instants.selectExpr(*PARTY_KEYS, "action AS side").distinct()
    running_count = F.sum("change").over(
        Window.partitionBy(*PARTY_KEYS, "side").orderBy("low")
    )
    holding_entry = F.when(
        F.col("openings") > 0, F.struct(F.col("side").alias("action"), "openings")
    )
    change_points = (
        deltas.join(sides, PARTY_KEYS)
        .groupBy(*PARTY_KEYS, "side", "low")
        .agg(F.expr("sum(if(action = side, change, 0)) AS change"))
        .withColumn("openings", running_count)
        .groupBy(*PARTY_KEYS, "low")
        .agg(F.sort_array(F.collect_list(holding_entry)).alias("holding"))
    )
    return _with_interval_end(change_points, window_micros)


def cap_interval_counts(
    intervals: DataFrame, max_count: int, window_micros: int
) -> DataFrame:
    """Cap each side's count at `max_count` and merge adjacent intervals with equal counts.

    This leaves few intervals even for a very active login.
    """
    capped_holding_sql = f"transform(holding, h -> struct(h.action, least(h.openings, {max_count}) AS openings))"
    change_points = (
        intervals.withColumn("holding", F.expr(capped_holding_sql))
        .withColumn(
            "before",
            F.lag("holding").over(Window.partitionBy(*PARTY_KEYS).orderBy("low")),
        )
        .filter("holding IS DISTINCT FROM before")
    )
    return _with_interval_end(change_points.drop("before"), window_micros)


def count_openings_sql(holding_col: str, condition: str) -> str:
    """Return SQL that sums the openings in `holding_col` whose side, `h.action`, meets `condition`."""
    return f"aggregate({holding_col}, 0L, (n, h) -> n + if({condition}, h.openings, 0))"


def opposite_pair_count_expr(left_col: str, right_col: str) -> Column:
    """Count the trade pairs with different sides between two holding columns."""
    opposite_count_sql = count_openings_sql(right_col, "h.action != own.action")
    return F.expr(
        f"aggregate({left_col}, 0L, (pairs, own) -> pairs + own.openings * {opposite_count_sql})"
    )


def _with_interval_end(change_points: DataFrame, window_micros: int) -> DataFrame:
    next_start = F.lead("low").over(Window.partitionBy(*PARTY_KEYS).orderBy("low"))
    return change_points.withColumn(
        "high", F.coalesce(next_start, ntz_to_micros("time_bucket") + window_micros) - 1
    )
