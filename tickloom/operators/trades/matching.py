"""One-to-one matching of an account's buys with its sells within a time window.

Greedily assigning each buy, in time order, the earliest unmatched sell in its window yields a
maximum matching. The algorithm looks sequential, but its state is only two numbers: `m`, the
running match count, and `q`, the negated count of sells that expired unmatched. For `k` buys at a
timestamp by which `reached` sells have entered the window and `expired` have left it:

    m' = min(m + min(k, reached - expired), q + reached)
    q' = min(m - expired,                   q)

This is a 2x2 matrix over the (min, +) semiring. Matrix multiplication is associative, so runs of
steps are combined in parallel, and even one continuous burst is distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR, floor_div, to_micros
from tickloom.operators.ordered import with_running_sums
from tickloom.operators.trades.openings import (
    IS_BUY,
    IS_BUY_OR_SELL,
    IS_SELL,
    filter_pairable,
    with_micros,
)
from tickloom.rules import PAIR_WINDOW_SECONDS

# Steps combined per group. Three levels cover 2^42 distinct timestamps per account and symbol.
FAN_IN = 1 << 14

_KEYS = ["login", "symbol"]
_PRODUCT = """aggregate(slice(steps, 2, size(steps)), steps[0], (a, b) -> named_struct(
    'mm', least(a.mm + b.mm, a.qm + b.mq), 'mq', least(a.mq + b.mm, a.qq + b.mq),
    'qm', least(a.mm + b.qm, a.qm + b.qq), 'qq', least(a.mq + b.qm, a.qq + b.qq)))"""


def count_one_to_one_matches(
    openings: DataFrame, window_seconds: float = PAIR_WINDOW_SECONDS
) -> DataFrame:
    """Count buys, sells and the maximum disjoint pairs for each login and symbol with both sides."""
    buys_and_sells = filter_pairable(openings).filter(IS_BUY_OR_SELL)
    totals = (
        buys_and_sells.groupBy(*_KEYS)
        .agg(
            F.expr(f"count_if({IS_BUY}) AS buys"),
            F.expr(f"count_if({IS_SELL}) AS sells"),
        )
        .filter("buys > 0 AND sells > 0")
    )
    steps = _build_step_matrices(buys_and_sells, to_micros(window_seconds))
    for run in (f"position div {FAN_IN}", f"position div {FAN_IN}", "0L"):
        steps = _multiply_step_matrices(steps, run)
    match_counts = steps.selectExpr(*_KEYS, "least(step.mm, step.mq) AS matched_pairs")
    return totals.join(match_counts, _KEYS, "left").fillna(0, ["matched_pairs"])


def _build_step_matrices(buys_and_sells: DataFrame, window_micros: int) -> DataFrame:
    """Build one numbered transition matrix per timestamp whose buys have a sell in their window."""
    events_sql = f"""inline(if({IS_BUY},
        array(struct(at + 0, 1, 0, 0)),
        array(struct(at - {window_micros}, 0, 1, 0), struct(at + {window_micros + 1}, 0, 0, 1))
    )) AS (at, buys, entering, leaving)"""
    event_counts = (
        with_micros(buys_and_sells, at="open_time")
        .selectExpr(*_KEYS, events_sql)
        .groupBy(*_KEYS, "at")
        .agg(*(F.sum(name).alias(name) for name in ("buys", "entering", "leaving")))
        .withColumns(
            {"section": floor_div("at", HOUR), "is_step": F.expr("least(buys, 1)")}
        )
    )
    running_sum_cols = {
        "position": "is_step",
        "reached": "entering",
        "expired": "leaving",
    }
    return (
        with_running_sums(event_counts, _KEYS, ["at"], running_sum_cols)
        .filter("buys > 0 AND reached > expired")
        .selectExpr(
            *_KEYS,
            "position",
            """CAST(struct(least(buys, reached - expired), reached, -expired, 0)
                AS STRUCT<mm: BIGINT, mq: BIGINT, qm: BIGINT, qq: BIGINT>) AS step""",
        )
    )


def _multiply_step_matrices(steps: DataFrame, run: str) -> DataFrame:
    """Multiply the matrices in each `run` group in order; the `run` value is the new position."""
    return (
        steps.withColumn("run", F.expr(run))
        .groupBy(*_KEYS, "run")
        .agg(F.expr("sort_array(collect_list(struct(position, step))).step AS steps"))
        .selectExpr(*_KEYS, "run AS position", f"{_PRODUCT} AS step")
    )
