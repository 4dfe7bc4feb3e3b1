"""Find each account pair's peak sliding window in buckets small enough to collect into one row.

The openings are shuffled once, by bucket. All remaining work is partition-local, and each task
emits only the qualifying pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.partitions import in_small_tasks
from tickloom.operators.trades.account_pairs import BUCKET_KEYS
from tickloom.operators.trades.openings import IS_BUY, IS_SELL, with_micros
from tickloom.operators.trades.stretches import PARTY_KEYS, count_openings_sql


def find_low_activity_windows(
    activity: DataFrame, window_micros: int, threshold: int
) -> DataFrame:
    """Return `login1 < login2` and their peak window's `pair_count` per bucket, if above `threshold`.

    `activity` has one row per opening and bucket whose windows can include that opening.
    """
    parties = (
        with_micros(_prune_ineligible_logins(activity, threshold), at="open_time")
        .groupBy(*PARTY_KEYS)
        .agg(
            F.count("*").alias("total"),
            F.expr(f"count_if({IS_BUY}) AS buys"),
            F.expr(f"count_if({IS_SELL}) AS sells"),
            F.expr("collect_list(struct(at, login, action)) AS opened"),
        )
        .groupBy(*BUCKET_KEYS)
        .agg(
            F.expr("collect_list(struct(login, total, buys, sells, opened)) AS parties")
        )
    )
    is_smaller = "(p.total < one.total OR p.total = one.total AND p.login < one.login)"
    pair_upper_bound = "one.total * p.total - one.buys * p.buys - one.sells * p.sells"
    eligible_parties = f"filter(parties, p -> p.total * p.total > {threshold})"
    counterparties = (
        f"filter(parties, p -> {is_smaller} AND {pair_upper_bound} > {threshold})"
    )
    max_pair_count = _max_window_pairs_sql(
        "concat(one.opened, other.opened)", window_micros
    )
    return (
        parties.selectExpr("parties", f"explode({eligible_parties}) AS one")
        .selectExpr("one", f"explode({counterparties}) AS other")
        .selectExpr(
            "least(one.login, other.login) AS login1",
            "greatest(one.login, other.login) AS login2",
            f"explode(filter(array({max_pair_count}), n -> n > {threshold})) AS pair_count",
        )
    )


def _prune_ineligible_logins(activity: DataFrame, threshold: int) -> DataFrame:
    """Drop logins with too few openings to exceed `threshold` with any other login in the bucket."""
    bucket_window = Window.partitionBy(*BUCKET_KEYS)
    return (
        in_small_tasks(activity, *BUCKET_KEYS)
        .withColumn("own", F.count("*").over(Window.partitionBy(*PARTY_KEYS)))
        .withColumns(
            {
                "most": F.max("own").over(bucket_window),
                "everyone": F.count("*").over(bucket_window),
            }
        )
        .filter(f"own * least(most, everyone - own) > {threshold}")
    )


def _max_window_pairs_sql(openings_sql: str, window_micros: int) -> str:
    """Build SQL for the maximum number of opposite pairs in any sliding window.

    `openings_sql` is an array of two logins' `at, login, action` structs. In a sweep-line pass, each
    opening enters the window and exits `window_micros` later, adding or subtracting its pairs with
    the openings in the window. On ties, exits come first because the window end is exclusive.
    """
    events = f"""sort_array(flatten(transform({openings_sql}, o -> array(
        struct(o.at AS at, 1L AS change, o.login, o.action),
        struct(o.at + {window_micros} AS at, -1L AS change, o.login, o.action)))))"""
    initial_counts = f"array_distinct(transform({openings_sql}, o -> struct(o.login, o.action, 0L AS openings)))"
    opposite_count = count_openings_sql(
        "so_far.held", "h.login != c.login AND h.action != c.action"
    )
    updated_counts = """transform(so_far.held, h -> struct(h.login, h.action,
        h.openings + if(h.login = c.login AND h.action = c.action, c.change, 0) AS openings))"""
    return f"""aggregate(
        {events},
        struct({initial_counts} AS held, 0L AS pairs, 0L AS best),
        (so_far, c) -> struct(
            {updated_counts} AS held,
            so_far.pairs + c.change * {opposite_count} AS pairs,
            greatest(so_far.best, so_far.pairs) AS best),
        so_far -> so_far.best)"""
