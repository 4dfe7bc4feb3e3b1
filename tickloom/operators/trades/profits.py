"""Profit from short-hold trades, and profit transfers between accounts trading opposite sides.

Amounts come from the ledgers. A missing ledger row or a null amount counts as 0, and balance
operations are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import total
from tickloom.operators.joins import join_summary, union_all
from tickloom.operators.trades.account_pairs import (
    ACCOUNT_PAIR_KEYS,
    BUCKET_KEYS,
    find_opposite_episodes,
)
from tickloom.operators.trades.holds import is_short
from tickloom.operators.trades.marks import (
    exclude_marked,
    filter_unmarked_positions,
    filter_unmarked_trades,
)
from tickloom.operators.trades.openings import (
    IS_BUY_OR_SELL,
    filter_market_trades,
    select_mt4_openings,
    select_mt5_openings,
    select_unmarked_openings,
    with_time_bucket,
)
from tickloom.operators.trades.positions import period_bound_aggs
from tickloom.rules import BUCKET_SECONDS, MT4, MT5, PAIR_THRESHOLD, SHORT_HOLD_SECONDS
from tickloom.sources.inputs import Ledgers, TradeLogs
from tickloom.sources.scratch import materialize

_PARTY_KEYS = [*BUCKET_KEYS, "login"]
_POSITION_KEYS = ["positionid", "login"]


def compute_closed_trade_profits(logs: TradeLogs, ledgers: Ledgers) -> DataFrame:
    """Compute the profit of each closed, unmarked MT4 trade and MT5 position.

    The columns are `platform, login, open_time, close_time, profit_cents`.
    """
    trades = filter_market_trades(
        filter_unmarked_trades(logs.mt4_trades, logs.mt4_marks)
    )
    positions = (
        logs.mt5_deals.filter("positionid IS NOT NULL")
        .join(ledgers.mt5.filter("profit_cents != 0"), "deal", "left")
        .groupBy(*_POSITION_KEYS)
        .agg(
            *period_bound_aggs(),
            F.expr(f"sum(if({IS_BUY_OR_SELL}, profit_cents, 0)) profit_cents"),
        )
    )
    profits_by_platform = {
        MT4: trades.join(ledgers.mt4, "ticket", "left"),
        MT5: exclude_marked(positions, logs.mt5_marks, "positionid"),
    }
    return union_all(
        df.filter("close_time >= open_time").selectExpr(
            f"'{platform}' AS platform",
            "login",
            "open_time",
            "close_time",
            "coalesce(profit_cents, 0) AS profit_cents",
        )
        for platform, df in profits_by_platform.items()
    )


def summarize_profits_by_hold(
    closed_trades: DataFrame, max_hold_seconds: float = SHORT_HOLD_SECONDS
) -> DataFrame:
    """Aggregate trade count, wins and profit for short-hold and other trades.

    Returns one row per platform and login with at least one short-hold trade.
    """
    metrics = (
        F.expr(f"{agg_expr} AS {hold_type}_{name}")
        for hold_type, predicate in (("short", "is_short"), ("other", "NOT is_short"))
        for name, agg_expr in (
            ("trades", f"count_if({predicate})"),
            ("wins", f"count_if({predicate} AND profit_cents > 0)"),
            ("profit_cents", f"sum(if({predicate}, profit_cents, 0))"),
        )
    )
    return (
        closed_trades.filter("login IS NOT NULL")
        .withColumn("is_short", is_short(max_hold_seconds))
        .groupBy("platform", "login")
        .agg(*metrics)
        .filter("short_trades > 0")
    )


def compute_profit_transfers(
    logs: TradeLogs,
    ledgers: Ledgers,
    bucket_seconds: float = BUCKET_SECONDS,
    threshold: int = PAIR_THRESHOLD,
) -> DataFrame:
    """Per account pair, sum each login's volume and profit from its openings in the pair's episodes.

    An MT5 opening is credited with its whole position's profit, once per pair. If one login gains
    and the other loses, the smaller amount is reported as `transferred_cents` to the `receiver`.
    """
    episodes = materialize(
        find_opposite_episodes(
            select_unmarked_openings(logs), bucket_seconds, threshold
        ),
        "episodes",
    )
    parties = episodes.withColumn("login", F.explode(F.array(*ACCOUNT_PAIR_KEYS)))
    party_totals = _sum_volume_and_profit(
        parties.select(*_PARTY_KEYS).distinct(), logs, ledgers, bucket_seconds
    )
    has_opposite_signs = "sign(profit1_cents) * sign(profit2_cents) < 0"
    return (
        join_summary(parties, party_totals, _PARTY_KEYS, "inner")
        .groupBy(*ACCOUNT_PAIR_KEYS, "login", "spanning")
        .agg(
            F.expr("count_if(spanning IS NULL) AS episodes"),
            total("volume"),
            F.expr(
                "if(spanning IS NULL, sum(profit_cents), max(profit_cents)) AS profit"
            ),
        )
        .groupBy(*ACCOUNT_PAIR_KEYS)
        .agg(
            F.max("episodes").alias("episodes"),
            *(
                F.expr(f"sum(if(login = login{i}, volume, 0)) AS volume{i}")
                for i in "12"
            ),
            *(
                F.expr(f"sum(if(login = login{i}, profit, 0)) AS profit{i}_cents")
                for i in "12"
            ),
        )
        .selectExpr(
            "*",
            f"if({has_opposite_signs}, least(abs(profit1_cents), abs(profit2_cents)), 0) AS transferred_cents",
            f"if({has_opposite_signs}, if(profit1_cents > 0, login1, login2), NULL) AS receiver",
        )
    )


def _sum_volume_and_profit(
    parties: DataFrame, logs: TradeLogs, ledgers: Ledgers, bucket_seconds: float
) -> DataFrame:
    """Sum volume and profit once per bucket and login, regardless of its number of counterparties.

    A position opened in several of a login's buckets could be double-counted for one pair. It gets
    a separate row in each bucket, with its id in `spanning`, so the caller can deduplicate it.
    """

    def filter_episode_openings(openings: DataFrame) -> DataFrame:
        return with_time_bucket(openings, bucket_seconds).join(
            parties, _PARTY_KEYS, "left_semi"
        )

    mt4 = filter_episode_openings(
        select_mt4_openings(filter_unmarked_trades(logs.mt4_trades, logs.mt4_marks))
    )
    mt5 = filter_episode_openings(
        select_mt5_openings(
            filter_unmarked_positions(logs.mt5_deals, logs.mt5_marks), "deal"
        )
    )
    mt4 = materialize(
        mt4.selectExpr(*_PARTY_KEYS, "trade_id AS ticket"), "episode-trades"
    )
    mt5 = materialize(
        mt5.selectExpr(*_PARTY_KEYS, "trade_id AS positionid", "deal"), "episode-deals"
    )

    position_buckets = mt5.drop("deal").filter("positionid IS NOT NULL").distinct()
    bucket_counts = materialize(
        position_buckets.groupBy(*_POSITION_KEYS).count(), "episode-positions"
    )
    position_profits = (
        logs.mt5_deals.filter(IS_BUY_OR_SELL)
        .join(bucket_counts, _POSITION_KEYS)
        .join(ledgers.mt5, "deal")
        .groupBy(*_POSITION_KEYS, F.expr("if(count > 1, positionid, NULL) AS spanning"))
        .agg(total("profit_cents"))
    )
    amount_dfs = (
        mt4.join(ledgers.mt4, "ticket", "left").select(
            *_PARTY_KEYS, "volume", "profit_cents"
        ),
        mt5.join(ledgers.mt5, "deal", "left").select(*_PARTY_KEYS, "volume"),
        join_summary(position_buckets, position_profits, _POSITION_KEYS, "inner"),
    )
    return (
        union_all(amount_dfs)
        .groupBy(*_PARTY_KEYS, "spanning")
        .agg(total("volume"), total("profit_cents"))
    )
