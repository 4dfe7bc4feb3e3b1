"""Per-account trading metrics: counts of trades held under a minute and of opposite pairs."""

import datetime
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import total
from tickloom.operators.trades.holds import closed_trades, is_short
from tickloom.operators.trades.marks import exclude_marked, filter_unmarked_trades
from tickloom.operators.trades.openings import select_mt4_openings, select_mt5_openings
from tickloom.operators.trades.opposite_counts import (
    PairRule,
    count_pairs_by_later_opening,
)
from tickloom.rules import ENTRY_OUT, PAIR_WINDOW_SECONDS, SHORT_HOLD_SECONDS
from tickloom.sources.inputs import TradeLogs
from tickloom.sources.scratch import materialize

METRICS = ("deals_1_minute", "paired_deals_30_sec")

DateRange = tuple[datetime.date, datetime.date]


@dataclass(frozen=True)
class MetricRules:
    """Thresholds and options for computing the metrics.

    The existing report counts MT5 opposite pairs even when a mark excludes the position.
    Set `marks_apply_to_mt5_pairs` to apply exclusions to those pairs as well.
    """

    max_hold_seconds: float = SHORT_HOLD_SECONDS
    pair_window_seconds: float = PAIR_WINDOW_SECONDS
    marks_apply_to_mt5_pairs: bool = False


def compute_platform_metrics(
    logs: TradeLogs, rules: MetricRules = MetricRules()
) -> DataFrame:
    """Compute both metrics per platform and login, keeping rows where either is positive."""
    return _sum_metrics(_build_metric_terms(logs, rules), ["platform", "login"])


def trading_metrics(logs: TradeLogs, rules: MetricRules = MetricRules()) -> DataFrame:
    """Build the metrics report, highest first. A login on both platforms has two unlabelled rows."""
    return sort_for_report(compute_platform_metrics(logs, rules).drop("platform"))


def sort_for_report(metrics: DataFrame) -> DataFrame:
    """Sort by short-hold trades, then opposite pairs, both descending; break ties by login."""
    return metrics.orderBy(*map(F.desc, METRICS), F.asc_nulls_last("login"))


def daily_metrics(
    logs: TradeLogs,
    date_range: DateRange | None = None,
    rules: MetricRules = MetricRules(),
) -> DataFrame:
    """Compute both metrics per platform, login and `trade_date`, for all dates or an inclusive range.

    A short-hold trade is attributed to its close date and a pair to the date of its later opening,
    so the daily values sum to the overall metrics.
    """
    terms = _build_metric_terms(
        _filter_logs_for_dates(logs, date_range, rules) if date_range else logs, rules
    )
    if date_range:
        terms = terms.filter(F.col("trade_date").between(*map(str, date_range)))
    return _sum_metrics(terms, ["platform", "login", "trade_date"])


def watchlist(metrics: DataFrame, account_pairs: DataFrame) -> DataFrame:
    """Return one row per login in either report, with how many of the three signals it triggers."""
    signal_cols = [*METRICS, "partners"]
    partners = account_pairs.selectExpr(
        "explode(array(login1, login2)) AS login", "1L AS partners"
    )
    return (
        metrics.filter("login IS NOT NULL")
        .unionByName(partners, allowMissingColumns=True)
        .groupBy("login")
        .agg(*map(total, signal_cols))
        .withColumn(
            "signals", F.expr(" + ".join(f"int({name} > 0)" for name in signal_cols))
        )
    )


def unpivot_reports(metrics: DataFrame, account_pairs: DataFrame) -> DataFrame:
    """Unpivot both reports to `figure, platform, login, partner, value`. Account pairs get value 1."""
    stack_args = ", ".join(f"'{name}', {name}" for name in METRICS)
    pairs = account_pairs.selectExpr(
        "'pair' figure", "login1 login", "login2 partner", "1L value"
    )
    return metrics.selectExpr(
        "platform", "login", f"stack({len(METRICS)}, {stack_args}) AS (figure, value)"
    ).unionByName(pairs, allowMissingColumns=True)


def diff_report_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the `unpivot_reports` figures whose `old_value` and `new_value` differ (0 if missing)."""
    return (
        old.withColumnRenamed("value", "old_value")
        .unionByName(
            new.withColumnRenamed("value", "new_value"), allowMissingColumns=True
        )
        .groupBy("figure", "platform", "login", "partner")
        .agg(total("old_value"), total("new_value"))
        .filter("old_value != new_value")
    )


def _filter_logs_for_dates(
    logs: TradeLogs, date_range: DateRange, rules: MetricRules
) -> TradeLogs:
    """Keep rows in `date_range` or its lookback window, and all deals of positions closing in either."""
    start_date, end_date = date_range

    def is_in_range(time_col: str) -> Column:
        return F.expr(
            f"""{time_col} >= TIMESTAMP_NTZ '{start_date}' - INTERVAL '{rules.pair_window_seconds}' SECOND
            AND {time_col} < TIMESTAMP_NTZ '{end_date}' + INTERVAL 1 DAY"""
        )

    in_range = logs.mt5_deals.filter(is_in_range("time"))
    out_of_range = logs.mt5_deals.filter(~is_in_range("time"))
    closing_ids = (
        in_range.filter(f"entry = {ENTRY_OUT}").select("positionid").distinct()
    )
    related_deals = out_of_range.join(
        materialize(closing_ids, "closing-positions"), "positionid", "left_semi"
    )
    return replace(
        logs,
        mt4_trades=logs.mt4_trades.filter(
            is_in_range("open_time") | is_in_range("close_time")
        ),
        mt5_deals=in_range.unionByName(related_deals),
    )


def _build_metric_terms(logs: TradeLogs, rules: MetricRules) -> DataFrame:
    """Union the dated contributions to both metrics. Summing a union avoids an outer join."""
    short_hold_terms = (
        closed_trades(logs)
        .filter(is_short(rules.max_hold_seconds))
        .selectExpr(
            "platform",
            "login",
            "date(close_time) AS trade_date",
            "1L AS deals_1_minute",
        )
    )
    trades = filter_unmarked_trades(logs.mt4_trades, logs.mt4_marks)
    deals = logs.mt5_deals
    if rules.marks_apply_to_mt5_pairs:
        deals = exclude_marked(deals, logs.mt5_marks, "positionid")
    openings = select_mt4_openings(trades).unionByName(select_mt5_openings(deals))
    pair_counts = count_pairs_by_later_opening(
        openings, pairs=PairRule(rules.pair_window_seconds)
    )
    pair_terms = pair_counts.selectExpr(
        "platform",
        "login",
        "date(open_time) AS trade_date",
        "pairs AS paired_deals_30_sec",
    )
    return short_hold_terms.unionByName(pair_terms, allowMissingColumns=True)


def _sum_metrics(terms: DataFrame, keys: list[str]) -> DataFrame:
    return (
        terms.groupBy(*keys)
        .agg(*map(total, METRICS))
        .filter(" OR ".join(f"{metric} > 0" for metric in METRICS))
    )
