"""Aggregate MT5 deals into positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.rules import ENTRY_IN, ENTRY_OUT

# Maps each data quality issue to a SQL predicate on a position's aggregated deals.
_AUDIT_CHECKS = {
    "no_open": "open_time IS NULL",
    "no_close": "close_time IS NULL",
    "closed_before_open": "close_time < open_time",
    "several_logins": "several_logins",
    "several_symbols": "several_symbols",
    "other_entry": "opens_and_closes < deals",
}


def period_bound_aggs() -> list[Column]:
    """Return aggregate expressions for a position's first open time and last close time."""
    return [
        F.expr(f"min(if(entry = {ENTRY_IN}, time, NULL)) AS open_time"),
        F.expr(f"max(if(entry = {ENTRY_OUT}, time, NULL)) AS close_time"),
    ]


def opens_and_closes(deals: DataFrame) -> DataFrame:
    """Keep opening and closing deals with a non-null time."""
    return deals.filter(f"entry IN ({ENTRY_IN}, {ENTRY_OUT}) AND time IS NOT NULL")


def compute_position_periods(deals: DataFrame) -> DataFrame:
    """Return `positionid, login, open_time, close_time` for positions with an open and a close."""
    return (
        opens_and_closes(deals)
        .groupBy("positionid", "login")
        .agg(*period_bound_aggs())
        .filter("open_time IS NOT NULL AND close_time IS NOT NULL")
    )


def audit_positions(deals: DataFrame) -> DataFrame:
    """Return one row per position and failed data quality check."""
    check_exprs = ", ".join(
        f"if({predicate}, '{problem}', NULL)"
        for problem, predicate in _AUDIT_CHECKS.items()
    )
    return (
        deals.filter("positionid IS NOT NULL")
        .groupBy("positionid")
        .agg(
            *period_bound_aggs(),
            F.expr("min(login) < max(login) AS several_logins"),
            F.expr("min(symbol) < max(symbol) AS several_symbols"),
            F.expr(f"count_if(entry IN ({ENTRY_IN}, {ENTRY_OUT})) AS opens_and_closes"),
            F.count("*").alias("deals"),
            F.min("deal").alias("first_deal"),
        )
        .selectExpr(
            "positionid",
            f"explode(array({check_exprs})) AS problem",
            "deals",
            "first_deal",
        )
        .filter("problem IS NOT NULL")
    )
