"""Data quality checks for trade log issues that make the reports overcount or undercount."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import join_summary
from tickloom.operators.trades.opposite_counts import (
    PairRule,
    count_pairs_by_later_opening,
)
from tickloom.rules import MT4, MT5, PAIR_WINDOW_SECONDS
from tickloom.sources.inputs import TradeLogs
from tickloom.sources.scratch import materialize

# Uppercase Cyrillic letters and their Latin homoglyphs.
CYRILLIC_HOMOGLYPHS = "АВЕКМНОРСТУХ"
LATIN_HOMOGLYPHS = "ABEKMHOPCTYX"

# Suffixes that brokers append to a symbol to indicate the account type.
ACCOUNT_SUFFIXES = (
    ".m",
    ".c",
    ".i",
    ".r",
    ".ecn",
    ".micro",
    ".mini",
    ".pro",
    ".raw",
    ".std",
)


def instrument(symbol_col: str, suffixes: Sequence[str] = ACCOUNT_SUFFIXES) -> Column:
    """Normalize a symbol: trim, uppercase, replace homoglyphs and strip one of the `suffixes`.

    The suffix is kept if it makes up the entire symbol.
    """
    normalized = F.translate(
        F.upper(F.trim(symbol_col)), CYRILLIC_HOMOGLYPHS, LATIN_HOMOGLYPHS
    )
    suffix_pattern = "|".join(re.escape(suffix.upper()) for suffix in suffixes)
    return F.regexp_replace(normalized, rf"(?<=.)(?:{suffix_pattern})\z", "")


def count_symbol_variant_pairs(
    openings: DataFrame,
    window_seconds: float = PAIR_WINDOW_SECONDS,
    suffixes: Sequence[str] = ACCOUNT_SUFFIXES,
) -> DataFrame:
    """Count opposite pairs that span two symbol variants of one instrument, per platform and login.

    The reports match symbols exactly and miss these pairs. The count is the pairs per instrument
    minus the pairs per symbol, for logins that use several variants.
    """
    normalized = openings.withColumn("instrument", instrument("symbol", suffixes))
    keys = ["login", "instrument", "platform"]
    variant_counts = normalized.groupBy(*keys).agg(
        F.count_distinct("symbol").alias("spellings")
    )
    affected = materialize(
        join_summary(
            normalized, variant_counts.filter("spellings > 1"), keys, "left_semi"
        ),
        "respelled",
    )

    def count_signed_pairs(df: DataFrame, sign: int) -> DataFrame:
        pair_counts = count_pairs_by_later_opening(df, pairs=PairRule(window_seconds))
        return pair_counts.selectExpr("platform", "login", f"{sign} * pairs AS pairs")

    return (
        count_signed_pairs(affected.withColumn("symbol", F.col("instrument")), 1)
        .unionByName(count_signed_pairs(affected, -1))
        .groupBy("platform", "login")
        .agg(F.sum("pairs").alias("missed_pairs"))
        .filter("missed_pairs > 0")
    )


def find_duplicate_bookings(logs: TradeLogs) -> DataFrame:
    """Return one row per group of trades or deals that are identical except for their id."""

    def find_duplicates(df: DataFrame, platform: str, time_col: str) -> DataFrame:
        key, *value_cols = df.columns
        return (
            df.groupBy(*value_cols)
            .agg(
                F.min(key).alias("first_id"),
                F.max(key).alias("last_id"),
                F.count("*").alias("n"),
            )
            .filter("n > 1")
            .selectExpr(
                f"'{platform}' AS platform",
                "first_id",
                "last_id",
                "n AS bookings",
                "login",
                "symbol",
                f"{time_col} AS time",
            )
        )

    return find_duplicates(logs.mt4_trades, MT4, "open_time").union(
        find_duplicates(logs.mt5_deals, MT5, "time")
    )
