"""Account exposure over time, using a sweep line over opens and closes to avoid an interval join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR, SECOND, floor_div, micros_to_ntz
from tickloom.operators.ordered import with_running_sums
from tickloom.operators.trades.openings import filter_market_trades, with_micros
from tickloom.rules import BUY, SELL

# Duration of a section: the time bucket of one account's history that a single task processes.
SECTION_DURATION = HOUR


def peak_open(trades: DataFrame) -> DataFrame:
    """Return each login's peak number of concurrently open trades and when it was first reached.

    Each section is aggregated to its net change and local peak. The overall peak is the highest
    local peak after adding the net change of all earlier sections.
    """
    deltas = _compute_open_trade_deltas(
        trades.filter("login IS NOT NULL"), ["login"], change="true"
    )
    section_window = Window.partitionBy("section", "login").orderBy("at")
    sections = (
        deltas.withColumn("level", F.sum("change").over(section_window))
        .groupBy("section", "login")
        .agg(
            F.sum("change").alias("net"),
            F.expr("max(struct(level, -at AS earliness)) AS top"),
        )
    )
    section_offset = F.sum("net").over(
        Window.partitionBy("login").orderBy("section")
    ) - F.col("net")
    return (
        sections.withColumn("peak_open", section_offset + F.col("top.level"))
        .groupBy("login")
        .agg(F.expr("max(struct(peak_open, top.earliness)) AS top"))
        .select(
            "login", "top.peak_open", micros_to_ntz("-top.earliness").alias("peak_time")
        )
    )


def summarize_hedged_intervals(trades: DataFrame) -> DataFrame:
    """Return the count, total duration and longest duration of hedged intervals per login and symbol.

    An account is hedged while an MT4 buy and a sell are open at the same time.
    """
    keys = ["login", "symbol"]
    valid_trades = filter_market_trades(trades).filter(
        "login IS NOT NULL AND symbol IS NOT NULL"
    )
    deltas = _compute_open_trade_deltas(
        valid_trades, keys, more_buys=f"cmd = {BUY}", more_sells=f"cmd = {SELL}"
    )
    section_window = Window.partitionBy(*keys, "section").orderBy("at")
    transitions = (
        with_running_sums(
            deltas, keys, ["at"], {"buys": "more_buys", "sells": "more_sells"}
        )
        .withColumn("begins", F.expr("buys > 0 AND sells > 0"))
        .filter("begins != (buys > more_buys AND sells > more_sells)")
        .withColumn("previous", F.lag("at").over(section_window))
    )
    # Starts and ends alternate, so at most one interval carries into a section and one carries out.
    sections = transitions.groupBy(*keys, "section").agg(
        F.expr("count_if(begins) AS spells"),
        F.expr("sum(at - previous) FILTER (WHERE NOT begins) AS inner_total"),
        F.expr("max(at - previous) FILTER (WHERE NOT begins) AS inner_longest"),
        F.expr(
            "min(at) FILTER (WHERE NOT begins AND previous IS NULL) AS inherited_end"
        ),
        F.max("at").alias("last_turn"),
    )
    inherited_start = F.lag("last_turn").over(
        Window.partitionBy(*keys).orderBy("section")
    )
    return (
        sections.withColumn("inherited", F.col("inherited_end") - inherited_start)
        .fillna(0, ["inner_total", "inherited"])
        .groupBy(*keys)
        .agg(
            F.expr(f"sum(inner_total + inherited) / {SECOND} AS hedged_seconds"),
            F.sum("spells").alias("spells"),
            F.expr(
                f"max(greatest(inner_longest, inherited)) / {SECOND} AS longest_seconds"
            ),
        )
    )


def _compute_open_trade_deltas(
    periods: DataFrame, keys: list[str], **conditions: str
) -> DataFrame:
    """Compute the net change in open trades matching each condition, per `keys` and timestamp `at`.

    Netting per timestamp means a trade that closes just as another opens does not overlap it.
    """
    deltas = (
        periods.filter("close_time > open_time")
        .selectExpr("*", "stack(2, open_time, 1, close_time, -1) AS (moment, step)")
        .groupBy(*keys, "moment")
        .agg(
            *(
                F.expr(f"sum(if({condition}, step, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    timestamped = with_micros(deltas, at="moment").drop("moment")
    return timestamped.withColumn("section", floor_div("at", SECTION_DURATION))
