"""Mirrored trades: one account's buy and another's sell with nearly equal open and close times.

Trades are binned as points on a grid of open time by close time, and only buys and sells in
neighbouring cells are compared. News events skew this join, as thousands of accounts mirror each
other by chance. Each account's points with the most candidate matches are therefore flagged as
*hot*, capped so that hot-to-hot matches alone cannot exceed the threshold. Every qualifying account
pair is then found through a non-hot point, and hot points are joined only within those pairs.

To derive the cap, call two trades of one account *close* if one other trade could mirror both. If
each of two accounts has at most t ordered close pairs, including self-pairs, they have at most t
mirrored pairs: weight each mirrored pair by the ratio of its two trades' match counts, in both
directions. An account can thus flag t well-separated trades as hot, regardless of other accounts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import floor_div, explode_buckets, to_micros
from tickloom.functions.numbers import total
from tickloom.operators.joins import join_summary, expand_cell_pairs, suffix_columns
from tickloom.operators.trades.account_pairs import ACCOUNT_PAIR_KEYS
from tickloom.operators.trades.openings import filter_market_trades, with_micros
from tickloom.rules import BUY, PAIR_THRESHOLD, PAIR_WINDOW_SECONDS, SELL
from tickloom.sources.scratch import materialize

# Cells are joined in square blocks, so only those on a block boundary are replicated in the shuffle.
_CELLS_PER_BLOCK = 8

_TIME_COLUMNS = ("opened", "closed")
_CELL_PAIR_COLUMNS = ("cell1", "cell2", "size1", "size2")


def find_mirrored_accounts(
    trades: DataFrame,
    window_seconds: float = PAIR_WINDOW_SECONDS,
    threshold: int = PAIR_THRESHOLD,
) -> DataFrame:
    """Return account pairs (`login1 < login2`) with more than `threshold` mirrored MT4 trade pairs.

    Each row includes the number of trades that each account has in those pairs.
    """
    window_micros = to_micros(window_seconds)
    grid = materialize(_build_grid_points(trades, max(window_micros, 1)), "grid-points")
    points = materialize(_with_candidate_count(grid, window_micros), "facing-points")
    hot_points = materialize(
        _select_hot_points(points, window_micros, threshold), "set-aside"
    )
    partial_counts = materialize(
        _sum_by_account_pair(
            _filter_mirrored_pairs(
                _build_candidate_pairs(points, hot_points, window_micros), window_micros
            )
        ),
        "met",
    )
    totals = _sum_by_account_pair(
        partial_counts.union(
            _match_hot_points(partial_counts, hot_points, window_micros).select(
                partial_counts.columns
            )
        )
    )
    qualifying_pairs = materialize(
        totals.filter(f"pairs > {threshold}"), "mirroring-pairs"
    )

    qualifying_logins = qualifying_pairs.selectExpr(
        "explode(array(login1, login2)) AS login"
    ).distinct()
    qualifying_points = points.join(qualifying_logins, "login", "left_semi")
    unpivot_trades = """stack(2, is_ordered, ticket1, copies1, NOT is_ordered, ticket2, copies2)
        AS (is_first, ticket, copies)"""
    return (
        _filter_mirrored_pairs(
            _build_candidate_pairs(qualifying_points, hot_points, window_micros),
            window_micros,
        )
        .union(_match_hot_points(qualifying_pairs, hot_points, window_micros))
        .selectExpr(*ACCOUNT_PAIR_KEYS, unpivot_trades)
        .distinct()
        .join(
            qualifying_pairs.withColumnRenamed("pairs", "mirrored_pairs"),
            ACCOUNT_PAIR_KEYS,
        )
        .groupBy(*ACCOUNT_PAIR_KEYS, "mirrored_pairs")
        .agg(
            F.expr("sum(copies) FILTER (WHERE is_first) AS trades1"),
            F.expr("sum(copies) FILTER (WHERE NOT is_first) AS trades2"),
        )
    )


def _build_grid_points(trades: DataFrame, cell_width: int) -> DataFrame:
    """Deduplicate each login's trades into grid points with a `copies` count and lowest `ticket`."""
    deduplicated = (
        filter_market_trades(trades)
        .filter("close_time >= open_time AND login IS NOT NULL AND symbol IS NOT NULL")
        .groupBy("symbol", "login", "cmd", "open_time", "close_time")
        .agg(F.count("*").alias("copies"), F.min("ticket").alias("ticket"))
    )
    cell = F.struct(
        floor_div("opened", cell_width).alias("x"),
        floor_div("closed", cell_width).alias("y"),
        "cmd",
    )
    return with_micros(deduplicated, opened="open_time", closed="close_time").select(
        "symbol", cell.alias("cell"), "login", "ticket", "opened", "closed", "copies"
    )


def _find_candidate_cell_pairs(points: DataFrame, window_micros: int) -> DataFrame:
    """Pair buy and sell cells whose open and close time ranges are within `window_micros`."""
    bound_aggs = (
        f(time_col).alias(f"{f.__name__}_{time_col}")
        for time_col in _TIME_COLUMNS
        for f in (F.min, F.max)
    )
    cells = points.groupBy("symbol", "cell").agg(
        F.count("*").alias("size"), *bound_aggs
    )
    buys = cells.filter(f"cell.cmd = {BUY}")
    sells = cells.filter(f"cell.cmd = {SELL}")
    for axis in "xy":
        coord = f"cell.{axis}"
        buys = buys.withColumn(
            axis, explode_buckets(f"{coord} - 1", f"{coord} + 1", _CELLS_PER_BLOCK)
        )
        sells = sells.withColumn(axis, floor_div(coord, _CELLS_PER_BLOCK))
    join_keys = ["x", "y", "symbol"]
    gaps = (
        f"greatest(min_{t}1, min_{t}2) - least(max_{t}1, max_{t}2)"
        for t in _TIME_COLUMNS
    )
    return (
        suffix_columns(buys, "1", join_keys)
        .join(suffix_columns(sells, "2", join_keys), join_keys)
        .filter(f"greatest({', '.join(gaps)}) <= {window_micros}")
    )


def _with_candidate_count(points: DataFrame, window_micros: int) -> DataFrame:
    """Keep points that have candidate matches and add the candidate count as `crowd`.

    A login's points that match every candidate of their cell are merged into one point, so a burst
    from a high-activity account is joined to those candidates only once.
    """
    bound_aggs = {
        f"{f.__name__}_{time_col}": f
        for time_col in _TIME_COLUMNS
        for f in (F.min, F.max)
    }
    format_stats = ", ".join(f"{name}{{0}}" for name in ("size", *bound_aggs)).format
    candidate_stats = (
        _find_candidate_cell_pairs(points, window_micros)
        .selectExpr(
            "symbol",
            f"stack(2, cell1, {format_stats(2)}, cell2, {format_stats(1)}) (cell, {format_stats('')})",
        )
        .groupBy("symbol", "cell")
        .agg(
            F.sum("size").alias("crowd"),
            *(f(name).alias(name) for name, f in bound_aggs.items()),
        )
    )
    matches_all = " AND ".join(
        f"{t} BETWEEN max_{t} - {window_micros} AND min_{t} + {window_micros}"
        for t in _TIME_COLUMNS
    )
    return (
        join_summary(points, candidate_stats, ["symbol", "cell"], "inner")
        .groupBy(
            "symbol",
            "cell",
            "login",
            "crowd",
            F.expr(f"if({matches_all}, NULL, ticket) own"),
        )
        .agg(
            total("copies"),
            *(F.min(name).alias(name) for name in ("ticket", *_TIME_COLUMNS)),
        )
        .drop("own")
    )


def _select_hot_points(
    points: DataFrame, window_micros: int, max_close_pairs: int
) -> DataFrame:
    """Select each login's top points by candidate count, up to `max_close_pairs` close pairs."""
    rank_window = Window.partitionBy("login").orderBy(F.desc("crowd"), "ticket")
    is_close = f"""p.symbol = symbol AND p.cell.cmd = cell.cmd
        AND greatest(abs(p.opened - opened), abs(p.closed - closed)) <= {2 * window_micros}"""
    close_count = f"aggregate(so_far, 0L, (n, p) -> n + if({is_close}, p.copies, 0))"
    return (
        points.filter(f"copies * copies <= {max_close_pairs}")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {max_close_pairs}")
        .withColumn(
            "so_far", F.collect_list(F.struct(*points.columns)).over(rank_window)
        )
        .withColumn(
            "weight",
            F.sum(F.expr(f"copies * (2 * {close_count} - copies)")).over(rank_window),
        )
        .filter(f"weight <= {max_close_pairs}")
        .select(*points.columns)
    )


def _build_candidate_pairs(
    points: DataFrame, hot_points: DataFrame, window_micros: int
) -> DataFrame:
    """Pair each buy with each sell in a candidate cell, unless both points are hot."""
    members = (
        points.join(hot_points.selectExpr("ticket", "true AS aside"), "ticket", "left")
        .withColumn("cell", F.col("cell").withField("aside", F.isnotnull("aside")))
        .drop("aside", "crowd")
    )
    cell_pairs = _find_candidate_cell_pairs(members, window_micros).filter(
        "NOT (cell1.aside AND cell2.aside)"
    )
    return expand_cell_pairs(
        members, cell_pairs.select("symbol", *_CELL_PAIR_COLUMNS), ["symbol"]
    )


def _match_hot_points(
    account_pairs: DataFrame, hot_points: DataFrame, window_micros: int
) -> DataFrame:
    candidates = (
        account_pairs.select(*ACCOUNT_PAIR_KEYS)
        .join(suffix_columns(hot_points, "1", ["symbol"]), "login1")
        .join(suffix_columns(hot_points, "2", ["symbol"]), ["login2", "symbol"])
    )
    return _filter_mirrored_pairs(candidates, window_micros)


def _filter_mirrored_pairs(candidates: DataFrame, window_micros: int) -> DataFrame:
    """Keep the mirrored candidate pairs. `is_ordered` is true if `ticket1` belongs to `login1`."""
    return (
        candidates.filter("login1 != login2 AND cell1.cmd != cell2.cmd")
        .filter(
            f"abs(opened1 - opened2) <= {window_micros} AND abs(closed1 - closed2) <= {window_micros}"
        )
        .selectExpr(
            "least(login1, login2) AS login1",
            "greatest(login1, login2) AS login2",
            "copies1 * copies2 AS pairs",
            "login1 < login2 AS is_ordered",
            *(f"{name}{i}" for name in ("ticket", "copies") for i in "12"),
        )
    )


def _sum_by_account_pair(mirrored_pairs: DataFrame) -> DataFrame:
    return mirrored_pairs.groupBy(*ACCOUNT_PAIR_KEYS).agg(F.sum("pairs").alias("pairs"))
