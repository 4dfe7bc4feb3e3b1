"""List each account's opposite pairs. If only counts are needed, `opposite_counts` is far cheaper."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import SECOND, floor_div, explode_buckets, to_micros
from tickloom.operators.joins import expand_cell_pairs, suffix_columns
from tickloom.operators.trades.openings import (
    select_mt5_openings,
    filter_pairable,
    with_micros,
)
from tickloom.rules import PAIR_WINDOW_SECONDS

_ACCOUNT_SYMBOL_KEYS = ["login", "symbol"]

# Cells are joined in blocks of bins, so only those on a block boundary are shuffled twice.
_BINS_PER_BLOCK = 4


def opposite_pairs(
    openings: DataFrame,
    window_seconds: float = PAIR_WINDOW_SECONDS,
    row_id: str = "trade_id",
    involving: str = "true",
) -> DataFrame:
    """Pair openings of one login and symbol on different sides, at most `window_seconds` apart.

    `openings` must come from one platform and be unique by `row_id`. Openings with the same
    `trade_id` don't pair, and the lower `trade_id` gets suffix 1. At least one opening of a pair
    must satisfy the SQL predicate `involving`.

    Openings are grouped into cells by time bin and side, and only candidate cell pairs are
    expanded, so a one-sided burst of any size adds no join output. Neither does one position's
    burst on both sides: if it dominates both cells, it is joined only to other positions.
    """
    window_micros = to_micros(window_seconds)
    fields = list(dict.fromkeys([row_id, "trade_id", "open_time", "action"]))
    cell = F.struct(
        floor_div("at", max(window_micros, 1)).alias("bin"),
        "action",
        F.expr(involving).alias("wanted"),
    )
    members = with_micros(
        filter_pairable(openings).filter("trade_id IS NOT NULL"), at="open_time"
    ).select(*_ACCOUNT_SYMBOL_KEYS, cell.alias("cell"), "at", *fields)
    ordered_fields = [
        f"if(trade_id1 < trade_id2, {name}{suffix}, {name}{other_suffix}) AS {name}{suffix}"
        for name in fields
        for suffix, other_suffix in ((1, 2), (2, 1))
    ]
    cell_pairs = _split_skewed_cells(_find_candidate_cell_pairs(members, window_micros))
    member_filter = (
        "coalesce(if(role = 0, of_leader1, of_leader2) = (trade_id = leader), true)"
    )
    return (
        expand_cell_pairs(members, cell_pairs, _ACCOUNT_SYMBOL_KEYS, member_filter)
        .filter(f"trade_id1 != trade_id2 AND abs(at1 - at2) <= {window_micros}")
        .selectExpr(
            *_ACCOUNT_SYMBOL_KEYS,
            *ordered_fields,
            f"abs(at1 - at2) / {SECOND} AS time_diff_sec",
        )
    )


def find_opposite_deal_pairs(
    deals: DataFrame, window_seconds: float = PAIR_WINDOW_SECONDS
) -> DataFrame:
    """Return the opposite pairs among MT5 opening deals, with the lower position id first."""
    return opposite_pairs(
        select_mt5_openings(deals, "deal"), window_seconds, row_id="deal"
    ).selectExpr(
        "deal1",
        "deal2",
        "login",
        "trade_id1 AS positionid1",
        "trade_id2 AS positionid2",
        "open_time1",
        "open_time2",
        "symbol",
        "action1",
        "action2",
        "time_diff_sec",
    )


def _find_candidate_cell_pairs(members: DataFrame, window_micros: int) -> DataFrame:
    """Return the cell pairs, in the same or adjacent bins, that can contain an opposite pair.

    A cell's `leader` is its most frequent `trade_id`, and `lead` is that id's opening count.
    """
    cells = (
        members.groupBy(*_ACCOUNT_SYMBOL_KEYS, "cell", "trade_id")
        .agg(
            F.count("*").alias("n"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
        .groupBy(*_ACCOUNT_SYMBOL_KEYS, "cell")
        .agg(
            F.sum("n").alias("size"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("trade_id", "n").alias("leader"),
            F.max("n").alias("lead"),
        )
    )
    join_keys = ["block", *_ACCOUNT_SYMBOL_KEYS]
    earlier = cells.withColumn(
        "block", explode_buckets("cell.bin", "cell.bin + 1", _BINS_PER_BLOCK)
    )
    later = cells.withColumn("block", floor_div("cell.bin", _BINS_PER_BLOCK))
    return (
        suffix_columns(earlier, "1", join_keys)
        .join(suffix_columns(later, "2", join_keys), join_keys)
        .filter(
            f"""cell1.action != cell2.action AND cell1 < cell2 AND (cell1.wanted OR cell2.wanted)
            AND greatest(first1, first2) - least(last1, last2) <= {window_micros}"""
        )
    )


def _split_skewed_cells(cell_pairs: DataFrame) -> DataFrame:
    """Split cell pairs dominated by one position (`leader`) into rest x all and leader x rest.

    `of_leader` selects a side's members: true for the leader's, false for the rest, null for all.
    """

    def build_split_sql(
        of_leader1: str, size1: str, of_leader2: str, size2: str
    ) -> str:
        return f"""named_struct('of_leader1', boolean({of_leader1}), 'size1', {size1},
            'of_leader2', boolean({of_leader2}), 'size2', {size2})"""

    rest_with_all = build_split_sql("false", "size1 - lead1", "NULL", "size2")
    leader_with_rest = build_split_sql("true", "lead1", "false", "size2 - lead2")
    unsplit = build_split_sql("NULL", "size1", "NULL", "size2")
    is_skewed = "leader1 = leader2 AND 2 * lead1 > size1 AND 2 * lead2 > size2"
    return cell_pairs.selectExpr(
        *_ACCOUNT_SYMBOL_KEYS,
        "cell1",
        "cell2",
        f"if({is_skewed}, leader1, NULL) AS leader",
        f"inline(if({is_skewed}, array({rest_with_all}, {leader_with_rest}), array({unsplit})))",
    ).filter("size1 > 0 AND size2 > 0")
