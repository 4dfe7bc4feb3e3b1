"""Join helpers for skewed keys."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ordered import with_running_sums
from tickloom.session import get_shuffle_partition_count
from tickloom.sources.scratch import materialize

# Members per side of a tile; each tile yields about TILE_SIDE ** 2 pairs.
TILE_SIDE = 512

# Row count above which a key becomes a candidate for salting.
SALT_ROWS = 256

# Range join settings: points per chunk, and the number of low bits spanned by one ranking section.
_CHUNK, _SECTION_BITS = 64, 20


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join `rows` to an aggregate over the same keys, allowing AQE to split skewed partitions.

    AQE splits a skewed partition only if both inputs come directly from a shuffle. An aggregate
    already partitioned by `keys` would not be shuffled again, so it is rebalanced first.
    """
    return rows.join(summary.hint("rebalance"), keys, how)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their rows across tasks.

    The most frequent keys, at most one per shuffle partition, are broadcast. No other key can have
    more rows than an average partition. Hot keys are salted by hashing the `spread_by` column, and
    their `lookup` rows are replicated per salt. `rows` is scanned twice, first for its keys only.
    """
    num_partitions = get_shuffle_partition_count(rows.sparkSession)
    hot_keys = F.broadcast(
        rows.groupBy(*keys)
        .agg(F.expr(f"ceil(count(*) / {SALT_ROWS}) AS key_salts"))
        .filter("key_salts > 1")
        .orderBy(F.desc("key_salts"), *keys)
        .limit(num_partitions)
    )
    num_salts = F.least(F.coalesce("key_salts", F.lit(1)), F.lit(4 * num_partitions))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, keys, "left")
            .withColumn("key_salt", salt)
            .drop("key_salts")
        )

    left = with_salt(rows, F.pmod(F.xxhash64(spread_by), num_salts))
    right = with_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return left.join(right, [*keys, "key_salt"], how).drop("key_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def suffix_columns(rows: DataFrame, suffix: str, exclude: list[str]) -> DataFrame:
    """Append `suffix` to every column name not in `exclude`, to disambiguate a self-join."""
    return rows.toDF(
        *(name if name in exclude else name + suffix for name in rows.columns)
    )


def expand_cell_pairs(
    members: DataFrame,
    cell_pairs: DataFrame,
    keys: list[str],
    member_filter: str = "true",
) -> DataFrame:
    """Expand cell pairs into member pairs.

    A self-join on a hot key compares all of its rows pairwise in a single task. Instead, callers
    group similar rows into cells and find matches in the much smaller cell table. Only matching
    cell pairs are expanded here. Each is split into square tiles distributed across the cluster,
    so the cost scales with the output size.

    `members` has `keys`, `cell` and additional columns that identify a member within its cell.
    `cell_pairs` has `keys`, `cell1`, `cell2`, their member counts `size1` and `size2`, and any
    additional columns. The result has the columns of `cell_pairs` plus the additional member
    columns, suffixed with 1 and 2. A cell paired with itself yields all its ordered pairs.

    The SQL predicate `member_filter` selects the members to include in a cell pair, and may refer
    to a member's `role` in that pair (0 or 1). The sizes must count only the included members.
    """
    member_cols = [name for name in members.columns if name not in (*keys, "cell")]
    pair_sides = cell_pairs.selectExpr(
        "*", "posexplode(array(cell1, cell2)) AS (role, cell)"
    )
    tile_keys = [*cell_pairs.columns, "tile1", "tile2"]
    return (
        members.join(pair_sides, [*keys, "cell"])
        .filter(member_filter)
        .withColumn("member", F.struct(*member_cols))
        .withColumn("tile1", _assign_tiles("size1", own_side="role = 0"))
        .withColumn("tile2", _assign_tiles("size2", own_side="role = 1"))
        .select(*tile_keys, "role", "member")
        .repartition(get_shuffle_partition_count(members.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.expr("collect_list(member) FILTER (WHERE role = 0) AS members1"),
            F.expr("collect_list(member) FILTER (WHERE role = 1) AS members2"),
        )
        .select("*", F.inline("members1").alias(*(f"{name}1" for name in member_cols)))
        .select("*", F.inline("members2").alias(*(f"{name}2" for name in member_cols)))
        .drop("members1", "members2", "tile1", "tile2")
    )


def join_in_range(ranges: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    """Join `ranges` to `points` on `keys` where the integer `at` is in [`low`, `high`].

    Joining on the keys alone would compare every range with every point. Instead, points are ranked
    by `at` and split into chunks, and each range joins only the chunks with matching points, so
    the cost scales with the output size. `points` is scanned twice.
    """
    point_cols = [name for name in points.columns if name not in keys]
    ranges = materialize(ranges.withColumn("below", F.col("low") - 1), "ranges")
    bounds = ranges.selectExpr(*keys, "explode(array(below, high)) AS at", "0L AS tied")
    point_counts = (
        bounds.union(points.selectExpr(*keys, "at", "1L"))
        .groupBy(*keys, "at")
        .agg(F.sum("tied").alias("tied"))
        .withColumn("section", F.shiftright("at", _SECTION_BITS))
    )
    ranks = materialize(
        with_running_sums(point_counts, keys, ["at"], {"reached": "tied"}),
        "range-ranks",
    )
    chunks = (
        points.join(ranks, [*keys, "at"])
        .withColumn("point", F.struct(*point_cols))
        .groupBy(
            *keys,
            F.expr(f"(reached - 1 - pmod(xxhash64(point), tied)) div {_CHUNK} chunk"),
        )
        .agg(F.collect_list("point").alias("points"))
    )
    ranked_ranges = ranges
    for bound in ("below", "high"):
        bound_ranks = ranks.selectExpr(
            *keys, f"at AS {bound}", f"reached AS {bound}_rank"
        )
        ranked_ranges = ranked_ranges.join(bound_ranks, [*keys, bound])
    chunk_expr = f"explode(sequence(below_rank div {_CHUNK}, (high_rank - 1) div {_CHUNK})) AS chunk"
    return (
        ranked_ranges.filter("high_rank > below_rank")
        .selectExpr(*ranges.columns, chunk_expr)
        .transform(join_summary, chunks, [*keys, "chunk"], "inner")
        .select(*ranges.drop("below").columns, F.inline("points"))
        .filter("at BETWEEN low AND high")
    )


def _assign_tiles(size_col: str, own_side: str) -> Column:
    """Hash a member to one tile on its own axis, or replicate it to all tiles on the other axis."""
    num_tiles = f"(({size_col} - 1) div {TILE_SIDE} + 1)"
    hashed_tile = f"array(pmod(xxhash64(member), {num_tiles}))"
    return F.expr(
        f"explode(if({own_side}, {hashed_tile}, sequence(0L, {num_tiles} - 1)))"
    )
