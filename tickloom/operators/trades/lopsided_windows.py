"""Skew-tolerant search for the window with the most opposite pairs for each account pair.

Scanning both logins' stretches pair by pair would read a hot login once per partner. However, a
partner applies constant weights to the hot login's sides over a whole stretch, and many partners
usually share those weights. The hot login is therefore scanned once per distinct weighting, and
each stretch runs a range maximum query on that scan. A pair is scanned directly only when that
costs less than its share of the shared scans it would need.

The range queries use a disjoint sparse table. The highest bit in which the endpoints differ, the
`level`, splits time into blocks such that the stretch is a suffix of one block and a prefix of the
next.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import join_summary
from tickloom.operators.trades.account_pairs import ACCOUNT_PAIR_KEYS, BUCKET_KEYS
from tickloom.operators.trades.stretches import (
    PARTY_KEYS,
    count_openings_sql,
    opposite_pair_count_expr,
)
from tickloom.sources.scratch import materialize

_EPISODE_KEYS = [*BUCKET_KEYS, *ACCOUNT_PAIR_KEYS]
_SCAN_KEYS = [*BUCKET_KEYS, "busy", "weights", "level"]


def find_best_windows(pairs: DataFrame, stretches: DataFrame) -> DataFrame:
    """Return `login1, login2, pair_count` rows whose maximum per pair is its best window's count.

    `pairs` has one row per account pair and bucket in which its windows may start.
    """
    lookups = materialize(
        _build_lookups(pairs.select(*_EPISODE_KEYS), stretches), "stretch-lookups"
    )
    scan_usage = lookups.select(*_SCAN_KEYS, *ACCOUNT_PAIR_KEYS).distinct()
    direct_scan_pairs = materialize(
        join_summary(
            scan_usage, scan_usage.groupBy(*_SCAN_KEYS).count(), _SCAN_KEYS, "inner"
        )
        .groupBy(*_EPISODE_KEYS)
        .agg(F.expr("sum(1 / count) AS scans"))
        .filter("scans >= 1"),
        "walked-pairs",
    )
    shared_lookups = lookups.join(direct_scan_pairs, _EPISODE_KEYS, "left_anti")
    return _count_pairs_by_scan(direct_scan_pairs, stretches).union(
        _count_pairs_by_lookup(shared_lookups, stretches)
    )


def _explode_pair_logins(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("login", F.explode(F.array(*ACCOUNT_PAIR_KEYS)))


def _build_lookups(pairs: DataFrame, stretches: DataFrame) -> DataFrame:
    """Return the less active login's stretches, with their `weights` for the `busy` login's sides.

    If only one side has a weight, it is extracted as `factor` so that all such stretches share a scan.
    """
    login_stats = (
        stretches.select(*PARTY_KEYS, F.explode("holding.action").alias("side"))
        .groupBy(*PARTY_KEYS)
        .agg(
            F.count("*").alias("size"),
            F.sort_array(F.collect_set("side")).alias("sides"),
        )
    )
    pair_roles = (
        join_summary(_explode_pair_logins(pairs), login_stats, PARTY_KEYS, "inner")
        .groupBy(*_EPISODE_KEYS)
        .agg(
            F.expr("max(struct(size, login, sides)) AS larger"),
            F.expr("min(struct(size, login)).login AS login"),
        )
    )
    side_weight_sql = f"struct(side AS action, {count_openings_sql('holding', 'h.action != side')} AS weight)"
    weights_sql = (
        f"filter(transform(larger.sides, side -> {side_weight_sql}), w -> w.weight > 0)"
    )
    return (
        pair_roles.join(stretches, PARTY_KEYS)
        .withColumn("weights", F.expr(weights_sql))
        .filter("size(weights) > 0")
        .withColumn("factor", F.expr("if(size(weights) = 1, weights[0].weight, 1)"))
        .selectExpr(
            *_EPISODE_KEYS,
            "larger.login AS busy",
            "transform(weights, w -> struct(w.action, w.weight div factor AS weight)) AS weights",
            "length(bin(low ^ high)) - 1 AS level",
            "factor",
            "low",
            "high",
        )
    )


def _count_pairs_by_lookup(lookups: DataFrame, stretches: DataFrame) -> DataFrame:
    endpoints = lookups.selectExpr(
        "*", "stack(2, low, true, high, false) AS (start, is_first)"
    )
    side_count_sql = count_openings_sql("holding", "h.action = w.action")
    weighted_counts = (
        stretches.withColumnRenamed("login", "busy")
        .join(lookups.select(*_SCAN_KEYS).distinct(), [*BUCKET_KEYS, "busy"])
        .selectExpr(
            *_SCAN_KEYS,
            "low AS start",
            f"aggregate(weights, 0L, (pairs, w) -> pairs + w.weight * {side_count_sql}) AS pairs",
        )
    )
    scan_window = Window.partitionBy(*_SCAN_KEYS).orderBy("start")
    block_window = Window.partitionBy(*_SCAN_KEYS, F.expr("shiftright(start, level)"))
    sparse_table = (
        weighted_counts.unionByName(
            endpoints.select(*_SCAN_KEYS, "start"), allowMissingColumns=True
        )
        .groupBy(*_SCAN_KEYS, "start")
        .agg(F.max("pairs").alias("pairs"))
        .withColumn("pairs", F.last("pairs", ignorenulls=True).over(scan_window))
        .select(
            *_SCAN_KEYS,
            "start",
            F.max("pairs").over(block_window.orderBy("start")).alias("best_before"),
            F.max("pairs")
            .over(block_window.orderBy(F.desc("start")))
            .alias("best_after"),
        )
    )
    return endpoints.join(sparse_table, [*_SCAN_KEYS, "start"]).selectExpr(
        *ACCOUNT_PAIR_KEYS,
        "factor * if(is_first, best_after, best_before) AS pair_count",
    )


def _count_pairs_by_scan(pairs: DataFrame, stretches: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy(*_EPISODE_KEYS).orderBy("low")
    holdings = {
        f"holding{i}": F.last(
            F.expr(f"if(login = login{i}, holding, NULL)"), True
        ).over(pair_window)
        for i in "12"
    }
    return (
        stretches.join(_explode_pair_logins(pairs), PARTY_KEYS)
        .withColumns(holdings)
        .select(
            *ACCOUNT_PAIR_KEYS, opposite_pair_count_expr(*holdings).alias("pair_count")
        )
    )
