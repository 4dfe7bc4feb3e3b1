"""Rings: the connected components of the account graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import join_summary, suffix_columns
from tickloom.operators.network.iteration import count_partners
from tickloom.sources.scratch import materialize, materialize_with_metric, release

# Maximum hops from a login to its group's root. Each step shrinks a chain to 1 / (radius + 1).
_GROUP_RADIUS = 3


def ring_roots(links: DataFrame) -> DataFrame:
    """Return each `login`, its ring's representative `root`, and the `parity` of a path to it.

    Each iteration merges logins into groups and keeps only the links between different groups
    (local contraction; Łącki, Mirrokni and Włodarczyk, 2018). Groups form around random minima, so
    the graph shrinks by a constant factor regardless of topology. Fully contracted rings drop out.
    """
    levels = []
    remaining_links = links.selectExpr("login1", "login2", "1 AS parity")
    while True:
        levels.append(
            materialize(
                _group_by_min_hash(remaining_links, seed=len(levels)), "ring-groups"
            )
        )
        contracted_links, num_links = materialize_with_metric(
            _contract_links(levels[-1], remaining_links), "ring-links", F.count("*")
        )
        release(remaining_links)
        remaining_links = contracted_links
        if not num_links:
            break
    roots = levels[-1]
    for groups in reversed(levels[:-1]):
        parent_roots = roots.toDF("root", "onward", "onward_parity")
        roots = groups.join(parent_roots, "root", "left").selectExpr(
            "login",
            "coalesce(onward, root) AS root",
            "parity ^ coalesce(onward_parity, 0) parity",
        )
    roots = materialize(roots, "ring-roots")
    release(remaining_links, *levels)
    return roots


def rings(links: DataFrame) -> DataFrame:
    """Return each linked login with its ring's ID (smallest login), size and link count."""
    roots = ring_roots(links)
    ring_totals = (
        roots.join(count_partners(links), "login")
        .groupBy("root")
        .agg(
            F.min("login").alias("ring_id"),
            F.count("*").alias("ring_size"),
            F.expr("sum(partners) div 2 AS ring_links"),
        )
    )
    return join_summary(roots, ring_totals, ["root"], "inner").drop("root", "parity")


def bipartition_rings(links: DataFrame) -> DataFrame:
    """Return whether each login's ring is bipartite (`two_camps`) and, if so, its side (`camp`).

    In a bipartite ring, all paths between two logins have the same parity. In any other ring, some
    link connects two logins of equal parity, regardless of which paths were chosen.
    """
    roots = ring_roots(links)
    ring_summary = (
        _label_links(links, roots)
        .groupBy(F.col("root1").alias("root"))
        .agg(
            F.min("login1").alias("ring_id"),
            F.min_by("parity1", "login1").alias("first_parity"),
            F.expr("bool_and(parity1 != parity2) AS two_camps"),
        )
    )
    return join_summary(roots, ring_summary, ["root"], "inner").selectExpr(
        "login",
        "ring_id",
        "two_camps",
        "if(two_camps, parity ^ first_parity, NULL) AS camp",
    )


def _group_by_min_hash(links: DataFrame, seed: int) -> DataFrame:
    """Map each login to the login with the smallest hash within `_GROUP_RADIUS` hops."""
    arcs = links.selectExpr(
        """stack(4, login1, login2, parity, login2, login1, parity, login1, login1, 0,
        login2, login2, 0) AS (login, partner, parity)"""
    )

    def select_roots(candidates: DataFrame) -> DataFrame:
        root_hash = F.xxhash64("root", F.lit(seed))
        return candidates.groupBy("login").agg(
            F.min_by("root", root_hash).alias("root"),
            F.min_by("parity", root_hash).alias("parity"),
        )

    groups = select_roots(arcs.withColumnRenamed("partner", "root"))
    for _ in range(_GROUP_RADIUS - 1):
        candidates = join_summary(
            arcs, groups.toDF("partner", "root", "onward"), ["partner"], "inner"
        )
        groups = select_roots(
            candidates.withColumn("parity", F.expr("parity ^ onward"))
        )
    return groups


def _contract_links(groups: DataFrame, links: DataFrame) -> DataFrame:
    return (
        _label_links(links, groups)
        .filter("root1 != root2")
        .groupBy(
            F.expr("least(root1, root2) login1"),
            F.expr("greatest(root1, root2) login2"),
        )
        .agg(F.expr("min(parity ^ parity1 ^ parity2) AS parity"))
    )


def _label_links(links: DataFrame, labels: DataFrame) -> DataFrame:
    return links.join(suffix_columns(labels, "1", []), "login1").join(
        suffix_columns(labels, "2", []), "login2"
    )
