"""Shared helpers for iterative graph algorithms."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import union_all
from tickloom.sources.scratch import materialize, materialize_with_metric, release

# After this many steps, compact the deltas into one table and rebuild the routes.
STEPS_PER_FOLD = 6


def symmetrize_links(links: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each link in both directions as `login, partner`, with any `extra_cols`."""
    return links.selectExpr(
        "stack(2, login1, login2, login2, login1) AS (login, partner)", *extra_cols
    )


def count_partners(links: DataFrame) -> DataFrame:
    """Return each linked `login` with its degree as `partners`."""
    return symmetrize_links(links).groupBy("login").agg(F.count("*").alias("partners"))


def propagate(
    links: DataFrame,
    start: DataFrame,
    offers: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    stops: DataFrame | None = None,
    spent: str = "false",
) -> DataFrame:
    """Minimize each login's `level, source`, iterating from the state `start` until convergence.

    `offers(changed, known, routes)` returns candidate values from the logins updated in the last
    step. `known` contains all values so far; a login's minimum is its current value. `routes` has
    `login, partner, length`. Candidates must not be below the minimum changed level, so logins at
    or below that level have converged.

    Each step writes only its delta. Every few steps, routes into converged logins are pruned,
    along with the links of logins matching the SQL predicate `spent`. The remaining routes are
    then extended to the ends of their degree-2 chains, but never through a login in `stops`.
    """
    routes = _build_direct_routes(links)
    state_parts = [materialize(start, "graph-state")]
    changed = state_parts[0]
    for step in count(1):
        known = union_all(state_parts)
        changed, min_changed_level = materialize_with_metric(
            _improvements(offers(changed, known, routes), known),
            "graph-step",
            F.min("level"),
        )
        state_parts.append(changed)
        if min_changed_level is not None and step % STEPS_PER_FOLD:
            continue
        state = materialize(min_level_per_login(union_all(state_parts)), "graph-state")
        if min_changed_level is None:
            release(routes, *state_parts)
            return state
        inactive = state.filter(spent).join(changed, "login", "left_anti")
        settled = state.filter(F.col("level") <= min_changed_level)
        new_routes = _rebuild_routes(links, inactive, settled, stops)
        release(routes, *state_parts)
        routes = new_routes
        state_parts = [state]
        changed = state


def min_level_per_login(df: DataFrame) -> DataFrame:
    """Return each login's minimum `level`, breaking ties by the smallest `source`."""
    min_value = F.min(F.struct("level", "source")).alias("least")
    return df.groupBy("login").agg(min_value).select("login", "least.*")


def _build_direct_routes(links: DataFrame) -> DataFrame:
    return symmetrize_links(links).withColumn("length", F.lit(1).cast("bigint"))


def _improvements(offers: DataFrame, known: DataFrame) -> DataFrame:
    """Return each login's best candidate if it is new or lower than the current value.

    The semi-join avoids shuffling all of `known` when there are few candidates.
    """
    best = min_level_per_login(offers)
    current = min_level_per_login(known.join(best, "login", "left_semi")).toDF(
        "login", "was", "was_source"
    )
    return (
        best.join(current, "login", "left")
        .filter("was IS NULL OR level < was OR (level = was AND source < was_source)")
        .select(*best.columns)
    )


def _rebuild_routes(
    links: DataFrame, inactive: DataFrame, settled: DataFrame, stops: DataFrame | None
) -> DataFrame:
    for endpoint in ("login1", "login2"):
        links = links.join(
            inactive.selectExpr(f"login AS {endpoint}"), endpoint, "left_anti"
        )
    links = materialize(links, "open-links")
    chain_logins = count_partners(links).filter("partners = 2")
    if stops is not None:
        chain_logins = chain_logins.join(stops, "login", "left_anti")
    contracted = _contract_chains(_build_direct_routes(links), chain_logins)
    routes = materialize(
        contracted.join(settled, "login", "left_anti").select(
            "login", "partner", "length"
        ),
        "routes",
    )
    release(links, contracted)
    return routes


def _contract_chains(direct_routes: DataFrame, chain_logins: DataFrame) -> DataFrame:
    """Extend routes through `chain_logins` by pointer jumping, doubling their length each step.

    `first` is a route's first hop, and `via` is the last login before its endpoint. Routes on a
    cycle never terminate; all others are complete once the number extended stops decreasing.
    """
    initial_routes = direct_routes.join(
        chain_logins.selectExpr("login", "true AS passed"), "login", "left"
    ).selectExpr("*", "partner AS first", "login AS via")

    def extend_routes(routes: DataFrame) -> DataFrame:
        next_routes = routes.filter("passed").selectExpr(
            "login AS through", "struct(*) AS onward"
        )
        join_condition = F.expr("partner = through AND onward.first != via")
        return routes.join(next_routes, join_condition, "left").selectExpr(
            "login",
            "passed",
            "first",
            "coalesce(onward.partner, partner) AS partner",
            "coalesce(onward.via, via) AS via",
            "length + coalesce(onward.length, 0) AS length",
            "through IS NOT NULL AS grew",
        )

    routes, prev_num_extended = materialize(initial_routes, "chain-routes"), None
    while True:
        extended, num_extended = materialize_with_metric(
            extend_routes(routes), "chain-routes", F.count_if("grew")
        )
        release(routes)
        if num_extended in (0, prev_num_extended):
            return extended
        routes, prev_num_extended = extended, num_extended
