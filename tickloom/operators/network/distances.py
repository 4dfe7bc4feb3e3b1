"""Multi-source shortest paths over the account graph."""

from pyspark.sql import DataFrame

from tickloom.operators.network.iteration import symmetrize_links, propagate
from tickloom.sources.scratch import materialize


def compute_hops_to_origins(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each linked login's `nearest_origin` and its distance in `hops`.

    All `origins` are searched at once, with ties broken by the smallest origin login. Both columns
    are null if no origin is reachable.
    """
    logins = symmetrize_links(links).select("login").distinct()
    linked_origins = materialize(logins.join(origins, "login", "left_semi"), "origins")
    initial_state = linked_origins.selectExpr("login", "0L AS level", "login AS source")
    distances = propagate(links, initial_state, _relax_edges, stops=linked_origins)
    return logins.join(distances, "login", "left").selectExpr(
        "login", "int(level) AS hops", "source AS nearest_origin"
    )


def _relax_edges(changed: DataFrame, known: DataFrame, routes: DataFrame) -> DataFrame:
    return routes.join(
        changed.withColumnRenamed("login", "partner"), "partner"
    ).selectExpr("login", "level + length AS level", "source")
