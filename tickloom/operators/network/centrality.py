"""Account centrality metrics: PageRank and k-core decomposition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import join_summary
from tickloom.operators.network.iteration import (
    symmetrize_links,
    min_level_per_login,
    count_partners,
    propagate,
)
from tickloom.sources.scratch import materialize, materialize_with_metric, release

# PageRank iterations between checkpoints to shared storage.
_STEPS_PER_WRITE = 4


def compute_page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each login's degree (`partners`) and PageRank `score` after `iterations` steps."""
    checkpoint, num_logins = materialize_with_metric(
        count_partners(links), "partners", F.count("*")
    )
    neighbours = symmetrize_links(links)
    # Scores average 1 while iterating, and are normalized to sum to 1 at the end.
    scores = checkpoint.withColumn("score", F.lit(1.0))
    for iteration in range(iterations):
        if iteration and iteration % _STEPS_PER_WRITE == 0:
            scores = materialize(scores, "scores")
            release(checkpoint)
            checkpoint = scores
        contributions = scores.selectExpr(
            "login AS partner", "score / partners AS share"
        )
        scores = (
            join_summary(neighbours, contributions, ["partner"], "inner")
            .groupBy("login")
            .agg(
                F.count("*").alias("partners"),
                F.expr(f"1 - {damping}D + {damping}D * sum(share) AS score"),
            )
        )
    return scores.withColumn("score", F.col("score") / num_logins)


def core_numbers(links: DataFrame) -> DataFrame:
    """Return each login's `partners` and `core_number`, the largest k whose k-core contains it.

    Each estimate starts at the login's degree and is repeatedly lowered to the largest k such that
    k neighbours have an estimate of at least k. This converges to the core number (Montresor et
    al., 2013). Neighbours are pre-aggregated by estimate to keep a hub's window partition small.
    Logins whose estimate reaches 1 cannot contribute to a higher core and are pruned.
    """
    degrees = count_partners(links)
    initial_state = degrees.selectExpr("login", "partners AS level", "0L AS source")
    cores = propagate(links, initial_state, _update_core_estimates, spent="level = 1")
    return degrees.join(cores, "login").selectExpr(
        "login", "partners", "int(level) AS core_number"
    )


def _update_core_estimates(
    changed: DataFrame, known: DataFrame, routes: DataFrame
) -> DataFrame:
    """Recompute the core estimate of each login with a neighbour in `changed`."""
    active_routes = routes.join(
        changed.selectExpr("login AS partner"), "partner", "left_semi"
    )
    affected_routes = routes.join(
        active_routes.select("login").distinct(), "login", "left_semi"
    )
    neighbours = affected_routes.selectExpr("partner AS login").distinct()
    levels = min_level_per_login(
        known.join(neighbours, "login", "left_semi")
    ).selectExpr("login partner", "level")
    # A multi-hop route passes through degree-2 logins, so it supports at most a 2-core.
    support = F.expr("if(length > 1, least(level, 2), level) AS support")
    support_window = Window.partitionBy("login").orderBy(F.desc("support"))
    return (
        join_summary(affected_routes, levels, ["partner"], "inner")
        .groupBy("login", support)
        .count()
        .withColumn("at_least", F.sum("count").over(support_window))
        .groupBy("login")
        .agg(F.expr("max(least(support, at_least)) AS level"), F.expr("0L AS source"))
    )
