"""Triangle enumeration and derived metrics for the account graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import suffix_columns
from tickloom.operators.network.iteration import symmetrize_links, count_partners
from tickloom.session import get_shuffle_partition_count
from tickloom.sources.scratch import materialize


def triangles(links: DataFrame) -> DataFrame:
    """List each triangle once, as a link from `low` to `middle` with its third vertex in `highs`.

    Links are oriented towards the higher-degree endpoint. This bounds every out-degree, even a
    hub's, by sqrt(2 * links), so triangles are found by intersecting two short adjacency lists.
    """
    degrees = materialize(count_partners(links), "partners")
    adjacency = materialize(
        links.join(suffix_columns(degrees, "1", []), "login1")
        .join(suffix_columns(degrees, "2", []), "login2")
        .selectExpr(
            "if(partners1 <= partners2, login1, login2) AS low",
            "if(partners1 <= partners2, login2, login1) AS high",
        )
        .groupBy("low")
        .agg(F.collect_list("high").alias("above")),
        "upward-links",
    )
    # The lists are small but expensive to process, so input size must not determine parallelism.
    return (
        adjacency.repartition(get_shuffle_partition_count(links.sparkSession), "low")
        .selectExpr("low", "above", "explode(above) AS middle")
        .join(adjacency.toDF("middle", "above_middle"), "middle")
        .selectExpr("low", "middle", "array_intersect(above, above_middle) AS highs")
    )


def clustering(links: DataFrame) -> DataFrame:
    """Return each login's degree (`partners`), `triangles` count and `clustering` coefficient."""
    triangle_counts = (
        triangles(links)
        .selectExpr(
            "size(highs) AS closed", "concat(array(low, middle), highs) AS corners"
        )
        .selectExpr("closed", "posexplode(corners) AS (place, login)")
        .selectExpr("login", "0 AS partners", "if(place < 2, closed, 1) AS triangles")
    )
    return (
        symmetrize_links(links)
        .selectExpr("login", "1 AS partners", "0 AS triangles")
        .unionByName(triangle_counts)
        .groupBy("login")
        .agg(F.sum("partners").alias("partners"), F.sum("triangles").alias("triangles"))
        .withColumn(
            "clustering", F.expr("try_divide(triangles, partners * (partners - 1) / 2)")
        )
    )


def link_weights(links: DataFrame) -> DataFrame:
    """Return each link with a `weight` of 1 plus its endpoints' number of common neighbours."""
    triangle_links = (
        triangles(links)
        .selectExpr("low", "middle", "explode(highs) AS high")
        .selectExpr("stack(3, low, middle, low, high, middle, high) AS (one, other)")
        .selectExpr("least(one, other) AS login1", "greatest(one, other) AS login2")
    )
    return (
        links.unionByName(triangle_links)
        .groupBy("login1", "login2")
        .agg(F.count("*").alias("weight"))
    )
