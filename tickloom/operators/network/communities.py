"""Split large rings into dense communities small enough for one analyst to review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import join_summary, suffix_columns
from tickloom.operators.network.iteration import symmetrize_links
from tickloom.operators.network.rings import ring_roots
from tickloom.operators.network.triangles import link_weights
from tickloom.sources.scratch import materialize, materialize_with_metric, release

MAX_COMMUNITY_SIZE = 25


def communities(links: DataFrame, max_size: int = MAX_COMMUNITY_SIZE) -> DataFrame:
    """Assign each linked login to a connected community of at most `max_size` logins.

    A ring within the size limit is one community. In larger rings each login starts as a singleton,
    and adjacent communities merge greedily until no merge within the limit would increase the
    ring's modularity. Links are weighted by common neighbours, so bridges merge last. A login
    linked only to a full community, such as a large hub's, remains a singleton.

    The columns are `login, ring_id, community_id` (its smallest login), `community_size`,
    `community_links`, and the login's total and internal degree (`partners`, `partners_inside`).
    For a singleton, `hangs_on` is the community to review it with: the multi-login community
    containing the most of its neighbours. It is null for all other logins.
    """
    neighbours = symmetrize_links(
        materialize(link_weights(links), "link-weights"), "weight"
    )
    members = materialize(
        _initialize_communities(links, neighbours, max_size), "communities"
    )
    while True:
        large_ring_members = members.filter(f"ring_size > {max_size}")
        proposals, num_proposals = materialize_with_metric(
            _propose_merges(neighbours, large_ring_members, max_size),
            "merges",
            F.count("*"),
        )
        if num_proposals == 0:
            return _with_hosts(
                materialize(_summarize_communities(links, members), "communities"),
                links,
            )
        merged = members.join(
            _resolve_merge_conflicts(proposals, max_size), "community", "left"
        )
        merged = merged.withColumn("community", F.coalesce("target", "community")).drop(
            "target"
        )
        previous_members = members
        members = materialize(merged, "communities")
        release(previous_members, proposals)


def _initialize_communities(
    links: DataFrame, neighbours: DataFrame, max_size: int
) -> DataFrame:
    """Return each login's initial `community`, weighted degree (`volume`) and ring totals."""
    logins = (
        neighbours.groupBy("login")
        .agg(F.count("*").alias("partners"), F.sum("weight").alias("volume"))
        .join(ring_roots(links).drop("parity"), "login")
    )
    ring_totals = logins.groupBy("root").agg(
        F.min("login").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("volume").alias("ring_volume"),
    )
    community = F.expr(f"if(ring_size <= {max_size}, ring_id, login)")
    return join_summary(logins, ring_totals, ["root"], "inner").withColumn(
        "community", community
    )


def _propose_merges(
    neighbours: DataFrame, members: DataFrame, max_size: int
) -> DataFrame:
    """Find each community's merge with the highest modularity gain, subject to `max_size`."""
    community_window = Window.partitionBy("community")
    member_stats = members.select(
        "login",
        "community",
        "ring_volume",
        F.count("*").over(community_window).alias("size"),
        F.sum("volume").over(community_window).alias("volume"),
    )
    links = neighbours.toDF("login1", "login2", "weight")
    for suffix in "12":
        links = join_summary(
            links, suffix_columns(member_stats, suffix, []), [f"login{suffix}"], "inner"
        )
    gain = "weight - double(volume1) * volume2 / ring_volume1"
    # Both sides must break ties identically. Hashing stops a chain of ties from resolving serially.
    pair_key = "least(community1, community2), greatest(community1, community2)"
    return (
        links.filter(f"community1 != community2 AND size1 + size2 <= {max_size}")
        .groupBy(
            "community1",
            "community2",
            "size1",
            "size2",
            "volume1",
            "volume2",
            "ring_volume1",
        )
        .agg(F.sum("weight").alias("weight"))
        .filter(f"{gain} > 0")
        .withColumn(
            "merit", F.expr(f"struct({gain}, xxhash64({pair_key}), {pair_key})")
        )
        .groupBy(F.col("community1").alias("community"), F.col("size1").alias("size"))
        .agg(
            F.expr(
                "max(struct(merit, community2 AS target, size2 AS target_size)) AS best"
            )
        )
        .select("community", "size", "best.*")
    )


def _resolve_merge_conflicts(proposals: DataFrame, max_size: int) -> DataFrame:
    """Select merge proposals that can be applied simultaneously, as `community, target`.

    A community moves if no proposal targets it, or if it has the larger ID in a mutual proposal,
    so targets never move. Each target accepts proposals by descending `merit`, up to `max_size`.
    """
    incoming = proposals.selectExpr("target AS community", "community AS target")
    untargeted = proposals.join(
        incoming.select("community").distinct(), "community", "left_anti"
    )
    mutual = proposals.join(incoming, ["community", "target"], "left_semi").filter(
        "community > target"
    )
    target_window = Window.partitionBy("target").orderBy(F.desc("merit"))
    return (
        untargeted.unionByName(mutual)
        .withColumn("place", F.row_number().over(target_window))
        .filter(f"place < {max_size}")
        .withColumn("joining", F.sum("size").over(target_window))
        .filter(f"target_size + joining <= {max_size}")
        .select("community", "target")
    )


def _summarize_communities(links: DataFrame, members: DataFrame) -> DataFrame:
    assignments = members.select("login", "community")
    internal_degrees = (
        symmetrize_links(links)
        .join(assignments, "login")
        .join(assignments.toDF("partner", "community"), ["partner", "community"])
        .groupBy("login")
        .agg(F.count("*").alias("partners_inside"))
    )
    community_window = Window.partitionBy("community")
    return (
        members.join(internal_degrees, "login", "left")
        .fillna(0, ["partners_inside"])
        .select(
            "login",
            "ring_id",
            F.min("login").over(community_window).alias("community_id"),
            F.count("*").over(community_window).alias("community_size"),
            (F.sum("partners_inside").over(community_window) / 2)
            .cast("bigint")
            .alias("community_links"),
            "partners",
            "partners_inside",
        )
    )


def _with_hosts(members: DataFrame, links: DataFrame) -> DataFrame:
    partner_communities = members.selectExpr(
        "login AS partner", "community_id AS host", "community_size"
    )
    hosts = (
        symmetrize_links(links)
        .join(members.filter("community_size = 1"), "login", "left_semi")
        .join(partner_communities, "partner")
        .groupBy("login", "host", "community_size")
        .count()
        .groupBy("login")
        .agg(F.expr("min(struct(community_size = 1, -count, host)).host AS hangs_on"))
    )
    return members.join(hosts, "login", "left")
