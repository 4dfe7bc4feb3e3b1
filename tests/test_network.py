"""Compare graph algorithms with plain Python on stars, chains, cycles, cliques and random edges."""

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random
from unittest import mock

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.rows import frame
from tickloom.operators.network import (
    centrality,
    communities,
    distances,
    iteration,
    rings,
    triangles,
)
from tickloom.plans.accounts import account_communities
from tickloom.plans.accounts_sql import ACCOUNT_PAIRS_REPORT
from tickloom.sources.scratch import CHECKPOINT_DIR_KEY, materialize


class ReferenceGraph:
    def __init__(self, links):
        self.links = sorted(
            {(min(link), max(link)) for link in links if link[0] != link[1]}
        )
        self.partners = defaultdict(set)
        for a, b in self.links:
            self.partners[a].add(b)
            self.partners[b].add(a)

    def frame(self, spark):
        return materialize(
            frame(spark, self.links, "login1 long, login2 long"), "links"
        )

    def hops_from(self, start: int) -> dict[int, int]:
        hops, queue = {start: 0}, [start]
        for login in queue:
            for neighbor in self.partners[login] - hops.keys():
                hops[neighbor] = hops[login] + 1
                queue.append(neighbor)
        return hops

    def rings(self) -> dict[int, dict[int, int]]:
        """Map each connected component's smallest login to the hop counts from that login."""
        components = {}
        for login in sorted(self.partners):
            if not any(login in ring for ring in components.values()):
                components[login] = self.hops_from(login)
        return components

    def core_numbers(self) -> dict[int, int]:
        remaining, cores, k = set(self.partners), {}, 0
        while remaining:
            min_degree_node = min(
                remaining, key=lambda login: len(self.partners[login] & remaining)
            )
            cores[min_degree_node] = k = max(
                k, len(self.partners[min_degree_node] & remaining)
            )
            remaining.remove(min_degree_node)
        return cores


@pytest.fixture(scope="module")
def graph() -> ReferenceGraph:
    rng = Random(4)
    unused_logins = iter(rng.sample(range(-(2**40), 2**40), 2000))

    def take_logins(count: int) -> list[int]:
        return [next(unused_logins) for _ in range(count)]

    def make_cycle(nodes: list[int]) -> list[tuple]:
        return list(pairwise([*nodes, nodes[0]]))

    hub, fork, *spokes = take_logins(41)
    clique = take_logins(6)
    other_clique = take_logins(4)
    mesh = take_logins(50)
    return ReferenceGraph(
        [
            *((hub, spoke) for spoke in spokes),
            *pairwise(take_logins(500)),
            *pairwise(sorted(take_logins(300))),
            *make_cycle([spokes[0], *take_logins(70)]),
            *make_cycle(take_logins(12))
            + make_cycle(take_logins(13))
            + make_cycle(take_logins(3)),
            *combinations(clique, 2),
            *combinations(other_clique, 2),
            *pairwise([clique[0], *take_logins(60), other_clique[0]]),
            *pairwise([clique[1], *take_logins(40), fork, *take_logins(30)]),
            *pairwise([fork, *take_logins(20)]),
            *(rng.sample(mesh, 2) for _ in range(110)),
            (2**63 - 1, -(2**63)),
        ]
    )


def test_rings_match_connected_components(spark, graph):
    expected = [
        (
            login,
            ring_id,
            len(ring),
            sum(len(graph.partners[member]) for member in ring) // 2,
        )
        for ring_id, ring in graph.rings().items()
        for login in ring
    ]
    assert_rows_equal(rings.rings(graph.frame(spark)), expected)


def test_bipartition_matches_reference(spark, graph):
    expected = []
    for ring_id, hops in graph.rings().items():
        is_bipartite = all(hops[a] != hops[b] for a, b in graph.links if a in hops)
        for login, distance in hops.items():
            expected.append(
                (login, ring_id, is_bipartite, distance % 2 if is_bipartite else None)
            )
    assert_rows_equal(rings.bipartition_rings(graph.frame(spark)), expected)


def test_page_rank_matches_reference(spark, graph):
    neighbors = graph.partners
    node_count = len(graph.partners)
    scores = dict.fromkeys(neighbors, 1 / node_count)
    for _ in range(20):
        scores = {
            login: 0.15 / node_count
            + 0.85 * sum(scores[n] / len(neighbors[n]) for n in neighbors[login])
            for login in neighbors
        }
    expected = [
        (login, len(neighbors[login]), score) for login, score in scores.items()
    ]
    assert_rows_equal(centrality.compute_page_rank(graph.frame(spark)), expected)


def test_core_numbers_match_reference(spark, graph):
    expected = [
        (login, len(graph.partners[login]), k)
        for login, k in graph.core_numbers().items()
    ]
    assert_rows_equal(centrality.core_numbers(graph.frame(spark)), expected)


def test_chain_with_leaves_converges_quickly_and_keeps_one_checkpoint(
    spark, tmp_path, configure
):
    chain = ReferenceGraph(
        [*pairwise(range(300)), *((login, -login - 1) for login in range(300))]
    )
    links_df = chain.frame(spark)
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({CHECKPOINT_DIR_KEY: str(tmp_path)})
    with mock.patch.object(
        iteration, "_improvements", wraps=iteration._improvements
    ) as step_spy:
        assert_rows_equal(
            centrality.core_numbers(links_df).select("core_number"), [(1,)] * 600
        )
    assert step_spy.call_count < 2 * iteration.STEPS_PER_FOLD
    assert len(list(tmp_path.glob("*/*"))) == 1


def test_triangle_counts_and_clustering_coefficients_match_reference(spark, graph):
    expected = []
    for login, neighbors in graph.partners.items():
        is_closed = [b in graph.partners[a] for a, b in combinations(neighbors, 2)]
        coefficient = sum(is_closed) / len(is_closed) if is_closed else None
        expected.append((login, len(neighbors), sum(is_closed), coefficient))
    assert_rows_equal(triangles.clustering(graph.frame(spark)), expected)


@pytest.mark.parametrize("count", [14, 120])
def test_hops_to_nearest_origin_match_reference(spark, graph, count):
    origins = Random(5).sample(sorted(graph.partners), count)
    hops_by_origin = {origin: graph.hops_from(origin) for origin in origins}
    expected = [
        (
            login,
            *min(
                ((h[login], o) for o, h in hops_by_origin.items() if login in h),
                default=(None, None),
            ),
        )
        for login in graph.partners
    ]
    origins_df = frame(spark, [(origin,) for origin in [*origins, 0]], "login long")
    assert_rows_equal(
        distances.compute_hops_to_origins(graph.frame(spark), origins_df), expected
    )


def test_communities_recover_planted_groups(spark):
    rng = Random(6)
    groups = [list(range(start, start + 9)) for start in range(0, 90, 9)]
    internal_links = [
        link
        for group in groups
        for link in combinations(group, 2)
        if rng.random() < 0.8
    ]
    bridges = [(rng.choice(a), rng.choice(b)) for a, b in pairwise(groups)]
    actual_df = communities.communities(
        ReferenceGraph(internal_links + bridges).frame(spark)
    )
    assert_rows_equal(
        actual_df.select("login", "ring_id", "community_id"),
        [(login, 0, group[0]) for group in groups for login in group],
    )


def assert_valid_communities(actual_df, graph: ReferenceGraph, max_size: int) -> None:
    members = defaultdict(set)
    rows = collect_sorted_rows(actual_df)
    for login, _, community_id, *_ in rows:
        members[community_id].add(login)
    assert [row[0] for row in rows] == sorted(graph.partners)
    all_rings = graph.rings()
    for (
        login,
        ring_id,
        community_id,
        size,
        link_count,
        degree,
        internal_degree,
        adjacent_id,
    ) in rows:
        community, ring = members[community_id], all_rings[ring_id]
        subgraph = ReferenceGraph(
            link for link in graph.links if community.issuperset(link)
        )
        assert (community_id, size, link_count) == (
            min(community),
            len(community),
            len(subgraph.links),
        )
        assert degree == len(graph.partners[login])
        assert internal_degree == len(subgraph.partners[login])
        assert subgraph.hops_from(login).keys() == community <= ring.keys()
        assert (
            graph.partners[login] & members[adjacent_id]
            if size == 1
            else adjacent_id is None
        )
        assert size <= max_size and (size == len(ring) or len(ring) > max_size)


def test_communities_are_connected_and_within_max_size(spark, graph):
    assert_valid_communities(
        communities.communities(graph.frame(spark), max_size=12), graph, 12
    )


def test_communities_of_reported_pairs_are_valid(spark, large_dir):
    reported_graph = ReferenceGraph(
        collect_sorted_rows(run_sql(large_dir, ACCOUNT_PAIRS_REPORT))
    )
    assert_valid_communities(account_communities(spark, large_dir), reported_graph, 25)
