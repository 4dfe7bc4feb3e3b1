"""Graph analytics over `links`: distinct undirected account pairs with `login1 < login2`.

Every step is a join or an aggregation with a map-side combine, so no single task processes an
entire hub account or large ring. The algorithms scan `links` repeatedly; materialize it first.
"""
