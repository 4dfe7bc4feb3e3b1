"""Net profit transfers per account within each ring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import join_salted
from tickloom.operators.network.rings import rings
from tickloom.sources.scratch import materialize


def compute_net_flows(transfers: DataFrame) -> DataFrame:
    """Return each linked login's ring, inflow, outflow and share of the ring's net gains.

    `transfers` has one row per link: `login1, login2, transferred_cents` and the `receiver`, which
    is null if nothing was transferred. Individual pairs cannot reveal pass-through accounts. After
    netting, these have large inflows and outflows and a `net_cents` near 0, while the final
    beneficiary has a large `gain_share`. The share is null if no login in the ring has a net gain.
    """
    links = materialize(
        transfers.select("login1", "login2", "transferred_cents", "receiver"),
        "transfers",
    )
    balances = (
        links.withColumn("login", F.explode(F.array("login1", "login2")))
        .groupBy("login")
        .agg(
            F.expr("sum(if(receiver = login, transferred_cents, 0)) AS received_cents"),
            F.expr("sum(if(receiver != login, transferred_cents, 0)) AS paid_cents"),
        )
        .withColumn("net_cents", F.col("received_cents") - F.col("paid_cents"))
    )
    members = materialize(
        rings(links.select("login1", "login2"))
        .drop("ring_links")
        .join(balances, "login"),
        "ring-balances",
    )
    gain = F.greatest("net_cents", F.lit(0))
    ring_gains = members.groupBy("ring_id").agg(F.sum(gain).alias("ring_gain"))
    return join_salted(members, ring_gains, ["ring_id"], "login").select(
        *members.columns, F.try_divide(gain, "ring_gain").alias("gain_share")
    )
