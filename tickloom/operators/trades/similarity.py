"""Find accounts with near-duplicate trading histories.

A login's footprint is its set of (symbol, side, time bucket). A self-join on shared elements would
compare all logins that traded the same news event. Instead, locality-sensitive hashing (LSH)
generates candidate pairs, and exact Jaccard similarity is computed only for those.

Many logins sharing a few news trades can still collide in one hash cell. Such a skewed cell is
split by the prefix filter (Xiao et al., 2008), which adds no false negatives: with elements ordered
rarest first, two similar footprints must share one early enough that both have sufficient elements
left to reach the required overlap.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.joins import join_summary, expand_cell_pairs, suffix_columns
from tickloom.operators.trades.openings import (
    IS_BUY_OR_SELL,
    filter_pairable,
    with_time_bucket,
)
from tickloom.rules import BUCKET_SECONDS
from tickloom.sources.scratch import materialize

_ELEMENT = ["time_bucket", "symbol", "action"]

# Number of distinct elements that two logins must share to collide in one LSH band.
_PICKS = 3

# Up to this size, pairing all logins of a hash cell costs less than splitting it.
SMALL_CELL = 8


def find_similar_logins(
    openings: DataFrame,
    min_jaccard: float = 0.5,
    min_shared: int = 5,
    miss_rate: float = 0.02,
    seconds: float = BUCKET_SECONDS,
) -> DataFrame:
    """Return similar pairs (`login1 < login2`) with their exact `shared` count and `jaccard` score.

    Every returned pair meets both thresholds. The false negative rate is about `miss_rate` for
    pairs exactly at both thresholds, and far lower for larger or more similar footprints.
    """
    bucketed_openings = with_time_bucket(
        filter_pairable(openings).filter(IS_BUY_OR_SELL), seconds
    )
    footprints = materialize(
        bucketed_openings.select("login", *_ELEMENT).distinct(), "footprints"
    )
    num_bins = min(_PICKS, min_shared)
    num_bands = _compute_num_bands(
        num_bins, min_shared, min_shared / min_jaccard, miss_rate
    )
    signatures = _compute_minhash_signatures(
        footprints, num_bands, num_bins, min_shared
    )
    candidates = materialize(
        _find_candidate_pairs(signatures, footprints, min_jaccard, min_shared),
        "similar-candidates",
    )
    return (
        candidates.join(footprints.withColumnRenamed("login", "login1"), "login1")
        .join(footprints.withColumnRenamed("login", "login2"), ["login2", *_ELEMENT])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .selectExpr(
            "least(login1, login2) AS login1",
            "greatest(login1, login2) AS login2",
            "shared",
            "shared / (elements1 + elements2 - shared) AS jaccard",
        )
        .filter(f"shared >= {min_shared} AND jaccard >= {min_jaccard}D")
    )


def _compute_num_bands(
    num_bins: int, intersection_size: int, union_size: float, miss_rate: float
) -> int:
    """Return the number of LSH bands needed to achieve `miss_rate`.

    Two footprints collide in a band if no bin is empty and each bin's minimum element is shared.
    """
    nonempty_prob = sum(
        (-1) ** i * math.comb(num_bins, i) * (1 - i / num_bins) ** union_size
        for i in range(num_bins)
    )
    collision_prob = nonempty_prob * math.prod(
        (intersection_size - i) / (union_size - i) for i in range(num_bins)
    )
    return math.ceil(math.log(miss_rate) / math.log(max(1 - collision_prob, miss_rate)))


def _compute_minhash_signatures(
    footprints: DataFrame, num_bands: int, num_bins: int, min_elements: int
) -> DataFrame:
    """Compute one hash `cell` per login and band using one-permutation MinHash.

    Each band hashes the elements once, splits them into `num_bins` bins and keeps each bin's minimum.
    Minima are partially aggregated before the shuffle, so a large footprint is never collected.
    """
    hashed = footprints.withColumn("element", F.xxhash64(*_ELEMENT)).selectExpr(
        "login",
        *(f"xxhash64(element, {band}) AS hash{band}" for band in range(num_bands)),
    )
    cell_exprs = (
        " ^ ".join(
            f"min(if(pmod(hash{band}, {num_bins}) = {bin_index}, hash{band}, NULL))"
            for bin_index in range(num_bins)
        )
        for band in range(num_bands)
    )
    per_login = hashed.groupBy("login").agg(
        F.count("*").alias("elements"),
        F.expr(f"array({', '.join(cell_exprs)}) AS cells"),
    )
    signatures = materialize(
        per_login.filter(f"elements >= {min_elements}"), "signatures"
    )
    return signatures.selectExpr("explode(cells) AS cell", "login", "elements").dropna()


def _find_candidate_pairs(
    signatures: DataFrame, footprints: DataFrame, min_jaccard: float, min_shared: int
) -> DataFrame:
    """Return distinct pairs that collide in a band and pass the size filter, smaller set first."""
    cells = materialize(
        signatures.groupBy("cell").count().filter("count > 1"), "hash-cells"
    )
    small_cells = cells.filter(f"count <= {SMALL_CELL}").selectExpr(
        "cell AS cell1", "cell AS cell2", "count AS size1", "count AS size2"
    )
    skewed_signatures = signatures.join(
        cells.filter(f"count > {SMALL_CELL}"), "cell", "left_semi"
    )
    prefixes = _build_prefix_index(
        footprints.join(skewed_signatures, "login", "left_semi"),
        min_jaccard,
        min_shared,
    )
    pair_cols = ["login1", "login2", "elements1", "elements2"]
    return (
        expand_cell_pairs(signatures, small_cells, [])
        .select(*pair_cols)
        .union(_apply_prefix_filter(skewed_signatures, prefixes).select(*pair_cols))
        .filter("elements1 < elements2 OR (elements1 = elements2 AND login1 < login2)")
        .filter(f"elements1 / elements2 >= {min_jaccard}D")
        .distinct()
    )


def _build_prefix_index(
    footprints: DataFrame, min_jaccard: float, min_shared: int
) -> DataFrame:
    """Return each `login, element` that could be the rarest element shared with a similar login.

    `room` is the maximum footprint size that the other login could then have. Equally frequent
    elements share a rank, which keeps the window partition small even for a large footprint.
    """
    hashed = footprints.select("login", F.xxhash64(*_ELEMENT).alias("element"))
    frequencies = hashed.groupBy("element").agg(F.count("*").alias("holders"))
    elements_with_freq = materialize(
        join_summary(hashed, frequencies, ["element"], "inner"), "rated-elements"
    )
    login_window = Window.partitionBy("login")
    prefix_bounds = (
        elements_with_freq.groupBy("login", "holders")
        .count()
        .withColumn(
            "rest", F.sum("count").over(login_window.orderBy(F.desc("holders")))
        )
        .withColumn("size", F.sum("count").over(login_window))
        .filter(f"rest >= {min_shared} AND rest / size >= {min_jaccard}D")
        .selectExpr(
            "login",
            "holders",
            f"floor(rest / {min_jaccard}D + 1e-6) + rest - size room",
        )
    )
    return join_summary(
        elements_with_freq, prefix_bounds, ["login", "holders"], "inner"
    ).drop("holders")


def _apply_prefix_filter(
    skewed_signatures: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Pair logins in one hash cell that share a prefix element and may have compatible sizes."""
    join_keys = ["crowd", "element"]
    size_class = F.expr(
        "struct(floor(8 * ln(elements)) AS own, floor(8 * ln(room)) AS other)"
    )
    members = skewed_signatures.withColumnRenamed("cell", "crowd").join(
        prefixes, "login"
    )
    members = members.withColumn("cell", size_class)
    size_classes = members.groupBy(*join_keys, "cell").agg(
        F.count("*").alias("size"),
        F.min("elements").alias("least"),
        F.max("room").alias("most"),
    )
    compatible_classes = (
        suffix_columns(size_classes, "1", join_keys)
        .join(suffix_columns(size_classes, "2", join_keys), join_keys)
        .filter("least1 <= most2 AND least2 <= most1 AND (cell1 != cell2 OR size1 > 1)")
    )
    return expand_cell_pairs(members.drop("room"), compatible_classes, join_keys)
