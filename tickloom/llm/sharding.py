"""Uniform random shuffling into exact-size shards using built-in Spark functions.

In a uniformly random permutation, the row counts sent from each input partition to each shard follow
a multivariate hypergeometric distribution (Gustedt, 2003). This communication matrix is sampled
first. Each partition then permutes its rows and distributes them according to its row of the matrix,
and each shard permutes the rows it receives. The rows are exchanged once. No step depends on their
values, so hot keys cannot cause skew.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.columns import stash_columns, let, restore_columns, uniform
from tickloom.session import get_shuffle_partition_count
from tickloom.sources.scratch import (
    checkpoint_dataframe,
    materialize,
    materialize_with_metric,
)

# Shards are split into random sections of about this many rows so tasks can permute them in parallel.
SECTION_ROWS = 50_000

# Broadcast threshold for the matrix. A larger one needs a shuffle join, which adds an exchange.
BROADCAST_BYTES = 256 << 20


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Randomly assign each row a zero-based `shard` and a contiguous, zero-based `slot` within it.

    Shard sizes differ by at most one row; the remainder goes to the lowest-numbered shards. Every row
    is assigned exactly once, including nulls and duplicates. Input columns named `shard` or `slot` are
    replaced. The result is deterministic for a given `seed`, input partitioning and row order.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1")
    checkpointed_df = checkpoint_dataframe(stash_columns(df)).withColumn(
        "partition", F.spark_partition_id()
    )
    boundaries_df, (n_partitions, total_rows) = materialize_with_metric(
        _compute_shard_boundaries(
            communication_matrix(
                checkpointed_df.groupBy("partition").count(), n_shards, seed
            )
        ),
        "communication-matrix",
        F.array(F.count("*"), F.sum(F.element_at("ends", -1))),
    )
    n_shuffle_partitions = get_shuffle_partition_count(df.sparkSession)
    n_sections = math.ceil(
        max(4 * n_shuffle_partitions, (total_rows or 0) / SECTION_ROWS) / n_shards
    )
    section = F.pmod(
        F.xxhash64(F.lit(seed), F.lit("section"), "partition", "rank"), n_sections
    )

    def assign_shard_and_section(ranked_df: DataFrame) -> DataFrame:
        return _with_shard(ranked_df, n_shards).withColumn("section", section)

    # A row's section depends only on its partition and rank, so sizing sections needs no input scan.
    ranks = F.explode(F.sequence(F.lit(0), F.element_at("ends", -1) - 1))
    section_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("section")
    ) - F.col("count")
    section_offsets_df = materialize(
        assign_shard_and_section(
            boundaries_df.repartition(n_shuffle_partitions, "partition").withColumn(
                "rank", ranks
            )
        )
        .groupBy("shard", "section")
        .count()
        .select("shard", "section", section_offset.alias("first_slot")),
        "section-slots",
    )
    section_window = Window.partitionBy("shard", "section").orderBy(
        F.xxhash64(F.lit(seed), F.lit("slot"), "partition", "rank"), "partition", "rank"
    )
    lookup_df = (
        F.broadcast(boundaries_df)
        if 8 * n_partitions * (n_shards + 8) <= BROADCAST_BYTES
        else boundaries_df
    )
    sharded_df = (
        assign_shard_and_section(
            _permute_within_partitions(checkpointed_df, seed).join(
                lookup_df, "partition"
            )
        )
        .withColumn("place", F.row_number().over(section_window) - 1)
        .join(section_offsets_df, ["shard", "section"])
        .withColumn("slot", F.col("first_slot") + F.col("place"))
    )
    return restore_columns(sharded_df, df, "shard", "slot")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = SECTION_ROWS
) -> None:
    """Write Parquet files of consecutive slots to a new directory, as `shard=<n>/block=<m>`.

    An input column named `block` is replaced.
    """
    (
        sharded_df.withColumn("block", F.expr(f"slot div {rows_per_file}"))
        .repartition("shard", "block")
        .sortWithinPartitions("shard", "block", "slot")
        .write.partitionBy("shard", "block")
        .parquet(path)
    )


def communication_matrix(
    partitions_df: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Sample the row `counts` sent to each shard, given each `partition` and its row `count`.

    The partition list is bisected recursively. At each split, the left half samples its rows without
    replacement from the shard slots allocated to both halves.
    """
    parts = F.col("parts")
    root_df, n_partitions = materialize_with_metric(
        partitions_df.agg(
            F.sort_array(F.collect_list(F.struct("partition", "count"))).alias("parts")
        ),
        "partition-sizes",
        F.max(F.size(parts)),
    )
    sizes_expr = f"transform(sequence(1, {n_shards}), shard -> (total + {n_shards} - shard) div {n_shards})"
    nodes_df = root_df.withColumn("total", _array_sum(parts["count"])).selectExpr(
        "parts", f"{sizes_expr} counts"
    )

    midpoint = F.shiftright(F.size(parts) + 1, 1)
    left = F.slice(parts, 1, midpoint)
    right = F.slice(parts, midpoint + 1, F.size(parts))
    rng_key = F.xxhash64(F.lit(seed), parts[0].partition, F.size(parts))
    children = let(
        _sample_multivariate_hypergeometric(
            F.col("counts"), _array_sum(left["count"]), rng_key
        ),
        lambda left_counts: F.array(
            F.struct(left.alias("parts"), left_counts.alias("counts")),
            F.struct(
                right.alias("parts"),
                F.zip_with(
                    "counts", left_counts, lambda total, left_count: total - left_count
                ).alias("counts"),
            ),
        ),
    )
    nodes_df = nodes_df.filter(F.size(parts) > 0)
    for level in range(1, max(n_partitions - 1, 0).bit_length() + 1):
        nodes_df = nodes_df.select(F.inline(children)).filter(F.size(parts) > 0)
        if level % 8 == 0:
            nodes_df = nodes_df.repartition(
                get_shuffle_partition_count(partitions_df.sparkSession),
                parts[0].partition,
            )
    return nodes_df.select(parts[0].partition.alias("partition"), "counts")


def sample_hypergeometric(
    successes: Column, population: Column, draws: Column, rng_key: Column
) -> Column:
    """Sample the number of successes among `draws` items drawn from `population` without replacement.

    `successes` is the number of successes in the population. Uses one pass of weighted reservoir
    sampling over the exact probabilities, each computed from the previous one. The pass covers more
    than nine standard deviations on each side; the remaining tail mass is below double precision.
    """
    p = successes / F.greatest(population, F.lit(1))
    finite_population_correction = (population - draws) / F.greatest(
        population - 1, F.lit(1)
    )
    margin = 9 * F.sqrt(draws * p * (1 - p) * finite_population_correction) + 30
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(draws * p - margin)
    )
    upper_bound = F.least(successes, draws, F.ceil(draws * p + margin))

    def make_state(weight: Column, total: Column, chosen: Column) -> Column:
        return F.struct(
            weight.alias("weight"), total.alias("total"), chosen.alias("chosen")
        )

    def update_reservoir(acc: Column, k: Column) -> Column:
        total = acc.total + acc.weight
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        chosen = F.when(uniform(rng_key, k) * total < acc.weight, k).otherwise(
            acc.chosen
        )
        return make_state(acc.weight * ratio, total, chosen)

    initial_state = make_state(F.lit(1.0), F.lit(0.0), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_reservoir
    ).chosen


def _sample_multivariate_hypergeometric(
    counts: Column, draws: Column, rng_key: Column
) -> Column:
    def make_state(
        samples: Column, population: Column, remaining_draws: Column
    ) -> Column:
        return F.struct(
            samples.alias("drawn"),
            population.alias("population"),
            remaining_draws.alias("left"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        category_key = F.xxhash64(rng_key, F.size(acc.drawn))
        return let(
            sample_hypergeometric(count, acc.population, acc.left, category_key),
            lambda n_drawn: make_state(
                F.array_append(acc.drawn, n_drawn),
                acc.population - count,
                acc.left - n_drawn,
            ),
        )

    initial_state = make_state(F.array().cast("array<long>"), _array_sum(counts), draws)
    return F.aggregate(counts, initial_state, sample_category).drawn


def _permute_within_partitions(checkpointed_df: DataFrame, seed: int) -> DataFrame:
    """Assign a zero-based `rank` in random order within each partition, without a shuffle."""
    row_id = F.monotonically_increasing_id()
    return (
        checkpointed_df.withColumn("ticket", F.xxhash64(F.lit(seed), row_id))
        .sortWithinPartitions("ticket")
        .withColumn("rank", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    )


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _compute_shard_boundaries(matrix_df: DataFrame) -> DataFrame:
    """Return the exclusive end rank of each shard's rows for each `partition`."""
    cumulative_window = Window.partitionBy("partition").orderBy("shard")
    return (
        matrix_df.select("partition", F.posexplode("counts").alias("shard", "count"))
        .withColumn("end", F.sum("count").over(cumulative_window))
        .groupBy("partition")
        .agg(F.sort_array(F.collect_list("end")).alias("ends"))
    )


def _with_shard(ranked_df: DataFrame, n_shards: int) -> DataFrame:
    """Assign `shard` by binary search for `rank` in `ends`, unrolled to allow Spark codegen."""
    ranked_df = ranked_df.withColumn("shard", F.lit(0))
    for bit in reversed(range((n_shards - 1).bit_length())):
        candidate = F.col("shard") + (1 << bit)
        is_past_boundary = F.get("ends", candidate - 1) <= F.col("rank")
        ranked_df = ranked_df.withColumn(
            "shard", F.when(is_past_boundary, candidate).otherwise(F.col("shard"))
        )
    return ranked_df.drop("ends")
