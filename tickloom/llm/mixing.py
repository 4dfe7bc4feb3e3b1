"""Mix sources to target weights by entropy balancing, using built-in Spark functions.

Among all sampling rates that meet each source's target word count, entropy balancing
(Hainmueller, 2012) selects those with the lowest relative entropy to sampling every document once.
The rates are `min(max_copies, exp(tilt * size))`, with one exponential tilt per source. The tilts
are found by Newton's method on a convex dual whose gradient is the deviation from the targets.
As a result, long documents are dropped first when downsampling and repeated first when upsampling.

All state is stored in tables with one row per source, so the number of sources is not limited.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.columns import stash_columns, restore_columns, uniform, word_count
from tickloom.operators.joins import join_salted
from tickloom.operators.ordered import with_running_sums
from tickloom.sources.scratch import materialize, materialize_with_metric

# Broadcast threshold for the per-source table. Larger tables use a salted join.
BROADCAST_BYTES = 16 << 20

TOLERANCE = 1e-4
MAX_ITERATIONS = 100


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan with each source's `source_size`, `target`, `tilt` and rounding `cutoff`."""

    sources: DataFrame
    max_copies: int
    seed: int
    is_small: bool

    def apply(self, sizes_df: DataFrame) -> DataFrame:
        """Add `source_size, target, taken, rate, copies` to the rows the plan was fitted on.

        Existing columns with these names are overwritten.
        """
        rates_df = self.rated(stash_columns(sizes_df, "doc_id", "size", _source_key()))
        extra_copy = F.coalesce(
            F.col("priority") <= F.col("cutoff"), F.lit(False)
        ).cast("int")
        copies_df = rates_df.withColumn(
            "copies", F.floor("rate").cast("int") + extra_copy
        )
        result_df = copies_df.withColumn("taken", F.col("copies") * F.col("size"))
        return restore_columns(
            result_df, sizes_df, "source_size", "target", "taken", "rate", "copies"
        )

    def rated(self, df: DataFrame) -> DataFrame:
        """Add each row's sampling `rate` and `priority` for an extra copy (null for integer rates).

        The priority follows Pareto sampling (Rosén, 1997): it is below 0.5 with probability equal
        to the fractional part of the rate.
        """
        fraction = F.col("rate") % 1
        random_draw = uniform(F.lit(self.seed), "doc_id", "size")
        odds = random_draw * (1 - fraction)
        priority = F.when(fraction > 0, odds / (odds + fraction * (1 - random_draw)))
        return self.tilted(df, "doc_id").withColumn("priority", priority)

    def tilted(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Join `df` to the per-source table on `source_key` and compute `rate` from `size`."""
        if self.is_small:
            joined_df = df.join(F.broadcast(self.sources), "source_key")
        else:
            joined_df = join_salted(df, self.sources, ["source_key"], spread_by)
        return joined_df.withColumn(
            "rate", F.expr(f"least({self.max_copies}D, exp(tilt * size))")
        )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `source` and `size` (word count, 0 for null text)."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )


def assign_cyclic_weights(
    sizes_df: DataFrame, weight_cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return `source, weight`, assigning weights round-robin in code point order, nulls last."""
    order = F.asc_nulls_last("source")
    sources = materialize(
        sizes_df.select("source")
        .distinct()
        .repartitionByRange(order)
        .select(
            "source", F.spark_partition_id().alias("section"), F.lit(1).alias("one")
        ),
        "source-names",
    )
    cycle_idx = ((F.col("rank") - 1) % len(weight_cycle)).cast("int")
    weight = F.array(*(F.lit(float(value)) for value in weight_cycle))[cycle_idx]
    return with_running_sums(sources, [], [order], {"rank": "one"}).select(
        "source", weight.alias("weight")
    )


def fit_mix(
    sizes_df: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Fit a plan for how many copies to sample of each row from `compute_document_sizes`.

    `weights` has columns `source, weight`. A budget of `share` times the total word count is
    allocated to sources by weight. Each target is capped at `max_copies` times the source's size,
    and the excess is redistributed to the other sources by weight. A source's sampled word count
    differs from its target by at most half a document, including that document's duplicates.

    Null is treated as a regular source. Sources without a positive weight get no words. Documents
    with no words are unaffected by targets and sampled once. Duplicate rows are counted separately
    and get the same number of copies. The result depends on `seed` but not on partitioning.
    """
    keyed_df = sizes_df.select("doc_id", "size", _source_key())
    histogram_df = materialize(
        keyed_df.groupBy("source_key", "size").count(), "size-histogram"
    )
    source_weights_df = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources, table_bytes = materialize_with_metric(
        histogram_df.groupBy("source_key")
        .agg(
            F.expr("sum(count * size) AS source_size"),
            F.expr("ceil(sqrt(sum(count))) AS bins"),
        )
        .join(source_weights_df, "source_key", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0))),
        "sources",
        F.expr("coalesce(sum(octet_length(source_key) + 100), 0)"),
    )
    targets_df = _with_targets(sources, share, max_copies)
    plan = _balance_mix(
        MixPlan(targets_df, max_copies, seed, table_bytes <= BROADCAST_BYTES),
        histogram_df,
    )
    with_cutoffs_df = plan.sources.join(
        _compute_cutoffs(plan.rated(keyed_df)), "source_key", "left"
    )
    return replace(plan, sources=materialize(with_cutoffs_df, "mix"))


def resample_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `docs` unchanged, repeated as many times as `plan` specifies."""
    sizes_df = stash_columns(docs, "doc_id", "source", word_count("text").alias("size"))
    copy_col = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return restore_columns(plan.apply(sizes_df).withColumn("copy", copy_col), docs)


def _source_key() -> Column:
    """Build a non-null join key from `source`."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias(
        "source_key"
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling, redistributing the excess from capped sources by weight."""
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(weight * level, capacity)).drop(
                "weight"
            )
        level = next_level


def _balance_mix(plan: MixPlan, histogram_df: DataFrame) -> MixPlan:
    """Solve for each source's tilt using Newton's method on the dual.

    The Hessian is diagonal because sources share no documents, and each step is one aggregation.
    The `max_copies` cap makes the gradient non-smooth, so each tilt is bracketed, with a fallback
    to bisection when a Newton step would leave the bracket.
    """
    constant_cols = plan.sources.columns
    max_tilt = math.log(plan.max_copies) + 1
    state_df = plan.sources.selectExpr(
        "*",
        f"""CASE WHEN target = 0 THEN -1000D
                 WHEN target >= {plan.max_copies} * source_size THEN {max_tilt}D
                 ELSE 0D END AS tilt""",
        "least(0D, ln(try_divide(target, source_size))) - 1 AS low",
        f"{max_tilt}D AS high",
    )
    for _ in range(MAX_ITERATIONS):
        derivatives_df = (
            replace(plan, sources=state_df)
            .tilted(histogram_df, "size")
            .groupBy(*constant_cols, "tilt", "low", "high")
            .agg(
                _exact_sum("count * size * rate").alias("expected"),
                _exact_sum(
                    f"if(rate < {plan.max_copies}, count * rate * size * size, 0)"
                ).alias("curvature"),
            )
            .withColumns(
                {
                    "settled": F.expr(
                        f"abs(expected - target) <= {TOLERANCE} * (target + 1)"
                    ),
                    "newton": F.expr("tilt - try_divide(expected - target, curvature)"),
                    "low": F.expr("if(expected < target, tilt, low)"),
                    "high": F.expr("if(expected > target, tilt, high)"),
                }
            )
        )
        next_tilt_expr = """CASE WHEN settled THEN tilt
                          WHEN newton > low AND newton < high THEN newton
                          ELSE (low + high) / 2 END AS tilt"""
        state_df, num_unconverged = materialize_with_metric(
            derivatives_df.selectExpr(
                *constant_cols, next_tilt_expr, "low", "high", "settled"
            ),
            "tilts",
            F.expr("count_if(NOT settled)"),
        )
        if not num_unconverged:
            return replace(plan, sources=state_df.select(*constant_cols, "tilt"))
    raise ArithmeticError(f"{num_unconverged} sources did not reach their targets")


def _exact_sum(sql_expr: str) -> Column:
    """Sum using decimal arithmetic so the result doesn't depend on row order."""
    return F.expr(f"double(sum(CAST({sql_expr} AS DECIMAL(38, 9))))")


def _compute_cutoffs(rates_df: DataFrame) -> DataFrame:
    """Compute the priority cutoff for extra copies that brings each source closest to its target.

    A source with n documents is split into sqrt(n) priority bins. Whole bins are selected from
    their totals, so only the boundary bin, where the target is reached, needs sorting.
    """
    binned_df = rates_df.withColumn("bin", F.floor(F.col("priority") * F.col("bins")))
    source_window = Window.partitionBy("source_key")
    shortfall = F.col("target") - F.sum("certain").over(source_window)
    preceding_size = F.sum("optional").over(source_window.orderBy("bin")) - F.col(
        "optional"
    )
    bins_df = materialize(
        binned_df.groupBy("source_key", "target", "bin")
        .agg(
            F.expr("sum(floor(rate) * size) AS certain"),
            F.expr("sum(if(bin IS NULL, 0, size)) AS optional"),
            F.max("priority").alias("priority"),
        )
        .withColumn("room", shortfall - preceding_size)
        .filter("bin IS NOT NULL AND room > 0"),
        "priority-bins",
    )
    boundary_bins_df = bins_df.filter("room < optional").select(
        "source_key", "bin", "room"
    )
    midpoint = F.sum("size").over(source_window.orderBy("priority")) - F.col("size") / 2
    boundary_selected_df = (
        binned_df.join(boundary_bins_df, ["source_key", "bin"])
        .groupBy("source_key", "room", "priority")
        .agg(F.sum("size").alias("size"))
        .withColumn("halfway", midpoint)
        .filter("halfway <= room")
    )
    return (
        bins_df.filter("room >= optional")
        .select("source_key", "priority")
        .union(boundary_selected_df.select("source_key", "priority"))
        .groupBy("source_key")
        .agg(F.max("priority").alias("cutoff"))
    )
