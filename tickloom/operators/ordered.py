"""Running sums, ranks and medians over groups of any size.

A window function processes each group in a single task. These operators split groups into sections
that are processed in parallel, so the per-group task handles only one summary row per section.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Median histogram bins per factor of e; adjacent bins differ by about 0.4%.
_BINS_PER_LOG_UNIT = 256


def with_running_sums(
    df: DataFrame,
    keys: list[str],
    order_by: list[str | Column],
    sum_cols: dict[str, str],
) -> DataFrame:
    """Add a running total within `keys` for each `output: input` column pair in `sum_cols`.

    `df` must have a `section` column that is non-decreasing along `order_by`, and no ties in
    `order_by`. The result is partitioned by `keys` and `section`.
    """
    return _with_running_aggregate(
        F.sum, Window.currentRow, df, keys, order_by, sum_cols
    )


def with_preceding_max(
    df: DataFrame,
    keys: list[str],
    order_by: list[str | Column],
    max_cols: dict[str, str],
) -> DataFrame:
    """Like `with_running_sums`, but add the maximum of preceding rows (null for the first row)."""
    return _with_running_aggregate(F.max, -1, df, keys, order_by, max_cols)


def with_rank(
    df: DataFrame, order_by: list[str], output_col: str, section_width: float
) -> DataFrame:
    """Rank all rows by the non-null `order_by` columns, descending, leaving gaps after ties.

    Tied rows share a rank. `section_width` is the range of first-column values ranked by one task.
    """
    value_counts = (
        df.groupBy(*order_by)
        .agg(F.count("*").alias("tied"))
        .withColumn("section", F.expr(f"floor(-{order_by[0]} / {section_width}D)"))
    )
    ranks = with_running_sums(
        value_counts, [], [F.desc(column) for column in order_by], {"reached": "tied"}
    )
    ranked = df.join(
        ranks.selectExpr(*order_by, f"reached - tied + 1 AS {output_col}"), order_by
    )
    return ranked.select(*df.columns, output_col)


def compute_exact_medians(
    df: DataFrame, keys: list[str], value_col: str, output_col: str, weight: str = "1"
) -> DataFrame:
    """Compute the exact median of `value_col` per non-null `keys`.

    Spark's built-in `median` holds every distinct value of a group in one task's memory. Instead, a
    logarithmic histogram locates the bins containing the middle ranks, and only those are sorted.
    `weight` is each row's frequency weight. For an even count, the middle two values are averaged.
    """
    binned = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, F.expr(f"double({value_col}) AS value"))
        .agg(F.expr(f"sum({weight}) AS weight"))
        .selectExpr(
            "*",
            f"floor(signum(value) * log1p(abs(value)) * {_BINS_PER_LOG_UNIT}) AS bin",
        )
    )
    running_window = Window.partitionBy(*keys).orderBy("bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contains_median = "2 * (reached - weight) <= total AND total <= 2 * reached"
    median_bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "reached": F.sum("weight").over(running_window),
                "total": F.sum("weight").over(full_window),
            }
        )
        .filter(contains_median)
        .selectExpr(*keys, "bin", "reached - weight AS below", "total")
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy("value")
    return (
        binned.join(median_bins, [*keys, "bin"])
        .withColumn("reached", F.col("below") + F.sum("weight").over(bin_window))
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.avg("value").alias(output_col))
    )


def _with_running_aggregate(
    agg_func: Callable[[str], Column],
    frame_end: int,
    df: DataFrame,
    keys: list[str],
    order_by: list[str | Column],
    output_to_input: dict[str, str],
) -> DataFrame:
    input_cols = list(output_to_input.values())
    section_window = Window.partitionBy(*keys).orderBy("section")
    preceding_window = section_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_rows = (
        df.groupBy(*keys, "section")
        .agg(*(agg_func(column).alias(column) for column in input_cols))
        .withColumns(
            {column: agg_func(column).over(preceding_window) for column in input_cols}
        )
        .withColumn("is_carry", F.lit(True))
    )
    running_window = (
        Window.partitionBy(*keys, "section")
        .orderBy(F.desc_nulls_last("is_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        df.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(column).over(running_window)
                for name, column in output_to_input.items()
            }
        )
        .filter("is_carry IS NULL")
        .drop("is_carry")
    )
