"""Numeric validation, aggregation and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for infinite and NaN values (Spark sorts NaN above infinity)."""
    return F.abs(value) < float("inf")


def is_positive_finite(value: str) -> Column:
    """Return false for zero, negative, infinite and NaN values."""
    return F.expr(f"{value} > 0 AND {value} < double('Infinity')")


def total(column: str) -> Column:
    """Sum a column, keeping its name and defaulting to 0 if it has no non-null values."""
    return F.expr(f"coalesce(sum({column}), 0) AS {column}")


def round_to_cents(value: str) -> Column:
    """Round to two decimals, half to even. Doubles too large to represent cents are unchanged.

    The low-order bits of a distributed mean depend on summation order. They are rounded off first
    so that a mean of exactly half a cent rounds deterministically.
    """
    return F.expr(
        f"if(abs({value}) < 1e14, rint(rint({value} * 1e8) / 1e6) / 100, {value})"
    )
