"""A projection that is evaluated exactly once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns, evaluating expensive expressions such as parsers only once per row.

    Predicate pushdown copies a projected expression into each downstream filter that uses it.
    Passing the values through a single-row generator acts as an optimization barrier.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))
