"""Column expressions and naming helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def null_to_empty(text_col: str) -> Column:
    """Cast `text_col` to string and replace nulls with the empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text_col), F.lit(WORD_PATTERN)).cast("long")


def uniform(*key_cols: Column | str) -> Column:
    """Hash `key_cols` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*key_cols), 12) + 0.5) / float(1 << 52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once, even if reused or used inside lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def stash_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Give all input columns temporary aliases to avoid collisions, and append `working_cols`."""
    escaped_names = (name.replace("`", "``") for name in df.columns)
    return df.select(
        *(
            F.col(f"`{name}`").alias(f"carried_{i}")
            for i, name in enumerate(escaped_names)
        ),
        *working_cols,
    )


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, *result_cols: str
) -> DataFrame:
    """Undo `stash_columns` and append `result_cols`, replacing input columns of the same name."""
    restored_cols = (
        F.col(f"carried_{i}").alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in result_cols
    )
    return stashed_df.select(*restored_cols, *result_cols)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of `struct_col` as columns, replacing input columns of the same name."""
    stashed_df = stash_columns(df, struct_col.alias("fields"))
    field_names = stashed_df.schema["fields"].dataType.names
    return restore_columns(stashed_df.select("*", "fields.*"), df, *field_names)
