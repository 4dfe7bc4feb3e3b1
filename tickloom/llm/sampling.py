"""Size-bounded training samples and the train/holdout split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import null_to_empty, uniform

NUM_FOLDS = 5


def held_out() -> Column:
    """Return whether a row is in the 20% holdout set. Rows with a null `doc_id` are held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return F.coalesce(fold == 0, F.lit(True))


def sample_keys(keys_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct keys by hash, so the result is independent of partitioning.

    A pre-filter reduces the keys to a small multiple of `max_rows` to avoid sorting the full input.
    """
    sort_key = uniform(F.lit("sample"), *keys_df.columns)
    candidates_df = keys_df.filter(sort_key * keys_df.count() <= 2 * max_rows + 100)
    return candidates_df.distinct().orderBy(sort_key, *keys_df.columns).limit(max_rows)


def sample_texts(
    sample_df: DataFrame, text_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Select distinct, untruncated texts from a materialized sample, within the row and byte limits.

    Returns `text` and its hash, `ticket`, which serves as a random sort key. Selection uses only
    hashes and sizes, so that step does not shuffle any text.
    """
    hashed_df = sample_df.select(null_to_empty(text_col).alias("text")).withColumn(
        "ticket", F.xxhash64("text")
    )
    sizes_df = hashed_df.groupBy("ticket").agg(F.max(F.octet_length("text")))
    selected_hashes, remaining_bytes = [], max_bytes
    for text_hash, size in sizes_df.orderBy("ticket").limit(max_rows).collect():
        if size <= remaining_bytes:
            selected_hashes.append(f"{text_hash}L")
            remaining_bytes -= size
    return hashed_df.filter(
        f"ticket IN ({', '.join(selected_hashes)})" if selected_hashes else "false"
    ).distinct()
