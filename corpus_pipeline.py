"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns, regardless
of their names. Text is never truncated, and null text is treated as empty. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import decontamination, mixing, sharding, simhash, toxicity
from tickloom.llm.sampling import held_out
from tickloom.llm.steps import shuffle_cleanup
from tickloom.llm.tables import read_table
from tickloom.session import spread
from tickloom.sources.scratch import materialize

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier fitted on the training split of the labels.

    Scores depend only on the text, so duplicate rows get the same prediction. Empty texts are
    scored by the bias term alone.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return toxicity.drop_toxic(
        spread(docs), toxicity.fit_toxicity_model(docs, train_labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each SimHash cluster.

    Texts with no words form a single cluster. Duplicate rows are kept once, and all rows with a
    null ID are kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark_items = decontamination.split_items(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match the cyclic source weights 1, 2, 3, 1, ...

    Weights are assigned in source order, nulls last. An empty text is sampled once. Duplicate rows
    each count towards their source's size.
    """
    doc_sizes = mixing.compute_document_sizes(docs)
    return mixing.resample_documents(
        docs, mixing.fit_mix(doc_sizes, mixing.assign_cyclic_weights(doc_sizes))
    )


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to every row, including duplicates.

    Existing columns with those names are overwritten.
    """
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with shuffle_cleanup(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
