"""Predefined queries that take `(spark, data_dir)` and run a corpus operator on a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    decontamination,
    extraction,
    language,
    mixing,
    quality,
    repeats,
    sharding,
    simhash,
    toxicity,
    warc,
)
from tickloom.llm.columns import null_to_empty
from tickloom.llm.sampling import held_out
from tickloom.llm.tables import read_table
from tickloom.session import spread
from tickloom.sources.scratch import new_scratch_path

SHARDS = 24


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group.

    Groups are connected components of fingerprints within Hamming distance 2.
    """
    groups_df = simhash.find_near_duplicate_groups(
        spread(read_table(spark, data_dir, "documents"))
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, weighting sources 1, 2, 3, 1, ... in name order."""
    sizes_df = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    mix = mixing.fit_mix(sizes_df, mixing.assign_cyclic_weights(sizes_df))
    return mix.apply(sizes_df).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item count and best match."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    items = decontamination.split_items(read_table(spark, data_dir, "benchmark"))
    best_match = F.expr(
        "array_max(transform(leaks, leak -> struct(leak.score, leak AS leak))).leak"
    )
    return decontamination.find_leaks(docs, items).select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "question_overlap", "answer_overlap")
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a block labeller trained on a sample of the pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = extraction.extract_main_text(
        spread(pages), extraction.fit_block_labeller(pages)
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language using a model fitted on the training split."""
    docs = spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    model = language.fit_language_model(docs.filter(~held_out()))
    return language.identify_languages(docs.drop("lang"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.array_join("languages.lang", " ").alias("languages"),
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents.

    Return each document's removal counts and a digest of its remaining bytes.
    """
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return repeats.remove_repeats(docs).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 24 row-balanced shards."""
    content = null_to_empty("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(docs, SHARDS).selectExpr(
        *docs.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    path = new_scratch_path(spark, "web-archive")
    warc.archive_pages(read_table(spark, data_dir, "pages"), path)
    record = F.col("record")
    payload = F.col("payload")
    return warc.read_archive(spark, path).select(
        warc.parse_page_id(warc.header(record, "WARC-Record-ID")).alias("page_id"),
        F.length(payload).cast("long").alias("payload_bytes"),
        warc.payload_digest(payload).alias("payload_digest"),
        warc.header(record, "WARC-Type").alias("record_type"),
        warc.parse_page_id(warc.header(record, "WARC-Refers-To")).alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base signal counts and whether it passes the quality filter."""
    return quality.score_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model fitted on the training split's labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return toxicity.score_toxicity(spread(docs), model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
