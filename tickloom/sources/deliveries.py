"""Read directories of delivered CSV files as numbered records.

A record ends at a newline outside quotes. Large files are still split into blocks and read in
parallel: per-block line and quote counts determine each later block's starting record number and
whether it starts inside a quoted field.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.csv_fields import is_well_quoted, lines_digest
from tickloom.operators.joins import join_summary, union_all
from tickloom.operators.ordered import with_running_sums
from tickloom.schemas import CSV_LINES, DELIVERED_FILE, QUALIFIED_NAMES, TEXT, columns
from tickloom.sources.files import Location
from tickloom.sources.scratch import materialize

# Optional Parquet table in a delivery directory, with metadata for each file `path`.
MANIFEST_NAME = "_manifest"
MANIFEST_SCHEMA = columns(DELIVERED_FILE, path=TEXT)

# A quote still open after this many bytes is treated as unclosed, making its record malformed.
MAX_RECORD_BYTES = 64 << 20

_SCHEME_AND_HOST_PATTERN = "^[^/]*(//[^/]*)?"
_BLOCK_KEYS = ["file", "block"]
_RECORD_KEYS = ["file", "line_no"]


class Delivery(NamedTuple):
    """File metadata and records for one CSV delivery.

    `files` has `file_id, table_name, file_name` and a `digest` of the content.
    `lines` has `file_id` and the `CSV_LINES` columns, with a complete record in `line_text`.
    """

    files: DataFrame
    lines: DataFrame


def read_csv_delivery(spark: SparkSession, path: str) -> Delivery:
    """Recursively read the CSV files in a directory, or in the directories matching a glob.

    Without a manifest, files are named and sorted by relative path, and the target table is
    inferred from a file or parent directory name prefix, such as `mt4_marks` or
    `mt4_marked_trades`. Lines with improperly closed quotes are not merged, and the first of them
    is malformed; record numbers after it are approximate.
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    files_df = _build_file_index(Location(spark, path), raw_df.inputFiles())
    lines_df = _add_line_numbers(raw_df, files_df)
    digests_df = lines_df.groupBy("file").agg(
        F.concat_ws("-", F.max("size"), lines_digest("in_file", "text")).alias("digest")
    )
    metadata_df = files_df.join(digests_df, "file", "left").fillna("empty", ["digest"])
    return Delivery(
        metadata_df.select(*DELIVERED_FILE.names, "digest"),
        _assemble_records(lines_df)
        .join(files_df, "file")
        .select("file_id", *CSV_LINES.names),
    )


def unpack_deliveries(files_df: DataFrame, path: str) -> dict[int, str]:
    """Write each row as a file under a new directory and return the paths by delivery number.

    `files_df` has `file_id, delivery_no, table_name, file_name, content`. Contents are written
    byte for byte, which Spark's writers cannot do, so `path` must be accessible to PyArrow.
    """
    root = Location(files_df.sparkSession, path).qualified()
    if root.exists():
        raise FileExistsError(root.path)
    root_uri = root.uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_dir = FileSystem.from_uri(root_uri)
        for batch in batches:
            for delivery_no, name, content in zip(
                batch["delivery_no"], batch["path"], batch["content"]
            ):
                file_system.create_dir(f"{root_dir}/{delivery_no}")
                with file_system.open_output_stream(
                    f"{root_dir}/{delivery_no}/{name}"
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.drop_columns("content")

    with_path_df = files_df.withColumn(
        "path", F.expr("concat('file-', file_id, '.csv')")
    )
    written_df = materialize(
        with_path_df.mapInArrow(write_files, with_path_df.drop("content").schema),
        "unpacked-files",
    )
    delivery_dirs = {}
    for delivery_no in written_df.agg(
        F.sort_array(F.collect_set("delivery_no"))
    ).first()[0]:
        delivery_dirs[delivery_no] = (root / str(delivery_no)).path
        manifest_df = written_df.filter(F.col("delivery_no") == delivery_no).select(
            *MANIFEST_SCHEMA.names
        )
        manifest_df.write.parquet(f"{delivery_dirs[delivery_no]}/{MANIFEST_NAME}")
    return delivery_dirs


def _build_file_index(location: Location, file_uris: list[str]) -> DataFrame:
    """Return metadata for the input files, with `file` as a sequential index in `file_id` order."""
    spark = location.spark
    root = re.sub(
        r"/[^/]*[*?\[{].*",
        "",
        re.sub(_SCHEME_AND_HOST_PATTERN, "", location.qualified().path),
    )
    encoded_paths = (re.sub(_SCHEME_AND_HOST_PATTERN, "", uri) for uri in file_uris)
    paths_by_name = {
        unquote(path).removeprefix(root).lstrip("/") or root.rpartition("/")[2]: path
        for path in encoded_paths
    }
    if (location / MANIFEST_NAME).exists():
        manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{(location / MANIFEST_NAME).path}/*"
        )
        entries = sorted(manifest_df.collect())
        if sorted(row.path for row in entries) != sorted(paths_by_name):
            raise ValueError(
                f"the files in {location.path} are not those of its manifest"
            )
    else:
        entries = [
            (i, _infer_table_name(name), name, name)
            for i, name in enumerate(sorted(paths_by_name), 1)
        ]
    rows = [
        (i, paths_by_name[path], *metadata)
        for i, (*metadata, path) in enumerate(entries)
    ]
    schema = pa.schema(
        dict(
            file=pa.int64(),
            address=pa.string(),
            file_id=pa.int64(),
            table_name=pa.string(),
            file_name=pa.string(),
        )
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table)


def _infer_table_name(file_name: str) -> str:
    matches = (
        table_name
        for segment in reversed(file_name.split("/"))
        for table_name, qualified_name in QUALIFIED_NAMES.items()
        if segment.startswith(
            (table_name, qualified_name, qualified_name.replace(".", "_"))
        )
    )
    return next(matches, "unknown")


def _add_line_numbers(raw_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add global (`line_id`) and per-file (`in_file`) line numbers, and record numbers (`line_no`).

    `is_whole` flags single-line records, and `is_ended` flags newline-terminated lines.
    """
    running_window = Window.partitionBy("address", "block").orderBy("row")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lines_df = materialize(
        raw_df.selectExpr(
            f"regexp_replace(_metadata.file_path, '{_SCHEME_AND_HOST_PATTERN}', '') AS address",
            "_metadata.file_block_start AS block",
            "_metadata.file_size AS size",
            "monotonically_increasing_id() AS row",
            "value AS text",
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flips""",
        )
        .withColumn("place", F.count("*").over(running_window))
        .withColumn("flipped", F.sum("flips").over(running_window) % 2)
        .withColumn(
            "flipped_before", F.sum("flipped").over(running_window) - F.col("flipped")
        )
        .drop("row"),
        "csv-lines",
    )
    prior_record_ends_sql = (
        "if(starts_quoted = 1, flipped_before, place - 1 - flipped_before)"
    )
    return lines_df.join(
        _compute_block_offsets(lines_df, files_df), ["address", "block"]
    ).selectExpr(
        "file",
        "size",
        "text",
        "lines_before + place AS line_id",
        "file_lines_before + place AS in_file",
        f"records_before + {prior_record_ends_sql} + 1 AS line_no",
        "flips = 0 AND flipped = starts_quoted AS is_whole",
        "file_lines_before + place <= ended_lines AS is_ended",
    )


def _compute_block_offsets(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file")

    def sum_preceding(expr: str):
        return F.sum(F.expr(expr)).over(file_window.orderBy("block")) - F.expr(expr)

    # A newline-terminated file's size equals the total bytes of its lines, plus 3 if it has a BOM.
    lacks_final_newline = ~(F.col("size") - F.sum("bytes").over(file_window)).isin(0, 3)
    blocks_df = materialize(
        lines_df.groupBy("address", "block", "size")
        .agg(
            F.count("*").alias("lines"),
            F.expr("sum(octet_length(text) + 1) AS bytes"),
            F.sum("flips").alias("flips"),
            F.sum("flipped").alias("flipped"),
        )
        .join(files_df.select("address", "file"), "address")
        .withColumns(
            {
                "starts_quoted": sum_preceding("flips") % 2,
                "file_lines_before": sum_preceding("lines"),
                "ended_lines": F.sum("lines").over(file_window)
                - lacks_final_newline.cast("int"),
            }
        )
        .withColumn(
            "records_before",
            sum_preceding("if(starts_quoted = 1, flipped, lines - flipped)"),
        )
        .drop("size", "flips", "flipped")
        .orderBy(*_BLOCK_KEYS)
        .withColumn("section", F.spark_partition_id()),
        "csv-blocks",
    )
    offsets_df = with_running_sums(blocks_df, [], _BLOCK_KEYS, {"through": "lines"})
    return materialize(
        offsets_df.withColumn("lines_before", F.expr("through - lines")), "csv-offsets"
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records with the columns `file, line_no, line_id, line_text`.

    Only the lines of multi-line records are shuffled.
    """
    fragments_df = lines_df.filter("NOT is_whole")
    record_stats_df = fragments_df.groupBy(*_RECORD_KEYS).agg(
        F.expr(f"sum(octet_length(text) + 1) <= {MAX_RECORD_BYTES} AS fits"),
        F.min("line_id").alias("first_id"),
    )
    grouped_df = (
        join_summary(fragments_df, record_stats_df, _RECORD_KEYS, "inner")
        .groupBy(*_RECORD_KEYS, "first_id", F.expr("if(fits, NULL, line_id)"))
        .agg(
            F.expr("sort_array(collect_list(struct(line_id, text, is_ended))) AS parts")
        )
        .withColumn("text", F.expr(r"array_join(parts.text, '\n')"))
        .withColumn("is_ended", F.expr("element_at(parts, -1).is_ended"))
    )
    strip_cr_sql = (
        r"if(is_ended AND endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    merged_record = F.expr("array(struct(first_id AS line_id, text, is_ended))")
    records = F.when(is_well_quoted(strip_cr_sql), merged_record).otherwise(
        F.col("parts")
    )
    assembled_df = grouped_df.select(
        *_RECORD_KEYS, "first_id", F.inline(records)
    ).withColumn("line_no", F.expr("line_no + line_id - first_id"))
    return union_all(
        df.selectExpr(*_RECORD_KEYS, "line_id", f"{strip_cr_sql} AS line_text")
        for df in (lines_df.filter("is_whole"), assembled_df)
    )
