"""Validation and change detection for a delivery of CSV lines to the four trade tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.csv_fields import (
    parse_field,
    matches_schema,
    lines_digest,
    split_fields,
)
from tickloom.operators.joins import join_summary, union_all
from tickloom.operators.once import with_columns_once
from tickloom.operators.trades.marks import excludes, select_marked_rows
from tickloom.schemas import UNIFIED_TRADE_ROW, CSV_LINES, TRADE_TABLES
from tickloom.sources.inputs import TradeLogs

_KEY_COLUMNS = ["key_value", "table_name"]
_HAS_VALID_KEY = "NOT malformed AND key_value IS NOT NULL"
_FIRST_ERROR_COLUMNS = [
    f"first.{name} AS first_bad_{name}" for name in ("line_no", "reason", "line_text")
]

# Reasons for rejecting a whole file, in priority order. The first that applies to any record is used.
FILE_ERROR_REASONS = ("malformed", "null_key", "stored_key", "repeated_key")


def records(lines: DataFrame) -> DataFrame:
    """Drop the header line of each file."""
    return lines.filter("line_no > 1")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-header line into typed columns.

    Adds the columns of `UNIFIED_TRADE_ROW`, the primary key as `key_value`, and a `malformed` flag
    for an unknown table, bad quoting, a wrong field count or a value that is invalid for its type.
    """
    schema_checks = (
        F.when(F.col("table_name") == table, matches_schema("line_text", schema))
        for table, schema in TRADE_TABLES.items()
    )
    fields = F.when(F.coalesce(*schema_checks), split_fields("line_text"))
    raw_cols = {
        f"{name}_text": _extract_field(name) for name in UNIFIED_TRADE_ROW.names
    }
    typed_cols = {
        c.name: parse_field(f"{c.name}_text", c.dataType) for c in UNIFIED_TRADE_ROW
    }
    out_of_range = (f"({name} IS NULL AND {name}_text != '')" for name in typed_cols)
    key_cases = " ".join(
        f"WHEN '{table}' THEN {s.names[0]}" for table, s in TRADE_TABLES.items()
    )
    # Three separate projections keep each generated method below the JVM's compilation size limit.
    parsed = records(lines)
    for projection in ({"fields": fields}, raw_cols, typed_cols):
        parsed = with_columns_once(parsed, **projection)
    return parsed.selectExpr(
        *lines.columns,
        *typed_cols,
        f"CASE table_name {key_cases} END AS key_value",
        f"(fields IS NULL OR {' OR '.join(out_of_range)}) IS TRUE AS malformed",
    )


def get_records_or_first_error(parsed: DataFrame) -> DataFrame:
    """Return each `file_id`'s typed records, or only its first malformed record if it has any."""
    first_errors = (
        parsed.filter("malformed")
        .groupBy("file_id", "table_name", "malformed")
        .agg(F.min("line_no").alias("line_no"))
    )
    return union_all(
        [parsed.join(first_errors, "file_id", "left_anti"), first_errors]
    ).selectExpr(
        "file_id",
        "line_no AS record_no",
        "table_name",
        "malformed",
        *UNIFIED_TRADE_ROW.names,
    )


def find_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that fail row-level validation, with `reason` 'malformed' or 'null_key'."""
    return parsed.filter(f"NOT ({_HAS_VALID_KEY})").selectExpr(
        *CSV_LINES.names, "if(malformed, 'malformed', 'null_key') AS reason"
    )


def bad_lines(parsed: DataFrame, stored: TradeLogs) -> DataFrame:
    """Return the lines that cannot be appended: invalid lines and duplicates ('repeated_key').

    A key is a duplicate if it is already stored or appears on an earlier well-formed line of any file.
    """
    valid_lines = parsed.filter(_HAS_VALID_KEY)
    duplicate_keys = (
        union_all(
            [
                valid_lines.select(*_KEY_COLUMNS, "line_id"),
                _match_stored_rows(parsed, stored).select(*_KEY_COLUMNS),
            ]
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.count("*").alias("claims"),
            F.expr("if(count(line_id) = count(*), min(line_id), NULL) AS owner"),
        )
        .filter("claims > 1")
    )
    duplicates = (
        join_summary(valid_lines, duplicate_keys, _KEY_COLUMNS, "inner")
        .filter("line_id IS DISTINCT FROM owner")
        .selectExpr(*CSV_LINES.names, "'repeated_key' AS reason")
    )
    return find_invalid_lines(parsed).unionByName(duplicates)


def compute_file_digests(lines: DataFrame) -> DataFrame:
    """Compute the line count (`lines`) and content `digest` per `file_name`, excluding the header."""
    return (
        records(lines)
        .withColumn("content", F.concat_ws(":", "table_name", "line_text"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            lines_digest("line_no", "content").alias("digest"),
        )
    )


def summarize_files(parsed: DataFrame, rejected_lines: DataFrame) -> DataFrame:
    """Add the bad line count and first bad line's number, reason and text to `compute_file_digests`."""
    file_errors = rejected_lines.groupBy("file_name").agg(
        F.count("*").alias("bad_lines"),
        F.expr("min(struct(line_no, line_id, reason, line_text)) AS first"),
    )
    return (
        compute_file_digests(parsed)
        .join(file_errors, "file_name", "left")
        .selectExpr(
            "file_name",
            "lines",
            "coalesce(bad_lines, 0) bad_lines",
            *_FIRST_ERROR_COLUMNS,
            "digest",
        )
    )


def compute_file_outcomes(
    files: DataFrame, parsed: DataFrame, stored: TradeLogs
) -> DataFrame:
    """Validate whole files, adding `outcome`, `rows_loaded`, `table_rows` and the first bad record.

    `files` has `file_id, table_name, skipped`. `parsed` holds the records of the files not skipped,
    with line ids in file order. The outcome is 'skipped', one of `FILE_ERROR_REASONS` or 'loaded'.
    A key is a duplicate if an earlier record has it, in the same file or in a well-formed one.
    `table_rows` is the row count of the target table once all loaded files are appended.
    """
    line_cols = ["file_id", "line_no", "line_text"]
    valid_lines = parsed.filter(_HAS_VALID_KEY)
    candidates = valid_lines.join(
        parsed.filter("malformed").select("file_id").distinct(), "file_id", "anti"
    )
    key_stats = candidates.groupBy(*_KEY_COLUMNS).agg(
        F.min("line_id").alias("owner"), F.count("*").alias("n")
    )
    duplicates = join_summary(
        candidates, key_stats.filter("n > 1"), _KEY_COLUMNS, "inner"
    ).filter("line_id > owner")
    bad_records = (
        parsed.filter("malformed"),
        parsed.filter("NOT malformed AND key_value IS NULL"),
        join_summary(
            valid_lines,
            _match_stored_rows(parsed, stored).select(*_KEY_COLUMNS),
            _KEY_COLUMNS,
            "left_semi",
        ),
        duplicates,
    )
    errors = union_all(
        df.selectExpr(*line_cols, f"{rank} AS rank", f"'{reason}' AS reason")
        for rank, (reason, df) in enumerate(zip(FILE_ERROR_REASONS, bad_records))
    )
    file_errors = errors.groupBy("file_id").agg(
        F.min_by("reason", "rank").alias("fault"),
        F.expr("min(struct(line_no, rank, reason, line_text)) AS first"),
    )
    outcomes = (
        files.join(file_errors, "file_id", "left")
        .join(parsed.groupBy("file_id").count(), "file_id", "left")
        .selectExpr(
            *files.columns,
            "if(skipped, 'skipped', coalesce(fault, 'loaded')) AS outcome",
            "if(fault IS NULL, coalesce(count, 0), 0) AS rows_loaded",
            *_FIRST_ERROR_COLUMNS,
        )
    )
    count_after_load = F.expr(
        "coalesce(count, 0) + sum(rows_loaded) OVER (PARTITION BY table_name)"
    )
    stored_counts = union_trade_tables(stored).groupBy("table_name").count()
    return (
        outcomes.join(stored_counts, "table_name", "left")
        .withColumn("table_rows", count_after_load)
        .drop("count")
    )


def find_key_violations(parsed: DataFrame, stored: TradeLogs) -> DataFrame:
    """Find incoming keys that are null, duplicated or already stored, and count their distinct rows."""
    incoming = parsed.filter("NOT malformed").select(
        *_KEY_COLUMNS, "line_id", *UNIFIED_TRADE_ROW.names
    )
    versions = (
        union_all([incoming, _match_stored_rows(parsed, stored)])
        .groupBy(*_KEY_COLUMNS, *UNIFIED_TRADE_ROW.names)
        .agg(
            F.count("line_id").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
            F.expr("bool_or(line_id IS NULL) AS already_stored"),
        )
    )
    return (
        versions.groupBy("table_name", "key_value")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_line_id").alias("first_line_id"),
            F.bool_or("already_stored").alias("already_stored"),
            F.count("*").alias("versions"),
        )
        .filter("key_value IS NULL OR line_count > 1 OR already_stored")
    )


def union_trade_tables(logs: TradeLogs) -> DataFrame:
    """Union all four tables, adding `table_name` and `key_value` as in `parse_lines`."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", f"{df.columns[0]} AS key_value", "*")
        for name, df in logs.by_name().items()
    )


def detect_changes(parsed: DataFrame, table: str, stored: DataFrame) -> DataFrame:
    """Return the latest incoming row for each key of `table`, if it is new or changed.

    Adds the stored row as the struct `old`, and an `outcome` of 'inserted' or 'updated'.
    """
    key, *value_cols = TRADE_TABLES[table].names
    incoming = parsed.filter(f"table_name = '{table}' AND {_HAS_VALID_KEY}")
    latest = incoming.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), "line_id").alias("new")
    )
    # Unlike the outer join, a semi-join avoids shuffling the stored table when the delivery is small.
    matched = stored.join(incoming.select(key).distinct(), key, "left_semi")
    return (
        latest.join(
            matched.select(key, F.struct(*value_cols).alias("old")), key, "left"
        )
        .filter("new IS DISTINCT FROM old")
        .selectExpr(
            key, "new.*", "old", "if(old IS NULL, 'inserted', 'updated') AS outcome"
        )
    )


def exclusion_changes(changes: dict[str, DataFrame], logs: TradeLogs) -> DataFrame:
    """Return the trades that changed marks exclude or reinstate, with their stored row counts.

    `changes` maps each platform to the `detect_changes` result for its mark table.
    """
    per_platform = (
        marks.select(
            F.lit(platform).alias("platform"),
            F.col(marks.columns[0]).alias("trade_id"),
            F.col("old.type").alias("old_type"),
            F.col("type").alias("new_type"),
            excludes("type").alias("excluded_now"),
        )
        for platform, marks in changes.items()
    )
    exclusion_changed = excludes("old_type") != excludes("new_type")
    changed_marks = union_all(per_platform).filter(exclusion_changed)
    trade_keys = ["platform", "trade_id"]
    row_counts = (
        select_marked_rows(changed_marks, logs)
        .groupBy(*trade_keys)
        .agg(F.count("*").alias("affected_rows"))
    )
    return changed_marks.join(row_counts, trade_keys, "left").fillna(
        0, ["affected_rows"]
    )


def _match_stored_rows(parsed: DataFrame, stored: TradeLogs) -> DataFrame:
    """Return the stored rows whose key also appears in the delivery."""
    incoming_keys = parsed.filter(_HAS_VALID_KEY).select(*_KEY_COLUMNS).distinct()
    return union_trade_tables(stored).join(incoming_keys, _KEY_COLUMNS)


def _extract_field(column: str) -> Column:
    """Extract `column` by its index in the line's table schema; null if the table lacks it."""
    index_cases = " ".join(
        f"WHEN '{table}' THEN {schema.names.index(column)}"
        for table, schema in TRADE_TABLES.items()
        if column in schema.names
    )
    return F.expr(f"get(fields, CASE table_name {index_cases} END)")
