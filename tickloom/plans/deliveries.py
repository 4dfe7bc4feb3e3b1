"""Queries that validate and load the CSV deliveries in a data directory, or export CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import rate_loads, rate_steps, trade_loads, trade_reports
from tickloom.operators.joins import union_all
from tickloom.operators.trades import delivery
from tickloom.schemas import UNIFIED_TRADE_ROW, BIGINT, CSV_LINES, TRADE_TABLES, columns
from tickloom.session import run_in_parallel, spread
from tickloom.sources.catalog import profile_columns
from tickloom.sources.deliveries import read_csv_delivery, unpack_deliveries
from tickloom.sources.inputs import read_input, read_trade_logs
from tickloom.sources.scratch import materialize, new_scratch_path
from tickloom.sources.stores import RateStore, TradeStore


def trade_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid files, and return the stored rows with their source line IDs."""
    store = _create_store(spark, data_dir)
    trade_loads.load_delivery(_read_csv_lines(spark, data_dir), store)
    store.register()
    stored_rows = delivery.union_trade_tables(store.logs(line_ids=True))
    return stored_rows.select("table_name", "line_id", *UNIFIED_TRADE_ROW.names)


def multiline_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse multiline CSV files into typed records; malformed files yield only their first error."""
    folders = _stage_deliveries(spark, data_dir)
    line_dfs = run_in_parallel(
        spark, lambda folder: read_csv_delivery(spark, folder).lines, folders
    )
    empty_df = spark.createDataFrame([], columns(CSV_LINES, file_id=BIGINT))
    parsed = materialize(
        delivery.parse_lines(union_all(line_dfs or [empty_df])), "records"
    )
    return delivery.get_records_or_first_error(parsed)


def second_trade_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new deliveries to the populated tables, and return each file's load outcome."""
    store = _create_store(spark, data_dir, *TRADE_TABLES)
    for folder in _stage_deliveries(spark, data_dir):
        trade_loads.load_folder(folder, store)
    return store.outcomes.read().selectExpr(
        "file_id",
        "int(substring_index(delivery, '/', -1)) AS delivery_no",
        "table_name",
        "file_name",
        "outcome",
        "rows_loaded",
        "table_rows",
    )


def report_changes_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new deliveries, update both reports, and return the values that changed."""
    store = _create_store(spark, data_dir, *TRADE_TABLES)
    folders = _stage_deliveries(spark, data_dir)
    trade_reports.update_reports(folders, store, new_scratch_path(spark, "reports"))
    return store.report_changes.read()


def named_tables_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all seven tables, upsert, append and compact, then profile them by catalog name."""
    trade_store = _create_store(spark, data_dir, *TRADE_TABLES)
    rate_store = RateStore(spark, new_scratch_path(spark, "rate-store"))
    rate_steps.bootstrap_hourly(read_input(spark, data_dir, "hourly_rates"), rate_store)
    rate_steps.bootstrap_history(
        read_input(spark, data_dir, "rate_history"), rate_store
    )
    for store in (trade_store, rate_store):
        store.register()

    upsert_tables = ["mt4_trades", *trade_loads.MARK_TABLES.values()]
    trade_loads.upsert_delivery(
        _read_csv_lines(spark, data_dir), trade_store, upsert_tables
    )
    rate_steps.log_responses(
        read_input(spark, data_dir, "live_responses"), rate_store, "logged"
    )
    rate_loads.compact_hourly(rate_store)

    return profile_columns(
        spark,
        {
            name: [
                c
                for c in table.schema.names
                if c not in (table.partition_by, *table.optional)
            ]
            for name, table in (
                trade_store.named_tables() | rate_store.named_tables()
            ).items()
        },
    )


def trade_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid lines, and return the quarantined lines with their rejection reasons."""
    store = _create_store(spark, data_dir)
    trade_loads.load_delivery(
        _read_csv_lines(spark, data_dir), store, trade_loads.GOOD_LINES
    )
    return store.bad_lines.read()


def trade_csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery into empty tables, export both reports, and return their union."""
    reports = trade_reports.analyse_delivery(
        _read_csv_lines(spark, data_dir),
        _create_store(spark, data_dir),
        new_scratch_path(spark, "reports"),
    )
    return reports.metrics.selectExpr("'metrics' AS report", "*").unionByName(
        reports.account_pairs.selectExpr("'pairs' AS report", "*"),
        allowMissingColumns=True,
    )


def trade_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming primary keys that are null, duplicated or already stored."""
    parsed = delivery.parse_lines(_read_csv_lines(spark, data_dir)).drop(
        "file_name", "line_text"
    )
    stored_logs = read_trade_logs(spark, data_dir)
    return delivery.find_key_violations(materialize(parsed, "delivery"), stored_logs)


def mt4_trade_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming MT4 trades into the stored table, and return each row's outcome."""
    table_name = "mt4_trades"
    store = _create_store(spark, data_dir, table_name)
    changes = trade_loads.upsert_delivery(
        _read_csv_lines(spark, data_dir), store, [table_name]
    )[table_name]
    merged = (
        store.tables[table_name]
        .read()
        .join(changes.select("ticket", "outcome"), "ticket", "left")
    )
    return merged.fillna("unchanged", ["outcome"])


def mark_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming marks into the stored tables, and return the changed exclusions."""
    store = _create_store(spark, data_dir, *trade_loads.MARK_TABLES.values())
    changes = trade_loads.upsert_marks(_read_csv_lines(spark, data_dir), store)
    return delivery.exclusion_changes(changes, read_trade_logs(spark, data_dir))


def trade_tables_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four stored trade tables as CSV, and read them back with their schemas."""
    logs = read_trade_logs(spark, data_dir)
    exported = trade_reports.export_trade_tables(
        logs, new_scratch_path(spark, "exports")
    )
    return delivery.union_trade_tables(exported).select(
        "table_name", *UNIFIED_TRADE_ROW.names
    )


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_input(spark, data_dir, "trade_csv_lines"))


def _stage_deliveries(spark: SparkSession, data_dir: str) -> list[str]:
    files = read_input(spark, data_dir, "trade_csv_files")
    return list(unpack_deliveries(files, new_scratch_path(spark, "landing")).values())


def _create_store(
    spark: SparkSession, data_dir: str, *starting_with: str
) -> TradeStore:
    store = TradeStore(spark, new_scratch_path(spark, "trade-store"))
    seed_tables = {name: read_input(spark, data_dir, name) for name in starting_with}
    trade_loads.adopt_tables(seed_tables, store)
    return store
