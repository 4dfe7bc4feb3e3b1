"""Jobs that write the surveillance reports to CSV exports and stored tables."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.trade_loads import load_delivery, load_folder
from tickloom.operators.trades import activity, metrics
from tickloom.operators.trades.account_pairs import account_pairs
from tickloom.operators.trades.metrics import DateRange, MetricRules
from tickloom.operators.trades.openings import select_unmarked_openings
from tickloom.schemas import BIGINT, BINARY, DATE, TEXT, columns
from tickloom.session import run_in_parallel
from tickloom.sources.csv_files import export_csv, read_csv
from tickloom.sources.files import Location
from tickloom.sources.inputs import TradeLogs
from tickloom.sources.scratch import materialize
from tickloom.sources.stores import TradeStore
from tickloom.sources.table import Table


class Reports(NamedTuple):
    """DataFrames for the metrics and account pairs reports."""

    metrics: DataFrame
    account_pairs: DataFrame


def export_metrics(
    logs: TradeLogs, output: str, rules: MetricRules = MetricRules()
) -> DataFrame:
    """Write the sorted metrics report to `output/trading_metrics` and return the exported rows."""
    exported_df = _export_and_read_back(
        metrics.trading_metrics(logs, rules), output, "trading_metrics"
    )
    return metrics.sort_for_report(exported_df)


def export_account_pairs(logs: TradeLogs, output: str) -> DataFrame:
    """Write the opposite-trading pairs to `output/account_pairs` and return the exported rows."""
    return _export_and_read_back(
        account_pairs(select_unmarked_openings(logs)), output, "account_pairs"
    )


def export_reports(logs: TradeLogs, output: str) -> Reports:
    """Export the metrics and account pairs reports in parallel."""
    spark = logs.mt4_trades.sparkSession
    export_fns = (export_metrics, export_account_pairs)
    return Reports(
        *run_in_parallel(spark, lambda export_fn: export_fn(logs, output), export_fns)
    )


def export_watchlist(logs: TradeLogs, output: str) -> DataFrame:
    """Write one row per account in either report to `output/watchlist` and return those rows."""
    watchlist_df = metrics.watchlist(
        metrics.compute_platform_metrics(logs),
        account_pairs(select_unmarked_openings(logs)),
    )
    return _export_and_read_back(watchlist_df, output, "watchlist")


def export_trade_tables(logs: TradeLogs, output: str) -> TradeLogs:
    """Write the four trade tables as CSV folders under `output` and return the exported tables."""
    spark = logs.mt4_trades.sparkSession
    tables = logs.by_name()
    exported_dfs = run_in_parallel(
        spark, lambda name: _export_and_read_back(tables[name], output, name), tables
    )
    return TradeLogs(**dict(zip(tables, exported_dfs)))


def analyse_delivery(lines_df: DataFrame, store: TradeStore, output: str) -> Reports:
    """Load a CSV delivery if it is not already loaded, then export both reports from the store."""
    load_delivery(lines_df, store)
    return export_reports(store.logs(), output)


def update_reports(
    delivery_paths: Iterable[str], store: TradeStore, output: str
) -> None:
    """Load CSV deliveries in order, re-export both reports and store the report diff.

    The store keeps a snapshot of the last exported reports; the first run builds the baseline from
    the existing tables. `store.report_changes` holds the diff from the latest update.
    """
    if not store.account_pairs.commits():
        _store_reports(_materialize_reports(store), store, _tables_version_label(store))
    for path in delivery_paths:
        load_folder(path, store)
    label = _tables_version_label(store)
    if not store.account_pairs.has_label(label):
        old_reports = (store.metrics.read(), store.account_pairs.read())
        new_reports = _materialize_reports(store)
        unpivoted_dfs = (
            metrics.unpivot_reports(*reports) for reports in (old_reports, new_reports)
        )
        store.report_changes.replace(metrics.diff_report_figures(*unpivoted_dfs), label)
        _store_reports(new_reports, store, label)
    sorted_df = metrics.sort_for_report(store.metrics.read().drop("platform"))
    export_csv(sorted_df, output, "trading_metrics")
    export_csv(store.account_pairs.read(), output, "account_pairs")


def daily_metrics_table(spark: SparkSession, path: str) -> Table:
    """Return the table of both metrics per platform, login and day, partitioned by trade date."""
    schema = columns(
        platform=TEXT,
        login=BIGINT,
        trade_date=DATE,
        **dict.fromkeys(metrics.METRICS, BIGINT),
    )
    return Table(
        Location(spark, path), schema, partition_by="trade_date", sort_by=("login",)
    )


def refresh_daily_metrics(
    logs: TradeLogs, table: Table, date_range: DateRange | None = None
) -> None:
    """Recompute the daily metrics for an inclusive date range, or for all dates."""
    metrics_df = metrics.daily_metrics(logs, date_range)
    if date_range:
        table.replace_dates(metrics_df, *date_range)
    else:
        table.replace(metrics_df)


def account_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table of account sketches per symbol and week."""
    schema = columns(symbol=TEXT, week_start=DATE, openings=BIGINT, sketch=BINARY)
    return Table(Location(spark, path), schema, sort_by=("week_start", "symbol"))


def refresh_account_sketches(logs: TradeLogs, table: Table) -> None:
    """Rebuild the weekly sketches that `activity.estimate_active_accounts` uses for any range."""
    table.replace(
        activity.build_weekly_account_sketches(select_unmarked_openings(logs))
    )


def _tables_version_label(store: TradeStore) -> str:
    return f"tables-{sum(table.manifest().version for table in store.tables.values())}"


def _materialize_reports(store: TradeStore) -> Reports:
    logs = store.logs()
    reports = (
        metrics.compute_platform_metrics(logs),
        account_pairs(select_unmarked_openings(logs)),
    )
    return Reports(
        *run_in_parallel(store.spark, lambda df: materialize(df, "report"), reports)
    )


def _store_reports(reports: Reports, store: TradeStore, label: str) -> None:
    """Store both reports. Account pairs commit last, so their label marks the update complete."""
    store.metrics.replace(reports.metrics, label)
    store.account_pairs.replace(reports.account_pairs, label)


def _export_and_read_back(df: DataFrame, output: str, name: str) -> DataFrame:
    has_text_columns = any(field.dataType == TEXT for field in df.schema)
    return read_csv(
        df.sparkSession, export_csv(df, output, name), df.schema, has_text_columns
    )
