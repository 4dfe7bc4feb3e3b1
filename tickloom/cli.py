"""Command-line interface: `python -m tickloom <command> --help`."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tickloom import schemas
from tickloom.jobs import rate_loads, rate_steps, trade_loads, trade_reports, training
from tickloom.operators.trades.delivery import FILE_ERROR_REASONS, exclusion_changes
from tickloom.operators.trades.metrics import MetricRules
from tickloom.plans.registry import all_queries
from tickloom.rules import BACKFILL_DAYS, LOCAL_ZONE
from tickloom.session import build_session, build_local_session
from tickloom.sources.csv_files import export_csv, read_csv
from tickloom.sources.database import Database
from tickloom.sources.deliveries import read_csv_delivery
from tickloom.sources.inputs import TradeLogs, read_input, read_trade_logs
from tickloom.sources.landing import Landing
from tickloom.sources.scratch import scratch_scope
from tickloom.sources.stores import MonitorStore, RateStore, TradeStore
from tickloom.streaming import rates as rate_streams
from tickloom.streaming import trades as trade_streams

_RATE_STREAMS = {
    "raw-log": rate_streams.stream_raw_log,
    "hourly": rate_streams.stream_hourly,
    "daily": rate_streams.stream_daily,
    "latest": rate_streams.stream_latest,
}
_TRADE_STREAMS = ("short-counts", "positions", "opposite-pairs", "alerts")
_REPORTS = ("metrics", "account-pairs", "watchlist")

# `argparse` settings by option name. Each command's options come from its function signature.
_OPTIONS = {
    "store": {"help": "folder of the store"},
    "zone": {"help": "time zone whose days the tables use"},
    "hourly": {"help": "an existing hourly table"},
    "history": {"help": "an existing daily table"},
    "live": {"help": "landed live responses"},
    "timeframe": {"help": "landed timeframe responses"},
    "landing": {"help": "folder in which the stream's files arrive"},
    "format": {"help": "format of the input files"},
    "days": {"type": int, "help": "days to backfill"},
    "until": {
        "type": datetime.datetime.fromisoformat,
        "help": "such as 2024-06-20T19:00Z",
    },
    "output": {"help": "folder to write to"},
    "delivery": {
        "help": "folder of CSV files or, with another --format, a table of their lines"
    },
    "deliveries": {"nargs": "+", "help": "folders of CSV files, oldest first"},
    "trades": {"help": "folder of a trade store"},
    "rates": {"help": "folder of a rate store"},
    "statement": {"help": "Spark SQL over mt4.*, mt5.* and rates.*"},
    "mode": {
        "choices": (trade_loads.WHOLE_FILES, trade_loads.GOOD_LINES),
        "help": "what a bad line keeps from loading",
    },
    "register": {"action": "store_true", "help": "show the tables in the SQL catalog"},
    "url": {"help": "JDBC address"},
    "properties": {"help": "file of key=value lines, such as user and password"},
    "connections": {"type": int, "help": "most connections at once"},
    "tables": {"help": "a trade store, or a folder of <table>.parquet"},
    "which": {"choices": _REPORTS, "nargs": "+", "help": "reports to write"},
    "marks_apply_to_mt5_pairs": {
        "action": "store_true",
        "help": "leave marked MT5 pairs out",
    },
    "dates": {
        "type": datetime.date.fromisoformat,
        "nargs": 2,
        "help": "first and last date",
    },
    "cutoff": {
        "type": datetime.date.fromisoformat,
        "help": "first opening date to score",
    },
    "model": {"help": "new folder for the fitted model"},
    "table": {"choices": tuple(_RATE_STREAMS), "help": "table to keep up to date"},
    "monitor": {"choices": _TRADE_STREAMS, "help": "table to keep up to date"},
    "every": {"help": "keep running, with this interval, such as '1 minute'"},
    "files_per_batch": {"type": int, "help": "most files to take at once"},
    "name": {
        "choices": tuple(all_queries()),
        "metavar": "NAME",
        "help": "see list-queries",
    },
    "data": {"help": "folder of input tables, <table>.parquet"},
}


def adopt_rates(spark, hourly, history, store, format="parquet", zone=LOCAL_ZONE):
    """Bootstrap a rate store from existing hourly and history tables."""

    def read_table(path: str, schema):
        if format == "csv":
            return read_csv(spark, path, schema)
        return Landing(spark, path, schema, format).read()

    rate_store = RateStore(spark, store, zone)
    rate_steps.bootstrap_hourly(read_table(hourly, schemas.HOURLY_RATES), rate_store)
    rate_steps.bootstrap_history(read_table(history, schemas.RATE_HISTORY), rate_store)


def load_live(spark, live, store, format="parquet", zone=LOCAL_ZONE):
    """Append newly landed live responses to the raw log and load new hourly rates."""
    rate_loads.run_live_job(
        Landing(spark, live, format=format), RateStore(spark, store, zone)
    )


def load_history(
    spark, timeframe, store, format="parquet", days=BACKFILL_DAYS, zone=LOCAL_ZONE
):
    """Backfill currency pairs without history, then append new daily averages."""
    source = Landing(spark, timeframe, format=format)
    rate_loads.run_daily_job(source, RateStore(spark, store, zone), days=days)


def load_rates(spark, live, timeframe, store, format="parquet", zone=LOCAL_ZONE):
    """Run load-live and then load-history."""
    sources = (Landing(spark, path, format=format) for path in (live, timeframe))
    rate_loads.run_live_and_daily_jobs(*sources, RateStore(spark, store, zone))


def keep_rates(spark, live, timeframe, store, format="parquet", zone=LOCAL_ZONE):
    """Run load-live, compact-hourly and load-history."""
    sources = (Landing(spark, path, format=format) for path in (live, timeframe))
    rate_loads.run_daily_maintenance(*sources, RateStore(spark, store, zone))


def catch_up_history(spark, live, store, format="parquet", until=None, zone=LOCAL_ZONE):
    """Backfill the history rows that missed daily runs would have written."""
    responses_df = Landing(spark, live, format=format).read()
    rate_loads.catch_up_history(responses_df, RateStore(spark, store, zone), until)


def compact_hourly(spark, store, zone=LOCAL_ZONE):
    """Compact the hourly table to one row per currency pair and hour."""
    rate_loads.compact_hourly(RateStore(spark, store, zone))


def restate_history(spark, store, zone=LOCAL_ZONE):
    """Recompute the daily averages and upsert them into the history table."""
    rate_store = RateStore(spark, store, zone)
    rate_loads.restate_history(rate_store.hourly.read(), rate_store).groupBy(
        "outcome"
    ).count().show()


def export_rates(spark, store, output, zone=LOCAL_ZONE):
    """Export the raw, hourly and history tables as CSV."""
    rate_store = RateStore(spark, store, zone)
    tables = (
        table.read()
        for table in (rate_store.raw, rate_store.hourly, rate_store.history)
    )
    rate_loads.export_rate_tables(*tables, output, zone)


def stream_rates(
    spark,
    table,
    landing,
    store,
    format="parquet",
    every=None,
    files_per_batch=0,
    zone=LOCAL_ZONE,
):
    """Stream live responses (hourly rows for 'daily') into a rate store table."""
    schema = schemas.HOURLY_RATES if table == "daily" else schemas.RESPONSES
    stream_df = Landing(spark, landing, schema, format).stream(files_per_batch)
    _RATE_STREAMS[table](
        stream_df, RateStore(spark, store, zone), every
    ).awaitTermination()


def adopt_trades(spark, data, store):
    """Bootstrap a trade store from the four Parquet tables in a data folder."""
    tables = {name: read_input(spark, data, name) for name in schemas.TRADE_TABLES}
    trade_loads.adopt_tables(tables, TradeStore(spark, store))


def load_trades(
    spark, delivery, store, format="csv", mode=trade_loads.WHOLE_FILES, register=False
):
    """Append a CSV delivery to the four trade tables."""
    trade_store = TradeStore(spark, store)
    if register:
        trade_store.register()
    if (format, mode) == ("csv", trade_loads.WHOLE_FILES):
        trade_loads.load_folder(delivery, trade_store)
        _show_rejected_files(trade_store, [delivery])
    else:
        trade_loads.load_delivery(
            _read_delivery_lines(spark, delivery, format), trade_store, mode
        )
        print("Refused files:")
        trade_loads.refused_files(trade_store).orderBy("file_name").show(truncate=60)


def update_reports(spark, deliveries, store, output):
    """Load CSV deliveries in order, re-export both reports and show what changed."""
    trade_store = TradeStore(spark, store)
    trade_reports.update_reports(deliveries, trade_store, output)
    _show_rejected_files(trade_store, deliveries)
    trade_store.report_changes.read().show()


def sql(spark, trades=None, rates=None, statement="SHOW NAMESPACES"):
    """Register the given stores' tables in the SQL catalog and run a statement."""
    for path, store_cls in ((trades, TradeStore), (rates, RateStore)):
        if path:
            store_cls(spark, path).register()
    spark.sql(statement).show(truncate=40)


def upsert_trades(spark, delivery, store, format="csv"):
    """Upsert delivered trades and deals into the store by key."""
    lines_df = _read_delivery_lines(spark, delivery, format)
    table_names = ["mt4_trades", "mt5_deals"]
    trade_loads.upsert_delivery(lines_df, TradeStore(spark, store), table_names)


def upsert_marks(spark, delivery, store, output, format="csv"):
    """Upsert delivered marks and export the trades whose exclusion status changed."""
    trade_store = TradeStore(spark, store)
    changes = trade_loads.upsert_marks(
        _read_delivery_lines(spark, delivery, format), trade_store
    )
    export_csv(
        exclusion_changes(changes, trade_store.logs()), output, "exclusion_changes"
    )


def import_database(
    spark, url, store, properties=None, connections=Database.connections
):
    """Import the four trade tables from a relational database over JDBC."""
    lines = Path(properties).read_text().splitlines() if properties else []
    jdbc_options = dict(
        line.split("=", 1) for line in lines if line and not line.startswith("#")
    )
    database = Database(spark, url, jdbc_options, connections)
    for name, row_count in trade_loads.import_database(
        database, TradeStore(spark, store)
    ).items():
        print(f"{name}: {row_count} rows")


def export_trades(spark, tables, output):
    """Export the four trade tables as CSV."""
    trade_reports.export_trade_tables(_load_trade_logs(spark, tables), output)


def report(spark, tables, output, which=_REPORTS[:2], marks_apply_to_mt5_pairs=False):
    """Export the surveillance reports as CSV and preview them."""
    logs = _load_trade_logs(spark, tables)
    rules = MetricRules(marks_apply_to_mt5_pairs=marks_apply_to_mt5_pairs)
    if "metrics" in which:
        trade_reports.export_metrics(logs, output, rules).show(5)
    if "account-pairs" in which:
        trade_reports.export_account_pairs(logs, output).show(5)
    if "watchlist" in which:
        trade_reports.export_watchlist(logs, output).show(5)


def analyse_delivery(spark, delivery, store, output, format="csv"):
    """Load a CSV delivery and export both reports."""
    load_trades(spark, delivery, store, format)
    for report_df in trade_reports.export_reports(
        TradeStore(spark, store).logs(), output
    ):
        report_df.show(5)


def daily_metrics(spark, tables, output, dates=None):
    """Refresh the daily metrics table for a date range or for all dates."""
    table = trade_reports.daily_metrics_table(spark, output)
    trade_reports.refresh_daily_metrics(_load_trade_logs(spark, tables), table, dates)


def account_sketches(spark, tables, output):
    """Refresh the weekly sketches of each symbol's active accounts."""
    table = trade_reports.account_sketch_table(spark, output)
    trade_reports.refresh_account_sketches(_load_trade_logs(spark, tables), table)


def predict_marks(spark, tables, cutoff, model, output):
    """Fit the mark model and export scores for MT4 trades opened on or after the cutoff."""
    logs = _load_trade_logs(spark, tables)
    forecast = training.predict_marks(logs.mt4_trades, logs.mt4_marks, cutoff, model)
    export_csv(forecast.scores, output, "mark_scores")
    print(f"Area under the ROC curve: {forecast.area_under_roc}")


def segment_accounts(spark, tables, model, output):
    """Fit the segment model and export each account's segment."""
    export_csv(
        training.segment_accounts(_load_trade_logs(spark, tables), model),
        output,
        "segments",
    )


def stream_trades(
    spark,
    monitor,
    landing,
    tables,
    store,
    format="parquet",
    every=None,
    files_per_batch=0,
):
    """Stream <landing>/mt4_trades and <landing>/mt5_deals, using the marks in --tables."""
    static_logs = _load_trade_logs(spark, tables)
    monitor_store = MonitorStore(spark, store)

    def read_stream(name: str):
        source = Landing(spark, f"{landing}/{name}", schemas.TRADE_TABLES[name], format)
        return source.stream(files_per_batch)

    if monitor == "alerts":
        logs = TradeLogs(
            read_stream("mt4_trades"),
            static_logs.mt4_marks,
            read_stream("mt5_deals"),
            static_logs.mt5_marks,
        )
        query = trade_streams.stream_alerts(logs, monitor_store, every)
    elif monitor == "positions":
        deals_df = read_stream("mt5_deals")
        query = trade_streams.stream_positions(
            deals_df, static_logs.mt5_marks, monitor_store, every
        )
    elif monitor == "short-counts":
        trades_df = read_stream("mt4_trades")
        query = trade_streams.stream_short_counts(
            trades_df, static_logs.mt4_marks, monitor_store, every
        )
    else:
        query = trade_streams.stream_pairs(
            read_stream("mt4_trades"), static_logs.mt4_marks, monitor_store, every
        )
    query.awaitTermination()


def query(spark, name, data, output=None):
    """Run a predefined query and preview the result or write it to a new Parquet folder."""
    result_df = all_queries()[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def list_queries():
    """List the predefined queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:32}{query_fn.__doc__}")


_COMMANDS: tuple[Callable, ...] = (
    adopt_rates,
    load_live,
    load_history,
    load_rates,
    keep_rates,
    catch_up_history,
    compact_hourly,
    restate_history,
    export_rates,
    stream_rates,
    adopt_trades,
    load_trades,
    upsert_trades,
    upsert_marks,
    import_database,
    export_trades,
    report,
    analyse_delivery,
    update_reports,
    daily_metrics,
    account_sketches,
    predict_marks,
    segment_accounts,
    stream_trades,
    sql,
    query,
    list_queries,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    cores = arguments.pop("local")
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = build_local_session(cores) if cores else build_session()
    with scratch_scope():
        command(**arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command in _COMMANDS:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{_to_kebab_case(name)}",
                    required=required,
                    default=parameter.default,
                    **_OPTIONS[name],
                )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _read_delivery_lines(spark: SparkSession, delivery: str, format: str):
    if format == "csv":
        return read_csv_delivery(spark, delivery).lines
    return Landing(spark, delivery, schemas.CSV_LINES, format).read()


def _show_rejected_files(store: TradeStore, deliveries: list[str]) -> None:
    files_df = store.outcomes.read().drop("load", "digest", "rows_loaded", "table_rows")
    rejected_df = files_df.filter(
        files_df.delivery.isin(deliveries) & files_df.outcome.isin(*FILE_ERROR_REASONS)
    )
    print("Refused files:")
    rejected_df.orderBy("delivery", "file_id").show(truncate=60)


def _load_trade_logs(spark: SparkSession, tables: str) -> TradeLogs:
    store = TradeStore(spark, tables)
    return store.logs() if store.exists() else read_trade_logs(spark, tables)
