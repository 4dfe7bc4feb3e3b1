"""Tests for the trade load and report jobs. The malformed CSV lines are synthetic."""

import csv

import pytest

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.rows import csv_lines, day, frame, logs, make_trade
from tickloom.jobs import trade_reports
from tickloom.operators.trades import delivery, metrics
from tickloom.plans import trades_sql
from tickloom.schemas import CSV_LINES, TRADE_TABLES
from tickloom.sources.inputs import read_trade_logs
from tickloom.sources.stores import TradeStore


@pytest.fixture
def store(spark, tmp_path) -> TradeStore:
    return TradeStore(spark, tmp_path / "store")


def make_delivery_df(spark, files):
    return frame(spark, csv_lines(files), CSV_LINES)


def test_csv_fields_are_parsed_strictly(spark):
    num_quotes = 50_000
    valid_cases = {
        "1,": None,
        '2,""': "",
        '"3","a ""b"", c"': 'a "b", c',
        "4, x ": " x ",
        '5,"two\nlines"': "two\nlines",
        '6,"' + 'x""' * num_quotes + '"': 'x"' * num_quotes,
    }
    malformed_lines = ['7,"open', '7,a"b', '7,"a"b', '7, "a"', "7", "7,a,b"]
    malformed_lines += ['"",a', "7.0,a", "9" * 20 + ",a"]
    parsed_df = delivery.parse_lines(
        make_delivery_df(spark, {"mt4_marks": [*valid_cases, *malformed_lines]})
    )
    assert_rows_equal(
        parsed_df.filter("NOT malformed").select("line_text", "type"),
        list(valid_cases.items()),
    )


def test_metrics_export_is_sorted_and_overwrites_previous_export(
    spark, regular_dir, tmp_path
):
    trade_reports.export_metrics(
        logs(spark, mt4_trades=[make_trade(7, 0, closed=1)]), str(tmp_path)
    )
    report_df = trade_reports.export_metrics(
        read_trade_logs(spark, regular_dir), str(tmp_path)
    )
    rows = []
    for part_file in sorted((tmp_path / "trading_metrics").glob("*.csv")):
        header, *records = csv.reader(part_file.read_text().splitlines())
        assert header == ["login", "deals_1_minute", "paired_deals_30_sec"]
        rows += [
            tuple(int(field) if field else None for field in record)
            for record in records
        ]
    assert rows == sorted(rows, key=lambda row: (-row[1], -row[2]))
    assert rows == [tuple(row) for row in report_df.collect()]
    assert_rows_equal(run_sql(regular_dir, trades_sql.TRADING_METRICS_REPORT), rows)


def test_refresh_overwrites_only_requested_dates(spark, tmp_path):
    def make_short_trade_logs(login, day_offsets):
        return logs(
            spark,
            mt4_trades=[
                make_trade(login, n * 86400, closed=n * 86400) for n in day_offsets
            ],
        )

    table = trade_reports.daily_metrics_table(spark, str(tmp_path))
    trade_reports.refresh_daily_metrics(make_short_trade_logs(1, [0, 1, 2, 3]), table)
    date_range = (day("2024-03-11"), day("2024-03-12"))
    trade_reports.refresh_daily_metrics(
        make_short_trade_logs(2, [0, 1, 3]), table, date_range
    )
    actual_rows = collect_sorted_rows(
        table.read().selectExpr("day(trade_date)", "login")
    )
    assert actual_rows == [(10, 1), (11, 2), (13, 1)]


@pytest.mark.parametrize(
    "date", ["2024-03-10", "2024-05-31", "2024-06-01", "1970-01-01"]
)
def test_single_day_metrics_match_full_computation(spark, awkward_dir, date):
    result_df = metrics.daily_metrics(
        read_trade_logs(spark, awkward_dir), (day(date), day(date))
    )
    reference_sql = (
        f"FROM ({trades_sql.DAILY_TRADING_METRICS}) WHERE trade_date = '{date}'"
    )
    assert_matches_sql(result_df, awkward_dir, reference_sql)
