"""End-to-end tests that run the CLI commands in the order an operator would."""

from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.rows import day, write_landing_file, quote, timeframe, make_trade
from tickloom.cli import main
from tickloom.schemas import MT4_TRADES, RESPONSES
from tickloom.sources.stores import MonitorStore, RateStore


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def read_exported_lines(export_dir: Path) -> list[str]:
    return [
        line
        for part in export_dir.glob("*.csv")
        for line in part.read_text().splitlines()[1:]
    ]


def deliver(delivery_dir: Path, file_name: str, records: list[str]) -> None:
    delivery_dir.mkdir(exist_ok=True)
    (delivery_dir / file_name).write_text("\n".join(["header", *records]))


def test_rate_commands(spark, run, tmp_path):
    (tmp_path / "live").mkdir()
    for i, rate in enumerate((1, 2)):
        (tmp_path / "live" / f"BTC_{i}.json").write_text(
            quote("2024-06-15T09:02", rate)[3]
        )
    write_landing_file(
        tmp_path / "timeframe", [timeframe("2024-06-15", {"2024-06-14": 7})], RESPONSES
    )
    run("load-live --live @live --format body-files --store @store")
    run("load-history --timeframe @timeframe --store @store")
    run(
        "stream-rates --table latest --landing @live --format body-files --store @store"
    )
    run("compact-hourly --store @store")
    run("restate-history --store @store")
    run("export-rates --store @store --output @out")
    assert read_exported_lines(tmp_path / "out" / "hourly") == [
        "2024-06-15 12:00:00.000 +0300,BTCUSD,1.5"
    ]
    store = RateStore(spark, tmp_path / "store")
    assert store.latest.read().count() == 1
    run(
        "adopt-rates --hourly @out/hourly --history @out/history --format csv --store @copy"
    )
    history_df = (
        RateStore(spark, tmp_path / "copy").history.read().select("date", "rate")
    )
    assert_rows_equal(history_df, [(day("2024-06-14"), 7.0), (day("2024-06-15"), 1.5)])


def test_full_load_and_incremental_catch_up_produce_same_history(spark, run, tmp_path):
    quotes = [quote(f"2024-06-1{n}T09:02", n) for n in (5, 6)]
    write_landing_file(tmp_path / "live", quotes, RESPONSES)
    write_landing_file(tmp_path / "timeframe", [], RESPONSES)
    run("load-rates --live @live --timeframe @timeframe --store @loaded")
    run("catch-up-history --live @live --store @caught-up --until 2024-06-15T19:00Z")
    full_store, incremental_store = (
        RateStore(spark, tmp_path / name) for name in ("loaded", "caught-up")
    )
    assert incremental_store.history.read().count() == 1
    run("catch-up-history --live @live --store @caught-up")
    for store in (full_store, incremental_store):
        assert_rows_equal(
            store.history.read().selectExpr("day(date)", "rate"), [(15, 5.0), (16, 6.0)]
        )


def test_summary_and_model_commands(run, tmp_path, data_root, capsys):
    run(f"adopt-trades --data {data_root / 'sf0.001'} --store @store")
    deliver(tmp_path / "fixes", "mt4_trades.csv", ["1,7,,,EURUSD,0"])
    run("upsert-trades --delivery @fixes --store @store")
    run("export-trades --tables @store --output @out")
    assert "1,7,,,EURUSD,0" in read_exported_lines(tmp_path / "out" / "mt4_trades")
    run("account-sketches --tables @store --output @sketches")
    assert list((tmp_path / "sketches").glob("*/*.parquet"))
    run("segment-accounts --tables @store --model @segments --output @out")
    run(
        "predict-marks --tables @store --cutoff 2024-06-01 --model @marks --output @out"
    )
    assert "Area under the ROC curve: 0." in capsys.readouterr().out
    assert read_exported_lines(tmp_path / "out" / "segments") and read_exported_lines(
        tmp_path / "out" / "mark_scores"
    )


def test_trade_commands(spark, run, tmp_path, capsys):
    times = "2024-01-01 10:00:00,2024-01-01 10:00:05"
    records = [
        f"{ticket},{ticket % 2},{times},EURUSD,{ticket % 2}" for ticket in range(7)
    ]
    deliver(tmp_path / "first", "mt4_trades.csv", records)
    deliver(
        tmp_path / "first", "mt5_deals.csv", ["a damaged line, made up for the test"]
    )
    deliver(tmp_path / "second", "mt4_marks.csv", ["1,1 latency"])
    run("load-trades --delivery @first --store @store")
    assert "malformed" in capsys.readouterr().out
    run("analyse-delivery --delivery @first --store @store --output @out")
    assert read_exported_lines(tmp_path / "out" / "account_pairs") == ["0,1"]
    run("upsert-marks --delivery @second --store @store --output @out")
    assert read_exported_lines(tmp_path / "out" / "exclusion_changes") == [
        "MT4,1,,1 latency,true,1"
    ]
    run("report --tables @store --output @out")
    assert read_exported_lines(tmp_path / "out" / "trading_metrics") == [
        "0,4,0",
        "1,2,0",
    ]
    assert read_exported_lines(tmp_path / "out" / "account_pairs") == []
    run("daily-metrics --tables @store --output @daily --dates 2024-01-01 2024-01-01")
    assert list((tmp_path / "daily").glob("*/trade_date=2024-01-01"))
    write_landing_file(
        tmp_path / "landing" / "mt4_trades",
        [make_trade(7, 0, 0), make_trade(7, 1, 1)],
        MT4_TRADES,
    )
    run(
        "stream-trades --monitor opposite-pairs --landing @landing --tables @store --store @watch"
    )
    assert MonitorStore(spark, tmp_path / "watch").opposite_pairs.read().count() == 1


def test_queries_can_be_listed_and_run(spark, run, tmp_path, data_root, capsys):
    run("list-queries")
    assert "trading_metrics_top5" in capsys.readouterr().out
    run(
        f"query --name trading_metrics_top5 --data {data_root / 'sf0.001'} --output @top"
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5
