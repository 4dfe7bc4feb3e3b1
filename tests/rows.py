"""Helpers for building small test inputs. All accounts, trades and responses are synthetic."""

import datetime
import itertools
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import INPUT_TABLES, TRADE_TABLES
from tickloom.sources.inputs import TradeLogs, get_input_path

# Start of the hour skipped by daylight saving time in the test session's time zone.
DST_GAP_START = datetime.datetime(2024, 3, 10, 2)

_id_counter = itertools.count(1_000_000)


def at(seconds: float | None) -> datetime.datetime | None:
    return (
        None if seconds is None else DST_GAP_START + datetime.timedelta(seconds=seconds)
    )


def parse_utc(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def make_trade(
    login, opened, cmd=0, closed=None, symbol="EURUSD", ticket=None
) -> tuple:
    return (ticket or next(_id_counter), login, at(opened), at(closed), symbol, cmd)


def deal(login, time, action=0, entry=0, symbol="EURUSD", position=...) -> tuple:
    position = next(_id_counter) if position is ... else position
    return (next(_id_counter), position, login, at(time), symbol, action, entry)


def quote(quoted_at: str, rate, fetched: str | None = None, asset="BTC") -> tuple:
    body = {
        "success": True,
        "timestamp": int(parse_utc(quoted_at).timestamp()),
        "source": asset,
        "quotes": {f"{asset}USD": rate},
    }
    return (parse_utc(fetched or quoted_at), asset, 200, json.dumps(body))


def timeframe(fetched: str, rates: dict, asset="BTC") -> tuple:
    quotes = {date: {f"{asset}USD": rate} for date, rate in rates.items()}
    return (
        parse_utc(fetched),
        asset,
        200,
        json.dumps({"success": True, "quotes": quotes}),
    )


def csv_lines(files: dict[str, list[str]]) -> list[tuple]:
    """Build numbered line rows for files named `<table>-<suffix>`, adding a header to each file."""
    lines = [
        (name.split("-")[0], name, line_number, text)
        for name, texts in files.items()
        for line_number, text in enumerate(["header", *texts], start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]


def to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def logs(spark: SparkSession, **rows: list[tuple]) -> TradeLogs:
    return TradeLogs(
        **{
            name: frame(spark, rows.get(name, []), schema)
            for name, schema in TRADE_TABLES.items()
        }
    )


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write all input tables to `data_dir` and return its path. Unspecified tables are empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            to_arrow_table(rows.get(name, []), schema), get_input_path(data_dir, name)
        )
    return str(data_dir)


def write_landing_file(landing_dir: Path, rows: list[tuple], schema: StructType) -> str:
    """Atomically add a Parquet file to `landing_dir` by writing to a hidden name, then renaming."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), landing_dir / "_incoming")
    (landing_dir / "_incoming").rename(
        landing_dir / f"part-{next(_id_counter)}.parquet"
    )
    return str(landing_dir)
