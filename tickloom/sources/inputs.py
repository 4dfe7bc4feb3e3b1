"""Readers for input tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import INPUT_TABLES, TRADE_TABLES


@dataclass(frozen=True)
class TradeLogs:
    """Trades and marks for the MT4 and MT5 platforms."""

    mt4_trades: DataFrame
    mt4_marks: DataFrame
    mt5_deals: DataFrame
    mt5_marks: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the four DataFrames keyed by table name."""
        return dict(vars(self))


@dataclass(frozen=True)
class Ledgers:
    """Back-office booking times, volumes and profits for the MT4 and MT5 platforms."""

    mt4: DataFrame
    mt5: DataFrame


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def read_trade_logs(spark: SparkSession, data_dir: str) -> TradeLogs:
    """Read the four trade tables from `data_dir`."""
    return TradeLogs(
        **{name: read_input(spark, data_dir, name) for name in TRADE_TABLES}
    )


def read_ledgers(spark: SparkSession, data_dir: str) -> Ledgers:
    """Read the MT4 and MT5 ledgers from `data_dir`."""
    return Ledgers(
        *(read_input(spark, data_dir, name) for name in ("mt4_ledger", "mt5_ledger"))
    )
