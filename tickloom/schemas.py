"""Explicit schemas for the input and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TEXT = StringType()
BINARY = BinaryType()
DATE = DateType()
INSTANT = TimestampType()
WALL_TIME = TimestampNTZType()


def columns(*bases: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by one field per keyword argument."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in types.items()]
    )


MT4_TRADES = columns(
    ticket=BIGINT,
    login=BIGINT,
    open_time=WALL_TIME,
    close_time=WALL_TIME,
    symbol=TEXT,
    cmd=INT,
)
MT4_MARKS = columns(ticket=BIGINT, type=TEXT)
MT5_DEALS = columns(
    deal=BIGINT,
    positionid=BIGINT,
    login=BIGINT,
    time=WALL_TIME,
    symbol=TEXT,
    action=INT,
    entry=INT,
)
MT5_MARKS = columns(positionid=BIGINT, type=TEXT)

# The first column of each trade table is its primary key.
TRADE_TABLES = {
    "mt4_trades": MT4_TRADES,
    "mt4_marks": MT4_MARKS,
    "mt5_deals": MT5_DEALS,
    "mt5_marks": MT5_MARKS,
}

# Namespace-qualified trade table names, used in databases, stores and the SQL catalog.
QUALIFIED_NAMES = {
    "mt4_trades": "mt4.trades",
    "mt4_marks": "mt4.marked_trades",
    "mt5_deals": "mt5.deals",
    "mt5_marks": "mt5.marked_trades",
}

# Superset of all trade table schemas; columns missing from a row's source table are null.
UNIFIED_TRADE_ROW = columns(
    ticket=BIGINT,
    deal=BIGINT,
    positionid=BIGINT,
    login=BIGINT,
    open_time=WALL_TIME,
    close_time=WALL_TIME,
    time=WALL_TIME,
    symbol=TEXT,
    cmd=INT,
    action=INT,
    entry=INT,
    type=TEXT,
)
CSV_LINES = columns(
    line_id=BIGINT, table_name=TEXT, file_name=TEXT, line_no=BIGINT, line_text=TEXT
)
DELIVERED_FILE = columns(file_id=BIGINT, table_name=TEXT, file_name=TEXT)
CSV_FILES = columns(
    file_id=BIGINT, delivery_no=INT, table_name=TEXT, file_name=TEXT, content=TEXT
)

# Back-office ledgers, with one row per trade or deal. Volumes are in hundredths of a lot.
MT4_LEDGER = columns(
    ticket=BIGINT,
    booked_at=WALL_TIME,
    volume=BIGINT,
    open_price=DOUBLE,
    close_price=DOUBLE,
    profit_cents=BIGINT,
)
MT5_LEDGER = columns(
    deal=BIGINT, booked_at=WALL_TIME, volume=BIGINT, price=DOUBLE, profit_cents=BIGINT
)

RESPONSES = columns(fetched_at=INSTANT, asset=TEXT, http_status=INT, body=TEXT)
RAW_LOG = columns(date_time=INSTANT, raw_response=TEXT)
HOURLY_RATES = columns(date_time=INSTANT, currency_pair=TEXT, rate=DOUBLE)
RATE_HISTORY = columns(date=DATE, currency_pair=TEXT, rate=DOUBLE)

INPUT_TABLES = {
    **TRADE_TABLES,
    "mt4_ledger": MT4_LEDGER,
    "mt5_ledger": MT5_LEDGER,
    "trade_csv_lines": CSV_LINES,
    "trade_csv_files": CSV_FILES,
    "live_responses": RESPONSES,
    "timeframe_responses": RESPONSES,
    "hourly_rates": HOURLY_RATES,
    "rate_history": RATE_HISTORY,
}
