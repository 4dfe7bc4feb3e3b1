"""Table definitions and directory layout for the stores that the jobs maintain."""

from pyspark.sql import SparkSession

from tickloom import schemas
from tickloom.rules import LOCAL_ZONE
from tickloom.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INSTANT,
    INT,
    TEXT,
    WALL_TIME,
    columns,
)
from tickloom.session import run_in_parallel
from tickloom.sources.files import Location
from tickloom.sources.inputs import TradeLogs
from tickloom.sources.table import Table


class Store:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, str(path))

    def checkpoint(self, job_name: str) -> Location:
        """Return the checkpoint location where an incremental job tracks its processed input."""
        return self.root / "_checkpoints" / job_name

    def named_tables(self) -> dict[str, Table]:
        """Return the main tables keyed by qualified SQL name."""
        return {}

    def create(self) -> None:
        """Create the main tables if they do not exist."""
        for table in self.named_tables().values():
            table.create()

    def register(self, prefix: str = "") -> None:
        """Register the main tables in the SQL catalog, creating their namespaces with `prefix`.

        Once registered, each name reflects its table's current rows. If the catalog is not
        persistent, call this again in each new session to restore the names.
        """
        tables = self.named_tables()
        run_in_parallel(
            self.spark, lambda name: tables[name].register(prefix + name), tables
        )


class RateStore(Store):
    """Tables for the rate feed. Day boundaries use the time zone `zone`."""

    def __init__(self, spark: SparkSession, path: str, zone: str = LOCAL_ZONE):
        super().__init__(spark, path)
        root = self.root
        self.zone = zone
        self.raw = Table(
            root / "raw",
            columns(schemas.RAW_LOG, day_key=INT),
            partition_by="day_key",
            sort_by=("date_time",),
            extras=columns(quote=schemas.HOURLY_RATES),
        )
        self.hourly = Table(
            root / "hourly",
            columns(
                schemas.HOURLY_RATES,
                quote_count=BIGINT,
                distinct_rates=BIGINT,
                day_key=INT,
            ),
            partition_by="day_key",
            sort_by=("currency_pair", "date_time"),
            optional=("quote_count", "distinct_rates"),
        )
        self.history = Table(
            root / "history",
            columns(schemas.RATE_HISTORY, quote_count=BIGINT, written_at=INSTANT),
            sort_by=("date", "currency_pair"),
            key=("date", "currency_pair"),
            optional=("quote_count", "written_at"),
        )
        self.latest = Table(
            root / "latest",
            columns(
                currency_pair=TEXT, quoted_at=INSTANT, fetched_at=INSTANT, rate=DOUBLE
            ),
            key=("currency_pair",),
        )
        self.rejected_responses = Table(
            root / "quarantine" / "responses",
            columns(columns(feed=TEXT), schemas.RESPONSES, reason=TEXT),
        )
        self.placeholders = Table(
            root / "quarantine" / "placeholders", schemas.HOURLY_RATES
        )
        self.late_hours = Table(
            root / "quarantine" / "late_hours", schemas.HOURLY_RATES
        )
        self.open_days = Table(
            root / "open_days",
            columns(date=DATE, currency_pair=TEXT, total=DOUBLE, quote_count=BIGINT),
        )

    def named_tables(self) -> dict[str, Table]:
        return {
            "rates.raw": self.raw,
            "rates.hourly": self.hourly,
            "rates.history": self.history,
        }


class TradeStore(Store):
    """The four trade tables, with one namespace per platform, and their load audit tables."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        root = self.root
        self.tables = {
            name: Table(
                root / schemas.QUALIFIED_NAMES[name].replace(".", "/"),
                schema,
                key=(schema.names[0],),
                extras=columns(line_id=BIGINT),
            )
            for name, schema in schemas.TRADE_TABLES.items()
        }
        self.intake = Table(
            root / "loads" / "intake",
            columns(
                schemas.CSV_LINES,
                schemas.UNIFIED_TRADE_ROW,
                key_value=BIGINT,
                malformed=BOOLEAN,
            ),
            partition_by="target",
            extras=columns(file_id=BIGINT, target=TEXT),
        )
        self.intake_files = Table(
            root / "loads" / "intake_files",
            columns(
                columns(delivery=TEXT),
                schemas.DELIVERED_FILE,
                digest=TEXT,
                skipped=BOOLEAN,
            ),
        )
        first_bad_line_cols = columns(
            first_bad_line_no=BIGINT, first_bad_reason=TEXT, first_bad_line_text=TEXT
        )
        self.outcomes = Table(
            root / "loads" / "outcomes",
            columns(
                self.intake_files.schema[:-1],
                columns(outcome=TEXT, rows_loaded=BIGINT, table_rows=BIGINT),
                first_bad_line_cols,
                load=TEXT,
            ),
        )
        file_stats_cols = columns(
            file_name=TEXT, lines=BIGINT, bad_lines=BIGINT, refused=BOOLEAN
        )
        self.files = Table(
            root / "loads" / "files",
            columns(file_stats_cols, first_bad_line_cols, digest=TEXT),
        )
        self.bad_lines = Table(
            root / "quarantine" / "lines", columns(schemas.CSV_LINES, reason=TEXT)
        )
        metric_cols = columns(deals_1_minute=BIGINT, paired_deals_30_sec=BIGINT)
        self.metrics = Table(
            root / "reports" / "metrics",
            columns(columns(platform=TEXT, login=BIGINT), metric_cols),
        )
        self.account_pairs = Table(
            root / "reports" / "account_pairs", columns(login1=BIGINT, login2=BIGINT)
        )
        metric_key_cols = columns(
            figure=TEXT, platform=TEXT, login=BIGINT, partner=BIGINT
        )
        self.report_changes = Table(
            root / "reports" / "changes",
            columns(metric_key_cols, old_value=BIGINT, new_value=BIGINT),
        )

    def named_tables(self) -> dict[str, Table]:
        return {
            schemas.QUALIFIED_NAMES[name]: table for name, table in self.tables.items()
        }

    def exists(self) -> bool:
        """Return whether any trade table exists under the root directory."""
        return any(table.location.exists() for table in self.tables.values())

    def logs(self, line_ids: bool = False) -> TradeLogs:
        """Read the current rows of the four trade tables, optionally with the source `line_id`."""
        return TradeLogs(
            **{name: t.read(extras=line_ids) for name, t in self.tables.items()}
        )


class MonitorStore(Store):
    """Tables written by the streaming trade jobs."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        root = self.root
        self.short_counts = Table(
            root / "short_counts",
            columns(login=BIGINT, deals_1_minute=BIGINT, last_close_time=WALL_TIME),
            key=("login",),
        )
        position_cols = columns(
            positionid=BIGINT, login=BIGINT, open_time=WALL_TIME, close_time=WALL_TIME
        )
        self.positions = Table(
            root / "positions",
            columns(position_cols, deals=BIGINT, is_short=BOOLEAN),
            partition_by="id_range",
            sort_by=("positionid",),
            key=("positionid", "login"),
            extras=columns(id_range=BIGINT),
        )
        pair_cols = columns(ticket1=BIGINT, ticket2=BIGINT, login=BIGINT, symbol=TEXT)
        self.opposite_pairs = Table(
            root / "opposite_pairs",
            columns(pair_cols, open_time1=WALL_TIME, open_time2=WALL_TIME),
        )
        alert_schema = columns(
            login1=BIGINT,
            login2=BIGINT,
            time_bucket=WALL_TIME,
            symbol=TEXT,
            pair_count=BIGINT,
        )
        self.alerts = Table(root / "alerts", alert_schema, key=("login1", "login2"))
        self.open_buckets = Table(
            root / "open_buckets", columns(time_bucket=WALL_TIME, symbol=TEXT)
        )
        state_cols = columns(
            day=BIGINT, hour=BIGINT, symbol=TEXT, login=BIGINT, action=INT
        )
        self.seen_openings = Table(
            root / "seen" / "openings",
            columns(state_cols, open_time=WALL_TIME, trade_id=BIGINT),
            partition_by="day",
            sort_by=("open_time",),
        )
        self.seen_activity = Table(
            root / "seen" / "activity",
            columns(state_cols, time_bucket=WALL_TIME, openings=BIGINT),
            partition_by="day",
            sort_by=("time_bucket",),
        )
