"""DuckDB statements of the results in `deliveries`."""

from tickloom.plans.rates_sql import HOURLY_TABLE_COMPACTION, RAW_QUOTE_LOG
from tickloom.plans.shared_sql import ACCOUNT_LINKS_CTES
from tickloom.plans.trades_sql import METRICS_CTES
from tickloom.schemas import (
    UNIFIED_TRADE_ROW,
    BIGINT,
    DOUBLE,
    HOURLY_RATES,
    INT,
    QUALIFIED_NAMES,
    RATE_HISTORY,
    RAW_LOG,
    TEXT,
    TRADE_TABLES,
    WALL_TIME,
)

# The DuckDB type and the accepted spelling of each column type.
_SQL_TYPES_AND_PATTERNS = {
    BIGINT: ("BIGINT", r"[+-]?\d+"),
    INT: ("INT", r"[+-]?\d+"),
    WALL_TIME: (
        "TIMESTAMP",
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    ),
    TEXT: ("VARCHAR", "(?s).*"),
}
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_ROW_COLUMNS = ", ".join(UNIFIED_TRADE_ROW.names)


def _well_formed_lines_sql(table: str) -> str:
    values = []
    checks = [f"len(f) = {len(TRADE_TABLES[table])}"]
    for i, column in enumerate(TRADE_TABLES[table], start=1):
        kind, spelling = _SQL_TYPES_AND_PATTERNS[column.dataType]
        value = f"try_cast(f[{i}] AS {kind})"
        values.append(f"{value} AS {column.name}")
        checks.append(
            f"(f[{i}] IS NULL OR regexp_full_match(f[{i}], '{spelling}') AND {value} IS NOT NULL)"
        )
    return f"""
    SELECT table_name, file_name, line_id, try_cast(f[1] AS BIGINT) AS key_value,
        {", ".join(values)}
    FROM fields WHERE table_name = '{table}' AND {" AND ".join(checks)}"""


def _well_formed_ctes(lines: str) -> str:
    return f"""
fields AS (
    SELECT *, [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') WHEN x <> '' THEN x END
        FOR x IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS f
    FROM {lines}
    WHERE line_no > 1 AND regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')),
well_formed AS ({" UNION ALL BY NAME ".join(map(_well_formed_lines_sql, TRADE_TABLES))})"""


_LINES_CTES = f"""{_well_formed_ctes("trade_csv_lines")},
bad AS (
    SELECT l.*, CASE WHEN w.line_id IS NULL THEN 'malformed' WHEN key_value IS NULL THEN 'null_key'
        WHEN w.line_id > min(w.line_id) OVER (PARTITION BY l.table_name, key_value)
        THEN 'repeated_key' END AS reason
    FROM trade_csv_lines l LEFT JOIN well_formed w USING (line_id)
    WHERE line_no > 1 QUALIFY reason IS NOT NULL),
loaded AS (FROM well_formed ANTI JOIN bad USING (file_name)),
latest AS (
    FROM well_formed WHERE key_value IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY table_name, key_value))"""

TRADE_CSV_LOAD = (
    f"WITH {_LINES_CTES} SELECT table_name, line_id, {_ROW_COLUMNS} FROM loaded"
)

TRADE_CSV_QUARANTINE = f"WITH {_LINES_CTES} FROM bad"

_LOADED_TABLES_CTES = ", ".join(
    f"{table} AS (SELECT {', '.join(schema.names)} FROM loaded WHERE table_name = '{table}')"
    for table, schema in TRADE_TABLES.items()
)

TRADE_CSV_TO_REPORTS = f"""WITH {_LINES_CTES}, {_LOADED_TABLES_CTES}, {ACCOUNT_LINKS_CTES}, {METRICS_CTES}
SELECT 'metrics' AS report, * FROM metrics
UNION ALL BY NAME SELECT 'pairs' AS report, * FROM links"""

_STORED_ROWS_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{table}' AS table_name, {schema.names[0]} AS key_value, * FROM {table}"
    for table, schema in TRADE_TABLES.items()
)

TRADE_TABLES_CSV_EXPORT = f"SELECT table_name, {_ROW_COLUMNS} FROM ({_STORED_ROWS_SQL})"

TRADE_KEY_VIOLATIONS = f"""WITH {_LINES_CTES}
SELECT table_name, key_value, count(line_id) AS line_count, min(line_id) AS first_line_id,
    count(*) > count(line_id) AS already_stored, count(DISTINCT ({_ROW_COLUMNS})) AS versions
FROM (FROM well_formed UNION ALL BY NAME {_STORED_ROWS_SQL})
GROUP BY ALL HAVING line_count > 0 AND (key_value IS NULL OR count(*) > 1)"""

MT4_TRADE_UPSERT = f"""WITH {_LINES_CTES},
delivered AS (
    SELECT ticket, login, open_time, close_time, symbol, cmd FROM latest
    WHERE table_name = 'mt4_trades'),
changed AS (FROM delivered EXCEPT FROM mt4_trades)
SELECT *, if(ticket IN (SELECT ticket FROM mt4_trades), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL SELECT *, 'unchanged' FROM mt4_trades ANTI JOIN changed USING (ticket)"""

MARK_UPSERT = f"""WITH {_LINES_CTES},
merged AS (
    SELECT 'MT4' AS platform, key_value AS trade_id, m.type AS old_type, l.type AS new_type,
        (SELECT count(*) FROM mt4_trades t WHERE t.ticket = key_value) AS affected_rows
    FROM latest l LEFT JOIN mt4_marks m USING (ticket) WHERE table_name = 'mt4_marks'
    UNION ALL
    SELECT 'MT5', key_value, m.type, l.type,
        (SELECT count(*) FROM mt5_deals d WHERE d.positionid = key_value)
    FROM latest l LEFT JOIN mt5_marks m USING (positionid) WHERE table_name = 'mt5_marks')
SELECT platform, trade_id, old_type, new_type,
    coalesce(starts_with(new_type, '1'), false) AS excluded_now, affected_rows
FROM merged WHERE excluded_now <> coalesce(starts_with(old_type, '1'), false)"""

_CSV_RECORD_PATTERN = r"""((?:"[^"]*(?:"|\z)|[^"\n])*?)\r?\n|((?s).+)"""

MULTILINE_CSV_INTAKE = rf"""WITH
split AS (SELECT *, regexp_extract_all(content, '{_CSV_RECORD_PATTERN}') AS texts FROM trade_csv_files),
records AS (
    SELECT file_id, table_name, file_name, line_no, (file_id, line_no) AS line_id,
        regexp_replace(ended, '\r?\n\z', '') AS line_text
    FROM (
        SELECT * EXCLUDE (content, texts), unnest(texts) AS ended,
            generate_subscripts(texts, 1) AS line_no
        FROM split)),
{_well_formed_ctes("records")},
faults AS (
    SELECT file_id, min(line_no) AS record_no, table_name, true AS malformed
    FROM records ANTI JOIN well_formed USING (line_id) WHERE line_no > 1 GROUP BY ALL)
SELECT file_id, line_no AS record_no, table_name, false AS malformed, {_ROW_COLUMNS}
FROM records JOIN well_formed USING (line_id, table_name) ANTI JOIN faults USING (file_id)
UNION ALL BY NAME FROM faults"""


def _upsert_sql(table: str) -> str:
    names = TRADE_TABLES[table].names
    delivered = f"SELECT {', '.join(names)} FROM latest WHERE table_name = '{table}'"
    return (
        f"{delivered} UNION ALL FROM {table} ANTI JOIN ({delivered}) USING ({names[0]})"
    )


_NAMED_TABLES = {
    **{
        QUALIFIED_NAMES[table]: (_upsert_sql(table), schema)
        for table, schema in TRADE_TABLES.items()
    },
    "mt5.deals": ("FROM mt5_deals", TRADE_TABLES["mt5_deals"]),
    "rates.raw": (RAW_QUOTE_LOG, RAW_LOG),
    "rates.hourly": (HOURLY_TABLE_COMPACTION, HOURLY_RATES),
    "rates.history": ("FROM rate_history", RATE_HISTORY),
}

NAMED_TABLES_INVENTORY = f"WITH {_LINES_CTES}" + " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, '{column.name}' AS column_name,
    '{column.dataType.simpleString()}' AS data_type, count(*) AS row_count,
    count(*) FILTER ({column.name} IS NULL) AS null_count,
    if({column.dataType == DOUBLE}, NULL, count(DISTINCT {column.name})) AS distinct_count
FROM ({rows})""" for name, (rows, schema) in _NAMED_TABLES.items() for column in schema)
