"""Common table expressions and helpers shared by the DuckDB SQL modules."""

UNMARKED_CTES = """
excluded4 AS (SELECT ticket FROM mt4_marks WHERE starts_with(type, '1')),
excluded5 AS (SELECT positionid FROM mt5_marks WHERE starts_with(type, '1')),
trades AS (FROM mt4_trades ANTI JOIN excluded4 USING (ticket)),
deals AS (FROM mt5_deals WHERE positionid NOT IN (FROM excluded5))"""

OPENINGS_CTES = f"""{UNMARKED_CTES},
openings AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, open_time) AS time_bucket FROM (
        SELECT login, ticket AS trade_id, open_time, symbol, cmd AS action, 'MT4' AS platform
        FROM trades WHERE cmd IN (0, 1)
        UNION ALL SELECT login, positionid, time, symbol, action, 'MT5'
        FROM deals WHERE entry = 0))"""

# Must follow UNMARKED_CTES or OPENINGS_CTES in the WITH clause.
CLOSED_TRADES_CTES = """
periods AS (
    SELECT positionid, login,
        min(time) FILTER (entry = 0) AS open_time, max(time) FILTER (entry = 1) AS close_time
    FROM deals GROUP BY ALL),
closed AS (
    SELECT *, (epoch_us(close_time) - epoch_us(open_time)) / 1e6 AS hold FROM (
        SELECT 'MT4' AS platform, login, open_time, close_time FROM trades
        UNION ALL
        SELECT 'MT5', login, open_time, close_time FROM periods WHERE positionid IS NOT NULL)
    WHERE hold >= 0)"""

ACCOUNT_LINKS_CTES = f"""{OPENINGS_CTES},
episodes AS (
    SELECT a.login AS login1, b.login AS login2, time_bucket, symbol, count(*) AS pair_count
    FROM openings a JOIN openings b USING (time_bucket, symbol)
    WHERE a.login < b.login AND a.action <> b.action GROUP BY ALL HAVING pair_count > 10),
links AS (SELECT DISTINCT login1, login2 FROM episodes)"""


def abs_diff_seconds(a: str, b: str) -> str:
    return f"abs(epoch_us({a}) - epoch_us({b})) / 1e6"


def moscow_date(timestamp: str) -> str:
    return f"timezone('Europe/Moscow', {timestamp})::DATE"


ROUNDED_AVG_RATE = "round_even(round(avg(rate) * 100, 6), 0) / 100"

DAILY_RATES_CTE = """
daily AS (
    SELECT currency_pair, date, avg(rate) AS rate FROM rate_history
    WHERE rate > 0 AND isfinite(rate) GROUP BY ALL)"""
