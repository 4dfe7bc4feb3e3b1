"""DuckDB SQL that reproduces the final sink tables of the queries in `streams`."""

from tickloom.plans.rates_sql import DAILY_AVERAGE_RATES, LIVE_CTES, RAW_QUOTE_LOG
from tickloom.plans.shared_sql import (
    ACCOUNT_LINKS_CTES,
    UNMARKED_CTES,
    abs_diff_seconds,
)
from tickloom.plans.trades_sql import MT4_SHORT_TRADE_COUNTS

STREAM_RAW_QUOTE_LOG = RAW_QUOTE_LOG

STREAM_HOURLY_RATES = f"""WITH {LIVE_CTES}
FROM hourly_rates UNION ALL
SELECT date_time, currency_pair, rate
FROM quotes ANTI JOIN hourly_rates USING (date_time, currency_pair)
QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY date_time, currency_pair)"""

STREAM_DAILY_RATES = f"FROM ({DAILY_AVERAGE_RATES}) QUALIFY date < max(date) OVER ()"

STREAM_LATEST_RATES = f"""WITH {LIVE_CTES}
SELECT DISTINCT ON (currency_pair)
    currency_pair, to_timestamp(seconds) AS quoted_at, fetched_at, rate
FROM quotes ORDER BY seconds DESC, fetched_at DESC, rate DESC"""

STREAM_SHORT_TRADE_COUNTS = MT4_SHORT_TRADE_COUNTS

STREAM_POSITION_PERIODS = f"""WITH {UNMARKED_CTES}
SELECT positionid, login, min(time) FILTER (entry = 0) AS open_time,
    max(time) FILTER (entry = 1) AS close_time, count(*) AS deals,
    coalesce(epoch_us(close_time) - epoch_us(open_time) BETWEEN 0 AND 59999999, false) AS is_short
FROM deals WHERE entry IN (0, 1) AND time IS NOT NULL AND positionid IS NOT NULL
GROUP BY positionid, login"""

STREAM_OPPOSITE_PAIRS = f"""WITH {UNMARKED_CTES}
SELECT a.ticket AS ticket1, b.ticket AS ticket2, login, symbol, a.open_time AS open_time1,
    b.open_time AS open_time2
FROM trades a JOIN trades b USING (login, symbol)
WHERE ticket1 < ticket2 AND a.cmd IN (0, 1) AND b.cmd = 1 - a.cmd
    AND {abs_diff_seconds("open_time1", "open_time2")} <= 30"""

STREAM_ACCOUNT_PAIR_ALERTS = f"""WITH {ACCOUNT_LINKS_CTES}
SELECT DISTINCT ON (login1, login2) * FROM episodes ORDER BY time_bucket, symbol"""
