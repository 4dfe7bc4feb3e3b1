"""DuckDB SQL equivalents of the queries in `trades`."""

from tickloom.plans.shared_sql import (
    CLOSED_TRADES_CTES,
    DAILY_RATES_CTE,
    ACCOUNT_LINKS_CTES,
    OPENINGS_CTES,
    UNMARKED_CTES,
    abs_diff_seconds,
)

_OPEN_TIME_DIFF_SECONDS = abs_diff_seconds("a.open_time", "b.open_time")

# Must follow UNMARKED_CTES in the WITH clause.
ALL_OPPOSITE_PAIRS_CTES = f"""
all_openings AS (
    SELECT 'MT4' AS platform, login, symbol, ticket AS id, cmd AS side, open_time,
        ticket IN (FROM excluded4) AS marked
    FROM mt4_trades WHERE cmd IN (0, 1)
    UNION ALL
    SELECT 'MT5', login, symbol, positionid, action, time, positionid IN (FROM excluded5)
    FROM mt5_deals WHERE entry = 0),
opposite AS (
    SELECT platform, login, greatest(a.open_time, b.open_time) AS later,
        a.marked OR b.marked AS marked
    FROM all_openings a JOIN all_openings b USING (platform, login, symbol)
    WHERE a.id < b.id AND a.side <> b.side AND {_OPEN_TIME_DIFF_SECONDS} <= 30)"""

# Must follow UNMARKED_CTES in the WITH clause.
METRICS_CTES = f"""{CLOSED_TRADES_CTES}, {ALL_OPPOSITE_PAIRS_CTES},
counted AS (
    SELECT platform, login, close_time::DATE AS trade_date, true AS short
    FROM closed WHERE hold < 60
    UNION ALL
    SELECT platform, login, later::DATE, false FROM opposite WHERE platform = 'MT5' OR NOT marked),
metrics AS (
    SELECT login, count(*) FILTER (short) AS deals_1_minute,
        count(*) FILTER (NOT short) AS paired_deals_30_sec
    FROM counted GROUP BY platform, login)"""

TRADING_METRICS_REPORT = f"WITH {UNMARKED_CTES}, {METRICS_CTES} FROM metrics"

TRADING_METRICS_TOP5 = f"""{TRADING_METRICS_REPORT}
ORDER BY deals_1_minute DESC, paired_deals_30_sec DESC, login NULLS LAST LIMIT 5"""

UNMARKED_TRADING_METRICS = f"""WITH {UNMARKED_CTES}, {CLOSED_TRADES_CTES}, {ALL_OPPOSITE_PAIRS_CTES}
SELECT platform, login, coalesce(short, 0) AS deals_1_minute,
    coalesce(paired, 0) AS paired_deals_30_sec
FROM (SELECT platform, login, count(*) AS short FROM closed WHERE hold < 60 GROUP BY ALL)
FULL JOIN (SELECT platform, login, count(*) AS paired FROM opposite WHERE NOT marked GROUP BY ALL)
    USING (platform, login)"""

DAILY_TRADING_METRICS = f"""WITH {UNMARKED_CTES}, {METRICS_CTES}
SELECT platform, login, trade_date, count(*) FILTER (short) AS deals_1_minute,
    count(*) FILTER (NOT short) AS paired_deals_30_sec
FROM counted GROUP BY ALL"""

ACCOUNT_WATCHLIST = f"""WITH {ACCOUNT_LINKS_CTES}, {METRICS_CTES},
figures AS (
    SELECT login, sum(deals_1_minute)::BIGINT AS deals_1_minute,
        sum(paired_deals_30_sec)::BIGINT AS paired_deals_30_sec, sum(partners)::BIGINT AS partners
    FROM (SELECT *, 0 AS partners FROM metrics WHERE login IS NOT NULL
        UNION ALL SELECT unnest([login1, login2]), 0, 0, 1 FROM links)
    GROUP BY ALL)
SELECT *, (sign(deals_1_minute) + sign(paired_deals_30_sec) + sign(partners))::INT AS signals
FROM figures"""

MT4_UNMARKED_TRADES = f"""WITH {UNMARKED_CTES}
SELECT *, (epoch_us(close_time) - epoch_us(open_time)) / 1e6 AS hold_seconds FROM trades"""

MT5_UNMARKED_DEALS = f"WITH {UNMARKED_CTES} FROM deals"

MT5_POSITION_PERIODS = f"""WITH {UNMARKED_CTES}, {CLOSED_TRADES_CTES}
FROM periods WHERE open_time IS NOT NULL AND close_time IS NOT NULL"""

_SHORT_TRADE_COUNTS = f"""WITH {UNMARKED_CTES}, {CLOSED_TRADES_CTES}
SELECT login, count(*) AS deals_1_minute, max(close_time) AS last_close_time
FROM closed WHERE hold < 60"""

MT4_SHORT_TRADE_COUNTS = f"{_SHORT_TRADE_COUNTS} AND platform = 'MT4' GROUP BY ALL"

MT5_SHORT_TRADE_COUNTS = f"{_SHORT_TRADE_COUNTS} AND platform = 'MT5' GROUP BY ALL"

UNIFIED_OPENINGS = f"WITH {OPENINGS_CTES} FROM openings"

MT5_OPPOSITE_PAIRS = f"""
SELECT a.deal AS deal1, b.deal AS deal2, login, a.positionid AS positionid1,
    b.positionid AS positionid2, a.time AS open_time1, b.time AS open_time2, symbol,
    a.action AS action1, b.action AS action2, {abs_diff_seconds("a.time", "b.time")} AS time_diff_sec
FROM mt5_deals a JOIN mt5_deals b USING (login, symbol, entry)
WHERE entry = 0 AND positionid1 < positionid2 AND action1 <> action2 AND time_diff_sec <= 30"""

OPPOSITE_PAIR_COUNTS = f"""WITH {UNMARKED_CTES}, {ALL_OPPOSITE_PAIRS_CTES}
SELECT platform, login, count(*) AS all_pairs, count(*) FILTER (NOT marked) AS unmarked_pairs
FROM opposite GROUP BY ALL"""

PAIR_WINDOW_SWEEP = f"""WITH {OPENINGS_CTES},
gaps AS (
    SELECT platform, login, {_OPEN_TIME_DIFF_SECONDS} AS gap
    FROM openings a JOIN openings b USING (platform, login, symbol)
    WHERE a.trade_id < b.trade_id AND a.action <> b.action AND gap <= 300),
windows AS (
    SELECT platform, unnest([1, 5, 10, 30, 60, 300]) AS window_seconds
    FROM (VALUES ('MT4'), ('MT5')) platforms(platform))
SELECT w.platform, window_seconds, count(login) AS pair_count, count(DISTINCT login) AS accounts
FROM windows w LEFT JOIN gaps g ON g.platform = w.platform AND gap <= window_seconds GROUP BY ALL"""

CROSS_PLATFORM_OPPOSITE_PAIRS = f"""WITH {OPENINGS_CTES}
SELECT login, symbol, count(*) AS pair_count, min(least(a.open_time, b.open_time)) AS first_time,
    max(greatest(a.open_time, b.open_time)) AS last_time
FROM openings a JOIN openings b USING (login, symbol)
WHERE a.platform < b.platform AND a.action <> b.action AND {_OPEN_TIME_DIFF_SECONDS} <= 30 GROUP BY ALL"""

HOLD_TIME_DISTRIBUTION = f"""WITH {UNMARKED_CTES}, {CLOSED_TRADES_CTES},
bands AS (
    SELECT platform, from_seconds, count(*) AS trades, count(DISTINCT login) AS accounts
    FROM closed ASOF JOIN (SELECT unnest([0, 1, 10, 30, 60, 300, 3600, 86400]) AS from_seconds)
        ON hold >= from_seconds
    GROUP BY ALL)
SELECT *, sum(trades) OVER (PARTITION BY platform ORDER BY from_seconds)
    / sum(trades) OVER (PARTITION BY platform) AS cumulative_share
FROM bands"""

SHORT_TRADE_RANKING = f"""WITH {UNMARKED_CTES}, {CLOSED_TRADES_CTES}
SELECT *, rank() OVER (ORDER BY short_share DESC, short_trades DESC) AS short_rank FROM (
    SELECT login, count(*) AS closed_trades, count(*) FILTER (hold < 60) AS short_trades,
        short_trades / closed_trades AS short_share, median(hold) AS median_hold_seconds
    FROM closed WHERE login IS NOT NULL GROUP BY login)"""

HEDGED_TIME = f"""WITH {UNMARKED_CTES},
both_open AS (
    SELECT DISTINCT login, symbol, epoch_us(greatest(a.open_time, b.open_time)) AS since,
        epoch_us(least(a.close_time, b.close_time)) AS till
    FROM trades a JOIN trades b USING (login, symbol)
    WHERE a.cmd = 0 AND b.cmd = 1 AND a.close_time > a.open_time AND b.close_time > b.open_time
        AND since < till),
flagged AS (
    SELECT *, coalesce(since > max(till) OVER (PARTITION BY login, symbol ORDER BY since, till
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
    FROM both_open),
spells AS (
    SELECT login, symbol, max(till) - min(since) AS length FROM (
        SELECT *, sum(begins::INT) OVER (PARTITION BY login, symbol ORDER BY since, till) AS spell
        FROM flagged)
    GROUP BY login, symbol, spell)
SELECT login, symbol, sum(length)::BIGINT / 1e6 AS hedged_seconds, count(*) AS spells,
    max(length) / 1e6 AS longest_seconds
FROM spells GROUP BY ALL"""

PEAK_OPEN_TRADES = f"""WITH {UNMARKED_CTES}, {CLOSED_TRADES_CTES}
SELECT login, count(*) AS peak_open, peak_time
FROM (SELECT DISTINCT login, open_time AS peak_time FROM closed) JOIN closed USING (login)
WHERE open_time <= peak_time AND peak_time < close_time GROUP BY login, peak_time
QUALIFY row_number() OVER (PARTITION BY login ORDER BY peak_open DESC, peak_time) = 1"""

_SIDE_COUNTS = """count(*) AS openings, count(*) FILTER (action = 0) AS buys,
    count(*) FILTER (action = 1) AS sells"""

TRADING_SESSIONS = f"""WITH {OPENINGS_CTES},
paused AS (
    SELECT *, open_time > lag(open_time) OVER (PARTITION BY login ORDER BY open_time)
        + INTERVAL 30 MINUTE AS after_pause
    FROM openings WHERE login IS NOT NULL AND open_time IS NOT NULL)
SELECT login, min(open_time) AS session_start, max(open_time) AS session_end, {_SIDE_COUNTS},
    count(DISTINCT symbol) AS symbols
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY login ORDER BY open_time) AS pauses
    FROM paused)
GROUP BY login, pauses"""

SYMBOL_ACTIVITY_ROLLUP = f"""WITH {OPENINGS_CTES}
SELECT CASE grouping(platform, symbol, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'symbol'
        WHEN 3 THEN 'platform' ELSE 'all' END AS grain,
    platform, symbol, month_start, {_SIDE_COUNTS}, count(DISTINCT login) AS accounts
FROM (SELECT *, date_trunc('month', open_time)::DATE AS month_start FROM openings)
GROUP BY ROLLUP (platform, symbol, month_start)"""

POSITION_AUDIT = """
WITH positions AS (
    SELECT positionid, min(time) FILTER (entry = 0) AS opened,
        max(time) FILTER (entry = 1) AS closed,
        count(DISTINCT login) AS logins, count(DISTINCT symbol) AS symbols,
        bool_or(entry IS NULL OR entry NOT IN (0, 1)) AS other, count(*) AS deals,
        min(deal) AS first_deal
    FROM mt5_deals WHERE positionid IS NOT NULL GROUP BY ALL)
SELECT positionid, problem, deals, first_deal
FROM positions, LATERAL (VALUES ('no_open', opened IS NULL), ('no_close', closed IS NULL),
    ('closed_before_open', closed < opened), ('several_logins', logins > 1),
    ('several_symbols', symbols > 1), ('other_entry', other)) problems(problem, applies)
WHERE applies"""

MARK_AUDIT = """
SELECT platform, type, coalesce(starts_with(type, '1'), false) AS excludes,
    count(DISTINCT id) AS marks, count(*) - count(hit) AS orphan_marks, count(hit) AS rows_hit,
    count(DISTINCT login) AS accounts_hit
FROM (SELECT 'MT4' AS platform, type, m.ticket AS id, t.ticket AS hit, login
    FROM mt4_marks m LEFT JOIN mt4_trades t USING (ticket)
    UNION ALL SELECT 'MT5', type, positionid, deal, login
    FROM mt5_marks LEFT JOIN mt5_deals USING (positionid))
GROUP BY ALL"""

DUPLICATE_BOOKINGS = """
SELECT 'MT4' AS platform, min(ticket) AS first_id, max(ticket) AS last_id, count(*) AS bookings,
    login, symbol, open_time AS time
FROM mt4_trades GROUP BY login, open_time, close_time, symbol, cmd HAVING count(*) > 1
UNION ALL SELECT 'MT5', min(deal), max(deal), count(*), login, symbol, time
FROM mt5_deals GROUP BY positionid, login, time, symbol, action, entry HAVING count(*) > 1"""

CROSS_SPELLING_OPPOSITE_PAIRS = f"""WITH {OPENINGS_CTES},
named AS (
    SELECT *, translate(upper(trim(symbol, ' ')), 'АВЕКМНОРСТУХ', 'ABEKMHOPCTYX') AS latin,
        regexp_replace(latin, '(.)[.](M|C|I|R|ECN|MICRO|MINI|PRO|RAW|STD)$', '\\1') AS instrument
    FROM openings)
SELECT platform, login, count(*) AS missed_pairs
FROM named a JOIN named b USING (platform, login, instrument)
WHERE a.symbol <> b.symbol AND a.trade_id < b.trade_id AND a.action <> b.action AND {_OPEN_TIME_DIFF_SECONDS} <= 30
GROUP BY ALL"""

TRADES_WITH_RATES = f"""WITH {UNMARKED_CTES}, {DAILY_RATES_CTE}
SELECT ticket, login, symbol, max(date) FILTER (date < open_time::DATE) AS open_rate_date,
    arg_max(rate, date) FILTER (date < open_time::DATE) AS open_rate,
    arg_max(rate, date) FILTER (date < close_time::DATE AND close_time >= open_time) AS close_rate
FROM trades JOIN daily ON symbol = currency_pair WHERE cmd IN (0, 1) GROUP BY ALL"""

SHORT_TRADE_PROFIT = f"""WITH {UNMARKED_CTES},
earned AS (
    SELECT 'MT4' AS platform, login, epoch_us(close_time) - epoch_us(open_time) AS hold,
        coalesce(profit_cents, 0) AS profit
    FROM trades LEFT JOIN mt4_ledger USING (ticket) WHERE cmd IN (0, 1)
    UNION ALL
    SELECT 'MT5', login,
        epoch_us(max(time) FILTER (entry = 1)) - epoch_us(min(time) FILTER (entry = 0)),
        coalesce(sum(profit_cents) FILTER (action IN (0, 1)), 0)
    FROM deals LEFT JOIN mt5_ledger USING (deal)
    WHERE positionid IS NOT NULL GROUP BY positionid, login)
SELECT platform, login,
    count(*) FILTER (hold < 60e6) AS short_trades,
    count(*) FILTER (hold < 60e6 AND profit > 0) AS short_wins,
    sum(if(hold < 60e6, profit, 0))::BIGINT AS short_profit_cents,
    count(*) FILTER (hold >= 60e6) AS other_trades,
    count(*) FILTER (hold >= 60e6 AND profit > 0) AS other_wins,
    sum(if(hold >= 60e6, profit, 0))::BIGINT AS other_profit_cents
FROM earned WHERE hold >= 0 AND login IS NOT NULL GROUP BY ALL HAVING short_trades > 0"""

LATE_BOOKING_PROFILE = """
WITH booked AS (
    SELECT 'MT4' AS platform, login, epoch_us(open_time) AS event, epoch_us(booked_at) AS booked
    FROM mt4_trades JOIN mt4_ledger USING (ticket)
    UNION ALL
    SELECT 'MT5', login, epoch_us(time), epoch_us(booked_at)
    FROM mt5_deals JOIN mt5_ledger USING (deal)),
timed AS (
    SELECT *, greatest(0, max(event) OVER earlier - event) / 1e6 AS lateness
    FROM booked WHERE event IS NOT NULL AND booked IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY platform ORDER BY booked RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT platform, allowed_seconds, count(lateness) AS bookings,
    count(*) FILTER (lateness > allowed_seconds) AS late_bookings,
    count(DISTINCT login) FILTER (lateness > allowed_seconds) AS late_accounts,
    coalesce(max(lateness), 0) AS max_lateness_seconds
FROM (
    SELECT platform, unnest([0, 60, 3600, 21600, 86400, 604800]) AS allowed_seconds
    FROM (VALUES ('MT4'), ('MT5')) platforms(platform))
LEFT JOIN timed USING (platform) GROUP BY ALL"""
