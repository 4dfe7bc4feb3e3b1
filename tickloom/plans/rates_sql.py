"""DuckDB SQL equivalents of the queries in `rates`."""

from tickloom.plans.shared_sql import DAILY_RATES_CTE, ROUNDED_AVG_RATE, moscow_date


def _check_responses_sql(table: str) -> str:
    return f"""
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN json_extract(doc, '$.success')::VARCHAR IS DISTINCT FROM 'true' THEN 'not_success'
        END AS failure
    FROM {table}"""


def _finite_number_sql(doc: str, key: str) -> str:
    pointer = f"'/' || replace(replace({key}, '~', '~0'), '/', '~1')"
    number = f"try_cast(json_extract_string({doc}, {pointer}) AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def _truncate_to_hour_sql(epoch_seconds: str) -> str:
    return f"to_timestamp({epoch_seconds} // 3600 * 3600)"


LIVE_CTES = f"""
live_fields AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.timestamp') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract_string(doc, '$.timestamp') AS UINTEGER)::BIGINT END
                AS seconds,
        CASE WHEN json_type(doc, '$.source') = 'VARCHAR'
            THEN json_extract_string(doc, '$.source') END AS source,
        concat(source, 'USD') AS currency_pair,
        {_finite_number_sql("json_extract(doc, '$.quotes')", "currency_pair")} AS rate
    FROM ({_check_responses_sql("live_responses")})),
live AS (
    SELECT *, coalesce(failure, CASE WHEN seconds IS NULL THEN 'bad_timestamp'
        WHEN currency_pair = 'USD' THEN 'no_source' WHEN rate IS NULL THEN 'no_rate' END) AS reason
    FROM live_fields),
quotes AS (
    SELECT {_truncate_to_hour_sql("seconds")} AS date_time, currency_pair, rate, seconds, fetched_at
    FROM live WHERE reason IS NULL)"""

_TIMEFRAME_CTES = rf"""
timeframe AS ({_check_responses_sql("timeframe_responses")}),
listed AS (
    SELECT asset || 'USD' AS currency_pair, fetched_at,
        dense_rank() OVER (PARTITION BY asset ORDER BY fetched_at, body) AS response,
        unnest(map_entries(try_cast(json_extract(doc, '$.quotes') AS MAP(VARCHAR, JSON)))) AS day
    FROM timeframe WHERE failure IS NULL AND json_type(doc, '$.quotes') = 'OBJECT'),
provided AS (
    SELECT DISTINCT try_cast(day.key AS DATE) AS date, currency_pair,
        {_finite_number_sql("day.value", "currency_pair")} AS rate, fetched_at, response
    FROM listed
    WHERE regexp_full_match(day.key, '\d{{4}}-\d\d-\d\d') AND rate <> 0
        AND timezone('UTC', fetched_at)::DATE - date BETWEEN 1 AND 180),
backfill AS (
    SELECT date, currency_pair, rate FROM provided
    QUALIFY response = min(response) OVER (PARTITION BY currency_pair))"""

_HOURLY_VALUES_CTE = """
hourly AS (
    SELECT currency_pair, date_time, avg(rate) AS rate FROM hourly_rates
    WHERE rate > 0 AND isfinite(rate) GROUP BY ALL)"""

_RETURNS_CTES = f"""{DAILY_RATES_CTE},
returns AS (
    SELECT d.*, ln(d.rate / p.rate) AS change
    FROM daily d LEFT JOIN daily p ON p.currency_pair = d.currency_pair AND p.date = d.date - 1)"""


def _daily_averages_sql(hourly_table: str) -> str:
    return f"""
    SELECT {moscow_date("date_time")} AS date, currency_pair, {ROUNDED_AVG_RATE} AS rate,
        count(*) AS quote_count
    FROM {hourly_table} GROUP BY ALL"""


def _compact_hourly_sql(hourly_table: str) -> str:
    return f"""
SELECT date_time, currency_pair, avg(rate) AS rate, count(*) AS quote_count,
    count(DISTINCT rate) AS distinct_rates
FROM {hourly_table}
WHERE rate > 0 AND isfinite(rate) AND epoch_us(date_time) <> 0 AND currency_pair <> 'USD'
GROUP BY ALL"""


def _extend_history_sql(hourly_table: str) -> str:
    return f"""
FROM history UNION ALL SELECT date, currency_pair, rate FROM ({_daily_averages_sql(hourly_table)}) d
WHERE NOT EXISTS (FROM history h WHERE h.currency_pair = d.currency_pair AND h.date >= d.date)"""


PENDING_HOURLY_QUOTES = f"""WITH {LIVE_CTES}
SELECT date_time, currency_pair, rate
FROM quotes ANTI JOIN hourly_rates USING (date_time, currency_pair)"""

LIVE_QUOTE_LOAD = f"FROM hourly_rates UNION ALL FROM ({PENDING_HOURLY_QUOTES})"

RATE_HISTORY_LOAD = f"""WITH {_TIMEFRAME_CTES},
history AS (FROM rate_history UNION ALL FROM backfill ANTI JOIN rate_history USING (currency_pair))
{_extend_history_sql("hourly_rates")}"""

RATE_STORE_FIRST_RUN = f"""WITH {LIVE_CTES}, {_TIMEFRAME_CTES}, history AS (FROM backfill)
{_extend_history_sql("quotes")}"""

HISTORY_SCHEDULED_RUNS = f"""WITH {LIVE_CTES},
kept AS (
    SELECT *, {moscow_date("date_time")} AS date,
        to_timestamp(ceil((epoch_us(fetched_at) - 68400e6) / 86400e6) * 86400 + 68400) AS run
    FROM quotes QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY currency_pair, date_time))
SELECT date, currency_pair, {ROUNDED_AVG_RATE} AS rate, count(*) AS quote_count, run AS written_at
FROM kept k WHERE NOT EXISTS (
    FROM kept e WHERE e.currency_pair = k.currency_pair AND e.run < k.run AND e.date >= k.date)
GROUP BY ALL"""

HISTORY_BACKFILL = f"WITH {_TIMEFRAME_CTES} FROM backfill"

DAILY_AVERAGE_RATES = _daily_averages_sql("hourly_rates")

HISTORY_RESTATEMENT = f"""WITH averages AS ({DAILY_AVERAGE_RATES})
SELECT date, currency_pair, a.rate, if(count(h.rate) > 0, 'replaced', 'inserted') AS outcome,
    count(h.rate) AS old_rows
FROM averages a LEFT JOIN rate_history h USING (date, currency_pair) GROUP BY ALL
UNION ALL SELECT *, 'kept', 0 FROM rate_history ANTI JOIN averages USING (date, currency_pair)"""

HOURLY_TABLE_COMPACTION = _compact_hourly_sql("hourly_rates")

RATE_STORE_UPKEEP = f"""WITH {_TIMEFRAME_CTES},
history AS (FROM rate_history UNION ALL FROM backfill ANTI JOIN rate_history USING (currency_pair)),
loaded AS ({LIVE_QUOTE_LOAD}),
compacted AS ({_compact_hourly_sql("loaded")})
{_extend_history_sql("compacted")}"""

RAW_QUOTE_LOG = f"""WITH {LIVE_CTES}
SELECT date_trunc('second', fetched_at) AS date_time, body AS raw_response,
    strftime({moscow_date("fetched_at")}, '%Y%m%d')::INT AS day_key
FROM live WHERE failure IS NULL"""

REJECTED_RESPONSES = f"""WITH {LIVE_CTES}, {_TIMEFRAME_CTES}
FROM (SELECT 'live' AS feed, fetched_at, asset, http_status, body, reason FROM live
    UNION ALL SELECT 'timeframe', fetched_at, asset, http_status, body, failure FROM timeframe)
WHERE reason IS NOT NULL"""

_MOSCOW_TIME = "timezone('Europe/Moscow', date_time)"
_MOSCOW_TIME_STRING = f"""strftime({_MOSCOW_TIME}, '%Y-%m-%d %H:%M:%S.%g')
    || printf(' +%02d00', (epoch_ms({_MOSCOW_TIME}) - epoch_ms(date_time)) // 3600000)"""

QUOTE_TABLES_CSV_EXPORT = f"""
SELECT 'raw' AS table_name, {_MOSCOW_TIME_STRING} AS time_text, raw_response, NULL AS currency_pair,
    NULL AS rate
FROM ({RAW_QUOTE_LOG})
UNION ALL SELECT 'hourly', {_MOSCOW_TIME_STRING}, NULL, currency_pair, rate FROM hourly_rates
UNION ALL SELECT 'history', date || ' 00:00:00', NULL, currency_pair, rate FROM rate_history"""

HOURLY_QUOTES_WITH_DEFAULTS = f"""WITH {LIVE_CTES}
SELECT {_truncate_to_hour_sql("coalesce(seconds, 0)")} AS date_time, currency_pair, coalesce(rate, 0) AS rate,
    seconds IS NULL OR source IS NULL OR live.rate IS NULL AS defaulted
FROM live WHERE failure IS NULL"""

PENDING_HISTORY_DAYS = f"""FROM ({DAILY_AVERAGE_RATES}) d WHERE NOT EXISTS (
    FROM rate_history h WHERE h.currency_pair = d.currency_pair AND h.date >= d.date)"""

DAILY_RATE_BARS = f"""WITH {_HOURLY_VALUES_CTE}
SELECT currency_pair, {moscow_date("date_time")} AS date, arg_min(rate, date_time) AS open_rate,
    max(rate) AS high_rate, min(rate) AS low_rate, arg_max(rate, date_time) AS close_rate,
    avg(rate) AS mean_rate, count(*) AS hours_quoted
FROM hourly GROUP BY ALL"""

HOURLY_RATE_FILL = f"""WITH {_HOURLY_VALUES_CTE},
carried AS (
    SELECT currency_pair, rate, date_time AS quoted_at,
        to_timestamp((floor(epoch(date_time) / 3600) + unnest(range(26))) * 3600) AS hour,
        max(date_time) OVER (PARTITION BY currency_pair) AS last_quoted
    FROM hourly)
SELECT currency_pair, hour AS date_time, rate, quoted_at, quoted_at < hour AS filled FROM carried
WHERE hour <= last_quoted AND epoch_us(hour) - epoch_us(quoted_at) BETWEEN 0 AND 86400e6
QUALIFY quoted_at = max(quoted_at) OVER (PARTITION BY currency_pair, hour)"""

CROSS_RATES = f"""WITH {_HOURLY_VALUES_CTE}
SELECT h.currency_pair, h.date_time, h.rate, max(b.date_time) AS base_time,
    arg_max(h.rate / b.rate, b.date_time) AS cross_rate
FROM hourly h LEFT JOIN (FROM hourly WHERE currency_pair = 'BTCUSD') b
    ON epoch_us(h.date_time) - epoch_us(b.date_time) BETWEEN 0 AND 21600e6
WHERE h.currency_pair <> 'BTCUSD' GROUP BY ALL"""

ROLLING_RATE_STATISTICS = f"""WITH {_RETURNS_CTES}
SELECT currency_pair, d.date, d.rate, avg(e.rate) FILTER (d.date - e.date < 7) AS mean_7d,
    avg(e.rate) FILTER (d.date - e.date < 30) AS mean_30d,
    stddev_samp(e.change) FILTER (d.date - e.date < 30) AS volatility_30d,
    d.rate / max(e.rate) AS share_of_peak
FROM daily d JOIN returns e USING (currency_pair) WHERE e.date <= d.date
GROUP BY currency_pair, d.date, d.rate"""

NEXT_DAY_RATE_FORECAST = f"""WITH {_RETURNS_CTES},
lines AS (
    SELECT currency_pair, count(*) AS examples, regr_intercept(b.change, a.change) AS intercept,
        regr_slope(b.change, a.change) AS slope
    FROM returns a JOIN returns b USING (currency_pair)
    WHERE b.date = a.date + 1 AND a.change IS NOT NULL
    GROUP BY ALL HAVING examples >= 30 AND count(DISTINCT a.change) > 1)
SELECT lines.*, date + 1 AS forecast_date,
    rate * exp(intercept + slope * coalesce(change, 0)) AS forecast_rate
FROM lines JOIN returns USING (currency_pair)
QUALIFY date = max(date) OVER (PARTITION BY currency_pair)"""

POLLING_GAPS = f"""WITH {LIVE_CTES},
polls AS (SELECT asset, failure, floor(epoch(fetched_at) / 10800)::BIGINT AS slot FROM live),
due AS (
    SELECT asset, unnest(generate_series(min(slot), (SELECT max(slot) FROM polls))) AS slot
    FROM polls GROUP BY asset),
missed AS (
    SELECT asset, slot, count(failure) AS failures,
        slot - row_number() OVER (PARTITION BY asset ORDER BY slot) AS run
    FROM due LEFT JOIN polls USING (asset, slot)
    GROUP BY asset, slot HAVING count(polls.slot) = count(failure))
SELECT asset, to_timestamp(min(slot) * 10800) AS gap_start,
    to_timestamp((max(slot) + 1) * 10800) AS gap_end, count(*) AS missed_slots,
    sum(failures)::BIGINT AS failed_responses, max(slot) = (SELECT max(slot) FROM polls) AS ongoing
FROM missed GROUP BY asset, run"""

HISTORY_GAPS = f"""
WITH gaps AS (
    SELECT currency_pair, date + 1 AS first_missing,
        lead(date) OVER (PARTITION BY currency_pair ORDER BY date) - 1 AS last_missing
    FROM rate_history QUALIFY first_missing <= last_missing),
polled AS (SELECT DISTINCT currency_pair, {moscow_date("date_time")} AS date FROM hourly_rates)
SELECT *, last_missing - first_missing + 1 AS missing_days,
    (SELECT count(*) FROM polled p WHERE p.currency_pair = g.currency_pair
        AND date BETWEEN first_missing AND last_missing) AS fillable_days
FROM gaps g"""

FEED_HEALTH = f"""WITH {LIVE_CTES}
SELECT asset, {moscow_date("fetched_at")} AS date, count(*) AS responses, count(age) AS quote_count,
    count(*) - count(DISTINCT (fetched_at, http_status, body)) AS repeats,
    count(*) FILTER (age > 3600) AS stale_quotes, median(age) AS median_age_seconds,
    max(age) AS max_age_seconds
FROM (SELECT *, if(reason IS NULL, floor(epoch(fetched_at))::BIGINT - seconds, NULL) AS age
    FROM live)
GROUP BY ALL"""

PROVIDER_RECONCILIATION = f"""WITH {_TIMEFRAME_CTES},
polled AS (
    SELECT currency_pair, {moscow_date("date_time")} AS date, avg(rate) AS polled_rate
    FROM hourly_rates WHERE rate > 0 AND isfinite(rate) GROUP BY ALL),
newest AS (
    SELECT currency_pair, date, last(rate ORDER BY fetched_at, rate) AS provider_rate
    FROM provided GROUP BY ALL)
SELECT *, polled_rate / provider_rate AS ratio, CASE WHEN ratio IS NULL THEN 'no_provider_rate'
    WHEN ratio BETWEEN 0.99 AND 1.01 THEN 'agrees' ELSE 'differs' END AS verdict
FROM polled LEFT JOIN newest USING (currency_pair, date)"""

RATE_SPIKES = f"""WITH {_HOURLY_VALUES_CTE}
SELECT *, rate / neighbour_median AS ratio FROM (
    SELECT currency_pair, h.date_time, h.rate, count(*) AS neighbours,
        median(n.rate) AS neighbour_median
    FROM hourly h JOIN hourly n USING (currency_pair)
    WHERE abs(epoch_us(h.date_time) - epoch_us(n.date_time)) BETWEEN 1 AND 43200e6 GROUP BY ALL)
WHERE neighbours >= 3 AND rate NOT BETWEEN 0.8 * neighbour_median AND 1.25 * neighbour_median"""

FROZEN_RATE_RUNS = """
WITH highest AS (
    SELECT currency_pair, date_time, max(rate) AS rate FROM hourly_rates
    WHERE rate > 0 AND isfinite(rate) GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY currency_pair ORDER BY date_time)
        - row_number() OVER (PARTITION BY currency_pair, rate ORDER BY date_time) AS run
    FROM highest)
SELECT currency_pair, min(date_time) AS run_start, max(date_time) AS run_end, rate,
    count(*) AS hours_quoted
FROM numbered GROUP BY currency_pair, rate, run HAVING hours_quoted >= 3"""
