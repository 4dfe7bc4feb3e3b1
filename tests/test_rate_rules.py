"""Rules for transforming responses into rates, tested on cases small enough to check by hand.

The malformed response bodies are synthetic.
"""

from tests.compare import assert_rows_equal
from tests.rows import day, frame, quote, timeframe, parse_utc
from tickloom.operators.rates import history, responses
from tickloom.schemas import HOURLY_RATES, RATE_HISTORY, RESPONSES


def body(timestamp="7200", source='"BTC"', quotes='{"BTCUSD": 5}') -> str:
    return f'{{"success": true, "timestamp": {timestamp}, "source": {source}, "quotes": {quotes}}}'


def parse_live_bodies(spark, bodies):
    rows = [(parse_utc("2024-06-01"), "BTC", 200, text) for text in bodies]
    return responses.parse_live(frame(spark, rows, RESPONSES))


def test_assigns_first_matching_rejection_reason(spark):
    reasons = {
        None: "not_json",
        body()[:-1]: "not_json",
        body() + " x": "not_json",
        body() + "]": "not_json",
        body() + ", true": "not_json",
        body() + ", true, null": "not_json",
        body() + ",true] <html>": "not_json",
        f"[{body()}]": "not_json",
        '{"success": true, "success": false}': "not_success",
        '{"success": false, "terms": "x", "terms": "x", ' + body()[1:]: None,
        body(quotes='{"BTCUSD": "n/a", "BTCUSD": 5}'): None,
        '{"success": "true"}': "not_success",
        '{"timestamp": 1}': "not_success",
        body(timestamp="1718506923000", source="null"): "bad_timestamp",
        body(timestamp='"7200"'): "bad_timestamp",
        body(timestamp="7200.5"): "bad_timestamp",
        body(source='""', quotes='{"USD": 5}'): "no_source",
        body(source="5", quotes='{"5USD": 5}'): "no_source",
        body(source='"btc"'): "no_rate",
        body(quotes="[]"): "no_rate",
        body(quotes='{"BTCUSD": 1e999}'): "no_rate",
        body(quotes='{"BTCUSD": "NaN"}'): "no_rate",
        body(quotes='{"BTCUSD": true}'): "no_rate",
        body(quotes='{"ETHUSD": "n/a", "BTCUSD": "-0.5"}'): None,
        body(timestamp="4294967295", quotes='{"BTCUSD": 0}'): None,
    }
    assert_rows_equal(
        parse_live_bodies(spark, reasons).select("body", "reason"),
        list(reasons.items()),
    )


def test_both_feeds_keep_last_duplicate_json_key_in_new_session(spark):
    def make_responses_df(*bodies: str):
        rows = [(parse_utc("2024-06-02"), "BTC", 200, text) for text in bodies]
        return frame(spark.newSession(), rows, RESPONSES)

    live_df = responses.parse_live(
        make_responses_df(body(quotes='{"BTCUSD": 1, "BTCUSD": 2}'))
    )
    assert_rows_equal(live_df.select("rate"), [(2.0,)])
    payload = body(quotes='{"latest": {}, "2024-06-01": {"BTCUSD": 3}, "latest": {}}')
    timeframe_df = responses.parse_timeframe(
        make_responses_df(payload, payload + ",true] <html>")
    )
    assert_rows_equal(
        timeframe_df.selectExpr("failure", "size(days)"),
        [(None, 1), ("not_json", None)],
    )


def test_invalid_field_uses_default_without_affecting_other_fields(spark):
    bodies = [
        body(),
        body(timestamp="-1"),
        body(source="7", quotes='{"USD": 2}'),
        body(quotes="1"),
    ]
    hour = parse_utc("1970-01-01T02:00")
    epoch = parse_utc("1970-01-01")
    assert_rows_equal(
        responses.select_quotes_with_defaults(parse_live_bodies(spark, bodies)),
        [
            (hour, "BTCUSD", 5.0, False),
            (epoch, "BTCUSD", 5.0, True),
            (hour, "USD", 2.0, True),
            (hour, "BTCUSD", 0.0, True),
        ],
    )


def test_hour_uses_quote_time_and_log_day_uses_fetch_time(spark):
    response_rows = [quote("2024-06-15T20:59:50", 5, fetched="2024-06-15T21:00:10.9")]
    live_df = responses.parse_live(frame(spark, response_rows, RESPONSES))
    assert_rows_equal(
        responses.select_valid_quotes(live_df).select("date_time"),
        [(parse_utc("2024-06-15T20:00"),)],
    )
    assert_rows_equal(
        responses.select_valid_quotes(live_df, "Asia/Kolkata").select("date_time"),
        [(parse_utc("2024-06-15T20:30"),)],
    )
    expected_log_row = (parse_utc("2024-06-15T21:00:10"), response_rows[0][3], 20240616)
    assert_rows_equal(
        responses.build_raw_log_rows(live_df).drop("quote"), [expected_log_row]
    )


def test_daily_averages_use_local_days_and_round_half_to_even(spark):
    rows = [
        (parse_utc("2024-06-15T20:00"), "A", 0.125),
        (parse_utc("2024-06-15T21:00"), "A", 1.01),
        (parse_utc("2024-06-16T20:00"), "A", 1.02),
        (parse_utc("2024-06-16T20:00"), "B", 1e307),
    ]
    assert_rows_equal(
        history.compute_daily_averages(frame(spark, rows, HOURLY_RATES)),
        [
            (day("2024-06-15"), "A", 0.12, 1),
            (day("2024-06-16"), "A", 1.02, 2),
            (day("2024-06-16"), "B", 1e307, 1),
        ],
    )


def test_each_pair_has_its_own_high_water_mark(spark):
    daily_rows = [(day(f"2024-06-0{n}"), pair, 1.0) for n in (1, 2, 3) for pair in "AB"]
    existing_df = frame(spark, [(day("2024-06-02"), "A", 9.0)], RATE_HISTORY)
    actual_df = history.filter_new_days(
        frame(spark, daily_rows, RATE_HISTORY), existing_df
    )
    assert_rows_equal(
        actual_df, [row for row in daily_rows if row[1] == "B" or row[0].day == 3]
    )


def test_backfill_uses_only_valid_days_from_one_response(spark):
    rates = {
        "2023-12-03": 1,
        "2023-12-04": 0.123456789,
        "2024-02-30": 1,
        "2024-05-27": "n/a",
        "2024-05-28": None,
        "2024-05-29": 0,
        "2024-05-30": -1,
        "2024-05-31": "5",
        "2024-06-01": 1,
    }
    response_rows = [
        timeframe("2024-06-01T01:00", {"2024-05-31": 0}),
        *[timeframe("2024-06-01T23:00", rates)] * 2,
        timeframe("2024-06-02T00:00", {"2024-05-29": 7}),
    ]
    parsed_df = responses.parse_timeframe(frame(spark, response_rows, RESPONSES))
    assert_rows_equal(
        history.build_backfill_rows(responses.select_provider_days(parsed_df)),
        [
            (day("2023-12-04"), "BTCUSD", 0.123456789),
            (day("2024-05-30"), "BTCUSD", -1.0),
            (day("2024-05-31"), "BTCUSD", 5.0),
        ],
    )


def test_scheduled_runs_ignore_late_quotes_and_skipped_days(spark):
    response_rows = [
        quote("2024-06-02T09:00", 10),
        quote("2024-06-02T09:30", 99),
        quote("2024-06-02T19:00", 20),
        quote("2024-06-02T18:00", 99, fetched="2024-06-02T19:00:00.000001"),
        quote("2024-06-01T09:00", 99, fetched="2024-06-03T09:00"),
        quote("2024-06-02T21:00", 30),
    ]
    quotes_df = responses.select_valid_quotes(
        responses.parse_live(frame(spark, response_rows, RESPONSES))
    )
    assert_rows_equal(
        history.compute_scheduled_history(quotes_df),
        [
            (day("2024-06-02"), "BTCUSD", 15.0, 2, parse_utc("2024-06-02T19:00")),
            (day("2024-06-03"), "BTCUSD", 30.0, 1, parse_utc("2024-06-03T19:00")),
        ],
    )
