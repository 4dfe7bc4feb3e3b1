"""Generators for small, dense edge-case tables: nulls, ties, boundary values and malformed text.

All data is synthetic, including the corrupted JSON and CSV.
"""

import datetime
import json
from random import Random

from tests.rows import DST_GAP_START, csv_lines, day, parse_utc
from tickloom.schemas import TRADE_TABLES

SYMBOLS = [
    "EURUSD",
    "EURUSD",
    "EURUSD",
    "BTCUSD",
    "eurusd",
    "EURUSD ",
    "",
    'A "B", c',
    "ЗОЛОТО",
]
MARK_TYPES = ["1", "1", "10", "1 latency", "01", " 1", "１", "", None, '1, "x"', "2"]
ASSETS = ["BTC", "BTC", "ETH", "eth", "A.B", "Ö/X"]

# Bursts span a DST gap, a DST overlap, a month boundary and the Unix epoch.
BURST_START_TIMES = [
    DST_GAP_START - datetime.timedelta(seconds=45),
    DST_GAP_START + datetime.timedelta(minutes=30),
    DST_GAP_START + datetime.timedelta(minutes=59),
    datetime.datetime(2024, 11, 3, 1, 59),
    datetime.datetime(2024, 5, 31, 23, 59),
    datetime.datetime(1969, 12, 31, 23, 59),
]
HOLD_DURATIONS_SECONDS = [
    -1,
    0,
    0.000001,
    1,
    5,
    10,
    10,
    15,
    30,
    59.999999,
    60,
    300,
    1800,
    3600,
    7300,
    86400,
    200000,
]

MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>busy</html>",
    '[{"success": true}]',
    '{"success": true, "timestamp": 1718',
    '{"success": true} trailing',
    '{"success": true}, {"success": true}',
    "{'success': true}",
    '{"success": "true"}',
    '{"success": 1}',
    '{"success": false}',
    '{"Success": true}',
    "{}",
]
EDGE_CASE_TIMESTAMPS = [None, -1, 0, 2**32 - 1, 2**32, 1e9 + 0.5, "1709", 10**30]
EDGE_CASE_RATES = [
    None,
    0,
    -2.5,
    "n/a",
    "12.5",
    "1e3",
    "NaN",
    "Infinity",
    "1e999",
    "5d",
    True,
    [1],
    {},
]
MALFORMED_RECORDS = [
    "",
    "7",
    '7,"cut off',
    '7,a"b',
    '7,"a"b',
    "#7,1",
    " 7,1",
    '"",1',
    ",1",
    "7,1,1",
]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    existing_tables = generate_trade_tables(rng, first_id=1)
    return {
        **existing_tables,
        "trade_csv_lines": _generate_delivery(rng, existing_tables),
        "live_responses": live_responses(rng),
        "timeframe_responses": _generate_timeframe_responses(rng),
        "hourly_rates": _generate_hourly_rates(rng),
        "rate_history": _generate_rate_history(rng),
        "mt4_ledger": _generate_ledger(
            rng, existing_tables["mt4_trades"], time=2, prices=2
        ),
        "mt5_ledger": _generate_ledger(
            rng, existing_tables["mt5_deals"], time=3, prices=1
        ),
        "trade_csv_files": _generate_delivery_files(rng, existing_tables),
    }


def generate_trade_tables(
    rng: Random, first_id: int, num_bursts: int = 170
) -> dict[str, list[tuple]]:
    trades, deals = [], []
    for _ in range(num_bursts):
        login, symbol = rng.choice([-3, 0, 1, 1, 1, *range(2, 22)]), rng.choice(SYMBOLS)
        burst_start = _add_seconds(
            rng.choice(BURST_START_TIMES), rng.randrange(0, 90, 5)
        )
        side = rng.randrange(2)
        base_hold_seconds = rng.choice([10, 15, *HOLD_DURATIONS_SECONDS[::3]])
        for _ in range(rng.choice([1, 2, 4, 8, 14])):
            open_time = _add_seconds(
                burst_start, rng.choice([0, 0, 1, 5, 10, 29.999999, 30, 30.000001])
            )
            close_time = _add_seconds(
                open_time,
                rng.choice([base_hold_seconds, rng.choice(HOLD_DURATIONS_SECONDS)]),
            )
            action = rng.choice([side] * 7 + [0, 1, 2, 3])
            if rng.random() < 0.55:
                trades += [(login, open_time, close_time, symbol, action)] * rng.choice(
                    [1, 1, 1, 2]
                )
                continue
            position_id = rng.choice(
                [0, first_id + len(deals) // 4, *[first_id + len(deals)] * 4]
            )
            deals += [
                (position_id, login, time, symbol, action, entry)
                for time, entry in [
                    (open_time, 0),
                    (close_time, 1),
                    (close_time, rng.randrange(4)),
                ]
                if rng.random() < 0.8
            ]

    def add_keys_and_nulls(rows: list[tuple]) -> list[tuple]:
        return [
            (key, *(None if rng.random() < 0.03 else value for value in row))
            for key, row in enumerate(rows, start=first_id)
        ]

    def generate_marks(num_keys: int) -> list[tuple]:
        sampled_keys = rng.sample(
            range(first_id, first_id + num_keys + 20), num_keys // 5
        )
        return [(key, rng.choice(MARK_TYPES)) for key in sampled_keys]

    return {
        "mt4_trades": add_keys_and_nulls(trades),
        "mt4_marks": generate_marks(len(trades)),
        "mt5_deals": add_keys_and_nulls(deals),
        "mt5_marks": generate_marks(len(deals)),
    }


def live_responses(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(420):
        asset = rng.choice(ASSETS)
        offset_seconds = rng.choice([0, 0, 0.000001, 10.5, 125, 3599.999])
        fetched_at = _add_seconds(
            parse_utc("2024-03-07T00:00"), rng.randrange(24 * 6) * 3600 + offset_seconds
        )
        age_seconds = rng.choice([0, 5, 20, 20, 60, 3600, 3601, -30, -90000, 200000])
        payload = {
            "success": True,
            "timestamp": int(fetched_at.timestamp()) - age_seconds,
            "source": asset,
            "quotes": {"OTHER": "n/a", f"{asset}USD": rng.randrange(1, 90000) / 8},
        }
        corruption_case = rng.randrange(14)
        if corruption_case == 0:
            payload["timestamp"] = rng.choice(EDGE_CASE_TIMESTAMPS)
        elif corruption_case == 1:
            payload["source"] = rng.choice([None, "", 5, asset.swapcase(), ["BTC"]])
        elif corruption_case == 2:
            payload["quotes"][f"{asset}USD"] = rng.choice(EDGE_CASE_RATES)
        elif corruption_case == 3:
            payload["quotes"] = rng.choice(
                [None, [], [1], "x", json.dumps(payload["quotes"])]
            )
        elif corruption_case == 4:
            del payload[rng.choice(list(payload))]
        body = json.dumps(
            payload, indent=rng.choice([None, 2]), ensure_ascii=corruption_case % 2 == 0
        )
        body = rng.choice([body, body, f" {body}\r\n".replace(",\n", ",\r\n")])
        rows += [_generate_response_row(rng, fetched_at, asset, body)] * rng.choice(
            [1, 1, 1, 2]
        )
    return rows


def _generate_timeframe_responses(rng: Random) -> list[tuple]:
    rows = []
    for asset in [*ASSETS, "NEW", "LATE"] * 4:
        fetched_at = parse_utc(
            rng.choice(["2024-03-08T23:30", "2024-03-09T00:00", "2024-03-11T22:00"])
        )
        day_offsets = rng.choice([[-1, 0, 181], [-1, 0, 1, 2, 3, 4, 179, 180, 181]])
        dates = [
            str(fetched_at.date() - datetime.timedelta(day_offset))
            for day_offset in day_offsets
        ]
        quotes = {
            date: rng.choice(
                [{f"{asset}USD": rng.randrange(1, 999) / 7}] * 5
                + [
                    {f"{asset}USD": rng.choice(EDGE_CASE_RATES)},
                    {},
                    None,
                    5,
                    {"OTHER": 1},
                ]
            )
            for date in [*dates, "2024-02-30", "latest", "2024-3-1", "2024-03-02 00:00"]
        }
        body = json.dumps(
            {"success": True, "quotes": rng.choice([quotes] * 6 + [[], None])}
        )
        rows += [_generate_response_row(rng, fetched_at, asset, body)] * rng.choice(
            [1, 2]
        )
    return rows


def _generate_response_row(
    rng: Random, fetched_at: datetime.datetime, asset: str, body: str
) -> tuple:
    status = rng.choice([200] * 20 + [None, 503])
    return (
        fetched_at,
        asset,
        status,
        rng.choice(MALFORMED_BODIES) if rng.random() < 0.15 else body,
    )


def _generate_hourly_rates(rng: Random) -> list[tuple]:
    rows = []
    for pair in ["BTCUSD", "ETHUSD", "ethUSD", "NEWUSD", "USD"]:
        timestamp, rate = parse_utc("2024-02-28T00:00"), 100.0
        rows += [
            (parse_utc("1970-01-01T00:00"), pair, 7.0),
            (parse_utc("1969-12-30T10:30"), pair, 8.0),
        ]
        for _ in range(70):
            timestamp = _add_seconds(
                timestamp, 1800 * rng.choice([1, 1, 2, 2, 2, 6, 6, 6, 12, 14, 48, 52])
            )
            rate = rng.choice([rate, rate, rng.randrange(800, 830) / 8])
            anomalous_rates = [0.0, -1.0, rate * 10, rate / 2, rate * 1.25]
            if pair == "ethUSD":
                anomalous_rates += [float("inf"), float("nan")]
            num_copies = rng.choice([1, 1, 1, 2, 4])
            rows += [
                (timestamp, pair, rng.choice([rate] * 30 + anomalous_rates))
                for _ in range(num_copies)
            ]
    return rows


def _generate_rate_history(rng: Random) -> list[tuple]:
    rows = []
    for pair, num_days in [
        ("BTCUSD", 95),
        ("ETHUSD", 101),
        ("EURUSD ", 3),
        ("FLATUSD", 80),
        ("", 190),
    ]:
        for day_offset in range(num_days):
            rate = 5.0 if pair == "FLATUSD" else rng.uniform(90, 110)
            date = day("2023-12-01") + datetime.timedelta(day_offset)
            num_copies = rng.choice([0, 2] + [1] * 12)
            invalid_rates = [0.0, -1.0, float("inf"), float("nan")]
            rows += [
                (date, pair, rng.choice([rate] * 150 + invalid_rates))
                for _ in range(num_copies)
            ]
    return rows


def _generate_delivery(
    rng: Random, existing_tables: dict[str, list[tuple]]
) -> list[tuple]:
    incoming_tables = generate_trade_tables(rng, first_id=400)
    files = {"orders-unknown": ["1,2"], "mt4_marks-only-header": []}
    for table in TRADE_TABLES:
        records = [
            _format_csv_record(rng, row)
            for row in incoming_tables[table] + existing_tables[table][:8]
        ]
        files[f"{table}-sound"] = records[12:-8]
        files[f"{table}-resent"] = records[-8:]
        files[f"{table}-damaged"] = records[:9] + records[:2] + MALFORMED_RECORDS
        files[f"{table}-repeating"] = records[8:12]
    files["mt4_trades-values"] = [
        f"{key},{login},{time},,X,{cmd}"
        for key, (login, time, cmd) in enumerate(
            [
                ("+5", "2024-02-29 23:59:59.1", "007"),
                ("-9223372036854775808", "", "-2147483648"),
                ("9223372036854775808", "", "0"),
                ("1", "", "2147483648"),
                ("1.0", "", "0"),
                ("１", "", "0"),
                ("1", "2023-02-29 00:00:00", "0"),
                ("1", "2024-01-01 24:00:00", "0"),
                ("1", "2024-01-01 00:00:60", "0"),
                ("1", "2024-01-01T00:00:00", "0"),
                ("1", "2024-01-01 00:00:00.1234567", "0"),
                ("1", "2024-01-01 00:00:00.", "0"),
                ("1", "2024-01-01", "0"),
                ("1", '""', "0"),
                ("1", "", "0\n"),
            ],
            start=9000,
        )
    ] + [",1,,,X,0", ',"1",,,"X",0', ',1,,,"",0']
    return csv_lines(files)


def _generate_ledger(
    rng: Random, rows: list[tuple], time: int, prices: int
) -> list[tuple]:
    def generate_entry(key: int, trade_time: datetime.datetime) -> tuple:
        booked_at = _add_seconds(
            trade_time.replace(second=0, microsecond=0), rng.choice([60] * 9 + [3e7])
        )
        values = (
            booked_at,
            rng.randrange(500),
            *[1.5] * prices,
            rng.randrange(-900, 900),
        )
        return key, *(None if rng.random() < 0.05 else value for value in values)

    matched_entries = [
        generate_entry(row[0], row[time] or DST_GAP_START)
        for row in rows
        if rng.random() < 0.95
    ]
    return [*matched_entries, generate_entry(-1, DST_GAP_START)]


def _generate_delivery_files(
    rng: Random, existing_tables: dict[str, list[tuple]]
) -> list[tuple]:
    incoming_tables = generate_trade_tables(rng, first_id=3000)
    deliveries = {7: [], -1: [], 20: []}

    def add_file(
        delivery_id: int, table: str, file_name: str, records: list[str]
    ) -> None:
        line_ending = rng.choice(["\n", "\r\n"])
        content = line_ending.join(['"head\ner",x', *records]) + rng.choice(
            [line_ending, line_ending, ""]
        )
        deliveries[delivery_id].append((delivery_id, table, file_name, content))

    for table in TRADE_TABLES:
        records = [_format_csv_record(rng, row) for row in incoming_tables[table]]
        add_file(-1, table, "desk/same.csv", records[30:60])
        add_file(
            -1,
            table,
            "desk/damaged.csv",
            [*records[:5], rng.choice(MALFORMED_RECORDS), "x"],
        )
        add_file(-1, table, "desk/same.csv", records[3:8])
        add_file(
            -1,
            table,
            "../null key",
            [*records[8:12], "," * (len(TRADE_TABLES[table]) - 1)],
        )
        add_file(-1, table, "after null key", records[11:14])
        add_file(-1, table, "twice", records[14:16] * 2)
        deliveries[7] += [
            (7, *file[1:]) for file in deliveries[-1][-6:] if ".." not in file[2]
        ]
        add_file(7, table, "desk/same.csv", records[60:])
        add_file(20, table, "desk/damaged.csv", records[:3])
        add_file(
            20,
            table,
            "resent",
            [records[20], _format_csv_record(rng, existing_tables[table][0])] * 2,
        )
    unmarked_keys = sorted(
        set(range(1, 300)) - {key for key, _ in existing_tables["mt4_marks"]}
    )
    mark_types = ["1\n", "1\r\n\r\n7,x", '1 ""\n""', "\\N", "1\r", "a\u2028b", "\n\n"]
    add_file(
        7,
        "mt4_marks",
        "breaks",
        [f'{key},"{rng.choice(mark_types)}"' for key in unmarked_keys[:90]],
    )
    edge_case_contents = [
        "",
        "h",
        "h\n",
        "h\n\n",
        "\ufeffh\r\n-1,a\r",
        "h\n-2,a\rb\r\n",
    ]
    edge_case_contents += [
        'h\n-3,"a\n-4,b\n',
        'h\n-5,a\n-6,a"b\n-7,c\n-8,"d\n-9,e',
        'h\n-10,"a\nb"c\n',
    ]
    for delivery_id in (7, 20):
        deliveries[delivery_id] += [
            (delivery_id, "mt5_marks", "odd", content) for content in edge_case_contents
        ]
        deliveries[delivery_id] += [
            (delivery_id, "orders", "", content) for content in ("h\n1,2", "h")
        ]
    files = [file for delivery_files in deliveries.values() for file in delivery_files]
    return [(file_id, *file) for file_id, file in enumerate(files, start=-5)]


def _format_csv_record(rng: Random, row: tuple) -> str:
    quote_all = rng.random() < 0.3

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = quote_all or value == "" or '"' in text or "," in text
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes and value is not None
            else text
        )

    return ",".join(map(format_field, row))


def _add_seconds(timestamp: datetime.datetime, seconds: float) -> datetime.datetime:
    return timestamp + datetime.timedelta(seconds=seconds)
