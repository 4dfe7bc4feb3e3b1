"""Compare one-to-one matching with a maximum bipartite matching found by augmenting paths."""

import datetime
from collections import defaultdict

from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tickloom.operators.trades import matching
from tickloom.plans.shared_sql import OPENINGS_CTES
from tickloom.plans.trades import one_to_one_opposite_matches

MATCH_WINDOW = datetime.timedelta(seconds=30)


def maximum_matching_size(buys: list, sells: list) -> int:
    buy_by_sell = {}

    def try_augment(buy: int, visited: set) -> bool:
        for sell, time in enumerate(sells):
            if abs(time - buys[buy]) <= MATCH_WINDOW and sell not in visited:
                visited.add(sell)
                if sell not in buy_by_sell or try_augment(buy_by_sell[sell], visited):
                    buy_by_sell[sell] = buy
                    return True
        return False

    return sum(try_augment(buy, set()) for buy in range(len(buys)))


def brute_force_matching(data_dir: str) -> list[tuple]:
    sql = f"WITH {OPENINGS_CTES} SELECT login, symbol, action, open_time FROM openings WHERE action < 2"
    sides_by_key = defaultdict(lambda: ([], []))
    for login, symbol, action, time in collect_sorted_rows(
        run_sql(data_dir, sql).drop_null()
    ):
        sides_by_key[login, symbol][action].append(time)
    return [
        (*key, len(buys), len(sells), maximum_matching_size(buys, sells))
        for key, (buys, sells) in sides_by_key.items()
        if buys and sells
    ]


def test_finds_maximum_matching(spark, data_dir):
    assert_rows_equal(
        one_to_one_opposite_matches(spark, data_dir), brute_force_matching(data_dir)
    )


def test_matching_is_independent_of_fan_in(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(matching, "FAN_IN", 2)
    assert_rows_equal(
        one_to_one_opposite_matches(spark, awkward_dir),
        brute_force_matching(awkward_dir),
    )
