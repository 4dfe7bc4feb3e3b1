"""The small-bucket and skewed-bucket paths find the same windows, and small buckets stay cheap."""

from random import Random

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.effort import largest_row_count
from tests.test_skew import generate_openings, reference_best_windows
from tickloom.operators.trades import sliding_pairs
from tickloom.plans.accounts import account_pairs_any_window
from tickloom.plans.accounts_sql import ACCOUNT_PAIRS_ANY_WINDOW


def test_small_bucket_produces_only_two_intermediate_rows_per_opening(spark):
    login = "id div 8 * 2 + id % 2"
    micros = "(id div 8 * 600 + 26 + id % 8) * 1000000"
    openings_df = generate_openings(spark, 4000, login, "id % 2", micros)
    with largest_row_count(spark) as peak_rows:
        result_df = sliding_pairs.find_sliding_account_pairs(openings_df)
        assert_rows_equal(
            result_df, [(login1, login1 + 1, 16) for login1 in range(0, 1000, 2)]
        )
    assert peak_rows[0] == 2 * 4000


@pytest.mark.parametrize("crowded_above", [0, 300], ids=["all crowded", "some crowded"])
def test_finds_best_window_regardless_of_skew_threshold(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(sliding_pairs, "CROWDED_BUCKET", crowded_above)
    rng = Random(7)
    account_profiles = [
        ([0, 1, 2], 300, 60),
        ([0], 200, 60),
        *[([1], 14, 60)] * 40,
        *[([0, 1], 2, 60)] * 40,
    ]
    account_profiles += [([0, 1, 3], 25, 60)] * 4 + [([0, 1, 3], 20, 200)] * 12
    rows = [
        (login, rng.choice(sides), rng.randrange(-40, end) * 10**6 + rng.randrange(2))
        for login, (sides, count, end) in enumerate(account_profiles)
        for _ in range(count)
    ]
    column_exprs = (
        f"array({', '.join(map(str, column))})[id]" for column in zip(*rows)
    )
    openings_df = generate_openings(spark, len(rows), *column_exprs)
    assert_rows_equal(
        sliding_pairs.find_sliding_account_pairs(openings_df),
        reference_best_windows(rows),
    )


def test_skewed_bucket_path_matches_sql_on_edge_cases(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(sliding_pairs, "CROWDED_BUCKET", 0)
    result_df = account_pairs_any_window(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, ACCOUNT_PAIRS_ANY_WINDOW)
