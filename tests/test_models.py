"""Model tests: held-out accuracy, label leakage, and persistence."""

import dataclasses
import math

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.rows import frame, logs, make_trade
from tickloom.jobs import training
from tickloom.models import anomalies
from tickloom.models.segments import STYLE_FEATURES, SegmentModel
from tickloom.plans import accounts
from tickloom.plans.shared_sql import CLOSED_TRADES_CTES, UNMARKED_CTES
from tickloom.sources.inputs import read_trade_logs


def run_mark_forecast(trade_logs, model_dir):
    return training.predict_marks(
        trade_logs.mt4_trades,
        trade_logs.mt4_marks,
        accounts.MARK_CUTOFF,
        str(model_dir),
    )


def test_scores_every_trade_from_cutoff_onward(spark, data_dir):
    sql = f"""WITH {UNMARKED_CTES} SELECT ticket, ticket IN (FROM excluded4) FROM mt4_trades
    WHERE cmd IN (0, 1) AND open_time >= '2024-06-01'"""
    actual = collect_sorted_rows(accounts.mark_prediction(spark, data_dir))
    assert [row[:2] for row in actual] == collect_sorted_rows(run_sql(data_dir, sql))
    assert all(0 <= score <= 1 for _, _, score in actual)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_mark_prediction_meets_auc_threshold_on_held_out_trades(
    spark, data_root, scale, tmp_path
):
    scores_df, auc = run_mark_forecast(
        read_trade_logs(spark, str(data_root / scale)), tmp_path
    )
    rows = collect_sorted_rows(scores_df)
    positives = np.array([[score] for _, excluded, score in rows if excluded])
    negatives = np.array([score for _, excluded, score in rows if not excluded])
    assert auc == pytest.approx(
        np.mean(positives > negatives) + np.mean(positives == negatives) / 2
    )
    assert auc >= 0.7


def test_held_out_labels_do_not_leak_into_scores(spark, regular_dir, tmp_path):
    trade_logs = read_trade_logs(spark, regular_dir)
    held_out_df = trade_logs.mt4_trades.filter(
        "open_time >= TIMESTAMP_NTZ '2024-06-01'"
    )
    train_marks_df = trade_logs.mt4_marks.join(held_out_df, "ticket", "left_anti")
    masked_logs = dataclasses.replace(trade_logs, mt4_marks=train_marks_df)
    baseline = run_mark_forecast(trade_logs, tmp_path / "a")
    masked = run_mark_forecast(masked_logs, tmp_path / "b")
    assert collect_sorted_rows(baseline.scores.drop("excluded")) == collect_sorted_rows(
        masked.scores.drop("excluded")
    )
    assert masked.area_under_roc is None


def test_segments_have_exact_features_and_low_within_cluster_variance(spark, any_dir):
    sql = f"""WITH {UNMARKED_CTES}, {CLOSED_TRADES_CTES}
    SELECT login, ln(count(*)), avg((hold < 60)::INT), avg(ln(1 + hold)) FROM closed
    WHERE login IS NOT NULL GROUP BY ALL"""
    actual = accounts.account_segments(spark, any_dir).toArrow()
    assert_rows_equal(
        actual.drop_columns("segment"), collect_sorted_rows(run_sql(any_dir, sql))
    )
    if actual.num_rows == 0:
        return
    segments = actual["segment"].to_numpy()
    points = np.column_stack([actual[feature] for feature in STYLE_FEATURES])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == segments) >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_reloaded_model_uses_all_five_segments_and_assigns_new_accounts(
    spark, tmp_path
):
    schema = "login long, " + ", ".join(
        f"{feature} double" for feature in STYLE_FEATURES
    )
    values = [0.0] * 300 + [0.001, 0.1, 10.0, 1000.0]
    train_df = frame(
        spark, [(login, value, 0.5, 2.0) for login, value in enumerate(values)], schema
    )
    SegmentModel.fit(train_df).save(str(tmp_path / "model"))
    model = SegmentModel.load(str(tmp_path / "model"))
    scoring_df = train_df.union(frame(spark, [(-1, 990.0, 0.5, 2.0)], schema))
    segment_by_login = dict(
        collect_sorted_rows(model.assign(scoring_df).select("login", "segment"))
    )
    assert set(segment_by_login.values()) == set(range(5))
    assert segment_by_login[-1] == segment_by_login[303]


def test_injected_anomalies_rank_highest(spark):
    def make_daily_trades(login, hour=8, cmd=0, hold=600, symbol=None):
        open_times = (86400 * n + 3600 * hour for n in range(20))
        return [
            make_trade(login, t, cmd, t + hold, symbol or f"S{login}")
            for t in open_times
        ]

    trades = [row for login in range(100, 160) for row in make_daily_trades(login)]
    trades += (
        make_daily_trades(1, hold=5)
        + make_daily_trades(2, hour=23)
        + make_daily_trades(3)
        + make_daily_trades(3, cmd=1)
    )
    for _ in range(4):
        trades += make_daily_trades(4, symbol="X") + make_daily_trades(
            5, cmd=1, symbol="X"
        )
    scores_df = anomalies.score_anomalies(
        anomalies.compute_account_features(logs(spark, mt4_trades=trades))
    )
    assert_rows_equal(
        scores_df.filter("queue_rank <= 5").select("login", "main_sign"),
        [
            (1, "short_share"),
            (2, "odd_hours"),
            (3, "pairs_per_opening"),
            (4, "partners"),
            (5, "partners"),
        ],
    )


def test_anomaly_scores_sum_negative_log_tail_probabilities(spark, data_dir):
    rows = accounts.account_anomaly_scores(spark, data_dir).toArrow().to_pylist()
    bins = np.array(
        [
            [math.ceil(math.log1p(r[c]) * 1000) for c in anomalies.ANOMALY_FEATURES]
            for r in rows
        ]
    )
    assert len({row["login"] for row in rows}) == len(rows)
    for row, row_bins in zip(rows, bins):
        assert row["score"] == pytest.approx(
            -np.log((bins >= row_bins).mean(axis=0)).sum(), abs=1e-5
        )
        assert row["queue_rank"] == 1 + sum(
            other["score"] > row["score"] for other in rows
        )
