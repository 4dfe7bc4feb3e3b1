"""Queries for account pair detection, network analysis and modelling."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import trade_reports, training
from tickloom.models import anomalies
from tickloom.operators.network import (
    centrality,
    communities,
    distances,
    flows,
    rings,
    triangles,
)
from tickloom.operators.trades import (
    account_pairs,
    marks,
    mirrors,
    profits,
    similarity,
    sliding_pairs,
)
from tickloom.plans.shared import (
    read_account_links,
    read_openings,
    read_unmarked_trades,
)
from tickloom.sources.inputs import read_input, read_ledgers, read_trade_logs
from tickloom.sources.scratch import new_scratch_path

# The mark model is trained on trades opened before this date and scores the rest.
MARK_CUTOFF = datetime.date(2024, 6, 1)


def account_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the account pairs with over 10 opposite trade pairs in one symbol and bucket."""
    logs = read_trade_logs(spark, data_dir)
    return trade_reports.export_account_pairs(logs, new_scratch_path(spark, "reports"))


def bucket_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket and symbol in which two accounts have over 10 opposite trade pairs."""
    return account_pairs.find_opposite_episodes(read_openings(spark, data_dir))


def account_pair_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reported pair's episodes, opposite trade counts, time range and symbols."""
    return account_pairs.summarize_episodes(bucket_pair_counts(spark, data_dir))


def account_pair_exclusivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each reported account's active buckets traded against its partner."""
    return account_pairs.compute_pair_exclusivity(read_openings(spark, data_dir))


def account_pair_profit_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit transferred within each reported pair and both accounts' volumes."""
    return profits.compute_profit_transfers(
        read_trade_logs(spark, data_dir), read_ledgers(spark, data_dir)
    )


def account_pairs_any_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find opposite-trading account pairs over 30-second sliding windows instead of fixed buckets."""
    return sliding_pairs.find_sliding_account_pairs(read_openings(spark, data_dir))


def same_side_account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that trade on the same side in the same symbol and bucket."""
    return account_pairs.find_same_side_pairs(read_openings(spark, data_dir))


def mirrored_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MT4 account pairs whose opposite trades have closely matching open and close times."""
    return mirrors.find_mirrored_accounts(read_unmarked_trades(spark, data_dir))


def busiest_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's ten busiest buckets, where opposite trades can be coincidental."""
    return account_pairs.crowded_buckets(read_openings(spark, data_dir))


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose full trading histories have high Jaccard similarity."""
    return similarity.find_similar_logins(read_openings(spark, data_dir))


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings, the connected components of the account graph."""
    return rings.rings(read_account_links(spark, data_dir))


def ring_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ring is bipartite and, if so, assign each account to a side."""
    return rings.bipartition_rings(read_account_links(spark, data_dir))


def ring_profit_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ring account's inflows and outflows to show where profits accumulate."""
    return flows.compute_net_flows(account_pair_profit_transfer(spark, data_dir))


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked account's PageRank in the opposite-trading network."""
    return centrality.compute_page_rank(read_account_links(spark, data_dir))


def account_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-core numbers to distinguish dense groups from accounts linked only to a hub."""
    return centrality.core_numbers(read_account_links(spark, data_dir))


def account_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked account's triangle count and clustering coefficient."""
    return triangles.clustering(read_account_links(spark, data_dir))


def hops_from_marked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked account's hop count to the nearest frequently marked account."""
    origins = marks.find_frequently_marked_logins(read_trade_logs(spark, data_dir))
    return distances.compute_hops_to_origins(
        read_account_links(spark, data_dir), origins
    )


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split large rings into dense communities of at most 25 accounts."""
    return communities.communities(read_account_links(spark, data_dir))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five trading styles, and save the model."""
    logs = read_trade_logs(spark, data_dir)
    return training.segment_accounts(logs, new_scratch_path(spark, "segment-model"))


def account_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts for review by anomaly score, most anomalous first."""
    return anomalies.score_anomalies(
        anomalies.compute_account_features(read_trade_logs(spark, data_dir))
    )


def mark_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical marks and predict each newer MT4 trade's probability of exclusion."""
    trades, trade_marks = (
        read_input(spark, data_dir, name) for name in ("mt4_trades", "mt4_marks")
    )
    model_path = new_scratch_path(spark, "mark-model")
    return training.predict_marks(trades, trade_marks, MARK_CUTOFF, model_path).scores
