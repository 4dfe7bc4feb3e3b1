"""Jobs that train, save and apply the models."""

import datetime
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.models.mark_model import MarkModel, area_under_roc, label_trades
from tickloom.models.segments import SegmentModel, style_features
from tickloom.operators.trades.holds import closed_trades
from tickloom.sources.inputs import TradeLogs
from tickloom.sources.scratch import materialize, materialize_with_metric

log = logging.getLogger(__name__)


class MarkForecast(NamedTuple):
    """Per-trade predictions (`ticket, excluded, score`) and their ROC AUC."""

    scores: DataFrame
    area_under_roc: float | None


def predict_marks(
    trades_df: DataFrame, marks_df: DataFrame, cutoff: datetime.date, model_path: str
) -> MarkForecast:
    """Train on trades opened before `cutoff`, save the model, and score the later trades.

    The ROC AUC of the scored trades is returned, logged, and saved to `model_path/evaluation`.
    """
    spark = trades_df.sparkSession
    labelled_df = label_trades(trades_df, marks_df)
    is_before_cutoff = F.expr(f"open_time < TIMESTAMP_NTZ '{cutoff}'")
    MarkModel.fit(labelled_df.filter(is_before_cutoff)).save(model_path)
    predictions_df = MarkModel.load(spark, model_path).score(
        labelled_df.filter(~is_before_cutoff)
    )
    scores_df = materialize(
        predictions_df.select("ticket", "excluded", "score"), "mark-scores"
    )
    auc = area_under_roc(scores_df)
    evaluation_df = spark.sql("SELECT double(:area) AS area_under_roc", {"area": auc})
    evaluation_df.write.json(f"{model_path}/evaluation")
    log.info("area under the ROC curve for trades since %s: %s", cutoff, auc)
    return MarkForecast(scores_df, auc)


def segment_accounts(
    logs: TradeLogs, model_path: str, num_segments: int = 5
) -> DataFrame:
    """Cluster the accounts, save the model, and return each account's features and `segment`."""
    features_df, account_count = materialize_with_metric(
        style_features(closed_trades(logs)), "style-features", F.count("*")
    )
    if account_count == 0:
        return features_df.withColumn("segment", F.lit(0))
    model = SegmentModel.fit(features_df, num_segments)
    model.save(model_path)
    return model.assign(features_df)
