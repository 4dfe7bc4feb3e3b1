"""Cluster accounts into trading styles by trade count and holding time."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.rules import SHORT_HOLD_SECONDS
from tickloom.session import cached, run_in_parallel

STYLE_FEATURES = ["log_trades", "short_share", "mean_log_hold"]


def style_features(
    closed_trades: DataFrame, max_hold: float = SHORT_HOLD_SECONDS
) -> DataFrame:
    """Compute the `STYLE_FEATURES` for each login with closed trades."""
    return (
        closed_trades.filter("login IS NOT NULL")
        .groupBy("login")
        .agg(
            F.expr("ln(count(*)) AS log_trades"),
            F.expr(f"count_if(hold_seconds < {max_hold}) / count(*) AS short_share"),
            F.expr("avg(log1p(hold_seconds)) AS mean_log_hold"),
        )
    )


@dataclass(frozen=True)
class SegmentModel:
    """A fitted pipeline that standardizes features and assigns segments with k-means."""

    stages: PipelineModel

    @classmethod
    def fit(
        cls, features: DataFrame, num_segments: int = 5, num_runs: int = 4
    ) -> "SegmentModel":
        """Fit k-means with several seeds; select by most non-empty clusters, then lowest cost."""
        scaler = Pipeline(
            stages=[
                VectorAssembler(inputCols=STYLE_FEATURES, outputCol="unscaled"),
                StandardScaler(
                    inputCol="unscaled", outputCol="features", withMean=True
                ),
            ]
        ).fit(features)
        with cached(scaler.transform(features).select("features")) as scaled:
            estimators = [
                KMeans(
                    k=num_segments,
                    seed=seed,
                    initSteps=num_segments,
                    tol=0.01,
                    predictionCol="segment",
                )
                for seed in range(num_runs)
            ]
            models = run_in_parallel(
                features.sparkSession, lambda kmeans: kmeans.fit(scaled), estimators
            )
            best_model = min(models, key=_model_selection_key)
        return cls(PipelineModel([*scaler.stages, best_model]))

    @classmethod
    def load(cls, path: str) -> "SegmentModel":
        """Load a saved model from `path`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not already exist."""
        self.stages.save(path)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the `segment` of the nearest centroid, including for accounts unseen in training."""
        return self.stages.transform(features).select(*features.columns, "segment")


def _model_selection_key(fit: KMeansModel) -> tuple[int, float]:
    non_empty_clusters = sum(size > 0 for size in fit.summary.clusterSizes)
    return -non_empty_clusters, fit.summary.trainingCost
