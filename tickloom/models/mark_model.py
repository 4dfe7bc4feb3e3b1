"""Predict which MT4 trades will be marked as excluded.

Each feature (account, symbol, holding time and hour) is target-encoded as the log-odds of exclusion
among historical trades with the same value. A logistic regression combines the four features.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.trades.holds import with_hold_seconds
from tickloom.operators.trades.marks import get_excluded_keys
from tickloom.operators.trades.openings import filter_market_trades
from tickloom.sources.scratch import materialize, materialize_with_metric

# SQL expression for each feature. Holding time buckets grow by a factor of about 1.4.
FEATURE_EXPRESSIONS = {
    "account": "login",
    "instrument": "symbol",
    "hold": "if(hold_seconds < 0, -1, floor(3 * log1p(hold_seconds)))",
    "hour": "hour(open_time)",
}

_NUM_FOLDS = 5
_NO_FOLD = -1

# Smoothing prior: this many pseudo-trades at the base rate limit the influence of rare values.
_PRIOR_TRADES = 30

# Round scores so that the order of a distributed floating-point sum does not affect them.
_SCORE_DIGITS = 6


def label_trades(trades: DataFrame, marks: DataFrame) -> DataFrame:
    """Return MT4 buys and sells with a non-null open time, adding the `excluded` label."""
    excluded = get_excluded_keys(marks, "ticket").withColumn("excluded", F.lit(True))
    valid_trades = filter_market_trades(trades).filter("open_time IS NOT NULL")
    return valid_trades.join(excluded, "ticket", "left").fillna(False, ["excluded"])


@dataclass(frozen=True)
class MarkModel:
    """Logistic regression on target-encoded trade features.

    `evidence` is the encoding table, with `log_odds` per feature (`trait`) and `value`. Its size
    grows with the number of accounts.
    """

    evidence: DataFrame
    regression: PipelineModel

    @classmethod
    def fit(cls, labelled_trades: DataFrame) -> "MarkModel":
        """Fit the model on the output of `label_trades`.

        The regression is trained on out-of-fold encodings. Otherwise a trade's own label would
        leak into its features and overstate the predictive power of the account.
        """
        fold = F.expr(f"pmod(xxhash64(ticket), {_NUM_FOLDS}) AS fold")
        trade_counts, base_rate = materialize_with_metric(
            _with_features(labelled_trades)
            .groupBy(*FEATURE_EXPRESSIONS, fold, "excluded")
            .count(),
            "mark-cases",
            F.expr(
                "coalesce((sum(int(excluded) * count) + 1) / (sum(count) + 2), 0.5)"
            ),
        )
        encodings = materialize(
            _fit_target_encoding(trade_counts, base_rate), "mark-evidence"
        )
        # Add one neutral example per class so the fit is defined even if a class is missing.
        neutral_examples = labelled_trades.sparkSession.sql(
            "VALUES (true, 1), (false, 1) AS t(excluded, count)"
        )
        examples = (
            _apply_target_encoding(trade_counts, encodings, ["fold"])
            .unionByName(neutral_examples, allowMissingColumns=True)
            .groupBy(
                *(
                    F.expr(f"round(coalesce({feature}, 0), 1) AS {feature}")
                    for feature in FEATURE_EXPRESSIONS
                ),
                F.expr("double(excluded) AS label"),
            )
            .agg(F.sum("count").alias("weight"))
        )
        stages = [
            VectorAssembler(inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"),
            LogisticRegression(weightCol="weight", regParam=0.001),
        ]
        regression = Pipeline(stages=stages).fit(materialize(examples, "mark-examples"))
        return cls(encodings.filter(f"fold = {_NO_FOLD}").drop("fold"), regression)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MarkModel":
        """Load a saved model from `path`."""
        reader = spark.read.schema("trait STRING, value BIGINT, log_odds DOUBLE")
        return cls(
            reader.parquet(f"{path}/evidence"), PipelineModel.load(f"{path}/regression")
        )

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not already contain one."""
        self.evidence.write.parquet(f"{path}/evidence")
        self.regression.save(f"{path}/regression")

    def score(self, trades: DataFrame) -> DataFrame:
        """Add `score`, the predicted exclusion probability. Unseen feature values encode to 0."""
        features = _apply_target_encoding(_with_features(trades), self.evidence, [])
        probability = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DIGITS)
        return self.regression.transform(features).select(
            *trades.columns, probability.alias("score")
        )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of `score` against `excluded`, or None if either class is missing."""
    if not predictions.agg(
        F.expr("bool_or(excluded) AND bool_or(NOT excluded)")
    ).first()[0]:
        return None
    counts = predictions.groupBy("score", F.expr("double(excluded) AS label")).count()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count", numBins=0
    )
    return evaluator.evaluate(counts)


def _with_features(trades: DataFrame) -> DataFrame:
    hashed_features = {
        feature: F.expr(f"xxhash64({sql})")
        for feature, sql in FEATURE_EXPRESSIONS.items()
    }
    return with_hold_seconds(trades).withColumns(hashed_features)


def _fit_target_encoding(trade_counts: DataFrame, base_rate: float) -> DataFrame:
    """Compute log-odds per feature value, relative to the base rate.

    Each `fold` is encoded from the other folds; `_NO_FOLD` uses all the data.
    """
    stack_args = ", ".join(f"'{feature}', {feature}" for feature in FEATURE_EXPRESSIONS)
    counts = (
        trade_counts.selectExpr(
            f"stack({len(FEATURE_EXPRESSIONS)}, {stack_args}) AS (trait, value)", "*"
        )
        .groupBy("trait", "value", F.col("fold").alias("own_fold"), "excluded")
        .agg(F.sum("count").alias("count"))
    )

    def smoothed_log_count(class_filter: str, class_prior: float) -> Column:
        out_of_fold_count = f"sum(if({class_filter} AND own_fold != fold, count, 0))"
        return F.expr(f"log1p({out_of_fold_count} / {_PRIOR_TRADES * class_prior}D)")

    log_odds = smoothed_log_count("excluded", base_rate) - smoothed_log_count(
        "NOT excluded", 1 - base_rate
    )
    return (
        counts.withColumn(
            "fold", F.expr(f"explode(sequence({_NO_FOLD}L, {_NUM_FOLDS - 1}L))")
        )
        .groupBy("trait", "value", "fold")
        .agg(log_odds.alias("log_odds"))
    )


def _apply_target_encoding(
    df: DataFrame, encodings: DataFrame, extra_keys: list[str]
) -> DataFrame:
    """Replace the value in each feature column with its log-odds."""
    for feature in FEATURE_EXPRESSIONS:
        lookup = encodings.filter(f"trait = '{feature}'").selectExpr(
            f"value AS {feature}", *extra_keys, "log_odds"
        )
        joined = df.join(lookup, [feature, *extra_keys], "left")
        df = joined.withColumn(feature, F.zeroifnull("log_odds")).drop("log_odds")
    return df
