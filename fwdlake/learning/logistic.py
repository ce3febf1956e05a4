"""Logistic regression models trained with Spark ML and scored with a native column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fwdlake.operators.lineage import materialize_with_metric


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        penalty: float = 0.002,
    ) -> LogisticModel:
        """Fit a model to a boolean label. If either class is missing, it predicts the smoothed positive rate."""
        train_df, (positives, negatives) = materialize_with_metric(
            df.select(
                array_to_vector(F.array(*feature_cols)).alias("features"),
                F.col(label_col).cast("double").alias("label"),
            ),
            F.array(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)),
        )
        if not (positives and negatives):
            return cls(
                math.log((positives + 1) / (negatives + 1)),
                dict.fromkeys(feature_cols, 0.0),
            )
        model = LogisticRegression(regParam=penalty, maxIter=50, tol=1e-5).fit(train_df)
        return cls(
            model.intercept,
            dict(zip(feature_cols, map(float, model.coefficients.toArray()))),
        )

    def probability(self) -> Column:
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class EvaluationMetrics:
    """Mean squared error and ROC AUC of a model and its baseline on the same rows. Undefined metrics are None."""

    cases: int
    positives: int
    squared_error: float | None
    baseline_squared_error: float | None
    roc_area: float | None
    baseline_roc_area: float | None


def evaluate_predictions(
    scored_df: DataFrame,
    label_col: str,
    constant: float | None = None,
    ranking: str | None = None,
) -> EvaluationMetrics:
    """Compute mean squared error (MSE) and ROC AUC for the `score` column and its baselines.

    The MSE baseline always predicts `constant`, which defaults to the label mean. The AUC baseline ranks rows by the
    `ranking` column.
    """
    label = F.col(label_col).cast("double")
    baseline_mse_expr = (
        F.var_pop(label) if constant is None else F.avg((label - constant) ** 2)
    )
    row_count, positives, mse, baseline_mse = scored_df.agg(
        F.count("*"),
        F.count_if(label_col),
        F.avg((label - F.col("score")) ** 2),
        baseline_mse_expr,
    ).first()

    def compute_roc_auc(score_col: str | None) -> float | None:
        if score_col is None or positives in (0, row_count):
            return None
        eval_df = scored_df.select(
            F.col(score_col).cast("double").alias("rawPrediction"), label.alias("label")
        )
        return BinaryClassificationEvaluator(numBins=0).evaluate(eval_df)

    return EvaluationMetrics(
        row_count,
        positives,
        mse,
        baseline_mse,
        compute_roc_auc("score"),
        compute_roc_auc(ranking),
    )
