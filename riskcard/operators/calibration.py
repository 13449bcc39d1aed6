"""Platt scaling: a logistic curve that maps a model's PD onto the observed default rate."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint
from riskcard.errors import FitError
from riskcard.functions.risk import logit, sigmoid, softplus
from riskcard.operators.discrimination import compute_metrics_by_model
from riskcard.operators.frames import class_counts

# Maps the report labels of the raw and calibrated probabilities to their column names.
PROBABILITY_COLUMNS = {"raw_scorecard_pd": "pd", "platt_calibrated_pd": "pd_platt"}

_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so the remaining error is about the step size squared.
_STEP_TOLERANCE = 1e-6
_MAX_STEP_SIZE = 5.0


@dataclass(frozen=True)
class PlattCurve:
    """A calibration curve that is linear in log-odds."""

    intercept: float
    slope: float

    def apply(self, probability: Column) -> Column:
        return sigmoid(self.intercept + self.slope * logit(probability))


def fit_platt(scores: DataFrame, label: str, probability: str = "pd") -> PlattCurve:
    """Fit the curve by minimising the total logistic loss plus ``slope ** 2 / 2`` (Platt, 1999).

    Rows are pre-aggregated by distinct probability, and each Newton step is one aggregation over
    those counts. Starting from the identity mapping, a few iterations reach full precision.
    """
    counts_df = checkpoint(
        scores.where(F.isnotnull(probability))
        .groupBy(probability)
        .agg(*class_counts(label))
        .select(logit(F.col(probability)).alias("x"), "goods", "bads")
    )
    objective = _build_objective(counts_df)
    params = np.array([0.0, 1.0])
    step = np.zeros(2)
    best_loss = math.inf
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = objective(*(params + step).tolist())
        if loss > best_loss and not math.isclose(loss, best_loss):
            step /= 2
            continue
        params, best_loss = params + step, loss
        step = -np.linalg.solve(hessian, gradient)
        step_size = np.abs(step).max()
        if step_size < _STEP_TOLERANCE:
            return PlattCurve(*(params + step).tolist())
        step *= min(1.0, _MAX_STEP_SIZE / step_size)
    raise FitError(f"Platt scaling did not converge in {_MAX_ITERATIONS} passes")


def calibrate(scores: DataFrame, curve: PlattCurve) -> DataFrame:
    """Add ``pd_platt``, the calibrated ``pd``."""
    return scores.withColumn("pd_platt", curve.apply(F.col("pd")))


def compare_calibration(
    calibrated_df: DataFrame,
    label: str,
    probabilities: Mapping[str, str] = PROBABILITY_COLUMNS,
) -> DataFrame:
    """Return AUC, losses and mean prediction for the raw and calibrated probabilities."""
    metrics_df = compute_metrics_by_model(calibrated_df, probabilities, label)
    return metrics_df.withColumnRenamed("model_name", "probability").select(
        "probability",
        "n_rows",
        "auc",
        "brier",
        "log_loss",
        "mean_pd",
        "observed_bad_rate",
    )


def _build_objective(counts_df: DataFrame) -> Callable[[float, float], tuple]:
    """Build a function mapping intercept and slope to the penalised loss, gradient and Hessian."""
    x = F.col("x")
    log_odds = F.col("log_odds")
    bads = F.col("bads")
    n_rows = F.col("goods") + bads
    predicted = sigmoid(log_odds)
    error = n_rows * predicted - bads
    weight = n_rows * predicted * (1 - predicted)
    agg_exprs = [
        F.sum("goods").alias("goods"),
        F.sum(bads).alias("bads"),
        F.sum(n_rows * softplus(log_odds) - bads * log_odds).alias("loss"),
        F.array(F.sum(error), F.sum(error * x)).alias("gradient"),
        F.array(F.sum(weight), F.sum(weight * x), F.sum(weight * x * x)).alias(
            "curvature"
        ),
    ]

    def evaluate(
        intercept: float, slope: float
    ) -> tuple[float, np.ndarray, np.ndarray]:
        totals = (
            counts_df.withColumn("log_odds", intercept + slope * x)
            .agg(*agg_exprs)
            .first()
        )
        if not totals.goods or not totals.bads:
            raise FitError("Platt scaling needs both goods and bads in its sample")
        h_intercept, h_cross, h_slope = totals.curvature
        hessian = np.array([[h_intercept, h_cross], [h_cross, h_slope + 1]])
        return totals.loss + slope**2 / 2, np.add(totals.gradient, [0, slope]), hessian

    return evaluate
