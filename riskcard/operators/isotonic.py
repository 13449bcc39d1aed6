"""Isotonic calibration: fit a non-decreasing mapping from predicted PD to observed outcomes.

Unlike Platt scaling it is non-parametric, so it needs more data to be reliable.
"""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, repartition_deterministically
from riskcard.errors import FitError
from riskcard.operators.frames import create_local_df

ISOTONIC_PD_COL = "pd_isotonic"
# Maps the report names of the raw and calibrated probabilities to their columns.
PROBABILITY_COLUMNS = {
    "raw_scorecard_pd": "pd",
    "isotonic_calibrated_pd": ISOTONIC_PD_COL,
}


def fit_isotonic(
    scores: DataFrame, label: str, probability: str = "pd"
) -> IsotonicRegressionModel:
    """Fit a least-squares isotonic regression, weighting all rows equally.

    Rows with a null label or probability are dropped, and the rest are aggregated by distinct
    probability. MLlib runs pool-adjacent-violators (PAV) on each probability range in parallel,
    then once more on the combined output. That final pass is cheap: the pools in a range have
    distinct fractions as bad rates, so ``n`` rows yield at most roughly ``n ** (2 / 3)`` pools.
    """
    points = aggregate_by_probability(scores, label, probability)
    regression = IsotonicRegression(
        featuresCol="_pd", weightCol="n_rows", predictionCol=ISOTONIC_PD_COL
    )
    return regression.fit(points)


def aggregate_by_probability(
    scores: DataFrame, label: str, probability: str
) -> DataFrame:
    """Return the row count and bad rate per distinct probability, with one partition per fit range."""
    points = checkpoint(
        scores.dropna(subset=[probability, label])
        .groupBy(F.col(probability).cast("double").alias("_pd"))
        .agg(F.count("*").alias("n_rows"), F.avg(label).alias("label"))
    )
    if not (n_points := points.count()):
        raise FitError("Isotonic calibration needs rows with a label and a probability")
    return repartition_deterministically(points, n_points, ["_pd"])


def apply_isotonic(
    scores: DataFrame, model: IsotonicRegressionModel, probability: str = "pd"
) -> DataFrame:
    """Add ``pd_isotonic``, linearly interpolated between knots and constant beyond them.

    Null probabilities stay null.
    """
    filled_pd = F.coalesce(F.col(probability).cast("double"), F.lit(0.0))
    calibrated = model.transform(
        scores.drop(ISOTONIC_PD_COL).withColumn("_pd", filled_pd)
    ).drop("_pd")
    return calibrated.withColumn(
        ISOTONIC_PD_COL, F.when(F.isnotnull(probability), F.col(ISOTONIC_PD_COL))
    )


def knots(spark: SparkSession, model: IsotonicRegressionModel) -> DataFrame:
    """Return ``pd`` and ``pd_isotonic`` at both endpoints of each constant segment of the curve."""
    rows = zip(model.boundaries.toArray(), model.predictions.toArray(), strict=True)
    return create_local_df(spark, list(rows), f"pd double, {ISOTONIC_PD_COL} double")
