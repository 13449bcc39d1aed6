"""Conversions between log-odds, probability of default (PD), score and risk band."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskcard.functions.lookups import grade
from riskcard.functions.numbers import clip
from riskcard.scorecard import Scaling

HIGH_RISK_CUTOFF = 560.0
LOW_RISK_CUTOFF = 620.0
LOGIT_CLIP = 1e-6


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column) -> Column:
    """Convert a probability to log-odds, clipping it away from 0 and 1 to keep them finite."""
    clipped = clip(probability, LOGIT_CLIP, 1 - LOGIT_CLIP)
    return F.log(clipped / (1 - clipped))


def softplus(log_odds: Column) -> Column:
    """Compute ``ln(1 + exp(log_odds))``, the logistic loss for a good account, without overflow."""
    return F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))


def log_odds_to_score(log_odds: Column, scaling: Scaling) -> Column:
    """Convert the log-odds of default to a score. Higher scores mean lower risk."""
    return scaling.offset - scaling.factor * log_odds


def score_to_pd(score: Column, scaling: Scaling) -> Column:
    """Convert a score to a probability of default."""
    return sigmoid((scaling.offset - score) / scaling.factor)


def risk_band(score: str = "score") -> Column:
    """Classify the unrounded score as high, medium or low risk."""
    bands = {HIGH_RISK_CUTOFF: "High risk", LOW_RISK_CUTOFF: "Medium risk"}
    return grade(F.col(score), bands, "Low risk")


def direction(log_odds: Column) -> Column:
    """Label a log-odds contribution as raising or lowering PD, for use in reason codes."""
    return F.when(log_odds > 0, "raises PD").otherwise("lowers PD")
