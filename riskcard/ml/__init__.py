"""MLlib API for the scorecard: a single estimator, or a pipeline of persistable, tunable stages."""

from riskcard.ml.estimator import ScorecardEstimator, ScorecardModel
from riskcard.ml.pipeline import RankingEvaluator, ScorecardPipeline, card_of
from riskcard.ml.search import ConcurrentCrossValidator
from riskcard.ml.stages import (
    BackwardSelector,
    FeatureCleaner,
    OutlierCapper,
    PointsScaler,
    WoeBinner,
)

__all__ = [
    "BackwardSelector",
    "ConcurrentCrossValidator",
    "FeatureCleaner",
    "OutlierCapper",
    "PointsScaler",
    "RankingEvaluator",
    "ScorecardEstimator",
    "ScorecardModel",
    "ScorecardPipeline",
    "WoeBinner",
    "card_of",
]
