"""Build, validate, apply and monitor credit risk scorecards with Apache Spark."""

from riskcard.ml import ScorecardEstimator, ScorecardModel, ScorecardPipeline
from riskcard.operators.bin_search import BinRules
from riskcard.operators.explanation import reasons
from riskcard.operators.scoring import score
from riskcard.scorecard import Binner, Scaling, Scorecard
from riskcard.sources.bundles import load_bundle, save_bundle
from riskcard.sources.folder import Folder
from riskcard.spec import Dataset, Feature
from riskcard.workflow.development import build_scorecard
from riskcard.workflow.policy import Policy
from riskcard.workflow.project import Project

__all__ = [
    "BinRules",
    "Binner",
    "Dataset",
    "Feature",
    "Folder",
    "Policy",
    "Project",
    "Scaling",
    "Scorecard",
    "ScorecardEstimator",
    "ScorecardModel",
    "ScorecardPipeline",
    "build_scorecard",
    "load_bundle",
    "reasons",
    "save_bundle",
    "score",
]
