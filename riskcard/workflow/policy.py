"""Development settings shared by all of a modelling team's scorecards."""

from dataclasses import dataclass
from fractions import Fraction

from riskcard.functions.divergence import MIN_USEFUL_IV
from riskcard.operators.bin_search import DEFAULT_BIN_RULES, BinRules
from riskcard.operators.challenger import DEFAULT_BOOSTING_PARAMS, BoostingParams
from riskcard.operators.cleaning import CAP_QUANTILE
from riskcard.operators.splitting import TEST_SHARE
from riskcard.scorecard import STANDARD_SCALING, Scaling
from riskcard.spec import SEED


@dataclass(frozen=True)
class Policy:
    """Scorecard development settings. Proportions use ``Fraction`` to keep row counts exact.

    Attributes:
        seed: The random seed for the train/test split.
        test_share: The proportion of each class to hold out.
        cap_level: The train quantile at which long-tailed features are capped.
        bins: The constraints on prebins and bins.
        min_iv: The minimum Information Value for a candidate feature; None disables screening.
        scaling: The conversion from log-odds to points.
        boosting: The hyperparameters of the challenger model.
    """

    seed: int = SEED
    test_share: Fraction = TEST_SHARE
    cap_level: Fraction = CAP_QUANTILE
    bins: BinRules = DEFAULT_BIN_RULES
    min_iv: float | None = MIN_USEFUL_IV
    scaling: Scaling = STANDARD_SCALING
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS


STANDARD_POLICY = Policy()
