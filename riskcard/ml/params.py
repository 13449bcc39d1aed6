"""Scorecard settings as MLlib Params, so that they can be saved, copied and tuned."""

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict
from fractions import Fraction

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable

from riskcard.operators.bin_search import BinRules
from riskcard.scorecard import Scaling
from riskcard.sources.bundles import build_dataclass
from riskcard.spec import Dataset, Feature
from riskcard.workflow.policy import STANDARD_POLICY, Policy


def param(
    name: str, doc: str, type_converter: Callable = TypeConverters.toFloat
) -> Param:
    """Create a Param for declaration in a class body."""
    return Param(Params._dummy(), name, doc, type_converter)


def policy_params(policy: Policy) -> dict[str, float]:
    """Convert a policy to Param values keyed by name."""
    return {
        "capLevel": float(policy.cap_level),
        "maxPrebins": policy.bins.max_prebins,
        "minPrebinShare": float(policy.bins.min_prebin_share),
        "minBinShare": float(policy.bins.min_bin_share),
        "turningPremium": policy.bins.turning_premium,
        "minIv": policy.min_iv or 0.0,
        "baseScore": policy.scaling.base_score,
        "baseOdds": policy.scaling.base_odds,
        "pdo": policy.scaling.pdo,
    }


def _features_to_json(features: str | Iterable[str | Feature]) -> str:
    if isinstance(features, str):
        return features
    return json.dumps(
        [asdict(feature) for feature in Dataset.of(None, "", features).features]
    )


class PersistableParams(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Accepts Params as keyword arguments. They hold all state, so default persistence suffices."""

    def __init__(self, **values):
        super().__init__()
        defaults = policy_params(STANDARD_POLICY)
        self._setDefault(
            **{name: defaults[name] for name in filter(self.hasParam, defaults)}
        )
        self._set(**values)

    def _share(self, name: str) -> Fraction:
        """Return a Param as the exact ``Fraction`` of its decimal representation."""
        return Fraction(repr(self.getOrDefault(name)))


class HasFeatures(PersistableParams):
    features = param(
        "features", "the predictors, with their trends and rules", _features_to_json
    )

    def getFeatures(self) -> tuple[Feature, ...]:
        return tuple(
            build_dataclass(Feature, fields)
            for fields in json.loads(self.getOrDefault("features"))
        )


class HasCapLevel(PersistableParams):
    capLevel = param(
        "capLevel", "the quantile at which long-tailed features are capped"
    )

    def getCapLevel(self) -> Fraction:
        return self._share("capLevel")


class HasBinRules(PersistableParams):
    maxPrebins = param(
        "maxPrebins", "the most leaves of a feature's tree", TypeConverters.toInt
    )
    minPrebinShare = param("minPrebinShare", "the least share of the rows in a leaf")
    minBinShare = param("minBinShare", "the least share of the rows in a bin")
    turningPremium = param(
        "turningPremium", "the gain that a peak or a valley must bring"
    )

    def getBinRules(self) -> BinRules:
        shares = map(self._share, ("minPrebinShare", "minBinShare"))
        return BinRules(
            self.getOrDefault("maxPrebins"),
            *shares,
            self.getOrDefault("turningPremium")
        )


class HasMinIv(PersistableParams):
    minIv = param("minIv", "the least Information Value of a feature")

    def getMinIv(self) -> float:
        return self.getOrDefault("minIv")


class HasScaling(PersistableParams):
    baseScore = param("baseScore", "the score at the base odds")
    baseOdds = param("baseOdds", "the odds of good to bad that earn the base score")
    pdo = param("pdo", "the points that double the odds")

    def getScaling(self) -> Scaling:
        return Scaling(*map(self.getOrDefault, ("baseScore", "baseOdds", "pdo")))


class HasFitted(PersistableParams):
    fitted = param("fitted", "the fitted values, as JSON", TypeConverters.toString)

    @classmethod
    def of(cls, fitted_values: dict):
        return cls(fitted=json.dumps(fitted_values))

    def getFitted(self) -> dict:
        return json.loads(self.getOrDefault("fitted"))
