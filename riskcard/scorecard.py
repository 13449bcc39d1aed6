"""Fitted scorecard parameters, small enough to be embedded in query plans as literals."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from riskcard.spec import Feature


@dataclass(frozen=True)
class Binner:
    """One feature's left-closed bins, with their Weight of Evidence and development sample counts.

    ``woes``, ``goods`` and ``bads`` have one more element than ``splits``. Missing values have
    a separate bin.
    """

    splits: tuple[float, ...]
    woes: tuple[float, ...]
    goods: tuple[int, ...]
    bads: tuple[int, ...]
    missing_woe: float = 0.0
    missing_goods: int = 0
    missing_bads: int = 0

    @property
    def iv(self) -> float:
        """The feature's Information Value on the development sample."""
        goods, bads, woes = self._all_bins()
        return float((goods / max(goods.sum(), 1) - bads / max(bads.sum(), 1)) @ woes)

    @property
    def mean_woe(self) -> float:
        """The mean Weight of Evidence over the development sample."""
        goods, bads, woes = self._all_bins()
        return float((goods + bads) @ woes / max((goods + bads).sum(), 1))

    def _all_bins(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            np.append(self.goods, self.missing_goods),
            np.append(self.bads, self.missing_bads),
            np.append(self.woes, self.missing_woe),
        )


@dataclass(frozen=True)
class Scaling:
    """Parameters for scaling log-odds to points.

    Good:bad odds of ``base_odds`` map to ``base_score``; doubling the odds adds ``pdo`` points.
    """

    base_score: float = 600.0
    base_odds: float = 50.0
    pdo: float = 20.0

    @property
    def factor(self) -> float:
        return self.pdo / math.log(2)

    @property
    def offset(self) -> float:
        return self.base_score - self.factor * math.log(self.base_odds)


STANDARD_SCALING = Scaling()


@dataclass(frozen=True)
class Scorecard:
    """A fitted scorecard with all the parameters needed to score a raw row.

    ``features`` and ``binners`` cover all inputs, ``coefficients`` only the selected ones.
    """

    features: tuple[Feature, ...]
    caps: Mapping[str, float]
    binners: Mapping[str, Binner]
    coefficients: Mapping[str, float]
    intercept: float
    scaling: Scaling = STANDARD_SCALING

    @property
    def selected(self) -> list[Feature]:
        """The features that contribute to the score, in the order of ``features``."""
        return [
            feature for feature in self.features if feature.name in self.coefficients
        ]

    @property
    def selected_names(self) -> list[str]:
        return [feature.name for feature in self.selected]

    def reachable_splits(self, feature_name: str) -> list[float]:
        """Return the splits at or below the cap, which bin raw values as if they were capped."""
        cap = self.caps.get(feature_name, math.inf)
        return [split for split in self.binners[feature_name].splits if split <= cap]

    def points(self, feature_name: str, woe: float | Column) -> float | Column:
        """Return a bin's points, dividing intercept and offset evenly among selected features."""
        n_selected = len(self.coefficients)
        log_odds = self.coefficients[feature_name] * woe + self.intercept / n_selected
        return self.scaling.offset / n_selected - self.scaling.factor * log_odds
