"""Feature selection by backward elimination: remove one feature per refit and log each decision."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskcard.errors import NoFeaturesSelectedError
from riskcard.operators.frames import create_local_df
from riskcard.operators.regression import DesignMatrix, CoefficientEstimate


class FeatureDecision(NamedTuple):
    """A feature's selection outcome, with its removal ``step`` and the estimates at that point."""

    feature: str
    decision: str
    step: int | None = None
    coefficient: float | None = None
    p_value: float | None = None


@dataclass(frozen=True)
class SelectionResult:
    """The final coefficient estimates (intercept first) and the feature removal history."""

    estimates: Sequence[CoefficientEstimate]
    removals: Sequence[FeatureDecision]

    @property
    def intercept(self) -> float:
        return self.estimates[0].coefficient

    @property
    def coefficients(self) -> dict[str, float]:
        return {slope.feature: slope.coefficient for slope in self.estimates[1:]}

    def log(self, spark: SparkSession) -> DataFrame:
        """Return one ``FeatureDecision`` row per feature, marking selected features as ``kept``."""
        selected = [
            FeatureDecision(
                slope.feature, "kept", None, slope.coefficient, slope.p_value
            )
            for slope in self.estimates[1:]
        ]
        schema = "feature string, decision string, step int, coefficient double, p_value double"
        return create_local_df(spark, [*self.removals, *selected], schema)


def backward_eliminate(
    design: DesignMatrix, low_iv_features: Sequence[str] = ()
) -> SelectionResult:
    """Remove features and refit until every feature coefficient is significant and negative.

    Constant features are removed first, followed by any others that cannot be estimated. Each
    iteration then removes the least significant feature or, if all are significant, the one with
    the largest positive coefficient. On a tie, the earlier feature is removed. ``low_iv_features``
    lists features already screened out for low information value, so the log includes them too.
    """
    design.require_both_classes()
    removals = [
        FeatureDecision(name, "low iv", step)
        for step, name in enumerate(low_iv_features, start=1)
    ]
    remaining = []
    for feature in sorted(
        design.features, key=lambda name: design.defect(name) != "constant"
    ):
        if defect := design.defect(feature, remaining):
            removals.append(FeatureDecision(feature, defect, len(removals) + 1))
        else:
            remaining.append(feature)

    while remaining:
        estimates = design.fit(remaining)
        slopes = estimates[1:]
        if not all(slope.is_significant for slope in slopes):
            worst = max(slopes, key=lambda slope: slope.p_value)
            reason = "not significant"
        elif not all(slope.has_expected_sign for slope in slopes):
            worst = max(slopes, key=lambda slope: slope.coefficient)
            reason = "wrong sign"
        else:
            return SelectionResult(estimates, removals)
        step = len(removals) + 1
        removals.append(
            FeatureDecision(
                worst.feature, reason, step, worst.coefficient, worst.p_value
            )
        )
        remaining.remove(worst.feature)
    raise NoFeaturesSelectedError(removals)
