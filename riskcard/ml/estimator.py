"""A single MLlib estimator that fits a scorecard end to end from raw rows."""

import json
from collections.abc import Iterable

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol
from pyspark.sql import DataFrame

from riskcard.ml.params import (
    HasBinRules,
    HasCapLevel,
    HasFeatures,
    HasMinIv,
    HasScaling,
    PersistableParams,
    param,
)
from riskcard.operators import cleaning
from riskcard.operators.scoring import score
from riskcard.scorecard import Scorecard
from riskcard.sources.bundles import deserialize_scorecard, serialize_scorecard
from riskcard.spec import Dataset, Feature
from riskcard.workflow.development import fit_on
from riskcard.workflow.policy import Policy


class ScorecardModel(PersistableParams, Model):
    """Adds ``pd``, ``score`` and ``risk_band`` to raw batch or streaming rows via ``score()``."""

    bundle = param("bundle", "the scorecard, as JSON", TypeConverters.toString)

    def __init__(self, card: Scorecard | None = None):
        super().__init__()
        if card is not None:
            self._set(bundle=json.dumps(serialize_scorecard(card)))

    @property
    def card(self) -> Scorecard:
        return deserialize_scorecard(json.loads(self.getOrDefault(self.bundle)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score(dataset, self.card)


class ScorecardEstimator(
    HasFeatures,
    HasCapLevel,
    HasBinRules,
    HasMinIv,
    HasScaling,
    Estimator[ScorecardModel],
    HasLabelCol,
):
    """Cleans, caps, bins and selects features, then fits on the full input with no holdout."""

    def __init__(
        self, features: Iterable[str | Feature] = (), labelCol: str = "label", **values
    ):
        super().__init__(features=features, labelCol=labelCol, **values)

    def _fit(self, dataset: DataFrame) -> ScorecardModel:
        spec = Dataset(None, self.getLabelCol(), self.getFeatures())
        cleaning.require_binary_label(
            cleaning.audit_cleaning(dataset, spec).invalid_labels
        )
        train_df = cleaning.clean_for_development(dataset, spec)
        caps = cleaning.fit_caps(train_df, spec.capped_names, self.getCapLevel())
        policy = Policy(
            bins=self.getBinRules(), min_iv=self.getMinIv(), scaling=self.getScaling()
        )
        champion = fit_on(cleaning.apply_caps(train_df, caps), spec, caps, policy)
        return ScorecardModel(champion.card)
