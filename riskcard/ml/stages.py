"""Cleaning, capping, binning, selection and scaling as MLlib stages.

Every stage can be saved, fitted or not, and every transform is a streaming-compatible projection.
"""

from dataclasses import asdict, astuple

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param.shared import HasLabelCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.errors import MissingInputError
from riskcard.functions.risk import risk_band, log_odds_to_score, sigmoid
from riskcard.ml.params import (
    HasBinRules,
    HasCapLevel,
    HasFeatures,
    HasFitted,
    HasMinIv,
    HasScaling,
)
from riskcard.operators.binning import supervised_bins
from riskcard.operators.cleaning import apply_caps, clean_for_scoring, fit_caps
from riskcard.operators.evidence import collect_binners, compute_woe
from riskcard.operators.regression import CoefficientEstimate, build_design
from riskcard.operators.scoring import encode, woe_column
from riskcard.operators.selection import (
    FeatureDecision,
    SelectionResult,
    backward_eliminate,
)
from riskcard.scorecard import Binner
from riskcard.sources.bundles import build_dataclass

# Column metadata key that stores a WoE-encoded column's feature name and Information Value.
WOE_METADATA_KEY = "evidence"


class FeatureCleaner(HasFeatures, Transformer):
    """Casts features to numeric and replaces sentinel codes and invalid values with null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return clean_for_scoring(dataset, self.getFeatures())


class OutlierCapperModel(HasFitted, Model):
    """Clips each feature at its fitted upper cap."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_caps(dataset, self.getFitted())


class OutlierCapper(HasFeatures, HasCapLevel, Estimator[OutlierCapperModel]):
    """Fits an upper cap at an exact quantile for each feature marked as ``capped``."""

    def _fit(self, dataset: DataFrame) -> OutlierCapperModel:
        capped_cols = [feature.name for feature in self.getFeatures() if feature.capped]
        return OutlierCapperModel.of(fit_caps(dataset, capped_cols, self.getCapLevel()))


class WoeBinnerModel(HasFitted, Model):
    """Adds a Weight of Evidence column per feature, with its Information Value as metadata."""

    def getBinners(self) -> dict[str, Binner]:
        return {
            name: build_dataclass(Binner, fields)
            for name, fields in self.getFitted().items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        binners = self.getBinners()
        encoded_df = encode(dataset, binners)
        for name, binner in binners.items():
            metadata = {"feature": name, "iv": binner.iv}
            encoded_df = encoded_df.withMetadata(
                woe_column(name), {WOE_METADATA_KEY: metadata}
            )
        return encoded_df


class WoeBinner(HasFeatures, HasBinRules, Estimator[WoeBinnerModel], HasLabelCol):
    """Fits bins that maximise each feature's Information Value under its trend constraint."""

    def _fit(self, dataset: DataFrame) -> WoeBinnerModel:
        features = self.getFeatures()
        bins_df = supervised_bins(
            dataset, features, self.getLabelCol(), self.getBinRules()
        )
        binners = collect_binners(compute_woe(bins_df))
        return WoeBinnerModel.of({f.name: asdict(binners[f.name]) for f in features})


class BackwardSelectorModel(HasFitted, Model):
    """Adds ``log_odds`` and ``pd``. Also stores the Wald tests and the feature removal log."""

    def getSelection(self) -> SelectionResult:
        fitted = self.getFitted()
        estimates = [CoefficientEstimate(*values) for values in fitted["estimates"]]
        return SelectionResult(
            estimates, [FeatureDecision(*values) for values in fitted["removals"]]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        selection = self.getSelection()
        terms = [
            coef * F.col(woe_column(name))
            for name, coef in selection.coefficients.items()
        ]
        log_odds_df = dataset.withColumn(
            "log_odds", sum(terms, F.lit(selection.intercept))
        )
        return log_odds_df.withColumn("pd", sigmoid(F.col("log_odds")))


class BackwardSelector(HasMinIv, Estimator[BackwardSelectorModel], HasLabelCol):
    """Filters ``WoeBinner`` columns by Information Value, then fits with backward elimination."""

    def _fit(self, dataset: DataFrame) -> BackwardSelectorModel:
        woe_metadata = [
            field.metadata[WOE_METADATA_KEY]
            for field in dataset.schema
            if WOE_METADATA_KEY in field.metadata
        ]
        if not woe_metadata:
            raise MissingInputError(
                "There is no encoded feature: put a WoeBinner before the selector"
            )
        low_iv_features = [
            meta["feature"] for meta in woe_metadata if meta["iv"] < self.getMinIv()
        ]
        candidates = [
            meta["feature"]
            for meta in woe_metadata
            if meta["feature"] not in low_iv_features
        ]
        selection = backward_eliminate(
            build_design(dataset, candidates, self.getLabelCol()), low_iv_features
        )
        estimates = [astuple(estimate) for estimate in selection.estimates]
        return BackwardSelectorModel.of(
            {"estimates": estimates, "removals": selection.removals}
        )


class PointsScaler(HasScaling, Transformer):
    """Adds ``score`` and ``risk_band`` columns derived from ``log_odds``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn(
            "score", log_odds_to_score(F.col("log_odds"), self.getScaling())
        )
        return scored_df.withColumn("risk_band", risk_band())
