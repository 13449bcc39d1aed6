"""The five-stage scorecard pipeline, and an exact evaluator for tuning it."""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, TypeConverters
from pyspark.ml.param.shared import HasLabelCol
from pyspark.sql import DataFrame

from riskcard.errors import FitError, InvalidInputError
from riskcard.ml import stages
from riskcard.ml.params import PersistableParams, param, policy_params
from riskcard.operators.discrimination import compute_metrics
from riskcard.scorecard import Scorecard
from riskcard.spec import Feature
from riskcard.workflow.policy import STANDARD_POLICY, Policy

STAGES = (
    stages.FeatureCleaner,
    stages.OutlierCapper,
    stages.WoeBinner,
    stages.BackwardSelector,
    stages.PointsScaler,
)
# The metrics from ``compute_metrics`` that can be tuned for, and whether higher is better.
METRIC_HIGHER_IS_BETTER = {
    "auc": True,
    "gini": True,
    "ks": True,
    "brier": False,
    "log_loss": False,
}


class ScorecardPipeline(Pipeline):
    """A pipeline that reuses the fitted stages upstream of a changed Param during tuning.

    For example, trying ten screening thresholds bins each fold only once. No stage drops rows, so
    fit it on the rows retained by ``clean_for_development``.
    """

    @classmethod
    def of(
        cls,
        features: Iterable[str | Feature],
        label: str,
        policy: Policy = STANDARD_POLICY,
    ) -> "ScorecardPipeline":
        """Build a pipeline of the standard stages, configured from ``policy``."""
        values = {
            "features": tuple(features),
            "labelCol": label,
            **policy_params(policy),
        }
        return cls(
            stages=[
                stage_cls(
                    **{
                        name: value
                        for name, value in values.items()
                        if hasattr(stage_cls, name)
                    }
                )
                for stage_cls in STAGES
            ]
        )

    @classmethod
    def load(cls, path: str) -> "ScorecardPipeline":
        loaded = Pipeline.load(path)
        return cls(stages=loaded.getStages())._resetUid(loaded.uid)

    def setting(self, name: str) -> Param:
        """Look up a Param by name for use in a parameter grid. Exactly one stage must have it."""
        matching_stages = [stage for stage in self.getStages() if stage.hasParam(name)]
        if len(matching_stages) != 1:
            raise InvalidInputError(
                f"{len(matching_stages)} stages have a setting named {name}"
            )
        return matching_stages[0].getParam(name)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, PipelineModel]]:
        fit_cache: dict[str, Callable[[], Transformer]] = {}

        def fit(index: int) -> tuple[int, PipelineModel]:
            df, models, cache_key = dataset, [], ""
            for stage in self.copy(paramMaps[index]).getStages():
                cache_key += repr(sorted(map(repr, stage.extractParamMap().items())))
                if isinstance(stage, Estimator):
                    stage = fit_cache.setdefault(
                        cache_key, _memoize(partial(stage.fit, df))
                    )()
                models.append(stage)
                df = stage.transform(df)
            return index, PipelineModel(models)

        return map(fit, range(len(paramMaps)))


class RankingEvaluator(PersistableParams, Evaluator, HasLabelCol):
    """Computes exact metrics on ``pd``, counting ties as half. MLlib's evaluator bins the curve."""

    metricName = param(
        "metricName",
        f"one of {', '.join(METRIC_HIGHER_IS_BETTER)}",
        TypeConverters.toString,
    )

    def __init__(self, **values):
        super().__init__(**values)
        self._setDefault(metricName="auc")

    def isLargerBetter(self) -> bool:
        return METRIC_HIGHER_IS_BETTER[self.getOrDefault("metricName")]

    def _evaluate(self, dataset: DataFrame) -> float:
        metrics = compute_metrics(dataset, "pd", self.getLabelCol()).first()
        if metrics.auc is None:
            raise FitError("A model can only be judged on rows of both classes")
        return metrics[self.getOrDefault("metricName")]


def card_of(model: PipelineModel) -> Scorecard:
    """Convert a fitted standard pipeline to a ``Scorecard``.

    Use the result for points tables, bundles and reason codes.
    """
    cleaner, capper, binner, selector, scaler = model.stages
    selection = selector.getSelection()
    return Scorecard(
        cleaner.getFeatures(),
        capper.getFitted(),
        binner.getBinners(),
        selection.coefficients,
        selection.intercept,
        scaler.getScaling(),
    )


def _memoize[T](compute: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``compute`` thread-safely. Concurrent callers block until the first call finishes."""
    lock = threading.Lock()
    cached_compute = cache(compute)

    def wrapper() -> T:
        with lock:
            return cached_compute()

    return wrapper
