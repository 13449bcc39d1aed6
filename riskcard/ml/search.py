"""Cross-validation that runs folds concurrently."""

from functools import partial

import numpy as np
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.ml.util import MLWriter
from pyspark.sql import DataFrame

from riskcard.cluster import cached, run_concurrently


class ConcurrentCrossValidator(CrossValidator):
    """A ``CrossValidator`` whose ``parallelism`` applies across folds as well as param maps.

    MLlib runs folds sequentially and caches each one separately. Most steps of a scorecard fit
    operate on aggregated counts and leave the cluster idle, so this class overlaps the folds, which
    all read one cached copy of the dataset. The folds, metrics and best model match MLlib's.
    """

    def write(self) -> MLWriter:
        """Save as a plain ``CrossValidator``, since MLlib cannot load subclasses."""
        return self._copyValues(CrossValidator()._resetUid(self.uid)).write()

    @classmethod
    def load(cls, path: str) -> "ConcurrentCrossValidator":
        loaded = CrossValidator.load(path)
        return loaded._copyValues(cls()._resetUid(loaded.uid))

    def _fit(self, dataset: DataFrame) -> CrossValidatorModel:
        estimator = self.getEstimator()
        evaluator = self.getEvaluator()
        grid = self.getEstimatorParamMaps()
        folds = range(self.getNumFolds())
        metrics = np.empty((len(folds), len(grid)))
        sub_models = (
            [[None] * len(grid) for _ in folds] if self.getCollectSubModels() else None
        )

        with cached(dataset):
            train_dfs, validation_dfs = zip(*self._kFold(dataset), strict=True)
            model_iters = [estimator.fitMultiple(df, grid) for df in train_dfs]

            def evaluate_next_model(fold: int) -> None:
                param_index, model = next(model_iters[fold])
                predictions = model.transform(validation_dfs[fold], grid[param_index])
                metrics[fold, param_index] = evaluator.evaluate(predictions)
                if sub_models:
                    sub_models[fold][param_index] = model

            # Interleave the folds, since trials within one fold block on their shared stages.
            trials = [
                partial(evaluate_next_model, fold) for _ in grid for fold in folds
            ]
            run_concurrently(
                dataset.sparkSession, *trials, at_once=self.getParallelism()
            )
            avg_metrics = metrics.mean(axis=0)
            best_index = (
                avg_metrics.argmax()
                if evaluator.isLargerBetter()
                else avg_metrics.argmin()
            )
            best_model = estimator.fit(dataset, grid[best_index])
        std_metrics = metrics.std(axis=0)
        return self._copyValues(
            CrossValidatorModel(
                best_model, avg_metrics.tolist(), sub_models, std_metrics.tolist()
            )
        )
