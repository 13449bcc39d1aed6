"""Tune scorecard hyperparameters by cross-validating the full pipeline.

Supervised binning uses the label, so refitting only the coefficients in each fold would leak it and
inflate the metrics. Caps, bins and feature selection are therefore refitted on each fold's
training rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.tuning import CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import run_concurrently
from riskcard.ml.pipeline import RankingEvaluator, ScorecardPipeline, card_of
from riskcard.ml.search import ConcurrentCrossValidator
from riskcard.operators.discrimination import compute_metrics
from riskcard.operators.frames import materialize_small_df, create_local_df
from riskcard.operators.points import points_table
from riskcard.operators.splitting import FOLD_COL, assign_stratified_folds, sample
from riskcard.sources.bundles import save_bundle
from riskcard.sources.folder import Folder
from riskcard.spec import TEST, TRAIN, Dataset
from riskcard.workflow.development import BUNDLE
from riskcard.workflow.policy import STANDARD_POLICY, Policy

N_FOLDS = 5
WORKFLOW, MODEL = "workflow", "model"
MAX_CONCURRENT_FITS = 10


@dataclass(frozen=True)
class TuningResult:
    """The result of a grid search.

    Attributes:
        model: The best model, refitted on all train rows and reloaded from storage.
        folds: One row per ``setting`` and ``fold``, with the parameter values, the selected
            ``features``, ``fold_auc``, the setting's ``mean_auc`` and whether it was ``chosen``.
            Its size has been checked, so it is safe to broadcast.
        out_of_fold: The out-of-fold ``pd`` for each ``setting`` and train row.
    """

    model: PipelineModel
    folds: DataFrame
    out_of_fold: DataFrame


def build_cross_validator(
    dataset: Dataset,
    param_grid: Mapping[str, Sequence[float]],
    n_folds: int = N_FOLDS,
    policy: Policy = STANDARD_POLICY,
) -> ConcurrentCrossValidator:
    """Build an unfitted cross-validator for a grid keyed by Param name, such as ``minIv``.

    The training data must have a zero-based ``fold`` column.
    """
    pipeline = ScorecardPipeline.of(dataset.features, dataset.label, policy)
    builder = ParamGridBuilder()
    for name, values in param_grid.items():
        builder.addGrid(pipeline.setting(name), list(values))
    return ConcurrentCrossValidator(
        estimator=pipeline,
        estimatorParamMaps=builder.build(),
        evaluator=RankingEvaluator(labelCol=dataset.label),
        numFolds=n_folds,
        foldCol=FOLD_COL,
        parallelism=MAX_CONCURRENT_FITS,
        collectSubModels=True,
    )


def tune(
    samples: DataFrame,
    dataset: Dataset,
    param_grid: Mapping[str, Sequence[float]],
    out: Folder,
    n_folds: int = N_FOLDS,
    policy: Policy = STANDARD_POLICY,
) -> TuningResult:
    """Cross-validate a parameter grid on the cleaned train sample. Ties go to the earlier setting.

    The cross-validator is saved and reloaded before fitting, so the saved artifact matches what
    ran. Also writes the out-of-fold predictions, the ``folds`` report, the best model (as a
    pipeline, a bundle and a points table) and its scores on the test sample.
    """
    build_cross_validator(dataset, param_grid, n_folds, policy).save(
        out.path_of(WORKFLOW)
    )
    validator = ConcurrentCrossValidator.load(out.path_of(WORKFLOW))
    columns = [dataset.key, dataset.label, *dataset.feature_names]
    train_df = sample(samples, TRAIN).select(columns)
    train_df = assign_stratified_folds(
        train_df, dataset.key, dataset.label, n_folds, policy.seed
    )
    train_df = out.create_table("train", train_df, [FOLD_COL])
    cv_model = validator.fit(train_df.withColumn(FOLD_COL, F.col(FOLD_COL) - 1))

    def evaluate_folds() -> tuple[DataFrame, DataFrame]:
        predictions = out.create_table(
            "out_of_fold", _predict_out_of_fold(cv_model, train_df, dataset)
        )
        folds = materialize_small_df(
            _build_fold_report(cv_model, predictions, dataset.label), "folds"
        )
        out.write_report("folds", folds, "setting", FOLD_COL)
        return folds, predictions

    test_df = sample(samples, TEST).select(columns)
    model, reports = run_concurrently(
        out.spark,
        lambda: _publish(cv_model.bestModel, test_df, dataset, out),
        evaluate_folds,
    )
    return TuningResult(model, *reports)


def _list_fold_models(
    cv_model: CrossValidatorModel,
) -> list[tuple[int, int, PipelineModel]]:
    return [
        (param_index, fold, model)
        for fold, models in enumerate(cv_model.subModels, start=1)
        for param_index, model in enumerate(models)
    ]


def _predict_out_of_fold(
    cv_model: CrossValidatorModel, train_df: DataFrame, dataset: Dataset
) -> DataFrame:
    fold_predictions = [
        model.transform(train_df.where(F.col(FOLD_COL) == fold)).select(
            F.lit(param_index).alias("setting"),
            dataset.key,
            FOLD_COL,
            dataset.label,
            "pd",
        )
        for param_index, fold, model in _list_fold_models(cv_model)
    ]
    return reduce(DataFrame.union, fold_predictions)


def _build_fold_report(
    cv_model: CrossValidatorModel, out_of_fold: DataFrame, label: str
) -> DataFrame:
    param_maps = cv_model.getEstimatorParamMaps()
    mean_aucs = cv_model.avgMetrics
    rows = [
        (
            param_index,
            fold,
            *map(float, param_maps[param_index].values()),
            " ".join(card_of(model).selected_names),
            float(mean_aucs[param_index]),
            param_index == int(np.argmax(mean_aucs)),
        )
        for param_index, fold, model in _list_fold_models(cv_model)
    ]
    param_fields = "".join(f"{param.name} double, " for param in param_maps[0])
    schema = f"setting int, {FOLD_COL} int, {param_fields}features string, mean_auc double, chosen boolean"
    metrics = compute_metrics(out_of_fold, "pd", label, ["setting", FOLD_COL])
    fold_aucs = metrics.select("setting", FOLD_COL, F.col("auc").alias("fold_auc"))
    return create_local_df(out_of_fold.sparkSession, rows, schema).join(
        fold_aucs, ["setting", FOLD_COL]
    )


def _publish(
    best_model: PipelineModel, test_df: DataFrame, dataset: Dataset, out: Folder
) -> PipelineModel:
    best_model.save(out.path_of(MODEL))
    model = PipelineModel.load(out.path_of(MODEL))
    card = card_of(model)
    save_bundle(out / BUNDLE, card)
    out.write_report("points", points_table(out.spark, card), "feature", "bin_order")
    scores = model.transform(test_df).select(
        dataset.key, dataset.label, "pd", "score", "risk_band"
    )
    out.create_table("test_scores", scores)
    return model
