"""Tests for ML pipeline persistence, fold assignment and cross-validation."""

import threading
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from riskcard import BinRules, Folder, Policy, Scaling, ScorecardEstimator, load_bundle
from riskcard.errors import FitError, InvalidInputError, NoFeaturesSelectedError
from riskcard.ml import (
    ConcurrentCrossValidator,
    RankingEvaluator,
    ScorecardPipeline,
    WoeBinner,
    card_of,
)
from riskcard.operators.frames import create_local_df
from riskcard.operators.splitting import assign_stratified_folds
from riskcard.plans import modelling
from riskcard.plans.lender import BORROWERS, FEATURE_NAMES, LenderTables
from tests import brute_force
from tests.support import read_report


@pytest.fixture(scope="module")
def search(spark, tiny, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("search")
    return (
        modelling.cross_validate_scorecard(spark, tiny, output_dir, folds=2).toPandas(),
        output_dir,
    )


def test_each_train_row_is_evaluated_once_per_param_map(tiny, search):
    cv_results, output_dir = search
    train = brute_force.load_cleaned_borrowers(tiny).query("is_train")
    folds = cv_results.pivot(index="borrower_id", columns="min_iv", values="fold")
    assert folds.index.equals(train.index) and folds[0.02].equals(folds[0.10])
    for _, param_results in cv_results.groupby("min_iv"):
        aucs = {
            fold: brute_force.auc(group.pd, group.bad)
            for fold, group in param_results.groupby("fold")
        }
        assert np.allclose(param_results.fold_auc, param_results.fold.map(aucs))
        assert np.allclose(param_results.mean_auc, np.mean([*aucs.values()]))
    assert set(cv_results.min_iv[cv_results.chosen]) == {
        cv_results.groupby("min_iv").mean_auc.max().idxmax()
    }
    assert (
        read_report(output_dir / "folds").features.str.contains("utilization").tolist()
        == [True] * 4
    )


def test_predictions_are_out_of_fold(spark, tiny, search):
    cv_results, _ = search
    held_out = cv_results.query("min_iv == 0.10 and fold == 2").set_index("borrower_id")
    lender = LenderTables(spark, tiny)
    borrowers_df = lender.table("borrowers")
    train_df = borrowers_df.where(
        F.col("borrower_id").isin(cv_results.borrower_id[cv_results.fold != 2].tolist())
    )
    reference_model = ScorecardEstimator(
        lender.dataset().features, "bad", minIv=0.10
    ).fit(train_df)
    expected = (
        reference_model.transform(borrowers_df).toPandas().set_index("borrower_id").pd
    )
    assert np.allclose(held_out.pd, expected[held_out.index], rtol=1e-9)


def test_saved_best_model_scores_low_risk_above_high_risk(spark, tiny, search):
    _, output_dir = search
    model = PipelineModel.load(str(output_dir / "model"))
    low_risk_input = ("0.03", "64", "0", "0.1", "9500", "6", "0", "1", "0", "0")
    high_risk_input = ("1.4", "25", "3", "1.5", "1100", "1", "2", "0", "1", "4")
    schema = ", ".join(f"{name} string" for name in FEATURE_NAMES)
    low_risk, high_risk = model.transform(
        create_local_df(spark, [low_risk_input, high_risk_input], schema)
    ).collect()
    assert low_risk.score > high_risk.score and low_risk.pd < high_risk.pd
    assert card_of(model) == load_bundle(Folder(spark, str(output_dir / "bundle")))
    test = brute_force.load_cleaned_borrowers(tiny).query("not is_train")
    assert (
        sorted(pd.read_parquet(output_dir / "test_scores").borrower_id)
        == test.index.tolist()
    )


def test_unfitted_cross_validator_loads_with_param_grid(spark, tiny, search):
    validator = CrossValidator.load(str(search[1] / "workflow"))
    pipeline = validator.getEstimator()
    min_iv_values = [
        param_map[pipeline.setting("minIv")]
        for param_map in validator.getEstimatorParamMaps()
    ]
    assert min_iv_values == [0.02, 0.1]
    assert (
        pipeline.getStages()[2].getFeatures()
        == LenderTables(spark, tiny).dataset().features
    )
    with pytest.raises(InvalidInputError, match="3 stages"):
        pipeline.setting("features")


def test_policy_configures_stages_and_unfitted_estimator_round_trips(spark, tmp_path):
    policy = Policy(
        bins=BinRules(8, min_bin_share=Fraction("0.07")), scaling=Scaling(500, 10, 25)
    )
    _, capper, binner, _, scaler = ScorecardPipeline.of(
        ["x"], "bad", policy
    ).getStages()
    assert (binner.getBinRules(), scaler.getScaling()) == (policy.bins, policy.scaling)
    assert capper.getCapLevel() == policy.cap_level

    estimator = ScorecardEstimator(BORROWERS.features, "bad", maxPrebins=8, pdo=25)
    Pipeline(stages=[estimator]).save(str(tmp_path / "unfitted"))
    (loaded,) = Pipeline.load(str(tmp_path / "unfitted")).getStages()
    assert loaded.extractParamMap() == estimator.extractParamMap()
    assert loaded.getFeatures() == BORROWERS.features


def test_fit_multiple_reuses_fitted_upstream_stages(spark, tiny, monkeypatch):
    fit_calls, original_fit = [], WoeBinner._fit
    monkeypatch.setattr(
        WoeBinner, "_fit", lambda *args: fit_calls.append(1) or original_fit(*args)
    )
    pipeline = ScorecardPipeline.of(["utilization"], "bad")
    param_grid = [{}, {pipeline.setting("pdo"): 40}, {pipeline.setting("minIv"): 99}]
    model_iter = pipeline.fitMultiple(LenderTables(spark, tiny).borrowers(), param_grid)
    assert [card_of(next(model_iter)[1]).scaling.pdo for _ in range(2)] == [20, 40]
    with pytest.raises(NoFeaturesSelectedError, match="utilization: low iv"):
        next(model_iter)
    assert len(fit_calls) == 1


def test_folds_run_concurrently_and_match_sequential_results(spark, monkeypatch):
    features = array_to_vector(F.array(F.col("id") / 7)).alias("features")
    df = spark.range(90, numPartitions=2).select(
        features, F.expr("id + id % 11 AS label")
    )
    regression = LinearRegression()
    cv_kwargs = {
        "estimator": regression,
        "estimatorParamMaps": [
            {regression.regParam: penalty} for penalty in (50.0, 0.001, 5.0)
        ],
        "evaluator": RegressionEvaluator(),
        "numFolds": 3,
        "parallelism": 3,
        "seed": 1,
    }
    sequential_model = CrossValidator(**cv_kwargs).fit(df)

    barrier = threading.Barrier(3, timeout=60)
    original_evaluate = RegressionEvaluator._evaluate
    first_labels = []

    def evaluate_with_barrier(evaluator, held_out_df):
        first_labels.append(held_out_df.first().label)
        barrier.wait()
        return original_evaluate(evaluator, held_out_df)

    monkeypatch.setattr(RegressionEvaluator, "_evaluate", evaluate_with_barrier)
    concurrent_model = ConcurrentCrossValidator(**cv_kwargs).fit(df)
    assert len(set(first_labels[:3])) == 3
    assert concurrent_model.avgMetrics == pytest.approx(sequential_model.avgMetrics)
    assert concurrent_model.stdMetrics == pytest.approx(sequential_model.stdMetrics)
    assert (
        concurrent_model.bestModel.getRegParam()
        == sequential_model.bestModel.getRegParam()
        == 0.001
    )


def test_folds_are_stratified_and_independent_of_partitioning(spark):
    df = spark.range(1003).selectExpr("id", "int(id % 17 = 0) bad")
    folds, repartitioned_folds = (
        assign_stratified_folds(input_df, "id", "bad", 5)
        .toPandas()
        .set_index("id")
        .sort_index()
        for input_df in (df, df.repartition(3))
    )
    sizes = pd.crosstab(folds.fold, folds.bad)
    assert (
        sizes.index.tolist() == [1, 2, 3, 4, 5]
        and (sizes.max() - sizes.min() <= 1).all()
    )
    assert folds.equals(repartitioned_folds)


def test_single_class_fold_raises(spark):
    df = spark.range(100).selectExpr("id", "int(id < 4) bad", "0.5D pd")
    with pytest.raises(InvalidInputError, match="96 goods and 4 bads"):
        assign_stratified_folds(df, "id", "bad", 5)
    with pytest.raises(FitError, match="both classes"):
        RankingEvaluator(labelCol="bad").evaluate(df.where("bad = 0"))
