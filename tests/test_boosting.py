"""Test histogram-based gradient boosting for MLlib parity and block-wise execution."""

import uuid
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard import Dataset, Policy
from riskcard.errors import FitError, InvalidInputError
from riskcard.operators import boosting
from riskcard.operators.challenger import (
    BoostingParams,
    apply_challenger,
    fit_challenger,
)
from riskcard.plans import loans
from riskcard.sources.folder import Folder
from riskcard.workflow import review
from riskcard.workflow.project import Project

ACCOUNTS_DATASET = Dataset.of("id", "bad", ["usage", "arrears", "income", "constant"])


def accounts(spark, n_rows: int) -> DataFrame:
    """Generate synthetic accounts whose risk increases with usage, arrears and missing income."""

    def hash_bucket(salt: int, n_buckets: int):
        return F.pmod(F.xxhash64("id", F.lit(salt)), n_buckets).cast("double")

    df = spark.range(n_rows, numPartitions=3).withColumns(
        {
            "usage": hash_bucket(1, 100),
            "arrears": F.floor(hash_bucket(2, 100) ** 3 / 200_000).cast("double"),
            "income": F.when(hash_bucket(3, 5) > 0, hash_bucket(4, 50) - 10),
            "constant": F.lit(1.0),
        }
    )
    risk = (
        F.col("usage") * (2 + F.col("arrears")) + F.isnull("income").cast("int") * 150
    )
    return df.withColumn("bad", (hash_bucket(5, 1000) < risk).cast("int"))


def predictions(df: DataFrame, model) -> pd.Series:
    return (
        apply_challenger(df, model)
        .toPandas()
        .set_index("id")
        .challenger_pd.sort_index()
    )


def count_completed_tasks(spark, action) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        s
        for job in tracker.getJobIdsForGroup(job_group)
        for s in tracker.getJobInfo(job).stageIds
    }
    return sum(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )


def measure_tasks_per_level(df: DataFrame, dataset: Dataset) -> float:
    fit_actions = (
        partial(fit_challenger, df, dataset, BoostingParams(trees=n)) for n in (1, 3)
    )
    one_tree_tasks, three_tree_tasks = (
        count_completed_tasks(df.sparkSession, fit) for fit in fit_actions
    )
    return (three_tree_tasks - one_tree_tasks) / (2 * BoostingParams().depth)


@pytest.fixture
def fits(monkeypatch) -> list[tuple[DataFrame, Dataset]]:
    """Record the training DataFrame and dataset of each ``fit_challenger`` call in a workflow."""
    calls = []

    def spy_fit_challenger(train, dataset, settings):
        calls.append((train, dataset))
        return fit_challenger(train, dataset, settings)

    monkeypatch.setattr(review, "fit_challenger", spy_fit_challenger)
    return calls


def test_tree_level_uses_at_most_one_task_per_core(spark):
    tasks = measure_tasks_per_level(accounts(spark, 300_000), ACCOUNTS_DATASET)
    assert 0 < tasks <= spark.sparkContext.defaultParallelism


def test_small_project_uses_one_task_per_tree_level(spark, fits, tmp_path):
    df = accounts(spark, 4000).withColumn(
        "id", F.format_string("extract.arff:%d", "id")
    )
    folder = Folder.for_output(spark, tmp_path, "accounts")
    dataset = Dataset.of("id", "bad", ["usage", "arrears"])
    project = Project(
        df, dataset, folder, policy=Policy(boosting=BoostingParams(trees=2))
    )
    for stage in "ingest", "prepare", "bin", "fit", "scale", "challenge":
        project.run(stage)
    ((train_df, train_dataset),) = fits
    assert (
        train_df.count() == 3000
        and measure_tasks_per_level(train_df, train_dataset) == 1
    )


def test_small_loan_book_uses_one_task_per_tree_level(spark, fits, tmp_path):
    column_mapping = dict.fromkeys(loans.ORIGINATION_NUMERIC_COLUMNS, "constant")
    column_mapping |= {
        "revolving_pct": "usage",
        "inquiries": "arrears",
        "annual_income": "income",
    }
    accounts(spark, 4000).select(
        F.col("id").alias(loans.KEY),
        F.format_string("Jan-%d", 2016 + F.col("id") % 8).alias("issue_month"),
        F.when(F.col("bad") == 1, "Charged Off")
        .otherwise("Fully Paid")
        .alias("loan_status"),
        *[F.col(source).alias(name) for name, source in column_mapping.items()],
    ).write.parquet(str(tmp_path / "loans.parquet"))
    out_of_time = loans.loan_challenger_out_of_time(
        spark, str(tmp_path), trees=2
    ).toPandas()
    assert len(out_of_time) == 1000 and out_of_time.challenger_pd.between(0, 1).all()
    ((train_df, train_dataset),) = fits
    assert (
        train_df.count() == 3000
        and measure_tasks_per_level(train_df, train_dataset) == 1
    )


def test_predictions_match_mllib_without_subsampling(spark):
    df = accounts(spark, 20_000)
    params = BoostingParams(
        trees=boosting.TREES_PER_CACHE + 3, row_share=1, feature_share=1
    )
    n_bads = df.where("bad = 1").count()
    weight = F.when(F.col("bad") == 1, (20_000 - n_bads) / n_bads).otherwise(1.0)
    assembler = VectorAssembler(
        inputCols=ACCOUNTS_DATASET.feature_names, outputCol="features"
    )
    assembled_df = assembler.transform(df.fillna(-1e300)).withColumn("weight", weight)
    mllib_model = GBTClassifier(
        labelCol="bad",
        weightCol="weight",
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.learning_rate,
        maxBins=params.split_candidates,
    ).fit(assembled_df)
    expected = (
        mllib_model.transform(assembled_df)
        .orderBy("id")
        .select(vector_to_array("probability")[1])
    )
    actual = predictions(df, fit_challenger(df, ACCOUNTS_DATASET, params))
    assert np.abs(actual.to_numpy() - expected.toPandas().iloc[:, 0]).max() < 1e-6


def test_model_depends_on_seed_but_not_on_partitioning(spark, monkeypatch):
    train_df = accounts(spark, 150_000)
    sample_df = accounts(spark, 2000)
    params = BoostingParams(trees=3)
    baseline = predictions(
        sample_df, fit_challenger(train_df, ACCOUNTS_DATASET, params)
    )
    monkeypatch.setattr(boosting, "MIN_ROWS_PER_TASK", 1_000_000)
    assert baseline.equals(
        predictions(sample_df, fit_challenger(train_df, ACCOUNTS_DATASET, params))
    )
    reseeded_model = fit_challenger(train_df, ACCOUNTS_DATASET, replace(params, seed=1))
    assert not baseline.equals(predictions(sample_df, reseeded_model))


def test_cache_refresh_does_not_recompute_from_first_tree(spark, monkeypatch):
    df = accounts(spark, 2000)
    params = BoostingParams(trees=7)
    without_refresh = predictions(df, fit_challenger(df, ACCOUNTS_DATASET, params))
    trees_added = spark.sparkContext.accumulator(0)
    add_trees = boosting._add_trees

    def spy_add_trees(log_odds, bins, trees):
        trees_added.add(len(trees))
        return add_trees(log_odds, bins, trees)

    monkeypatch.setattr(boosting, "_add_trees", spy_add_trees)
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 1)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2, raising=False)
    assert without_refresh.equals(
        predictions(df, fit_challenger(df, ACCOUNTS_DATASET, params))
    )
    assert trees_added.value == 3 * (1 + 2)


def test_candidate_cuts_use_midpoints_for_low_cardinality_and_quantiles_for_high(spark):
    df = spark.range(20_000).select(
        (F.col("id") % 2).alias("bad"),
        F.greatest(F.col("id") - 19_997.0, F.lit(0.0)).alias("rare"),
        (F.col("id") + 1e12).alias("narrow"),
        F.lit(3.0).alias("constant"),
    )
    rare_cuts, narrow_cuts, constant_cuts = boosting.candidate_cuts(
        df, "bad", df.columns[1:], 16
    )
    assert rare_cuts.tolist() == [0.5, 1.5] and not len(constant_cuts)
    assert narrow_cuts - 1e12 == pytest.approx(np.arange(1, 16) * 1250, abs=20)


def test_rejects_invalid_labels_and_params(spark):
    df = accounts(spark, 200)
    params = BoostingParams(trees=1)
    with pytest.raises(FitError, match="both classes"):
        fit_challenger(df.where("bad = 0"), ACCOUNTS_DATASET, params)
    null_label_df = df.withColumn("bad", F.when(F.col("id") > 0, F.col("bad")))
    with pytest.raises(InvalidInputError, match="0 or 1"):
        fit_challenger(null_label_df, ACCOUNTS_DATASET, params)
    for override in (
        {"trees": 0},
        {"row_share": 0},
        {"learning_rate": 2},
        {"split_candidates": 1},
    ):
        with pytest.raises(InvalidInputError):
            replace(params, **override)
