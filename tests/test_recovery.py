"""Tests that job results can be recomputed after executor loss."""

import pytest

from riskcard.plans import (
    binning,
    ingestion,
    loans,
    monitoring,
    preparation,
    validation,
)
from tests.support import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks to simulate losing the only executor."""
    sc = spark.sparkContext
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in sc._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job",
    [
        ingestion.rejection_summary,
        preparation.split_summary,
        binning.tree_prebins,
        validation.roc_comparison,
        validation.challenger_gain_ci,
        loans.loan_leakage_screen,
        monitoring.discrimination_by_partner,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, awkward, job):
    result_df = job(spark, awkward)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.toArrow(), expected)


def test_simulated_executor_loss_forces_recomputation(spark):
    task_count = spark.sparkContext.accumulator(0)

    def count_task(batches):
        task_count.add(1)
        return batches

    total_df = (
        spark.range(5, numPartitions=2)
        .mapInArrow(count_task, "id long")
        .groupBy()
        .sum()
    )
    total_df.toArrow()
    total_df.toArrow()
    assert task_count.value == 2
    simulate_executor_loss(spark)
    total_df.toArrow()
    assert task_count.value == 4
