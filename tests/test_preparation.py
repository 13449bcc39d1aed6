"""Tests for data cleaning, the stratified split, outlier caps and approximate profiling."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskcard.errors import InvalidInputError, MissingInputError
from riskcard.operators import cleaning
from riskcard.operators.frames import create_local_df
from riskcard.operators.splitting import holdout_quotas, sample, split_by_class
from riskcard.plans import preparation, profiling
from riskcard.plans.lender import FEATURE_NAMES
from riskcard.spec import Dataset, Feature
from tests import brute_force
from tests.support import assert_same_rows, write_derived_tables, read_report


def test_invalid_age_is_dropped_in_development_and_nulled_in_scoring(spark):
    ages = enumerate([0.0, -1.0, None, math.nan, 30.0])
    df = create_local_df(
        spark, [(i, 0, age) for i, age in ages], "id int, y int, age double"
    )
    dataset = Dataset.of("id", "y", [Feature("age", must_be_positive=True)])
    development_rows = cleaning.clean_for_development(df, dataset).collect()
    assert [(row.id, row.age) for row in development_rows] == [
        (2, None),
        (3, None),
        (4, 30.0),
    ]
    scoring_rows = cleaning.clean_for_scoring(df, dataset.features).collect()
    assert [row.age for row in scoring_rows] == [None, None, None, None, 30.0]


def test_dataset_rejects_invalid_column_names():
    with pytest.raises(InvalidInputError, match="Rename a.b, score, y:"):
        Dataset.of("id", "y", ["fine", "y", "score", "a.b"])


def test_holdout_quotas_use_largest_remainder_rounding():
    assert holdout_quotas({0: 93, 1: 7}) == {0: 23, 1: 2}


@given(st.integers(0, 10**13), st.integers(0, 10**13))
def test_holdout_quotas_sum_to_test_size_and_are_proportional(goods, bads):
    quotas = holdout_quotas({0: goods, 1: bads})
    test_size = (goods + bads + 3) // 4
    assert sum(quotas.values()) == test_size
    assert abs(quotas[1] * (goods + bads) - bads * test_size) * 2 <= goods + bads


def _held_out(df, **options) -> dict:
    test_df = sample(split_by_class(df, "id", "y", **options), "test")
    return dict(test_df.select("id", "y").collect())


@pytest.mark.parametrize("size", [1, 2, 7, 200_003])
def test_split_matches_holdout_quotas_exactly(spark, size):
    df = spark.range(size).withColumn("y", (F.col("id") % 13 == 0).cast("int"))
    bads = math.ceil(size / 13)
    labels = list(_held_out(df).values())
    assert {y: labels.count(y) for y in (0, 1)} == holdout_quotas(
        {0: size - bads, 1: bads}
    )


def test_split_depends_only_on_seed_and_keys(spark):
    df = spark.range(4000).select(
        F.concat(F.lit("row:"), "id").alias("id"),
        (F.col("id") < 400).cast("int").alias("y"),
    )
    holdout = _held_out(df)
    assert _held_out(df.repartition(11).sortWithinPartitions(F.desc("id"))) == holdout
    overlap = len(holdout.keys() & _held_out(df, seed=43).keys()) / len(holdout)
    assert overlap == pytest.approx(0.25, abs=0.06)
    assert np.mean([int(key[4:]) for key in holdout]) == pytest.approx(2000, abs=150)


def test_split_rejects_duplicate_keys(spark):
    df = spark.range(100).select(F.lit(1).alias("id"), F.lit(0).alias("y"))
    with pytest.raises(InvalidInputError, match="id must be unique"):
        _held_out(df)


def test_stratified_split_covers_all_labelled_borrowers(spark, awkward, tmp_path):
    split = preparation.stratified_split(spark, awkward, tmp_path).toPandas()
    labelled = brute_force.table(awkward, "FROM borrowers WHERE bad IS NOT NULL")
    assert sorted(split.borrower_id) == sorted(labelled.borrower_id)
    report = read_report(tmp_path / "sample_sizes").set_index("sample_name")
    assert (
        report.n_rows["test"]
        == (split.sample_name == "test").sum()
        == math.ceil(len(split) / 4)
    )


@pytest.mark.parametrize("tables", ["small", "awkward", "degenerate"])
def test_prepared_samples_are_cleaned_and_capped_at_train_quantiles(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    samples = preparation.prepare_samples(spark, data_dir, tmp_path).toPandas()
    samples = samples.set_index("borrower_id").sort_index()
    expected = brute_force.load_cleaned_borrowers(data_dir)
    is_train = samples.sample_name == "train"
    caps = (
        expected.loc[is_train, ["utilization", "debt_ratio"]].quantile(0.995).dropna()
    )
    for name, cap in caps.items():
        expected[name] = expected[name].clip(upper=cap)
    columns = ["bad", *FEATURE_NAMES]
    pd.testing.assert_frame_equal(
        samples[columns], expected[columns], check_dtype=False
    )

    report = json.loads((tmp_path / "cleaning.json").read_text())
    assert report["caps"] == pytest.approx(caps.to_dict())
    assert report["rules"]["kept_rows"] == len(expected)
    for name, stats in report["samples"].items():
        partition = pd.read_parquet(tmp_path / "samples" / f"sample_name={name}")
        assert stats == {
            "n_rows": len(partition),
            "bad_rate": pytest.approx(partition.bad.mean()),
        }
    assert abs(samples.bad[is_train].mean() - samples.bad[~is_train].mean()) < 3 / len(
        samples
    )


def test_prepare_samples_is_idempotent(spark, tiny, tmp_path):
    first = preparation.prepare_samples(spark, tiny, tmp_path / "out").toArrow()
    reordered_dir = write_derived_tables(tiny, tmp_path / "tables")
    second = preparation.prepare_samples(
        spark, reordered_dir, tmp_path / "out"
    ).toArrow()
    assert_same_rows(second, first)


@pytest.mark.parametrize(
    "job", [preparation.prepare_samples, profiling.profile_raw_data]
)
@pytest.mark.parametrize(
    ("change", "error"),
    [
        ("REPLACE (bad * 2 AS bad)", InvalidInputError),
        ("EXCLUDE bad", MissingInputError),
    ],
)
def test_job_fails_on_invalid_or_missing_label(
    spark, tiny, tmp_path, job, change, error
):
    with pytest.raises(error):
        job(
            spark,
            write_derived_tables(
                tiny, tmp_path, borrowers=f"SELECT * {change} FROM borrowers"
            ),
        )


def test_profile_job_writes_four_reports(spark, tiny, tmp_path):
    profiling.profile_raw_data(spark, tiny, tmp_path)
    row_counts = {
        folder.name: len(read_report(folder)) for folder in tmp_path.glob("*/")
    }
    assert row_counts == {
        "column_profile": 11,
        "label_distribution": 3,
        "sentinel_counts": 6,
        "quality_findings": 1,
    }


@pytest.mark.parametrize("tables", ["medium", "awkward", "degenerate"])
def test_approx_column_profile_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    raw = brute_force.table(data_dir, "FROM borrowers")
    for row in profiling.approx_column_profile(spark, data_dir).collect():
        values = raw[row.column_name].dropna()
        assert (row.non_null_count, row.missing_count) == (
            len(values),
            len(raw) - len(values),
        )
        assert row.unique_count == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for level, estimate in {0.01: row.p01, 0.5: row.median, 0.99: row.p99}.items():
            assert brute_force.is_near_quantile(estimate, values, level, 0.001)


@pytest.mark.parametrize("tables", ["medium", "degenerate"])
def test_approx_caps_are_within_tolerance_with_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train = brute_force.load_cleaned_borrowers(data_dir).query("is_train")
    for row in preparation.approx_caps(spark, data_dir).collect():
        values = train[row.feature].dropna()
        assert brute_force.is_near_quantile(row.cap, values, 0.995, 0.0005)
        assert (row.n_values, row.n_capped) == (len(values), (values > row.cap).sum())
