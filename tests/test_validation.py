"""Tests for discrimination metrics, bootstrap intervals, calibration and stability."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskcard.errors import FitError, MissingInputError
from riskcard.operators import bootstrap, stability
from riskcard.operators.calibration import fit_platt
from riskcard.operators.discrimination import compute_metrics, roc_curves
from riskcard.operators.frames import create_local_df
from riskcard.plans import validation
from tests import brute_force
from tests.support import assert_same_rows, write_derived_tables, read_report


def accounts(data_dir: str, sample_name: str) -> pd.DataFrame:
    sql = f"FROM account_scores WHERE sample_name = '{sample_name}' ORDER BY account_id"
    return brute_force.table(data_dir, sql)


def clipped_logit(probability):
    clipped = np.clip(probability, 1e-6, 1 - 1e-6)
    return np.log(clipped / (1 - clipped))


@pytest.fixture(scope="module")
def tied_scores(spark):
    """Return 3,000 rows scored by two models, with about a third tied at one ``coarse`` PD."""
    rng = np.random.default_rng(7)
    fine = rng.beta(1, 6, 3000).round(2)
    coarse = np.where(rng.random(3000) < 1 / 3, 0.15, fine.round(1))
    bad = (rng.random(3000) < fine).astype(int)
    return spark.createDataFrame(pa.table({"coarse": coarse, "fine": fine, "bad": bad}))


def test_auc_counts_ties_as_half(spark):
    scores = [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1), (None, 1), (0.9, None)]
    row = compute_metrics(
        create_local_df(spark, scores, "pd double, bad int"), "pd", "bad"
    ).first()
    actual = row.n_rows, row.auc, row.gini, row.ks, row.brier
    assert actual == pytest.approx((4, 0.875, 0.75, 0.5, 0.1425))


def test_roc_curves_are_computed_per_group(spark):
    scores = [("a", 0.8, 1), ("a", 0.1, 0), (None, 0.5, 0)]
    df = create_local_df(spark, scores, "region string, pd double, bad int")
    assert set(
        roc_curves(df, {"m": "pd"}, "bad", ["region"]).drop("model_name").collect()
    ) == {
        ("a", None, 0.0, 0.0, 0.0),
        ("a", 0.8, 1.0, 0.0, 1.0),
        ("a", 0.1, 1.0, 1.0, 0.0),
        (None, None, None, 0.0, None),
        (None, 0.5, None, 1.0, None),
    }


def test_challenger_with_all_null_scores_still_appears_in_reports(
    spark, tiny, tmp_path
):
    null_challenger_sql = (
        "SELECT * REPLACE (NULL::DOUBLE AS challenger_pd) FROM account_scores"
    )
    data_dir = write_derived_tables(tiny, tmp_path, account_scores=null_challenger_sql)
    comparison = validation.model_comparison(spark, data_dir).collect()
    assert set(comparison) == {
        (name, 0, *[None] * 5) for name in validation.MODEL_PD_COLUMNS
    }
    curves = validation.roc_comparison(spark, data_dir).collect()
    assert set(curves) == {
        (name, None, None, None) for name in validation.MODEL_PD_COLUMNS
    }
    estimates = validation.approx_discrimination(spark, data_dir).collect()
    assert ("test", "challenger", 0, 0, None, None, None) in estimates


@pytest.mark.parametrize("mean", [1, 7, 64, 65, 10**9])
def test_weights_are_independent_poisson_draws(mean):
    hashes = np.random.default_rng(8).integers(-(2**63), 2**63, 500)
    weights = bootstrap.PoissonSampler().weights(hashes, np.full(500, mean), 300)
    assert (weights[:, bootstrap.ORIGINAL_REPLICATE] == mean).all()
    standardised = (weights[:, 1:] - mean) / np.sqrt(mean)
    assert (standardised.mean(), standardised.var()) == pytest.approx((0, 1), abs=0.02)
    assert np.abs(np.corrcoef(standardised.T) - np.eye(300)).max() < 0.3


@pytest.mark.parametrize("mean", [3, 65, 400])
def test_weights_follow_poisson_distribution_with_mixed_cell_sizes(mean):
    hashes = np.random.default_rng(9).integers(-(2**63), 2**63, 4000)
    weights = bootstrap.PoissonSampler().weights(
        hashes, np.tile([mean, 1, mean, 999], 1000), 300
    )
    histogram = np.bincount(weights[::2, 1:].astype(int).ravel())
    log_pmf = np.cumsum(np.append(-mean, np.log(mean / np.arange(1, len(histogram)))))
    assert (
        np.abs(np.cumsum(histogram / histogram.sum() - np.exp(log_pmf))).max() < 0.002
    )


def test_replicate_metrics_match_brute_force(tied_scores):
    models = ["coarse", "fine"]
    metrics_df = bootstrap.replicate_metrics(
        tied_scores, models, "bad", replicates=5, seed=1
    )
    cells = tied_scores.groupBy(*models, "bad").count()
    cells = cells.withColumn(
        "hash", F.xxhash64(F.lit(1), *models, F.col("bad") == 1)
    ).toPandas()
    sampler = bootstrap.PoissonSampler()
    weights = sampler.weights(cells.hash.to_numpy(), cells["count"].to_numpy(), 5)
    rows = metrics_df.collect()
    assert len(rows) == 2 * 6
    for row in rows:
        resampled = cells.loc[cells.index.repeat(weights[:, row.replicate].astype(int))]
        scores_and_labels = resampled[models[row.model]], resampled.bad
        assert row.auc == pytest.approx(brute_force.auc(*scores_and_labels))
        assert row.ks == pytest.approx(brute_force.ks(*scores_and_labels))


def test_intervals_depend_on_seed_but_not_row_order(tied_scores):
    baseline = bootstrap.metric_intervals(tied_scores, "coarse", "bad").toArrow()
    shuffled_df = tied_scores.repartition(7).sortWithinPartitions("fine")
    assert_same_rows(
        bootstrap.metric_intervals(shuffled_df, "coarse", "bad").toArrow(), baseline
    )
    reseeded = bootstrap.metric_intervals(
        tied_scores, "coarse", "bad", seed=1
    ).toArrow()
    assert (
        reseeded["estimate"] == baseline["estimate"]
        and reseeded["lower_95"] != baseline["lower_95"]
    )


def test_gain_is_zero_for_models_with_identical_ranking(tied_scores):
    rescaled_df = tied_scores.withColumn("rescaled", F.sqrt("fine"))
    for row in bootstrap.gain_intervals(
        rescaled_df, "fine", "rescaled", "bad"
    ).collect():
        assert tuple(row)[1:] == (0, 0, 0, 0, 300)


def test_single_class_replicates_are_skipped(spark, degenerate):
    single_bad_df = create_local_df(
        spark, [(0.9, 1), *[(0.1, 0)] * 30], "pd double, bad int"
    )
    row = bootstrap.metric_intervals(single_bad_df, "pd", "bad").first()
    assert (
        row.n_replicates == pytest.approx(300 * (1 - np.exp(-1)), abs=35)
        and row["mean"] == 1
    )
    for row in validation.bootstrap_ci(spark, degenerate).collect():
        assert tuple(row)[1:] == (None, None, None, None, 0)


def test_intervals_match_row_level_bootstrap(spark, small):
    def compute_reference_metrics(sample: pd.DataFrame) -> dict:
        paired = sample.dropna(subset="challenger_pd")
        metrics = {}
        for metric_fn in (brute_force.auc, brute_force.ks):
            metrics[metric_fn.__name__] = metric_fn(sample.pd, sample.bad)
            gain = metric_fn(paired.challenger_pd, paired.bad) - metric_fn(
                paired.pd, paired.bad
            )
            metrics[f"{metric_fn.__name__}_gain"] = gain
        return metrics | {"gini": 2 * metrics["auc"] - 1}

    test = accounts(small, "test")
    resampled = (
        test.sample(frac=1, replace=True, random_state=seed) for seed in range(300)
    )
    replicates = pd.DataFrame(map(compute_reference_metrics, resampled))
    gains_df = validation.challenger_gain_ci(spark, small)
    for row in validation.bootstrap_ci(spark, small).union(gains_df).collect():
        low, high = replicates[row.metric].quantile([0.025, 0.975])
        expected = pytest.approx(
            (replicates[row.metric].mean(), low, high), abs=(high - low) / 5
        )
        assert (row["mean"], row.lower_95, row.upper_95) == expected
        assert row.estimate == pytest.approx(
            compute_reference_metrics(test)[row.metric]
        )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_holdout_summary_matches_written_reports(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    (row,) = validation.validate_holdout(spark, data_dir, tmp_path).collect()
    test = accounts(data_dir, "test")
    assert (row.n_rows, row.bads) == (len(test), test.bad.sum())
    assert row.auc == pytest.approx(brute_force.auc(test.pd, test.bad))
    assert row.ks == pytest.approx(brute_force.ks(test.pd, test.bad))
    assert row.brier == pytest.approx(((test.pd - test.bad) ** 2).mean())

    assert read_report(tmp_path / "metrics").auc[0] == row.auc
    intervals = read_report(tmp_path / "intervals")
    assert intervals.estimate.tolist() == pytest.approx([row.auc, row.gini, row.ks])
    bad_rates = read_report(tmp_path / "rank_ordering").observed_bad_rate
    assert bad_rates.is_monotonic_decreasing == row.rank_monotonic
    assert read_report(tmp_path / "calibration").n_rows.sum() == row.n_rows
    assert (
        read_report(tmp_path / "stability").set_index("variable").psi["score"]
        == row.score_psi
    )


def test_validate_holdout_raises_on_missing_sample(spark, tiny, tmp_path):
    test_only_sql = "FROM account_scores WHERE sample_name = 'test'"
    with pytest.raises(MissingInputError, match="samples: train"):
        validation.validate_holdout(
            spark, write_derived_tables(tiny, tmp_path, account_scores=test_only_sql)
        )


@pytest.mark.parametrize("tables", ["small", "awkward", "degenerate"])
def test_platt_scaling_matches_ridge_logistic_fit_on_train(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train = accounts(data_dir, "train")
    test = accounts(data_dir, "test")
    (intercept, slope), _ = brute_force.fit_logistic(
        clipped_logit(train.pd), train.bad, ridge=1.0
    )
    calibrated = (
        validation.platt_scaling(spark, data_dir).orderBy("account_id").toPandas()
    )
    assert (calibrated.intercept[0], calibrated.slope[0]) == pytest.approx(
        (intercept, slope), abs=1e-10
    )
    expected = 1 / (1 + np.exp(-intercept - slope * clipped_logit(test.pd)))
    assert calibrated.pd_platt.tolist() == pytest.approx(expected.tolist(), rel=1e-9)


def test_calibration_reports_match_written_scores(spark, small, tmp_path):
    comparison = (
        validation.calibrate_pd(spark, small, tmp_path)
        .toPandas()
        .set_index("probability")
    )
    deciles = validation.calibration_deciles(spark, small).orderBy("pd_band").toPandas()
    test = pd.read_parquet(tmp_path / "calibrated_scores")
    for name, p in {
        "raw_scorecard_pd": test.pd,
        "platt_calibrated_pd": test.pd_platt,
    }.items():
        assert comparison.loc[name].to_dict() == pytest.approx(
            {
                "auc": brute_force.auc(p, test.bad),
                "brier": ((p - test.bad) ** 2).mean(),
                "log_loss": -np.log(p.where(test.bad == 1, 1 - p)).mean(),
                "mean_pd": p.mean(),
                "observed_bad_rate": test.bad.mean(),
            }
        )
        bands = pd.qcut(p, 10, labels=False)
        curve = deciles[deciles.probability == name]
        assert curve.mean_pd.tolist() == pytest.approx(p.groupby(bands).mean().tolist())
        assert curve.n_rows.tolist() == p.groupby(bands).size().tolist()


def test_platt_scaling_handles_inverted_model_and_requires_both_classes(spark):
    scores = [(1.0, 0)] * 900 + [(1.0, 1)] * 9 + [(0.0, 1)] * 80 + [(0.0, 0)] * 11
    inverted_df = create_local_df(spark, scores, "pd double, bad int")
    probability, bad = np.transpose(scores)
    expected_coefficients, _ = brute_force.fit_logistic(
        clipped_logit(probability), bad, ridge=1.0
    )
    calibrator = fit_platt(inverted_df, "bad")
    assert [calibrator.intercept, calibrator.slope] == pytest.approx(
        expected_coefficients
    )
    with pytest.raises(FitError, match="both goods and bads"):
        fit_platt(inverted_df.where("bad = 0"), "bad")


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_approx_discrimination_is_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = validation.approx_discrimination(spark, data_dir).collect()
    assert len(estimates) == 4
    for row in estimates:
        pd_col = validation.MODEL_PD_COLUMNS[row.model_name]
        scored = accounts(data_dir, row.sample_name).dropna(subset=pd_col)
        assert (row.n_rows, row.bads) == (len(scored), scored.bad.sum())
        assert row.auc == pytest.approx(
            brute_force.auc(scored[pd_col], scored.bad), abs=0.00125
        )
        assert row.ks == pytest.approx(
            brute_force.ks(scored[pd_col], scored.bad), abs=0.0025
        )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_approx_rank_ordering_has_edges_within_tolerance_and_exact_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    test = accounts(data_dir, "test")
    bands = (
        validation.approx_rank_ordering(spark, data_dir)
        .orderBy("score_band")
        .toPandas()
    )
    for band_number, edge in enumerate(bands.upper_edge[:7], start=1):
        assert brute_force.is_near_quantile(edge, test.score, band_number / 8, 0.001)
    band_indices = np.searchsorted(bands.upper_edge[:7], test.score, side="left")
    assert bands.n_rows.tolist() == np.bincount(band_indices, minlength=8).tolist()
    assert (
        bands.bads.tolist() == np.bincount(band_indices, test.bad, minlength=8).tolist()
    )
    assert bands.mean_pd.isna().tolist() == (bands.n_rows == 0).tolist()


def test_psi_is_zero_when_sample_equals_baseline(tied_scores):
    baseline = stability.fit_baseline(tied_scores, ["coarse", "fine"])
    assert [
        row.psi for row in stability.compute_psi(tied_scores, baseline).collect()
    ] == [0, 0]
