"""Jobs that validate the score files in ``account_scores``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcard.functions.risk import HIGH_RISK_CUTOFF
from riskcard.operators import (
    approvals,
    bands,
    bootstrap,
    calibration,
    discrimination,
    stability,
)
from riskcard.operators.delong import delong_test
from riskcard.operators.isotonic import ISOTONIC_PD_COL
from riskcard.operators.profiling import density_histograms
from riskcard.operators.scoring import summarise_scores
from riskcard.operators.splitting import sample
from riskcard.plans.lender import LABEL, LenderTables, age_group
from riskcard.sources.folder import Folder
from riskcard.spec import SAMPLE, TEST, TRAIN
from riskcard.workflow import review
from riskcard.workflow.review import MODEL_PD_COLUMNS

KEY = "account_id"
# Champion model features that are included in the score files.
CHARACTERISTICS = ["utilization", "age", "monthly_income", "late_90"]


def validate_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the champion model on the test sample.

    Writes five reports (metrics, confidence intervals, rank ordering, calibration and stability)
    and returns their key metrics as a single row.
    """
    out = Folder.for_output(spark, out_dir, "validate_holdout")
    return review.validate(_accounts(spark, data_dir), LABEL, CHARACTERISTICS, out)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each sample: row count, bad rate, score range and PD at the min and max score."""
    return summarise_scores(_accounts(spark, data_dir), KEY, LABEL, [SAMPLE])


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the train and test score distributions on 50 shared bins."""
    return density_histograms(_accounts(spark, data_dir), "score", [SAMPLE])


def discrimination_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's exact AUC, Gini, KS and Brier score on the train and test samples."""
    metrics_df = discrimination.compute_metrics(
        _accounts(spark, data_dir), "pd", LABEL, [SAMPLE]
    )
    return metrics_df.select(SAMPLE, "n_rows", "bads", "auc", "gini", "ks", "brier")


def roc_ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's ROC and KS curves on the test sample, one point per distinct PD."""
    curve_df = discrimination.roc_curves(
        _load_test_sample(spark, data_dir), {"champion": "pd"}, LABEL
    )
    return curve_df.drop("model_name")


def cutoff_strategy(spark: SparkSession, data_dir: str, step: int = 10) -> DataFrame:
    """Compute the approval rate and bad rate at each score cut-off on the test sample."""
    return approvals.cutoff_table(_load_test_sample(spark, data_dir), LABEL, step)


def challenger_swap_sets(
    spark: SparkSession, data_dir: str, cutoff: float = HIGH_RISK_CUTOFF
) -> DataFrame:
    """Compute the challenger's swap sets on the test sample, at the champion's approval rate.

    A higher AUC is only beneficial if the swap-in set has a lower bad rate than the swap-out set.
    """
    is_approved = F.col("score") >= cutoff
    return approvals.swap_set_analysis(
        _load_test_sample(spark, data_dir),
        is_approved,
        MODEL_PD_COLUMNS["challenger"],
        LABEL,
    )


def bootstrap_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for test AUC, Gini and KS from 300 bootstrap replicates."""
    return bootstrap.metric_intervals(_load_test_sample(spark, data_dir), "pd", LABEL)


def quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to one of eight score bands within its sample, keeping ties together."""
    accounts_df = _accounts(spark, data_dir).select(KEY, SAMPLE, "score")
    return bands.assign_bands_by_group(
        accounts_df, "score", bands.SCORE_BANDS, SAMPLE, "score_band"
    )


def rank_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the bad rate decreases monotonically across eight test score bands."""
    return bands.rank_ordering_table(_load_test_sample(spark, data_dir), LABEL)


def approx_rank_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight-band rank ordering table in two scans, using approximate score quantiles."""
    return bands.estimated_rank_ordering_table(
        _load_test_sample(spark, data_dir), LABEL
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted PD with the observed bad rate by PD decile on the test sample."""
    return bands.reliability_table(_load_test_sample(spark, data_dir), LABEL)


def psi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train-to-test Population Stability Index (PSI) of the score and key features."""
    accounts_df = _accounts(spark, data_dir)
    baseline = stability.fit_baseline(
        sample(accounts_df, TRAIN), ["score", *CHARACTERISTICS]
    )
    psi_df = stability.compute_psi(sample(accounts_df, TEST), baseline)
    return psi_df.select("variable", "n_bins", "psi", "interpretation")


def psi_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the score's PSI by train decile to show where the distribution drifted."""
    accounts_df = _accounts(spark, data_dir)
    return stability.psi_by_bin(
        sample(accounts_df, TRAIN), sample(accounts_df, TEST), "score"
    )


def calibrate_pd(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit Platt scaling on train, write calibrated test scores, and compare them with raw ones."""
    out = Folder.for_output(spark, out_dir, "calibrate_pd")
    return review.calibrate(_accounts(spark, data_dir), LABEL, out).drop("n_rows")


def platt_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each test account's PD with a logistic curve fitted on the train sample."""
    accounts_df = _accounts(spark, data_dir)
    calibrator = calibration.fit_platt(sample(accounts_df, TRAIN), LABEL)
    calibrated_df = calibration.calibrate(
        sample(accounts_df, TEST).select(KEY, LABEL, "pd"), calibrator
    )
    param_cols = {
        "slope": F.lit(calibrator.slope),
        "intercept": F.lit(calibrator.intercept),
    }
    return calibrated_df.withColumns(param_cols)


def isotonic_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recalibrate every account's PD with an isotonic regression fitted on the train sample.

    Saves the fitted curve, the calibrated test scores and a comparison with the raw scores.
    Returns an empty DataFrame if the train sample is empty, since no curve can be fitted.
    """
    accounts_df = _accounts(spark, data_dir)
    if sample(accounts_df, TRAIN).isEmpty():
        calibrated_df = accounts_df.limit(0).withColumn(ISOTONIC_PD_COL, F.col("pd"))
    else:
        out = Folder.for_new_output(spark, out_dir, "isotonic_calibration")
        calibrated_df = review.calibrate_isotonic(accounts_df, LABEL, out)
    return calibrated_df.select(KEY, SAMPLE, LABEL, "pd", ISOTONIC_PD_COL)


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test reliability curves for raw and calibrated PD, each binned by its own deciles."""
    accounts_df = _accounts(spark, data_dir)
    calibrator = calibration.fit_platt(sample(accounts_df, TRAIN), LABEL)
    calibrated_df = calibration.calibrate(sample(accounts_df, TEST), calibrator)
    reliability_df = bands.reliability_tables(
        calibrated_df, calibration.PROBABILITY_COLUMNS, LABEL
    )
    return reliability_df.drop("min_pd", "max_pd")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare champion and challenger by AUC, Gini and KS on test accounts scored by both."""
    return discrimination.compare_models(
        _load_test_sample(spark, data_dir), MODEL_PD_COLUMNS, LABEL
    )


def roc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion and challenger ROC curves on test accounts scored by both."""
    return discrimination.roc_curves(
        _load_test_sample(spark, data_dir), MODEL_PD_COLUMNS, LABEL
    ).drop("ks_gap")


def challenger_gain_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the challenger's gain exceeds sampling noise, using a paired bootstrap."""
    return bootstrap.gain_intervals(
        _load_test_sample(spark, data_dir), *MODEL_PD_COLUMNS.values(), LABEL
    )


def auc_gain_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error and p-value of the challenger's test AUC gain (DeLong's test)."""
    return delong_test(
        _load_test_sample(spark, data_dir), *MODEL_PD_COLUMNS.values(), LABEL
    )


def approx_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate both models' AUC, Gini and KS on each sample without shuffling the accounts."""
    return discrimination.estimate_metrics(
        _accounts(spark, data_dir), MODEL_PD_COLUMNS, LABEL, [SAMPLE]
    )


def age_group_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores, high-risk rates, calibration and AUC across the test sample's age groups.

    The metrics are input to a fair-lending review; the job applies no pass/fail criteria.
    """
    high_risk_flag = (F.col("score") < HIGH_RISK_CUTOFF).cast("int")
    sum_exprs = {
        "scores": F.col("score"),
        "high_risks": high_risk_flag,
        "high_risk_goods": high_risk_flag * (1 - F.col(LABEL)),
    }
    test_df = _load_test_sample(spark, data_dir).withColumn("age_from", age_group())
    n_goods = F.col("n_rows") - F.col("bads")
    return discrimination.compute_metrics(
        test_df, "pd", LABEL, ["age_from"], sum_exprs
    ).select(
        "age_from",
        "n_rows",
        F.try_divide("scores", "n_rows").alias("mean_score"),
        "mean_pd",
        "observed_bad_rate",
        F.try_divide("high_risks", "n_rows").alias("high_risk_share"),
        F.try_divide("high_risk_goods", n_goods).alias("goods_high_risk_share"),
        "auc",
    )


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return LenderTables(spark, data_dir).table("account_scores")


def _load_test_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample(_accounts(spark, data_dir), TEST)
