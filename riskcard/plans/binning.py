"""Jobs that bin borrower features and compute Weight of Evidence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcard.operators import binning
from riskcard.operators.binning import BIN_COLUMNS, MISSING_BIN
from riskcard.operators.cleaning import apply_caps
from riskcard.operators.evidence import full_bin_table, rank_features_by_iv, compute_woe
from riskcard.operators.scoring import encode_with_scorecard, woe_column
from riskcard.plans.lender import BORROWERS, FEATURE_NAMES, LABEL, LenderTables
from riskcard.sources.folder import Folder
from riskcard.workflow import development, review


def bin_and_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit constrained supervised bins on train, and write both samples as Weight of Evidence.

    Also saves the binners, the bin table and the Information Value ranking. Returns the bins.
    """
    lender = LenderTables(spark, data_dir)
    out = Folder.for_output(spark, out_dir, "bin_and_encode")
    bins_df = development.bin_and_encode(lender.borrowers(), lender.dataset(), out)
    return bins_df.select(*BIN_COLUMNS, "woe", "iv")


def quantile_prebins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feature into at most 20 equal-frequency prebins, with good and bad counts."""
    prebins_df = binning.quantile_bins(
        LenderTables(spark, data_dir).borrowers(), FEATURE_NAMES, LABEL
    )
    return prebins_df.where(F.col("bin_order") != MISSING_BIN)


def tree_prebins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prebin each feature using the splits of a single-feature decision tree on the label."""
    prebins_df = binning.tree_bins(
        LenderTables(spark, data_dir).borrowers(), FEATURE_NAMES, LABEL
    )
    return prebins_df.where(F.col("bin_order") != MISSING_BIN)


def optimal_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge quantile prebins into the most informative bins that follow the configured trend."""
    lender = LenderTables(spark, data_dir)
    features = [
        feature for feature in lender.dataset().features if feature.trend != "auto"
    ]
    prebins_df = binning.quantile_bins(
        lender.borrowers(), [f.name for f in features], LABEL
    )
    return compute_woe(binning.merge_bins(prebins_df, features)).select(
        *BIN_COLUMNS, "woe", "iv"
    )


def trend_shape_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ascending, descending, peak and valley bins for features with an ``auto`` trend."""
    lender = LenderTables(spark, data_dir)
    names = [
        feature.name for feature in lender.dataset().features if feature.trend == "auto"
    ]
    return binning.compare_shapes(
        binning.quantile_bins(lender.borrowers(), names, LABEL)
    )


def iv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by Information Value, with flags for selection and possible target leakage."""
    prebins_df = binning.quantile_bins(
        LenderTables(spark, data_dir).borrowers(), FEATURE_NAMES, LABEL
    )
    return rank_features_by_iv(compute_woe(prebins_df)).drop("one_class_bins")


def woe_bin_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the current model's full bin table, with totals, on the current borrower data."""
    lender = LenderTables(spark, data_dir)
    card = lender.scorecard()
    splits = {name: binner.splits for name, binner in card.binners.items()}
    bins_df = binning.count_bins(
        apply_caps(lender.borrowers(), card.caps), splits, LABEL
    )
    return full_bin_table(compute_woe(bins_df))


def bin_diagnostics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report share, bad rate and Weight of Evidence per sample and bin of the selected features.

    A bin whose Weight of Evidence changes sign between train and test is unreliable.
    """
    lender = LenderTables(spark, data_dir)
    out = Folder.for_output(spark, out_dir, "bin_diagnostics")
    return review.diagnose(lender.borrowers(), LABEL, lender.described_scorecard(), out)


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every feature value with the Weight of Evidence of its bin in the current model."""
    lender = LenderTables(spark, data_dir)
    encoded_df = encode_with_scorecard(lender.borrowers(), lender.scorecard())
    return encoded_df.select(BORROWERS.key, LABEL, *map(woe_column, FEATURE_NAMES))


def income_regime_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the debt ratio separately where income is missing, since it then holds an amount.

    Weight of Evidence is computed across the bins of both regimes, as a single characteristic.
    """
    regime_col = "income_missing"
    borrowers_df = (
        LenderTables(spark, data_dir)
        .borrowers()
        .withColumn(regime_col, F.isnull("monthly_income"))
    )
    bins_df = binning.quantile_bins_by_regime(
        borrowers_df, "debt_ratio", LABEL, regime_col
    )
    return (
        compute_woe(bins_df)
        .select(regime_col, *BIN_COLUMNS, "woe", "iv")
        .drop("feature")
    )
