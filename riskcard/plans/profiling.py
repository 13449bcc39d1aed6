"""Jobs that profile the raw borrower table before cleaning."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcard.operators import profiling
from riskcard.operators.cleaning import parse_numeric_columns
from riskcard.plans.lender import (
    BORROWERS,
    FEATURE_NAMES,
    FEATURES,
    LABEL,
    LenderTables,
    quality_rules,
)
from riskcard.sources.folder import Folder
from riskcard.sources.summary_store import SummaryStore
from riskcard.workflow.ingestion import profile

PROFILED_COLUMNS = [LABEL, *FEATURE_NAMES]
LONG_TAILED_COLUMNS = ["debt_ratio"]
# Length of each rolling window in calendar months; None means all months to date.
WINDOW_MONTHS = {"month": 1, "trailing_12": 12, "to_date": None}


def profile_raw_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the data-quality review: column profile, label counts, sentinel codes and findings.

    Writes the four reports and returns the column profile.
    """
    output_folder = Folder.for_output(spark, out_dir, "profile_raw_data")
    return profile(
        _raw(spark, data_dir),
        BORROWERS,
        quality_rules(),
        LONG_TAILED_COLUMNS,
        output_folder,
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in a single scan, with approximate distinct counts and quantiles."""
    return profiling.estimated_column_profile(_raw(spark, data_dir), PROFILED_COLUMNS)


def describe_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's mean, standard deviation, range and exact percentiles."""
    return profiling.describe(_raw(spark, data_dir), PROFILED_COLUMNS)


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good, bad and unlabelled borrowers to show the class imbalance."""
    return profiling.label_distribution(_raw(spark, data_dir), LABEL)


def sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sentinel values that encode "unknown" in the late-payment columns."""
    return profiling.count_sentinels(_raw(spark, data_dir), FEATURES)


def missingness_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the incomplete columns by their share of missing values."""
    return profiling.rank_by_missingness(_raw(spark, data_dir), PROFILED_COLUMNS)


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the bad rate, known data-quality issues and debt ratio tail."""
    numeric_df = parse_numeric_columns(_raw(spark, data_dir), FEATURE_NAMES)
    findings = profiling.summary_findings(
        numeric_df, LABEL, quality_rules(), LONG_TAILED_COLUMNS
    )
    return findings.drop("age_zero_share")


def clipped_histogram(
    spark: SparkSession, data_dir: str, column: str = "utilization"
) -> DataFrame:
    """Compute a 50-bin equal-width histogram of a long-tailed column clipped at its 99th percentile."""
    numeric_df = parse_numeric_columns(_raw(spark, data_dir), [column])
    return profiling.capped_histogram(numeric_df, column, Fraction("0.99"))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return LenderTables(spark, data_dir).table("borrowers")


def profile_from_summaries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Update the stored summaries per month and feature, and build rolling profiles from them.

    Given the ``out_dir`` of an earlier run, only the month of ``since`` and later months are
    reprocessed. Counts, min/max and means are exact; quantiles and distinct counts are approximate.
    """
    store = SummaryStore(Folder.for_output(spark, out_dir, "profile_from_summaries"))
    borrowers = LenderTables(spark, data_dir).table("borrowers")
    if since > date.min:
        borrowers = borrowers.where(F.col("observed_on") >= since.replace(day=1))
    store.update(borrowers, FEATURE_NAMES, "observed_on")
    return store.rolling_profiles(WINDOW_MONTHS)
