"""Jobs that clean, split and cap the borrower table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcard.operators import cleaning
from riskcard.operators.splitting import sample, sample_sizes, split_by_class
from riskcard.plans.lender import BORROWERS, LABEL, LenderTables
from riskcard.sources.folder import Folder
from riskcard.spec import SAMPLE, SEED, TRAIN
from riskcard.workflow.development import prepare
from riskcard.workflow.policy import Policy


def prepare_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Clean the borrowers, apply a stratified 75/25 split, cap outliers and save the results.

    Caps are fitted on the training set. Missing values are binned separately rather than imputed.
    Returns the written samples.
    """
    output_folder = Folder.for_output(spark, out_dir, "prepare_samples")
    raw_df = LenderTables(spark, data_dir).table("borrowers")
    samples, _ = prepare(raw_df, BORROWERS, output_folder, Policy(seed=seed))
    return samples


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and the values replaced by each cleaning rule."""
    return cleaning.audit_table(
        LenderTables(spark, data_dir).table("borrowers"), BORROWERS
    )


def stratified_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Assign each labelled borrower to train or test using an exact, reproducible stratified split.

    Also writes the size and bad rate of each sample.
    """
    labelled_df = (
        LenderTables(spark, data_dir).table("borrowers").where(F.isnotnull(LABEL))
    )
    split_df = split_by_class(
        labelled_df.select(BORROWERS.key, LABEL), BORROWERS.key, LABEL, seed=seed
    )
    output_folder = Folder.for_output(spark, out_dir, "stratified_split")
    output_folder.write_report("sample_sizes", sample_sizes(split_df, LABEL), SAMPLE)
    return split_df


def split_summary(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the cleaned borrowers and report sample sizes and bad rates to verify stratification."""
    split_df = split_by_class(
        LenderTables(spark, data_dir).borrowers(), BORROWERS.key, LABEL, seed=seed
    )
    return sample_sizes(split_df, LABEL)


def fit_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 99.5th-percentile caps on the training set and report their effect on each sample."""
    borrowers = LenderTables(spark, data_dir).borrowers()
    caps = cleaning.fit_caps(sample(borrowers, TRAIN), BORROWERS.capped_names)
    return cleaning.cap_effects(
        borrowers, BORROWERS.capped_names, caps, [SAMPLE]
    ).select(
        "feature", SAMPLE, "cap", "n_values", "n_capped", "mean_before", "mean_after"
    )


def approx_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the caps in one scan of the training set, then count the capped values exactly."""
    train_df = sample(LenderTables(spark, data_dir).borrowers(), TRAIN)
    caps = cleaning.estimate_caps(train_df, BORROWERS.capped_names)
    effects_df = cleaning.cap_effects(train_df, BORROWERS.capped_names, caps)
    return effects_df.select("feature", "n_values", "cap", "n_capped")
