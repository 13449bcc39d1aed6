"""Jobs for the accepted-loan book, which needs more cleaning and has target leakage columns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, run_concurrently
from riskcard.functions.numbers import parse_month
from riskcard.operators.bands import rank_ordering_table
from riskcard.operators.binning import quantile_bins
from riskcard.operators.categories import category_bins
from riskcard.operators.challenger import DEFAULT_BOOSTING_PARAMS, BoostingParams
from riskcard.operators.discrimination import compute_metrics
from riskcard.operators.evidence import rank_features_by_iv, compute_woe
from riskcard.operators.explanation import ranked_attributions
from riskcard.operators.frames import require_columns
from riskcard.operators.profiling import column_profile
from riskcard.operators.scoring import score_cleaned, woe_column
from riskcard.operators.splitting import sample
from riskcard.operators.stability import categorical_psi, fit_baseline, compute_psi
from riskcard.plans.lender import LenderTables
from riskcard.scorecard import Scorecard
from riskcard.sources.folder import Folder
from riskcard.spec import SAMPLE, TEST, TRAIN, Dataset
from riskcard.workflow import development, review
from riskcard.workflow.categorical import develop_with_categoricals

KEY = "loan_id"
LABEL = "default_target"

# Terminal statuses, which must match the source exactly. Any other status means an active loan.
GOOD_STATUSES = ("Fully Paid", "Does not meet the credit policy. Status:Fully Paid")
BAD_STATUSES = (
    "Charged Off",
    "Default",
    "Does not meet the credit policy. Status:Charged Off",
)

# Columns known at origination. Only these are used as model inputs.
ORIGINATION_NUMERIC_COLUMNS = (
    "amount",
    "term_months",
    "interest_rate",
    "annual_income",
    "debt_to_income",
    "revolving_pct",
    "inquiries",
    "bureau_score",
)
ORIGINATION_TEXT_COLUMNS = (
    "grade",
    "home_ownership",
    "purpose",
    "employment_years",
    "borrower_text",
)
LEAKAGE_NUMERIC_COLUMNS = ("recoveries", "collection_fee", "last_payment")
LEAKAGE_TEXT_COLUMNS = ("settlement_status", "hardship_status")
CATEGORICAL_COLUMNS = ("grade", "home_ownership", "purpose")
ENCODED_TEXT_COLUMNS = (*CATEGORICAL_COLUMNS, "employment_years")

TEST_YEAR = 2022
OUT_OF_TIME = "out_of_time"
UNDATED = "undated"
HOLDOUT_SAMPLES = (TEST, OUT_OF_TIME)

LOANS = Dataset.of(KEY, LABEL, ORIGINATION_NUMERIC_COLUMNS)

_MODELLING_COLUMNS = (
    KEY,
    LABEL,
    "issue_date",
    *ORIGINATION_NUMERIC_COLUMNS,
    *ORIGINATION_TEXT_COLUMNS,
)


def prepare_loans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the modelling table: closed loans with a default label and no leakage columns."""
    out = Folder.for_output(spark, out_dir, "prepare_loans")
    return out.write_table(
        "loans", _finished(_read_loan_book(spark, data_dir), *_MODELLING_COLUMNS)
    )


def loan_vintage_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split closed loans by issue date into train, test and out-of-time samples.

    Writes the loans partitioned by sample, with undated loans in a fourth partition. Returns each
    vintage's loan count and default rate.
    """
    loan_book = _read_loan_book(spark, data_dir)
    out = Folder.for_output(spark, out_dir, "loan_vintage_split")
    out.write_table(
        development.SAMPLES, _finished(loan_book, *_MODELLING_COLUMNS, SAMPLE), [SAMPLE]
    )
    return (
        _deduplicate_loans(loan_book, "issue_date", SAMPLE, LABEL)
        .groupBy("issue_date", SAMPLE)
        .agg(
            F.count("*").alias("n_loans"),
            F.count(LABEL).alias("n_finished"),
            F.count_if(F.col(LABEL) == 1).alias("bads"),
            F.avg(LABEL).alias("bad_rate"),
        )
    )


def loan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric and text columns known at origination."""
    columns = [*ORIGINATION_NUMERIC_COLUMNS, *ORIGINATION_TEXT_COLUMNS]
    with Folder.temporary(spark, "loans") as temp_dir:
        loans = temp_dir.write_table(
            "loans", _deduplicate_loans(_read_loan_book(spark, data_dir), *columns)
        )
        return checkpoint(column_profile(loans, columns).drop("data_type"))


def loan_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all numeric loan columns for target leakage using Information Value (IV).

    A very high IV or single-class bins indicate leakage.
    """
    columns = [*ORIGINATION_NUMERIC_COLUMNS, *LEAKAGE_NUMERIC_COLUMNS]
    with Folder.temporary(spark, "loans") as temp_dir:
        loans = temp_dir.write_table(
            "loans", _finished(_read_loan_book(spark, data_dir), LABEL, *columns)
        )
        bins = checkpoint(quantile_bins(loans, columns, LABEL))
    return rank_features_by_iv(compute_woe(bins)).select(
        F.col("feature").alias("variable"),
        F.col("feature").isin(*LEAKAGE_NUMERIC_COLUMNS).alias("post_origination"),
        "n_data_bins",
        "one_class_bins",
        "iv",
        "review_flag",
    )


def loan_category_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WoE and IV for the categorical loan columns, which the numeric screen omits.

    Rare categories are pooled. ``variable_iv`` is a column's total Information Value; a very high
    value or a single-class bin indicates target leakage.
    """
    columns = [*ENCODED_TEXT_COLUMNS, *LEAKAGE_TEXT_COLUMNS]
    bins = category_bins(
        _finished(_read_loan_book(spark, data_dir), LABEL, *columns), columns, LABEL
    )
    return compute_woe(bins).select(
        F.col("feature").alias("variable"),
        F.col("feature").isin(*LEAKAGE_TEXT_COLUMNS).alias("post_origination"),
        "bin_kind",
        "category",
        "goods",
        "bads",
        "woe",
        "iv",
        F.sum("iv").over(Window.partitionBy("feature")).alias("variable_iv"),
    )


def psi_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of grade, home ownership and purpose between train and newer vintages."""
    dated_loans = _read_loan_book(spark, data_dir).where(F.isnotnull("issue_date"))
    loans = _deduplicate_loans(dated_loans, SAMPLE, *CATEGORICAL_COLUMNS)
    psi_df = categorical_psi(
        loans, CATEGORICAL_COLUMNS, is_actual=F.col(SAMPLE) != TRAIN
    )
    return psi_df.select("variable", "n_bins", "psi", "interpretation")


def loan_scorecard_out_of_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a scorecard on the older loan vintages, and validate it on the newer ones.

    Saves the model with its points table, the test metrics and rank ordering, and the PSI of the
    out-of-time scores. Returns the scores of all closed loans with an issue date.
    """
    out = Folder.for_output(spark, out_dir, "loan_scorecard_out_of_time")
    _, scores = development.develop_scorecard(
        _write_vintage_samples(spark, data_dir, out), LOANS, {}, out
    )

    def write_stability() -> None:
        baseline = fit_baseline(sample(scores, TRAIN), ["score"])
        out.write_report(
            "stability", compute_psi(sample(scores, OUT_OF_TIME), baseline)
        )

    test = sample(scores, TEST)
    run_concurrently(
        spark,
        lambda: out.write_report("metrics", compute_metrics(test, "pd", LABEL)),
        lambda: out.write_report(
            "rank_ordering", rank_ordering_table(test, LABEL), "score_band"
        ),
        write_stability,
    )
    return scores.select(KEY, SAMPLE, LABEL, "pd", "score")


def loan_scorecard_with_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the loan scorecard with categorical features added, grouping levels by default rate.

    Levels unseen in training get a neutral WoE. Saves the model with its groups and points, and
    each holdout sample's metrics. Returns the scores of all closed loans with an issue date.
    """
    out = Folder.for_new_output(spark, out_dir, "loan_scorecard_with_categories")
    samples = _write_vintage_samples(spark, data_dir, out, *ENCODED_TEXT_COLUMNS)
    model = develop_with_categoricals(
        sample(samples, TRAIN), LOANS, ENCODED_TEXT_COLUMNS, out
    )
    columns = [
        KEY,
        SAMPLE,
        LABEL,
        *map(woe_column, ENCODED_TEXT_COLUMNS),
        "pd",
        "score",
    ]
    scores = out.write_table(
        development.SCORES, model.score(samples).select(columns), [SAMPLE]
    )
    metrics = compute_metrics(sample(scores, *HOLDOUT_SAMPLES), "pd", LABEL, [SAMPLE])
    out.write_report("metrics", metrics, SAMPLE)
    return scores


def loan_explain_out_of_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain the loan scorecard's predictions on the holdout vintages.

    Writes each holdout sample's feature importance and reason codes for three test loans. Returns
    every holdout loan's attributions with their bins and ranks, using the full train sample as
    the background.
    """
    out = Folder.for_output(spark, out_dir, "loan_explain_out_of_time")
    card, scores = _fit_and_score_samples(spark, data_dir, out)
    _, background = review.explain(scores, LOANS, card, out, HOLDOUT_SAMPLES)
    holdout = sample(scores, *HOLDOUT_SAMPLES)
    attributions = ranked_attributions(holdout, card, background, [KEY, SAMPLE, "pd"])
    return attributions.select(
        KEY, "feature", *attributions.drop(KEY, "feature").columns
    )


def loan_challenger_out_of_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = DEFAULT_BOOSTING_PARAMS.trees,
) -> DataFrame:
    """Compare a boosted-tree challenger with the loan scorecard, both fitted on older vintages.

    Saves the challenger, and the comparison and ROC curves of each holdout sample. Returns both
    models' PDs for every holdout loan.
    """
    out = Folder.for_output(spark, out_dir, "loan_challenger_out_of_time")
    _, scores = _fit_and_score_samples(spark, data_dir, out)
    holdout, _ = review.challenge(
        scores, LOANS, out, BoostingParams(trees=trees), HOLDOUT_SAMPLES
    )
    return holdout.withColumnRenamed("pd", "champion_pd")


def _write_vintage_samples(
    spark: SparkSession, data_dir: str, out: Folder, *text_columns: str
) -> DataFrame:
    """Write the closed loans with an issue date, partitioned by sample.

    Includes the key, the label, the numeric origination columns and ``text_columns``.
    """
    dated_loans = _read_loan_book(spark, data_dir).where(F.isnotnull("issue_date"))
    loans = _finished(
        dated_loans, SAMPLE, LABEL, *ORIGINATION_NUMERIC_COLUMNS, *text_columns
    )
    return out.write_table(development.SAMPLES, loans, [SAMPLE])


def _fit_and_score_samples(
    spark: SparkSession, data_dir: str, out: Folder
) -> tuple[Scorecard, DataFrame]:
    """Fit and save a scorecard on the train vintages, then encode and score all samples."""
    samples = _write_vintage_samples(spark, data_dir, out)
    champion = development.fit_on(sample(samples, TRAIN), LOANS, {})
    development.write_champion_artifacts(champion, out)
    return champion.card, score_cleaned(samples, champion.card)


def _read_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan book, including duplicates, and add the label, issue date and sample."""
    loans = LenderTables(spark, data_dir).table("loans")
    require_columns(loans, [KEY, "loan_status", "issue_month"])
    status = F.col("loan_status")
    return loans.withColumns(
        {
            LABEL: F.when(status.isin(*BAD_STATUSES), 1).when(
                status.isin(*GOOD_STATUSES), 0
            ),
            "issue_date": parse_month(F.col("issue_month")),
        }
    ).withColumn(SAMPLE, _sample_for_year(F.year("issue_date")))


def _sample_for_year(year: Column) -> Column:
    train_or_test = F.when(year < TEST_YEAR, TRAIN).when(year == TEST_YEAR, TEST)
    return train_or_test.when(year > TEST_YEAR, OUT_OF_TIME).otherwise(UNDATED)


def _deduplicate_loans(loan_book: DataFrame, *columns: str) -> DataFrame:
    """Select the key and ``columns``, and deduplicate by key. Duplicates are exact copies.

    The sample column is derived after deduplication, because any string column makes Spark fall
    back to a sort-based aggregate.
    """
    output_columns = list(dict.fromkeys([KEY, *columns]))
    if SAMPLE not in output_columns:
        return loan_book.select(output_columns).dropDuplicates([KEY])
    loans = _deduplicate_loans(
        loan_book, "issue_date", *(name for name in output_columns if name != SAMPLE)
    )
    return loans.withColumn(SAMPLE, _sample_for_year(F.year("issue_date"))).select(
        output_columns
    )


def _finished(loan_book: DataFrame, *columns: str) -> DataFrame:
    return _deduplicate_loans(
        loan_book.where(F.col("loan_status").isin(*GOOD_STATUSES, *BAD_STATUSES)),
        *columns
    )
