"""Schemas, column definitions and standard readers for the lender's tables."""

from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcard.cluster import collect_bounded, run_concurrently
from riskcard.errors import MissingInputError
from riskcard.functions.numbers import month_start
from riskcard.operators.cleaning import clean_for_development, clean_for_scoring
from riskcard.operators.records import (
    latest_label_aggregates,
    get_latest_labels,
    latest_by,
)
from riskcard.operators.splitting import sample
from riskcard.operators.stability import Baseline, fit_baseline
from riskcard.scorecard import Scorecard
from riskcard.sources.bundles import load_registry
from riskcard.sources.extracts import ExtractColumns
from riskcard.sources.folder import Folder
from riskcard.sources.text_files import read_lines
from riskcard.spec import SAMPLE, TEST, TRAIN, Dataset, Feature

# Sentinel values the source system uses for an unknown late-payment count.
UNKNOWN_COUNT_CODES = (96, 98)

FEATURES = (
    Feature("utilization", capped=True),
    Feature("age", must_be_positive=True),
    Feature("late_30_59", sentinels=UNKNOWN_COUNT_CODES),
    Feature("debt_ratio", capped=True),
    Feature("monthly_income"),
    Feature("open_lines"),
    Feature("late_90", sentinels=UNKNOWN_COUNT_CODES),
    Feature("property_loans"),
    Feature("late_60_89", sentinels=UNKNOWN_COUNT_CODES),
    Feature("dependents"),
)
LABEL = "bad"
APPLICATION_ID_COL = "application_id"
MONTH_COL = "month_start"

# Decision values. These must match the decision log exactly.
APPROVE = "approve"
DECLINE = "decline"
REFER = "refer"

BORROWERS = Dataset("borrower_id", LABEL, FEATURES)
FEATURE_NAMES = BORROWERS.feature_names
EXTRACT_COLUMNS = ExtractColumns(FEATURE_NAMES, LABEL, nominal_label="distress")

# Schemas of the columns that jobs read from the three feeds.
FORMS_SCHEMA = (
    "application_id long, revision int, partner_id long, submitted_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in FEATURE_NAMES)
)
DECISIONS_SCHEMA = (
    "application_id long, decided_at timestamp_ntz, pd double, score double"
)
OUTCOMES_SCHEMA = "application_id long, reported_at timestamp_ntz, bad int"
ACCOUNTS_SCHEMA = (
    "application_id long, month_start date, pd double, score double, "
    "reported_at timestamp_ntz, bad int"
)

# Types of the non-string columns, for tables supplied as CSV.
_FEATURE_TYPES = ", ".join(f"{name} double" for name in FEATURE_NAMES)
CSV_TYPES = {
    "account_scores": f"""account_id long, bad int, pd double, score double, challenger_pd double,
        {_FEATURE_TYPES}""",
    "applicant_forms": """application_id long, revision int, partner_id long,
        submitted_at timestamp_ntz, received_at timestamp_ntz""",
    "borrowers": f"borrower_id long, observed_on date, bad int, {_FEATURE_TYPES}",
    "decisions": f"partner_id long, {DECISIONS_SCHEMA}",
    "loans": """loan_id long, amount double, term_months double, interest_rate double,
        annual_income double, debt_to_income double, revolving_pct double, inquiries double,
        bureau_score double, recoveries double, collection_fee double, last_payment double""",
    "outcomes": OUTCOMES_SCHEMA,
    "partners": "partner_id long",
    "points_cards": """bin_order int, woe double, coefficient double, points double,
        upper_cap double""",
    "source_lines": "line_no long",
}
# Tables with free-text columns whose values may span multiple lines.
MULTI_LINE_TABLES = ("applicant_forms", "loans")

# Borrowers observed on or after this date are held out for out-of-time validation.
HOLDOUT_FROM = date(2022, 1, 1)
CURRENT_MODEL = "current"
AGE_GROUP_YEARS = 10


class LenderTables:
    """Reader for a folder with one Parquet file or folder per table, e.g. ``borrowers.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, str(data_dir))

    def entry(self, name: str) -> str:
        """Return a table's relative path. Batch jobs also accept CSV, such as ``loans.csv``."""
        use_csv = not self.folder.has(f"{name}.parquet") and self.folder.has(
            f"{name}.csv"
        )
        return f"{name}.csv" if use_csv else f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        path = self.entry(name)
        if path.endswith(".csv"):
            return self.folder.read_csv(
                path, CSV_TYPES[name], name in MULTI_LINE_TABLES
            )
        return self.folder.read_table(path)

    def dataset(self) -> Dataset:
        """Return ``BORROWERS`` with the order, trends and display labels from ``feature_specs``."""
        schema = "feature string, feature_order int, display_label string, trend string"
        specs_df = self.folder.read_table("feature_specs.parquet", schema)
        specs = {
            row.feature: row
            for row in collect_bounded(specs_df, "feature specifications")
        }
        if missing := [name for name in FEATURE_NAMES if name not in specs]:
            raise MissingInputError(
                f"feature_specs has no row for {', '.join(missing)}"
            )
        features = [
            replace(
                f, trend=specs[f.name].trend, display_label=specs[f.name].display_label
            )
            for f in sorted(FEATURES, key=lambda f: specs[f.name].feature_order)
        ]
        return replace(BORROWERS, features=tuple(features))

    def scorecards(self, *names: str) -> dict[str, Scorecard]:
        """Load the named scorecards from the registry, or all of them if no names are given."""
        tables = "stored_models.parquet", "stored_binners.parquet"
        registry = load_registry(self.folder, *tables, FEATURES)
        if missing := [name for name in names if name not in registry]:
            raise MissingInputError(
                f"There is no stored model named {', '.join(missing)}"
            )
        return {name: registry[name] for name in names or registry}

    def scorecard(self) -> Scorecard:
        """Load the current scorecard."""
        return self.scorecards(CURRENT_MODEL)[CURRENT_MODEL]

    def described_scorecard(self) -> Scorecard:
        """Load the current scorecard with the feature order and display labels for reason codes."""
        card, dataset = run_concurrently(self.spark, self.scorecard, self.dataset)
        return replace(card, features=dataset.features)

    def lines(
        self, suffix: str, extracts_dir: str | None = None
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager yielding the lines of all files that end in ``suffix``.

        Reads from ``extracts_dir`` if given, otherwise from the ``source_lines`` table.
        """
        if extracts_dir:
            return read_lines(self.spark, str(extracts_dir), suffix)
        return nullcontext(
            self.table("source_lines").where(F.col("file_name").endswith(suffix))
        )

    def borrowers(self) -> DataFrame:
        """Return the valid, cleaned borrowers with ``sample_name`` assigned by observation date."""
        cleaned = clean_for_development(self.table("borrowers"), BORROWERS)
        sample_name = F.when(F.col("observed_on") < HOLDOUT_FROM, TRAIN).otherwise(TEST)
        return cleaned.withColumn(SAMPLE, sample_name)

    def development_scores(self) -> DataFrame:
        """Return the train-sample scores of the model that produced the decision log."""
        return sample(self.table("account_scores"), TRAIN)

    def score_baseline(self) -> Baseline:
        """Fit a decile baseline on the development scores, for monitoring logged scores."""
        return fit_baseline(self.development_scores(), ["score"])

    def applications(self) -> DataFrame:
        """Return the latest revision of each application form, cleaned for scoring."""
        return get_latest_revisions(clean_forms(self.table("applicant_forms")))

    def decisions(self, predicate: Column | None = None) -> DataFrame:
        """Return the decision log, deduplicated by application, with the decision month added.

        Duplicates are exact copies, so ``predicate`` can be pushed down ahead of the shuffle.
        """
        decision_log = self.table("decisions")
        filtered = decision_log if predicate is None else decision_log.where(predicate)
        return add_decision_month(filtered).dropDuplicates([APPLICATION_ID_COL])

    def outcomes(self) -> DataFrame:
        """Return the current outcome of each application that has one."""
        return current_outcomes(self.table("outcomes"))


def clean_forms(forms: DataFrame) -> DataFrame:
    """Parse and clean the forms' numeric features, and add the submission month."""
    return clean_for_scoring(forms, FEATURES).withColumn(
        MONTH_COL, month_start("submitted_at")
    )


def add_decision_month(decisions: DataFrame) -> DataFrame:
    """Add the decision month, derived from ``decided_at``."""
    return decisions.withColumn(MONTH_COL, month_start("decided_at"))


def get_latest_revisions(forms: DataFrame) -> DataFrame:
    """Deduplicate forms by application, keeping the highest revision."""
    return latest_by(forms, APPLICATION_ID_COL, "revision")


def current_outcomes(reports: DataFrame) -> DataFrame:
    """Return each application's latest labelled performance report, breaking ties as bad."""
    return get_latest_labels(reports, APPLICATION_ID_COL, "reported_at", LABEL)


def account_events(decisions: DataFrame, reports: DataFrame) -> DataFrame:
    """Union decisions and outcome reports into ``ACCOUNTS_SCHEMA``; missing columns are null."""
    decision_events = add_decision_month(decisions).select(
        APPLICATION_ID_COL, MONTH_COL, "pd", "score"
    )
    outcome_events = reports.select(APPLICATION_ID_COL, "reported_at", LABEL)
    return decision_events.unionByName(outcome_events, allowMissingColumns=True)


def account_states(events: DataFrame) -> DataFrame:
    """Aggregate ``account_events`` rows, or earlier states, into one state per application."""
    decision_aggs = [F.max(name).alias(name) for name in (MONTH_COL, "pd", "score")]
    return events.groupBy(APPLICATION_ID_COL).agg(
        *decision_aggs, *latest_label_aggregates("reported_at", LABEL)
    )


def age_group() -> Column:
    """Return the lower bound of the age group for fair-lending reviews; null if age is unknown."""
    return F.floor(F.col("age") / AGE_GROUP_YEARS) * AGE_GROUP_YEARS


def quality_rules() -> dict[str, Column]:
    """Return named conditions for counting known data quality issues in the borrower data."""
    return {
        "income_missing": F.isnull("monthly_income"),
        "dependents_missing": F.isnull("dependents"),
        "age_zero": F.col("age") == 0,
        "utilization_above_one": F.col("utilization") > 1,
    }
