"""Jobs that merge reported outcomes and use them to review and redevelop the model."""

import logging
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, run_concurrently
from riskcard.errors import FitError
from riskcard.functions.risk import risk_band
from riskcard.operators.cleaning import (
    audit_measures,
    clean_for_development,
    parse_numeric_columns,
)
from riskcard.operators.frames import class_counts, create_local_df
from riskcard.operators.regression import (
    INTERCEPT,
    DesignMatrix,
    build_design_from_counts,
    build_designs_by_group,
)
from riskcard.operators.reweighting import reweight, stratum_weights
from riskcard.operators.scoring import encode_with_scorecard, score_cleaned, woe_column
from riskcard.plans.lender import (
    APPLICATION_ID_COL,
    APPROVE,
    FEATURE_NAMES,
    FEATURES,
    LABEL,
    OUTCOMES_SCHEMA,
    LenderTables,
    current_outcomes,
    get_latest_revisions,
)
from riskcard.scorecard import Scorecard
from riskcard.sources.bundles import save_bundle
from riskcard.sources.folder import Folder
from riskcard.sources.keyed_table import KeyedTable
from riskcard.spec import Dataset
from riskcard.workflow.development import BUNDLE

logger = logging.getLogger(__name__)

APPLICATIONS = Dataset(APPLICATION_ID_COL, LABEL, FEATURES)

_REVIEW_SCHEMA = (
    "vintage_year int, feature string, n_rows long, stored_coefficient double, "
    "coefficient double, std_error double, "
    "passes_sign_check boolean, passes_significance_check boolean"
)
_INFERENCE_SCHEMA = (
    "feature string, stored_coefficient double, known_coefficient double, "
    "inferred_coefficient double"
)


def merge_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = date(2025, 1, 1),
) -> DataFrame:
    """Merge late, duplicate and corrected reports into one current outcome per application.

    Reports dated before ``since`` form the initial load, and the rest are then upserted. Returns
    the merged table with each application's change type. An older report never overwrites a
    newer one, so the merge is idempotent and safe to retry after a failure.
    """
    reports = LenderTables(spark, data_dir).table("outcomes")
    output_folder = Folder.for_output(spark, out_dir, "merge_outcomes")
    table = KeyedTable(output_folder / "outcomes", OUTCOMES_SCHEMA, current_outcomes)
    is_initial_report = F.to_date("reported_at") < since
    initial_df = table.upsert(reports.where(is_initial_report))
    table.upsert(reports.where(~is_initial_report))

    change_kind = (
        F.when(F.isnull("first_label"), "inserted")
        .when(F.col("first_label") != F.col(LABEL), "relabelled")
        .otherwise("same_label")
    )
    return (
        table.read()
        .join(
            initial_df.select(APPLICATION_ID_COL, F.col(LABEL).alias("first_label")),
            APPLICATION_ID_COL,
            "left",
        )
        .select(
            APPLICATION_ID_COL,
            LABEL,
            F.to_date("reported_at").alias("reported_on"),
            change_kind.alias("change_kind"),
        )
    )


def redevelopment_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the next development table from application forms and their current outcomes.

    Applies the same cleaning rules as for borrowers. The number of rows dropped by each rule is
    collected during the write and saved to ``cleaning.json``. Returns the written table.
    """
    output_folder = Folder.for_output(spark, out_dir, "redevelopment_sample")
    unmatched_observation = Observation()
    audit_observation = Observation()
    has_form = F.isnotnull("observed_on")
    labelled_df = (
        _join_forms_with_outcomes(LenderTables(spark, data_dir), "full")
        .observe(
            unmatched_observation, F.count_if(~has_form).alias("outcomes_without_form")
        )
        .where(has_form)
        .observe(
            audit_observation,
            *[
                metric.alias(name)
                for name, metric in audit_measures(APPLICATIONS).items()
            ]
        )
    )
    development_df = output_folder.write_table(
        "development", clean_for_development(labelled_df, APPLICATIONS)
    )
    output_folder.write_json(
        "cleaning.json", unmatched_observation.get | audit_observation.get
    )
    return development_df


def coefficient_sign_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the current model per application year and check coefficient signs and significance.

    Coefficients should remain negative and significant. A year without a unique, finite fit gets
    nulls instead of failing the job.
    """
    lender = LenderTables(spark, data_dir)
    card = lender.scorecard()
    cleaned_df = clean_for_development(
        _join_forms_with_outcomes(lender, "inner"), APPLICATIONS
    )
    encoded_df = encode_with_scorecard(cleaned_df, card).withColumn(
        "vintage_year", F.year("observed_on")
    )
    designs = build_designs_by_group(
        encoded_df, card.selected_names, LABEL, ["vintage_year"]
    )
    rows_by_year = run_concurrently(
        spark,
        *[
            partial(_build_review_rows, year, design, card)
            for (year,), design in designs.items()
        ]
    )
    return create_local_df(
        spark, [row for rows in rows_by_year for row in rows], _REVIEW_SCHEMA
    )


def reject_inference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the current model with known outcomes reweighted to represent all applicants.

    Applications are stratified by risk band and approval status, and outcomes are weighted to
    represent their whole stratum. Saves the stratum weights and the reweighted model. Returns its
    coefficients alongside the stored ones and those from an unweighted fit on known outcomes.
    """
    lender = LenderTables(spark, data_dir)
    output_folder = Folder.for_output(spark, out_dir, "reject_inference")
    card = lender.scorecard()
    strata = ["approved", "risk_band"]
    counts = checkpoint(
        _score_all_applicants(lender, card)
        .groupBy(*strata, *map(woe_column, card.selected_names))
        .agg(F.count("*").alias("n_rows"), *class_counts(LABEL))
    )
    weights = stratum_weights(counts, strata)
    output_folder.write_report("weights", weights, *strata)

    def fit_coefficients(counts_df: DataFrame) -> dict[str, float]:
        estimates = build_design_from_counts(counts_df, card.selected_names).fit(
            card.selected_names
        )
        return {estimate.feature: estimate.coefficient for estimate in estimates}

    known_coefs, inferred_coefs = run_concurrently(
        spark,
        partial(fit_coefficients, counts),
        partial(fit_coefficients, reweight(counts, weights, strata)),
    )
    slopes = {name: inferred_coefs[name] for name in card.selected_names}
    save_bundle(
        output_folder / BUNDLE,
        replace(card, coefficients=slopes, intercept=inferred_coefs[INTERCEPT]),
    )
    stored_coefs = {INTERCEPT: card.intercept, **card.coefficients}
    rows = [
        (name, stored_coefs[name], known_coefs[name], inferred_coefs[name])
        for name in inferred_coefs
    ]
    return create_local_df(spark, rows, _INFERENCE_SCHEMA)


def _score_all_applicants(lender: LenderTables, card: Scorecard) -> DataFrame:
    """Score every application and left-join its ``approved`` flag and outcome."""
    approvals_df = lender.table("decisions").select(
        APPLICATION_ID_COL, (F.col("verdict") == APPROVE).alias("approved")
    )
    return (
        score_cleaned(lender.applications(), card)
        .withColumn("risk_band", risk_band())
        .join(
            approvals_df.dropDuplicates([APPLICATION_ID_COL]),
            APPLICATION_ID_COL,
            "left",
        )
        .join(lender.outcomes(), APPLICATION_ID_COL, "left")
    )


def _join_forms_with_outcomes(lender: LenderTables, how: str) -> DataFrame:
    """Join each application's latest form, parsed as numeric but not cleaned, to its outcome."""
    forms = get_latest_revisions(
        parse_numeric_columns(lender.table("applicant_forms"), FEATURE_NAMES)
    )
    return forms.join(lender.outcomes(), APPLICATION_ID_COL, how).select(
        APPLICATION_ID_COL,
        F.to_date("submitted_at").alias("observed_on"),
        LABEL,
        *FEATURE_NAMES
    )


def _build_review_rows(year: int, design: DesignMatrix, card: Scorecard) -> list[tuple]:
    stored_coefs = {INTERCEPT: card.intercept, **card.coefficients}
    refit_results = dict.fromkeys(stored_coefs, (None, None, None, None))
    try:
        for estimate in design.fit(card.selected_names):
            checks = estimate.has_expected_sign, estimate.is_significant
            refit_results[estimate.feature] = (
                estimate.coefficient,
                estimate.std_error,
                *checks,
            )
    except FitError as error:
        logger.warning("The applications of %s cannot be fitted. %s", year, error)
    return [
        (year, name, design.n_rows, stored_coefs[name], *refit_results[name])
        for name in stored_coefs
    ]
