"""Jobs that explain the current model's scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcard.functions.risk import HIGH_RISK_CUTOFF
from riskcard.operators import explanation
from riskcard.operators.counterfactuals import find_counterfactuals
from riskcard.operators.points import reasons_by_points
from riskcard.operators.scoring import score_cleaned
from riskcard.operators.splitting import sample
from riskcard.plans.lender import (
    APPLICATION_ID_COL,
    BORROWERS,
    LABEL,
    MONTH_COL,
    LenderTables,
)
from riskcard.plans.scoring import load_valid_cards
from riskcard.sources.bundles import load_bundle
from riskcard.sources.folder import Folder
from riskcard.spec import SAMPLE, TEST, TRAIN
from riskcard.workflow.review import explain

# Features that an applicant cannot be asked to change.
IMMUTABLE_FEATURES = ("age",)


def reason_codes(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Return each applicant's top five characteristics by absolute contribution to risk.

    Uses the current stored model, or the saved bundle in ``bundle_dir``.
    """
    lender = LenderTables(spark, data_dir)
    card = (
        load_bundle(Folder(spark, bundle_dir))
        if bundle_dir
        else lender.described_scorecard()
    )
    return explanation.reasons(
        score_cleaned(lender.applications(), card), card, [APPLICATION_ID_COL]
    )


def paths_to_approval(
    spark: SparkSession,
    data_dir: str,
    bundle_dir: str | None = None,
    cutoff: float = HIGH_RISK_CUTOFF,
) -> DataFrame:
    """Find the fewest bin changes that would bring each applicant below the cutoff up to it.

    Uses the current stored model, or the saved bundle in ``bundle_dir``.
    """
    lender = LenderTables(spark, data_dir)
    card = (
        load_bundle(Folder(spark, bundle_dir))
        if bundle_dir
        else lender.described_scorecard()
    )
    counterfactuals_df = find_counterfactuals(
        score_cleaned(lender.applications(), card), card, cutoff, IMMUTABLE_FEATURES
    )
    return counterfactuals_df.select(
        APPLICATION_ID_COL, "score", "n_moves", "new_score", "moves"
    )


def reasons_from_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return five reason codes per applicant and published points table, with value and bin.

    This lets a notice state which range a value fell into. Invalid scorecards are skipped and
    written to the ``rejected_cards`` report.
    """
    lender = LenderTables(spark, data_dir)
    cards = load_valid_cards(
        lender, Folder.for_output(spark, out_dir, "reasons_from_points")
    )
    return reasons_by_points(
        lender.applications(),
        cards,
        lender.dataset().features,
        [APPLICATION_ID_COL],
        explanation.MAX_REASONS,
    )


def adverse_reason_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the adverse reason codes of high-risk applicants by month."""
    lender = LenderTables(spark, data_dir)
    card = lender.described_scorecard()
    high_risk_df = score_cleaned(lender.applications(), card).where(
        F.col("score") < HIGH_RISK_CUTOFF
    )
    return explanation.adverse_reason_counts(high_risk_df, card, [MONTH_COL])


def explain_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank features by importance on the test sample, and explain three example borrowers.

    Attributions use the full train sample as background. Writes both reports and returns the
    ranking.
    """
    lender = LenderTables(spark, data_dir)
    card = lender.described_scorecard()
    out = Folder.for_output(spark, out_dir, "explain_model")
    importance_df, _ = explain(
        score_cleaned(lender.borrowers(), card), BORROWERS, card, out
    )
    return importance_df.drop(SAMPLE)


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test borrower's log-odds into feature attributions, relative to train."""
    lender = LenderTables(spark, data_dir)
    card = lender.scorecard()
    scored_df = score_cleaned(lender.borrowers(), card)
    background = explanation.fit_background(sample(scored_df, TRAIN), card)
    attributions_df = explanation.compute_attributions(
        sample(scored_df, TEST), card, background, [BORROWERS.key]
    )
    return attributions_df.drop("characteristic")


def exemplar_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the largest attributions for the highest-, median- and lowest-risk test borrowers."""
    lender = LenderTables(spark, data_dir)
    card = lender.described_scorecard()
    scored_df = score_cleaned(lender.borrowers(), card)
    background = explanation.fit_background(sample(scored_df, TRAIN), card)
    test_df = sample(scored_df, TEST)
    return explanation.explain_examples(test_df, card, background, BORROWERS.key, LABEL)
