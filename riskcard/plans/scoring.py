"""Jobs that apply stored models and published points tables."""

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint
from riskcard.functions.risk import risk_band
from riskcard.operators import points
from riskcard.operators.cleaning import apply_caps, clean_for_scoring
from riskcard.operators.scoring import (
    score,
    score_with_scorecards,
    score_cleaned,
    woe_column,
)
from riskcard.plans.lender import (
    APPLICATION_ID_COL,
    BORROWERS,
    CURRENT_MODEL,
    FEATURE_NAMES,
    LABEL,
    LenderTables,
    clean_forms,
    get_latest_revisions,
)
from riskcard.sources.bundles import load_bundle, save_bundle
from riskcard.sources.folder import Folder
from riskcard.workflow.development import scale


def score_applicants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score the latest revision of every application: cleaned inputs, PD, score and risk band.

    Uses the current stored model, or the saved bundle in ``bundle_dir``. Applications with
    invalid values are scored too, never dropped. Returns the scored table as written.
    """
    lender = LenderTables(spark, data_dir)
    scorecard = (
        load_bundle(Folder(spark, bundle_dir)) if bundle_dir else lender.scorecard()
    )
    scored_df = score_cleaned(
        apply_caps(lender.applications(), scorecard.caps), scorecard
    ).select(
        APPLICATION_ID_COL,
        "revision",
        *FEATURE_NAMES,
        "pd",
        "score",
        risk_band().alias("risk_band"),
    )
    return Folder.for_output(spark, out_dir, "score_applicants").write_table(
        "scores", scored_df
    )


def score_from_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every application with each published points table, using only its bin labels.

    Cards with a malformed label, or a gap or overlap between bins, are skipped. Their validation
    errors are written to the ``rejected_cards`` report.
    """
    lender = LenderTables(spark, data_dir)
    out = Folder.for_output(spark, out_dir, "score_from_points")
    return points.score_by_points(
        lender.applications(), load_valid_cards(lender, out), [APPLICATION_ID_COL]
    )


def load_valid_cards(
    lender: LenderTables, out: Folder
) -> dict[str, list[points.PointsLookup]]:
    """Return the valid published cards and write validation errors to ``rejected_cards``."""
    validated_df = checkpoint(
        points.validate_points_cards(lender.table("points_cards"), FEATURE_NAMES)
    )
    out.write_report(
        "rejected_cards", points.rejected_cards(validated_df), "card_name", "feature"
    )
    return points.read_points_cards(validated_df)


def scale_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale the current model to points and write PDs and scores for the train and test samples."""
    lender = LenderTables(spark, data_dir)
    out = Folder.for_output(spark, out_dir, "scale_scorecard")
    return scale(lender.borrowers(), BORROWERS, lender.scorecard(), out)


def scorecard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a points table for each stored model from its bins and coefficients."""
    points_dfs = [
        points.points_table(spark, scorecard).select(
            F.lit(name).alias("model_name"), "*"
        )
        for name, scorecard in LenderTables(spark, data_dir).scorecards().items()
    ]
    return reduce(DataFrame.union, points_dfs).drop(
        "bin_label", "upper_cap", "woe", "coefficient"
    )


def rounded_points_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how risk bands change when the current model's points are rounded to integers.

    Each application is scored twice: with the exact model and with its published, rounded points.
    """
    lender = LenderTables(spark, data_dir)
    scorecard = lender.scorecard()
    scored_df = score_cleaned(clean_forms(lender.table("applicant_forms")), scorecard)
    rounded_score = sum(
        F.rint(scorecard.points(name, F.col(woe_column(name))))
        for name in scorecard.selected_names
    )
    abs_error = F.abs(F.col("rounded_score") - F.col("score"))
    return (
        get_latest_revisions(
            scored_df.withColumn("rounded_score", F.lit(0.0) + rounded_score)
        )
        .groupBy(
            risk_band().alias("exact_band"),
            risk_band("rounded_score").alias("rounded_band"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(abs_error).alias("mean_error"),
            F.max(abs_error).alias("max_error"),
        )
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each stored model as a bundle, reload it, and score every borrower with the result."""
    lender = LenderTables(spark, data_dir)
    out = Folder.for_output(spark, out_dir, "model_roundtrip")
    reloaded = {}
    for name, scorecard in lender.scorecards().items():
        bundle_folder = out / f"bundle-{quote(name, safe='')}"
        save_bundle(bundle_folder, scorecard)
        reloaded[name] = load_bundle(bundle_folder)
    features = list(
        dict.fromkeys(
            feature for scorecard in reloaded.values() for feature in scorecard.features
        )
    )
    borrowers_df = clean_for_scoring(lender.table("borrowers"), features)
    return score_with_scorecards(borrowers_df, reloaded, [BORROWERS.key])


def risk_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partner's share of low, medium and high risk under the current model.

    Partners are joined after aggregation, so a high-volume partner does not skew the join.
    """
    lender = LenderTables(spark, data_dir)
    scored_df = get_latest_revisions(
        score(lender.table("applicant_forms"), lender.scorecard())
    )
    partner_total = F.sum("n_rows").over(Window.partitionBy("partner_id"))
    return (
        scored_df.groupBy("partner_id", risk_band().alias("risk_band"))
        .agg(F.count("*").alias("n_rows"), F.avg("pd").alias("mean_pd"))
        .withColumn("share", F.col("n_rows") / partner_total)
        .join(lender.table("partners"), "partner_id", "left")
        .select("partner_id", "risk_band", "channel", "n_rows", "share", "mean_pd")
    )


def rescore_band_migration(
    spark: SparkSession,
    data_dir: str,
    before: str = "previous",
    after: str = CURRENT_MODEL,
) -> DataFrame:
    """Compute the risk band migration matrix between two stored models, with observed bad rates."""
    lender = LenderTables(spark, data_dir)
    scorecards = lender.scorecards(before, after)
    forms_df = clean_forms(lender.table("applicant_forms"))
    forms_df = score_cleaned(forms_df, scorecards[before]).withColumnRenamed(
        "score", "previous_score"
    )
    forms_df = score_cleaned(forms_df, scorecards[after])
    total_rows = F.sum("n_rows").over(Window.partitionBy())
    return (
        get_latest_revisions(forms_df)
        .join(lender.outcomes(), APPLICATION_ID_COL, "left")
        .groupBy(
            risk_band("previous_score").alias("previous_band"),
            risk_band().alias("current_band"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(F.col("score") - F.col("previous_score")).alias("mean_score_change"),
            F.count(LABEL).alias("n_outcomes"),
            F.avg(LABEL).alias("bad_rate"),
        )
        .select(
            "previous_band",
            "current_band",
            "n_rows",
            (F.col("n_rows") / total_rows).alias("share"),
            "mean_score_change",
            "n_outcomes",
            "bad_rate",
        )
    )
