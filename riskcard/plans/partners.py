"""Jobs that model each sales partner's applications as a separate segment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcard.operators.cleaning import (
    nullify_invalid_values,
    has_impossible_value,
    parse_numeric_columns,
)
from riskcard.operators.discrimination import compute_metrics
from riskcard.operators.frames import stack
from riskcard.plans.lender import (
    APPLICATION_ID_COL,
    FEATURE_NAMES,
    FEATURES,
    LABEL,
    LenderTables,
    get_latest_revisions,
)
from riskcard.sources.folder import Folder
from riskcard.spec import Dataset
from riskcard.workflow.segments import MIN_CLASS_SIZE, develop_segments, score_segments

PARTNER = "partner_id"


def partner_scorecards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: date = date(2024, 1, 1),
    min_class_size: int = MIN_CLASS_SIZE,
) -> DataFrame:
    """Fit and publish a scorecard for each partner with enough outcomes, and score applications.

    Scorecards are fitted on labelled applications submitted before ``train_before``. A partner with
    too few rows in either class falls back to a pooled scorecard. Writes the points table, the
    selection log and ``partner_auc``, which compares the partner and pooled scorecards on
    out-of-time applications. Returns the written scores for all applications.
    """
    lender = LenderTables(spark, data_dir)
    output_folder = Folder.for_new_output(spark, out_dir, "partner_scorecards")
    dataset = Dataset(APPLICATION_ID_COL, LABEL, lender.dataset().features)
    applications = output_folder.create_table(
        "applications", _prepare_applications(lender, train_before)
    )
    train_df = applications.where("in_train")
    points = develop_segments(
        train_df, dataset, PARTNER, output_folder, min_class_size=min_class_size
    )

    passthrough_cols = [APPLICATION_ID_COL, "in_train", "is_later", LABEL]
    scores = output_folder.create_table(
        "scores",
        score_segments(applications, points, FEATURE_NAMES, PARTNER, passthrough_cols),
    )
    output_folder.create_table(
        "partner_auc", _compare_scorecards(scores.where("is_later"))
    )
    return scores.select(
        APPLICATION_ID_COL, PARTNER, "in_train", "own_card", "pooled_pd", "pd", "score"
    )


def _prepare_applications(lender: LenderTables, train_before: date) -> DataFrame:
    """Return each application's latest form, cleaned for scoring, with its outcome and split flags."""
    forms = get_latest_revisions(
        parse_numeric_columns(lender.table("applicant_forms"), FEATURE_NAMES)
    )
    is_out_of_time = F.to_date("submitted_at") >= train_before
    in_train = ~is_out_of_time & F.isnotnull(LABEL) & ~has_impossible_value(FEATURES)
    split_flags = in_train.alias("in_train"), is_out_of_time.alias("is_later")
    labelled_df = forms.join(lender.outcomes(), APPLICATION_ID_COL, "left")
    return nullify_invalid_values(
        labelled_df.select(
            APPLICATION_ID_COL, PARTNER, LABEL, *split_flags, *FEATURE_NAMES
        ),
        FEATURES,
    )


def _compare_scorecards(out_of_time_df: DataFrame) -> DataFrame:
    """Compute each partner's AUC under the pooled scorecard and under its own, if it has one."""
    stacked_df = stack(
        out_of_time_df,
        ["pooled_pd", F.when(F.col("own_card"), F.col("pd"))],
        [PARTNER, LABEL],
    )
    pooled_auc, own_auc = (
        F.max(F.when(F.col("position") == position, F.col("auc")))
        for position in range(2)
    )
    return (
        compute_metrics(stacked_df, "value", LABEL, [PARTNER, "position"])
        .groupBy(PARTNER)
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.max("bads").alias("bads"),
            pooled_auc.alias("pooled_auc"),
            own_auc.alias("own_auc"),
        )
    )
