"""Streaming jobs that score application forms as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskcard.functions.risk import risk_band
from riskcard.operators.explanation import top_reason
from riskcard.operators.scoring import score, score_cleaned
from riskcard.plans.lender import (
    APPLICATION_ID_COL,
    FORMS_SCHEMA,
    MONTH_COL,
    LenderTables,
    clean_forms,
    get_latest_revisions,
)
from riskcard.sources.folder import Folder
from riskcard.sources.keyed_table import KeyedTable
from riskcard.streaming.feeds import DeduplicatedTable, read_feed, run_stream

FORM_KEYS = (APPLICATION_ID_COL, "revision")

_SCORED_FORMS_SCHEMA = (
    "application_id long, revision int, pd double, score double, risk_band string, "
    "top_reason string"
)
_LATEST_SCORES_SCHEMA = "application_id long, revision int, partner_id long, pd double, score double, risk_band string"


def stream_score_applicants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each form revision exactly once, adding its risk band and top reason code.

    Appends the scores to a table and returns that table.
    """
    lender = LenderTables(spark, data_dir)
    out = Folder.for_output(spark, out_dir, "stream_score_applicants")
    card = lender.described_scorecard()

    def score_forms(forms: DataFrame) -> DataFrame:
        explanation_cols = risk_band().alias("risk_band"), top_reason(card).alias(
            "top_reason"
        )
        return score_cleaned(forms, card).select(
            *FORM_KEYS, MONTH_COL, "pd", "score", *explanation_cols
        )

    forms = clean_forms(
        read_feed(lender.folder, "applicant_forms.parquet", FORMS_SCHEMA)
    )
    table = DeduplicatedTable(out, "scores", FORM_KEYS)
    run_stream(forms, partial(table.add, finish=score_forms), out, every)
    return out.read_table_so_far(table.name, _SCORED_FORMS_SCHEMA)


def stream_latest_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming revisions into a table of each application's latest score, and return it.

    The highest revision is kept regardless of arrival order, so replays are idempotent.
    """
    lender = LenderTables(spark, data_dir)
    out = Folder.for_output(spark, out_dir, "stream_latest_scores")
    table = KeyedTable(out / "scores", _LATEST_SCORES_SCHEMA, _get_latest_scores)
    forms = read_feed(lender.folder, "applicant_forms.parquet", FORMS_SCHEMA)
    scored_stream = score(forms, lender.scorecard()).select(
        *FORM_KEYS, "partner_id", "pd", "score"
    )
    run_stream(scored_stream, lambda scores, _: table.upsert(scores), out, every)
    return table.read()


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score and risk band for each application.

    The band is added after aggregating, as a string column would force a sort-based aggregation.
    """
    return get_latest_revisions(scores).withColumn("risk_band", risk_band())
