"""Monthly monitoring jobs that compare the production scorecard with its development sample."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, run_concurrently
from riskcard.functions.lookups import band_number
from riskcard.functions.numbers import is_blank, month_start
from riskcard.functions.risk import HIGH_RISK_CUTOFF
from riskcard.operators import bands
from riskcard.operators.discrimination import compute_metrics
from riskcard.operators.frames import collect_distinct_values
from riskcard.operators.input_quality import classify_inputs, count_input_classes
from riskcard.operators.joins import as_of_join
from riskcard.operators.records import filter_by_keys
from riskcard.operators.scoring import encode_with_scorecard, score
from riskcard.operators.stability import (
    Baseline,
    fit_baseline,
    points_shift,
    compute_psi,
)
from riskcard.operators.survival import kaplan_meier, observed_spells
from riskcard.operators.vintages import vintage_table
from riskcard.plans.lender import (
    ACCOUNTS_SCHEMA,
    APPLICATION_ID_COL,
    APPROVE,
    DECLINE,
    FEATURE_NAMES,
    LABEL,
    MONTH_COL,
    REFER,
    LenderTables,
    account_events,
    account_states,
    add_decision_month,
    get_latest_revisions,
)
from riskcard.sources.arrivals import iter_new_file_filters
from riskcard.sources.bundles import load_or_fit_baseline
from riskcard.sources.folder import Folder
from riskcard.sources.keyed_table import KeyedTable

LOADED_FILES = "loaded_files"

_MONTHLY_SCHEMA = (
    "month_start date, n_rows long, score_psi double, "
    "n_outcomes long, mean_pd double, observed_bad_rate double, auc double"
)


def monthly_score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly PSI of logged scores against the development scores."""
    lender = LenderTables(spark, data_dir)
    psi_df = compute_psi(lender.decisions(), lender.score_baseline(), [MONTH_COL])
    return psi_df.select(
        MONTH_COL,
        "n_rows",
        F.col("n_missing").alias("n_unscored"),
        "psi",
        "interpretation",
    )


def monthly_feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly PSI of each application feature against the development borrowers."""
    lender = LenderTables(spark, data_dir)
    baseline = fit_baseline(lender.borrowers(), FEATURE_NAMES)
    return compute_psi(lender.applications(), baseline, [MONTH_COL]).select(
        MONTH_COL, F.col("variable").alias("feature"), "n_rows", "psi", "interpretation"
    )


def monthly_points_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the monthly shift in mean score since development."""
    lender = LenderTables(spark, data_dir)
    card = lender.scorecard()
    return points_shift(
        encode_with_scorecard(lender.applications(), card), card, [MONTH_COL]
    )


def monthly_rank_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each month's bad rates decrease across the development score bands."""
    lender = LenderTables(spark, data_dir)
    edges = bands.fit_band_edges(lender.development_scores(), score=bands.SCORE_BANDS)[
        "score"
    ]
    return bands.rank_ordering_table(
        _get_matured_decisions(lender, "score"), LABEL, edges, [MONTH_COL]
    ).select(
        MONTH_COL, "score_band", "n_rows", "bads", "observed_bad_rate", "rank_monotonic"
    )


def calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged PD with the observed bad rate by month and development PD band."""
    lender = LenderTables(spark, data_dir)
    edges = bands.fit_band_edges(lender.development_scores(), pd=bands.PD_BANDS)["pd"]
    return (
        bands.reliability_table(
            _get_matured_decisions(lender, "pd"), LABEL, edges, [MONTH_COL]
        )
        .drop("min_pd", "max_pd")
        .withColumn("drift", F.col("observed_bad_rate") - F.col("mean_pd"))
    )


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative bad rates by approval month and months on book, to compare vintages.

    Each point uses only the outcomes reported by that age, so later reports do not change it.
    A vintage is mature enough for a development sample once its curve flattens.
    """
    lender = LenderTables(spark, data_dir)
    approved_df = lender.decisions(F.col("verdict") == APPROVE)
    return vintage_table(
        approved_df,
        lender.table("outcomes"),
        APPLICATION_ID_COL,
        MONTH_COL,
        "reported_at",
        LABEL,
    )


def default_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves and standard errors per development score band.

    An application that has not defaulted is right-censored at the age of its last report.
    """
    lender = LenderTables(spark, data_dir)
    edges = bands.fit_band_edges(lender.development_scores(), score=bands.SCORE_BANDS)[
        "score"
    ]
    scored_df = lender.decisions(F.isnotnull("score"))
    accounts = scored_df.withColumn("score_band", band_number("score", edges))
    reports = lender.table("outcomes")
    durations = observed_spells(
        accounts, reports, APPLICATION_ID_COL, MONTH_COL, "reported_at", LABEL
    )
    return kaplan_meier(durations, ["score_band"])


def decision_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each form's score as of the decision time with the score of its latest revision.

    ``crosses_cutoff`` flags applications that later revisions moved across the cutoff. A
    late-arriving lower revision never supersedes a higher one. Decisions without a form get nulls.
    """
    lender = LenderTables(spark, data_dir)
    forms = score(lender.table("applicant_forms"), lender.scorecard())
    forms = checkpoint(
        forms.select(APPLICATION_ID_COL, "received_at", "revision", "score")
    )
    decisions = lender.decisions().select(APPLICATION_ID_COL, "verdict", "decided_at")
    as_of_df = as_of_join(
        decisions,
        forms,
        [APPLICATION_ID_COL],
        "decided_at",
        "received_at",
        "revision",
        one_row_per_key=True,
    )
    # Structs force a sort-based aggregation. The join reuses that order, avoiding a hash table.
    revisions_df = forms.withColumn("latest", F.struct("revision", "score"))
    latest_df = get_latest_revisions(revisions_df).select(APPLICATION_ID_COL, "latest")
    was_below, is_below = (
        F.col(name) < HIGH_RISK_CUTOFF for name in ("score", "latest.score")
    )
    return as_of_df.join(latest_df, APPLICATION_ID_COL, "left").select(
        APPLICATION_ID_COL,
        "verdict",
        F.col("revision").alias("known_revision"),
        F.col("latest.revision").alias("latest_revision"),
        F.col("score").alias("known_score"),
        F.col("latest.score").alias("latest_score"),
        (was_below != is_below).alias("crosses_cutoff"),
    )


def discrimination_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC, Gini, KS and Brier score of the logged PD for each partner."""
    metrics_df = compute_metrics(
        _get_matured_decisions(LenderTables(spark, data_dir), "pd"),
        "pd",
        LABEL,
        ["partner_id"],
    )
    return metrics_df.select(
        "partner_id", "n_rows", "bads", "auc", "gini", "ks", "brier"
    )


def override_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report score overrides and the bad rate of low-side overrides by month and channel.

    A low-side override approves a high-risk score, and a high-side override declines any other
    score. An override is unexplained if its reason is blank.
    """
    lender = LenderTables(spark, data_dir)
    verdict = F.col("verdict")
    is_high_risk = F.col("score") < HIGH_RISK_CUTOFF
    is_low_side = (verdict == APPROVE) & is_high_risk
    is_high_side = (verdict == DECLINE) & ~is_high_risk
    flags = {
        "n_rows": F.lit(True),
        "n_decided": verdict.isin(APPROVE, DECLINE) & F.isnotnull("score"),
        "low_side": is_low_side,
        "high_side": is_high_side,
        "unexplained": (is_low_side | is_high_side)
        & is_blank(F.col("override_reason")),
        "n_referred": verdict == REFER,
        "n_unscored": F.isnull("score"),
    }
    low_side_outcome = F.when(F.col("low_side"), F.col(LABEL))
    partner_counts = (
        add_decision_month(lender.table("decisions"))
        .withColumns(flags)
        .dropDuplicates([APPLICATION_ID_COL])
        .join(lender.outcomes(), APPLICATION_ID_COL, "left")
        .groupBy(MONTH_COL, "partner_id")
        .agg(
            F.count(low_side_outcome).alias("low_side_outcomes"),
            F.sum(low_side_outcome).alias("low_side_bads"),
            *[F.count_if(name).alias(name) for name in flags],
        )
    )
    n_overrides = F.col("low_side") + F.col("high_side")
    return (
        partner_counts.join(lender.table("partners"), "partner_id", "left")
        .groupBy(MONTH_COL, "channel")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in [*flags, "low_side_outcomes", "low_side_bads"]
            ]
        )
        .select(
            MONTH_COL,
            "channel",
            "n_rows",
            "n_decided",
            "low_side",
            "high_side",
            F.try_divide(n_overrides, "n_decided").alias("override_rate"),
            "unexplained",
            "n_referred",
            "n_unscored",
            F.try_divide("low_side_bads", "low_side_outcomes").alias(
                "low_side_bad_rate"
            ),
        )
    )


def input_exception_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the form values that scoring nullifies or caps, by month and feature."""
    lender = LenderTables(spark, data_dir)
    forms = lender.table("applicant_forms").withColumn(
        MONTH_COL, month_start("submitted_at")
    )
    classified_df = get_latest_revisions(classify_inputs(forms, lender.scorecard()))
    return count_input_classes(classified_df, FEATURE_NAMES, [MONTH_COL])


def monitoring_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = date(2024, 7, 1),
) -> DataFrame:
    """Incrementally refresh and return the monthly stability, discrimination and calibration table.

    The first run loads the decisions and outcomes dated before ``since``, then applies the rest as
    an incremental refresh. Later runs on the same ``out_dir`` read only new files, regardless of
    the dates they contain, and overwrite only the affected month partitions.
    """
    lender = LenderTables(spark, data_dir)
    output_folder = Folder.for_output(spark, out_dir, "monitoring_refresh")
    table = MonitoringTable(
        output_folder, load_or_fit_baseline(output_folder, lender.score_baseline)
    )
    source_tables = "decisions", "outcomes"
    for is_new in iter_new_file_filters(
        lender.folder, [*map(lender.entry, source_tables)], output_folder, LOADED_FILES
    ):
        decisions, reports = (
            lender.table(name).where(is_new) for name in source_tables
        )
        if not output_folder.has(LOADED_FILES):
            is_initial_decision = F.to_date("decided_at") < since
            is_initial_report = F.to_date("reported_at") < since
            table.refresh(
                decisions.where(is_initial_decision), reports.where(is_initial_report)
            )
            decisions = decisions.where(~is_initial_decision)
            reports = reports.where(~is_initial_report)
        table.refresh(decisions, reports)
    return table.read()


class MonitoringTable:
    """Monthly metrics, with per-application state persisted for incremental refreshes.

    Each outcome is stored with its decision, so a month can be recomputed from its own rows.
    """

    def __init__(self, folder: Folder, baseline: Baseline):
        self._folder = folder
        self._baseline = baseline
        self._accounts = KeyedTable(
            folder / "accounts", ACCOUNTS_SCHEMA, account_states, cluster_by=[MONTH_COL]
        )

    def read(self) -> DataFrame:
        """Return the metrics table, with one row per month."""
        return self._folder.read_table_so_far("monthly", _MONTHLY_SCHEMA)

    def refresh(self, decisions: DataFrame, reports: DataFrame) -> None:
        """Upsert new decisions and outcome reports, and recompute the affected months.

        The refresh is idempotent, so it is safe to repeat or to retry after a failure. A report
        that arrives before its decision is stored with a null month until the decision arrives.
        """
        events = account_events(decisions, reports)
        existing_df = filter_by_keys(
            self._accounts.read_unmerged(), events, [APPLICATION_ID_COL]
        )
        upserted_df = self._accounts.upsert(existing_df.unionByName(events))
        months = collect_distinct_values(
            upserted_df.dropna(subset=MONTH_COL), MONTH_COL
        )
        affected_df = self._accounts.read(F.col(MONTH_COL).isin(months))
        with Folder.temporary(self._folder.spark, "refresh") as temp_folder:
            staged_df = temp_folder.write_table(
                "rows", affected_df.select(MONTH_COL, "pd", "score", LABEL)
            )
            self._folder.replace_partitions(
                "monthly", self._figures(staged_df), MONTH_COL
            )

    def _figures(self, df: DataFrame) -> DataFrame:
        psi_df, metrics_df = run_concurrently(
            self._folder.spark,
            lambda: compute_psi(df, self._baseline, [MONTH_COL]),
            lambda: compute_metrics(df, "pd", LABEL, [MONTH_COL]),
        )
        metrics_df = metrics_df.select(
            MONTH_COL,
            F.col("n_rows").alias("n_outcomes"),
            "mean_pd",
            "observed_bad_rate",
            "auc",
        )
        return (
            psi_df.select(MONTH_COL, "n_rows", F.col("psi").alias("score_psi"))
            .join(metrics_df, MONTH_COL, "left")
            .fillna(0, ["n_outcomes"])
        )


def _get_matured_decisions(lender: LenderTables, prediction_col: str) -> DataFrame:
    """Return the decisions that have a non-null ``prediction_col`` and a reported outcome."""
    return lender.decisions(F.isnotnull(prediction_col)).join(
        lender.outcomes(), APPLICATION_ID_COL
    )
