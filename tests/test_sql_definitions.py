"""Check that every job with a SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from riskcard.plans import (
    binning,
    binning_sql,
    explanation,
    explanation_sql,
    ingestion,
    ingestion_sql,
    loans,
    loans_sql,
    modelling,
    modelling_sql,
    monitoring,
    monitoring_sql,
    outcomes,
    outcomes_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    validation,
    validation_sql,
)
from riskcard.streaming import monitoring as live_monitoring
from riskcard.streaming import monitoring_sql as live_monitoring_sql
from riskcard.streaming import scoring as live_scoring
from riskcard.streaming import scoring_sql as live_scoring_sql
from tests.support import assert_same_rows, run_sql

DATA_VARIANTS = ("small", "awkward", "degenerate")
SQL_DEFINITIONS = {
    ingestion.ingest_csv: ingestion_sql.INGEST_CSV,
    ingestion.ingest_arff: ingestion_sql.INGEST_ARFF,
    ingestion.rejection_summary: ingestion_sql.REJECTION_SUMMARY,
    ingestion.validate_target: ingestion_sql.VALIDATE_TARGET,
    profiling.profile_raw_data: profiling_sql.PROFILE_RAW_DATA,
    profiling.describe_percentiles: profiling_sql.DESCRIBE_PERCENTILES,
    profiling.target_distribution: profiling_sql.TARGET_DISTRIBUTION,
    profiling.sentinel_counts: profiling_sql.SENTINEL_COUNTS,
    profiling.missingness_rank: profiling_sql.MISSINGNESS_RANK,
    profiling.quality_findings: profiling_sql.QUALITY_FINDINGS,
    profiling.clipped_histogram: profiling_sql.CLIPPED_HISTOGRAM,
    preparation.cleaning_audit: preparation_sql.CLEANING_AUDIT,
    preparation.split_summary: preparation_sql.SPLIT_SUMMARY,
    preparation.fit_caps: preparation_sql.FIT_CAPS,
    binning.quantile_prebins: binning_sql.QUANTILE_PREBINS,
    binning.iv_ranking: binning_sql.IV_RANKING,
    binning.woe_bin_table: binning_sql.WOE_BIN_TABLE,
    binning.bin_diagnostics: binning_sql.BIN_DIAGNOSTICS,
    binning.woe_transform: binning_sql.WOE_TRANSFORM,
    binning.income_regime_bins: binning_sql.INCOME_REGIME_BINS,
    modelling.fit_statistics: modelling_sql.FIT_STATISTICS,
    scoring.score_applicants: scoring_sql.SCORE_APPLICANTS,
    scoring.score_from_points: scoring_sql.SCORE_FROM_POINTS,
    scoring.scale_scorecard: scoring_sql.SCALE_SCORECARD,
    scoring.scorecard_points: scoring_sql.SCORECARD_POINTS,
    scoring.rounded_points_impact: scoring_sql.ROUNDED_POINTS_IMPACT,
    scoring.model_roundtrip: scoring_sql.MODEL_ROUNDTRIP,
    scoring.risk_band_mix: scoring_sql.RISK_BAND_MIX,
    scoring.rescore_band_migration: scoring_sql.RESCORE_BAND_MIGRATION,
    explanation.reason_codes: explanation_sql.REASON_CODES,
    explanation.reasons_from_points: explanation_sql.REASONS_FROM_POINTS,
    explanation.adverse_reason_review: explanation_sql.ADVERSE_REASON_REVIEW,
    explanation.explain_model: explanation_sql.EXPLAIN_MODEL,
    explanation.linear_attributions: explanation_sql.LINEAR_ATTRIBUTIONS,
    explanation.exemplar_reasons: explanation_sql.EXEMPLAR_REASONS,
    validation.validate_holdout: validation_sql.VALIDATE_HOLDOUT,
    validation.score_summary: validation_sql.SCORE_SUMMARY,
    validation.score_density: validation_sql.SCORE_DENSITY,
    validation.discrimination_by_sample: validation_sql.DISCRIMINATION_BY_SAMPLE,
    validation.roc_ks_curve: validation_sql.ROC_KS_CURVE,
    validation.cutoff_strategy: validation_sql.CUTOFF_STRATEGY,
    validation.challenger_swap_sets: validation_sql.CHALLENGER_SWAP_SETS,
    validation.quantile_bands: validation_sql.QUANTILE_BANDS,
    validation.rank_ordering: validation_sql.RANK_ORDERING,
    validation.calibration_table: validation_sql.CALIBRATION_TABLE,
    validation.psi_summary: validation_sql.PSI_SUMMARY,
    validation.psi_numeric: validation_sql.PSI_NUMERIC,
    validation.model_comparison: validation_sql.MODEL_COMPARISON,
    validation.roc_comparison: validation_sql.ROC_COMPARISON,
    validation.age_group_review: validation_sql.AGE_GROUP_REVIEW,
    loans.prepare_loans: loans_sql.PREPARE_LOANS,
    loans.loan_vintage_split: loans_sql.LOAN_VINTAGE_SPLIT,
    loans.loan_profile: loans_sql.LOAN_PROFILE,
    loans.loan_leakage_screen: loans_sql.LOAN_LEAKAGE_SCREEN,
    loans.loan_category_bins: loans_sql.LOAN_CATEGORY_BINS,
    loans.psi_categorical: loans_sql.PSI_CATEGORICAL,
    outcomes.merge_outcomes: outcomes_sql.MERGE_OUTCOMES,
    outcomes.redevelopment_sample: outcomes_sql.REDEVELOPMENT_SAMPLE,
    monitoring.monthly_score_psi: monitoring_sql.MONTHLY_SCORE_PSI,
    monitoring.monthly_feature_psi: monitoring_sql.MONTHLY_FEATURE_PSI,
    monitoring.monthly_points_shift: monitoring_sql.MONTHLY_POINTS_SHIFT,
    monitoring.monthly_rank_ordering: monitoring_sql.MONTHLY_RANK_ORDERING,
    monitoring.calibration_drift: monitoring_sql.CALIBRATION_DRIFT,
    monitoring.vintage_curves: monitoring_sql.VINTAGE_CURVES,
    monitoring.default_survival_curves: monitoring_sql.DEFAULT_SURVIVAL_CURVES,
    monitoring.decision_replay: monitoring_sql.DECISION_REPLAY,
    monitoring.discrimination_by_partner: monitoring_sql.DISCRIMINATION_BY_PARTNER,
    monitoring.override_monitoring: monitoring_sql.OVERRIDE_MONITORING,
    monitoring.input_exception_monitoring: monitoring_sql.INPUT_EXCEPTION_MONITORING,
    monitoring.monitoring_refresh: monitoring_sql.MONITORING_REFRESH,
    live_scoring.stream_score_applicants: live_scoring_sql.STREAM_SCORE_APPLICANTS,
    live_scoring.stream_latest_scores: live_scoring_sql.STREAM_LATEST_SCORES,
    live_monitoring.stream_score_psi: live_monitoring_sql.STREAM_SCORE_PSI,
    live_monitoring.stream_bin_drift: live_monitoring_sql.STREAM_BIN_DRIFT,
    live_monitoring.stream_calibration_drift: live_monitoring_sql.STREAM_CALIBRATION_DRIFT,
}


@pytest.fixture(scope="module", params=SQL_DEFINITIONS)
def runs(spark, request) -> dict:
    """Run a job and its SQL on the data variants concurrently, returning a future per variant."""

    def run_job_and_sql(data_dir: str) -> tuple[pa.Table, pa.Table]:
        job = request.param
        return job(spark, data_dir).toArrow(), run_sql(data_dir, SQL_DEFINITIONS[job])

    with ThreadPoolExecutor() as pool:
        return {
            variant: pool.submit(run_job_and_sql, request.getfixturevalue(variant))
            for variant in DATA_VARIANTS
        }


@pytest.mark.parametrize("tables", DATA_VARIANTS)
def test_job_matches_sql_definition(runs, tables):
    assert_same_rows(*runs[tables].result())


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (ingestion.ingest_arff, 0),
        (profiling.profile_raw_data, 11),
        (profiling.clipped_histogram, 0),
        (preparation.prepare_samples, 0),
        (binning.iv_ranking, 10),
        (binning.bin_and_encode, 20),
        (validation.roc_ks_curve, 1),
        (validation.approx_rank_ordering, 8),
        (validation.challenger_swap_sets, 0),
        (loans.loan_category_bins, 0),
        (loans.psi_categorical, 3),
        (outcomes.redevelopment_sample, 0),
        (monitoring.monitoring_refresh, 0),
        (live_monitoring.stream_score_psi, 0),
        (live_monitoring.stream_calibration_drift, 0),
    ],
)
def test_empty_input_returns_only_fixed_report_rows(spark, empty, job, n_rows):
    assert len(job(spark, empty).collect()) == n_rows


@pytest.mark.parametrize("other", [[1.0, 2.000001], [1.0, None], [1.0], [1, 2]])
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [1.0, 2.0]}), pa.table({"x": other}))
