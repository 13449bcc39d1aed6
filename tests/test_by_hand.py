"""Test jobs against hand-calculated results on a minimal synthetic lender dataset."""

import json
from datetime import date, datetime
from math import log
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskcard.plans import (
    binning,
    explanation,
    ingestion,
    loans,
    modelling,
    monitoring,
    outcomes,
    preparation,
    profiling,
    scoring,
    validation,
)
from riskcard.plans.lender import FEATURE_NAMES
from tests.support import read_report

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
POINTS_PER_WOE = 20 / log(2)


def mid_month(month: int) -> datetime:
    return datetime(2024, month, 15)


def psi(*shares: tuple[float, float]) -> float:
    floored = [(max(expected, 1e-6), max(actual, 1e-6)) for expected, actual in shares]
    return sum(
        (actual - expected) * log(actual / expected) for expected, actual in floored
    )


def table(columns: str, *rows: tuple, **constant_columns) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | constant_columns for row in rows
    ]


# Only utilization affects the score: 640 below 0.5, 540 at or above 0.5, and 619.6 if missing.
MODEL_TABLES = {
    "feature_specs": table(
        "feature_order feature", *enumerate(FEATURE_NAMES, 1), trend="auto"
    ),
    "stored_models": table(
        "model_name intercept base_score base_odds pdo",
        ("current", -log(50), 600, 50, 20),
    ),
    "stored_binners": table(
        "feature coefficient upper_cap splits woes goods bads missing_woe",
        (
            "utilization",
            -1,
            2,
            [0.5],
            [log(4), -log(8)],
            [6, 2],
            [0, 2],
            19.6 / POINTS_PER_WOE,
        ),
        *[(name, None, None, [], [0], [8], [2], 0) for name in FEATURE_NAMES[1:]],
        model_name="current",
        missing_goods=0,
        missing_bads=0,
    ),
}

INPUT_TABLES = MODEL_TABLES | {
    "borrowers": table(
        "borrower_id observed_on bad utilization age late_90",
        *[
            (
                i,
                date(2021 + (i in (1, 2, 12)), 1, 1),
                int(i > 8),
                0.9 if i > 6 else 0.1,
                40,
                0,
            )
            for i in range(1, 13)
        ],
        (13, date(2021, 1, 1), None, 1.5, 40, 98),
        (14, date(2021, 1, 1), 1, 0.1, 0, 98),
        debt_ratio=0.25,
    ),
    "applicant_forms": table(
        "application_id revision submitted_at utilization age late_90",
        (1, 2, mid_month(1), "0.1", "40", "0"),
        (1, 1, mid_month(1), "0.9", "40", "0"),
        (2, 1, mid_month(1), "0.9", "40", "98"),
        (3, 1, mid_month(1), "n/a", "0", "0"),
        (4, 1, mid_month(2), "7", "30", "0"),
        (5, 1, mid_month(2), "", "40", "0"),
        received_at=mid_month(3),
    ),
    "decisions": table(
        "application_id partner_id decided_at pd score verdict override_reason",
        *[(1, 1, mid_month(1), 0.1, 640, "approve", None)] * 2,
        (2, 1, mid_month(1), 0.4, 540, "approve", " "),
        (3, 1, mid_month(1), 0.4, 540, "approve", "guarantor"),
        (4, 1, mid_month(1), 0.1, 640, "decline", None),
        (5, 2, mid_month(2), 0.1, 640, "approve", None),
        (6, 2, mid_month(2), None, None, "refer", None),
    ),
    # Confirmed good, confirmed bad, cure, conflicting labels, unmatched ID. March has no labels.
    "outcomes": table(
        "application_id reported_at bad",
        *[(1, mid_month(2), 0), (1, mid_month(5), 0)],
        *[(2, mid_month(2), 1), (2, mid_month(5), 1)],
        *[(3, mid_month(2), 1), (3, mid_month(4), 0)],
        *[(5, mid_month(3), None), (5, mid_month(4), 1), (5, mid_month(4), 0)],
        (99, mid_month(9), 1),
    ),
    "partners": table(
        "partner_id channel", (1, "web"), (2, "broker"), partner_name="Partner"
    ),
    "account_scores": table(
        "account_id sample_name bad pd score challenger_pd",
        *[(1, "train", 1, 0.4, 540, None), (2, "train", 0, 0.4, 540, None)],
        *[(3, "train", 0, 0.1, 640, None), (4, "train", 0, 0.1, 640, None)],
        *[(5, "test", 1, 0.4, 545, 0.9), (6, "test", 0, 0.3, 555, 0.1)],
        *[(7, "test", 1, 0.2, 565, 0.8), (8, "test", 0, 0.1, 569, 0.2)],
    ),
    "source_lines": table(
        "line_no line_text",
        (1, ",".join(["bad", *FEATURE_NAMES])),
        *[(2, "0" + ",1" * 10), (3, "0,1"), (4, ""), (5, "2" + ",1" * 10), (6, "1")],
        file_name="a.csv",
    ),
    "loans": [
        {"loan_id": loan_id, "grade": grade, "loan_status": status, "amount": loan_id}
        | {"issue_month": "Jan-2020" if loan_id < 20 else "jan-2023"}
        for loan_id, (grade, status) in enumerate(
            [(grade, "Fully Paid") for grade in "A" * 20 + "B" * 9 + "G"]
            + [(grade, "Charged Off") for grade in "A" * 2 + "B" * 8]
            + [("A", "Current")]
        )
    ],
    "points_cards": table(
        "feature bin_order bin_label woe upper_cap",
        *[
            ("utilization", 0, "(-inf, 0.9]", 1, 2),
            ("utilization", 1, "(0.9, inf)", -3, None),
        ],
        *[("age", 0, "(-inf, 40)", -2, None), ("age", 1, "[40, inf)", 1, None)],
        ("age", 2, "Missing", -0.5, None),
        card_name="card",
        coefficient=-0.5,
        points=300,
    ),
}

WOE_A = log((20 / 30) / (2 / 10))
WOE_B = log((9 / 30) / (8 / 10))
IV_A = (20 / 30 - 2 / 10) * WOE_A
IV_B = (9 / 30 - 8 / 10) * WOE_B
FEBRUARY_PSI = psi((0.5, 0), (0.5, 0.5), (0, 0.5))
FEATURE_FILTER = "feature = 'utilization'"
# Test-sample log-likelihoods of the fitted model and the null (intercept-only) model.
LIKELIHOOD = 2 * log(200 / 201) + log(8 / 58)
NULL_LIKELIHOOD = 2 * log(2 / 3) + log(1 / 3)
UTILIZATION_STDDEV = ((7.18 - 7.6**2 / 14) / 13) ** 0.5

# Maps each job to a filter condition and the expected rows of its filtered output.
EXPECTED_ROWS = {
    ingestion.rejection_summary: (
        "true",
        [
            ("a.csv", "wrong field count", 2, 3, 2 / 4),
            ("a.csv", "invalid label", 1, 5, 1 / 4),
        ],
    ),
    preparation.split_summary: ("true", [("train", 9, 1 / 3), ("test", 3, 1 / 3)]),
    validation.discrimination_by_sample: (
        "true",
        [
            ("train", 4, 1, 5 / 6, 2 / 3, 2 / 3, 0.135),
            ("test", 4, 2, 0.75, 0.5, 0.5, 0.275),
        ],
    ),
    validation.cutoff_strategy: (
        "true",
        [
            (540, 4, 1, 0.5, 0, 0),
            (550, 3, 0.75, 1 / 3, 0.5, 0),
            (560, 2, 0.5, 0.5, 0.5, 0.5),
        ],
    ),
    validation.challenger_swap_sets: (
        "champion_approves != challenger_approves",
        [(False, True, 1, 0.25, 1, 0, 0), (True, False, 1, 0.25, 0, 1, 1)],
    ),
    scoring.rounded_points_impact: (
        "true",
        [
            ("High risk", "High risk", 2, 0, 0),
            ("Medium risk", "Low risk", 2, 0.4, 0.4),
            ("Low risk", "Low risk", 1, 0, 0),
        ],
    ),
    explanation.reasons_from_points: (
        "application_id IN (2, 3, 4)",
        [
            (
                "card",
                2,
                1,
                "utilization",
                "utilization",
                0.9,
                "(-inf, 0.9]",
                1,
                -0.5,
                "lowers PD",
            ),
            ("card", 2, 2, "age", "age", 40, "[40, inf)", 1, -0.5, "lowers PD"),
            ("card", 3, 1, "age", "age", None, "Missing", -0.5, 0.25, "raises PD"),
            (
                "card",
                3,
                2,
                "utilization",
                "utilization",
                None,
                "Missing",
                0,
                0,
                "lowers PD",
            ),
            (
                "card",
                4,
                1,
                "utilization",
                "utilization",
                2,
                "(0.9, inf)",
                -3,
                1.5,
                "raises PD",
            ),
            ("card", 4, 2, "age", "age", 30, "(-inf, 40)", -2, 1, "raises PD"),
        ],
    ),
    loans.loan_category_bins: (
        "variable = 'grade'",
        [
            ("grade", False, "category", "A", 20, 2, WOE_A, IV_A, IV_A + IV_B),
            ("grade", False, "category", "B", 9, 8, WOE_B, IV_B, IV_A + IV_B),
            ("grade", False, "rare", None, 1, 0, 0, 0, IV_A + IV_B),
        ],
    ),
    monitoring.vintage_curves: (
        "true",
        [
            (JAN, 0, 3, 0, 0, 0),
            (JAN, 1, 3, 3, 2, 2 / 3),
            (JAN, 2, 3, 3, 2, 2 / 3),
            (JAN, 3, 3, 3, 1, 1 / 3),
            (JAN, 4, 3, 3, 1, 1 / 3),
            (FEB, 0, 1, 0, 0, 0),
            (FEB, 1, 1, 0, 0, 0),
            (FEB, 2, 1, 1, 1, 1),
            (FEB, 3, 1, 1, 1, 1),
        ],
    ),
    monitoring.monthly_score_psi: (
        "true",
        [
            (JAN, 4, 0, 0, "no significant shift"),
            (FEB, 2, 1, FEBRUARY_PSI, "significant shift"),
        ],
    ),
    monitoring.monthly_feature_psi: (
        FEATURE_FILTER,
        [
            (
                JAN,
                "utilization",
                3,
                psi(*[(0.5, 1 / 3)] * 2, (0, 1 / 3)),
                "significant shift",
            ),
            (FEB, "utilization", 2, FEBRUARY_PSI, "significant shift"),
        ],
    ),
    monitoring.monthly_points_shift: (
        "true",
        [
            (JAN, 3, "utilization", 600, 1799.6 / 3, -0.4 / 3),
            (FEB, 2, "utilization", 600, 579.8, -20.2),
        ],
    ),
    monitoring.monthly_rank_ordering: (
        "true",
        [(JAN, 1, 2, 1, 0.5, True), (JAN, 4, 1, 0, 0, True), (FEB, 4, 1, 1, 1, True)],
    ),
    monitoring.calibration_drift: (
        "true",
        [
            (JAN, 1, 1, 0.1, 0, -0.1),
            (JAN, 4, 2, 0.4, 0.5, 0.1),
            (FEB, 1, 1, 0.1, 1, 0.9),
        ],
    ),
    monitoring.discrimination_by_partner: (
        "true",
        [(1, 3, 1, 0.75, 0.5, 0.5, 0.53 / 3), (2, 1, 1, None, None, None, 0.81)],
    ),
    monitoring.override_monitoring: (
        "true",
        [
            (JAN, "web", 4, 4, 2, 1, 0.75, 2, 0, 0, 0.5),
            (FEB, "broker", 2, 1, 0, 0, 0, 0, 1, 1, None),
        ],
    ),
    monitoring.input_exception_monitoring: (
        FEATURE_FILTER,
        [
            (JAN, "utilization", 3, 0, 1, 0, 0, 2),
            (FEB, "utilization", 2, 1, 0, 0, 1, 0),
        ],
    ),
    monitoring.monitoring_refresh: (
        "true",
        [(JAN, 4, 0, 3, 0.3, 1 / 3, 0.75), (FEB, 2, FEBRUARY_PSI, 1, 0.1, 1, None)],
    ),
    ingestion.validate_target: ("true", [("a.csv", True, 1, 0, 0, 1, False)]),
    profiling.describe_percentiles: (
        "column_name = 'utilization'",
        [
            (
                "utilization",
                14,
                7.6 / 14,
                UTILIZATION_STDDEV,
                0.1,
                0.1,
                0.1,
                0.5,
                1.11,
                1.422,
                1.5,
            )
        ],
    ),
    profiling.target_distribution: (
        "true",
        [(0, 8, 8 / 14), (1, 5, 5 / 14), (None, 1, 1 / 14)],
    ),
    profiling.missingness_rank: (
        "column_name IN ('age', 'bad', 'dependents')",
        [("dependents", 14, 1, 1), ("bad", 1, 1 / 14, 7)],
    ),
    profiling.clipped_histogram: (
        "n_rows > 0",
        [(1, 0.1, 0.12644, 7), (31, 0.8932, 0.91964, 6), (50, 1.39556, 1.422, 1)],
    ),
    preparation.cleaning_audit: (
        "n > 0",
        [
            ("raw_rows", 14),
            ("dropped_null_label", 1),
            ("dropped_invalid_age", 1),
            ("kept_rows", 12),
        ],
    ),
    preparation.fit_caps: (
        FEATURE_FILTER,
        [
            ("utilization", "train", 0.9, 9, 0, 4.9 / 9, 4.9 / 9),
            ("utilization", "test", 0.9, 3, 0, 1.1 / 3, 1.1 / 3),
        ],
    ),
    binning.quantile_prebins: (
        FEATURE_FILTER,
        [
            ("utilization", 0, None, 0.5, 6, 0),
            ("utilization", 1, 0.5, 0.9, 0, 0),
            ("utilization", 2, 0.9, None, 2, 4),
        ],
    ),
    binning.bin_diagnostics: (
        "sample_name = 'train'",
        [
            ("train", "utilization", -1, "utilization", 0, 0, 0, 0),
            ("train", "utilization", 0, "utilization", 4, 4 / 9, 0, 0),
            ("train", "utilization", 1, "utilization", 5, 5 / 9, 0.6, log(1 / 3)),
        ],
    ),
    binning.income_regime_bins: (
        "true",
        [(True, -1, None, None, 0, 0, 0, 0), (True, 0, None, None, 8, 4, 0, 0)],
    ),
    modelling.fit_statistics: (
        "sample_name = 'test'",
        [
            ("test", 3, LIKELIHOOD, NULL_LIKELIHOOD)
            + (1 - LIKELIHOOD / NULL_LIKELIHOOD, 4 - 2 * LIKELIHOOD, 1)
        ],
    ),
    scoring.risk_band_mix: (
        "true",
        [
            (None, "Low risk", None, 1, 0.2, 1 / 201),
            (None, "Medium risk", None, 2, 0.4, 1 / (1 + 50 * 2**0.98)),
            (None, "High risk", None, 2, 0.4, 8 / 58),
        ],
    ),
    explanation.adverse_reason_review: (
        "true",
        [(month, "utilization", 1, 1, 1, log(8)) for month in (JAN, FEB)],
    ),
    explanation.paths_to_approval: (
        "true",
        [(application, 540, 1, 640, "utilization:1>0") for application in (2, 4)],
    ),
    validation.roc_ks_curve: (
        "true",
        [
            (None, 0, 0, 0),
            (0.4, 0.5, 0, 0.5),
            (0.3, 0.5, 0.5, 0),
            (0.2, 1, 0.5, 0.5),
            (0.1, 1, 1, 0),
        ],
    ),
    validation.psi_summary: (
        "variable IN ('score', 'age')",
        [
            ("score", 3, FEBRUARY_PSI, "significant shift"),
            ("age", 1, 0, "no significant shift"),
        ],
    ),
    validation.psi_numeric: (
        "true",
        [
            (1, None, 560, 2, 2, 0.5, 0.5, 0),
            (2, 560, 590, 0, 2, 1e-6, 0.5, psi((0, 0.5))),
            (3, 590, 620, 0, 0, 1e-6, 1e-6, 0),
            (4, 620, None, 2, 0, 0.5, 1e-6, psi((0.5, 0))),
        ],
    ),
    validation.age_group_review: (
        "true",
        [(None, 4, 558.5, 0.25, 0.5, 0.5, 0.5, 0.75)],
    ),
    loans.loan_profile: (
        "column_name IN ('amount', 'grade')",
        [
            ("amount", 41, 0, 0, 41, 0, 0.4, 20, 20, 39.6, 40),
            ("grade", 41, 0, 0, 3, *[None] * 6),
        ],
    ),
    loans.psi_categorical: (
        "variable = 'grade'",
        [
            (
                "grade",
                3,
                psi((1, 3 / 21), (0, 17 / 21), (0, 1 / 21)),
                "significant shift",
            )
        ],
    ),
    monitoring.decision_replay: (
        "application_id IN (1, 6)",
        [(1, "approve", None, 2, None, 640, None), (6, "refer", *[None] * 5)],
    ),
}


def write_input_tables(
    tables: dict[str, list[dict]], schema_dir: str, output_dir: Path
) -> str:
    for name, rows in tables.items():
        schema = pq.read_schema(Path(schema_dir) / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def assert_contains_rows(actual, expected: list[tuple]) -> None:
    actual = [tuple(row) for row in actual]
    assert len(actual) == len(expected), actual
    for row in expected:
        assert pytest.approx(row, abs=1e-9) in actual


@pytest.fixture(scope="module")
def lender(tiny, tmp_path_factory) -> str:
    return write_input_tables(INPUT_TABLES, tiny, tmp_path_factory.mktemp("by hand"))


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_job_returns_expected_rows(spark, lender, job):
    condition, expected = EXPECTED_ROWS[job]
    assert_contains_rows(job(spark, lender).where(condition).collect(), expected)


def test_redevelopment_sample_audits_all_dropped_rows(spark, lender, tmp_path):
    outcomes.redevelopment_sample(spark, lender, tmp_path)
    assert json.loads((tmp_path / "cleaning.json").read_text()) == {
        "outcomes_without_form": 1,
        "raw_rows": 5,
        "dropped_null_label": 1,
        "dropped_invalid_age": 1,
        "kept_rows": 3,
        "replaced_late_30_59": 0,
        "replaced_late_90": 1,
        "replaced_late_60_89": 0,
    }


def test_example_reason_attributions_are_relative_to_train_mean(
    spark, lender, tmp_path
):
    explanation.explain_model(spark, lender, tmp_path)
    report = read_report(tmp_path / "example_reasons")
    # The train sample has four rows with WoE 2 ln 2 and five with -3 ln 2, averaging -7/9 ln 2.
    assert_contains_rows(
        report[
            ["example", "borrower_id", "score", "attribution", "direction"]
        ].to_numpy(),
        [
            ("highest_risk", 12, 540, 20 / 9 * log(2), "raises PD"),
            ("median_risk", 1, 640, -25 / 9 * log(2), "lowers PD"),
            ("lowest_risk", 1, 640, -25 / 9 * log(2), "lowers PD"),
        ],
    )


def test_scale_scorecard_writes_score_summary(spark, lender, tmp_path):
    scoring.scale_scorecard(spark, lender, tmp_path)
    assert_contains_rows(
        read_report(tmp_path / "score_summary").to_numpy(),
        [
            ("train", 9, 1 / 3, 5260 / 9, 540, 640, 1 / 201, 8 / 58),
            ("test", 3, 1 / 3, 1820 / 3, 540, 640, 1 / 201, 8 / 58),
        ],
    )


def test_profile_reports_count_raw_rows(spark, lender, tmp_path):
    profiling.profile_raw_data(spark, lender, tmp_path)
    labels = read_report(tmp_path / "label_distribution").fillna(-1).to_numpy()
    assert_contains_rows(labels, [(-1, 1, 1 / 14), (0, 8, 8 / 14), (1, 5, 5 / 14)])
    sentinels = read_report(tmp_path / "sentinel_counts").query("n_rows > 0").to_numpy()
    assert_contains_rows(sentinels, [("late_90", 98, 2, 2 / 14)])
    findings = read_report(tmp_path / "quality_findings").to_numpy()
    assert_contains_rows(
        findings, [(14, 5 / 13, 14, 1, 14, 1, 1, 1 / 14, 1, 1 / 14, 0.25, 0.25)]
    )


def test_reject_inference_upweights_labelled_declines(spark, tiny, tmp_path):
    applicants = [("0.1", "approve", bad) for bad in (0, 0, 0, 0, 1)]
    applicants += [("0.9", "approve", 0), ("0.9", "approve", 1)]
    applicants += [("0.9", "decline", bad) for bad in (1, None, None)]
    timestamps = dict.fromkeys(
        ["submitted_at", "received_at", "decided_at", "reported_at"], mid_month(1)
    )
    applications = [
        (application_id, *applicant)
        for application_id, applicant in enumerate(applicants)
    ]
    rows = table(
        "application_id utilization verdict bad",
        *applications,
        revision=1,
        **timestamps,
    )
    feeds = dict.fromkeys(["applicant_forms", "decisions", "outcomes"], rows)
    result_df = outcomes.reject_inference(
        spark, write_input_tables(MODEL_TABLES | feeds, tiny, tmp_path)
    )
    # As WoE falls by 5 ln 2, the odds rise from 1/4 to 2, or to 4 with the declined bad weighted 3x.
    assert_contains_rows(
        result_df.where(FEATURE_FILTER).collect(), [("utilization", -1, -3 / 5, -4 / 5)]
    )
