"""Tests for scoring, reason codes, points tables and saved bundles."""

import bisect
import json
import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from riskcard.errors import MissingInputError
from riskcard.operators import points
from riskcard.operators.explanation import reasons, top_reason
from riskcard.operators.frames import create_local_df
from riskcard.operators.scoring import score
from riskcard.plans import explanation, scoring
from riskcard.plans.lender import FEATURE_NAMES, LenderTables
from riskcard.scorecard import Binner, Scaling, Scorecard
from riskcard.sources.bundles import load_bundle, save_binners, save_bundle
from riskcard.sources.folder import Folder
from riskcard.spec import Feature
from riskcard.workflow.publishing import export
from tests.support import assert_same_rows, write_derived_tables, read_report

BINNER = Binner(splits=(1.0,), woes=(0.5, -0.5), goods=(6, 4), bads=(1, 2))
CARD = Scorecard(
    features=(Feature("days-late", display_label="Days late"), Feature("debt")),
    caps={},
    binners={"days-late": BINNER, "debt": BINNER},
    coefficients={"days-late": -1.0, "debt": -1.0},
    intercept=-2.0,
)
CARDS_SCHEMA = (
    "card_name string, feature string, bin_order int, bin_label string, "
    "woe double, coefficient double, points double, upper_cap double"
)


def build_published_cards(spark, **labels_by_card):
    """Build and validate single-feature cards whose bins score 0, 1, 2, ... points."""
    rows = [
        (name, "x", order, label, 0.0, -1.0, float(order), None)
        for name, labels in labels_by_card.items()
        for order, label in enumerate(labels)
    ]
    return points.validate_points_cards(
        create_local_df(spark, rows, CARDS_SCHEMA), ["x"]
    )


def test_low_risk_borrower_scores_higher_than_high_risk_borrower(spark, tiny):
    low_risk_form = ("0.03", "64", "0", "0.1", "9500", "6", "0", "1", "0", "0")
    high_risk_form = ("1.4", "25", "3", "1.5", "1100", "1", "2", "0", "1", "4")
    schema = ", ".join(f"{name} string" for name in FEATURE_NAMES)
    forms_df = create_local_df(spark, [low_risk_form, high_risk_form], schema)
    low_risk, high_risk = score(
        forms_df, LenderTables(spark, tiny).scorecard()
    ).collect()
    assert low_risk.score > high_risk.score and low_risk.pd < high_risk.pd
    assert (low_risk.risk_band, high_risk.risk_band) == ("Low risk", "High risk")


def test_tied_reasons_keep_feature_order_and_zero_contribution_is_labelled_lowers_pd(
    spark,
):
    schema = "id int, `days-late` string, debt string"
    scored_df = score(
        create_local_df(spark, [(1, "0", "5"), (2, "?", "1")], schema), CARD
    )
    reasons_df = reasons(scored_df, CARD, ["id"])
    assert reasons_df.select(
        "id", "characteristic", "contribution", "direction"
    ).collect() == [
        (1, "Days late", -0.5, "lowers PD"),
        (1, "debt", 0.5, "raises PD"),
        (2, "debt", 0.5, "raises PD"),
        (2, "Days late", 0.0, "lowers PD"),
    ]
    assert [row[0] for row in scored_df.select(top_reason(CARD)).collect()] == [
        "days-late",
        "debt",
    ]


def test_attributions_sum_to_log_odds(spark, awkward):
    by_borrower = explanation.linear_attributions(spark, awkward).groupBy("borrower_id")
    totals_df = by_borrower.agg(
        (F.sum("attribution") + F.max("base_value")).alias("total")
    )
    joined = totals_df.join(
        scoring.scale_scorecard(spark, awkward), "borrower_id"
    ).toPandas()
    assert len(joined) and joined.total.tolist() == pytest.approx(
        joined.log_odds.tolist()
    )


@pytest.mark.parametrize(
    "kept", ["year(observed_on) < 2022", "year(observed_on) >= 2022"]
)
def test_explanations_are_empty_when_train_or_test_is_empty(
    spark, tiny, tmp_path, kept
):
    data_dir = write_derived_tables(
        tiny, tmp_path, borrowers=f"FROM borrowers WHERE {kept}"
    )
    assert explanation.explain_model(spark, data_dir).isEmpty()
    assert explanation.linear_attributions(spark, data_dir).isEmpty()
    assert explanation.exemplar_reasons(spark, data_dir).isEmpty()


def test_points_are_rounded_half_to_even(spark):
    binner = replace(BINNER, woes=(2.5, 3.5))
    unit_scaling = Scaling(base_score=0.0, base_odds=1.0, pdo=math.log(2))
    card = Scorecard((Feature("x"),), {}, {"x": binner}, {"x": -1.0}, 0.0, unit_scaling)
    rows = points.points_table(spark, card).orderBy("bin_order").collect()
    assert [(row.points, row.points_rounded) for row in rows] == [(2.5, 2), (3.5, 4)]


def test_points_table_scores_match_model_scores(spark, tiny):
    lender = LenderTables(spark, tiny)
    points_df = points.points_table(spark, lender.scorecard()).withColumn(
        "card_name", F.lit("own")
    )
    cards = points.read_points_cards(
        points.validate_points_cards(points_df, FEATURE_NAMES)
    )
    actual_df = points.score_by_points(lender.applications(), cards, ["application_id"])
    columns = ["application_id", "score", "pd", "risk_band"]
    expected_df = scoring.score_applicants(spark, tiny)
    assert_same_rows(
        actual_df.select(columns).toArrow(), expected_df.select(columns).toArrow()
    )


def test_exported_json_reproduces_model_scores(spark, awkward, tmp_path):
    lender = LenderTables(spark, awkward)
    export(lender.scorecard(), Folder(spark, str(tmp_path)))
    document = json.loads((tmp_path / "scorecard.json").read_text())

    def lookup_points(feature: dict, value: float | None) -> float:
        if value is None or math.isnan(value) or value in feature["sentinels"]:
            return feature["missing_points"]
        if feature["must_be_positive"] and value <= 0:
            return feature["missing_points"]
        capped = value if feature["cap"] is None else min(value, feature["cap"])
        splits = [entry["lower_bound"] for entry in feature["bins"][1:]]
        return feature["bins"][bisect.bisect_right(splits, capped)]["points"]

    borrowers_df = lender.table("borrowers")
    scores_from_json = {
        row.borrower_id: sum(
            lookup_points(f, row[f["name"]]) for f in document["features"]
        )
        for row in borrowers_df.collect()
    }
    scores_df = score(borrowers_df, lender.scorecard()).select("borrower_id", "score")
    assert scores_from_json == pytest.approx(dict(scores_df.collect()))


def test_card_validation_reports_each_rejection_reason(spark):
    cards_df = build_published_cards(
        spark,
        open_on_both_sides=["(-inf, 1)", "(1, inf)"],
        closed_on_both_sides=["(-inf, 1]", "[1, inf)"],
        nested=["(-inf, 5)", "[1, 2)", "[2, inf)"],
        no_bottom=["[0, inf)"],
        no_top=["(-inf, 9)"],
        twice=["(-inf, inf)", "(-inf, inf)"],
        worded=["(-inf, inf)", "missing"],
        two_missing=["(-inf, inf)", "Missing", "Missing"],
        only_missing=["Missing"],
    )
    assert {
        (row.card_name, row.reason) for row in points.rejected_cards(cards_df).collect()
    } == {
        ("open_on_both_sides", "gap"),
        ("closed_on_both_sides", "overlap"),
        ("nested", "overlap"),
        ("no_bottom", "gap"),
        ("no_top", "gap"),
        ("twice", "overlap"),
        ("worded", "malformed label"),
        ("two_missing", "repeated Missing row"),
        ("only_missing", "no interval"),
    }
    assert points.read_points_cards(cards_df) == {}


def test_scoring_respects_open_and_closed_bounds_in_any_bin_order(spark):
    labels = ["(0, 2.5]", "(-inf, 0)", "[0, 0]", "[2.5, 2.5)", "(2.5, inf)", "Missing"]
    cards = points.read_points_cards(build_published_cards(spark, mixed=labels))
    df = create_local_df(
        spark, [(x,) for x in (-1.0, -0.0, 5e-324, 2.5, 2.6, None)], "x double"
    )
    scored_df = points.score_by_points(df, cards, keep=[])
    assert [row.score for row in scored_df.collect()] == [1, 2, 0, 0, 4, 5]


def test_rejected_cards_are_reported(spark, tiny, tmp_path):
    scored_df = scoring.score_from_points(spark, tiny, tmp_path)
    report = read_report(tmp_path / "rejected_cards")
    assert set(report.reason) == {"gap", "malformed label"}
    assert scored_df.where(F.col("card_name").isin(*report.card_name)).count() == 0


def test_bundle_round_trips_and_scores_without_registry(spark, awkward, tmp_path):
    card = LenderTables(spark, awkward).described_scorecard()
    bundle = Folder(spark, str(tmp_path / "bundle"))
    save_bundle(bundle, card)
    assert load_bundle(bundle) == card
    data_dir = write_derived_tables(
        awkward, tmp_path / "tables", stored_models=None, stored_binners=None
    )
    scored_df = scoring.score_applicants(spark, data_dir, bundle_dir=bundle.path)
    assert_same_rows(
        scored_df.toArrow(), scoring.score_applicants(spark, awkward).toArrow()
    )
    reasons_df = explanation.reason_codes(spark, data_dir, bundle_dir=bundle.path)
    assert_same_rows(
        reasons_df.toArrow(), explanation.reason_codes(spark, awkward).toArrow()
    )


def test_incomplete_bundle_error_lists_all_missing_files(spark, tmp_path):
    bundle = Folder(spark, str(tmp_path))
    save_binners(bundle, CARD.binners)
    with pytest.raises(MissingInputError, match="caps.json, model.json"):
        load_bundle(bundle)


@pytest.mark.parametrize(
    ("tables", "named"),
    [
        (
            {"stored_models": None, "stored_binners": None},
            "models.parquet, stored_binners",
        ),
        (
            {"stored_models": "FROM stored_models WHERE model_name <> 'current'"},
            "named current",
        ),
        (
            {"stored_binners": "FROM stored_binners WHERE feature <> 'age'"},
            "no bins for age",
        ),
        (
            {
                "applicant_forms": "SELECT * EXCLUDE (age, dependents) FROM applicant_forms"
            },
            "columns: age, dependents",
        ),
    ],
)
def test_scoring_error_lists_missing_inputs(spark, tiny, tmp_path, tables, named):
    with pytest.raises(MissingInputError, match=named):
        scoring.score_applicants(spark, write_derived_tables(tiny, tmp_path, **tables))
