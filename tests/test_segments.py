"""Tests for per-segment scorecards against fitting each segment separately."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskcard import Dataset, Feature, Folder, ScorecardEstimator
from riskcard.errors import FitError
from riskcard.operators.grouped_regression import backward_eliminate_by_group
from riskcard.plans import partners
from riskcard.plans.outcomes_sql import REDEVELOPMENT_SAMPLE
from riskcard.workflow.segments import (
    develop_segments,
    fit_caps_by_group,
    score_segments,
)
from tests import brute_force

DATASET = Dataset.of("id", "bad", [Feature("x", capped=True), "y", "noise"])


@pytest.fixture(scope="module")
def shops(spark):
    """Risk rises with x in shop 1, falls in shop 2. Shop 3 has constant features; 4 is small."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(4000, 3)).round(2), columns=DATASET.feature_names
    )
    pdf = pdf.assign(
        id=pdf.index, shop=np.repeat([1, 2, 3, 4, None], [2500, 1100, 300, 40, 60])
    )
    pdf.loc[pdf.shop == 3, DATASET.feature_names] = 1.0
    log_odds = np.where(pdf.shop == 2, -pdf.x, pdf.x) + 0.6 * pdf.y - 1
    pdf["bad"] = (rng.logistic(size=len(pdf)) < log_odds).astype(int)
    pdf.loc[(pdf.index % 9 == 0) & (pdf.shop != 3), "y"] = None
    return spark.createDataFrame(pdf).replace(math.nan, None).cache()


def test_segment_scorecards_match_standalone_fits(spark, shops, tmp_path):
    points_df = develop_segments(shops, DATASET, "shop", Folder(spark, str(tmp_path)))
    scores = score_segments(
        shops, points_df, DATASET.feature_names, "shop", ["id", "bad"]
    )
    scores = scores.toPandas().set_index("id").sort_index()
    assert set(points_df.toPandas().card_name) == {
        "pooled",
        "shop=1",
        "shop=2",
        "shop=3",
    }
    assert (scores.own_card == scores.shop.isin([1, 2, 3])).all() and len(
        scores
    ) == 4000
    assert (scores.pd == scores.pooled_pd)[~scores.own_card].all()
    assert scores.pooled_pd.mean() == pytest.approx(scores.bad.mean(), abs=1e-9)

    shop_df = shops.where("shop = 2")
    expected = (
        ScorecardEstimator(DATASET.features, "bad")
        .fit(shop_df)
        .transform(shop_df)
        .toPandas()
    )
    assert np.allclose(scores.pd[expected.id], expected.pd, rtol=1e-7)
    intercept_only_scores = scores[scores.shop == 3]
    assert np.allclose(intercept_only_scores.pd, intercept_only_scores.bad.mean())


def test_develop_segments_rejects_single_class_input(spark, shops, tmp_path):
    with pytest.raises(FitError, match="both classes"):
        develop_segments(
            shops.where("bad = 0"), DATASET, "shop", Folder(spark, str(tmp_path))
        )


def test_caps_match_exact_quantiles_per_segment(shops):
    caps = fit_caps_by_group(
        shops.dropna(subset="shop"), ["x", "y"], "shop", Fraction("0.995")
    ).collect()
    expected = (
        shops.toPandas().groupby("shop")[["x", "y"]].quantile(0.995).stack().to_dict()
    )
    assert {(row.shop, row.feature): row.upper_cap for row in caps} == pytest.approx(
        expected
    )


def test_chunked_group_fit_matches_reference_newton_fit(shops):
    encoded_df = shops.where("shop = 1").selectExpr(
        "'a' card", "bad", "-round(x, 1) x", "sign(noise) z"
    )
    unchunked, chunked = (
        backward_eliminate_by_group(
            encoded_df, ["x", "z"], "bad", "card", None, chunk_size
        )
        .toPandas()
        .set_index("feature")
        for chunk_size in (1000, 30)
    )
    pd.testing.assert_frame_equal(unchunked, chunked, rtol=1e-9)
    pdf = encoded_df.toPandas()
    beta, std_errors = brute_force.fit_logistic(pdf[["x", "z"]], pdf.bad)
    assert unchunked.decision.to_dict() == {
        "z": "not significant",
        "const": "kept",
        "x": "kept",
    }
    assert unchunked.p_value["z"] == pytest.approx(
        brute_force.p_values(beta, std_errors)[2]
    )
    assert np.allclose(
        unchunked.coefficient[1:], brute_force.fit_logistic(pdf.x, pdf.bad)[0]
    )


def test_grouped_elimination_removes_degenerate_and_wrong_sign_features(shops):
    exprs = {
        "good": "-x",
        "flat": "0.5D",
        "copy": "2 * -x",
        "leak": "if(bad = 1 AND id % 5 = 0, -1D, 0D)",
        "reversed": "coalesce(y, 0)",
    }
    encoded_df = shops.where("shop = 1").withColumns(
        {n: F.expr(sql) for n, sql in exprs.items()}
    )
    decisions_df = backward_eliminate_by_group(
        encoded_df.withColumn("card", F.lit("a")), list(exprs), "bad", "card"
    )
    assert [
        (row.feature, row.decision, row.step) for row in decisions_df.collect()
    ] == [
        ("flat", "constant", 1),
        ("copy", "collinear", 2),
        ("leak", "separating", 3),
        ("reversed", "wrong sign", 4),
        ("const", "kept", None),
        ("good", "kept", None),
    ]


def test_partner_scorecards_are_calibrated_on_partner_training_data(
    spark, small, tmp_path
):
    scores = partners.partner_scorecards(
        spark, small, tmp_path, min_class_size=8
    ).toPandas()
    n_applications = brute_force.table(
        small, "FROM applicant_forms"
    ).application_id.nunique()
    assert scores.application_id.is_unique and len(scores) == n_applications
    assert np.allclose(
        scores.score, 600 + 20 * np.log2((1 - scores.pd) / scores.pd / 50)
    )

    sql = f"FROM ({REDEVELOPMENT_SAMPLE}) WHERE year(observed_on) < 2024"
    train = brute_force.table(small, sql).merge(scores)
    assert train.in_train.all() and len(train) == scores.in_train.sum()
    assert train.pooled_pd.mean() == pytest.approx(train.bad.mean(), abs=1e-9)
    baseline_auc = brute_force.auc(train.utilization.fillna(0), train.bad)
    assert brute_force.auc(train.pooled_pd, train.bad) > baseline_auc
    for _, group in train.groupby("partner_id"):
        assert group.own_card.all() == (8 <= group.bad.sum() <= len(group) - 8)
        assert not group.own_card.any() or group.pd.mean() == pytest.approx(
            group.bad.mean(), abs=1e-9
        )

    auc_report = pd.read_parquet(tmp_path / "partner_auc").dropna(subset="own_auc")
    assert set(auc_report.partner_id) == set(train.partner_id[train.own_card]) != set()
