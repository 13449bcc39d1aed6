"""Tests for logistic regression, backward elimination and collinearity against NumPy."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskcard.errors import FitError, NoFeaturesSelectedError
from riskcard.operators.regression import build_design
from riskcard.operators.selection import backward_eliminate
from riskcard.plans import binning_sql, lender_sql, modelling, outcomes
from riskcard.plans.lender import FEATURE_NAMES, LenderTables
from riskcard.sources.bundles import load_bundle
from riskcard.sources.folder import Folder
from tests import brute_force
from tests.support import write_derived_tables, read_report


def load_woe_encoded_borrowers(data_dir: str) -> pd.DataFrame:
    sql = f"""SELECT woes.*, year(observed_on) < 2022 AS is_train
              FROM ({binning_sql.WOE_TRANSFORM}) woes JOIN borrowers USING (borrower_id)"""
    return brute_force.table(data_dir, sql).rename(
        columns=lambda name: name.removesuffix("_woe")
    )


def design_from(spark, bad, **columns):
    woes = {
        f"{name}_woe": np.asarray(values, float) for name, values in columns.items()
    }
    df = spark.createDataFrame(pa.table(woes | {"bad": np.asarray(bad, int)}))
    return build_design(df, list(columns), "bad")


def draw(rng, log_odds):
    return rng.random(len(log_odds)) < 1 / (1 + np.exp(-log_odds))


def uncentred_vif(features: pd.DataFrame, name: str) -> float:
    _, residual, *_ = np.linalg.lstsq(
        features.drop(columns=name), features[name], rcond=None
    )
    return (features[name] ** 2).sum() / residual[0]


@pytest.mark.parametrize("tables", ["tiny", "small", "degenerate"])
def test_logit_fit_matches_maximum_likelihood_estimate(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    encoded = load_woe_encoded_borrowers(data_dir)
    non_constant = [name for name in FEATURE_NAMES if encoded[name].nunique() > 1]
    beta, std_errors = brute_force.fit_logistic(encoded[non_constant], encoded.bad)
    fit = modelling.logit_fit(spark, data_dir).toPandas()
    assert fit.feature.tolist() == ["const", *non_constant]
    assert fit.coefficient.tolist() == pytest.approx(beta, rel=1e-10)
    assert fit.std_error.tolist() == pytest.approx(std_errors, rel=1e-9)
    p_values = brute_force.p_values(beta, std_errors)
    assert fit.p_value.tolist() == pytest.approx(p_values, abs=1e-300, rel=1e-6)
    assert fit.passes_sign_check.tolist() == [True, *(beta[1:] < 0)]


@pytest.mark.parametrize("tables", ["tiny", "small"])
def test_backward_elimination_matches_reference(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    encoded = load_woe_encoded_borrowers(data_dir)
    train = encoded[encoded.is_train]
    remaining = list(FEATURE_NAMES)
    removed = []
    while True:
        beta, std_errors = brute_force.fit_logistic(train[remaining], train.bad)
        p_values = brute_force.p_values(beta, std_errors)[1:]
        if p_values.max() <= 0.05 and beta[1:].max() < 0:
            break
        removed.append(
            remaining.pop((p_values if p_values.max() > 0.05 else beta[1:]).argmax())
        )

    selection_log = modelling.select_features(spark, data_dir).toPandas()
    assert (
        selection_log.dropna(subset="step").sort_values("step").feature.tolist()
        == removed
    )
    champion = (
        modelling.fit_champion(spark, data_dir, tmp_path)
        .toPandas()
        .set_index("feature")
    )
    assert champion.coefficient[["const", *remaining]].tolist() == pytest.approx(
        beta, rel=1e-10
    )
    expected_vifs = [uncentred_vif(train[remaining], name) for name in remaining]
    assert champion.vif[remaining].tolist() == pytest.approx(expected_vifs)

    assert len(read_report(tmp_path / "selection_log")) == len(FEATURE_NAMES)
    test = encoded[~encoded.is_train]
    log_odds = sum(
        coef * test[name] for coef, name in zip(beta[1:], remaining, strict=True)
    )
    saved = json.loads((tmp_path / "bundle" / "fit.json").read_text())
    assert saved["samples"]["test"]["auc"] == pytest.approx(
        brute_force.auc(log_odds, test.bad)
    )


def test_backward_elimination_logs_each_removal_reason(spark):
    rng = np.random.default_rng(3)
    predictive, wrong_sign, noise = rng.integers(-1, 2, (3, 4000))
    bad = draw(rng, -1 - predictive + wrong_sign)
    design = design_from(
        spark,
        bad,
        good=predictive,
        twin=2 * predictive + 1,
        leak=bad,
        flat=np.ones(4000),
        reverse=wrong_sign,
        noise=noise,
    )
    selection = backward_eliminate(design)
    assert [
        (entry.step, entry.feature, entry.decision) for entry in selection.removals
    ] == [
        (1, "flat", "constant"),
        (2, "twin", "collinear"),
        (3, "leak", "separating"),
        (4, "noise", "not significant"),
        (5, "reverse", "wrong sign"),
    ]
    assert list(selection.coefficients) == ["good"]
    with pytest.raises(FitError, match="twin is collinear"):
        design.fit(["good", "twin"])
    with pytest.raises(FitError, match="did not converge in 2 iterations"):
        design.fit(["good"], max_iterations=2)


def test_refit_does_not_shuffle(spark):
    rng = np.random.default_rng(7)
    a, b, c = rng.integers(-1, 2, (3, 500))
    design = design_from(spark, draw(rng, -a - b), a=a, b=b, c=c)
    design.fit(["a", "b", "c"])
    next_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId
    shuffle_id_before = next_shuffle_id()
    design.fit(["a", "b"])
    assert next_shuffle_id() == shuffle_id_before + 1


@pytest.mark.parametrize("tables", ["small", "degenerate"])
def test_age_blind_refit_matches_reference_fits_with_and_without_age(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    encoded = load_woe_encoded_borrowers(data_dir).set_index("borrower_id")
    train = encoded[encoded.is_train]
    test = encoded[~encoded.is_train]
    age_bands = (
        brute_force.load_cleaned_borrowers(data_dir).age[test.index] // 10 * 10
    ).fillna(-1)
    selected = LenderTables(spark, data_dir).scorecard().selected_names
    review = (
        modelling.age_blind_refit(spark, data_dir).toPandas().fillna({"age_from": -1})
    )
    assert set(review.model_name) == {"with_age", "without_age"}
    for model_name, actual in review.sort_values("age_from").groupby("model_name"):
        names = [name for name in selected if name != "age" or model_name == "with_age"]
        beta, _ = brute_force.fit_logistic(train[names], train.bad)
        terms = (coef * test[name] for coef, name in zip(beta[1:], names, strict=True))
        odds = np.exp(sum(terms, pd.Series(beta[0], test.index)))
        scored = test.assign(pd=odds / (1 + odds), high_risk=odds > 4 / 50).groupby(
            age_bands
        )
        assert actual.set_index("age_from").n_rows.to_dict() == scored.size().to_dict()
        assert np.allclose(
            actual.iloc[:, 3:6], scored[["pd", "bad", "high_risk"]].mean()
        )
        auc = brute_force.auc(odds, test.bad) if test.bad.any() else np.nan
        assert np.allclose(actual.test_auc, auc, equal_nan=True)


def test_eliminating_all_features_raises_with_removal_reasons(spark):
    design = design_from(spark, [0, 1, 0, 1], flat=[1, 1, 1, 1], noise=[0, 0, 1, 1])
    with pytest.raises(
        NoFeaturesSelectedError, match="flat: constant; noise: not significant"
    ):
        backward_eliminate(design)


@pytest.mark.parametrize("on_the_line", ["no rows", "both classes"])
def test_fit_raises_on_multivariate_separation(spark, on_the_line):
    a, b, noise = np.random.default_rng(4).integers(0, 4, (3, 600))
    bad = a + b > 3 if on_the_line == "no rows" else a + b + noise % 2 > 3
    with pytest.raises(FitError):
        design_from(spark, bad, a=a, b=b).fit(["a", "b"])


def test_fit_converges_with_skewed_covariate_pattern(spark):
    rng = np.random.default_rng(5)
    a, b = rng.integers(-2, 3, (2, 60_000))
    bad = draw(rng, -4 - a - b / 2)
    a[:20_000], b[:20_000], bad[:20_000] = 2, 1, True
    fit = design_from(spark, bad, a=a, b=b).fit(["a", "b"])
    beta, _ = brute_force.fit_logistic(np.column_stack([a, b]), bad)
    assert [estimate.coefficient for estimate in fit] == pytest.approx(beta)


def test_variance_inflation_factors(spark, small, degenerate):
    report = modelling.vif(spark, small).toPandas()
    features = load_woe_encoded_borrowers(small)[report.feature]
    assert report.vif.tolist() == pytest.approx(
        [uncentred_vif(features, n) for n in features]
    )
    assert modelling.vif(spark, degenerate).collect() == [("age", 1.0, True)]

    a, b = np.random.default_rng(6).integers(1, 5, (2, 300))
    design = design_from(spark, a % 2, a=a, b=a + b, twice=2 * a, zero=0 * a)
    undefined_vifs = design.inflation_factors(["a", "twice", "zero"])
    assert undefined_vifs == {"a": None, "twice": None, "zero": None}
    centred_vifs = design.inflation_factors(["a", "b"], centred=True)
    assert centred_vifs["a"] == pytest.approx(
        1 / (1 - np.corrcoef(a, a + b)[0, 1] ** 2)
    )


def test_sign_review_refits_each_vintage_and_returns_nulls_for_failed_fits(
    spark, small, tmp_path
):
    forms_sql = """SELECT * REPLACE (
        CASE WHEN hash(application_id) % 1000 = 0 THEN TIMESTAMP '2030-01-01'
             ELSE submitted_at END AS submitted_at) FROM applicant_forms"""
    data_dir = write_derived_tables(small, tmp_path, applicant_forms=forms_sql)
    encoded = brute_force.table(
        data_dir,
        f"""SELECT application_id, year(submitted_at) AS vintage, bad, {lender_sql.pivot_sql("woe")}
            FROM {lender_sql.encoded(lender_sql.APPLICATION_VALUES)}
            JOIN {lender_sql.OUTCOMES} USING (application_id)
            GROUP BY ALL HAVING count(*) FILTER (feature = 'age' AND raw <= 0) = 0""",
    )
    review = outcomes.coefficient_sign_review(spark, data_dir).toPandas()
    assert set(review.vintage_year) == {2023, 2024, 2030}
    for year, fit in review.groupby("vintage_year"):
        vintage = encoded[encoded.vintage == year]
        assert (
            set(fit.n_rows) == {len(vintage)} and fit.stored_coefficient.notna().all()
        )
        if year == 2030:
            assert fit.iloc[:, -4:].isna().all(axis=None)
        else:
            beta, std_errors = brute_force.fit_logistic(
                vintage[fit.feature[1:]], vintage.bad
            )
            assert [*fit.coefficient, *fit.std_error] == pytest.approx(
                [*beta, *std_errors]
            )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_reject_inference_matches_weighted_reference_fit(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    rows = brute_force.table(
        data_dir,
        f"""SELECT woes.*, bad, count(*) OVER alike / count(bad) OVER alike AS weight
            FROM (SELECT application_id, {lender_sql.pivot_sql("woe")}
                  FROM {lender_sql.encoded(lender_sql.APPLICATION_VALUES)} GROUP BY ALL) woes
            JOIN {lender_sql.APPLICATION_SCORES} scored USING (application_id)
            LEFT JOIN {lender_sql.DECISIONS} USING (application_id)
            LEFT JOIN {lender_sql.OUTCOMES} USING (application_id)
            WINDOW alike AS (PARTITION BY verdict = 'approve', {lender_sql.band("scored.score")})
            QUALIFY bad IS NOT NULL""",
    )
    fit = outcomes.reject_inference(spark, data_dir, tmp_path).toPandas()
    known_beta, _ = brute_force.fit_logistic(rows[fit.feature[1:]], rows.bad)
    inferred_beta, _ = brute_force.fit_logistic(
        rows[fit.feature[1:]], rows.bad, weight=rows.weight
    )
    assert fit.known_coefficient.tolist() == pytest.approx(known_beta, rel=1e-9)
    assert fit.inferred_coefficient.tolist() == pytest.approx(inferred_beta, rel=1e-9)
    assert inferred_beta != pytest.approx(known_beta, rel=1e-3)

    card = load_bundle(Folder(spark, str(tmp_path / "bundle")))
    assert [
        card.intercept,
        *card.coefficients.values(),
    ] == fit.inferred_coefficient.tolist()
    weighted_groups = read_report(tmp_path / "weights").dropna(subset="weight")
    assert weighted_groups.n_rows.sum() == pytest.approx(rows.weight.sum())


def test_reject_inference_requires_outcomes(spark, tiny, tmp_path):
    data_dir = write_derived_tables(tiny, tmp_path, outcomes="FROM outcomes LIMIT 0")
    with pytest.raises(FitError, match="needs both classes"):
        outcomes.reject_inference(spark, data_dir)
