"""Worked examples from a 150,000-borrower portfolio, with results known to six decimal places."""

import pytest
from pyspark.sql import functions as F

from riskcard.operators.binning import supervised_bins
from riskcard.operators.evidence import collect_binners, compute_woe
from riskcard.operators.explanation import compute_attributions
from riskcard.operators.frames import create_local_df
from riskcard.operators.points import points_table
from riskcard.operators.splitting import split_by_class
from riskcard.operators.stability import fit_baseline, compute_psi
from riskcard.scorecard import STANDARD_SCALING, Binner, Scorecard
from riskcard.spec import Feature


def expand_counts_to_rows(spark, counts_by_value: dict):
    """Expand the (good, bad) counts for each value of ``x`` into one row per borrower."""
    counts = [
        (x, bad, n)
        for x, class_counts in counts_by_value.items()
        for bad, n in enumerate(class_counts)
    ]
    counts_df = create_local_df(spark, counts, "x double, bad int, n int")
    return counts_df.select(
        "x", "bad", F.explode(F.sequence(F.lit(1), "n")).alias("copy")
    )


def fitted(df, trend: str) -> Binner:
    return collect_binners(
        compute_woe(supervised_bins(df, [Feature("x", trend)], "bad"))
    )["x"]


def approx(expected):
    return pytest.approx(expected, abs=1e-6)


def test_scaling_constants():
    assert (STANDARD_SCALING.factor, STANDARD_SCALING.offset) == approx(
        (28.853901, 487.122876)
    )


def test_splits_woe_and_points_for_delinquency_count(spark):
    counts = {
        0.0: (90681, 3798),
        1.0: (10250, 1795),
        2.0: (3954, 1815),
        None: (95, 111),
    }
    binner = fitted(expand_counts_to_rows(spark, counts), "ascending")
    assert binner.splits == (0.5, 1.5)
    assert (*binner.woes, binner.missing_woe) == approx(
        (0.536537, -0.894064, -1.857694, -2.791990)
    )
    assert binner.iv == approx(0.735733)

    feature_names = [f"x{i}" for i in range(8)]
    scorecard = Scorecard(
        features=tuple(map(Feature, feature_names)),
        caps={},
        binners=dict.fromkeys(feature_names, binner),
        coefficients=dict.fromkeys(feature_names, -0.6008542399),
        intercept=-2.6157191655,
    )
    rows = (
        points_table(spark, scorecard)
        .where("feature = 'x0'")
        .orderBy("bin_order")
        .collect()
    )
    assert [row.points for row in rows] == approx(
        [79.626500, 54.824194, 38.117745, 21.919873]
    )


def test_auto_trend_fits_u_shaped_bad_rate(spark):
    counts = {
        0.0: (38684, 3519),
        1.0: (37034, 2056),
        2.0: (22420, 1312),
        3.0: (6842, 632),
    }
    binner = fitted(expand_counts_to_rows(spark, counts), "auto")
    assert (binner.splits, binner.iv) == ((0.5, 1.5, 2.5), approx(0.056702))


def test_stratified_split_sizes(spark):
    df = spark.range(149_999).withColumn("bad", (F.col("id") < 10_026).cast("int"))
    sizes_df = split_by_class(df, "id", "bad").groupBy("sample_name", "bad").count()
    assert set(sizes_df.collect()) == {
        ("train", 0, 104_980),
        ("train", 1, 7_519),
        ("test", 0, 34_993),
        ("test", 1, 2_507),
    }


def test_psi_of_mostly_zero_feature_reflects_only_missing_rate(spark):
    train_df = expand_counts_to_rows(
        spark, {0.0: (110_000,), 1.0: (2_293,), None: (206,)}
    )
    test_df = expand_counts_to_rows(spark, {0.0: (30_000,), 1.0: (7_437,), None: (63,)})
    psi_row = compute_psi(test_df, fit_baseline(train_df, ["x"])).first()
    assert (psi_row.n_bins, psi_row.psi) == (2, pytest.approx(1.3040697e-05))


def test_linear_attributions(spark):
    scorecard = Scorecard((Feature("x"),), {}, {}, {"x": -0.6484153854}, 0.0)
    encoded_df = create_local_df(
        spark, [(-1.4169021976,), (1.3846248225,)], "x_woe double"
    )
    attributions = compute_attributions(
        encoded_df, scorecard, {"x": 0.5181105984}
    ).collect()
    assert [row.attribution for row in attributions] == approx([1.254692, -0.561861])
