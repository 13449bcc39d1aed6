"""Check DeLong's test, isotonic calibration and survival curves against reference calculations."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskcard.operators import isotonic
from riskcard.operators.delong import delong_test
from riskcard.operators.frames import create_local_df
from riskcard.operators.survival import kaplan_meier, observed_spells
from riskcard.plans import validation
from tests import brute_force
from tests.support import read_report


def pool_adjacent_violators(scores_pdf: pd.DataFrame) -> pd.Series:
    counts = scores_pdf.groupby("pd").bad.agg(["sum", "count"])
    pools = []
    for bads, size in counts.itertuples(index=False):
        pools.append(np.array([bads, size, 1]))
        while (
            len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return pd.Series(
        [bads / size for bads, size, width in pools for _ in range(width)], counts.index
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_auc_gain_matches_pairwise_comparison(spark, request, tables):
    tables = request.getfixturevalue(tables)
    test_pdf = brute_force.table(
        tables, "FROM account_scores WHERE sample_name = 'test'"
    )
    goods, bads = (
        group for _, group in test_pdf.dropna(subset="challenger_pd").groupby("bad")
    )
    champion_concordance, challenger_concordance = (
        (
            np.sign(
                np.subtract.outer(bads[column].to_numpy(), goods[column].to_numpy())
            )
            + 1
        )
        / 2
        for column in ("pd", "challenger_pd")
    )
    gains = challenger_concordance - champion_concordance
    std_error = math.sqrt(
        gains.mean(1).var(ddof=1) / len(bads) + gains.mean(0).var(ddof=1) / len(goods)
    )
    z = gains.mean() / std_error
    expected = (
        *gains.shape,
        champion_concordance.mean(),
        challenger_concordance.mean(),
        gains.mean(),
        std_error,
        z,
    )
    actual = validation.auc_gain_test(spark, tables).first()
    assert actual == pytest.approx(
        (*expected, math.erfc(abs(z) / math.sqrt(2))), rel=1e-9
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], (0, 0, None, None, None, None, None, None)),
        ([0, 0, None], (0, 2, None, None, None, None, None, None)),
        ([0, 0, 1], (1, 2, 1.0, 0.0, -1.0, None, None, None)),
        ([0, 0, 0, 1, 1, 1], (3, 3, 1.0, 0.0, -1.0, 0.0, None, None)),
    ],
)
def test_delong_returns_null_for_undefined_statistics(spark, labels, expected):
    rows = [(i / 7, -i / 7, label) for i, label in enumerate(labels)]
    scores_df = create_local_df(spark, rows, "a double, b double, bad int")
    assert tuple(delong_test(scores_df, "a", "b", "bad").first()) == expected


@pytest.mark.parametrize("tables", ["small", "awkward", "degenerate"])
def test_isotonic_curve_matches_pool_adjacent_violators(
    spark, request, tables, tmp_path
):
    tables = request.getfixturevalue(tables)
    calibrated_pdf = validation.isotonic_calibration(spark, tables, tmp_path).toPandas()
    fitted = pool_adjacent_violators(calibrated_pdf.query("sample_name == 'train'"))
    assert len(calibrated_pdf) == len(brute_force.table(tables, "FROM account_scores"))
    assert np.allclose(
        calibrated_pdf.pd_isotonic,
        np.interp(calibrated_pdf.pd, fitted.index, fitted),
        atol=1e-12,
    )
    test_pdf = calibrated_pdf.query("sample_name == 'test'")
    brier = read_report(tmp_path / "comparison").set_index("probability").brier
    assert brier["isotonic_calibrated_pd"] == pytest.approx(
        ((test_pdf.pd_isotonic - test_pdf.bad) ** 2).mean()
    )


def test_distinct_probabilities_are_pooled_across_multiple_partitions(spark):
    columns = "rand(1) pd", "int(rand(2) < abs(pd - 0.3)) bad"
    scores_df = spark.range(30_000).selectExpr(*columns).cache()
    assert (
        isotonic.aggregate_by_probability(scores_df, "bad", "pd").rdd.getNumPartitions()
        > 4
    )
    curve = isotonic.fit_isotonic(scores_df, "bad")
    calibrated_pdf = isotonic.apply_isotonic(scores_df, curve).toPandas()
    assert np.allclose(
        calibrated_pdf.pd_isotonic,
        pool_adjacent_violators(calibrated_pdf)[calibrated_pdf.pd],
        atol=1e-12,
    )
    unscored_df = spark.range(1).select(F.lit(None).cast("double").alias("pd"))
    assert isotonic.apply_isotonic(unscored_df, curve).first() == (None, None)


def test_isotonic_calibration_is_empty_without_training_accounts(spark, empty):
    assert validation.isotonic_calibration(spark, empty).collect() == []


def test_kaplan_meier_matches_hand_computed_values(spark):
    reports = {
        1: [
            (2, 0),
            (4, 1),
            (4, 1),
            (9, 0),
        ],  # Defaults at age 1; the later cure is ignored
        2: [(1, 1)],  # Reported before the account was opened
        3: [
            (4, 0),
            (6, None),
        ],  # Censored at age 1, so still in the risk set at that age
        4: [(6, 0), (6, 1)],
        5: [(8, 0)],
        6: [(5, None)],  # Never labelled
        7: [(5, 1)],  # The only account in band 2
    }
    accounts = [(key, 1 + (key == 7), date(2024, 3, 31)) for key in range(1, 9)]
    report_rows = [
        (key, date(2024, month, 1), bad)
        for key in reports
        for month, bad in reports[key]
    ]
    spells_df = observed_spells(
        create_local_df(spark, accounts, "id int, band int, opened date"),
        create_local_df(spark, report_rows, "id int, reported date, bad int"),
        *("id", "opened", "reported", "bad"),
    )
    assert sorted(kaplan_meier(spells_df, ["band"]).collect()) == [
        pytest.approx((1, 0, 5, 1, 0, 0.8, 0.8 * math.sqrt(1 / 20))),
        pytest.approx((1, 1, 4, 1, 1, 0.6, 0.6 * math.sqrt(1 / 20 + 1 / 12))),
        pytest.approx((1, 3, 2, 1, 0, 0.3, 0.3 * math.sqrt(1 / 20 + 1 / 12 + 1 / 2))),
        pytest.approx((1, 5, 1, 0, 1, 0.3, 0.3 * math.sqrt(1 / 20 + 1 / 12 + 1 / 2))),
        (2, 2, 1, 1, 0, 0.0, None),
    ]
