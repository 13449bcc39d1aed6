"""Check categorical level grouping against brute force, and the loan scorecard that uses it."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskcard import Folder
from riskcard.operators import joins
from riskcard.operators.bin_search import DEFAULT_BIN_RULES, CumulativeCounts
from riskcard.operators.frames import create_local_df
from riskcard.operators.level_groups import (
    assign_groups,
    find_best_grouping,
    group_levels,
)
from riskcard.plans import loans
from riskcard.workflow.categorical import MixedScorecard
from tests import brute_force
from tests.support import write_derived_tables, read_report


def brute_force_woes(train_pdf: pd.DataFrame, column: str) -> dict:
    bad = train_pdf.default_target
    is_missing = train_pdf[column].isna()

    def count_goods_and_bads(mask: pd.Series) -> tuple[int, int]:
        return int((1 - bad[mask]).sum()), int(bad[mask].sum())

    def compute_woe(mask: pd.Series) -> float:
        goods, bads = count_goods_and_bads(mask)
        return (
            math.log(goods / (1 - bad).sum() / (bads / bad.sum()))
            if goods and bads
            else 0.0
        )

    bad_rates = {
        level: Fraction(int(labels.sum()), len(labels))
        for level, labels in bad.groupby(train_pdf[column])
    }
    prebins = [
        [level for level in bad_rates if bad_rates[level] == rate]
        for rate in sorted({*bad_rates.values()})
    ]
    goods, bads = zip(
        *[count_goods_and_bads(train_pdf[column].isin(prebin)) for prebin in prebins],
        strict=True,
    )
    cuts, _ = brute_force.find_best_cuts(
        goods, bads, count_goods_and_bads(is_missing), "ascending"
    )
    groups = [
        sum(prebins[start:end], [])
        for start, end in zip([0, *cuts], [*cuts, None], strict=True)
    ]
    woes = {
        level: compute_woe(train_pdf[column].isin(group))
        for group in groups
        for level in group
    }
    return woes | {None: compute_woe(is_missing)}


@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 9)).filter(any), max_size=8)
)
def test_best_grouping_matches_brute_force(level_counts):
    counts_by_rate = {
        Fraction(bads, goods + bads): (goods, bads) for goods, bads in level_counts
    }
    goods, bads = (
        [counts_by_rate[rate][label] for rate in sorted(counts_by_rate)]
        for label in range(2)
    )
    expected, _ = brute_force.find_best_cuts(goods, bads, (7, 2), "ascending")
    assert find_best_grouping(
        CumulativeCounts(goods, bads, 7, 2), DEFAULT_BIN_RULES
    ) == list(expected)


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_loan_woe_values_match_brute_force_grouping(spark, request, tables, tmp_path):
    tables = request.getfixturevalue(tables)
    scores_pdf = loans.loan_scorecard_with_categories(
        spark, tables, tmp_path
    ).toPandas()
    loans_pdf = scores_pdf.merge(
        brute_force.table(tables, "SELECT DISTINCT * FROM loans")
    )
    train_pdf = loans_pdf[loans_pdf.sample_name == "train"]
    assert (
        scores_pdf.loan_id.is_unique
        and scores_pdf.pd.between(0, 1, inclusive="neither").all()
    )
    assert train_pdf.pd.mean() == pytest.approx(
        train_pdf.default_target.mean(), abs=1e-9
    )
    for column in loans.ENCODED_TEXT_COLUMNS:
        woes = brute_force_woes(train_pdf, column)
        assert np.allclose(
            loans_pdf[f"{column}_woe"],
            [woes.get(level, 0.0) for level in loans_pdf[column]],
        )
    assert read_report(tmp_path / "metrics").sample_name.tolist() == [
        "out_of_time",
        "test",
    ]
    assert set(pd.read_parquet(tmp_path / "level_groups").feature) == set(
        loans.ENCODED_TEXT_COLUMNS
    )


def test_scorecard_auc_is_at_least_interest_rate_baseline_on_test_sample(
    spark, medium, tmp_path
):
    scores_pdf = loans.loan_scorecard_with_categories(
        spark, medium, tmp_path
    ).toPandas()
    test_pdf = scores_pdf.query("sample_name == 'test'").merge(
        pd.read_parquet(tmp_path / "samples")
    )
    baseline_auc = brute_force.auc(
        test_pdf.interest_rate.fillna(0), test_pdf.default_target
    )
    assert brute_force.auc(test_pdf.pd, test_pdf.default_target) >= baseline_auc


def test_saved_scorecard_includes_predictive_purpose_and_gives_unseen_level_zero_woe(
    spark, small, tmp_path
):
    predictive_purpose_sql = """SELECT * REPLACE (if(hash(loan_id) % 10 < if(loan_status = 'Charged Off', 4, 1),
                 'speedboat', purpose) AS purpose) FROM loans"""
    data_dir = write_derived_tables(
        small, tmp_path / "tables", loans=predictive_purpose_sql
    )
    out_dir = tmp_path / "out"
    loans.loan_scorecard_with_categories(spark, data_dir, out_dir)
    points_pdf = pd.read_parquet(out_dir / "points").query("feature == 'purpose'")
    riskiest_bin = points_pdf.dropna(subset="level").nsmallest(1, "points")
    unseen_bin = points_pdf.query("bin_order == 0")
    loan_df = spark.read.parquet(str(out_dir / "samples")).limit(1)
    input_df = loan_df.withColumn(
        "purpose", F.explode(F.lit([riskiest_bin.level.item(), "moon base"]))
    )
    scorecard = MixedScorecard.load(Folder(spark, str(out_dir / "bundle")))
    seen_row, unseen_row = scorecard.score(input_df).collect()
    assert unseen_row.purpose_woe == 0 and unseen_bin.bin_label.item() == "Unseen"
    assert unseen_row.score - seen_row.score == pytest.approx(
        unseen_bin.points.item() - riskiest_bin.points.item()
    )


def test_groups_are_assigned_when_levels_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    level_counts = {"": (9, 1), "a": (18, 2), "A": (5, 5), "a ": (1, 1), None: (1, 0)}
    rows = [
        (level, bad)
        for level, counts in level_counts.items()
        for bad in (0, 1)
        for _ in range(counts[bad])
    ]
    level_groups = group_levels(
        create_local_df(spark, rows, "x string, bad int"), ["x"], "bad"
    )
    input_df = create_local_df(
        spark, [(level,) for level in [*level_counts, "new"]], "x string"
    )
    group_by_level = dict(assign_groups(input_df, level_groups, ["x"]).collect())
    assert group_by_level == {"": 1, "a": 1, "A": 2, "a ": 2, None: None, "new": 0}
