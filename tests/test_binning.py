"""Test tree prebinning and optimal bin merging against brute-force search."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskcard.operators.bin_search import (
    SHAPES,
    DEFAULT_BIN_RULES,
    CumulativeCounts,
    find_best_merge,
    merge_for_trend,
    tree_cuts,
)
from riskcard.operators.evidence import collect_binners, compute_woe
from riskcard.operators.frames import create_local_df
from riskcard.plans import binning, binning_sql
from riskcard.plans.lender import FEATURE_NAMES
from riskcard.sources.bundles import load_binners
from riskcard.sources.folder import Folder
from tests import brute_force
from tests.support import assert_same_rows, write_derived_tables, read_report

BIN_COUNTS_STRATEGY = st.tuples(st.integers(0, 12), st.integers(0, 6))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(BIN_COUNTS_STRATEGY, min_size=1, max_size=8),
    BIN_COUNTS_STRATEGY,
    st.sampled_from(list(SHAPES)),
)
def test_best_merge_matches_brute_force(bin_counts, missing_counts, shape):
    goods, bads = zip(*bin_counts, strict=True)
    merge = find_best_merge(
        CumulativeCounts(goods, bads, *missing_counts), shape, DEFAULT_BIN_RULES
    )
    cuts, iv = brute_force.find_best_cuts(goods, bads, missing_counts, shape)
    assert (merge.cuts, merge.iv) == (cuts, pytest.approx(iv))


def test_auto_trend_is_non_monotonic_only_for_clear_iv_gain():
    deep_valley = merge_for_trend(
        CumulativeCounts([900, 960, 940, 880], [100, 40, 60, 120]),
        "auto",
        DEFAULT_BIN_RULES,
    )
    assert (deep_valley.shape, deep_valley.cuts) == ("valley", (1, 2, 3))
    shallow_valley = merge_for_trend(
        CumulativeCounts([958, 960, 900, 800], [42, 40, 100, 200]),
        "auto",
        DEFAULT_BIN_RULES,
    )
    assert (shallow_valley.shape, shallow_valley.cuts) == ("ascending", (2, 3))


def test_bin_search_handles_trillions_of_rows():
    goods = np.array([90, 80, 70, 60])
    bads = np.array([10, 20, 30, 40])
    large_counts = CumulativeCounts(goods * 10**11, bads * 10**11)
    assert tree_cuts(large_counts, DEFAULT_BIN_RULES) == [1, 2, 3]
    expected = find_best_merge(
        CumulativeCounts(goods, bads), "ascending", DEFAULT_BIN_RULES
    )
    assert find_best_merge(large_counts, "ascending", DEFAULT_BIN_RULES) == expected


def test_woe_includes_missing_bin_and_is_zero_for_single_class_bins(spark):
    bins = [("x", -1, None, 10, 10), ("x", 0, None, 60, 10), ("x", 1, 5.0, 30, 0)]
    schema = "feature string, bin_order int, lower_bound double, goods long, bads long"
    binner = collect_binners(compute_woe(create_local_df(spark, bins, schema)))["x"]
    assert binner.splits == (5.0,)
    assert (*binner.woes, binner.missing_woe) == pytest.approx(
        [math.log(1.2), 0, math.log(0.2)]
    )
    assert binner.iv == pytest.approx(0.1 * math.log(1.2) - 0.4 * math.log(0.2))


def assert_bin_counts_match_rows(
    bins: pd.DataFrame, values: pd.Series, labels: pd.Series
) -> None:
    """Assert that data bins are contiguous, cover all values and count the rows in their bounds."""
    assert bins.bin_order.tolist() == list(range(len(bins)))
    assert bins.lower_bound[1:].tolist() == bins.upper_bound[:-1].tolist()
    assert math.isnan(bins.lower_bound.iloc[0]) and math.isnan(
        bins.upper_bound.iloc[-1]
    )
    bin_indices = np.searchsorted(bins.lower_bound[1:], values.dropna(), side="right")
    labels = labels[values.notna()]
    assert bins.bads.tolist() == np.bincount(bin_indices, labels, len(bins)).tolist()
    assert (
        bins.goods.tolist() == np.bincount(bin_indices, 1 - labels, len(bins)).tolist()
    )


def count_missing_by_label(df: pd.DataFrame, feature: str) -> tuple[int, int]:
    labels = df.bad[df[feature].isna()]
    return int((labels == 0).sum()), int(labels.sum())


def group_bins_by_feature(result) -> dict[str, pd.DataFrame]:
    bins = result if isinstance(result, pd.DataFrame) else result.toArrow().to_pandas()
    return dict(iter(bins.sort_values("bin_order").groupby("feature")))


@pytest.mark.parametrize("tables", ["tiny", "small", "medium", "awkward", "degenerate"])
def test_tree_prebins_approximate_exact_tree_gain(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    borrowers = brute_force.load_cleaned_borrowers(data_dir)
    min_rows = -(-3 * len(borrowers) // 100)
    prebins = group_bins_by_feature(binning.tree_prebins(spark, data_dir))
    for feature in FEATURE_NAMES:
        bins = prebins[feature]
        non_null = borrowers.dropna(subset=feature)
        assert_bin_counts_match_rows(bins, borrowers[feature], borrowers.bad)
        assert len(bins) == 1 or (
            len(bins) <= 20 and (bins.goods + bins.bads).min() >= min_rows
        )
        root_impurity = brute_force.gini_impurity(bins.goods.sum(), bins.bads.sum())
        gain = root_impurity - brute_force.gini_impurity(bins.goods, bins.bads).sum()
        assert gain >= 0.97 * brute_force.exact_tree_gain(
            non_null[feature], non_null.bad, min_rows
        )


@pytest.mark.parametrize("tables", ["tiny", "awkward", "degenerate"])
def test_merged_quantile_prebins_are_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    borrowers = brute_force.load_cleaned_borrowers(data_dir)
    prebins = group_bins_by_feature(
        brute_force.table(data_dir, binning_sql.QUANTILE_PREBINS)
    )
    merged = group_bins_by_feature(binning.optimal_bins(spark, data_dir))
    shapes = (
        binning.trend_shape_search(spark, data_dir)
        .toPandas()
        .set_index(["feature", "shape"])
    )

    for spec in brute_force.table(data_dir, "FROM feature_specs").itertuples():
        feature_prebins = prebins[spec.feature]
        counts = (
            feature_prebins.goods.tolist(),
            feature_prebins.bads.tolist(),
            count_missing_by_label(borrowers, spec.feature),
        )
        if spec.trend == "auto":
            assert shapes.chosen[spec.feature].sum() == 1
            for shape in SHAPES:
                cuts, iv = brute_force.find_best_cuts(*counts, shape)
                actual = shapes.loc[spec.feature, shape]
                assert (actual.n_data_bins, actual.iv) == (
                    len(cuts) + 1,
                    pytest.approx(iv),
                )
        else:
            cuts, iv = brute_force.find_best_cuts(*counts, spec.trend)
            bins = merged[spec.feature]
            assert (
                bins.lower_bound[2:].tolist()
                == feature_prebins.lower_bound.iloc[list(cuts)].tolist()
            )
            assert bins.iv.sum() == pytest.approx(iv)


@pytest.mark.parametrize("tables", ["tiny", "small", "medium", "awkward", "degenerate"])
def test_supervised_bins_meet_constraints_and_approach_quantile_baseline_iv(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    train = brute_force.load_cleaned_borrowers(data_dir).query("is_train")
    fitted_bins = group_bins_by_feature(binning.bin_and_encode(spark, data_dir))
    for spec in brute_force.table(data_dir, "FROM feature_specs").itertuples():
        bins = fitted_bins[spec.feature]
        missing_counts = count_missing_by_label(train, spec.feature)
        data_bins, non_null = bins[1:], train.dropna(subset=spec.feature)
        assert tuple(bins.iloc[0][["bin_order", "goods", "bads"]]) == (
            -1,
            *missing_counts,
        )
        assert_bin_counts_match_rows(data_bins, train[spec.feature], train.bad)
        shapes = list(SHAPES) if spec.trend == "auto" else [spec.trend]
        if len(data_bins) > 1:
            assert (20 * (data_bins.goods + data_bins.bads) >= len(train)).all()
            assert data_bins.goods.all() and data_bins.bads.all()
            assert any(
                brute_force.matches_trend(data_bins.bads / data_bins.goods, shape)
                for shape in shapes
            )

        cuts = np.unique(non_null[spec.feature].quantile(np.arange(1, 20) / 20))
        bin_indices = np.searchsorted(cuts, non_null[spec.feature], side="right")
        counts = CumulativeCounts(
            np.bincount(bin_indices, 1 - non_null.bad),
            np.bincount(bin_indices, non_null.bad),
            *missing_counts,
        )
        baseline_iv = max(
            find_best_merge(counts, shape, DEFAULT_BIN_RULES).iv for shape in shapes
        )
        assert bins.iv.sum() >= 0.95 * baseline_iv


def test_encoding_uses_saved_bins_fitted_on_train_only(spark, tiny, tmp_path):
    bins = binning.bin_and_encode(spark, tiny, tmp_path / "out").toArrow()
    borrowers = brute_force.load_cleaned_borrowers(tiny)
    encoded = (
        pd.read_parquet(tmp_path / "out" / "encoded")
        .set_index("borrower_id")
        .sort_index()
    )
    for name, binner in load_binners(Folder(spark, str(tmp_path / "out"))).items():
        woes = np.take(
            binner.woes, np.searchsorted(binner.splits, borrowers[name], side="right")
        )
        woes[borrowers[name].isna()] = binner.missing_woe
        assert encoded[f"{name}_woe"].tolist() == woes.tolist()
    assert read_report(tmp_path / "out" / "iv_ranking").iv.is_monotonic_decreasing
    assert set(read_report(tmp_path / "out" / "bin_table").status) == {"optimal"}

    train_only_sql = "FROM borrowers WHERE year(observed_on) < 2022"
    train_only_dir = write_derived_tables(
        tiny, tmp_path / "tables", borrowers=train_only_sql
    )
    assert_same_rows(binning.bin_and_encode(spark, train_only_dir).toArrow(), bins)


@pytest.mark.parametrize(
    ("job", "trend"),
    [(binning.optimal_bins, "auto"), (binning.trend_shape_search, "ascending")],
)
def test_returns_no_rows_when_no_feature_matches(spark, tiny, tmp_path, job, trend):
    specs_sql = f"SELECT * REPLACE ('{trend}' AS trend) FROM feature_specs"
    assert (
        job(
            spark, write_derived_tables(tiny, tmp_path, feature_specs=specs_sql)
        ).count()
        == 0
    )
