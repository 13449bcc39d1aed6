"""Tests for exact quantiles, histograms and cumulative sums against an in-memory sort."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskcard.operators import quantiles
from riskcard.operators.bands import fit_band_edges
from riskcard.operators.frames import create_local_df
from riskcard.operators.histograms import class_histograms
from riskcard.operators.running_totals import add_descending_cumulative_sums

N_ROWS = 20_001


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "smooth": rng.normal(size=N_ROWS),
            "hot": np.where(rng.random(N_ROWS) < 1 / 3, 0.37, rng.random(N_ROWS)),
            "adjacent-doubles": 1e9 + rng.integers(0, 5000, N_ROWS) * np.spacing(1e9),
            "all_magnitudes": rng.choice([-1, 1], N_ROWS)
            * 10 ** rng.uniform(-320, 300, N_ROWS),
            "zeros": rng.choice([-0.0, 0.0, -5e-324, 5e-324, np.nan], N_ROWS),
            "constant": 7.0,
            "group": rng.choice(["a", "b", None], N_ROWS),
            "bad": (rng.random(N_ROWS) < 0.1).astype(int),
        }
    )


@pytest.fixture(scope="module")
def rows(spark, values):
    return spark.createDataFrame(pa.Table.from_pandas(values)).repartition(5)


@pytest.mark.parametrize("many_scans", [False, True])
def test_exact_quantiles_match_numpy(rows, values, many_scans, monkeypatch):
    if many_scans:
        monkeypatch.setattr(quantiles, "MAX_ROWS_TO_SEPARATE", 10)
        monkeypatch.setattr(quantiles, "CELLS_PER_SCAN", 1)
        monkeypatch.setattr(quantiles, "MIN_PARTS", 16)
    columns = list(values.columns[:6])
    levels = quantiles.evenly_spaced_levels(7)
    for name, result in quantiles.exact_quantiles(rows, columns, levels).items():
        ordered = np.sort(values[name].dropna())
        assert (result.count, result.missing) == (len(ordered), N_ROWS - len(ordered))
        for level in levels:
            position = (len(ordered) - 1) * level
            assert result.neighbours(level) == (
                ordered[position // 1],
                ordered[-(-position // 1)],
            )
            assert result.at(level) == pytest.approx(
                np.quantile(ordered, float(level)), rel=1e-9
            )
            assert result.count_up_to(result.at(level)) == np.sum(
                ordered <= result.at(level)
            )


def test_null_group_key_forms_separate_group(rows, values):
    half = Fraction(1, 2)
    result = quantiles.exact_quantiles_by(rows, ["smooth"], [half], ["group"])
    expected = values.fillna({"group": ""}).groupby("group").smooth.median()
    actual = {key or "": group["smooth"].at(half) for (key,), group in result.items()}
    assert actual == pytest.approx(expected.to_dict())


def test_all_null_column_has_no_quantiles(spark):
    null_df = create_local_df(spark, [(None,), (None,)], "x double")
    result = quantiles.exact_quantiles(null_df, ["x"], [Fraction(1, 2)])["x"]
    assert (result.count, result.missing, result.at(Fraction(1, 2))) == (0, 2, None)


def test_tied_quantiles_produce_fewer_bands(spark):
    tied_df = create_local_df(
        spark, [(float(x),) for x in (1, 1, 1, 1, 2, 3, 4, 5)], "x double"
    )
    assert fit_band_edges(tied_df, x=4) == {"x": [1.5, 3.25]}


def test_histogram_cells_are_disjoint_exact_and_within_max_share(rows, values):
    columns = ["hot", "adjacent-doubles"]
    cells = class_histograms(
        rows, columns, "bad", density=64, max_share=0.02
    ).toPandas()
    for position, name in enumerate(columns):
        hist = cells[cells.position == position].sort_values("low")
        assert (hist.low.to_numpy()[1:] > hist.high.to_numpy()[:-1]).all()
        cell_index = np.searchsorted(hist.low, values[name], side="right") - 1
        assert np.bincount(cell_index, values.bad).tolist() == hist.bads.tolist()
        assert np.bincount(cell_index, 1 - values.bad).tolist() == hist.goods.tolist()
        share = hist.goods / hist.goods.sum() + hist.bads / hist.bads.sum()
        assert (share[hist.low < hist.high] <= 0.02).all()


def test_cumulative_sums_match_pandas(rows, values):
    counts_df = rows.select("group", "smooth", "bad")
    result = add_descending_cumulative_sums(
        counts_df, "smooth", ["bad"], ["group"]
    ).toPandas()
    result = result.sort_values("smooth", ascending=False)
    groups = result.groupby("group", dropna=False).bad
    assert len(result) == len(values)
    assert result.bad_so_far.tolist() == groups.cumsum().tolist()
    assert result.all_bad.tolist() == groups.transform("sum").tolist()
