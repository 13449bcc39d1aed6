"""Quantile and supervised feature binning.

Bins are represented as a DataFrame of ``feature``, ``bin_order``, ``lower_bound``, ``upper_bound``,
``goods`` and ``bads``. Data bins are left-closed and numbered from 0, and an unbounded side is
null. The missing-value bin is always present, with ``bin_order`` set to ``MISSING_BIN``.

Spark aggregates the histograms of all features in shared scans, then runs the cut point search for
each feature independently on the executors.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskcard.cluster import register_pickle_by_value
from riskcard.functions.lookups import lookup
from riskcard.operators.bin_search import (
    SHAPES,
    DEFAULT_BIN_RULES,
    BinRules,
    CumulativeCounts,
    find_best_merge,
    select_best_shape,
    equal_frequency_cuts,
    merge_for_trend,
    tree_cuts,
)
from riskcard.operators.buckets import assign_buckets
from riskcard.operators.frames import (
    class_counts,
    create_local_df,
    name_positions,
    stack,
)
from riskcard.operators.histograms import class_histograms
from riskcard.operators.quantiles import (
    Quantiles,
    evenly_spaced_levels,
    exact_quantiles,
    exact_quantiles_by,
)
from riskcard.spec import Feature

register_pickle_by_value(__name__)

MISSING_BIN = -1
BIN_COLUMNS = ("feature", "bin_order", "lower_bound", "upper_bound", "goods", "bads")

# A greedy tree on a weak feature is sensitive to exact cut positions, so use a high-resolution
# histogram: values that differ by 0.006% fall into different cells. The grid bounds each task's
# input regardless of row count: about 38,000 cells per order of magnitude that a feature spans.
HISTOGRAM_DENSITY = 16_384
MAX_CELL_SHARE = 0.002
# In a small group a single row exceeds MAX_CELL_SHARE, so only split cells as large as a bin.
MAX_GROUP_CELL_SHARE = 0.1

_BOUNDS_SCHEMA = "feature string, bin_order int, lower_bound double, upper_bound double"
_BINS_SCHEMA = f"{_BOUNDS_SCHEMA}, goods long, bads long"
_MERGED_BINS_SCHEMA = f"{_BINS_SCHEMA}, trend string, shape string, status string"
_SHAPE_SEARCH_SCHEMA = (
    "feature string, shape string, iv double, n_data_bins int, chosen boolean"
)


def count_bins(
    df: DataFrame,
    cuts: Mapping[str, Sequence[float]],
    label_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count goods and bads per bin of ``cuts``, including empty bins, for each non-empty group."""
    feature_names = list(cuts)
    bounds = [(name, MISSING_BIN, None, None) for name in feature_names]
    for name in feature_names:
        edges = [None, *cuts[name], None]
        bounds += [(name, i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)]

    map_entry = F.struct("bin_order", F.struct("goods", "bads"))
    counts_df = (
        stack(assign_buckets(df, cuts), feature_names, keep=[*by, label_col])
        .groupBy(
            *by, "position", F.coalesce("value", F.lit(MISSING_BIN)).alias("bin_order")
        )
        .agg(*class_counts(label_col))
        .transform(name_positions, feature_names, "feature")
        .groupBy(*by, "feature")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("counts"))
    )
    bin_counts = F.try_element_at("counts", "bin_order")
    return (
        create_local_df(df.sparkSession, bounds, _BOUNDS_SCHEMA)
        .join(counts_df, "feature", "inner" if by else "left")
        .withColumns(
            {name: F.coalesce(bin_counts[name], F.lit(0)) for name in ("goods", "bads")}
        )
        .select(*by, *BIN_COLUMNS)
    )


def quantile_bins(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    rules: BinRules = DEFAULT_BIN_RULES,
) -> DataFrame:
    """Compute equal-frequency bins from exact quantiles. Equal values always share a bin."""
    quantiles = exact_quantiles(df, columns, evenly_spaced_levels(rules.max_prebins))
    cuts = {name: _cuts_above_minimum(quantiles[name], rules) for name in columns}
    return count_bins(df, cuts, label_col)


def quantile_bins_by_regime(
    df: DataFrame,
    column: str,
    label_col: str,
    regime_col: str,
    rules: BinRules = DEFAULT_BIN_RULES,
) -> DataFrame:
    """Compute one column's ``quantile_bins`` separately for each value of a boolean regime flag."""
    quantiles = exact_quantiles_by(
        df, [column], evenly_spaced_levels(rules.max_prebins), [regime_col]
    )
    cols_by_flag = {flag: f"{column}_{flag}" for flag in (False, True)}
    cuts = {
        cols_by_flag[f]: _cuts_above_minimum(quantiles[(f,)][column], rules)
        for f in cols_by_flag
    }
    return (
        count_bins(
            df.withColumns({name: F.col(column) for name in cuts}),
            cuts,
            label_col,
            [regime_col],
        )
        .where(F.col("feature") == lookup(cols_by_flag, regime_col))
        .withColumn("feature", F.lit(column))
    )


def tree_bins(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    rules: BinRules = DEFAULT_BIN_RULES,
) -> DataFrame:
    """Fit a univariate decision tree on each column and return its leaves as bins."""

    def fit_tree(histogram: pd.DataFrame) -> pd.DataFrame:
        fine_bins = _histogram_to_bins(histogram)
        return _merge_bins_by_cuts(
            fine_bins, tree_cuts(_build_cumulative_counts(fine_bins), rules)
        )

    return (
        _build_histograms(df, columns, label_col)
        .groupBy("feature")
        .applyInPandas(fit_tree, _BINS_SCHEMA)
    )


def merge_bins(
    prebins_df: DataFrame,
    features: Sequence[Feature],
    rules: BinRules = DEFAULT_BIN_RULES,
) -> DataFrame:
    """Merge adjacent prebins to maximise Information Value under each feature's trend constraint.

    Adds the configured ``trend``, the fitted ``shape`` and the search ``status``.
    """
    trends = {feature.name: feature.trend for feature in features}

    def merge_prebins(bins: pd.DataFrame) -> pd.DataFrame:
        return _merge_feature_bins(bins.sort_values("bin_order"), trends, rules)

    return prebins_df.groupBy("feature").applyInPandas(
        merge_prebins, _MERGED_BINS_SCHEMA
    )


def supervised_bins(
    df: DataFrame,
    features: Sequence[Feature],
    label_col: str,
    rules: BinRules = DEFAULT_BIN_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit tree prebins and merge them, combining ``tree_bins`` and ``merge_bins`` in one step.

    The tree ignores the trend and the minimum final bin size, so its cuts alone may not allow a
    good merge. Equal-frequency cuts are therefore added as candidates.

    Bins are fitted separately for each ``by`` group, with no limit on the number of groups.
    """
    trends = {feature.name: feature.trend for feature in features}

    def fit_bins(histogram: pd.DataFrame) -> pd.DataFrame:
        fine_bins = _histogram_to_bins(histogram)
        counts = _build_cumulative_counts(fine_bins)
        candidate_cuts = {
            *tree_cuts(counts, rules),
            *equal_frequency_cuts(counts, rules),
        }
        merged_bins = _merge_feature_bins(
            _merge_bins_by_cuts(fine_bins, sorted(candidate_cuts)), trends, rules
        )
        return merged_bins.assign(**{key: histogram[key].iloc[0] for key in by})

    histograms_df = _build_histograms(df, list(trends), label_col, by)
    schema = StructType(
        [*df.select(*by).schema, *StructType.fromDDL(_MERGED_BINS_SCHEMA)]
    )
    return histograms_df.groupBy(*by, "feature").applyInPandas(fit_bins, schema)


def compare_shapes(
    prebins_df: DataFrame, rules: BinRules = DEFAULT_BIN_RULES
) -> DataFrame:
    """Return the best merge per feature and shape, flagging the one that trend ``auto`` selects."""

    def evaluate_shapes(bins: pd.DataFrame) -> pd.DataFrame:
        counts = _build_cumulative_counts(bins.sort_values("bin_order"))
        merges = [find_best_merge(counts, shape, rules) for shape in SHAPES]
        best_merge = select_best_shape(merges, rules)
        feature = bins["feature"].iloc[0]
        return pd.DataFrame(
            (feature, m.shape, m.iv, len(m.cuts) + 1, m is best_merge) for m in merges
        )

    return prebins_df.groupBy("feature").applyInPandas(
        evaluate_shapes, _SHAPE_SEARCH_SCHEMA
    )


def _cuts_above_minimum(quantiles: Quantiles, rules: BinRules) -> list[float]:
    return quantiles.distinct(evenly_spaced_levels(rules.max_prebins)[:-1])[1:]


def _build_histograms(
    df: DataFrame, columns: Sequence[str], label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Build a sparse histogram of good and bad counts for each feature."""
    max_share = MAX_GROUP_CELL_SHARE if by else MAX_CELL_SHARE
    cells_df = class_histograms(
        df, columns, label_col, HISTOGRAM_DENSITY, max_share, by
    )
    cells_df = name_positions(cells_df, columns, "feature")
    if by:
        return cells_df
    # Add a zero-count placeholder cell so that features with no rows still get bins.
    placeholder_df = create_local_df(
        df.sparkSession, [(c, None, None, 0, 0) for c in columns], cells_df.schema
    )
    return cells_df.union(placeholder_df)


def _histogram_to_bins(histogram: pd.DataFrame) -> pd.DataFrame:
    """Convert one feature's histogram to bins, splitting at midpoints between adjacent cells."""
    missing_cells = histogram[histogram["low"].isna()]
    data_cells = histogram.dropna(subset="low").sort_values("low")
    prev_highs = data_cells["high"].to_numpy()[:-1]
    next_lows = data_cells["low"].to_numpy()[1:]
    midpoints = prev_highs / 2 + next_lows / 2
    return _bins(
        histogram["feature"].iloc[0],
        np.where(midpoints > prev_highs, midpoints, next_lows),
        np.append(
            missing_cells["goods"].sum(), data_cells["goods"] if len(data_cells) else 0
        ),
        np.append(
            missing_cells["bads"].sum(), data_cells["bads"] if len(data_cells) else 0
        ),
    )


def _merge_bins_by_cuts(bins: pd.DataFrame, cuts: Sequence[int]) -> pd.DataFrame:
    """Merge one feature's ordered bins so that only the given cuts remain."""
    starts = [0, 1, *(cut + 1 for cut in cuts)]
    return _bins(
        bins["feature"].iloc[0],
        bins["lower_bound"].to_numpy()[starts[2:]],
        np.add.reduceat(bins["goods"].to_numpy(), starts),
        np.add.reduceat(bins["bads"].to_numpy(), starts),
    )


def _merge_feature_bins(
    bins: pd.DataFrame, trends: Mapping[str, str], rules: BinRules
) -> pd.DataFrame:
    trend = trends[bins["feature"].iloc[0]]
    best_merge = merge_for_trend(_build_cumulative_counts(bins), trend, rules)
    status = "optimal" if best_merge.feasible else "infeasible"
    return _merge_bins_by_cuts(bins, best_merge.cuts).assign(
        trend=trend, shape=best_merge.shape, status=status
    )


def _build_cumulative_counts(bins: pd.DataFrame) -> CumulativeCounts:
    goods = bins["goods"].to_numpy()
    bads = bins["bads"].to_numpy()
    return CumulativeCounts(goods[1:], bads[1:], goods[0], bads[0])


def _bins(
    feature: str, splits: np.ndarray, goods: np.ndarray, bads: np.ndarray
) -> pd.DataFrame:
    """Build one feature's bins from splits and counts. The missing-value bin's counts come first."""
    return pd.DataFrame(
        {
            "feature": feature,
            "bin_order": np.arange(MISSING_BIN, len(splits) + 1),
            "lower_bound": np.concatenate([[np.nan, np.nan], splits]),
            "upper_bound": np.concatenate([[np.nan], splits, [np.nan]]),
            "goods": goods,
            "bads": bads,
        }
    )
