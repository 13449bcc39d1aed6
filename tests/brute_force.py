"""Brute-force reference implementations of the library's calculations, in pandas and NumPy."""

import itertools
import math
from fractions import Fraction

import numpy as np
import pandas as pd

from riskcard.plans.lender import FEATURE_NAMES
from tests.support import run_sql


def table(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def load_cleaned_borrowers(data_dir: str) -> pd.DataFrame:
    """Load the valid borrowers, indexed by ID, with a date-based ``is_train`` flag."""
    df = table(
        data_dir, "SELECT *, year(observed_on) < 2022 AS is_train FROM borrowers"
    )
    df = df[df.bad.notna() & ~(df.age <= 0)].astype({"bad": int})
    late_cols = [name for name in FEATURE_NAMES if name.startswith("late_")]
    df[late_cols] = df[late_cols].mask(df[late_cols].isin([96, 98]))
    return df.set_index("borrower_id").sort_index()


def auc(probability, bad) -> float:
    """Compute AUC as the fraction of (bad, good) pairs ranked correctly, counting ties as half."""
    probability, bad = np.asarray(probability), np.asarray(bad)
    goods = probability[bad == 0]
    return np.mean(
        [np.mean(p > goods) + np.mean(p == goods) / 2 for p in probability[bad == 1]]
    )


def ks(probability, bad) -> float:
    probability = np.asarray(probability)
    bad = np.asarray(bad)
    goods = probability[bad == 0]
    bads = probability[bad == 1]
    return max(
        0.0, *(np.mean(bads >= p) - np.mean(goods >= p) for p in np.unique(bads))
    )


def fit_logistic(
    features, bad, ridge: float = 0.0, weight=1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by Newton's method and return the coefficients and standard errors, intercept first."""
    x = np.column_stack([np.ones(len(bad)), features])
    y = np.asarray(bad)
    penalty = np.diag([0.0] + [ridge] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    weight = np.asarray(weight)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        covariance = np.linalg.inv((x.T * (weight * p * (1 - p))) @ x + penalty)
        beta = beta + covariance @ (x.T @ (weight * (y - p)) - penalty @ beta)
    return beta, np.sqrt(np.diag(covariance))


def p_values(beta: np.ndarray, std_errors: np.ndarray) -> np.ndarray:
    return np.array([math.erfc(abs(z) / math.sqrt(2)) for z in beta / std_errors])


def gini_impurity(goods, bads):
    """Return the Gini impurity weighted by row count."""
    return 2 * goods * bads / np.maximum(goods + bads, 1)


def exact_tree_gain(values, bad, min_rows: int, max_leaves: int = 20) -> float:
    """Return the total impurity reduction of a best-first tree grown on the unbinned values."""
    order = np.argsort(values)
    leaves = [(np.asarray(values)[order], np.asarray(bad)[order])]
    total_gain = 0.0
    while len(leaves) < max_leaves:
        candidates = [(0.0, -1, 0)]
        for index, (x, y) in enumerate(leaves):
            left_size = np.arange(1, len(x))
            left_bads = np.cumsum(y)[:-1]
            right_size = len(x) - left_size
            right_bads = y.sum() - left_bads
            child_impurity = gini_impurity(
                left_size - left_bads, left_bads
            ) + gini_impurity(right_size - right_bads, right_bads)
            gains = gini_impurity(len(y) - y.sum(), y.sum()) - child_impurity
            valid_cuts = np.flatnonzero(
                (x[1:] > x[:-1]) & (np.minimum(left_size, right_size) >= min_rows)
            )
            if len(valid_cuts):
                candidates.append(
                    (
                        gains[valid_cuts].max(),
                        index,
                        valid_cuts[gains[valid_cuts].argmax()] + 1,
                    )
                )
        best_gain, index, cut = max(candidates)
        if best_gain <= 1e-12:
            break
        x, y = leaves.pop(index)
        leaves += [(x[:cut], y[:cut]), (x[cut:], y[cut:])]
        total_gain += best_gain
    return total_gain


def matches_trend(rates, trend: str) -> bool:
    signs = "".join(
        "+" if b > a else "-" if b < a else "=" for a, b in itertools.pairwise(rates)
    )
    first_sign, second_sign = {
        "ascending": "++",
        "descending": "--",
        "peak": "+-",
        "valley": "-+",
    }[trend]
    return not signs.lstrip(first_sign).lstrip(second_sign)


def find_best_cuts(
    goods, bads, missing_counts: tuple[int, int], trend: str
) -> tuple[tuple[int, ...], float]:
    """Return the best valid subset of cuts and its Information Value, by exhaustive search."""
    total_goods = sum(goods) + missing_counts[0]
    total_bads = sum(bads) + missing_counts[1]

    def iv(bins) -> float:
        shares = [
            (g / total_goods, b / total_bads)
            for g, b in [*bins, missing_counts]
            if g and b
        ]
        return math.fsum((g - b) * math.log(g / b) for g, b in shares)

    def iter_valid_binnings(start: int, bins: list, cuts: tuple):
        if start == len(goods):
            yield -round(iv(bins), 12), len(cuts), cuts[:-1], iv(bins)
        for end in range(start + 1, len(goods) + 1):
            g, b = sum(goods[start:end]), sum(bads[start:end])
            if g and b and 20 * (g + b) >= total_goods + total_bads:
                extended_bins = [*bins, (g, b)]
                if matches_trend([Fraction(b, g) for g, b in extended_bins], trend):
                    yield from iter_valid_binnings(end, extended_bins, (*cuts, end))

    return min(
        iter_valid_binnings(0, [], ()), default=((), iv([(sum(goods), sum(bads))]))
    )[-2:]


def is_near_quantile(
    estimate: float | None, values: pd.Series, quantile: float, relative_error: float
) -> bool:
    """Check that an estimate is within the relative rank error, or is None for empty input."""
    if values.empty:
        return estimate is None
    too_high = (values < estimate).sum() > (quantile + relative_error) * len(values) + 1
    too_low = (values <= estimate).sum() < (quantile - relative_error) * len(values) - 1
    return not too_high and not too_low
