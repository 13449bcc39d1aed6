"""Cut point search on a single feature's histogram. These functions run inside Spark tasks.

They operate on good and bad counts in a bounded number of cells, never on rows. A cut is an index:
cut ``i`` separates cell ``i - 1`` from cell ``i``.
"""

import heapq
import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from riskcard.cluster import register_pickle_by_value

register_pickle_by_value(__name__)

# Direction of the bad rate in each monotonic segment of a shape, in order. Segments may be empty.
SHAPES = {"ascending": (1,), "descending": (-1,), "peak": (1, -1), "valley": (-1, 1)}

# Information Values are summed as integer multiples of this unit, so that equal sums tie exactly.
_IV_UNIT = 2.0**-120


@dataclass(frozen=True)
class BinRules:
    """Binning constraints. Shares are fractions of all rows, including missing values.

    Attributes:
        max_prebins: Maximum number of tree leaves, and the number of equal-frequency bins.
        min_prebin_share: Minimum share of rows in a tree leaf.
        min_bin_share: Minimum share of rows in a final bin; the missing-value bin is exempt.
        turning_premium: Relative Information Value gain that a peak or valley must exceed to be
            chosen for an ``auto`` trend, since monotonic bins are easier to justify.
    """

    max_prebins: int = 20
    min_prebin_share: Fraction = Fraction("0.03")
    min_bin_share: Fraction = Fraction("0.05")
    turning_premium: float = 0.05


DEFAULT_BIN_RULES = BinRules()


class CumulativeCounts:
    """Cumulative good and bad counts over a feature's cells, and totals including missing values."""

    def __init__(self, goods, bads, missing_goods=0, missing_bads=0):
        self.goods = np.concatenate([[0], np.cumsum(goods, dtype=np.int64)])
        self.bads = np.concatenate([[0], np.cumsum(bads, dtype=np.int64)])
        self.rows = self.goods + self.bads
        self.cells = len(goods)
        self.all_goods = int(self.goods[-1] + missing_goods)
        self.all_bads = int(self.bads[-1] + missing_bads)
        self.missing_iv = self.information_value(int(missing_goods), int(missing_bads))

    def between(self, start: int, end: int) -> tuple[int, int]:
        """Return the good and bad counts between two cuts."""
        return int(self.goods[end] - self.goods[start]), int(
            self.bads[end] - self.bads[start]
        )

    def rows_for(self, share: Fraction) -> int:
        """Return the minimum row count needed to reach ``share`` of all rows."""
        return max(1, math.ceil((self.all_goods + self.all_bads) * share))

    def information_value(self, goods: int, bads: int) -> float:
        if not goods or not bads:
            return 0.0
        good_share = goods / self.all_goods
        bad_share = bads / self.all_bads
        return (good_share - bad_share) * math.log(good_share / bad_share)


class MergeResult(NamedTuple):
    """The optimal cuts for a shape. If infeasible under the constraints, ``cuts`` is empty."""

    shape: str
    cuts: tuple[int, ...]
    iv: float
    feasible: bool


def tree_cuts(counts: CumulativeCounts, rules: BinRules) -> list[int]:
    """Return the cuts of a decision tree grown best-first by Gini gain."""
    min_rows = counts.rows_for(rules.min_prebin_share)
    candidates, cuts = [], []
    leaves = [(0, counts.cells)]
    while len(cuts) + 1 < rules.max_prebins:
        for start, end in leaves:
            gain, cut = _best_split(counts, start, end, min_rows)
            if gain > 0:
                heapq.heappush(candidates, (-gain, cut, start, end))
        if not candidates:
            break
        _, cut, start, end = heapq.heappop(candidates)
        cuts.append(cut)
        leaves = [(start, cut), (cut, end)]
    return sorted(cuts)


def equal_frequency_cuts(counts: CumulativeCounts, rules: BinRules) -> list[int]:
    """Return equal-frequency cuts, rounded towards the median to avoid undersized outer bins."""
    steps = np.arange(1, rules.max_prebins)
    targets = counts.rows[-1] * steps / rules.max_prebins
    at_or_above = np.searchsorted(counts.rows, targets, side="left")
    at_or_below = np.searchsorted(counts.rows, targets, side="right") - 1
    cuts = np.where(2 * steps < rules.max_prebins, at_or_above, at_or_below)
    return [cut for cut in np.unique(cuts).tolist() if 0 < cut < counts.cells]


def find_best_merge(
    counts: CumulativeCounts, shape: str, rules: BinRules
) -> MergeResult:
    """Find the cuts that maximise Information Value with bad rates strictly following ``shape``.

    Every bin must contain both classes and meet the minimum size. Ties are broken by fewer cuts,
    then by lower cuts.

    Information Value is additive over bins and the trend only constrains adjacent bins, so dynamic
    programming finds the exact optimum. It keeps the best partial solution for each combination of
    last bin and monotonic segment.
    """
    directions = SHAPES[shape]
    min_rows = counts.rows_for(rules.min_bin_share)
    states_by_end = defaultdict(list)
    for end in range(1, counts.cells + 1):
        for start in range(end):
            goods, bads = counts.between(start, end)
            if not goods or not bads or goods + bads < min_rows:
                continue
            paths_by_segment = defaultdict(
                list, {0: [(0, 0, ())]} if start == 0 else {}
            )
            for (neg_iv, n_cuts, cuts), segment, prev_goods, prev_bads in states_by_end[
                start
            ]:
                change = bads * prev_goods - prev_bads * goods
                for next_segment in range(segment, len(directions)):
                    if change * directions[next_segment] > 0:
                        paths_by_segment[next_segment].append(
                            (neg_iv, n_cuts + 1, (*cuts, start))
                        )
            # Reduce by the GCD before rounding, so that the IVs of bins with equal odds sum to
            # exactly the IV of the merged bin.
            k = math.gcd(goods, bads)
            bin_iv = k * round(
                counts.information_value(goods // k, bads // k) / _IV_UNIT
            )
            for segment, paths in paths_by_segment.items():
                neg_iv, n_cuts, cuts = min(paths)
                states_by_end[end].append(
                    ((neg_iv - bin_iv, n_cuts, cuts), segment, goods, bads)
                )
    if not states_by_end[counts.cells]:
        single_bin_iv = counts.information_value(*counts.between(0, counts.cells))
        return MergeResult(shape, (), single_bin_iv + counts.missing_iv, False)
    (neg_iv, _, cuts), *_ = min(states_by_end[counts.cells])
    return MergeResult(shape, cuts, -neg_iv * _IV_UNIT + counts.missing_iv, True)


def select_best_shape(merges: list[MergeResult], rules: BinRules) -> MergeResult:
    """Return the best monotonic merge, unless a peak or valley beats it by ``turning_premium``."""
    best_monotonic = max(
        (m for m in merges if len(SHAPES[m.shape]) == 1), key=lambda m: m.iv
    )
    best_overall = max(merges, key=lambda m: m.iv)
    return (
        best_overall
        if best_overall.iv > best_monotonic.iv * (1 + rules.turning_premium)
        else best_monotonic
    )


def merge_for_trend(
    counts: CumulativeCounts, trend: str, rules: BinRules
) -> MergeResult:
    """Return the best merge for ``trend``, selecting the shape automatically if it is ``auto``."""
    if trend in SHAPES:
        return find_best_merge(counts, trend, rules)
    return select_best_shape(
        [find_best_merge(counts, shape, rules) for shape in SHAPES], rules
    )


def _best_split(
    counts: CumulativeCounts, start: int, end: int, min_rows: int
) -> tuple[float, int]:
    """Return the largest decrease in row-weighted Gini impurity within a leaf, and its cut."""
    first = np.searchsorted(counts.rows, counts.rows[start] + min_rows, side="left")
    last = np.searchsorted(counts.rows, counts.rows[end] - min_rows, side="right")
    if first >= last:
        return 0.0, start
    cum_rows = counts.rows[first:last].astype(float)
    cum_bads = counts.bads[first:last]
    n_left = cum_rows - counts.rows[start]
    n_right = counts.rows[end] - cum_rows
    bad_rate_diff = (cum_bads - counts.bads[start]) / n_left - (
        counts.bads[end] - cum_bads
    ) / n_right
    gains = 2 * n_left * n_right / (n_left + n_right) * bad_rate_diff**2
    return float(gains.max()), int(first + gains.argmax())
