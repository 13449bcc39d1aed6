"""Counterfactual explanations: the fewest bin moves that would raise a score to the cutoff.

Scores are additive over features, so dynamic programming finds the best score for each move budget
without enumerating combinations. The search is vectorized over each batch's distinct bin patterns.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import register_pickle_by_value
from riskcard.functions.lookups import step_function
from riskcard.scorecard import Scorecard

register_pickle_by_value(__name__)

UNREACHABLE = "none"

# Log-odds terms are rounded to integer multiples of this unit so that equal sums tie exactly.
_LOG_ODDS_UNIT = 1e-12
_PATTERNS_PER_PASS = 2048


def find_counterfactuals(
    scored_df: DataFrame,
    scorecard: Scorecard,
    cutoff: float,
    fixed_features: Collection[str] = (),
) -> DataFrame:
    """Return cleaned, scored rows below the cutoff, with ``n_moves``, ``new_score`` and ``moves``.

    A move shifts a selected feature to an adjacent bin, even a riskier one, but never above its
    cap. Missing values and ``fixed_features`` do not move. Ties between shortest paths are broken
    by highest score, then by lowest bins in feature order. ``moves`` is formatted like
    ``utilization:7>5,late_90:1>0``; if the cutoff is unreachable, it is ``none`` and the other two
    columns are null. No shuffle is needed, so streaming DataFrames are supported.
    """
    names = scorecard.selected_names
    terms = []
    bin_exprs = []
    for name in names:
        splits = scorecard.reachable_splits(name)
        binner = scorecard.binners[name]
        woes = [*binner.woes[: len(splits) + 1], binner.missing_woe]
        terms.append(scorecard.coefficients[name] * np.array(woes))
        bin_exprs.append(
            step_function(name, splits, range(len(splits) + 1), len(splits) + 1)
        )
    is_fixed = [name in fixed_features for name in names]
    search = _CounterfactualSearch(
        terms,
        is_fixed,
        scorecard.intercept,
        scorecard.scaling.offset,
        scorecard.scaling.factor,
        cutoff,
    )

    @F.arrow_udf("n_moves int, new_score double, bins array<int>")
    def find_paths(batch: pa.Array) -> pa.Array:
        current_bins = batch.flatten().to_numpy().reshape(len(batch), len(terms))
        patterns, inverse_idx = np.unique(current_bins, axis=0, return_inverse=True)
        chunks = np.array_split(patterns, 1 + len(patterns) // _PATTERNS_PER_PASS)
        results = zip(*map(search.shortest_paths, chunks), strict=True)
        n_moves, scores, final_bins = (
            np.concatenate(parts)[inverse_idx] for parts in results
        )
        final_bins = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(terms), final_bins.ravel()
        )
        fields = ["n_moves", "new_score", "bins"]
        return pa.StructArray.from_arrays(
            [n_moves, scores, final_bins], fields, mask=pa.array(n_moves < 0)
        )

    changes = []
    for i, name in enumerate(names):
        old_bin = F.get("_bins", i)
        new_bin = F.get("_path.bins", i)
        changes.append(
            F.when(
                old_bin != new_bin,
                F.format_string("%s:%d>%d", F.lit(name), old_bin, new_bin),
            )
        )
    moves = F.when(F.isnull("_path"), UNREACHABLE).otherwise(F.concat_ws(",", *changes))
    return (
        scored_df.where(F.col("score") < cutoff)
        .withColumn("_bins", F.array(*bin_exprs).cast("array<int>"))
        .withColumn("_path", find_paths("_bins"))
        .select(
            *scored_df.columns, "_path.n_moves", "_path.new_score", moves.alias("moves")
        )
    )


@dataclass(frozen=True)
class _CounterfactualSearch:
    """Dynamic programming search for the fewest bin moves that reach the cutoff.

    ``terms`` holds each feature's log-odds contribution per bin, with the missing-value bin last.
    """

    terms: Sequence[np.ndarray]
    is_fixed: Sequence[bool]
    intercept: float
    offset: float
    factor: float
    cutoff: float

    def shortest_paths(
        self, current_bins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's move count (-1 if unreachable), new score and final bins."""
        max_moves = sum(len(bin_terms) - 2 for bin_terms in self.terms)
        choices = self._best_bins(current_bins, max_moves)
        n_moves = np.full(len(current_bins), -1, np.int32)
        scores = np.zeros(len(current_bins))
        final_bins = current_bins.copy()
        pending = np.arange(len(current_bins))
        for budget in range(max_moves + 1):
            remaining = np.full(len(pending), budget)
            log_odds = np.full(len(pending), self.intercept)
            for i, (bin_terms, choice) in enumerate(
                zip(self.terms, choices, strict=True)
            ):
                final_bins[pending, i] = chosen_bins = choice[pending, remaining]
                remaining -= np.abs(chosen_bins - current_bins[pending, i])
                log_odds += bin_terms[chosen_bins]
            scores[pending] = self.offset - self.factor * log_odds
            meets_cutoff = scores[pending] >= self.cutoff
            n_moves[pending[meets_cutoff]] = budget
            pending = pending[~meets_cutoff]
        return n_moves, scores, final_bins

    def _best_bins(self, current_bins: np.ndarray, max_moves: int) -> list[np.ndarray]:
        """Return each feature's optimal bin by row and move budget for it and later features."""
        budgets, choices = np.arange(max_moves + 1), []
        min_risk = np.zeros((len(current_bins), len(budgets)))
        for bin_terms, is_fixed, start_bins in reversed(
            [*zip(self.terms, self.is_fixed, current_bins.T, strict=True)]
        ):
            missing_bin, risks = len(bin_terms) - 1, []
            for target_bin, term in enumerate(np.rint(bin_terms / _LOG_ODDS_UNIT)):
                can_move = (
                    (start_bins != missing_bin)
                    & (target_bin != missing_bin)
                    & (not is_fixed)
                )
                remaining = budgets - np.abs(target_bin - start_bins)[:, None]
                is_feasible = (remaining >= 0) & (
                    can_move | (start_bins == target_bin)
                )[:, None]
                suffix_risk = np.take_along_axis(
                    min_risk, np.maximum(remaining, 0), axis=1
                )
                risks.append(np.where(is_feasible, term + suffix_risk, np.inf))
            choices.insert(0, np.argmin(risks, axis=0))
            min_risk = np.min(risks, axis=0)
        return choices
