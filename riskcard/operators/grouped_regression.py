"""Distributed backward elimination for any number of groups, with no model held on the driver.

Each group's distinct feature patterns are split into chunks of bounded size. A Newton step needs
only sums over the chunks, so all multi-chunk groups advance together, with one Spark job per step.
A single-chunk group runs the same steps locally within one task.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import broadcast_if_small, checkpoint, register_pickle_by_value
from riskcard.operators.frames import CLASS_COUNT_COLUMNS, class_counts
from riskcard.operators.joins import salted_join
from riskcard.operators.regression import INTERCEPT, MAX_ITERATIONS, MAX_P_VALUE

register_pickle_by_value(__name__)

PATTERNS_PER_TASK = 50_000
DECISION_KEPT = "kept"

_DECISIONS_SCHEMA = (
    "feature string, decision string, step int, coefficient double, p_value double"
)
# Newton's method converges quadratically: the remaining error is about the square of the step.
_STEP_TOLERANCE = 1e-7
# An unexplained fraction of a column's sum of squares this small is floating-point noise.
_COLLINEARITY_TOLERANCE = 1e-11
# A standard error this large, scaled to a single row, indicates a flat likelihood.
_UNIDENTIFIED_THRESHOLD = 1e6


def backward_eliminate_by_group(
    encoded_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    group_col: str,
    min_iv: float | None = None,
    patterns_per_task: int = PATTERNS_PER_TASK,
) -> DataFrame:
    """Apply the rules of ``selection.backward_eliminate`` to each group of a string column.

    Features must be WoE-encoded, and every group must contain both classes. Output rows have
    ``feature``, ``decision``, ``step``, ``coefficient`` and ``p_value``, with the intercept listed
    as a kept feature. Fitting never fails for a group: features that jointly separate the classes
    are removed one at a time, and if none remain, the intercept-only model gives the group's bad
    rate.
    """
    chunks = checkpoint(
        _chunk_patterns(encoded_df, features, label_col, group_col, patterns_per_task)
    )
    initial_state = _EliminationState([INTERCEPT, *features], min_iv).dumps()
    is_single_chunk = F.col("n_chunks") == 1
    state_schema = "group string, n_chunks long, search string"
    finished_df = chunks.where(is_single_chunk).mapInPandas(
        partial(_solve_chunks, initial_state), state_schema
    )

    multi_chunk_df = chunks.where(~is_single_chunk)
    running_df = checkpoint(
        multi_chunk_df.select(
            "group", "n_chunks", F.lit(initial_state).alias("search")
        ).distinct()
    )
    is_done = F.get_json_object("search", "$.done") == "true"
    chunk_ids = F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
    while not running_df.isEmpty():
        chunk_states_df = broadcast_if_small(running_df.withColumn("chunk", chunk_ids))
        updated_df = checkpoint(
            multi_chunk_df.join(chunk_states_df, ["group", "n_chunks", "chunk"])
            .mapInPandas(
                _compute_partial_sums, f"{state_schema}, chunk long, sums array<double>"
            )
            .groupBy("group")
            .applyInPandas(_advance_elimination, state_schema)
        )
        finished_df = finished_df.union(updated_df.where(is_done))
        running_df = updated_df.where(~is_done)
    decisions_df = finished_df.mapInPandas(
        _extract_decisions, f"group string, {_DECISIONS_SCHEMA}"
    )
    return checkpoint(decisions_df.withColumnRenamed("group", group_col))


@dataclass
class _EliminationState:
    """Backward elimination state for one group. Term 0 is the intercept."""

    terms: list[str]
    min_iv: float | None
    active: list[int] = field(default_factory=list)
    accepted: list[float] = field(default_factory=list)
    trial: list[float] = field(default_factory=list)
    loss: float | None = None
    n_steps: int = 0
    decisions: list[tuple] = field(default_factory=list)
    done: bool = False

    def dumps(self) -> str:
        return json.dumps(vars(self))

    def sums(self, patterns: np.ndarray) -> np.ndarray:
        """Return the loss, per-class term totals, gradient and Hessian at ``trial``, flattened."""
        matrix = patterns.reshape(-1, len(self.terms) + len(CLASS_COUNT_COLUMNS))
        design = matrix[:, :-2]
        goods = matrix[:, -2]
        bads = matrix[:, -1]
        log_odds = design @ (self.trial or np.zeros(len(self.terms)))
        good_loss = np.logaddexp(0, log_odds)
        bad_loss = np.logaddexp(0, -log_odds)
        residuals = goods * np.exp(-bad_loss) - bads * np.exp(-good_loss)
        hessian = (design.T * ((goods + bads) * np.exp(-good_loss - bad_loss))) @ design
        term_sums = np.vstack(
            [goods @ design, bads @ design, residuals @ design, hessian]
        )
        return np.append(goods @ good_loss + bads @ bad_loss, term_sums)

    def advance(self, sums: np.ndarray) -> None:
        """Use the whole group's ``sums`` to update the coefficients, remove a feature or finish."""
        loss = sums[0]
        term_sums = sums[1:].reshape(-1, len(self.terms))
        (goods, bads, gradient), hessian = term_sums[:3], term_sums[3:]
        if not self.active:
            self._screen(goods / goods[0] - bads / bads[0], hessian)
        if (
            self.loss is not None
            and loss > self.loss
            and not math.isclose(loss, self.loss)
        ):
            self.trial = np.mean([self.accepted, self.trial], axis=0).tolist()
            return

        eigenvalues, eigenvectors = np.linalg.eigh(
            hessian[np.ix_(self.active, self.active)]
        )
        covariance = (eigenvectors / np.maximum(eigenvalues, 1e-100)) @ eigenvectors.T
        step, std_errors = np.zeros((2, len(self.terms)))
        step[self.active] = -covariance @ gradient[self.active]
        std_errors[self.active] = np.sqrt(np.diag(covariance))
        self.accepted, self.trial = self.trial, (self.trial + step).tolist()
        self.loss, self.n_steps = float(loss), self.n_steps + 1
        is_unidentified = (
            std_errors.max() * math.sqrt(goods[0] + bads[0]) > _UNIDENTIFIED_THRESHOLD
        )
        if is_unidentified or self.n_steps > MAX_ITERATIONS:
            self._remove(max(self.active[1:], key=std_errors.__getitem__), "separating")
            self.trial = [0.0] * len(self.terms)
        elif np.abs(step).max() < _STEP_TOLERANCE:
            self._judge(std_errors)

    def _screen(self, ivs: np.ndarray, gram: np.ndarray) -> None:
        """Remove low-IV, constant and collinear features before fitting.

        The first iteration's Hessian weights all rows equally, so it serves as the Gram matrix.
        """

        def is_collinear(term: int, others: list[int]) -> bool:
            slopes = np.linalg.lstsq(gram[np.ix_(others, others)], gram[term, others])[
                0
            ]
            return gram[term, others] @ slopes >= gram[term, term] * (
                1 - _COLLINEARITY_TOLERANCE
            )

        self.active, self.trial = list(range(len(self.terms))), [0.0] * len(self.terms)
        removal_rules = {
            "low iv": lambda term: self.min_iv is not None and ivs[term] < self.min_iv,
            "constant": lambda term: is_collinear(term, [0]),
            "collinear": lambda term: is_collinear(
                term, self.active[: self.active.index(term)]
            ),
        }
        for reason, predicate in removal_rules.items():
            for term in filter(predicate, self.active[1:]):
                self._remove(term, reason)

    def _judge(self, std_errors: np.ndarray) -> None:
        coefs, feature_terms = self.trial, self.active[1:]
        p_values = {
            t: math.erfc(abs(coefs[t] / std_errors[t]) / math.sqrt(2))
            for t in self.active
        }
        if any(p_values[term] > MAX_P_VALUE for term in feature_terms):
            worst = max(feature_terms, key=p_values.get)
            self._remove(worst, "not significant", coefs[worst], p_values[worst])
        elif any(coefs[term] >= 0 for term in feature_terms):
            worst = max(feature_terms, key=coefs.__getitem__)
            self._remove(worst, "wrong sign", coefs[worst], p_values[worst])
        else:
            self.decisions += [
                (self.terms[t], DECISION_KEPT, None, coefs[t], p_values[t])
                for t in self.active
            ]
            self.done = True

    def _remove(
        self,
        term: int,
        reason: str,
        coefficient: float | None = None,
        p_value: float | None = None,
    ) -> None:
        step = len(self.decisions) + 1
        self.decisions.append((self.terms[term], reason, step, coefficient, p_value))
        self.active.remove(term)
        self.trial[term], self.loss, self.n_steps = 0.0, None, 0


def _chunk_patterns(
    encoded_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    group_col: str,
    patterns_per_task: int,
) -> DataFrame:
    """Return one row per chunk, with ``patterns`` sorted and flattened for reproducible fits."""
    pattern = F.array(F.lit(1.0), *features, *CLASS_COUNT_COLUMNS).alias("pattern")
    counts_df = encoded_df.groupBy(group_col, *features).agg(*class_counts(label_col))
    patterns_df = checkpoint(counts_df.select(F.col(group_col).alias("group"), pattern))
    chunk_counts_df = patterns_df.groupBy("group").agg(
        F.ceil(F.count("*") / patterns_per_task).alias("n_chunks")
    )
    return (
        salted_join(patterns_df, chunk_counts_df, ["group"])
        .groupBy(
            "group",
            "n_chunks",
            F.pmod(F.xxhash64("pattern"), "n_chunks").alias("chunk"),
        )
        .agg(F.flatten(F.sort_array(F.collect_list("pattern"))).alias("patterns"))
    )


def _solve_chunks(
    start: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    def run_elimination(patterns: np.ndarray) -> str:
        state = _EliminationState(**json.loads(start))
        while not state.done:
            state.advance(state.sums(patterns))
        return state.dumps()

    for chunks in batches:
        yield chunks[["group", "n_chunks"]].assign(
            search=chunks["patterns"].map(run_elimination)
        )


def _compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for chunks in batches:
        inputs = zip(chunks["search"], chunks.pop("patterns"), strict=True)
        yield chunks.assign(
            sums=[
                _EliminationState(**json.loads(state_json)).sums(patterns)
                for state_json, patterns in inputs
            ]
        )


def _advance_elimination(chunks: pd.DataFrame) -> pd.DataFrame:
    state = _EliminationState(**json.loads(chunks["search"].iloc[0]))
    state.advance(np.sum(chunks.sort_values("chunk")["sums"].tolist(), axis=0))
    return chunks[["group", "n_chunks"]].head(1).assign(search=state.dumps())


def _extract_decisions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for states in batches:
        yield pd.DataFrame(
            (group, *decision)
            for group, state_json in zip(states["group"], states["search"], strict=True)
            for decision in json.loads(state_json)["decisions"]
        )
