"""Test counterfactual paths to approval against brute-force enumeration of bin combinations."""

import bisect
import math
from functools import reduce

import numpy as np
import pytest

from riskcard import Binner, Feature, Scaling, Scorecard, score
from riskcard.operators.counterfactuals import find_counterfactuals
from riskcard.operators.frames import create_local_df
from riskcard.plans import explanation
from riskcard.plans.lender import LenderTables


def brute_force_counterfactual(row, scorecard: Scorecard) -> tuple:
    current_bins, candidate_bins, terms = [], [], []
    for name in scorecard.selected_names:
        binner = scorecard.binners[name]
        splits = scorecard.reachable_splits(name)
        is_missing = row[name] is None
        current_bins.append(-1 if is_missing else bisect.bisect(splits, row[name]))
        candidate_bins.append(
            np.array(
                current_bins[-1:]
                if is_missing or name == "age"
                else range(len(splits) + 1)
            )
        )
        terms.append(
            scorecard.coefficients[name]
            * np.append(binner.woes, binner.missing_woe)[candidate_bins[-1]]
        )
    scores = scorecard.scaling.offset - scorecard.scaling.factor * reduce(
        np.add.outer, terms, scorecard.intercept
    )
    costs = reduce(
        np.add.outer,
        [abs(bins - current) for bins, current in zip(candidate_bins, current_bins)],
    )
    if scores.max() < 560:
        return None, None, "none"
    min_cost_scores = np.where(costs == costs[scores >= 560].min(), scores.round(9), 0)
    best_index = np.unravel_index(min_cost_scores.argmax(), min_cost_scores.shape)
    transitions = zip(
        scorecard.selected_names,
        current_bins,
        [bins[i] for bins, i in zip(candidate_bins, best_index)],
    )
    return (
        costs[best_index],
        scores[best_index],
        ",".join(f"{n}:{old}>{new}" for n, old, new in transitions if old != new),
    )


@pytest.mark.parametrize("tables", ["tiny", "awkward"])
def test_paths_match_brute_force_for_all_declined_applicants(spark, request, tables):
    tables = request.getfixturevalue(tables)
    lender = LenderTables(spark, tables)
    scorecard = lender.described_scorecard()
    declined = score(lender.applications(), scorecard).where("score < 560").collect()
    paths = {
        row.application_id: row
        for row in explanation.paths_to_approval(spark, tables).collect()
    }
    assert len(paths) == len(declined) > 50
    for row in declined:
        assert paths[row.application_id][1:] == pytest.approx(
            (row.score, *brute_force_counterfactual(row, scorecard))
        )


def test_handles_non_monotonic_bins_caps_ties_and_unreachable_cutoff(spark):
    def make_binner(*woes: float) -> Binner:
        return Binner((1.0, 2.0, 3.0), woes, (1,) * 4, (1,) * 4)

    scorecard = Scorecard(
        features=(Feature("a"), Feature("b")),
        caps={"b": 2.5},
        binners={"a": make_binner(3, -9, 0, 1), "b": make_binner(1, 0, 1, 9)},
        coefficients={"a": -1.0, "b": -1.0},
        intercept=0.0,
        scaling=Scaling(base_score=0, base_odds=1, pdo=math.log(2)),
    )
    expected = {
        (2, 1): (
            2,
            3.0,
            "a:2>0",
        ),  # Crossing a worse bin scores higher than two one-bin moves
        (3, 1): (
            1,
            2.0,
            "b:1>0",
        ),  # Meets the cutoff exactly; the tie goes to the lower bin
        (None, 2.5): (
            None,
            None,
            "none",
        ),  # The best bin is above the cap, so it is unreachable
        (1, None): (1, 3.0, "a:1>0"),
    }
    scored_df = score(
        create_local_df(spark, [*expected, (0, 0)], "a double, b double"), scorecard
    )
    paths_df = find_counterfactuals(scored_df, scorecard, cutoff=2.0)
    assert {(row.a, row.b): row[-3:] for row in paths_df.collect()} == expected
    plan = paths_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "BatchEval" not in plan
    )
    assert (
        find_counterfactuals(scored_df.limit(0), scorecard, cutoff=2.0).collect() == []
    )
