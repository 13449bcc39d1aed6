"""Join-based bin lookup and scoring for tables that hold any number of scorecards.

``points.score_by_points`` compiles a few cards into one expression. This module collects nothing to
the driver: values are matched to bins with an interval join, so the query plan does not grow with
the number of cards.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskcard.functions.lookups import lookup
from riskcard.functions.risk import score_to_pd, risk_band
from riskcard.operators.frames import stack
from riskcard.operators.joins import interval_join
from riskcard.scorecard import STANDARD_SCALING, Scaling

CARD_NAME_COL = "card_name"


def score_by_card_table(
    cleaned_df: DataFrame,
    validated_cards_df: DataFrame,
    features: Sequence[str],
    key_cols: Sequence[str],
    scaling: Scaling = STANDARD_SCALING,
) -> DataFrame:
    """Compute ``score``, ``pd`` and ``risk_band`` for cards that pass ``validate_points_cards``.

    If the input has a ``card_name`` column, each row is scored by that card, if it exists.
    Otherwise each row is scored by every card. ``key_cols`` must uniquely identify a row within a
    card. Points are summed in feature order, so rows in the same bins get bit-identical scores.
    """
    points_df = look_up_bins(
        cleaned_df,
        _build_scoring_bins(validated_cards_df, scaling),
        features,
        key_cols,
        "points",
    )
    total_points = sum(F.coalesce(name, F.lit(0.0)) for name in features)
    return points_df.select(
        CARD_NAME_COL, *key_cols, total_points.alias("score")
    ).withColumns(
        {"pd": score_to_pd(F.col("score"), scaling), "risk_band": risk_band()}
    )


def look_up_bins(
    df: DataFrame,
    bins_df: DataFrame,
    features: Sequence[str],
    key_cols: Sequence[str],
    measure_col: str,
) -> DataFrame:
    """Replace each feature with its bin's ``measure_col`` per row and card, or null if unmatched.

    ``bins_df`` must have ``card_name``, ``feature``, ``is_missing`` and the bound columns that
    ``interval_join`` expects. A broadcast join keeps a row's unpivoted values adjacent, so map-side
    aggregation recombines them before the shuffle.
    """
    card_key = [CARD_NAME_COL] if CARD_NAME_COL in df.columns else []
    values_df = stack(df, features, [*card_key, *key_cols]).withColumns(
        {"is_missing": F.isnull("value"), "value": F.coalesce("value", F.lit(0.0))}
    )
    bound_cols = [
        name
        for name in bins_df.columns
        if name.endswith(("_bound", "_lower", "_upper"))
    ]
    position = lookup({name: index for index, name in enumerate(features)}, "feature")
    intervals_df = bins_df.select(
        CARD_NAME_COL,
        position.alias("position"),
        "is_missing",
        *bound_cols,
        measure_col
    )
    pivot_exprs = [
        F.max(F.when(F.col("position") == index, F.col(measure_col))).alias(name)
        for index, name in enumerate(features)
    ]
    matched_df = interval_join(
        values_df, intervals_df, [*card_key, "position", "is_missing"], "value"
    )
    return matched_df.groupBy(*key_cols, CARD_NAME_COL).agg(*pivot_exprs)


def _build_scoring_bins(validated_cards_df: DataFrame, scaling: Scaling) -> DataFrame:
    """Return the valid cards' intervals, adjusted so raw values are binned as if capped.

    Each feature also gets exactly one missing-value bin, with neutral points if the card has none.
    """
    card_window = Window.partitionBy(CARD_NAME_COL)
    feature_window = Window.partitionBy(CARD_NAME_COL, "feature")
    points, cap, lower, upper = map(F.col, ("points", "cap", "lower", "upper"))
    valid_df = validated_cards_df.withColumns(
        {
            "n_faults": F.count("reason").over(card_window),
            "is_first": F.col("bin_order") == F.min("bin_order").over(feature_window),
            "cap": F.coalesce(
                F.min_by("upper_cap", "bin_order").over(feature_window), F.lit(math.inf)
            ),
            "missing_points": F.max(F.when(F.col("is_missing"), points)).over(
                feature_window
            ),
        }
    ).where(F.col("n_faults") == 0)

    is_reachable = (lower < cap) | ((lower == cap) & F.col("includes_lower"))
    ends_below_cap = (upper < cap) | ((upper == cap) & ~F.col("includes_upper"))
    intervals_df = valid_df.where(F.col("covering") & is_reachable).select(
        CARD_NAME_COL,
        "feature",
        "is_missing",
        "points",
        lower.alias("lower_bound"),
        F.when(ends_below_cap, upper).alias("upper_bound"),
        "includes_lower",
        "includes_upper",
    )
    neutral_points = points + scaling.factor * F.col("coefficient") * F.col("woe")
    missing_bins_df = valid_df.where("is_first").select(
        CARD_NAME_COL,
        "feature",
        F.lit(True).alias("is_missing"),
        F.coalesce("missing_points", neutral_points).alias("points"),
    )
    return intervals_df.unionByName(missing_bins_df, allowMissingColumns=True)
