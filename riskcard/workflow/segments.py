"""Fit one scorecard per segment, sharing a few scans across any number of segments.

Caps, bins, coefficients and points stay in DataFrames keyed by ``card_name``. Segments may be
heavily skewed: one may hold most of the rows, while thousands hold a few hundred each.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, run_concurrently
from riskcard.errors import FitError
from riskcard.functions.numbers import clip
from riskcard.operators.bin_joins import (
    CARD_NAME_COL,
    look_up_bins,
    score_by_card_table,
)
from riskcard.operators.binning import MISSING_BIN, supervised_bins
from riskcard.operators.evidence import compute_woe
from riskcard.operators.frames import class_counts, name_positions, stack
from riskcard.operators.grouped_regression import (
    DECISION_KEPT,
    backward_eliminate_by_group,
)
from riskcard.operators.joins import salted_join
from riskcard.operators.points import bin_label, validate_points_cards
from riskcard.operators.regression import INTERCEPT
from riskcard.operators.running_totals import add_descending_cumulative_sums
from riskcard.scorecard import STANDARD_SCALING, Scaling
from riskcard.sources.folder import Folder
from riskcard.spec import Dataset
from riskcard.workflow.policy import STANDARD_POLICY, Policy

POOLED = "pooled"
POINTS = "points"
MIN_CLASS_SIZE = 30


def develop_segments(
    train_df: DataFrame,
    dataset: Dataset,
    segment_col: str,
    out: Folder,
    policy: Policy = STANDARD_POLICY,
    min_class_size: int = MIN_CLASS_SIZE,
) -> DataFrame:
    """Fit a pooled scorecard on all cleaned train rows, plus one per sufficiently large segment.

    A segment needs at least ``min_class_size`` rows of each class. Rows with a null segment are
    used only for the pooled card. Writes all cards to one points table, in the format that
    ``validate_points_cards`` expects, along with a feature selection log for each card. Returns
    the points table as read back from storage.
    """
    feature_names = dataset.feature_names
    expanded_df = _expand_to_pooled_and_segment(train_df, segment_col).select(
        CARD_NAME_COL, dataset.key, dataset.label, *feature_names
    )
    class_sizes = checkpoint(
        expanded_df.groupBy(CARD_NAME_COL).agg(*class_counts(dataset.label))
    )
    is_pooled = F.col(CARD_NAME_COL) == POOLED
    minority_count = F.least("goods", "bads")
    if class_sizes.where(is_pooled & (minority_count > 0)).isEmpty():
        raise FitError("A fit needs both classes among the train rows")
    eligible_cards = class_sizes.where(
        is_pooled | (minority_count >= max(min_class_size, 1))
    ).select(CARD_NAME_COL)

    caps = checkpoint(
        fit_caps_by_group(
            expanded_df, dataset.capped_names, CARD_NAME_COL, policy.cap_level
        )
    )
    capped_df = _apply_segment_caps(
        expanded_df,
        eligible_cards.join(caps, CARD_NAME_COL, "left"),
        dataset.capped_names,
    )
    bins = supervised_bins(
        capped_df, dataset.features, dataset.label, policy.bins, by=[CARD_NAME_COL]
    )
    is_missing = F.col("bin_order") == MISSING_BIN
    bins = checkpoint(
        compute_woe(bins, [CARD_NAME_COL]).withColumn("is_missing", is_missing)
    )
    encoded_df = look_up_bins(
        capped_df, bins, feature_names, [dataset.key, dataset.label], "woe"
    )
    selection_log = backward_eliminate_by_group(
        encoded_df, feature_names, dataset.label, CARD_NAME_COL, policy.min_iv
    )

    points_df = _build_points_table(
        bins, caps, selection_log, feature_names[0], policy.scaling
    )
    saved_points_df, _ = run_concurrently(
        out.spark,
        lambda: out.create_table(POINTS, points_df),
        lambda: out.create_table("selection_log", selection_log),
    )
    return saved_points_df


def score_segments(
    cleaned_df: DataFrame,
    points_df: DataFrame,
    features: Sequence[str],
    segment_col: str,
    keep_cols: Sequence[str],
    scaling: Scaling = STANDARD_SCALING,
) -> DataFrame:
    """Score rows using only the points table written by ``develop_segments``.

    ``keep_cols`` must include the row key. ``pd`` and ``score`` come from the segment's card if it
    has one (flagged by ``own_card``), and otherwise from the pooled card. Every row also gets a
    ``pooled_pd`` from the pooled card.
    """
    validated_points = validate_points_cards(points_df, features)
    keep_cols = [*keep_cols, segment_col]
    scores = score_by_card_table(
        _expand_to_pooled_and_segment(cleaned_df, segment_col),
        validated_points,
        features,
        keep_cols,
        scaling,
    )
    is_segment_card = F.col(CARD_NAME_COL) != POOLED
    return scores.groupBy(*keep_cols).agg(
        F.bool_or(is_segment_card).alias("own_card"),
        F.min_by("pd", is_segment_card).alias("pooled_pd"),
        F.max_by("pd", is_segment_card).alias("pd"),
        F.max_by("score", is_segment_card).alias("score"),
    )


def fit_caps_by_group(
    df: DataFrame, columns: Sequence[str], group_col: str, quantile: Fraction
) -> DataFrame:
    """Compute ``upper_cap``, an exact interpolated quantile, per group and non-empty ``feature``."""
    values = stack(df, columns, [group_col]).withColumn(
        "value", F.col("value").cast("double")
    )
    counts = values.groupBy(group_col, "position", "value").count()
    rank_numerator = (F.col("all_count") - 1) * quantile.numerator
    lower_rank = F.call_function("div", rank_numerator, F.lit(quantile.denominator))
    n_lower = F.col("all_count") - F.col("count_so_far")

    def value_at(rank: Column) -> Column:
        return F.max(F.when(n_lower <= rank, F.col("value")))

    lower_value = value_at(lower_rank)
    upper_value = value_at(lower_rank + 1)
    interpolation_weight = F.max(
        rank_numerator % quantile.denominator / quantile.denominator
    )
    return (
        add_descending_cumulative_sums(
            counts, "value", ["count"], [group_col, "position"]
        )
        .groupBy(group_col, "position")
        .agg(
            (lower_value + (upper_value - lower_value) * interpolation_weight).alias(
                "upper_cap"
            )
        )
        .transform(name_positions, columns, "feature")
        .withColumn("feature", F.col("feature").cast("string"))
    )


def _expand_to_pooled_and_segment(df: DataFrame, segment_col: str) -> DataFrame:
    segment_card_name = F.concat(
        F.lit(f"{segment_col}="), F.col(segment_col).cast("string")
    )
    exploded_df = df.withColumn(
        CARD_NAME_COL, F.explode(F.array(F.lit(POOLED), segment_card_name))
    )
    return exploded_df.where(F.isnotnull(CARD_NAME_COL))


def _apply_segment_caps(
    df: DataFrame, caps: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Clip each row to its card's upper caps, dropping rows whose card is not in ``caps``."""
    cap_exprs = [
        F.max(F.when(F.col("feature") == name, F.col("upper_cap"))) for name in columns
    ]
    joined_df = salted_join(
        df,
        caps.groupBy(CARD_NAME_COL).agg(F.array(*cap_exprs).alias("_caps")),
        [CARD_NAME_COL],
    )
    clipped_cols = {
        name: clip(F.col(name), high=F.get("_caps", i))
        for i, name in enumerate(columns)
    }
    return joined_df.withColumns(clipped_cols).drop("_caps")


def _build_points_table(
    bins: DataFrame,
    caps: DataFrame,
    selection_log: DataFrame,
    placeholder_feature: str,
    scaling: Scaling,
) -> DataFrame:
    """Assign points to the selected features' bins. Intercept-only cards get one catch-all bin."""
    card_window = Window.partitionBy(CARD_NAME_COL)
    is_intercept = F.col("feature") == INTERCEPT
    terms = selection_log.where(F.col("decision") == DECISION_KEPT).select(
        CARD_NAME_COL,
        "feature",
        "coefficient",
        F.max(F.when(is_intercept, F.col("coefficient")))
        .over(card_window)
        .alias("intercept"),
        F.count_if(~is_intercept).over(card_window).alias("n_parts"),
    )
    catch_all_bin = {
        "feature": placeholder_feature,
        "bin_order": 0,
        "is_missing": False,
        "n_parts": 1,
    }
    catch_all_bin |= {"coefficient": 0.0, "woe": 0.0}
    intercept_only_df = terms.where(F.col("n_parts") == 0)
    intercept_only_df = intercept_only_df.withColumns(
        {name: F.lit(value) for name, value in catch_all_bin.items()}
    )

    display_order_window = Window.partitionBy(CARD_NAME_COL, "feature").orderBy(
        "is_missing", "bin_order"
    )
    log_odds = F.col("coefficient") * F.col("woe") + F.col("intercept") / F.col(
        "n_parts"
    )
    return (
        bins.join(terms, [CARD_NAME_COL, "feature"])
        .join(caps, [CARD_NAME_COL, "feature"], "left")
        .unionByName(intercept_only_df, allowMissingColumns=True)
        .select(
            CARD_NAME_COL,
            "feature",
            (F.row_number().over(display_order_window) - 1).alias("bin_order"),
            bin_label().alias("bin_label"),
            "lower_bound",
            "upper_bound",
            "upper_cap",
            "goods",
            "bads",
            "woe",
            "coefficient",
            (scaling.offset / F.col("n_parts") - scaling.factor * log_odds).alias(
                "points"
            ),
        )
    )
