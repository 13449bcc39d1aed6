"""Reason codes and feature attributions.

A scorecard is linear in Weight of Evidence, so each feature adds one term to the log-odds. The
raw term, ``coefficient * woe``, is its contribution. Centering that term on its mean over a
background sample gives its attribution, the exact Shapley value (Lundberg and Lee, 2017).

Terms are ranked within a per-row array, which avoids a shuffle and supports streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcard.functions.lookups import value_at, step_function
from riskcard.functions.risk import direction
from riskcard.operators.frames import stack
from riskcard.operators.quantiles import exact_quantiles
from riskcard.operators.scoring import woe_column
from riskcard.scorecard import Scorecard

MAX_REASONS = 5

# PD quantiles at which example rows are selected to illustrate a model.
EXAMPLE_QUANTILES = {
    "highest_risk": Fraction(1),
    "median_risk": Fraction(1, 2),
    "lowest_risk": Fraction(0),
}

_TERMS_TYPE = "array<struct<rank double, position int, woe double, value double>>"

Background = Mapping[str, float | None]


def fit_background(encoded_df: DataFrame, scorecard: Scorecard) -> Background:
    """Compute the mean WoE of each selected feature. Means are None if the input is empty."""
    means = [F.avg(woe_column(name)).alias(name) for name in scorecard.selected_names]
    return encoded_df.agg(*means).first().asDict() if means else {}


def reasons(
    encoded_df: DataFrame,
    scorecard: Scorecard,
    keep_cols: Sequence[str],
    background: Background | None = None,
    top: int = MAX_REASONS,
) -> DataFrame:
    """Return each row's ``top`` terms by absolute value, including favourable ones.

    ``reason_rank`` starts at 1. ``contribution`` is relative to ``background``, if one is given.
    """
    top_terms = F.slice(_ranked_terms(scorecard, background), 1, top)
    term = F.col("term")
    position = F.col("term.position")
    coefficients = [scorecard.coefficients[name] for name in scorecard.selected_names]
    return encoded_df.select(
        *keep_cols, F.posexplode(top_terms).alias("place", "term")
    ).select(
        *keep_cols,
        (F.col("place") + 1).alias("reason_rank"),
        *_feature_name_columns(scorecard, position),
        term["woe"].alias("woe"),
        value_at(coefficients, position).cast("double").alias("coefficient"),
        term["value"].alias("contribution"),
        direction(term["value"]).alias("direction"),
    )


def top_reason(scorecard: Scorecard) -> Column:
    """Return the feature with the largest absolute contribution, breaking ties by feature order."""
    magnitudes = F.array(*map(F.abs, _values(scorecard, None))).cast("array<double>")
    position = F.array_position(magnitudes, F.array_max(magnitudes)).cast("int") - 1
    return value_at(scorecard.selected_names, position).cast("string")


def adverse_reason_counts(
    encoded_df: DataFrame, scorecard: Scorecard, group_cols: Sequence[str]
) -> DataFrame:
    """Count, per group, how often each feature is an adverse reason and how often it ranks first.

    A row's adverse reasons are those of its top contributions that raise the PD.
    """
    top_terms = F.slice(_ranked_terms(scorecard, None), 1, MAX_REASONS)
    adverse_terms = F.filter(top_terms, lambda term: term["value"] > 0)
    # True exactly once per input row: for its first reason, or for the null entry if it has none.
    is_first_reason = F.coalesce("place", F.lit(0)) == 0
    total_rows = F.sum("n_leading").over(Window.partitionBy(*group_cols))
    return (
        encoded_df.select(
            *group_cols, F.posexplode_outer(adverse_terms).alias("place", "term")
        )
        .groupBy(*group_cols, F.col("term.position").alias("position"))
        .agg(
            F.count("*").alias("n_cited"),
            F.count_if(is_first_reason).alias("n_leading"),
            F.avg("term.value").alias("mean_contribution"),
        )
        .withColumn("cited_share", F.col("n_cited") / total_rows)
        .where(F.isnotnull("position"))
        .withColumn(
            "feature", value_at(scorecard.selected_names, "position").cast("string")
        )
        .select(
            *group_cols,
            "feature",
            "n_cited",
            "n_leading",
            "cited_share",
            "mean_contribution",
        )
    )


def compute_attributions(
    encoded_df: DataFrame,
    scorecard: Scorecard,
    background: Background,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute one ``attribution`` per row and feature.

    A row's attributions plus ``base_value`` sum to its log-odds.
    """
    return _stacked_attributions(encoded_df, scorecard, background, keep_cols).select(
        *keep_cols,
        *_feature_name_columns(scorecard, F.col("position")),
        F.col("value").alias("attribution"),
        _base_value(scorecard, background).alias("base_value"),
    )


def ranked_attributions(
    encoded_df: DataFrame,
    scorecard: Scorecard,
    background: Background,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Compute attributions with their ``reason_rank`` and the bounds of their left-closed bins.

    The input must still contain the cleaned feature columns. Missing values have null bounds.
    """
    map_entries = []
    for name in scorecard.selected_names:
        splits, edges = scorecard.reachable_splits(name), [
            None,
            *scorecard.binners[name].splits,
            None,
        ]
        lower, upper = (
            step_function(name, splits, edges[i : i + len(splits) + 1]) for i in (0, 1)
        )
        map_entries += [
            F.lit(name),
            F.struct(lower.cast("double"), upper.cast("double")),
        ]
    bounds_map = F.create_map(*map_entries).cast(
        "map<string, struct<lower double, upper double>>"
    )
    binned_df = _empty_if_no_background(background, encoded_df).withColumn(
        "bins", bounds_map
    )
    bin_bounds = F.col("bins")[F.col("feature")]
    return reasons(
        binned_df,
        scorecard,
        [*keep_cols, "bins"],
        background,
        top=len(scorecard.selected),
    ).select(
        *keep_cols,
        "feature",
        bin_bounds["lower"].alias("lower_bound"),
        bin_bounds["upper"].alias("upper_bound"),
        "woe",
        "coefficient",
        F.col("contribution").alias("attribution"),
        _base_value(scorecard, background).alias("base_value"),
        "reason_rank",
    )


def feature_importance(
    encoded_df: DataFrame,
    scorecard: Scorecard,
    background: Background,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Rank each group's features by mean absolute attribution, and include the signed mean."""
    means_df = (
        _stacked_attributions(encoded_df, scorecard, background, group_cols)
        .groupBy(*group_cols, "position")
        .agg(
            F.avg(F.abs("value")).alias("mean_abs_attribution"),
            F.avg("value").alias("mean_attribution"),
        )
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("mean_abs_attribution"), "position"
    )
    return means_df.select(
        *group_cols,
        *_feature_name_columns(scorecard, F.col("position")),
        "mean_abs_attribution",
        "mean_attribution",
        F.row_number().over(rank_window).alias("importance_rank"),
    )


def select_examples(scores_df: DataFrame, key: str) -> DataFrame:
    """Select the rows with the highest, median and lowest ``pd``, labelled in ``example``.

    With an even row count, both middle values qualify as the median. Ties go to the lowest key.
    """
    quantiles = exact_quantiles(scores_df, ["pd"], list(EXAMPLE_QUANTILES.values()))[
        "pd"
    ]
    if quantiles.count == 0:
        return scores_df.select(F.lit("").alias("example"), "*").limit(0)
    example_labels = [
        F.when(F.col("pd").isin(*quantiles.neighbours(level)), name)
        for name, level in EXAMPLE_QUANTILES.items()
    ]
    return (
        scores_df.withColumn("example", F.explode(F.array(*example_labels)))
        .where(F.isnotnull("example"))
        .groupBy("example")
        .agg(F.min_by(F.struct(*scores_df.columns), key).alias("row"))
        .select("example", "row.*")
    )


def explain_examples(
    scores_df: DataFrame,
    scorecard: Scorecard,
    background: Background,
    key: str,
    label_col: str,
) -> DataFrame:
    """Return the largest attributions for each row chosen by ``select_examples``."""
    context_cols = [key, "score", "pd", label_col]
    reason_cols = ["feature", "characteristic", "attribution", "direction"]
    examples_df = select_examples(
        scores_df.select(*context_cols, *map(woe_column, scorecard.selected_names)), key
    )
    return (
        reasons(
            _empty_if_no_background(background, examples_df),
            scorecard,
            ["example", *context_cols],
            background,
        )
        .withColumnRenamed("contribution", "attribution")
        .select("example", "reason_rank", *context_cols, *reason_cols)
    )


def _base_value(scorecard: Scorecard, background: Background) -> Column:
    """Return the log-odds with every feature at its background mean."""
    log_odds = F.lit(scorecard.intercept)
    for name in scorecard.selected_names:
        log_odds = log_odds + scorecard.coefficients[name] * F.lit(background[name])
    return log_odds


def _values(scorecard: Scorecard, background: Background | None) -> list[Column]:
    """Return each selected feature's log-odds term, centered on ``background`` if given."""
    values = []
    for name in scorecard.selected_names:
        woe = F.col(woe_column(name))
        values.append(
            scorecard.coefficients[name]
            * (woe - background[name] if background else woe)
        )
    return values


def _build_terms_array(scorecard: Scorecard, background: Background | None) -> Column:
    """Build an array of term structs that sort by descending magnitude, then by feature order."""
    woes = [F.col(woe_column(name)).alias("woe") for name in scorecard.selected_names]
    terms = [
        F.struct(-F.abs(value), F.lit(position), woes[position], value)
        for position, value in enumerate(_values(scorecard, background))
    ]
    return F.array(*terms).cast(_TERMS_TYPE)


def _ranked_terms(scorecard: Scorecard, background: Background | None) -> Column:
    return F.sort_array(_build_terms_array(scorecard, background))


def _stacked_attributions(
    encoded_df: DataFrame,
    scorecard: Scorecard,
    background: Background,
    keep_cols: Sequence[str],
) -> DataFrame:
    stacked_df = stack(
        _empty_if_no_background(background, encoded_df),
        _values(scorecard, background),
        keep_cols,
    )
    return stacked_df.withColumn("value", F.col("value").cast("double"))


def _empty_if_no_background(background: Background, df: DataFrame) -> DataFrame:
    """Return ``df``, or an empty DataFrame if the background sample had no rows."""
    return df.limit(0) if None in background.values() else df


def _feature_name_columns(scorecard: Scorecard, position: Column) -> list[Column]:
    characteristics = [feature.characteristic for feature in scorecard.selected]
    return [
        value_at(scorecard.selected_names, position).cast("string").alias("feature"),
        value_at(characteristics, position).cast("string").alias("characteristic"),
    ]
