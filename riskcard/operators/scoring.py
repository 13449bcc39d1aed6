"""Apply a scorecard. Each scoring step is a projection, so it needs no shuffle and can stream."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.functions.lookups import step_function
from riskcard.functions.risk import risk_band, log_odds_to_score, sigmoid
from riskcard.operators.cleaning import apply_caps, clean_for_scoring
from riskcard.operators.frames import materialize_small_df, null_safe_join
from riskcard.scorecard import Binner, Scorecard


def woe_column(feature: str) -> str:
    """Return the name of a feature's Weight of Evidence column."""
    return f"{feature}_woe"


def encode(df: DataFrame, binners: Mapping[str, Binner]) -> DataFrame:
    """Add a non-null Weight of Evidence column for each feature."""
    return df.withColumns(
        {
            woe_column(name): step_function(
                name, binner.splits, binner.woes, binner.missing_woe
            )
            for name, binner in binners.items()
        }
    )


def encode_with_scorecard(cleaned_df: DataFrame, card: Scorecard) -> DataFrame:
    """Apply ``encode`` with a scorecard's bins and caps, leaving the feature columns unchanged.

    This allows the same rows to be scored by another model with different caps.
    """
    binners = {}
    for feature in card.features:
        splits = card.reachable_splits(feature.name)
        binner = card.binners[feature.name]
        binners[feature.name] = replace(
            binner, splits=splits, woes=binner.woes[: len(splits) + 1]
        )
    return encode(cleaned_df, binners)


def score_encoded(encoded_df: DataFrame, card: Scorecard) -> DataFrame:
    """Add ``log_odds``, ``pd`` and the unrounded ``score``.

    Terms are summed in feature order, so rows in the same bins get bit-identical scores.
    """
    linear_predictor = F.lit(card.intercept)
    for name in card.selected_names:
        linear_predictor = linear_predictor + card.coefficients[name] * F.col(
            woe_column(name)
        )
    log_odds = F.col("log_odds")
    return encoded_df.withColumn("log_odds", linear_predictor).withColumns(
        {"pd": sigmoid(log_odds), "score": log_odds_to_score(log_odds, card.scaling)}
    )


def score_cleaned(cleaned_df: DataFrame, card: Scorecard) -> DataFrame:
    """Encode and score rows whose features are already cleaned."""
    return score_encoded(encode_with_scorecard(cleaned_df, card), card)


def score_with_scorecards(
    cleaned_df: DataFrame, cards: Mapping[str, Scorecard], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``model_name``, ``pd`` and ``score`` for every row and scorecard in one scan."""
    result_cols = [f"_result_{position}" for position in range(len(cards))]
    for result_col, (name, card) in zip(result_cols, cards.items(), strict=True):
        result_struct = F.struct(F.lit(name).alias("model_name"), "pd", "score")
        cleaned_df = score_cleaned(cleaned_df, card).withColumn(
            result_col, result_struct
        )
    stacked_df = cleaned_df.select(*keep_cols, F.inline(F.array(*result_cols)))
    return stacked_df.select("model_name", *keep_cols, "pd", "score")


def score(raw_df: DataFrame, card: Scorecard) -> DataFrame:
    """Score raw rows, whose features may be strings, and add their ``risk_band``.

    Every feature must be present, even if it is not selected. No rows are dropped: invalid
    values are scored as missing. The returned feature columns are cleaned and capped.
    """
    capped_df = apply_caps(clean_for_scoring(raw_df, card.features), card.caps)
    return score_cleaned(capped_df, card).withColumn("risk_band", risk_band())


def summarise_scores(
    scores_df: DataFrame, key: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's row count, bad rate, score statistics and PD at the min and max score.

    The number of groups must be small. Score ties are broken by the lowest key. A single
    aggregate over score and key would force Spark to sort every row, so a second scan fetches
    only the rows with a min or max score.
    """
    stats_df = materialize_small_df(
        scores_df.groupBy(*by).agg(
            F.count("*").alias("n_rows"),
            F.avg(label).alias("bad_rate"),
            F.avg("score").alias("mean_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        ),
        "groups of scores",
    )
    extreme_scores = {
        bound for row in stats_df.collect() for bound in (row.min_score, row.max_score)
    }
    extremes_df = scores_df.where(F.col("score").isin(extreme_scores)).select(
        *by, key, "score", "pd"
    )

    def pd_at(bound_col: str) -> Column:
        return F.min_by("pd", F.when(F.col("score") == F.col(bound_col), F.col(key)))

    return (
        null_safe_join(extremes_df, F.broadcast(stats_df), by)
        .groupBy(stats_df.columns)
        .agg(pd_at("max_score").alias("best_pd"), pd_at("min_score").alias("worst_pd"))
    )
