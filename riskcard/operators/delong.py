"""DeLong's paired test for the difference between two models' AUCs (DeLong et al., 1988).

AUC is the mean placement value of the bads among the goods, or equivalently of the goods among the
bads. Placement values are midranks, so they are computed from cumulative sums without a cross join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint
from riskcard.operators.frames import (
    CLASS_COUNT_COLUMNS,
    class_counts,
    class_totals,
    create_local_df,
    stack,
)
from riskcard.operators.joins import salted_join
from riskcard.operators.regression import CoefficientEstimate
from riskcard.operators.running_totals import add_descending_cumulative_sums

_RESULT_SCHEMA = (
    "bads long, goods long, champion_auc double, challenger_auc double, auc_gain double, "
    "std_error double, z_value double, p_value double"
)


def delong_test(
    scores_df: DataFrame, champion_col: str, challenger_col: str, label_col: str
) -> DataFrame:
    """Return one row with both AUCs, the gain, its ``std_error``, ``z_value`` and ``p_value``.

    The test is two-sided. Rows with a null label or probability are dropped, and ties count as
    half. The AUCs require both classes, the standard error requires two rows per class, and the
    test requires a positive standard error. Undefined statistics are null.
    """
    model_cols = [champion_col, challenger_col]
    pairs_df = checkpoint(
        scores_df.dropna(subset=[*model_cols, label_col])
        .groupBy(
            *[F.col(name).alias(f"value_{i}") for i, name in enumerate(model_cols)]
        )
        .agg(*class_counts(label_col))
    )
    placements_df = checkpoint(_placement_values(pairs_df))
    u_statistic = F.sum(F.col("bads") * F.col("of_bads").cast("double")) / 2
    totals = placements_df.groupBy("position").agg(
        *class_totals(), u_statistic.alias("pairs_won")
    )
    totals = sorted(totals.collect())
    n_goods, n_bads = (totals[0].goods, totals[0].bads) if totals else (0, 0)

    aucs = (None, None)
    auc_gain = None
    std_error = None
    z_value = None
    p_value = None
    if n_goods and n_bads:
        aucs = [model.pairs_won / (n_goods * n_bads) for model in totals]
        auc_gain = aucs[1] - aucs[0]
    if n_goods > 1 and n_bads > 1:
        std_error = _standard_error(pairs_df, placements_df, n_goods, n_bads, auc_gain)
    if std_error:
        estimate = CoefficientEstimate("auc_gain", auc_gain, std_error)
        z_value = estimate.z_value
        p_value = estimate.p_value
    row = n_bads, n_goods, *aucs, auc_gain, std_error, z_value, p_value
    return create_local_df(scores_df.sparkSession, [row], _RESULT_SCHEMA)


def _placement_values(pairs_df: DataFrame) -> DataFrame:
    """Compute the placement values of bads and goods for each model and probability.

    Each is twice the number of opposite-class rows ranked correctly against it, plus the ties.
    """
    grouped = stack(pairs_df, ["value_0", "value_1"], CLASS_COUNT_COLUMNS).groupBy(
        "position", "value"
    )
    return add_descending_cumulative_sums(
        grouped.agg(*class_totals()), "value", CLASS_COUNT_COLUMNS, ["position"]
    ).select(
        "position",
        "value",
        *CLASS_COUNT_COLUMNS,
        (2 * (F.col("all_goods") - F.col("goods_so_far")) + F.col("goods")).alias(
            "of_bads"
        ),
        (2 * F.col("bads_so_far") - F.col("bads")).alias("of_goods"),
    )


def _standard_error(
    pairs_df: DataFrame,
    placements_df: DataFrame,
    n_goods: int,
    n_bads: int,
    auc_gain: float,
) -> float:
    for i in range(2):
        model_placements_df = placements_df.where(F.col("position") == i).select(
            F.col("value").alias(f"value_{i}"),
            F.struct("of_goods", "of_bads").alias(f"placed_{i}"),
        )
        pairs_df = salted_join(pairs_df, model_placements_df, [f"value_{i}"])

    def variance_of_mean(class_col: str, n_class: int, n_other_class: int) -> Column:
        """Return one class's variance term, exactly 0 if its integer differences are all equal."""
        diff = (
            F.col("placed_1")[f"of_{class_col}"] - F.col("placed_0")[f"of_{class_col}"]
        )
        diff = F.when(F.col(class_col) > 0, diff)
        sum_squares = F.sum(
            F.col(class_col) * (diff / (2 * n_other_class) - auc_gain) ** 2
        )
        return F.when(
            F.min(diff) < F.max(diff), sum_squares / (n_class - 1) / n_class
        ).otherwise(0.0)

    variance = variance_of_mean("bads", n_bads, n_goods) + variance_of_mean(
        "goods", n_goods, n_bads
    )
    return math.sqrt(pairs_df.agg(variance).first()[0])
