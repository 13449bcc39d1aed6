"""Discrimination and accuracy metrics for predicted probabilities: ROC, AUC, Gini, KS and losses.

Rows are first aggregated by distinct probability, so ties share a threshold and results do not
depend on row order. Metrics are computed per ``group_cols`` group, and groups may be skewed.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcard.functions.numbers import clip, sum_or_zero
from riskcard.functions.risk import softplus
from riskcard.operators.frames import (
    CLASS_COUNT_COLUMNS,
    class_counts,
    name_positions,
    outer_join_by_key,
    stack,
)
from riskcard.operators.histograms import class_histograms
from riskcard.operators.running_totals import add_descending_cumulative_sums

# Treating the values in a histogram cell as tied changes AUC by at most a quarter of this share,
# and KS by at most half of it.
ESTIMATE_CELL_SHARE = 0.005
ESTIMATE_DENSITY = 1024

_LOG_LOSS_CLIP = 2.0**-52


def compute_metrics(
    scores_df: DataFrame,
    probability_col: str,
    label_col: str,
    group_cols: Sequence[str] = (),
    extra_sums: Mapping[str, Column] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute exact ranking and accuracy metrics for a probability column, one row per group.

    The columns are ``n_rows``, ``bads``, ``auc``, ``gini``, ``ks``, ``brier``, ``log_loss``,
    ``mean_pd`` and ``observed_bad_rate``. AUC counts ties as half. AUC, Gini and KS are null unless
    both classes are present. Rows with a null probability or label are excluded. ``extra_sums``
    maps output names to expressions to sum in the same scan. ``weight`` is an optional column of
    frequency weights.
    """
    p = F.col("threshold")
    goods = F.col("goods")
    bads = F.col("bads")
    clipped_p = clip(p, _LOG_LOSS_CLIP, 1 - _LOG_LOSS_CLIP)

    def mean(total: Column) -> Column:
        return F.try_divide(F.sum(total), F.sum(goods + bads))

    counts_df = _count_by_threshold(
        scores_df, probability_col, label_col, group_cols, extra_sums or {}, weight
    )
    return (
        add_descending_cumulative_sums(
            counts_df, "threshold", CLASS_COUNT_COLUMNS, group_cols
        )
        .groupBy(*group_cols)
        .agg(
            *_ranking_metric_aggregates(),
            mean(goods * p * p + bads * (1 - p) * (1 - p)).alias("brier"),
            mean(-goods * F.log1p(-clipped_p) - bads * F.log(clipped_p)).alias(
                "log_loss"
            ),
            mean((goods + bads) * p).alias("mean_pd"),
            mean(bads).alias("observed_bad_rate"),
            *[F.sum(name).alias(name) for name in extra_sums or {}],
        )
    )


def estimate_metrics(
    scores_df: DataFrame,
    models: Mapping[str, str],
    label_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Estimate each model's ``auc``, ``gini`` and ``ks`` from histograms, for a few groups.

    When most probabilities are distinct, ``compute_metrics`` shuffles nearly every row; this
    shuffles only histogram cells. AUC is within 0.00125 of the exact value, and KS within 0.0025.
    """
    model_cols = list(models.values())
    cells_df = class_histograms(
        scores_df,
        model_cols,
        label_col,
        ESTIMATE_DENSITY,
        ESTIMATE_CELL_SHARE,
        group_cols,
    )
    scored_counts = {
        name: F.when(F.isnull("low"), 0).otherwise(F.col(name))
        for name in CLASS_COUNT_COLUMNS
    }
    cells_df = name_positions(
        cells_df.withColumns(scored_counts), list(models), "model_name"
    )
    window = Window.partitionBy(*group_cols, "model_name")
    running_totals = {
        f"{name}_so_far": F.sum(name).over(window.orderBy(F.desc("low")))
        for name in CLASS_COUNT_COLUMNS
    }
    group_totals = {
        f"all_{name}": F.sum(name).over(window) for name in CLASS_COUNT_COLUMNS
    }
    return (
        cells_df.withColumns(running_totals | group_totals)
        .groupBy(*group_cols, "model_name")
        .agg(*_ranking_metric_aggregates())
    )


def compute_metrics_by_model(
    scores_df: DataFrame, models: Mapping[str, str], label_col: str
) -> DataFrame:
    """Run ``compute_metrics`` on each model's probability column, over rows all models scored."""
    metrics_df = compute_metrics(
        _stack_models(scores_df, models, [label_col]), "value", label_col, ["position"]
    )
    metrics_df = name_positions(metrics_df, list(models), "model_name")
    return outer_join_by_key("model_name", list(models), metrics_df).fillna(
        0, ["n_rows", "bads"]
    )


def compare_models(
    scores_df: DataFrame, models: Mapping[str, str], label_col: str
) -> DataFrame:
    """Return each model's AUC, Gini and KS, with its AUC and KS gains over the first model."""
    metrics_df = compute_metrics_by_model(scores_df, models, label_col)
    is_baseline = F.col("model_name") == next(iter(models))
    gains = [
        (
            F.col(metric)
            - F.max(F.when(is_baseline, F.col(metric))).over(Window.partitionBy())
        ).alias(gain_col)
        for metric, gain_col in {"auc": "auc_gain", "ks": "ks_gain"}.items()
    ]
    return metrics_df.select("model_name", "n_rows", "auc", "gini", "ks", *gains)


def roc_curves(
    scores_df: DataFrame,
    models: Mapping[str, str],
    label_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute each model's ``tpr``, ``fpr`` and ``ks_gap`` at every threshold.

    Only rows scored by all models are used. Each curve starts at the origin, which has a null
    threshold. The rate for an absent class is null.
    """
    keys = [*group_cols, "position"]
    stacked_df = _stack_models(scores_df, models, [*group_cols, label_col])
    groups_df = (
        scores_df.select(*group_cols).distinct()
        if group_cols
        else scores_df.sparkSession.range(1, numPartitions=1)
    )
    origins_df = stack(groups_df, [F.lit(math.inf)] * len(models), group_cols).select(
        "*", F.lit(0), F.lit(0)
    )
    counts_df = _count_by_threshold(stacked_df, "value", label_col, keys, {}).union(
        origins_df
    )
    tpr = F.try_divide("bads_so_far", "all_bads")
    fpr = F.try_divide("goods_so_far", "all_goods")
    curves_df = add_descending_cumulative_sums(
        counts_df, "threshold", CLASS_COUNT_COLUMNS, keys
    ).select(
        *keys,
        F.nullif("threshold", F.lit(math.inf)).alias("threshold"),
        tpr.alias("tpr"),
        fpr.alias("fpr"),
        (tpr - fpr).alias("ks_gap"),
    )
    return name_positions(curves_df, list(models), "model_name")


def goodness_of_fit(
    scores_df: DataFrame,
    label_col: str,
    n_features: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute log-likelihood, McFadden's pseudo R-squared, AIC and AUC from ``log_odds`` and ``pd``."""
    negative_margin = F.col("log_odds") * (1 - 2 * F.col(label_col))
    metrics_df = compute_metrics(
        scores_df,
        "pd",
        label_col,
        group_cols,
        {"log_likelihood": -softplus(negative_margin)},
    )

    n_rows = F.col("n_rows")
    bads = F.col("bads")
    log_likelihood = F.col("log_likelihood")
    goods = n_rows - bads
    null_log_likelihood = F.when(
        (goods > 0) & (bads > 0),
        bads * F.log(bads / n_rows) + goods * F.log(goods / n_rows),
    )
    return metrics_df.select(
        *group_cols,
        "n_rows",
        "log_likelihood",
        F.coalesce(null_log_likelihood, F.lit(0.0)).alias("null_log_likelihood"),
        (1 - log_likelihood / null_log_likelihood).alias("pseudo_r2"),
        (2 * (n_features + 1) - 2 * log_likelihood).alias("aic"),
        "auc",
    )


def _count_by_threshold(
    scores_df: DataFrame,
    probability_col: str,
    label_col: str,
    group_cols: Sequence[str],
    extra_sums: Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    sum_exprs = [
        F.sum(expr * F.col(weight) if weight else expr).alias(name)
        for name, expr in extra_sums.items()
    ]
    return (
        scores_df.where(F.isnotnull(label_col))
        .groupBy(*group_cols, F.col(probability_col).alias("threshold"))
        .agg(*class_counts(label_col, weight), *sum_exprs)
    )


def _stack_models(
    scores_df: DataFrame, models: Mapping[str, str], keep_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the model columns to ``position`` and ``value``, keeping rows all models scored."""
    model_cols = list(models.values())
    return stack(scores_df.dropna(subset=model_cols), model_cols, keep_cols)


def _ranking_metric_aggregates() -> list[Column]:
    """Build ranking metric aggregates. Rows need cumulative sums by descending probability."""
    goods, bads = F.col("goods"), F.col("bads")
    u_statistic = F.sum(goods * (F.col("bads_so_far") - bads / 2))
    auc = F.try_divide(u_statistic, F.sum(goods).cast("double") * F.sum(bads))
    ks_gap = F.try_divide("bads_so_far", "all_bads") - F.try_divide(
        "goods_so_far", "all_goods"
    )
    return [
        sum_or_zero(goods + bads).alias("n_rows"),
        sum_or_zero(bads).alias("bads"),
        auc.alias("auc"),
        (2 * auc - 1).alias("gini"),
        F.max(ks_gap).alias("ks"),
    ]
