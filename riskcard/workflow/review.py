"""Evaluate a fitted scorecard: validation, calibration, diagnostics, explanations and challenger."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, run_concurrently
from riskcard.functions.lookups import lookup
from riskcard.operators import bands, calibration, discrimination, explanation, isotonic
from riskcard.operators.binning import count_bins
from riskcard.operators.bootstrap import metric_intervals
from riskcard.operators.challenger import (
    DEFAULT_BOOSTING_PARAMS,
    BoostingParams,
    apply_challenger,
    fit_challenger,
)
from riskcard.operators.cleaning import apply_caps
from riskcard.operators.evidence import compute_woe
from riskcard.operators.splitting import require_samples, sample
from riskcard.operators.stability import fit_baseline, compute_psi
from riskcard.scorecard import Scorecard
from riskcard.sources.folder import Folder
from riskcard.spec import SAMPLE, TEST, TRAIN, Dataset

CHALLENGER_MODEL = "challenger_model"

# Maps each model's name in reports to its predicted probability column.
MODEL_PD_COLUMNS = {"champion": "pd", "challenger": "challenger_pd"}

_COPIES = "_copies"


def validate(
    scores: DataFrame, label: str, features: Sequence[str], out: Folder
) -> DataFrame:
    """Write holdout metrics, confidence intervals, rank ordering, calibration and stability.

    Test rows are pre-aggregated by probability, score and label, and every report except stability
    is computed from those counts. Returns one row with the metrics, whether the rank ordering is
    monotonic, and the population stability index (PSI) of the score.
    """
    train_df = sample(scores, TRAIN)
    test_df = sample(scores, TEST)
    is_test = F.col(SAMPLE) == TEST
    group_cols = [
        F.when(is_test, F.col(name)).alias(name) for name in ("pd", "score", label)
    ]
    counts = checkpoint(
        scores.groupBy(SAMPLE, *group_cols).agg(F.count("*").alias(_COPIES))
    )
    require_samples(counts, TRAIN, TEST)
    test_counts = sample(counts, TEST)

    def write_metrics() -> DataFrame:
        metrics = discrimination.compute_metrics(
            test_counts, "pd", label, weight=_COPIES
        )
        return out.keep_report("metrics", metrics)

    def write_intervals() -> None:
        intervals = metric_intervals(test_counts, "pd", label, weight=_COPIES)
        out.write_report("intervals", intervals, "metric")

    def write_band_tables() -> bool:
        edges = bands.fit_band_edges(
            test_counts, _COPIES, score=bands.SCORE_BANDS, pd=bands.PD_BANDS
        )
        reliability = bands.reliability_table(
            test_counts, label, edges["pd"], weight=_COPIES
        )
        out.write_report("calibration", reliability, "pd_band")
        rank_ordering = bands.rank_ordering_table(
            test_counts, label, edges["score"], weight=_COPIES
        )
        return (
            out.keep_report("rank_ordering", rank_ordering, "score_band")
            .first()
            .rank_monotonic
        )

    def write_stability() -> float:
        psi_df = compute_psi(test_df, fit_baseline(train_df, ["score", *features]))
        psi_df = out.keep_report("stability", psi_df, F.desc("psi"))
        return psi_df.where(F.col("variable") == "score").first().psi

    metrics, rank_monotonic, score_psi, _ = run_concurrently(
        out.spark, write_metrics, write_band_tables, write_stability, write_intervals
    )
    return metrics.select("n_rows", "bads", "auc", "gini", "ks", "brier").withColumns(
        {"rank_monotonic": F.lit(rank_monotonic), "score_psi": F.lit(score_psi)}
    )


def calibrate(scores: DataFrame, label: str, out: Folder) -> DataFrame:
    """Fit Platt scaling on the train sample and write the calibrated test scores.

    Also writes and returns a comparison of the raw and calibrated probabilities.
    """
    curve = calibration.fit_platt(sample(scores, TRAIN), label)
    out.write_json(
        "platt_curve.json", {"intercept": curve.intercept, "slope": curve.slope}
    )
    test_df = out.write_table(
        "calibrated_scores", calibration.calibrate(sample(scores, TEST), curve)
    )
    comparison = calibration.compare_calibration(test_df, label)
    return out.keep_report("comparison", comparison, "probability")


def calibrate_isotonic(scores: DataFrame, label: str, out: Folder) -> DataFrame:
    """Fit isotonic calibration on train; write the curve, calibrated test scores and a comparison.

    Returns the scores of all samples with a ``pd_isotonic`` column added.
    """
    curve = isotonic.fit_isotonic(sample(scores, TRAIN), label)
    calibrated_df = isotonic.apply_isotonic(scores, curve)
    test_df = out.create_table("calibrated_scores", sample(calibrated_df, TEST))
    comparison = calibration.compare_calibration(
        test_df, label, isotonic.PROBABILITY_COLUMNS
    )
    run_concurrently(
        out.spark,
        lambda: curve.save(out.path_of("curve")),
        lambda: out.write_report("knots", isotonic.knots(out.spark, curve), "pd"),
        lambda: out.write_report("comparison", comparison, "probability"),
    )
    return calibrated_df


def diagnose(samples: DataFrame, label: str, card: Scorecard, out: Folder) -> DataFrame:
    """Write and return the row share, bad rate and recomputed WoE per sample and bin."""
    splits = {name: card.binners[name].splits for name in card.selected_names}
    bins = compute_woe(
        count_bins(apply_caps(samples, card.caps), splits, label, [SAMPLE]), [SAMPLE]
    )
    characteristic = lookup(
        {f.name: f.characteristic for f in card.features}, "feature"
    )
    keys = [SAMPLE, "feature", "bin_order"]
    diagnostics = bins.select(
        *keys,
        characteristic.alias("characteristic"),
        "n_rows",
        "share",
        "bad_rate",
        "woe"
    )
    return out.keep_report("bin_diagnostics", diagnostics, *keys)


def explain(
    scores: DataFrame,
    dataset: Dataset,
    card: Scorecard,
    out: Folder,
    holdouts: Sequence[str] = (TEST,),
) -> tuple[DataFrame, explanation.Background]:
    """Write feature importance for each holdout sample, and reason codes for three test rows.

    ``scores`` must include the Weight of Evidence columns. Returns the importance and the
    background it is measured against, which is fitted on the full train sample.
    """
    background = explanation.fit_background(sample(scores, TRAIN), card)

    def write_examples() -> None:
        test_df = sample(scores, TEST)
        examples = explanation.explain_examples(
            test_df, card, background, dataset.key, dataset.label
        )
        out.write_report("example_reasons", examples, "example", "reason_rank")

    holdout_df = sample(scores, *holdouts)
    importance = explanation.feature_importance(holdout_df, card, background, [SAMPLE])
    importance, _ = run_concurrently(
        out.spark,
        partial(out.keep_report, "importance", importance, SAMPLE, "importance_rank"),
        write_examples,
    )
    return importance, background


def challenge(
    scores: DataFrame,
    dataset: Dataset,
    out: Folder,
    settings: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    holdouts: Sequence[str] = (TEST,),
) -> tuple[DataFrame, DataFrame]:
    """Fit and save boosted trees on train, and compare them with the scorecard on each holdout.

    Returns the holdout rows with both models' probabilities, and the comparison.
    """
    model = fit_challenger(sample(scores, TRAIN), dataset, settings)
    scored_df = apply_challenger(sample(scores, *holdouts), model)
    columns = [dataset.key, SAMPLE, dataset.label, *MODEL_PD_COLUMNS.values()]
    holdout_df = out.write_table("holdout_scores", scored_df.select(columns))

    def compare_on_sample(name: str) -> DataFrame:
        metrics = discrimination.compare_models(
            sample(holdout_df, name), MODEL_PD_COLUMNS, dataset.label
        )
        return metrics.select(F.lit(name).alias(SAMPLE), "*")

    def write_comparison() -> DataFrame:
        comparison = reduce(DataFrame.union, map(compare_on_sample, holdouts))
        return out.keep_report("comparison", comparison, SAMPLE, F.desc("model_name"))

    def write_curves() -> None:
        curves = discrimination.roc_curves(
            holdout_df, MODEL_PD_COLUMNS, dataset.label, [SAMPLE]
        )
        out.write_table("roc_curves", curves)

    comparison, *_ = run_concurrently(
        out.spark,
        write_comparison,
        write_curves,
        lambda: model.write().overwrite().save(out.path_of(CHALLENGER_MODEL)),
    )
    return holdout_df, comparison
