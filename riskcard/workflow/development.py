"""Develop a scorecard from a raw labelled table: prepare, bin, fit and scale.

All parameters, from the caps to the coefficients, are fitted on the train sample only.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, collect_bounded, run_concurrently
from riskcard.operators import cleaning
from riskcard.operators.binning import supervised_bins
from riskcard.operators.discrimination import goodness_of_fit
from riskcard.operators.evidence import (
    collect_binners,
    rank_features_by_iv,
    compute_woe,
)
from riskcard.operators.frames import class_counts, require_columns
from riskcard.operators.points import points_table
from riskcard.operators.regression import (
    DesignMatrix,
    coefficient_table,
    collinearity_table,
    build_design,
)
from riskcard.operators.scoring import (
    encode,
    score_cleaned,
    score_encoded,
    summarise_scores,
)
from riskcard.operators.selection import SelectionResult, backward_eliminate
from riskcard.operators.splitting import holdout_quotas, sample, split_by_class
from riskcard.scorecard import Binner, Scorecard
from riskcard.sources.bundles import save_binners, save_bundle
from riskcard.sources.folder import Folder
from riskcard.spec import SAMPLE, TEST, TRAIN, Dataset, Feature
from riskcard.workflow.policy import STANDARD_POLICY, Policy

SAMPLES = "samples"
CLEANING_FILE = "cleaning.json"
ENCODED = "encoded"
BUNDLE = "bundle"
FIT_SUMMARY_FILE = "fit.json"
SCORES = "scores"


@dataclass(frozen=True)
class Champion:
    """A fitted scorecard with its feature selection result and design matrix."""

    card: Scorecard
    selection: SelectionResult
    design: DesignMatrix


def prepare(
    raw_df: DataFrame,
    dataset: Dataset,
    out: Folder,
    policy: Policy = STANDARD_POLICY,
    holdout: Column | None = None,
) -> tuple[DataFrame, dict[str, float]]:
    """Clean, split and cap a raw table, then write the samples and a cleaning summary.

    Rows matching ``holdout`` form the test sample; without it, a stratified random split is used.
    Returns the samples, read back from storage, and the caps.
    """
    require_columns(raw_df, [dataset.key, dataset.label, *dataset.feature_names])
    audit = cleaning.audit_cleaning(raw_df, dataset)
    cleaning.require_binary_label(audit.invalid_labels)
    cleaned_df = cleaning.clean_for_development(raw_df, dataset)
    if holdout is None:
        split_df = split_by_class(
            cleaned_df,
            dataset.key,
            dataset.label,
            audit.class_sizes,
            policy.test_share,
            policy.seed,
        )
        test_counts = holdout_quotas(audit.class_sizes, policy.test_share)
        split_method = {"test_share": float(policy.test_share), "seed": policy.seed}
    else:
        split_df = cleaned_df.withColumn(SAMPLE, F.when(holdout, TEST).otherwise(TRAIN))
        test_counts = dict(
            enumerate(sample(split_df, TEST).agg(*class_counts(dataset.label)).first())
        )
        split_method = "given"
    caps = cleaning.fit_caps(
        sample(split_df, TRAIN), dataset.capped_names, policy.cap_level
    )
    columns = [dataset.key, SAMPLE, dataset.label, *dataset.feature_names]
    samples = out.write_table(
        SAMPLES, cleaning.apply_caps(split_df, caps).select(columns), [SAMPLE]
    )

    train_counts = {
        label: size - test_counts[label] for label, size in audit.class_sizes.items()
    }
    out.write_json(
        CLEANING_FILE,
        {
            "label": dataset.label,
            "rules": audit.measures,
            "split": split_method,
            "samples": {
                TRAIN: _summarize_class_counts(train_counts),
                TEST: _summarize_class_counts(test_counts),
            },
            "caps": caps,
        },
    )
    return samples, caps


def fit_bins(
    train: DataFrame, dataset: Dataset, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Fit supervised bins for every feature and compute their Weight of Evidence (WoE)."""
    return compute_woe(
        supervised_bins(train, dataset.features, dataset.label, policy.bins)
    )


def bin_and_encode(
    samples: DataFrame, dataset: Dataset, out: Folder, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Fit bins on the train sample, then write them, the IV ranking and both WoE-encoded samples.

    Returns the bins.
    """
    bins = checkpoint(fit_bins(sample(samples, TRAIN), dataset, policy))
    binners = collect_binners(bins)
    save_binners(out, binners)
    inputs = samples.select(dataset.key, SAMPLE, dataset.label, *dataset.feature_names)
    encoded = encode(inputs, binners).drop(*dataset.feature_names)
    run_concurrently(
        out.spark,
        lambda: out.write_table(ENCODED, encoded, [SAMPLE]),
        lambda: out.write_report("bin_table", bins, "feature", "bin_order"),
        lambda: out.write_report(
            "iv_ranking", rank_features_by_iv(bins), "iv_rank", "feature"
        ),
    )
    return bins


def fit_champion(
    encoded_train: DataFrame,
    dataset: Dataset,
    caps: Mapping[str, float],
    binners: Mapping[str, Binner],
    policy: Policy = STANDARD_POLICY,
) -> Champion:
    """Screen features by Information Value, then fit the model with backward elimination."""
    names = dataset.feature_names
    min_iv = policy.min_iv
    low_iv_names = [
        name for name in names if min_iv is not None and binners[name].iv < min_iv
    ]
    design = build_design(
        encoded_train, [n for n in names if n not in low_iv_names], dataset.label
    )
    selection = backward_eliminate(design, low_iv_names)
    card = Scorecard(
        dataset.features,
        caps,
        binners,
        selection.coefficients,
        selection.intercept,
        policy.scaling,
    )
    return Champion(card, selection, design)


def fit_on(
    train: DataFrame,
    dataset: Dataset,
    caps: Mapping[str, float],
    policy: Policy = STANDARD_POLICY,
) -> Champion:
    """Bin and select features, then fit the model. ``train`` must already be cleaned and capped."""
    binners = collect_binners(fit_bins(train, dataset, policy))
    return fit_champion(encode(train, binners), dataset, caps, binners, policy)


def write_champion_artifacts(champion: Champion, out: Folder) -> DataFrame:
    """Save the model, and write its coefficients, selection log and collinearity report.

    Returns the coefficients with their variance inflation factors.
    """
    save_bundle(out / BUNDLE, champion.card)
    coefficients = coefficient_table(out.spark, champion.selection.estimates)
    collinearity = collinearity_table(
        out.spark, champion.design, champion.card.selected_names
    )
    run_concurrently(
        out.spark,
        lambda: out.write_report("coefficients", coefficients, "feature"),
        lambda: out.write_report(
            "selection_log", champion.selection.log(out.spark), "step"
        ),
        lambda: out.write_report("collinearity", collinearity, F.desc("vif")),
    )
    return coefficients.join(collinearity, "feature", "left")


def compute_fit_statistics(
    encoded: DataFrame, label: str, card: Scorecard, out: Folder
) -> dict[str, dict]:
    """Save the likelihood, AIC and AUC of each sample in the model bundle, and return them."""
    stats_df = goodness_of_fit(
        score_encoded(encoded, card), label, len(card.selected), [SAMPLE]
    )
    stats_by_sample = {
        row[SAMPLE]: row.asDict() for row in collect_bounded(stats_df, "samples")
    }
    (out / BUNDLE).write_json(
        FIT_SUMMARY_FILE, {"features": card.selected_names, "samples": stats_by_sample}
    )
    return stats_by_sample


def scale(
    samples: DataFrame,
    dataset: Dataset,
    card: Scorecard,
    out: Folder,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Write the points table, the scores of all samples and a score summary.

    Returns the scores, read back from storage. ``extra_cols`` are passed through to the output so
    that downstream steps can avoid a join.
    """
    columns = [
        dataset.key,
        SAMPLE,
        dataset.label,
        "log_odds",
        "pd",
        "score",
        *extra_cols,
    ]
    scores = out.write_table(
        SCORES, score_cleaned(samples, card).select(columns), [SAMPLE]
    )
    summary = summarise_scores(scores, dataset.key, dataset.label, [SAMPLE])
    run_concurrently(
        out.spark,
        lambda: out.write_report(
            "points", points_table(out.spark, card), "feature", "bin_order"
        ),
        lambda: out.write_report("score_summary", summary, SAMPLE),
    )
    return scores


def develop_scorecard(
    samples: DataFrame,
    dataset: Dataset,
    caps: Mapping[str, float],
    out: Folder,
    policy: Policy = STANDARD_POLICY,
) -> tuple[Scorecard, DataFrame]:
    """Fit a scorecard on already cleaned and split samples, score them and write the reports."""
    champion = fit_on(sample(samples, TRAIN), dataset, caps, policy)
    scores, _ = run_concurrently(
        out.spark,
        lambda: scale(samples, dataset, champion.card, out),
        lambda: write_champion_artifacts(champion, out),
    )
    return champion.card, scores


def build_scorecard(
    raw_df: DataFrame,
    key: str,
    label: str,
    features: Sequence[str | Feature],
    out_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> tuple[Scorecard, DataFrame]:
    """Build and save a scorecard from a raw labelled table; return it with train and test scores.

    Args:
        raw_df: The input table, with one row per observation.
        key: A unique, non-null key column.
        label: The label column: 1 for bad, 0 for good and null for unknown.
        features: The predictors: names, or ``Feature`` objects with trends and cleaning rules.
        out_dir: The output directory. Defaults to a new folder in the cluster's shared storage.
        policy: The settings for splitting, binning, feature screening and score scaling.
    """
    dataset = Dataset.of(key, label, features)
    out = Folder.for_output(raw_df.sparkSession, out_dir, "build_scorecard")
    samples, caps = prepare(raw_df, dataset, out, policy)
    return develop_scorecard(samples, dataset, caps, out, policy)


def _summarize_class_counts(class_sizes: Mapping[int, int]) -> dict:
    n_rows = sum(class_sizes.values())
    return {"n_rows": n_rows, "bad_rate": class_sizes[1] / n_rows if n_rows else None}
