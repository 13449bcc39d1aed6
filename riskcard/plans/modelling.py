"""Jobs that fit and validate scorecards on the borrower data."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, run_concurrently
from riskcard.functions.lookups import lookup
from riskcard.functions.risk import HIGH_RISK_CUTOFF
from riskcard.operators.cleaning import apply_caps, audit_cleaning, require_binary_label
from riskcard.operators.discrimination import (
    compare_models,
    goodness_of_fit,
    compute_metrics,
)
from riskcard.operators.evidence import collect_binners
from riskcard.operators.frames import count_rows, mean_of
from riskcard.operators.regression import (
    coefficient_table,
    collinearity_table,
    build_design,
)
from riskcard.operators.scoring import (
    encode,
    encode_with_scorecard,
    score_with_scorecards,
    score_cleaned,
    score_encoded,
)
from riskcard.operators.selection import backward_eliminate
from riskcard.operators.splitting import FOLD_COL, sample
from riskcard.plans.lender import (
    BORROWERS,
    EXTRACT_COLUMNS,
    FEATURE_NAMES,
    LABEL,
    LenderTables,
    age_group,
    quality_rules,
)
from riskcard.scorecard import Scorecard
from riskcard.sources.folder import Folder
from riskcard.spec import SAMPLE, TEST, TRAIN, Dataset, Feature
from riskcard.workflow import development, review
from riskcard.workflow.policy import Policy
from riskcard.workflow.project import Project
from riskcard.workflow.tuning import N_FOLDS, tune

# Conventional Information Value thresholds for weak and medium predictors.
IV_THRESHOLDS = (0.02, 0.10)


def fit_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a scorecard from raw borrower data, and save it with its points table and scores."""
    lender = LenderTables(spark, data_dir)
    dataset = lender.dataset()
    _, scores = development.build_scorecard(
        lender.table("borrowers"), dataset.key, LABEL, dataset.features, out_dir
    )
    return scores.select(dataset.key, SAMPLE, LABEL, "pd", "score")


def cross_validate_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = N_FOLDS
) -> DataFrame:
    """Choose the Information Value threshold by cross-validation, refitting the bins in every fold.

    Saves the unfitted cross-validator, the best model refitted on all train rows, and its test
    scores. Returns each train borrower's out-of-fold PD per threshold, with fold and mean AUCs.
    """
    lender = LenderTables(spark, data_dir)
    require_binary_label(
        audit_cleaning(lender.table("borrowers"), BORROWERS).invalid_labels
    )
    out = Folder.for_new_output(spark, out_dir, "cross_validate_scorecard")
    tuning = tune(
        lender.borrowers(), lender.dataset(), {"minIv": IV_THRESHOLDS}, out, folds
    )
    cv_results = tuning.out_of_fold.join(
        F.broadcast(tuning.folds), ["setting", FOLD_COL]
    )
    return cv_results.withColumnRenamed("minIv", "min_iv").select(
        "min_iv", BORROWERS.key, FOLD_COL, LABEL, "pd", "fold_auc", "mean_auc", "chosen"
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extracts_dir: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Run the resumable twelve-stage pipeline from ARFF extracts to the published scorecard.

    Given the ``out_dir`` of an earlier run, resumes with the incomplete or stale stages. ``only``
    runs just the named stage. Returns one row per completed stage.
    """
    lender = LenderTables(spark, data_dir)
    with lender.lines(".arff", extracts_dir) as lines:
        project = Project(
            source=lines,
            columns=EXTRACT_COLUMNS,
            dataset=lender.dataset(),
            folder=Folder.for_output(spark, out_dir, "run_all_stages"),
            quality_rules=quality_rules(),
        )
        if only is None:
            return project.run_all()
        project.run(only)
        return project.progress()


def fit_champion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the model on its stored bins with backward elimination, and save it with diagnostics.

    Returns the retained coefficients with their significance tests and variance inflation factors.
    """
    lender = LenderTables(spark, data_dir)
    out = Folder.for_output(spark, out_dir, "fit_champion")
    current_card = lender.scorecard()
    encoded = encode_with_scorecard(lender.borrowers(), current_card)
    champion = development.fit_champion(
        sample(encoded, TRAIN),
        lender.dataset(),
        current_card.caps,
        current_card.binners,
        Policy(min_iv=None),
    )
    coefficients, _ = run_concurrently(
        spark,
        lambda: development.write_champion_artifacts(champion, out),
        lambda: development.compute_fit_statistics(encoded, LABEL, champion.card, out),
    )
    return coefficients.drop("expected_sign", "passes_vif_check")


def logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all encoded features, and test each coefficient's significance.

    Only constant features are excluded. Raises an error if the fit is singular or diverges.
    """
    lender = LenderTables(spark, data_dir)
    design = build_design(
        encode_with_scorecard(lender.borrowers(), lender.scorecard()),
        FEATURE_NAMES,
        LABEL,
    )
    non_constant_features = [
        name for name in FEATURE_NAMES if design.defect(name) != "constant"
    ]
    return coefficient_table(spark, design.fit(non_constant_features))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop insignificant and wrong-signed features by backward elimination, logging each step."""
    lender = LenderTables(spark, data_dir)
    train = encode_with_scorecard(sample(lender.borrowers(), TRAIN), lender.scorecard())
    return backward_eliminate(
        build_design(train, lender.dataset().feature_names, LABEL)
    ).log(spark)


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure collinearity among the current model's features by variance inflation factors."""
    lender = LenderTables(spark, data_dir)
    card = lender.scorecard()
    design = build_design(
        encode_with_scorecard(lender.borrowers(), card), card.selected_names, LABEL
    )
    return collinearity_table(spark, design, card.selected_names)


def fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current model's log-likelihood, pseudo R-squared, AIC and AUC on each sample."""
    lender = LenderTables(spark, data_dir)
    card = lender.scorecard()
    scores = score_cleaned(lender.borrowers(), card)
    return goodness_of_fit(scores, LABEL, len(card.selected), [SAMPLE])


def challenge_champion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a boosted-tree challenger on unbinned features, and compare it with the current model.

    Saves the challenger, the comparison and both ROC curves. Returns both models' test PDs.
    """
    lender = LenderTables(spark, data_dir)
    out = Folder.for_output(spark, out_dir, "challenge_champion")
    card = lender.scorecard()
    scores = score_cleaned(apply_caps(lender.borrowers(), card.caps), card)
    test, _ = review.challenge(scores, BORROWERS, out)
    return test.drop(SAMPLE).withColumnRenamed("pd", "champion_pd")


def age_blind_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the current model with and without age, as input to a fair-lending review.

    Returns each model's test AUC, with the row count, mean PD, observed bad rate and high-risk
    share of each age group in the test sample.
    """
    lender = LenderTables(spark, data_dir)
    current_card = lender.scorecard()
    borrowers = lender.borrowers()
    feature_names = current_card.selected_names
    design = build_design(
        encode_with_scorecard(sample(borrowers, TRAIN), current_card),
        feature_names,
        LABEL,
    )

    def refit(features: list[str]) -> Scorecard:
        intercept, *slopes = design.fit(features)
        coefficients = {slope.feature: slope.coefficient for slope in slopes}
        return replace(
            current_card, coefficients=coefficients, intercept=intercept.coefficient
        )

    cards = {
        "with_age": refit(feature_names),
        "without_age": refit([n for n in feature_names if n != "age"]),
    }
    test = sample(borrowers, TEST).withColumn("age_from", age_group())
    scores = score_with_scorecards(test, cards, ["age_from", LABEL])
    counts = checkpoint(scores.groupBy(scores.columns).count())
    high_risk_count = count_rows("count", F.col("score") < HIGH_RISK_CUTOFF)
    group_stats = counts.groupBy("model_name", "age_from").agg(
        count_rows("count").alias("n_rows"),
        mean_of("pd", "count").alias("mean_pd"),
        mean_of(LABEL, "count").alias("observed_bad_rate"),
        (high_risk_count / count_rows("count")).alias("high_risk_share"),
    )
    model_metrics = compute_metrics(counts, "pd", LABEL, ["model_name"], weight="count")
    return group_stats.join(
        model_metrics.select("model_name", F.col("auc").alias("test_auc")), "model_name"
    )


def income_regime_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test whether handling borrowers with missing income separately improves the scorecard.

    When income is missing, the debt ratio column holds an absolute amount. The regime-aware
    scorecard bins that amount as a separate feature and adds a missing-income indicator as a
    candidate. Both it and the baseline scorecard are fitted on train and saved with their test
    scores. Returns their test AUC, Gini and KS, gain over the baseline, and selected features.
    """
    lender = LenderTables(spark, data_dir)
    out = Folder.for_output(spark, out_dir, "income_regime_scorecard")
    borrowers = _with_income_regimes(lender.borrowers())
    base_dataset = lender.dataset()
    datasets = {
        "plain": base_dataset,
        "regime_aware": _build_income_regime_dataset(base_dataset),
    }

    all_features = dict.fromkeys(
        base_dataset.features + datasets["regime_aware"].features
    )
    bins = development.fit_bins(
        sample(borrowers, TRAIN), replace(base_dataset, features=tuple(all_features))
    )
    binners = collect_binners(bins)
    encoded = encode(borrowers, binners)

    def fit_and_save(name: str) -> Scorecard:
        champion = development.fit_champion(
            sample(encoded, TRAIN), datasets[name], {}, binners
        )
        development.write_champion_artifacts(champion, out / name)
        return champion.card

    test = sample(encoded, TEST)
    selected_features = {}
    cards = run_concurrently(spark, *[partial(fit_and_save, name) for name in datasets])
    for name, card in zip(datasets, cards, strict=True):
        test = score_encoded(test, card).withColumnRenamed("pd", name)
        selected_features[name] = ", ".join(card.selected_names)
    test = out.write_table(
        "test_scores", test.select(base_dataset.key, LABEL, *datasets)
    )
    comparison = compare_models(test, {name: name for name in datasets}, LABEL)
    comparison = comparison.withColumn(
        "features", lookup(selected_features, "model_name")
    )
    return out.keep_report("comparison", comparison, "model_name")


def _with_income_regimes(borrowers: DataFrame) -> DataFrame:
    income_missing = F.isnull("monthly_income")
    debt_ratio = F.col("debt_ratio")
    return borrowers.withColumns(
        {
            "debt_to_income": F.when(~income_missing, debt_ratio),
            "debt_amount": F.when(income_missing, debt_ratio),
            "income_missing": income_missing.cast("double"),
        }
    )


def _build_income_regime_dataset(base_dataset: Dataset) -> Dataset:
    """Replace the debt ratio feature with the columns added by ``_with_income_regimes``."""
    features_by_name = {feature.name: feature for feature in base_dataset.features}
    debt_to_income = replace(features_by_name.pop("debt_ratio"), name="debt_to_income")
    regime_features = debt_to_income, Feature("debt_amount"), Feature("income_missing")
    return replace(
        base_dataset, features=(*features_by_name.values(), *regime_features)
    )
