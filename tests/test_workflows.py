"""End-to-end scorecard tests covering invariants and accuracy on holdout data."""

import json
import math
from dataclasses import replace
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from riskcard import (
    BinRules,
    Dataset,
    Policy,
    Scaling,
    ScorecardEstimator,
    build_scorecard,
)
from riskcard.cli import main
from riskcard.cluster import run_concurrently
from riskcard.errors import MissingInputError, NoFeaturesSelectedError
from riskcard.operators.challenger import (
    BoostingParams,
    apply_challenger,
    fit_challenger,
)
from riskcard.operators.cleaning import apply_caps
from riskcard.operators.scoring import score
from riskcard.operators.splitting import sample
from riskcard.plans import ingestion_sql, loans, modelling
from riskcard.plans.lender import (
    BORROWERS,
    EXTRACT_COLUMNS,
    LenderTables,
    quality_rules,
)
from riskcard.sources.bundles import load_bundle
from riskcard.sources.folder import Folder
from riskcard.workflow.project import STAGES, Project
from riskcard.workflow.summary import SECTIONS
from tests import brute_force
from tests.support import assert_same_rows, write_derived_tables, read_report, settings


def assert_scorecard_invariants(scores: pd.DataFrame, label: str) -> None:
    train = scores[scores.sample_name == "train"]
    assert scores.pd.between(0, 1, inclusive="neither").all()
    assert train.pd.mean() == pytest.approx(train[label].mean(), abs=1e-9)
    assert np.allclose(
        scores.score, 600 + 20 * np.log2((1 - scores.pd) / scores.pd / 50)
    )


def test_scorecard_outperforms_best_feature_and_can_be_reloaded(spark, small, tmp_path):
    result = modelling.fit_scorecard(spark, small, tmp_path)
    scores = result.toPandas().set_index("borrower_id").sort_index()
    assert_scorecard_invariants(scores, "bad")
    test = scores[scores.sample_name == "test"]
    baseline = (
        brute_force.load_cleaned_borrowers(small).utilization[test.index].fillna(0)
    )
    assert (
        brute_force.auc(test.pd, test.bad) >= brute_force.auc(baseline, test.bad) + 0.02
    )

    card = load_bundle(Folder(spark, str(tmp_path / "bundle")))
    rescored = score(LenderTables(spark, small).table("borrowers"), card).select(
        "borrower_id", "score"
    )
    assert dict(rescored.collect()).items() >= scores.score.to_dict().items()
    assert set(read_report(tmp_path / "points").feature) == set(card.selected_names)


def test_scorecard_invariants_hold_on_edge_cases(spark, awkward):
    scores = modelling.fit_scorecard(spark, awkward).toPandas()
    assert_scorecard_invariants(scores, "bad")
    assert len(scores) == len(brute_force.load_cleaned_borrowers(awkward))
    identical = scores[scores.borrower_id < 0]
    assert identical.score.nunique() == 1 and identical.sample_name.nunique() == 2

    loan_scores = loans.loan_scorecard_out_of_time(spark, awkward).toPandas()
    assert_scorecard_invariants(loan_scores, "default_target")
    assert loan_scores.loan_id.is_unique


def test_holdout_rows_do_not_leak_into_training(spark, tiny, tmp_path):
    original = modelling.fit_scorecard(spark, tiny)
    test_ids = tuple(row.borrower_id for row in sample(original, "test").collect())
    altered_sql = f"""SELECT * REPLACE (
        CASE WHEN borrower_id IN {test_ids} THEN 1e6 ELSE utilization END AS utilization)
        FROM borrowers"""
    refit = modelling.fit_scorecard(
        spark, write_derived_tables(tiny, tmp_path, borrowers=altered_sql)
    )
    assert_same_rows(
        sample(original, "train").toArrow(), sample(refit, "train").toArrow()
    )


def test_build_scorecard_accepts_custom_schema_and_reports_rejected_features(spark):
    df = spark.range(20_000).select(
        F.concat(F.lit("case "), "id").alias("case"),
        (F.col("id") % 10).cast("string").alias("30-59 days"),
        (F.col("id") % 7).alias("value"),
        (F.pmod(F.xxhash64("id"), F.lit(40)) <= F.col("id") % 10).alias("defaulted"),
    )
    card, scores = build_scorecard(df, "case", "defaulted", ["30-59 days", "value"])
    assert card.selected_names == ["30-59 days"] and scores.count() == 20_000
    assert card.coefficients["30-59 days"] == pytest.approx(-1)
    with pytest.raises(NoFeaturesSelectedError, match="value: low iv"):
        build_scorecard(df, "case", "defaulted", ["value"])


def test_infinite_values_are_treated_as_missing(spark, tiny):
    def fit_with_debt_ratio(ratio: float | None):
        debt = F.when(F.col("borrower_id") % 20 == 0, ratio).otherwise(
            F.col("debt_ratio")
        )
        raw = (
            LenderTables(spark, tiny).table("borrowers").withColumn("debt_ratio", debt)
        )
        return build_scorecard(raw, "borrower_id", "bad", BORROWERS.features[:4:3])[0]

    assert fit_with_debt_ratio(math.inf) == fit_with_debt_ratio(None)


def test_policy_controls_split_binning_and_scaling(spark, tiny):
    policy = Policy(
        test_share=Fraction(1, 10),
        bins=BinRules(min_bin_share=Fraction(1, 3)),
        scaling=Scaling(base_score=0.0, base_odds=1.0, pdo=1.0),
    )
    raw = LenderTables(spark, tiny).table("borrowers")
    card, scores = build_scorecard(
        raw, "borrower_id", "bad", ["utilization"], policy=policy
    )
    scores = scores.toPandas()
    assert (scores.sample_name == "test").sum() == math.ceil(len(scores) / 10)
    assert 1 <= len(card.binners["utilization"].splits) <= 2
    assert np.allclose(scores.score, np.log2((1 - scores.pd) / scores.pd))


def test_estimator_works_in_saved_mllib_pipeline(spark, tiny, tmp_path):
    raw = LenderTables(spark, tiny).table("borrowers")
    estimator = ScorecardEstimator(BORROWERS.features, labelCol="bad")
    fitted = Pipeline(stages=[estimator]).fit(raw, {estimator.minIv: 0.3})
    card = fitted.stages[0].card
    assert all(card.binners[name].iv >= 0.3 for name in card.selected_names)
    fitted.save(str(tmp_path / "model"))
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    assert_same_rows(reloaded.transform(raw).toArrow(), score(raw, card).toArrow())


def test_loan_scorecard_generalizes_to_later_vintages(spark, medium, tmp_path):
    scores = loans.loan_scorecard_out_of_time(spark, medium, tmp_path).toPandas()
    assert_scorecard_invariants(scores, "default_target")
    rates = brute_force.table(
        medium, "SELECT DISTINCT loan_id, interest_rate FROM loans"
    )
    test = scores[scores.sample_name == "test"].merge(rates.fillna(0))
    auc = brute_force.auc(test.pd, test.default_target)
    assert auc >= brute_force.auc(test.interest_rate, test.default_target)
    assert read_report(tmp_path / "metrics").auc[0] == pytest.approx(auc)
    assert read_report(tmp_path / "stability").n_rows[0] == sum(
        scores.sample_name == "out_of_time"
    )
    assert not set(pd.read_parquet(tmp_path / "samples").columns) & set(
        loans.LEAKAGE_NUMERIC_COLUMNS
    )


def test_loan_attributions_match_woe_from_training_bins(spark, small, tmp_path):
    scores = (
        loans.loan_scorecard_out_of_time(spark, small).toPandas().set_index("loan_id")
    )
    attributions = loans.loan_explain_out_of_time(spark, small, tmp_path).toPandas()
    loans_df = brute_force.table(small, "SELECT DISTINCT * FROM loans").set_index(
        "loan_id"
    )
    train = scores[scores.sample_name == "train"].join(loans_df)
    holdout = scores.drop(train.index).sort_index()

    by_loan = attributions.sort_values("reason_rank").groupby("loan_id")
    assert (
        len(attributions) == len(holdout) * attributions.feature.nunique()
        and (attributions.coefficient < 0).all()
    )
    assert by_loan.pd.first().equals(holdout.pd)
    log_odds = by_loan.base_value.first() + by_loan.attribution.sum()
    assert np.allclose(log_odds, np.log(holdout.pd / (1 - holdout.pd)))
    assert by_loan.attribution.agg(
        lambda group: group.abs().is_monotonic_decreasing
    ).all()

    card = load_bundle(Folder(spark, str(tmp_path / "bundle")))
    for feature, group in attributions.groupby("feature"):
        splits = card.binners[feature].splits
        values = loans_df[feature]
        bin_ids = pd.Series(
            np.searchsorted(splits, values, side="right"), loans_df.index
        )
        bin_ids[values.isna()] = len(splits) + 1
        edges = np.array([np.nan, *splits, np.nan, np.nan])
        group_bin_ids = bin_ids[group.loan_id]
        assert np.array_equal(group.lower_bound, edges[group_bin_ids], equal_nan=True)
        assert np.array_equal(
            group.upper_bound, edges[group_bin_ids + 1], equal_nan=True
        )

        shares = pd.crosstab(
            bin_ids[train.index], train.default_target, normalize="columns"
        )
        nonzero_shares = shares[(shares > 0).all(axis=1)]
        woes = bin_ids.map(np.log(nonzero_shares[0] / nonzero_shares[1])).fillna(0)
        assert np.allclose(group.woe, woes[group.loan_id])
        assert np.allclose(
            group.attribution,
            group.coefficient * (group.woe - woes[train.index].mean()),
        )

    importance = read_report(tmp_path / "importance").set_index(
        ["sample_name", "feature"]
    )
    means = attributions.groupby(["sample_name", "feature"]).attribution.mean()
    assert importance.mean_attribution.to_dict() == pytest.approx(means.to_dict())
    examples = read_report(tmp_path / "example_reasons")
    assert examples.pd.max() == holdout.pd[holdout.sample_name == "test"].max()


def test_vintage_split_assigns_each_loan_to_one_sample(spark, awkward, tmp_path):
    vintages = loans.loan_vintage_split(spark, awkward, tmp_path / "out").toPandas()
    written = pd.read_parquet(tmp_path / "out" / "samples")
    assert written.loan_id.is_unique and len(written) == vintages.n_finished.sum()
    dates = dict(iter(written.groupby("sample_name", observed=True).issue_date))
    assert dates["train"].max() < dates["test"].min() and dates["undated"].isna().all()


def test_prepare_loans_requires_loan_status_column(spark, tiny, tmp_path):
    data_dir = write_derived_tables(
        tiny, tmp_path, loans="SELECT * EXCLUDE loan_status FROM loans"
    )
    with pytest.raises(MissingInputError, match="loan_status"):
        loans.prepare_loans(spark, data_dir)


def test_regime_aware_scorecard_detects_injected_regime(spark, small, tmp_path):
    regime_sql = """SELECT * REPLACE (
        CASE WHEN monthly_income IS NULL THEN hash(borrower_id) % 1000 + 500 - 400 * bad
             ELSE debt_ratio END AS debt_ratio) FROM borrowers"""
    data_dir = write_derived_tables(small, tmp_path / "tables", borrowers=regime_sql)
    comparison = modelling.income_regime_scorecard(spark, data_dir, tmp_path / "out")
    baseline, regime_aware = comparison.orderBy("model_name").collect()
    assert (
        baseline.auc_gain == 0
        and regime_aware.auc_gain == regime_aware.auc - baseline.auc > 0.005
    )
    card = load_bundle(Folder(spark, str(tmp_path / "out" / "regime_aware" / "bundle")))
    assert "debt_amount" in card.selected_names


@pytest.fixture(scope="module")
def challengers(spark, small, medium, tmp_path_factory) -> dict:
    """Run three full-size challenger jobs concurrently; return each result and output folder."""
    runs = {
        "small": (modelling.challenge_champion, small),
        "medium": (modelling.challenge_champion, medium),
        "loans": (loans.loan_challenger_out_of_time, medium),
    }
    folders = {name: tmp_path_factory.mktemp(name) for name in runs}
    jobs = [
        partial(job, spark, data_dir, folders[name])
        for name, (job, data_dir) in runs.items()
    ]
    results = zip(runs, run_concurrently(spark, *jobs), strict=True)
    return {name: (result.toPandas(), folders[name]) for name, result in results}


@pytest.mark.slow
def test_challenger_auc_meets_tighter_tolerance_on_larger_dataset(challengers):
    test, _ = challengers["medium"]
    champion_auc = brute_force.auc(test.champion_pd, test.bad)
    assert brute_force.auc(test.challenger_pd, test.bad) >= champion_auc - 0.02


@pytest.mark.slow
def test_loan_challenger_auc_is_near_champion_in_each_holdout_sample(challengers):
    holdout, folder = challengers["loans"]
    assert holdout.loan_id.is_unique and holdout.challenger_pd.between(0, 1).all()
    gains = (
        read_report(folder / "comparison")
        .set_index(["sample_name", "model_name"])
        .auc_gain
    )
    for name in loans.HOLDOUT_SAMPLES:
        sample_df = holdout[holdout.sample_name == name]
        champion_auc = brute_force.auc(sample_df.champion_pd, sample_df.default_target)
        gain = (
            brute_force.auc(sample_df.challenger_pd, sample_df.default_target)
            - champion_auc
        )
        assert gain >= -0.04 and gains[name, "challenger"] == pytest.approx(gain)
    curves = pd.read_parquet(folder / "roc_curves")
    assert curves.groupby(["sample_name", "model_name"]).tpr.max().tolist() == [1] * 4


@pytest.mark.slow
def test_challenger_auc_is_near_champion_and_model_can_be_reloaded(
    spark, small, challengers
):
    test, folder = challengers["small"]
    test = test.set_index("borrower_id")
    champion_auc = brute_force.auc(test.champion_pd, test.bad)
    challenger_auc = brute_force.auc(test.challenger_pd, test.bad)
    assert (
        test.challenger_pd.between(0, 1).all() and challenger_auc >= champion_auc - 0.07
    )
    gains = read_report(folder / "comparison").set_index("model_name").auc_gain
    assert gains.to_dict() == pytest.approx(
        {"champion": 0, "challenger": challenger_auc - champion_auc}
    )
    curves = pd.read_parquet(folder / "roc_curves")
    assert curves.groupby("model_name").tpr.max().tolist() == [1, 1]

    model = PipelineModel.load(str(folder / "challenger_model"))
    lender = LenderTables(spark, small)
    rescored = apply_challenger(
        apply_caps(lender.borrowers(), lender.scorecard().caps), model
    )
    predictions = dict(rescored.select("borrower_id", "challenger_pd").collect())
    assert predictions.items() >= test.challenger_pd.to_dict().items()


def test_challenger_is_independent_of_row_order_and_shuffle_partitions(spark, medium):
    borrowers = LenderTables(spark, medium).borrowers()
    predictions = []
    reordered = borrowers.repartition(5).sortWithinPartitions("age")
    for partitions, df in (4, borrowers), (8, reordered):
        with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            model = fit_challenger(
                sample(df, "train"), BORROWERS, BoostingParams(trees=4)
            )
        predicted = apply_challenger(sample(borrowers, "test"), model)
        predictions.append(predicted.select("borrower_id", "challenger_pd").toArrow())
    assert_same_rows(*predictions)


def read_run_ids(folder) -> dict[str, str]:
    manifests = folder.glob("*/_stage.json")
    return {
        path.parent.name: json.loads(path.read_text()).get("run") for path in manifests
    }


def test_project_resumes_from_last_completed_stage(spark, small, tmp_path):
    lender = LenderTables(spark, small)
    project = Project(
        source=lender.table("source_lines").where("file_name LIKE '%.arff'"),
        columns=EXTRACT_COLUMNS,
        dataset=lender.dataset(),
        folder=Folder.for_output(spark, tmp_path, "run_all_stages"),
        quality_rules=quality_rules(),
        policy=Policy(boosting=BoostingParams(trees=4)),
    )
    with pytest.raises(MissingInputError, match="run stage ingest first"):
        project.run("validate")
    for stage in list(STAGES)[:4]:
        project.run(stage)
    with pytest.raises(MissingInputError, match="run stage fit first"):
        project.run("validate")

    previous_run_ids = read_run_ids(tmp_path)
    progress = project.run_all().toPandas().set_index("stage")
    assert read_run_ids(tmp_path).items() >= previous_run_ids.items()
    raw = brute_force.table(small, ingestion_sql.INGEST_ARFF)
    n_valid = sum(~(raw.age <= 0))
    n_test = math.ceil(n_valid / 4)
    assert progress.n_rows.dropna().to_dict() == (
        dict.fromkeys(["ingest", "profile"], len(raw))
        | dict.fromkeys(["prepare", "bin", "scale"], n_valid)
        | dict.fromkeys(["fit", "diagnose"], n_valid - n_test)
        | dict.fromkeys(["validate", "calibrate", "explain", "challenge"], n_test)
    )
    scores = pd.read_parquet(tmp_path / "scale" / "scores" / "sample_name=test")
    min_auc = brute_force.auc(scores.utilization.fillna(0), scores.bad) + 0.02
    assert progress.test_auc["fit"] == progress.test_auc["validate"] >= min_auc
    assert (tmp_path / "export" / "scorecard.json").exists()

    completed = modelling.run_all_stages(spark, small, tmp_path, only="scale")
    invalidated = set(STAGES) - {row.stage for row in completed.collect()}
    assert invalidated == {"validate", "calibrate", "explain", "challenge"}


def test_project_summarizes_custom_dataset_and_invalidates_stale_stages(
    spark, small, tmp_path
):
    loans_df = loans.prepare_loans(spark, small)
    dataset = Dataset.of(loans.KEY, loans.LABEL, ["interest_rate", "employment_years"])
    folder = Folder.for_output(spark, tmp_path, "loans")
    project = Project(
        loans_df, dataset, folder, policy=Policy(boosting=BoostingParams(trees=2))
    )
    stages = {row.stage: row for row in project.run_all().collect()}
    assert list(stages) == list(STAGES) and stages["scale"].n_rows == loans_df.count()

    _, *sections = (tmp_path / "summary.md").read_text().split("\n## ")
    assert [section.splitlines()[0] for section in sections] == list(SECTIONS)
    assert f"| {stages['validate'].test_auc:.6g} |" in sections[0]

    def get_invalidated_stages(**changes) -> set[str]:
        changed = replace(project, policy=replace(project.policy, **changes))
        return set(STAGES) - {row.stage for row in changed.progress().collect()}

    assert get_invalidated_stages(boosting=BoostingParams(trees=3)) == {"challenge"}
    assert get_invalidated_stages(seed=1) == set(STAGES) - {"ingest", "profile"}

    previous_run_ids = read_run_ids(tmp_path)
    replace(project, source=loans_df.repartition(3)).run_all()
    assert read_run_ids(tmp_path) == previous_run_ids
    subset_df = loans_df.where("loan_id % 3 > 0")
    is_holdout = F.year("issue_date") >= 2022
    progress = replace(project, source=subset_df, holdout=is_holdout).run_all()
    row_counts = {row.stage: row.n_rows for row in progress.collect()}
    assert row_counts["scale"] == subset_df.count()
    assert (
        row_counts["explain"]
        == row_counts["challenge"]
        == subset_df.where(is_holdout).count()
    )
    assert not read_run_ids(tmp_path).items() & previous_run_ids.items()


def test_cli_runs_job_with_options(spark, tiny, tmp_path, capsys):
    main(
        [
            "merge_outcomes",
            tiny,
            f"--out-dir={tmp_path}",
            "--since=2000-01-01",
            "--show=3",
        ]
    )
    assert (
        capsys.readouterr().out.count("inserted") == 3
        and (tmp_path / "outcomes").exists()
    )
    with pytest.raises(SystemExit, match="Missing table"):
        main(["iv_ranking", str(tmp_path)])
