"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from riskcard.cluster import HUGE_METHOD_LIMIT
from riskcard.operators import records
from riskcard.operators.scoring import score
from riskcard.plans import (
    binning,
    explanation,
    monitoring,
    preparation,
    scoring,
    validation,
)
from riskcard.plans.lender import (
    BORROWERS,
    EXTRACT_COLUMNS,
    LenderTables,
    quality_rules,
)
from riskcard.sources.extracts import parse_extracts
from riskcard.sources.folder import Folder
from riskcard.workflow.ingestion import ingest, profile
from riskcard.workflow.review import validate
from tests.support import with_read_counter, settings


@pytest.fixture(autouse=True)
def fixed_plans(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scoring_is_a_single_jvm_projection(spark, tiny, plan_of):
    lender = LenderTables(spark, tiny)
    plan = plan_of(score(lender.table("applicant_forms"), lender.scorecard()))
    assert set(parse_plan_operators(plan)) == {"Scan", "ColumnarToRow", "Project"}


@pytest.mark.parametrize(
    "job",
    [
        preparation.stratified_split,
        binning.woe_transform,
        scoring.model_roundtrip,
        explanation.linear_attributions,
        validation.quantile_bands,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, tiny, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, tiny))


@pytest.mark.parametrize("job", [explanation.reason_codes, scoring.score_from_points])
def test_forms_are_deduplicated_by_one_hash_aggregation(spark, tiny, plan_of, job):
    plan = plan_of(job(spark, tiny))
    operators = [
        name
        for name in parse_plan_operators(plan)
        if name not in ("ColumnarToRow", "Project")
    ]
    assert operators == [
        "Scan",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Generate",
    ]
    assert "remark" not in plan


@pytest.mark.parametrize(
    ("table", "n_scans", "step"),
    [
        ("source_lines", 2, lambda df, out: ingest(df, EXTRACT_COLUMNS, out)),
        (
            "borrowers",
            4,
            lambda df, out: profile(df, BORROWERS, quality_rules(), ["age"], out),
        ),
        (
            "account_scores",
            4,
            lambda df, out: validate(df, "bad", ["utilization"], out),
        ),
    ],
)
def test_workflow_step_avoids_redundant_scans(
    spark, medium, tmp_path, table, n_scans, step
):
    df = LenderTables(spark, medium).table(table)
    rows_read = spark.sparkContext.accumulator(0)
    step(with_read_counter(df, rows_read), Folder(spark, str(tmp_path))).count()
    assert rows_read.value == n_scans * df.count()


def test_all_stored_models_are_applied_in_one_scan(spark, tiny, plan_of):
    assert (
        parse_plan_operators(plan_of(scoring.model_roundtrip(spark, tiny))).count(
            "Scan"
        )
        == 1
    )


def test_sample_filter_is_pushed_down_and_columns_are_pruned(spark, tiny, plan_of):
    plan = plan_of(validation.calibration_table(spark, tiny))
    assert "EqualTo(sample_name,test)" in plan
    assert "ReadSchema: struct<sample_name:string,bad:int,pd:double>" in plan


def test_decision_outcome_join_reuses_deduplication_shuffles(spark, tiny, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(monitoring.calibration_drift(spark, tiny))
    assert plan.count("hashpartitioning(application_id") == 2


def test_replay_shuffles_decisions_once_and_forms_once_per_use(spark, tiny, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(monitoring.decision_replay(spark, tiny))
    assert parse_plan_operators(plan).count("Exchange") == 3


def test_replay_join_reuses_sort_order_of_latest_forms_aggregation(
    spark, tiny, plan_of
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        operators = parse_plan_operators(
            plan_of(monitoring.decision_replay(spark, tiny))
        )
    assert "HashAggregate" not in operators
    assert operators[-3:] == ["SortAggregate", "SortMergeJoin", "Project"]


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_history_is_shuffled_only_when_keys_exceed_broadcast_limit(
    spark, tiny, plan_of, monkeypatch, limit, join
):
    monkeypatch.setattr(records, "MAX_BROADCAST_KEYS", limit)
    history_df = LenderTables(spark, tiny).table("outcomes").select("application_id")
    existing_keys = sorted(row.application_id for row in history_df.collect())
    lookup_keys = [-1, existing_keys[0], existing_keys[50]]
    keys_df = spark.createDataFrame([(key,) for key in lookup_keys], history_df.schema)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = records.filter_by_keys(history_df, keys_df, ["application_id"])
        plan = plan_of(matched_df)
    assert (
        join in parse_plan_operators(plan)
        and f"LessThanOrEqual(application_id,{existing_keys[50]})" in plan
    )
    assert sorted(key for (key,) in matched_df.collect()) == [
        key for key in existing_keys if key in lookup_keys
    ]


@pytest.mark.parametrize(
    "job",
    [
        binning.woe_bin_table,
        scoring.rescore_band_migration,
        scoring.rounded_points_impact,
        explanation.reason_codes,
        monitoring.input_exception_monitoring,
        validation.score_density,
    ],
)
def test_job_codegen_stays_below_huge_method_limit(spark, tiny, job):
    stages = job(spark, tiny)._jdf.queryExecution().debug().codegenToSeq()
    method_sizes = [
        stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())
    ]
    assert 0 < max(method_sizes) < HUGE_METHOD_LIMIT


def test_extract_parser_codegen_stays_below_huge_method_limit(spark):
    # Synthetic extract with a single borrower.
    columns = [EXTRACT_COLUMNS.label, *EXTRACT_COLUMNS.features]
    values = range(len(columns))
    rows = [("a.csv", 1, ",".join(columns)), ("a.csv", 2, ",".join(map(str, values)))]
    lines_df = spark.createDataFrame(
        rows, "file_name string, line_no long, line_text string"
    )
    parsed_df = parse_extracts(lines_df, EXTRACT_COLUMNS)
    assert parsed_df.select(columns).collect() == [tuple(values)]
    stages = parsed_df._jdf.queryExecution().debug().codegenToSeq()
    method_sizes = [
        stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())
    ]
    assert 0 < max(method_sizes) < HUGE_METHOD_LIMIT
