"""Tests that streams and incremental refreshes match a full batch run, however the data arrives."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from riskcard.errors import MissingInputError
from riskcard.operators.frames import create_local_df
from riskcard.operators.records import latest_by
from riskcard.plans import (
    ingestion_sql,
    monitoring,
    monitoring_sql,
    outcomes,
    outcomes_sql,
)
from riskcard.plans.lender import FEATURE_NAMES, account_states
from riskcard.sources import arrivals
from riskcard.sources.extracts import get_accepted_rows
from riskcard.sources.folder import Folder
from riskcard.streaming import feeds, ingestion, scoring, scoring_sql
from riskcard.streaming import monitoring as live
from riskcard.streaming import monitoring_sql as live_sql
from tests.support import (
    assert_matches_sql,
    backdate_file,
    with_read_counter,
    append_backdated_file,
    write_derived_tables,
    run_sql,
    write_extracts,
)

FEED_TABLES = ("applicant_forms", "decisions", "outcomes")


def write_incremental_batches(source_dir: str, target_dir: Path):
    """Write the feed tables in three overlapping batches, yielding the data directory after each.

    Each batch's files are backdated a month further than those of the previous batch.
    """
    write_derived_tables(source_dir, target_dir, **dict.fromkeys(FEED_TABLES))
    tables = {
        name: run_sql(source_dir, f"FROM {name} ORDER BY ALL") for name in FEED_TABLES
    }
    for start, end, days_old in (0, 0.4, 0), (0.3, 0.7, 30), (0.6, 1, 60):
        for seed, (name, table) in enumerate(tables.items()):
            random_values = np.random.default_rng(seed).random(table.num_rows)
            batch = table.filter((start <= random_values) & (random_values < end))
            append_backdated_file(batch, target_dir / f"{name}.parquet", days_old)
        yield str(target_dir)


def stop_before_progress_is_saved(stream, write_batch, *rest):
    """Replace ``run_stream`` to fail after a batch is fully written but before Spark commits it."""

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    feeds.run_stream(stream, write_then_fail, *rest)


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (scoring.stream_score_applicants, scoring_sql.STREAM_SCORE_APPLICANTS),
        (scoring.stream_latest_scores, scoring_sql.STREAM_LATEST_SCORES),
        (live.stream_score_psi, live_sql.STREAM_SCORE_PSI),
        (live.stream_bin_drift, live_sql.STREAM_BIN_DRIFT),
        (live.stream_calibration_drift, live_sql.STREAM_CALIBRATION_DRIFT),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_handles_batch_replays_and_backdated_files(
    spark, awkward, tmp_path, job, definition
):
    batches = write_incremental_batches(awkward, tmp_path / "tables")
    out_dir = tmp_path / "out"
    job(spark, next(batches), out_dir)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(f"{job.__module__}.run_stream", stop_before_progress_is_saved)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, next(batches), out_dir)
    assert_matches_sql(job(spark, next(batches), out_dir), awkward, definition)


def test_running_stream_processes_newly_arrived_files(spark, tiny, tmp_path):
    batches = write_incremental_batches(tiny, tmp_path / "tables")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            scoring.stream_latest_scores, spark, next(batches), every="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                for _ in batches:
                    query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert_matches_sql(future.result(), tiny, scoring_sql.STREAM_LATEST_SCORES)


def test_baseline_is_unchanged_across_restarts(spark, tiny, tmp_path):
    batches = write_incremental_batches(tiny, tmp_path / "tables")
    out_dir = tmp_path / "out"
    live.stream_score_psi(spark, next(batches), out_dir)
    *_, data_dir = batches
    shifted_scores = run_sql(
        tiny, "SELECT * REPLACE (score + 50 AS score) FROM account_scores"
    )
    append_backdated_file(
        shifted_scores, tmp_path / "tables" / "account_scores.parquet"
    )
    assert_matches_sql(
        live.stream_score_psi(spark, data_dir, out_dir), tiny, live_sql.STREAM_SCORE_PSI
    )


def test_baseline_is_refitted_when_its_file_is_truncated(spark, tiny, tmp_path):
    Folder.for_output(spark, tmp_path, "stream_score_psi").write_text(
        "baseline.json", '{"sco'
    )
    monthly_psi_df = live.stream_score_psi(spark, tiny, tmp_path)
    assert_matches_sql(monthly_psi_df, tiny, live_sql.STREAM_SCORE_PSI)


def test_changelog_replay_is_idempotent_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "SPANS_PER_MERGE", 2)
    get_latest = partial(latest_by, key="id", version="version")
    changelog, latest_versions = (
        feeds.KeyedChangelog(Folder(spark, str(tmp_path)), "id", get_latest),
        {},
    )
    batches = [
        {1: 5, 9: 1},
        {1: 2, 4: 1},
        {},
        {4: 3},
        {1: 6, 4: 2},
        {4: 7},
        {1: 1, 4: 8, 9: 0},
    ]
    for batch_id, updates in enumerate(batches):
        before = {
            key: latest_versions[key] for key in updates if key in latest_versions
        }
        after = {
            key: max(version, latest_versions.get(key, 0))
            for key, version in updates.items()
        }
        batch_df = create_local_df(spark, list(updates.items()), "id long, version int")
        for _ in range(2):
            states = changelog.record(batch_df, batch_id)
            assert [dict(state.collect()) for state in states] == [before, after]
        latest_versions |= after
    scanned_dirs = {Path(file).parent.name for file in states[0].inputFiles()}
    assert scanned_dirs == {"batches-0-3", "batches-4-5", "batches-6-6"}
    assert dict(changelog.folder.read_table("batches-4-5").collect()) == {1: 6, 4: 7}


def test_feed_missing_required_column_raises(spark, tiny, tmp_path):
    forms_sql = "SELECT * EXCLUDE age FROM applicant_forms"
    with pytest.raises(MissingInputError, match="columns: age"):
        scoring.stream_latest_scores(
            spark, write_derived_tables(tiny, tmp_path, applicant_forms=forms_sql)
        )


def test_extracts_are_ingested_exactly_once(spark, awkward, tmp_path):
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out"
    write_extracts(awkward, landing_dir, where="file_name < 'h'")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ingestion, "run_stream", stop_before_progress_is_saved)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            ingestion.stream_ingest_extracts(spark, landing_dir, out_dir)
    write_extracts(awkward, landing_dir, where="file_name >= 'h'")
    for file in landing_dir.glob("[h-z]*"):
        backdate_file(file, days=30)
    file_stats = (
        ingestion.stream_ingest_extracts(spark, landing_dir, out_dir)
        .toPandas()
        .set_index("file_name")
    )

    expected_sql = f"{ingestion_sql.INGEST_CSV} UNION ALL {ingestion_sql.INGEST_ARFF}"
    accepted_df = get_accepted_rows(spark.read.parquet(str(out_dir / "loaded")))
    assert_matches_sql(accepted_df.drop("batch"), awkward, expected_sql)
    assert file_stats.loc["header only.csv"].tolist() == [0, 0, 0, 0]
    assert file_stats.loc["zürich 100%.csv"].tolist() == [3, 8, 1, 1]
    assert file_stats.loc["quoted.arff"].tolist() == [2, 6, 1, 0]


def test_extracts_with_part_files_or_glob_characters_are_fully_ingested_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingestion, "FILES_PER_BATCH", 2)
    header = ",".join(["bad", *FEATURE_NAMES])
    row = ",".join("1" * 11)
    files = {
        "copy[1].csv": [header, row],
        "copy{2}.csv": [header, row, row],
        "parts.csv/part-0": [header, row],
        "parts.csv/part-1": [row],
        "parts.csv/part-2": [row, "too short"],
    }
    for name, lines in files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join(lines))
    file_stats = ingestion.stream_ingest_extracts(spark, tmp_path / "landing").collect()
    assert {
        stats.file_name: (stats.n_accepted, stats.n_rejected) for stats in file_stats
    } == {
        "copy[1].csv": (1, 0),
        "copy{2}.csv": (2, 0),
        "parts.csv": (3, 1),
    }


def test_outcome_merge_is_idempotent_and_independent_of_cutoff_date(
    spark, awkward, tmp_path
):
    for _ in range(2):
        merged_df = outcomes.merge_outcomes(spark, awkward, tmp_path)
        assert_matches_sql(merged_df, awkward, outcomes_sql.MERGE_OUTCOMES)
    merged_df = outcomes.merge_outcomes(spark, awkward, since=date(2023, 9, 1)).drop(
        "change_kind"
    )
    expected_sql = f"SELECT * EXCLUDE change_kind FROM ({outcomes_sql.MERGE_OUTCOMES})"
    assert_matches_sql(merged_df, awkward, expected_sql)


def test_refresh_processes_new_files_regardless_of_modification_time(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrivals, "FILES_PER_PORTION", 3)
    batches = write_incremental_batches(awkward, tmp_path / "tables [new] 100%")
    out_dir = tmp_path / "out"
    monitoring.monitoring_refresh(spark, next(batches), out_dir)
    *_, data_dir = batches
    refreshed_df = monitoring.monitoring_refresh(spark, data_dir, out_dir)
    assert_matches_sql(refreshed_df, awkward, monitoring_sql.MONITORING_REFRESH)
    rerun_df = monitoring.monitoring_refresh(spark, data_dir, out_dir)
    assert sorted(rerun_df.inputFiles()) == sorted(refreshed_df.inputFiles())


def test_small_refresh_rewrites_one_partition_and_can_be_retried(
    spark, tiny, tmp_path, monkeypatch
):
    def list_output_files() -> set[Path]:
        return set((out_dir / "monthly").glob("*/*.parquet"))

    def fail(*_):
        raise OSError("stopped by the test")

    data_dir = write_derived_tables(tiny, tmp_path / "tables")
    out_dir = tmp_path / "out"
    row_counts = [
        row.n_rows
        for row in monitoring.monitoring_refresh(spark, data_dir, out_dir).collect()
    ]
    files_before = list_output_files()
    late_outcome_sql = """SELECT min(application_id) AS application_id, TIMESTAMP '2023-06-01' AS reported_at,
              1 AS bad FROM decisions ANTI JOIN outcomes USING (application_id) WHERE pd > 0"""
    append_backdated_file(
        run_sql(tiny, late_outcome_sql), tmp_path / "tables" / "outcomes.parquet"
    )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "replace_partitions", fail)
        monitoring.monitoring_refresh(spark, data_dir, out_dir)
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        monitoring,
        "account_states",
        lambda df: account_states(with_read_counter(df, rows_read)),
    )
    refreshed_df = monitoring.monitoring_refresh(spark, data_dir, out_dir)
    assert_matches_sql(refreshed_df, data_dir, monitoring_sql.MONITORING_REFRESH)
    assert (
        len(files_before - list_output_files())
        == len(list_output_files() - files_before)
        == 1
    )
    assert 0 < rows_read.value < 3 * max(row_counts) < sum(row_counts) / 4
