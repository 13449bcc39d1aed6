"""Tests for text extract ingestion, keyed table upserts and cluster utilities."""

from functools import partial
from unittest.mock import Mock

import pandas as pd
import pyarrow as pa
import pytest

from riskcard import cluster
from riskcard.errors import InvalidInputError, MissingInputError
from riskcard.operators.frames import create_local_df
from riskcard.operators.records import latest_by
from riskcard.plans import ingestion, ingestion_sql, loans
from riskcard.plans.lender import LenderTables
from riskcard.sources import extracts
from riskcard.sources.folder import Folder
from riskcard.sources.keyed_table import KeyedTable
from riskcard.sources.text_files import read_lines
from riskcard.streaming.ingestion import stream_ingest_extracts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_backdated_file,
    run_sql,
    settings,
    write_extracts,
)

VERSIONED_SCHEMA = "id long, version int, note string"


def test_line_numbers_are_preserved_across_file_splits(spark, awkward, tmp_path):
    write_extracts(awkward, tmp_path)
    (tmp_path / "notes.txt").write_text("not an extract")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        with read_lines(spark, str(tmp_path)) as lines_df:
            assert_matches_sql(lines_df, awkward, "FROM source_lines")
    assert not Folder(spark, cluster.get_scratch_dir(spark)).matching("lines-*")


def test_ingesting_extracts_dir_matches_source_lines_table(spark, awkward, tmp_path):
    extracts_dir = write_extracts(awkward, tmp_path / "extracts", line_end="\r\n")
    for _ in range(2):
        loaded_df = ingestion.ingest_csv(
            spark, awkward, tmp_path / "out", extracts_dir=extracts_dir
        )
        assert_matches_sql(loaded_df, awkward, ingestion_sql.INGEST_CSV)
    rejected_sql = f"""SELECT file_name, line_no, reason, line_text
                   FROM {ingestion_sql.PARSED_LINES} JOIN source_lines USING (file_name, line_no)
                   WHERE reason IS NOT NULL AND file_name LIKE '%.csv'"""
    written_df = spark.read.parquet(str(tmp_path / "out" / "loaded"))
    assert_matches_sql(extracts.get_rejected_lines(written_df), awkward, rejected_sql)


def test_hidden_extract_files_are_rejected_and_listed(spark, tiny, tmp_path):
    for name in "plain.csv", "_x.csv", ".y.csv", "_SUCCESS":
        (tmp_path / name).write_text("bad")
    with pytest.raises(InvalidInputError, match=r": \.y\.csv, _x\.csv$"):
        ingestion.ingest_csv(spark, tiny, extracts_dir=tmp_path)
    with pytest.raises(InvalidInputError, match=r": \.y\.csv, _x\.csv$"):
        stream_ingest_extracts(spark, tmp_path)


def test_training_csv_header_has_label_before_features(spark, tiny, tmp_path):
    converted_df = ingestion.ingest_arff(spark, tiny, tmp_path)
    written = pd.concat(map(pd.read_csv, (tmp_path / "training").glob("*.csv")))
    assert list(written.columns[:4]) == ["file_name", "line_no", "bad", "utilization"]
    assert len(written) == converted_df.count()


@pytest.mark.parametrize(
    ("name", "message"), [("absent", "does not exist"), ("", "no .csv")]
)
def test_missing_or_empty_extracts_dir_raises(spark, tmp_path, name, message):
    with pytest.raises(MissingInputError, match=message):
        ingestion.ingest_csv(spark, tmp_path, extracts_dir=tmp_path / name)


def test_layouts_over_broadcast_limit_are_joined_in_chunks(spark, awkward, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(extracts, "LINES_PER_CHUNK", 7)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        summary_df = ingestion.rejection_summary(spark, awkward)
        assert_matches_sql(summary_df, awkward, ingestion_sql.REJECTION_SUMMARY)


def test_csv_table_is_interchangeable_with_parquet(spark, tiny, tmp_path):
    loans_table = run_sql(tiny, "FROM loans")
    loans_table.to_pandas().to_csv(tmp_path / "loans.csv", na_rep="NA")
    assert (
        LenderTables(spark, tmp_path).table("loans").columns == loans_table.column_names
    )
    columns = [
        "loan_id",
        "default_target",
        "issue_date",
        *loans.ORIGINATION_NUMERIC_COLUMNS,
    ]
    csv_df, parquet_df = (
        loans.prepare_loans(spark, folder) for folder in (tmp_path, tiny)
    )
    assert_same_rows(
        csv_df.select(columns).toArrow(), parquet_df.select(columns).toArrow()
    )


def test_large_csv_table_is_read_in_multiple_partitions(spark, tiny, tmp_path):
    run_sql(tiny, "FROM outcomes").to_pandas().to_csv(tmp_path / "outcomes.csv")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        outcomes_df = LenderTables(spark, tmp_path).table("outcomes")
        assert outcomes_df.selectExpr("spark_partition_id()").distinct().count() > 5
        assert_matches_sql(outcomes_df, tiny, "FROM outcomes")


def test_job_rejects_output_dir_with_unrelated_files(spark, tiny, tmp_path):
    (tmp_path / "raw").write_text("someone else's work")
    with pytest.raises(InvalidInputError, match="did not write"):
        ingestion.ingest_csv(spark, tiny, tmp_path)
    assert (tmp_path / "raw").read_text() == "someone else's work"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    folder = Folder(spark, str(tmp_path / "table [1]"))
    deduplicate = partial(latest_by, key="id", version="version")
    return KeyedTable(folder, VERSIONED_SCHEMA, deduplicate, max_changes=2)


def read_notes_by_id(table: KeyedTable) -> dict:
    return {row.id: row.note for row in table.read().collect()}


def test_upserts_keep_latest_record_across_compaction(spark, table):
    assert read_notes_by_id(table) == {}
    batches = [
        [(1, 2, "new"), (2, 1, "old")],
        [(1, 1, "late")],
        [(2, 2, None)],
        [(3, 1, "x")] * 2,
    ]
    for batch in batches:
        table.upsert(create_local_df(spark, batch, VERSIONED_SCHEMA))
    assert read_notes_by_id(table) == {1: "new", 2: None, 3: "x"}
    table.compact()
    assert table.read_unmerged().count() == 3
    table.upsert(create_local_df(spark, batches[0], VERSIONED_SCHEMA))
    assert read_notes_by_id(table) == {1: "new", 2: None, 3: "x"}


def test_compacting_small_upserts_does_not_rewrite_base_part(spark, table):
    def list_active_parts() -> list[str]:
        return sorted(
            {file.split("/")[-2] for file in table.read_unmerged().inputFiles()}
        )

    base_df = spark.range(20_000).selectExpr(
        "id", "1 AS version", "md5(string(id)) AS note"
    )
    table.upsert(base_df)
    for version in 2, 3, 4:
        table.upsert(create_local_df(spark, [(7, version, "small")], VERSIONED_SCHEMA))
    assert list_active_parts() == [
        "0000000001-since-0000000001",
        "0000000005-since-0000000002",
    ]
    assert (
        table.read_unmerged().count() == 20_001
        and read_notes_by_id(table)[7] == "small"
    )

    table.upsert(base_df.selectExpr("id", "5 AS version", "sha1(note) AS note"))
    assert list_active_parts() == ["0000000007-since-0000000001"]
    assert (
        table.read().where("version = 5").count()
        == table.read_unmerged().count()
        == 20_000
    )


def test_interrupted_upsert_leaves_table_unchanged(spark, table, tmp_path):
    table.upsert(create_local_df(spark, [(1, 1, "kept")], VERSIONED_SCHEMA))
    uncommitted = pa.table(
        {"id": [1], "version": pa.array([9], pa.int32()), "note": ["half done"]}
    )
    append_backdated_file(
        uncommitted, tmp_path / "table [1]" / "0000000002-since-0000000002"
    )
    assert read_notes_by_id(table) == {1: "kept"}
    table.upsert(create_local_df(spark, [(1, 2, "rerun")], VERSIONED_SCHEMA))
    assert read_notes_by_id(table) == {1: "rerun"}


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(cluster.collect_bounded(spark.range(3), "things", limit=3)) == 3
    with pytest.raises(InvalidInputError, match="at most 3 things"):
        cluster.collect_bounded(spark.range(4), "things", limit=3)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert cluster.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_folder_is_deleted_without_affecting_siblings(spark):
    sibling = Folder.for_output(spark, None, "work")
    sibling.write_json("kept.json", {})
    with Folder.temporary(spark, "work") as scratch:
        assert scratch.write_table("rows", spark.range(3)).count() == 3
    assert sibling.has("kept.json") and not scratch.has()


def test_non_local_master_requires_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        cluster.get_scratch_dir(session)
