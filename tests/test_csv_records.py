"""Test CSV record parsing across input splits against ``csv.reader``, using synthetic files."""

import csv
import random
from itertools import pairwise

import pytest
from pyspark.errors import SparkRuntimeException

from riskcard import Folder
from riskcard.operators.frames import create_local_df
from riskcard.sources import csv_records
from riskcard.sources.csv_records import join_lines
from tests.support import assert_same_rows, settings


def joined(spark, files: dict[str, list[str]], lines_per_split: dict[str, int]) -> dict:
    rows = [
        (file, offset // lines_per_split[file], offset, line)
        for file, lines in files.items()
        for offset, line in enumerate(lines)
    ]
    random.Random(0).shuffle(rows)
    lines_df = create_local_df(
        spark, rows, "file string, split_start long, place long, value string"
    )
    records_by_file = {file: [] for file in files}
    for row in sorted(join_lines(lines_df).collect()):
        records_by_file[row.file].append((row.record, row.whole))
    return records_by_file


def parse_with_csv_reader(lines: list[str]) -> list[tuple[str, bool]]:
    """Return (record, is_complete) pairs. An unclosed quote consumes the appended sentinel line."""
    reader = csv.reader([*lines, "end"])
    boundaries = [0, *(reader.line_num for _ in reader)]
    return [
        ("\n".join(lines[start:end]), end <= len(lines))
        for start, end in pairwise(boundaries)
        if start < len(lines)
    ]


def test_random_input_matches_csv_reader_for_any_split_size(spark):
    rng = random.Random(1)
    files = {
        str(i): "".join(rng.choices('",\né', [1 + i % 5, 3, 3, 2], k=150)).split("\n")
        for i in range(600)
    }
    split_sizes = {file: rng.choice([1, 2, 3, 7, 1000]) for file in files}
    expected = {file: parse_with_csv_reader(lines) for file, lines in files.items()}
    assert joined(spark, files, split_sizes) == expected
    assert {records[-1][1] for records in expected.values()} == {True, False}


def test_oversized_record_is_chunked_without_losing_lines(spark, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    oversized_record = ['1,"open', *(f"{i},x" for i in range(1000, 2000)), 'closed"']
    files = dict.fromkeys(["fine", "coarse"], ["id,text", *oversized_record, "2,after"])
    actual = joined(spark, files, {"fine": 3, "coarse": 400})
    assert actual["fine"] == actual["coarse"]
    chunks = [record for record, is_complete in actual["fine"] if not is_complete]
    assert (
        sorted("\n".join(chunks).split("\n")) == sorted(oversized_record)
        and max(map(len, chunks)) < 110
    )
    assert [record for record, is_complete in actual["fine"] if is_complete] == [
        "id,text",
        "2,after",
    ]


def test_split_start_states_read_only_last_line_of_each_split(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,note\n1,"two\nlines"\n\n2,plain\n')
    lines_df = csv_records._with_quote_states(
        csv_records.read_file_lines(spark, str(tmp_path))
    )
    start_states_df = csv_records._resolve_split_start_states(
        Folder(spark, str(tmp_path)).create_table("read", lines_df)
    )
    plan = start_states_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "EqualTo(is_last,true)" in plan
        and "Aggregate" not in plan
        and "value" not in plan
    )
    assert start_states_df.select(
        "case", "base", "open_since", "returns"
    ).collect() == [(0, 0, 0, False)]


def test_empty_input_returns_no_records(spark):
    assert joined(spark, {"empty": []}, {}) == {"empty": []}


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_split_read_matches_spark_multiline_reader(spark, tmp_path, line_break):
    fields = ["", '""', "NA", " padded ", '"a,\n\n""b"""', '"7,x\n8,y"', "é\\"]
    text = "id,a.note\n" + "".join(f"{i},{fields[i % 7]}\n" for i in range(3000))
    (tmp_path / "notes.csv").write_bytes(text.replace("\n", line_break).encode())
    options = {"header": True, "multiLine": True, "escape": '"', "nullValue": "NA"}
    expected_df = spark.read.csv(str(tmp_path / "notes.csv"), **options)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        actual_df = Folder(spark, str(tmp_path)).read_csv("notes.csv", multi_line=True)
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_unclosed_quote_raises_with_file_and_byte_offset(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,note\n1,"open\n2,fine\n')
    with pytest.raises(
        SparkRuntimeException, match="at byte 8 of .*notes.csv leaves a quote open"
    ):
        Folder(spark, str(tmp_path)).read_csv("notes.csv", multi_line=True).collect()
