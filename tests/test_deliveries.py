"""Tests for typed CSV and ARFF loading. All records and corrupted lines are synthetic."""

import math
from collections import Counter
from datetime import date
from itertools import product

import pytest

from riskcard import Folder
from riskcard.errors import InvalidInputError, MissingInputError
from riskcard.operators.frames import create_local_df
from riskcard.plans.ingestion import load_deliveries
from riskcard.sources.deliveries import write_arff, write_csv
from riskcard.workflow.typed_loading import load_files
from tests.support import assert_same_rows, settings

TEXT_FRAGMENTS = [
    "",
    " ",
    "\t",
    ",",
    '"',
    "'",
    "\\",
    "n",
    "\n",
    "\r",
    "?",
    "%",
    "{",
    "#",
    "\x00",
    "é\U0001f600",
]
EDGE_CASE_TEXTS = [
    None,
    "NA",
    "@data",
    "007",
    "it's, \\ " * 40_000,
    *map("".join, product(TEXT_FRAGMENTS, repeat=3)),
]


def load(spark, tmp_path, **files: str) -> dict:
    (tmp_path / "in [1]").mkdir(exist_ok=True)
    for name, text in files.items():
        (tmp_path / "in [1]" / name.replace("_", " 100%.")).write_bytes(text.encode())
    return load_files(
        Folder(spark, str(tmp_path / "in [1]")), Folder(spark, str(tmp_path / "out"))
    )


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the executed plan of each created table, keyed by its last two path segments."""
    plans, create_table = {}, Folder.create_table

    def create_table_spy(folder, name, df):
        key = "/".join(folder.path_of(name).split("/")[-2:])
        plans[key] = df._jdf.queryExecution().executedPlan().toString()
        return create_table(folder, name, df)

    monkeypatch.setattr(Folder, "create_table", create_table_spy)
    return plans


def test_edge_case_values_round_trip_through_csv_and_arff(spark, tmp_path):
    numbers = [None, 0.1, 1 / 3, -1e-310, 1.7e308, 2.0**60, math.inf]
    rows = [
        (2**62 + i, text, numbers[i % 7], EDGE_CASE_TEXTS[-i])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = create_local_df(
        spark, rows, 'id long, `it\'s, "odd"` string, x double, last string'
    )
    landing = Folder(spark, str(tmp_path / "in [1]"))
    write_csv(df.repartition(3), landing / "all.csv")
    write_arff(df.repartition(3), landing / "all.arff", "odd texts")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        loaded = load(spark, tmp_path)
    assert list(loaded) == ["csv", "arff"]
    for result in loaded.values():
        assert result.quarantine.collect() == []
        assert_same_rows(result.rows.toArrow(), df.toArrow())


def test_csv_uses_per_file_headers_and_infers_lossless_types(spark, tmp_path):
    loaded = load(
        spark,
        tmp_path,
        a_csv="id,rate,zip,due,paid,note\n"
        '1,0.5,007,2024-02-29,TRUE,"x, y"\n2,NA,12,,false,NA\n3,4\n',
        b_csv='note,id,paid\r\n"two\r\nlines",4,maybe\r\n"",5,\r\n',
    )["csv"]
    assert sorted(loaded.rows.collect()) == [
        (1, 0.5, "007", date(2024, 2, 29), "TRUE", "x, y"),
        (2, None, "12", None, "false", "NA"),
        (4, None, None, None, "maybe", "two\nlines"),
        (5, None, None, None, None, ""),
    ]
    column_types = [row.kind for row in loaded.column_types.collect()]
    assert (
        column_types
        == "bigint double string date boolean string string bigint string".split()
    )
    (rejected,) = loaded.quarantine.collect()
    assert (rejected.reason, rejected.record) == ("malformed record", "3,4")
    assert rejected.file.endswith("/a 100%.csv")


def test_arff_values_are_validated_against_per_file_headers(spark, tmp_path):
    first_arff = """% a remark\r
        @RELATION loans
        @attribute id integer
        @Attribute 'home owner'{ yes , 'no, rents',"?"}
        @attribute due DATE "yyyy-MM-dd"\r
        @data
        1, yes ,2024-01-31 % a remark\r
        2,'no, rents',?
        3,'?',"2024-02-01"
        4,Yes,?
        5,'yes ',never
        6.5,?,?
        7,?,never
        8,yes
        9,'yes,?
        {0 10, 2 ?}
        { 2 2024-03-09, 1 'no, rents'} % the id is 0
        {0 13, 0 14}
        {3 15}
        """
    second_arff = (
        "@attribute 'home owner' {Yes}\n@attribute id integer\n@data\nYes,11\nyes,12\n"
    )
    loaded = load(spark, tmp_path, a_arff=first_arff, b_arff=second_arff)["arff"]
    assert sorted(
        loaded.rows.selectExpr("id", "`home owner`", "day(due)").collect()
    ) == [
        (0, "no, rents", 9),
        (1, "yes", 31),
        (2, "no, rents", None),
        (3, "?", 1),
        (10, "yes", None),
        (11, "Yes", None),
    ]
    assert sorted(row[1:4] for row in loaded.quarantine.collect()) == [
        *[("malformed record", None, None)] * 4,
        ("not of type date", "due", "never"),
        ("not of type integer", "id", "6.5"),
        *[
            ("undeclared level", "home owner", level)
            for level in ("Yes", "yes", "yes ")
        ],
    ]


def test_large_csv_with_single_line_records_is_split_across_tasks(spark, tmp_path):
    texts = [None, "", " ", 'a, "b"', "\\"]
    fields = ["", '""', " ", '"a, ""b"""', "\\"]
    lines = "".join(f"{row_id},{fields[row_id % 5]}\n" for row_id in range(9000))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        df = load(spark, tmp_path, a_csv="id,text\n" + lines)["csv"].rows
    assert dict(df.collect()) == {row_id: texts[row_id % 5] for row_id in range(9000)}
    assert len(df.inputFiles()) > 3


def test_large_csv_with_multiline_records_is_split_across_tasks(spark, tmp_path):
    texts = [
        "plain",
        "two\nlines",
        '\n\n"\n',
        '1,looks\n2,"like"\n3,records',
        "\uffff\r\n",
        "",
    ]
    expected = {row_id: texts[row_id % 6] for row_id in range(6000)} | {
        3000: "7,x\n" * 30_000
    }
    fields = {row_id: text.replace('"', '""') for row_id, text in expected.items()}
    lines = "".join(f'{row_id},"{field}"\n' for row_id, field in fields.items())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        loaded = load(spark, tmp_path, a_csv="id,text\n" + lines)["csv"]
    assert sorted(loaded.rows.collect()) == sorted(expected.items())
    assert loaded.quarantine.isEmpty() and len(loaded.rows.inputFiles()) > 1


def test_mid_field_quote_is_literal_and_unclosed_quote_is_quarantined(spark, tmp_path):
    text = 'id,text\n1,5" disk\n\n2,"a\nb"\n3,"c\nd",extra\n4,"never closed\n5,lost\n'
    loaded = load(spark, tmp_path, a_csv=text)["csv"]
    assert sorted(loaded.rows.collect()) == [(1, '5" disk'), (2, "a\nb")]
    rejected = sorted(row.record for row in loaded.quarantine.collect())
    assert rejected == ['3,"c\nd",extra', '4,"never closed\n5,lost']


def test_wide_csv_is_validated_without_codegen_fallback(spark, tmp_path):
    text = ",".join(f"x{i}" for i in range(20)) + "\n" + ",".join(["1.5"] * 20) + "\n"
    with settings(spark, {"spark.sql.codegen.fallback": "false"}):
        assert load(spark, tmp_path, a_csv=text)["csv"].rows.collect() == [(1.5,) * 20]


def test_values_are_not_revalidated_on_write(spark, tmp_path, written_plans):
    arff = "@attribute id integer\n@attribute x real\n@data\n1,0.5\n2,oops\n"
    loaded = load(spark, tmp_path, a_csv="id,x\n1,0.5\n2\n", a_arff=arff)
    for file_format, result in loaded.items():
        assert result.rows.collect() == [(1, 0.5)] and result.quarantine.count() == 1
        assert (
            "RLIKE"
            not in written_plans[f"{file_format}/rows"]
            + written_plans[f"{file_format}/quarantine"]
        )
    assert "PushedFilters: [IsNotNull(record)]" in written_plans["csv/quarantine"]


def test_loads_null_ids_duplicates_padded_values_and_all_null_records(spark, tmp_path):
    csv = 'id,x,note\n1, 2.5 ,a\n1, 2.5 ,a\n,NA,""\n,,\n\n +7 ,1e2,NA\n'
    header = "@attribute id integer\n@attribute x real\n@attribute note string\n@data\n"
    arff = header + "1,' 2.5 ',a\n1,' 2.5 ',a\n?,?,''\n?,?,?\n\n' +7 ',1e2,NA\n"
    expected = [
        (1, 2.5, "a"),
        (1, 2.5, "a"),
        (None, None, ""),
        (None,) * 3,
        (7, 100.0, "NA"),
    ]
    for result in load(spark, tmp_path, a_csv=csv, a_arff=arff).values():
        assert Counter(map(tuple, result.rows.collect())) == Counter(expected)
        assert result.quarantine.isEmpty()


def test_empty_table_preserves_columns(spark, tmp_path):
    empty_df = create_local_df(spark, [], "id long, x string")
    landing = Folder(spark, str(tmp_path))
    write_csv(empty_df, landing / "none.csv")
    write_arff(empty_df, landing / "none.arff", "none", {"x": ["a"]})
    column_types = [row.kind for row in load_deliveries(spark, tmp_path).collect()]
    assert column_types == ["string", "string", "integer", "nominal"]


def test_missing_or_invalid_input_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(MissingInputError, match="does not exist"):
        load_deliveries(spark, tmp_path / "nowhere")
    with pytest.raises(MissingInputError, match="no .csv or .arff file"):
        load(spark, tmp_path)
    with pytest.raises(InvalidInputError, match="never replaces"):
        load_deliveries(spark, tmp_path, out_dir=tmp_path)
    with pytest.raises(InvalidInputError, match="type of attribute 'bag'"):
        load(spark, tmp_path, a_arff="@attribute bag relational\n@data\n")
