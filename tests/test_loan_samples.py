"""Tests that the vintage samples contain each closed loan with an issue date exactly once."""

from riskcard.plans import loans
from riskcard.sources.folder import Folder
from riskcard.spec import SAMPLE


def test_loans_are_deduplicated_without_sort_aggregation(
    spark, tmp_path, monkeypatch, capsys
):
    # Synthetic loans, each written twice.
    loan_rows = [
        (1, "Dec-2021", "Fully Paid"),
        (2, "Jan-2022", "Charged Off"),
        (3, "Jan-2023", "Fully Paid"),
        (4, None, "Fully Paid"),
        (5, "Jan-2020", "Current"),
    ]
    loans_df = spark.createDataFrame(
        2 * loan_rows, "loan_id long, issue_month string, loan_status string"
    )
    numeric_exprs = [
        f"nullif(loan_id * 1D, 2) AS {name}"
        for name in loans.ORIGINATION_NUMERIC_COLUMNS
    ]
    loans_df.selectExpr("*", *numeric_exprs).write.parquet(
        str(tmp_path / "loans.parquet")
    )
    write_table = Folder.write_table

    def explain_and_write(folder, name, df, partition_by):
        df.explain()
        return write_table(folder, name, df, partition_by)

    monkeypatch.setattr(Folder, "write_table", explain_and_write)
    out_folder = Folder.for_output(spark, tmp_path / "out", "loans")
    samples_df = loans._write_vintage_samples(spark, str(tmp_path), out_folder)

    assert samples_df.columns == [
        loans.KEY,
        SAMPLE,
        loans.LABEL,
        *loans.ORIGINATION_NUMERIC_COLUMNS,
    ]
    assert sorted(row[:4] for row in samples_df.collect()) == [
        (1, "train", 0, 1.0),
        (2, "test", 1, None),
        (3, "out_of_time", 0, 3.0),
    ]
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
