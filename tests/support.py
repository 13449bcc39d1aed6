"""Helpers for building test tables and comparing results."""

import math
import os
import time
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

GROWING_TABLES = (
    "borrowers",
    "source_lines",
    "account_scores",
    "applicant_forms",
    "decisions",
    "outcomes",
    "loans",
)
FIXED_SIZE_TABLES = (
    "feature_specs",
    "stored_models",
    "stored_binners",
    "points_cards",
    "partners",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in GROWING_TABLES + FIXED_SIZE_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def write_derived_tables(source: str, target: Path, **replacements: str | None) -> str:
    """Copy the source tables, replacing those given a SQL query and skipping those given None.

    Rows are interleaved across three files per table, so tests cannot rely on row order.
    """
    for name in GROWING_TABLES + FIXED_SIZE_TABLES:
        if sql := replacements.get(name, f"FROM {name}"):
            table = run_sql(source, sql)
            for part in range(3):
                indices = pa.array(reversed(range(part, table.num_rows, 3)), pa.int64())
                append_backdated_file(table.take(indices), target / f"{name}.parquet")
    return str(target)


def append_backdated_file(table: pa.Table, table_dir: Path, days_old: int = 0) -> None:
    """Append a Parquet part file to a table, backdating its mtime by ``days_old`` days."""
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(table, file)
    backdate_file(file, days_old)


def backdate_file(file: Path, days: int) -> None:
    timestamp = time.time() - days * 86_400
    os.utime(file, (timestamp, timestamp))


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing an accumulator each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def write_extracts(
    source: str, output_dir: Path, where: str = "true", line_end: str = "\n"
) -> str:
    """Rebuild the original text files from the ``source_lines`` table."""
    output_dir.mkdir(exist_ok=True)
    sql = f"""SELECT file_name, list(line_text ORDER BY line_no) AS lines
              FROM source_lines WHERE {where} GROUP BY file_name"""
    for file in run_sql(source, sql).to_pylist():
        (output_dir / file["file_name"]).write_bytes(
            line_end.join([*file["lines"], ""]).encode()
        )
    return str(output_dir)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config within a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def read_report(report_dir: Path) -> pd.DataFrame:
    """Read a report from a directory that must contain exactly one CSV file."""
    (file,) = report_dir.glob("*.csv")
    return pd.read_csv(file, float_precision="round_trip")


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in sort_fields]
    pairs = zip(
        actual.sort_by(order).to_pylist(),
        expected.sort_by(order).to_pylist(),
        strict=True,
    )
    for actual_row, expected_row in pairs:
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
