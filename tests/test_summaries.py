"""Check profiles built from stored sketches against exact statistics of the source rows."""

from datetime import date

import pandas as pd
import pytest

from riskcard import Folder
from riskcard.plans import profiling
from riskcard.sources.summary_store import SummaryStore
from tests import brute_force
from tests.support import write_derived_tables


def assert_summary_matches_column(row, column: pd.Series) -> None:
    values = column.dropna()
    assert (row.non_null_count, row.missing_count) == (
        len(values),
        len(column) - len(values),
    )
    assert abs(row.unique_count - values.nunique()) <= max(2, 0.05 * values.nunique())
    expected = (
        (values.min(), values.mean(), values.max()) if len(values) else (None,) * 3
    )
    assert (row.min_value, row.mean, row.max_value) == pytest.approx(expected)
    for name, level in {"p01": 0.01, "median": 0.5, "p99": 0.99}.items():
        assert brute_force.is_near_quantile(row[name], values, level, 0.005)


@pytest.mark.parametrize("tables", ["medium", "awkward", "degenerate", "empty"])
def test_profiles_are_within_error_bounds_for_every_span(spark, request, tables):
    tables = request.getfixturevalue(tables)
    sql = (
        "SELECT *, 12 * year(observed_on) + month(observed_on) AS month FROM borrowers"
    )
    borrowers = brute_force.table(tables, sql)
    profiles = profiling.profile_from_summaries(spark, tables).collect()
    assert (
        len({row[:3] for row in profiles})
        == len(profiles)
        == 30 * borrowers.month.nunique()
    )
    for row in profiles:
        months_ago = 12 * row.month_start.year + row.month_start.month - borrowers.month
        lookback = {"month": 0, "trailing_12": 11, "to_date": 9999}[row.span]
        assert_summary_matches_column(
            row, borrowers[row.feature][months_ago.between(0, lookback)]
        )


def test_update_overwrites_only_affected_partitions_and_stays_compact(spark, tmp_path):
    def make_month_df(month: int, n_rows: int):
        return spark.range(n_rows).selectExpr(
            f"make_date(2024, {month}, 9) day", "sqrt(id) x"
        )

    def read_january_files() -> dict:
        files = (tmp_path / "summaries" / "month=2024-01-01").glob("*.parquet")
        return {file.name: file.read_bytes() for file in files}

    store = SummaryStore(Folder(spark, str(tmp_path)))
    store.update(make_month_df(1, 300_000).union(make_month_df(2, 50)), ["x"], "day")
    before = read_january_files()
    store.update(make_month_df(2, 70).union(make_month_df(3, 5)), ["x"], "day")
    assert (
        read_january_files() == before and 0 < sum(map(len, before.values())) < 70_000
    )
    assert_summary_matches_column(
        store.profile(last=date(2024, 2, 1)).first(),
        make_month_df(1, 300_000).union(make_month_df(2, 70)).toPandas().x,
    )
    assert store.profile(first=date(2024, 2, 1)).first().non_null_count == 75


def test_incremental_refresh_recomputes_only_recent_months(spark, tiny, tmp_path):
    update_sql = "SELECT * REPLACE (99::DOUBLE AS age) FROM borrowers"
    updated_dir = write_derived_tables(tiny, tmp_path / "tables", borrowers=update_sql)
    output_dir = tmp_path / "out"
    profiling.profile_from_summaries(spark, tiny, output_dir)
    refreshed_df = profiling.profile_from_summaries(
        spark, updated_dir, output_dir, since=date(2022, 11, 20)
    )
    age_profiles = refreshed_df.where("span = 'month' AND feature = 'age'").collect()
    recomputed_months = {row.month_start for row in age_profiles if row.mean == 99}
    assert recomputed_months == {date(2022, 11, 1), date(2022, 12, 1)}
    n_borrowers = len(brute_force.table(tiny, "FROM borrowers"))
    assert (
        sum(row.non_null_count + row.missing_count for row in age_profiles)
        == n_borrowers
    )
