"""Extract ingestion and data quality profiling of the raw table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from riskcard.cluster import checkpoint, run_concurrently
from riskcard.operators import profiling
from riskcard.sources.extracts import (
    DESTINATION,
    ExtractColumns,
    get_accepted_rows,
    parse_extracts,
)
from riskcard.sources.folder import Folder
from riskcard.spec import Dataset

LOADED = "loaded"


def ingest(
    lines: DataFrame, columns: ExtractColumns, out: Folder, name: str = LOADED
) -> DataFrame:
    """Parse lines into a partitioned table, and return the valid rows read back from storage.

    Valid rows go to ``destination=raw``, and rejected rows go to ``destination=quarantine`` with a
    reason. Writing both partitions in one pass avoids caching the lines or parsing them twice.
    """
    return get_accepted_rows(
        out.write_table(name, parse_extracts(lines, columns), [DESTINATION])
    )


def profile(
    raw_df: DataFrame,
    dataset: Dataset,
    rules: Mapping[str, Column],
    long_tailed_cols: Sequence[str],
    out: Folder,
) -> DataFrame:
    """Write the data quality reports for a raw table, and return its column profile.

    ``rules`` and ``long_tailed_cols`` determine the contents of the ``quality_findings`` report.
    """
    count_profile, column_stats = run_concurrently(
        out.spark,
        lambda: profiling.compute_count_profile(raw_df, dataset, rules),
        lambda: checkpoint(
            profiling.column_profile(raw_df, [dataset.label, *dataset.feature_names])
        ),
    )
    findings = profiling.add_tail_statistics(
        count_profile.findings, column_stats, long_tailed_cols
    )
    sentinel_sort_cols = "column_name", "sentinel_value"
    run_concurrently(
        out.spark,
        lambda: out.write_report("column_profile", column_stats, "column_name"),
        lambda: out.write_report("quality_findings", findings),
        lambda: out.write_report(
            "label_distribution", count_profile.labels, dataset.label
        ),
        lambda: out.write_report(
            "sentinel_counts", count_profile.sentinels, *sentinel_sort_cols
        ),
    )
    return column_stats
