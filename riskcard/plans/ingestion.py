"""Jobs that load and validate source extracts.

They read the ``source_lines`` table, or the raw files in ``extracts_dir`` if it is provided.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskcard.cluster import checkpoint
from riskcard.plans.lender import EXTRACT_COLUMNS, LenderTables
from riskcard.sources.extracts import check_labels, count_rejections, parse_extracts
from riskcard.sources.folder import Folder
from riskcard.workflow.ingestion import ingest
from riskcard.workflow.typed_loading import load_files

TRAINING_CSV = "training"


def ingest_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extracts_dir: str | None = None,
) -> DataFrame:
    """Load CSV extracts into one typed borrower table, and quarantine invalid lines.

    Each file is parsed using its own header, and row-number columns are dropped. A line is rejected
    if it has the wrong field count, a non-numeric feature, or a label other than 0, 1 or
    missing. Returns the accepted rows as written.
    """
    with LenderTables(spark, data_dir).lines(".csv", extracts_dir) as lines_df:
        return ingest(
            lines_df, EXTRACT_COLUMNS, Folder.for_output(spark, out_dir, "ingest_csv")
        )


def ingest_arff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extracts_dir: str | None = None,
) -> DataFrame:
    """Convert ARFF extracts into the training CSV, with the No/Yes label mapped to 0/1.

    Lines are rejected as in ``ingest_csv``, except that the label is required. Returns the
    accepted rows as read back from the CSV.
    """
    with LenderTables(spark, data_dir).lines(".arff", extracts_dir) as lines_df:
        out = Folder.for_output(spark, out_dir, "ingest_arff")
        return out.write_csv(TRAINING_CSV, ingest(lines_df, EXTRACT_COLUMNS, out))


def rejection_summary(
    spark: SparkSession, data_dir: str, extracts_dir: str | None = None
) -> DataFrame:
    """Count the lines ingestion would reject, by file and reason, for the data provider to fix."""
    with LenderTables(spark, data_dir).lines("", extracts_dir) as lines_df:
        return checkpoint(count_rejections(parse_extracts(lines_df, EXTRACT_COLUMNS)))


def validate_target(
    spark: SparkSession, data_dir: str, extracts_dir: str | None = None
) -> DataFrame:
    """Check before ingestion that each CSV file has a label column with only 0, 1 or nulls."""
    with LenderTables(spark, data_dir).lines(".csv", extracts_dir) as lines_df:
        return checkpoint(check_labels(lines_df, EXTRACT_COLUMNS))


def load_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    text_columns: str = "",
) -> DataFrame:
    """Load the CSV and ARFF files in ``data_dir``, with any schema, into typed tables.

    Records with undeclared categories or type mismatches are quarantined. ``text_columns`` is a
    comma-separated list of CSV columns to keep as strings. Returns each column's inferred or
    declared type.
    """
    out = Folder.for_new_output(spark, out_dir, "load_deliveries")
    results = load_files(Folder(spark, str(data_dir)), out, text_columns.split(","))
    return reduce(DataFrame.union, [result.column_types for result in results.values()])
