"""Streaming ingestion of extracts from a landing folder."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskcard.cluster import collect_bounded
from riskcard.errors import MissingInputError
from riskcard.operators.frames import create_local_df
from riskcard.plans.lender import EXTRACT_COLUMNS, LABEL
from riskcard.sources.folder import Folder
from riskcard.sources.text_files import (
    read_extract_lines,
    check_no_hidden_extracts,
    watch_for_extracts,
)
from riskcard.streaming.feeds import BATCH_COLUMN, run_stream
from riskcard.workflow.ingestion import LOADED, ingest

FILES = "files"
FILES_PER_BATCH = 10_000


def stream_ingest_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each CSV or ARFF extract in ``data_dir`` into the raw borrower table exactly once.

    Extracts must appear atomically, for example by being moved into the folder. Invalid lines are
    quarantined with a reason. A hidden extract, which Spark would skip, fails the job at startup
    or on the next batch. Returns the accepted and rejected row counts per file.
    """
    landing_folder = Folder(spark, str(data_dir))
    if not landing_folder.has():
        raise MissingInputError(f"The landing folder does not exist: {data_dir}")
    check_no_hidden_extracts(landing_folder)
    out = Folder.for_output(spark, out_dir, "stream_ingest_extracts")

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        check_no_hidden_extracts(landing_folder)
        new_extracts = _find_new_extracts(files_df, batch_id, out)
        if not new_extracts:
            return
        with Folder.temporary(spark, "lines") as temp_folder:
            lines = read_extract_lines(
                landing_folder, [row.file_name for row in new_extracts], temp_folder
            )
            ingest(lines, EXTRACT_COLUMNS, out, f"{LOADED}/{BATCH_COLUMN}={batch_id}")
        out.write_table(
            f"{FILES}/{BATCH_COLUMN}={batch_id}",
            create_local_df(spark, new_extracts, files_df.schema),
        )

    run_stream(
        watch_for_extracts(landing_folder, FILES_PER_BATCH), process_batch, out, every
    )
    return _count_rows_by_file(out)


def _find_new_extracts(files_df: DataFrame, batch_id: int, out: Folder) -> list[Row]:
    """Return the extracts not loaded by an earlier batch.

    A multi-part extract is loaded in the batch that contains its first part.
    """
    loaded_df = out.read_table_so_far(FILES, f"file_name string, {BATCH_COLUMN} long")
    new_df = files_df.distinct().join(
        loaded_df.where(F.col(BATCH_COLUMN) < batch_id), "file_name", "left_anti"
    )
    return collect_bounded(new_df, "extracts in a batch", FILES_PER_BATCH)


def _count_rows_by_file(out: Folder) -> DataFrame:
    files_df = out.read_table_so_far(FILES, "file_name string")
    schema = f"file_name string, line_no long, {LABEL} int, reason string"
    is_accepted = F.isnotnull("line_no") & F.isnull("reason")
    return (
        files_df.unionByName(
            out.read_table_so_far(LOADED, schema), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            F.count_if(is_accepted).alias("n_accepted"),
            F.count("reason").alias("n_rejected"),
            F.count_if(is_accepted & (F.col(LABEL) == 1)).alias("bads"),
            F.count_if(is_accepted & F.isnull(LABEL)).alias("null_labels"),
        )
    )
