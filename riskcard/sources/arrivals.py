"""Incremental ingestion that detects new data by file arrival, not by dates in the records."""

from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riskcard.cluster import checkpoint
from riskcard.operators.frames import create_local_df
from riskcard.sources.folder import Folder

FILES_PER_PORTION = 10_000

_FILES_SCHEMA = "path string, length long, modified long"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its age.

    By default Spark skips files modified more than a week before the newest one, and a file that
    is moved into place keeps its modification time. The trade-off is that entries are never
    evicted from Spark's record of seen files.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def iter_new_file_filters(
    source: Folder, table_names: Sequence[str], out: Folder, log_table: str
) -> Iterator[Column]:
    """Yield one row filter per batch of files not yet recorded in ``log_table``.

    Each filter applies to any of the named tables, provided the table is opened after the filter
    is yielded, and prunes all other files from the scan. A batch is logged only when the next one
    is requested, so a batch that failed to load is retried on the next run. Rewritten files are
    also reprocessed.
    """
    source.require(*table_names, what="table")
    reader = source.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    path_col = F.col("_metadata.file_path")
    files_df = reader.load([*map(source.source_of, table_names)]).select(
        path_col.alias("path"),
        "length",
        F.unix_millis("modificationTime").alias("modified"),
    )
    if not out.has(log_table):
        files_df = checkpoint(files_df)
        yield F.lit(True)
        out.append_table(log_table, files_df)
        return
    files_df = checkpoint(
        files_df.join(
            out.read_table(log_table, _FILES_SCHEMA), files_df.columns, "left_anti"
        )
    )
    for batch in batched(files_df.toLocalIterator(), FILES_PER_PORTION):
        yield path_col.isin([file.path for file in batch])
        out.append_table(
            log_table, create_local_df(source.spark, batch, _FILES_SCHEMA).coalesce(1)
        )
