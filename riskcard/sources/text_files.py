"""Read a folder of CSV and ARFF extracts as a table of numbered lines.

An extract is a single file or a folder of ``part-`` files, as written by a distributed job. Large
files are split across tasks like any other input, and still get exact line numbers.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskcard.cluster import broadcast_if_small
from riskcard.errors import InvalidInputError, MissingInputError
from riskcard.sources.arrivals import create_file_stream_reader
from riskcard.sources.folder import Folder

EXTRACT_GLOB = "*.{csv,arff}"

_EXTRACT_NAME = r"([^/]+\.(?:csv|arff))(?:/[^/]+)?$"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@contextmanager
def read_lines(
    spark: SparkSession, folder: str, suffix: str = ""
) -> Iterator[DataFrame]:
    """Yield ``file_name``, ``line_no`` and ``line_text`` for all extracts, or those with ``suffix``.

    The DataFrame is only valid inside the ``with`` block.
    """
    source = Folder(spark, folder)
    pattern = f"*{suffix}" if suffix else EXTRACT_GLOB
    if not source.has():
        raise MissingInputError(f"The folder of extracts does not exist: {folder}")
    if not source.matching(pattern):
        raise MissingInputError(
            f"There is no {suffix or '.csv or .arff'} extract in {folder}"
        )
    check_no_hidden_extracts(source, pattern)
    with Folder.temporary(spark, "lines") as temp_folder:
        yield _number_lines(spark.read.text(source.glob_of(pattern)), temp_folder)


def check_no_hidden_extracts(source: Folder, pattern: str = EXTRACT_GLOB) -> None:
    """Raise an error listing any hidden extracts, which Spark's readers would silently skip."""
    if hidden_names := [
        path.rpartition("/")[2] for path in source.matching(f"[._]{pattern}")
    ]:
        raise InvalidInputError(
            f"Rename these extracts in {source.path}, as Spark reads no name that starts with a "
            f"dot or an underscore: {', '.join(hidden_names)}"
        )


def read_extract_lines(
    source: Folder, file_names: Sequence[str], temp_folder: Folder
) -> DataFrame:
    """Read the named extracts like ``read_lines``. The result is valid while ``temp_folder`` exists."""
    return _number_lines(
        source.spark.read.text([*map(source.source_of, file_names)]), temp_folder
    )


def watch_for_extracts(source: Folder, files_per_batch: int) -> DataFrame:
    """Return a stream with the ``file_name`` of each new extract, possibly with duplicates.

    File contents are excluded. If a name contains a glob character, as in ``extract[1].csv``,
    Spark's file stream delivers the whole batch repeatedly, and the copies are indistinguishable.
    """
    reader = create_file_stream_reader(source.spark).option(
        "maxFilesPerTrigger", files_per_batch
    )
    files = reader.load(
        source.glob_of(EXTRACT_GLOB), format="binaryFile", schema=_BINARY_FILE_SCHEMA
    )
    return files.select(F.regexp_extract("path", _EXTRACT_NAME, 1).alias("file_name"))


def url_decode_path(path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _number_lines(text_df: DataFrame, temp_folder: Folder) -> DataFrame:
    """Number the lines of each extract from 1, without sorting them.

    Spark assigns consecutive ids within an input split, so a per-split offset converts ids to
    line numbers. The ids are materialized in ``temp_folder`` first, since a second scan could
    produce different splits.
    """
    lines_with_ids = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
        F.monotonically_increasing_id().alias("id"),
    )
    lines = temp_folder.write_table("lines", lines_with_ids)

    file_name = url_decode_path(F.regexp_extract("path", _EXTRACT_NAME, 1))
    file_window = Window.partitionBy("file_name").orderBy("path", "split_start")
    split_offsets = (
        lines.groupBy("path", "split_start")
        .agg(F.max("id").alias("last_id"), F.count("*").alias("n_lines"))
        .withColumn("file_name", file_name)
        .withColumn("shift", F.sum("n_lines").over(file_window) - F.col("last_id"))
    )
    return lines.join(
        broadcast_if_small(split_offsets), ["path", "split_start"]
    ).select("file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line_text")
