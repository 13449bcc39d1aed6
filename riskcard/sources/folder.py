"""Read and write tables, reports and small files in a folder on any Spark-supported file system."""

import io
import json
import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from riskcard.cluster import checkpoint, new_scratch_path
from riskcard.errors import InvalidInputError, MissingInputError
from riskcard.operators.frames import create_local_df
from riskcard.sources.csv_records import read_file_lines, parse_records

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches the default names that Spark and pandas give to unnamed columns.
_UNNAMED = re.compile(r"_c\d+$|unnamed", re.IGNORECASE)


@dataclass(frozen=True)
class Folder:
    """Named entries under a base path. A write overwrites only the entry with that name."""

    spark: SparkSession
    path: str

    @classmethod
    def for_output(cls, spark: SparkSession, path: str | None, job: str) -> "Folder":
        """Return the output folder at ``path``, or a new one in shared scratch space if it is None.

        A rerun overwrites a job's outputs. To avoid overwriting unrelated data, the given folder
        must be new, empty or previously written by the same job.
        """
        if path is None:
            return cls(spark, new_scratch_path(spark, job))
        folder = cls(spark, str(path))
        marker_file = f"_{job}.json"
        if not folder.has(marker_file):
            if folder.matching("*"):
                raise InvalidInputError(f"{path} holds files that {job} did not write")
            folder.write_json(marker_file, {"written_by": job})
        return folder

    @classmethod
    def for_new_output(
        cls, spark: SparkSession, path: str | None, job: str
    ) -> "Folder":
        """Like ``for_output``, but require a new or empty folder, for jobs that never overwrite."""
        if path is not None and cls(spark, str(path)).matching("*"):
            raise InvalidInputError(
                f"{path} is not empty, and {job} never replaces anything"
            )
        return cls.for_output(spark, path, job)

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, purpose: str) -> Iterator["Folder"]:
        """Yield a new, uniquely named folder in shared scratch space and delete it on exit.

        Unlike checkpoints, tables written here are columnar, which speeds up repeated scans.
        """
        folder = cls(spark, new_scratch_path(spark, purpose))
        fs, hadoop_path = folder._locate(folder.path)
        fs.mkdirs(hadoop_path)
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def source_of(self, name: str) -> str:
        """Return an entry's path with glob characters escaped for Spark's readers."""
        return _escape_glob(self.path_of(name))

    def glob_of(self, pattern: str) -> str:
        """Return a glob pattern under this folder, with the folder's own path escaped."""
        return _escape_glob(self.path_of("")) + pattern

    def has(self, name: str = "") -> bool:
        """Return whether the entry exists, or the folder itself if no name is given."""
        fs, path = self._locate(self.path_of(name))
        return fs.exists(path)

    def matching(self, pattern: str) -> list[str]:
        """List the paths in the folder that match a glob pattern."""
        fs, path = self._locate(self.glob_of(pattern))
        return sorted(
            status.getPath().toString() for status in fs.globStatus(path) or []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        fs, path = self._locate(self.path)
        return fs.getContentSummary(path).getLength()

    def require(self, *names: str, what: str = "input") -> None:
        """Raise ``MissingInputError`` if any entries are missing, listing all that are."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingInputError(
                f"Missing {what} in {self.path}: {', '.join(missing)}"
            )

    def read_table(
        self, name: str, schema: str | StructType | None = None
    ) -> DataFrame:
        """Read a Parquet table, which must exist."""
        self.require(name, what="table")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.source_of(name))

    def read_csv(
        self, name: str, types_ddl: str | None = None, multi_line: bool = False
    ) -> DataFrame:
        """Read a well-formed CSV table, dropping unnamed index columns.

        Columns are strings unless declared in ``types_ddl``, in any order, which avoids a schema
        inference pass. Empty fields and ``NA`` are null. Large files are split across tasks. With
        ``multi_line``, which lets quoted fields span lines, this requires materializing the lines.
        """
        self.require(name, what="table")
        options = {"multiLine": multi_line, "nullValue": "NA", **_CSV_OPTIONS}
        df = self.spark.read.csv(self.source_of(name), **options)
        if multi_line:
            df = _read_multiline_csv(
                self.spark, self.source_of(name), df.columns, options
            )
        df = df.drop(*filter(_UNNAMED.match, df.columns))
        schema = StructType.fromDDL(types_ddl) if types_ddl else []
        return df.withColumns(
            {
                f.name: _cast_text(df[f.name], f.dataType)
                for f in schema
                if f.name in df.columns
            }
        )

    def read_parts(self, paths: Sequence[str], schema: str | StructType) -> DataFrame:
        """Read subfolders, as returned by ``matching``, as one table. ``paths`` may be empty."""
        if not paths:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(_escape_glob, paths))

    def read_table_so_far(self, name: str, schema: str) -> DataFrame:
        """Read the ``schema`` columns of an incremental table; empty if it does not exist yet."""
        empty_df = create_local_df(self.spark, [], schema)
        return (
            self.read_table(name, schema).select(empty_df.columns)
            if self.has(name)
            else empty_df
        )

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back, so that it is computed only once."""
        df.write.parquet(
            self.path_of(name), mode="overwrite", partitionBy=[*partition_by]
        )
        return self.read_table(name, df.schema).select(df.columns)

    def create_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``write_table``, but fail instead of overwriting if the entry already exists."""
        df.write.parquet(self.path_of(name), partitionBy=[*partition_by])
        return self.read_table(name, df.schema)

    def append_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a Parquet table, creating it if needed."""
        df.write.parquet(self.path_of(name), mode="append", partitionBy=[*partition_by])

    def replace_partitions(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.path_of(name), mode="overwrite", partitionBy=[*partition_by]
        )

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of any size as CSV files with headers, and read it back."""
        df.write.csv(self.path_of(name), mode="overwrite", **_CSV_OPTIONS)
        return self.spark.read.csv(self.source_of(name), df.schema, **_CSV_OPTIONS)

    def write_report(
        self, name: str, summary: DataFrame, *order_by: Column | str
    ) -> None:
        """Write a human-readable summary as a single, sorted CSV file."""
        report = summary.repartition(1)
        if order_by:
            report = report.sortWithinPartitions(*order_by)
        report.write.csv(self.path_of(name), mode="overwrite", **_CSV_OPTIONS)

    def keep_report(
        self, name: str, summary: DataFrame, *order_by: Column | str
    ) -> DataFrame:
        """Like ``write_report``, but also return the summary checkpointed to avoid recomputation."""
        summary = checkpoint(summary)
        self.write_report(name, summary, *order_by)
        return summary

    def read_report(self, name: str) -> pd.DataFrame:
        """Read a summary written by ``write_report`` into pandas for display."""
        self.require(name, what="report")
        (path,) = (self / name).matching("*.csv")
        text = (self / name).read_text(path.rpartition("/")[2])
        return pd.read_csv(io.StringIO(text), keep_default_na=False, na_values=[""])

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        fs, path = self._locate(self.path_of(name))
        with closing(fs.create(path, True)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file, which must exist."""
        self.require(name, what="document")
        fs, path = self._locate(self.path_of(name))
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON file. Floats keep full precision."""
        text = json.dumps(document, indent=2, ensure_ascii=False, allow_nan=False)
        self.write_text(name, text + "\n")

    def read_json(self, name: str) -> Any:
        """Read a JSON file, which must exist."""
        return json.loads(self.read_text(name))

    def read_json_if_whole(self, name: str) -> Any | None:
        """Read a JSON file, or return None if it is missing or truncated by an interrupted job."""
        try:
            return self.read_json(name)
        except (MissingInputError, json.JSONDecodeError, UnicodeDecodeError):
            return None

    def _locate(self, location: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def _read_multiline_csv(
    spark: SparkSession, path: str, names: list[str], options: dict
) -> DataFrame:
    """Read a multiline CSV table as string columns. An unclosed quote raises an error."""
    schema = ", ".join(f"_{i} string" for i in range(len(names)))
    records = parse_records(read_file_lines(spark, path), schema, options)
    error_message = F.format_string(
        "The record at byte %d of %s leaves a quote open", "start", "file"
    )
    parsed = F.when(F.col("whole"), F.col("parsed")).otherwise(
        F.raise_error(error_message)
    )
    # The generator blocks predicate pushdown, so downstream filters never re-parse a record.
    return records.select(F.inline(F.array(parsed))).toDF(*names)


def _cast_text(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``. Accepts integers like ``1.0``, as pandas writes with nulls."""
    return (
        text.cast("decimal(20, 0)") if isinstance(data_type, IntegralType) else text
    ).cast(data_type)


def _escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
