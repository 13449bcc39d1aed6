"""Helpers for reading feeds as streams, running queries and persisting state across batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskcard.cluster import checkpoint
from riskcard.operators.frames import collect_distinct_values, require_columns
from riskcard.operators.records import filter_by_keys
from riskcard.plans.lender import MONTH_COL
from riskcard.sources.arrivals import create_file_stream_reader
from riskcard.sources.folder import Folder

BATCH_COLUMN = "batch"
BYTES_PER_BATCH = 2**40
SPANS_PER_MERGE = 8


def read_feed(folder: Folder, name: str, schema: str) -> DataFrame:
    """Read a Parquet table as a file stream, splitting any backlog into size-limited batches.

    Columns are validated first, since Spark would read a column missing from the files as null.
    """
    require_columns(folder.read_table(name), StructType.fromDDL(schema).names)
    reader = (
        create_file_stream_reader(folder.spark)
        .schema(schema)
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
    )
    # Use a glob so that the path can be either a single file or a folder.
    return reader.parquet(folder.glob_of(f"{{{name}}}"))


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    out: Folder,
    every: str | None = None,
) -> None:
    """Pass each micro-batch and its id to ``write_batch``, which must be idempotent.

    Returns once all available data is processed. If ``every`` is a trigger interval such as
    ``"5 minutes"``, the query keeps running instead.
    """
    writer = stream.writeStream.foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=out.path_of("progress"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class DeduplicatedTable:
    """A table with one row per key, partitioned by month and batch id.

    Duplicates always fall in the same month, so a batch is deduplicated only against the months
    it contains. A replayed batch overwrites its own partitions.
    """

    folder: Folder
    name: str
    keys: Sequence[str]

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply the ``finish`` transform, then write and return the rows with new keys."""
        keys = list(self.keys)
        new_df = finish(df.dropDuplicates(keys)).withColumn(
            BATCH_COLUMN, F.lit(batch_id).cast("long")
        )
        if self.folder.has(self.name):
            new_df = checkpoint(new_df)
            months = ",".join(map(str, collect_distinct_values(new_df, MONTH_COL)))
            existing_df = self._read(f"{MONTH_COL}={{{months}}}", new_df.schema).where(
                F.col(BATCH_COLUMN) < batch_id
            )
            new_df = new_df.join(
                filter_by_keys(existing_df, new_df, keys), keys, "left_anti"
            )
        self.folder.replace_partitions(self.name, new_df, MONTH_COL, BATCH_COLUMN)
        return self._read(f"{MONTH_COL}=*/{BATCH_COLUMN}={batch_id}", new_df.schema)

    def _read(self, pattern: str, schema: StructType) -> DataFrame:
        """Read the partitions that match a glob, without listing the others."""
        table = self.folder / self.name
        return table.read_parts(table.matching(pattern), schema)


@dataclass(frozen=True)
class KeyedChangelog:
    """A changelog of per-key state, stored by batch so that a replay sees the same prior state.

    Each table covers a range of batches. Every ``SPANS_PER_MERGE`` ranges of equal length are
    compacted into one, leaving older ranges untouched. Both the number of tables read per lookup
    and the number of rewrites per row therefore grow logarithmically with the batch count.

    Attributes:
        folder: The location of the changelog.
        key: The key column.
        resolve: Reduces rows to one per key. Must be insensitive to row order and duplicates.
    """

    folder: Folder
    key: str
    resolve: Callable[[DataFrame], DataFrame]

    def record(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Write a batch, and return the state of its keys before and after applying it."""
        updates_df = self._write(range(batch_id, batch_id + 1), df)
        prior_ranges, (latest_range, *_) = _get_batch_ranges(
            batch_id
        ), _get_batch_ranges(batch_id + 1)
        if ranges_to_compact := [r for r in prior_ranges if r.start in latest_range]:
            self._write(
                latest_range,
                self._read(ranges_to_compact, updates_df.schema).unionByName(
                    updates_df
                ),
            )
        history_df = self._read(prior_ranges, updates_df.schema)
        if batch_id == 0:
            return history_df, updates_df
        before_df = self.resolve(filter_by_keys(history_df, updates_df, [self.key]))
        return before_df, self.resolve(before_df.unionByName(updates_df))

    def _write(self, batch_range: range, df: DataFrame) -> DataFrame:
        sorted_df = self.resolve(df).sortWithinPartitions(self.key)
        return self.folder.write_table(_batch_range_name(batch_range), sorted_df)

    def _read(self, batch_ranges: Sequence[range], schema: StructType) -> DataFrame:
        return self.folder.read_parts(
            [self.folder.path_of(_batch_range_name(r)) for r in batch_ranges], schema
        )


def _get_batch_ranges(n_batches: int) -> list[range]:
    """Return the compacted ranges that cover the first ``n_batches`` batches, latest first."""
    batch_ranges, end, length = [], n_batches, 1
    while end:
        while end % (length * SPANS_PER_MERGE) == 0:
            length *= SPANS_PER_MERGE
        batch_ranges.append(range(end - length, end))
        end -= length
    return batch_ranges


def _batch_range_name(batch_range: range) -> str:
    return f"batches-{batch_range[0]}-{batch_range[-1]}"
