"""A Parquet table with one current row per key and support for atomic upserts."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from riskcard.sources.folder import Folder

# A part's name holds its sequence number and that of the oldest part compacted into it.
_PART_GLOB = "[0-9]*-since-[0-9]*"
_PART_NAME_PATTERN = re.compile(r"(\d+)-since-(\d+)(?:/_SUCCESS)?$")


class _Part(NamedTuple):
    number: int
    since: int

    @property
    def name(self) -> str:
        return f"{self.number:010}-since-{self.since:010}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that stores each batch of changes as a part in its own folder.

    The cost of an upsert is proportional to the new rows. A part becomes visible only once Spark
    writes its ``_SUCCESS`` marker, so an interrupted upsert leaves the table unchanged. Recent
    parts are compacted periodically, but an older part is included only once the later changes are
    as large as it is. Compaction cost therefore scales with the changes, not with the table size.

    Nothing is deleted: in-flight reads stay valid, and compacted parts are left to the retention
    policy. Concurrent writers are not supported.

    Attributes:
        folder: The table's location.
        schema: The table's schema.
        resolve: Deduplicates rows to the current one per key, regardless of order or repetition.
            This makes replayed and out-of-order upserts safe.
        cluster_by: Columns to sort each file by, so that filters on them can skip most of the data.
        max_changes: The maximum number of recent parts before compaction is triggered.
    """

    folder: Folder
    schema: str | StructType
    resolve: Callable[[DataFrame], DataFrame]
    cluster_by: Sequence[str] = ()
    max_changes: int = 24

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return a snapshot of the current rows as of this call.

        ``predicate`` is applied before the merge, so it must only reference columns that never
        change for a key.
        """
        parts = self._live_parts()
        df = (
            self._stored(parts)
            if predicate is None
            else self._stored(parts).where(predicate)
        )
        return self.resolve(df) if len(parts) > 1 else df

    def read_unmerged(self) -> DataFrame:
        """Read without deduplicating, which avoids a shuffle but may include superseded rows."""
        return self._stored(self._live_parts())

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert rows into the table and return them as written, deduplicated by key."""
        written_df = self._add(df)
        recent_parts = self._live_parts()
        if len(recent_parts) > self.max_changes:
            sizes = [(self.folder / part.name).size() for part in recent_parts]
            while sizes and sizes.pop(0) > sum(sizes):
                del recent_parts[0]
        if len(recent_parts) > self.max_changes:
            self._add(self._stored(recent_parts), since=recent_parts[0].since)
        return written_df

    def compact(self) -> None:
        """Compact all current rows into a single part that any Parquet reader can use directly."""
        self._add(self.read_unmerged(), since=1)

    def _add(self, df: DataFrame, since: int | None = None) -> DataFrame:
        next_number = 1 + max(
            (part.number for part in self._parts(_PART_GLOB)), default=0
        )
        part = _Part(next_number, since or next_number)
        df = self.resolve(df)
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.cluster_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self.folder.path_of(part.name))
        return self._stored([part])

    def _stored(self, parts: Sequence[_Part]) -> DataFrame:
        paths = [self.folder.path_of(part.name) for part in parts]
        return self.folder.read_parts(paths, self.schema)

    def _live_parts(self) -> list[_Part]:
        """List the committed parts that have not been compacted into a later one, oldest first."""
        live_parts = []
        for part in reversed(self._parts(f"{_PART_GLOB}/_SUCCESS")):
            if not live_parts or part.number < live_parts[0].since:
                live_parts.insert(0, part)
        return live_parts

    def _parts(self, pattern: str) -> list[_Part]:
        matches = map(_PART_NAME_PATTERN.search, self.folder.matching(pattern))
        return [_Part(int(match[1]), int(match[2])) for match in matches]
