"""Texts stored as flat byte arrays, for vectorized word splitting with NumPy."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskcard.llm.frames import column, columns_except

# Approximate size of each processing block. A longer text is never split across blocks.
BLOCK_BYTES = 1 << 20
SPANS_TYPE = "array<struct<start: long, end: long>>"
# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that each total less than ``budget``, excluding their last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // budget, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from offsets and a data buffer."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Texts:
    """A block of concatenated UTF-8 texts, each terminated by a newline."""

    def __init__(self, texts: Sequence[bytes]):
        self.each = texts
        self.raw = b"\n".join([*texts, b""])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = sizes_to_offsets([len(text) + 1 for text in texts])

    def __len__(self) -> int:
        return len(self.each)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased, which preserves byte offsets."""
        return Texts([text.lower() for text in self.each])

    def flags(self, char_class: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.raw.translate(char_class), bool)

    def count(self, char_class: bytes) -> np.ndarray:
        """Count the bytes of each text in ``char_class``, which must exclude the newline."""
        return np.add.reduceat(self.flags(char_class), self.bounds[:-1], dtype=np.int64)

    def words(self, char_class: bytes) -> "Words":
        """Split into maximal runs of bytes in ``char_class``, which must exclude the newline."""
        in_word = self.flags(char_class)
        starts, ends = runs(in_word)
        return Words(
            self.data, in_word, starts, ends, np.searchsorted(starts, self.bounds)
        )


@dataclass(frozen=True)
class Words:
    """The words of a block. Text ``i`` has the word indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def count(self, mask: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, optionally only those selected by a per-word mask."""
        return np.diff(
            self.bounds if mask is None else sizes_to_offsets(mask)[self.bounds]
        )

    def where(self, mask: np.ndarray) -> "Words":
        """Return only the words selected by ``mask``, reindexed consecutively."""
        starts, ends = self.starts[mask], self.ends[mask]
        in_word = ranges_to_mask(starts, ends, len(self.data))
        return Words(
            self.data, in_word, starts, ends, sizes_to_offsets(mask)[self.bounds]
        )

    def array(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            sizes_to_offsets(self.ends - self.starts), self.data[self.inside]
        )

    def numbered_by(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index. Unknown words map to ``len(vocabulary)``."""
        indices = pc.index_in(self.array(), value_set=vocabulary).fill_null(
            len(vocabulary)
        )
        return indices.to_numpy().astype(np.int64)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each index range, joined by single spaces."""
        keep_mask = self.inside.copy()
        keep_mask[self.ends] = True
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        spaced = self.data[keep_mask]
        spaced[offsets[1:] - 1] = ord(" ")
        joined = spaced.tobytes()
        ranges = zip(
            offsets[starts].tolist(), (offsets[ends] - 1).tolist(), strict=True
        )
        return (joined[start:end] for start, end in ranges)


def utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(text_col).cast("string"), F.lit("")).cast("binary")


def iter_text_blocks(
    texts: pa.Array, size: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split an Arrow array of ``utf8_bytes`` values into ``(row slice, block)`` pairs."""
    for row_slice in slice_by_budget(pc.binary_length(texts).to_numpy(), size):
        yield row_slice, Texts(texts[row_slice].to_pylist())


def with_text_fields(
    df: DataFrame,
    text_col: str,
    schema_ddl: str,
    compute: Callable[..., Mapping[str, Any]],
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by calling ``compute`` on each block of ``Texts``.

    ``extra_cols`` are passed to ``compute`` as Arrow arrays. No other column leaves the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def text_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extras = batch.flatten()
            for row_slice, block in iter_text_blocks(texts):
                values = compute(block, *[extra[row_slice] for extra in extras])
                arrays = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    inputs = [
        col.alias(f"_{i}") for i, col in enumerate([utf8_bytes(text_col), *extra_cols])
    ]
    # A generator blocks predicate pushdown, so filtering on the new columns won't rerun the UDF.
    new_cols = F.inline(F.array(text_fields(F.struct(*inputs))))
    return df.select(*columns_except(df, schema.names), new_cols)


def remove_spans(text_col: str, spans: Column) -> Column:
    """Remove byte ranges (``SPANS_TYPE``) from a text. They must be sorted and non-overlapping."""
    raw = utf8_bytes(text_col)
    kept_segments = F.zip_with(
        F.array_prepend(spans["end"], F.lit(0).cast("long")),
        F.array_append(spans["start"], F.length(raw).cast("long")),
        lambda start, end: raw.substr(
            (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    cleaned = F.array_join(kept_segments.cast("array<string>"), "")
    return F.when(F.size(spans) > 0, cleaned).otherwise(column(text_col))
