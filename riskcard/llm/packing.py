"""Harmonic bin packing of tokenised documents into training sequences.

A piece is in size class ``j`` if at most ``j`` pieces of its length fit into a sequence. A sequence
of that class holds exactly ``j`` pieces, so each task keeps one open bin per class and needs no
coordination with other tasks. Only the last class, which holds the shortest pieces, is filled by
total length. The job runs in a single pass without a shuffle and tokenises each text once.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.errors import InvalidInputError
from riskcard.llm.frames import column
from riskcard.llm.row_streams import map_batches
from riskcard.llm.texts import iter_text_blocks, utf8_bytes
from riskcard.llm.tokenizing import BLOCK_BYTES, ID_BYTES, CachingEncoder, as_bytes
from riskcard.llm.workers import cache_per_worker

# Size class of the few sequences that hold a task's leftover pieces.
MIXED_SIZE_CLASS = 0
# A sequence id is the partition id followed by a per-partition counter of this many bits.
COUNTER_BITS = 33


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    A piece near the lower bound of its size class would leave much of a sequence empty. If the
    wasted fraction would exceed ``max_waste``, the piece is split at the upper bound of the next
    class and the remainder is reclassified. At 0.5, only documents longer than a sequence are split.
    """

    capacity: int = 2048
    n_classes: int = 32
    max_waste: float = 0.05
    end_id: int = 1
    pad_id: int = 0

    def class_of(self, length: int) -> int:
        return min(self.capacity // length, self.n_classes)

    def cut(self, n_tokens: int) -> Iterator[int]:
        """Yield the lengths of the pieces that a document is split into."""
        while n_tokens:
            length = min(n_tokens, self.capacity)
            size_class = self.class_of(length)
            if (
                size_class < self.n_classes
                and size_class * length < (1 - self.max_waste) * self.capacity
            ):
                length = self.capacity // (size_class + 1)
            yield length
            n_tokens -= length


@dataclass(frozen=True)
class _Piece:
    doc_id: Any
    doc_tokens: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    packing: PackingConfig = PackingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise the texts, append ``end_id`` to each, and pack them into one row per sequence.

    The output columns are ``sequence_id``, ``size_class``, ``n_tokens``, ``token_ids`` and
    ``pieces``, which records the source of each piece. Token ids are little-endian unsigned 32-bit
    integers. Sequences are padded to the capacity unless their length is a power of two, which can
    be batched as is. The tokenizer file only needs to exist on the driver.

    A null or empty text produces just the end id. Every row is packed regardless of its id,
    including duplicates. Each partition is sorted by id and text first, so a retried task produces
    the same sequences; a different partitioning produces different ones.
    """
    if min(packing.capacity, packing.n_classes) < 1 or not 0 <= packing.max_waste <= 1:
        raise InvalidInputError(
            "Capacity and classes must be positive, and the waste a share"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = cache_per_worker(
        docs.sparkSession, partial(CachingEncoder, tokenizer_json)
    )
    texts = (
        docs.select(column(id_col).alias("doc_id"), utf8_bytes(text_col).alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", F.spark_partition_id())
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"""sequence_id long, size_class int, n_tokens long, token_ids binary,
        pieces array<struct<
            doc_id: {id_type}, doc_tokens: long, start: long, length: long, offset: long>>"""
    return map_batches(texts, partial(_pack_partition, encoder, packing), schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece of each sequence, with ``token_ids`` sliced to that piece."""
    byte_offset, byte_length = (
        F.col(name).cast("int") * ID_BYTES for name in ("offset", "length")
    )
    pieces = sequences.select(
        "sequence_id", "size_class", F.inline("pieces"), "token_ids"
    )
    return pieces.withColumn(
        "token_ids", F.col("token_ids").substr(byte_offset + 1, byte_length)
    )


def _pack_partition(
    encoder: Callable[[], CachingEncoder],
    packing: PackingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    if (first_batch := next(batches, None)) is None:
        return
    first_id = first_batch["partition"][0].as_py() << COUNTER_BITS
    bins = _fill_bins(
        _tokenize_and_split(encoder(), packing, chain([first_batch], batches)), packing
    )
    for sequence_id, (size_class, pieces) in enumerate(bins, first_id):
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        n_padding = 0 if n_tokens.bit_count() == 1 else packing.capacity - n_tokens
        token_ids = (
            b"".join(piece.ids for piece in pieces)
            + as_bytes([packing.pad_id]) * n_padding
        )
        piece_metadata = [
            (piece.doc_id, piece.doc_tokens, piece.start, piece.length, offset)
            for piece, offset in zip(pieces, offsets, strict=True)
        ]
        yield sequence_id, size_class, n_tokens, token_ids, piece_metadata


def _tokenize_and_split(
    encoder: CachingEncoder, packing: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[_Piece]:
    end_token = as_bytes([packing.end_id])
    for batch in batches:
        for block_rows, texts in iter_text_blocks(batch["text"], BLOCK_BYTES):
            doc_ids = batch["doc_id"][block_rows].to_pylist()
            for doc_id, encoded in zip(doc_ids, encoder.encode(texts), strict=True):
                token_ids, start = encoded + end_token, 0
                n_tokens = len(token_ids) // ID_BYTES
                for length in packing.cut(n_tokens):
                    piece_ids = token_ids[
                        start * ID_BYTES : (start + length) * ID_BYTES
                    ]
                    yield _Piece(doc_id, n_tokens, start, length, piece_ids)
                    start += length


def _fill_bins(
    pieces: Iterable[_Piece], packing: PackingConfig
) -> Iterator[tuple[int, list[_Piece]]]:
    """Yield each bin's size class and pieces. Leftovers are repacked by first-fit decreasing."""
    open_bins = {size_class: [] for size_class in range(1, packing.n_classes)}
    short_pieces, short_length = [], 0
    for piece in pieces:
        size_class = packing.class_of(piece.length)
        if size_class < packing.n_classes:
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield size_class, open_bins[size_class]
                open_bins[size_class] = []
            continue
        if short_length + piece.length > packing.capacity:
            yield size_class, short_pieces
            short_pieces, short_length = [], 0
        short_pieces.append(piece)
        short_length += piece.length

    mixed_bins, free_space = [], []
    for piece in sorted(
        chain(short_pieces, *open_bins.values()), key=lambda piece: -piece.length
    ):
        bin_index = next(
            (i for i, free in enumerate(free_space) if free >= piece.length),
            len(free_space),
        )
        if bin_index == len(free_space):
            mixed_bins.append([])
            free_space.append(packing.capacity)
        mixed_bins[bin_index].append(piece)
        free_space[bin_index] -= piece.length
    yield from ((MIXED_SIZE_CLASS, bin_pieces) for bin_pieces in mixed_bins)
