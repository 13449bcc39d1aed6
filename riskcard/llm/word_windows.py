"""Count padded sliding windows of words for phrase mining.

A corpus has nearly as many distinct windows as words, so one row per window would shuffle several
times its size. Instead, each block's windows are serialized into one row per bucket. Windows are
bucketed by their first two words, so each bucket can prune infrequent suffixes locally. To avoid
skew, windows that start with a hot pair are spread across a separate set of buckets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.llm.texts import (
    HASH_MULTIPLIER,
    Texts,
    byte_class,
    to_binary_array,
    iter_text_blocks,
)

# Target input text per bucket, and the size above which a bucket is streamed without pruning.
TEXT_BYTES_PER_BUCKET = 6 << 20
MAX_BUCKET_BYTES = 48 << 20
# Fraction of texts sampled to detect hot pairs, and the maximum number of pairs sent to tasks.
# Hot pairs only affect which bucket counts a window.
HOT_PAIR_SAMPLE, MAX_HOT_PAIRS = 0.01, 1_000_000

_BLOCK_BYTES = 2 << 20
_SEGMENT_DELIMITER = byte_class(rb"[.,;:!?\x0A-\x0D]")
_WORD_CHAR = byte_class(rb"[^.,;:!?\x09-\x0D\x20]")
_SPACE = ord(" ")


def count_windows(texts: DataFrame, width: int, min_count: int) -> DataFrame:
    """Compute partial window counts ``n`` from ``lang`` and binary ``text``, one column per word.

    Windows are padded with empty strings past the end of a segment. Padding may also replace a word
    if the prefix ending at that word occurs fewer than ``min_count`` times overall.
    """
    (n_bytes,) = texts.agg(F.sum(F.length("text"))).first()
    n_buckets = math.ceil((n_bytes or 1) / TEXT_BYTES_PER_BUCKET)
    serialize = partial(
        _serialize_by_bucket, width, n_buckets, _find_hot_pairs(texts, width)
    )
    counts_df = (
        texts.mapInArrow(serialize, "bucket long, windows binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(_make_bucket_counter(width, min_count), "window binary, n long")
    )

    def extract_field(index: int) -> Column:
        padded = F.concat(F.col("window").cast("string"), F.lit(" " * width))
        return F.substring_index(F.substring_index(padded, " ", index + 1), " ", -1)

    words = [extract_field(i + 1).alias(f"word_{i}") for i in range(width)]
    return counts_df.select(
        F.unhex(extract_field(0)).cast("string").alias("lang"), *words, "n"
    )


@dataclass(frozen=True)
class _Windows:
    """A block's distinct windows as dictionary-encoded columns: the language, then each word."""

    vocabulary: pa.Array
    columns: list[np.ndarray]
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Texts, languages: pa.Array, width: int) -> "_Windows":
        words = texts.lowered().words(_WORD_CHAR)
        # Hex-encode language names so that they cannot contain the space delimiter.
        names = pa.array(["", *(name.encode().hex() for name in languages.to_pylist())])
        encoded = pa.concat_arrays(
            [names.cast(pa.large_binary()), words.array()]
        ).dictionary_encode()
        (pad_id,), lang_ids, word_ids = np.split(
            encoded.indices.to_numpy(), [1, len(names)]
        )
        segment_ids = np.cumsum(texts.flags(_SEGMENT_DELIMITER), dtype=np.int32)[
            words.starts
        ]

        def lead(values: np.ndarray, offset: int) -> np.ndarray:
            return np.pad(values, (0, offset), constant_values=-1)[offset:]

        leads = [
            np.where(lead(segment_ids, n) == segment_ids, lead(word_ids, n), pad_id)
            for n in range(width)
        ]
        keys = [str(i) for i in range(width + 1)]
        table = pa.table([np.repeat(lang_ids, words.count()), *leads], keys)
        counts = table.group_by(keys, use_threads=False).aggregate([([], "count_all")])
        columns = [counts[key].to_numpy() for key in keys]
        return cls(
            encoded.dictionary.cast(pa.binary()),
            columns,
            counts["count_all"].to_numpy(),
        )

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each window's leading word pair and of the full window."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )
        prefix_hashes = [np.zeros(len(self.counts), np.uint64)]
        for indices in self.columns:
            prefix_hashes.append(
                (prefix_hashes[-1] + word_hashes[indices]) * HASH_MULTIPLIER
            )
        return tuple(
            (prefix_hashes[depth] >> np.uint64(8)).astype(np.int64) for depth in (3, -1)
        )


def _iter_window_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Windows]:
    for batch in batches:
        for row_slice, texts in iter_text_blocks(batch["text"], _BLOCK_BYTES):
            yield _Windows.of(texts, batch["lang"][row_slice], width)


def _find_hot_pairs(texts: DataFrame, width: int) -> np.ndarray:
    """Return sorted hashes of the leading pairs estimated to fill over a quarter of a bucket."""

    def hash_leading_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"pair": block.hashes()[0]})
            for block in _iter_window_blocks(width, batches)
        )

    sampled_df = texts.sample(HOT_PAIR_SAMPLE, seed=0).mapInArrow(
        hash_leading_pairs, "pair long"
    )
    # A word and its trailing space average about six bytes.
    is_hot = F.col("count") > HOT_PAIR_SAMPLE * TEXT_BYTES_PER_BUCKET / 6 / 4
    hot_pairs_df = (
        sampled_df.groupBy("pair").count().where(is_hot).orderBy(F.desc("count"))
    )
    return np.sort(hot_pairs_df.limit(MAX_HOT_PAIRS).toArrow()["pair"].to_numpy())


def _serialize_by_bucket(
    width: int, n_buckets: int, hot_pairs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block and bucket, with space-terminated fields. Hot buckets are negative."""
    for windows in _iter_window_blocks(width, batches):
        pair_hashes, window_hashes = windows.hashes()
        is_hot = (
            np.append(hot_pairs, -1)[np.searchsorted(hot_pairs, pair_hashes)]
            == pair_hashes
        )
        buckets = np.where(
            is_hot, -1 - window_hashes % n_buckets, pair_hashes % n_buckets
        )
        # Sort by first word within each bucket to improve compression.
        order = np.argsort(buckets * len(windows.vocabulary) + windows.columns[1])
        fields = [
            windows.vocabulary.take(indices[order]) for indices in windows.columns
        ]
        serialized, counts = (
            pc.binary_join_element_wise(*fields, b"", b" "),
            windows.counts[order],
        )

        buckets, starts = np.unique(buckets[order], return_index=True)
        offsets = np.append(starts, len(order))
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, serialized), b"")
        counts = pa.array(
            [counts[a:b].astype("<i4").tobytes() for a, b in pairwise(offsets)],
            "binary",
        )
        yield pa.record_batch({"bucket": buckets, "windows": joined, "counts": counts})


def _make_bucket_counter(width: int, min_count: int):
    def count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(b.nbytes for b in buffered) > MAX_BUCKET_BYTES:
                yield from (
                    _count_truncated_windows([b], width, (), min_count)
                    for b in chain(buffered, batches)
                )
                return
        is_hot = buffered[0]["bucket"][0].as_py() < 0
        yield _count_truncated_windows(
            buffered, width, range(width if is_hot else 2, width + 1), min_count
        )

    return count_bucket


def _count_truncated_windows(
    batches: list[pa.RecordBatch],
    width: int,
    prefix_lengths: Iterable[int],
    min_count: int,
) -> pa.RecordBatch:
    """Sum the counts of identical windows after truncating infrequent suffixes.

    Each window is cut to one word less than the first of ``prefix_lengths`` at which its prefix
    occurs fewer than ``min_count`` times.
    """
    data, counts = (
        np.frombuffer(
            b"".join(chunk for batch in batches for chunk in batch[name].to_pylist()),
            dtype,
        )
        for name, dtype in {"windows": np.uint8, "counts": "<i4"}.items()
    )
    ends = (np.flatnonzero(data == _SPACE) + 1).reshape(-1, width + 1)
    starts = np.append(0, ends[:-1, -1])
    lengths = np.full(len(ends), width)

    def count_prefixes(
        rows: np.ndarray, n_words: np.ndarray | int
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        with_gaps = to_binary_array(
            np.column_stack([starts[rows], ends[rows, n_words]]).ravel(), data
        )
        prefixes = with_gaps.take(np.arange(len(rows)) * 2).dictionary_encode()
        totals = np.zeros(len(prefixes.dictionary), np.int64)
        np.add.at(totals, prefixes.indices.to_numpy(), counts[rows].astype(np.int64))
        return prefixes, totals

    all_rows = active_rows = np.arange(len(ends))
    for n_words in prefix_lengths:
        if len(active_rows):
            prefixes, totals = count_prefixes(active_rows, n_words)
            is_rare = totals[prefixes.indices.to_numpy()] < min_count
            lengths[active_rows[is_rare]] = n_words - 1
            active_rows = active_rows[~is_rare]
    windows, totals = count_prefixes(all_rows, lengths)
    return pa.record_batch(
        {"window": windows.dictionary.cast(pa.binary()), "n": totals}
    )
