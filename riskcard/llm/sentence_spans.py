"""Passage-level deduplication using sliding spans of sentences.

Every span is hashed, and one aggregation over the corpus finds the first occurrence of each hash.
Each document is then joined with the list of its first-occurrence spans; all its other spans are
duplicates. The hash is never a join key, so a passage found in every document causes no join skew.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint
from riskcard.errors import InvalidInputError
from riskcard.llm.frames import column, document_key, unique_column_names
from riskcard.llm.texts import (
    HASH_MULTIPLIER,
    NOT_SPACE,
    SPANS_TYPE,
    Texts,
    Words,
    ranges_to_mask,
    sizes_to_offsets,
    offsets_to_segment_ids,
    with_text_fields,
    remove_spans,
)

SENTENCE_TERMINATORS = list(b".!?")
CLOSING_PUNCTUATION = list(b"\"')]")


@dataclass(frozen=True)
class MinSpanSize:
    """Minimum size for a repeated span of sentences to count as a duplicate.

    A span needs both ``sentences`` sentences and ``words`` words, because very short sentences
    repeat by chance. A span with fewer sentences qualifies if it has ``words_alone`` words.

    Duplicate text may start and end inside long sentences and so contain no such span. Any window
    of ``passage`` words without one uses a fallback span of ``words_alone`` words instead.
    """

    sentences: int = 3
    words: int = 20
    words_alone: int = 30
    passage: int = 51


def remove_repeated_spans(
    docs: DataFrame,
    size: MinSpanSize = MinSpanSize(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate sentence spans that meet the minimum size, keeping the first occurrence.

    Occurrences are ordered by document id, then by position in the text. Spans are compared by a
    128-bit hash of their words, ignoring whitespace and ASCII case. A sentence ends at a line
    break, or at a word ending in ``.``, ``!`` or ``?``, optionally followed by one closing quote
    or bracket.

    No duplicate passage of ``size.passage`` words with the same line breaks is left intact.
    Partial sentences are removed only where sentences are too long to guarantee this otherwise.

    Every row is returned, with ``n_sentences``, ``removed_sentences`` (the number fully removed)
    and ``removed_spans`` (byte ranges in the original text). Null texts and texts without
    duplicates are unchanged, and a fully duplicated text becomes empty. Rows with the same id and
    text get the same result.
    """
    if min(size.sentences, size.words, size.words_alone) < 1:
        raise InvalidInputError("A span must have at least one sentence and one word")
    if size.passage < size.words_alone:
        raise InvalidInputError("A passage must be long enough to hold a span")
    key_col, first_spans_col = unique_column_names(docs, "key", "own")
    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))
    first_spans_df = checkpoint(
        _find_first_occurrences(keyed_df.select(key_col, column(text_col)), size)
    )
    annotated_df = with_text_fields(
        keyed_df.join(first_spans_df.toDF(key_col, first_spans_col), key_col, "left"),
        text_col,
        f"n_sentences long, removed_sentences long, removed_spans {SPANS_TYPE}",
        partial(_find_duplicate_spans, size),
        F.col(first_spans_col),
    )
    deduplicated_text = remove_spans(text_col, F.col("removed_spans"))
    return annotated_df.drop(key_col, first_spans_col).withColumn(
        text_col, deduplicated_text
    )


def _find_first_occurrences(keyed_df: DataFrame, size: MinSpanSize) -> DataFrame:
    """Return, for each document, the indices of its spans that are first occurrences."""
    hashed_df = with_text_fields(
        keyed_df.toDF("key", "text"),
        "text",
        "hashes array<struct<high: long, low: long>>",
        partial(_hash_spans, size),
    )
    return (
        hashed_df.select("key", F.posexplode("hashes").alias("span", "hash"))
        .groupBy("hash.high", "hash.low")
        .agg(F.min(F.struct("key", "span")).alias("first"))
        .groupBy("first.key")
        .agg(F.collect_list("first.span"))
    )


class _Sentences:
    """Sentence boundaries and spans for a block of texts, as sorted word ranges.

    Each sentence contributes the shortest qualifying span that starts at it and the shortest that
    ends at it. Together these cover every sentence of any longer span without extending past it.
    Passages that contain none of these spans contribute a fallback span.
    """

    def __init__(self, texts: Texts, size: MinSpanSize):
        self.words = words = texts.words(NOT_SPACE)
        last_byte = texts.data[words.ends - 1]
        penultimate_byte = texts.data[words.ends - 2]
        ends_sentence = np.isin(last_byte, SENTENCE_TERMINATORS) | np.isin(
            last_byte, CLOSING_PUNCTUATION
        ) & np.isin(penultimate_byte, SENTENCE_TERMINATORS)
        self.opens_line = np.zeros(len(words) + 1, bool)
        self.opens_line[
            np.searchsorted(words.starts, np.flatnonzero(texts.data == 10))
        ] = True
        self.first_words = sentence_offsets = np.flatnonzero(
            self.opens_line | np.append(True, ends_sentence)
        )
        self.bounds = np.searchsorted(sentence_offsets, words.bounds)

        starts, ends = _find_minimal_spans(sentence_offsets, self.bounds, size)
        fallback_starts = _stretches(words, starts, ends, size)
        starts = np.append(starts, fallback_starts)
        ends = np.append(ends, fallback_starts + size.words_alone)
        n_positions = len(words) + 1
        self.span_starts, self.span_ends = np.divmod(
            np.unique(starts * n_positions + ends), n_positions
        )
        self.span_bounds = np.searchsorted(self.span_starts, words.bounds)


def _find_minimal_spans(
    sentence_offsets: np.ndarray, text_bounds: np.ndarray, size: MinSpanSize
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of the minimal spans, given the sentence offsets."""
    text_ids = offsets_to_segment_ids(text_bounds)
    starts = np.arange(len(text_ids))
    ends = starts + 1
    forward_ends = np.minimum(
        np.maximum(
            starts + size.sentences,
            np.searchsorted(sentence_offsets, sentence_offsets[starts] + size.words),
        ),
        np.searchsorted(sentence_offsets, sentence_offsets[starts] + size.words_alone),
    )
    backward_starts = np.maximum(
        np.minimum(
            ends - size.sentences,
            _floor_index(sentence_offsets, sentence_offsets[ends] - size.words),
        ),
        _floor_index(sentence_offsets, sentence_offsets[ends] - size.words_alone),
    )
    fits_forward = forward_ends <= text_bounds[text_ids + 1]
    fits_backward = backward_starts >= text_bounds[text_ids]
    return (
        sentence_offsets[
            np.append(starts[fits_forward], backward_starts[fits_backward])
        ],
        sentence_offsets[np.append(forward_ends[fits_forward], ends[fits_backward])],
    )


def _stretches(
    words: Words, starts: np.ndarray, ends: np.ndarray, size: MinSpanSize
) -> np.ndarray:
    """Return fallback span starts for passages that strictly contain none of the given spans.

    Each passage selects its minimum-hash span, as in winnowing. The choice depends only on the
    passage's words, so all its copies select the same span, as do most overlapping passages.
    """
    n_passages = len(words) - size.passage + 1
    if n_passages < 1:
        return np.zeros(0, np.int64)
    has_span = ranges_to_mask(
        np.clip(ends + 1 - size.passage, 0, starts), starts, len(words)
    )
    text_ids = offsets_to_segment_ids(words.bounds)
    needs_fallback = ~has_span[:n_passages] & (
        text_ids[:n_passages] == text_ids[size.passage - 1 :]
    )

    # A word's signature is its length plus its first and last bytes, with the ASCII case bit set.
    first_byte, last_byte = (
        words.data[offsets].astype(np.int64) | 32
        for offsets in (words.starts, words.ends - 1)
    )
    signatures = ((words.ends - words.starts) << 16 | first_byte << 8 | last_byte).view(
        np.uint64
    )
    end_signatures = signatures[size.words_alone - 1 :]
    hashes = (
        signatures[: len(end_signatures)] * HASH_MULTIPLIER + end_signatures
    ) * HASH_MULTIPLIER >> 32
    sort_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    min_keys = sliding_window_view(sort_keys, n_passages).min(axis=0)
    fallback_starts = (min_keys[needs_fallback] & 0xFFFFFFFF).astype(np.int64)
    return fallback_starts[np.diff(fallback_starts, prepend=-1) != 0]


def _floor_index(sorted_values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, limits, side="right") - 1


def _hash_spans(size: MinSpanSize, texts: Texts) -> dict:
    sentences = _Sentences(texts.lowered(), size)
    spans = sentences.words.phrases(sentences.span_starts, sentences.span_ends)
    digest_halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, spans)), "<i8")
    hashes = pa.StructArray.from_arrays(
        [digest_halves[::2], digest_halves[1::2]], ["high", "low"]
    )
    return {"hashes": pa.ListArray.from_arrays(sentences.span_bounds, hashes)}


def _find_duplicate_spans(
    size: MinSpanSize, texts: Texts, first_spans: pa.ListArray
) -> dict:
    sentences = _Sentences(texts, size)
    n_first_spans = first_spans.value_lengths().fill_null(0).to_numpy()
    first_span_indices = (
        np.repeat(sentences.span_bounds[:-1], n_first_spans)
        + first_spans.flatten().to_numpy()
    )
    is_removed = ranges_to_mask(
        np.delete(sentences.span_starts, first_span_indices),
        np.delete(sentences.span_ends, first_span_indices),
        len(sentences.words),
    )
    is_sentence_removed = (
        np.diff(sizes_to_offsets(~is_removed)[sentences.first_words]) == 0
    )
    return {
        "n_sentences": np.diff(sentences.bounds),
        "removed_sentences": np.diff(
            sizes_to_offsets(is_sentence_removed)[sentences.bounds]
        ),
        "removed_spans": _removed_byte_ranges(texts, sentences, is_removed),
    }


def _removed_byte_ranges(
    texts: Texts, sentences: _Sentences, is_removed: np.ndarray
) -> pa.ListArray:
    """Return byte ranges of removed words, with whitespace on one side so lines do not merge."""
    words = sentences.words
    text_ids = offsets_to_segment_ids(sentences.words.bounds)
    continues_range = is_removed[1:] & is_removed[:-1] & (np.diff(text_ids) == 0)
    first_word = np.flatnonzero(is_removed & ~np.append(False, continues_range))
    end_word = np.flatnonzero(is_removed & ~np.append(continues_range, False)) + 1
    range_text_ids = text_ids[first_word]

    at_text_start = first_word == words.bounds[range_text_ids]
    at_text_end = end_word == words.bounds[range_text_ids + 1]
    include_leading_space = sentences.opens_line[end_word] & ~at_text_start
    text_start = texts.bounds[range_text_ids]
    text_end = texts.bounds[range_text_ids + 1] - 1
    next_start = np.minimum(np.append(words.starts, len(texts.raw))[end_word], text_end)
    starts = np.where(
        include_leading_space, words.ends[first_word - 1], words.starts[first_word]
    )
    starts = np.where(at_text_start & at_text_end, text_start, starts)
    ends = np.where(include_leading_space, words.ends[end_word - 1], next_start)
    ranges = pa.StructArray.from_arrays(
        [starts - text_start, ends - text_start], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(first_word, words.bounds), ranges)
