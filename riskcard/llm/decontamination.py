"""Benchmark decontamination: find and remove text that overlaps with test items in a corpus.

Items are hash-partitioned into blocks of bounded size, and executors build a suffix automaton for
each block. Every text is streamed through one automaton at a time, which each worker loads only
once. A single block needs no further steps. With multiple blocks, each pass keeps only its sparse
hits, and the hits from all passes are merged once.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import MAX_BROADCAST_ROWS, cached, checkpoint
from riskcard.errors import InvalidInputError
from riskcard.llm.frames import (
    column,
    columns_except,
    salted_left_join,
    unique_column_names,
)
from riskcard.llm.suffix_automaton import SuffixAutomaton
from riskcard.llm.texts import (
    ALPHANUMERIC,
    SPANS_TYPE,
    Texts,
    Words,
    offsets_to_segment_ids,
    runs,
    utf8_bytes,
    with_text_fields,
    remove_spans,
)
from riskcard.llm.workers import cache_per_worker

# Target size of the item text per automaton. An automaton needs about 100x this much memory to
# build and 10x to query.
BYTES_PER_AUTOMATON = 4 << 20
# Fixed overhead per item, so that empty items also count toward the block size.
BYTES_PER_ITEM = 16

# Returns a block's automaton and its item ids.
AutomatonLoader = Callable[[], tuple[SuffixAutomaton, list]]


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_hit_percent: int = 5,
    text_col: str = "text",
    item_cols: Sequence[str] = ("item_id", "text"),
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Flag the words of each text that are covered by a window from any benchmark item.

    Words are alphanumeric runs, matched ignoring ASCII case. A window is ``window`` consecutive
    words of an item, or the whole item if it is shorter. The added columns are ``n_words``,
    ``n_hit``, ``hit_spans`` (byte ranges), ``item_ids`` (distinct and sorted),
    ``longest_match`` (in words, among matches that end with a window) and ``contaminated``, which
    is true if there are hits and they make up at least ``max_hit_percent`` of the words.

    Null or empty texts and items have no words. An item with a null id produces hits but is not
    listed, and items that share an id are listed once. Duplicate rows are preserved.
    """
    index = _BenchmarkIndex(benchmark, item_cols, window, bytes_per_automaton)
    if index.n_blocks == 1:
        annotated = with_text_fields(
            docs, text_col, index.fields, partial(_find_hits, *index.blocks())
        )
    else:
        (hits_col,) = unique_column_names(docs, "hits")
        joined = _join_hits(
            docs, text_col, index.hits(_key_by_digest(docs, text_col)), hits_col
        )
        annotated = with_text_fields(
            joined, text_col, index.fields, _merge_hits, F.col(hits_col)
        ).drop(hits_col)
    return annotated.withColumn("contaminated", _is_contaminated(max_hit_percent))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = 13,
    max_hit_percent: int = 5,
    item_cols: Sequence[str] = ("item_id", "text"),
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Drop rows that ``find_benchmark_overlap`` flags as contaminated and strip hits from the rest.

    Removing a span makes the surrounding words adjacent, which can create a new match, so modified
    texts are rescanned until no hits remain. The columns are preserved, and texts without hits,
    including nulls, are unchanged.
    """
    index = _BenchmarkIndex(benchmark, item_cols, window, bytes_per_automaton)
    packed = docs.select(
        column(text_col).alias("text"),
        F.struct(*columns_except(docs, [text_col])).alias("others"),
    )
    fields = f"n_words long, n_hit long, cuts {SPANS_TYPE}"
    if index.n_blocks == 1:
        annotated = with_text_fields(
            packed,
            "text",
            fields,
            partial(_remove_overlap_until_clean, *index.blocks()),
        )
    else:
        joined = _join_hits(
            packed,
            "text",
            index.hits_until_clean(_key_by_digest(packed, "text")),
            "hits",
        )
        annotated = with_text_fields(
            joined, "text", fields, _merge_removed_spans, F.col("hits")
        )
    uncontaminated = annotated.where(~_is_contaminated(max_hit_percent))
    cleaned_text = remove_spans("text", F.col("cuts")).alias(text_col)
    return uncontaminated.select(cleaned_text, "others.*").select(
        *map(column, docs.columns)
    )


class _BenchmarkIndex:
    """A benchmark's suffix automata, built on executors and checkpointed to shared storage."""

    def __init__(
        self,
        benchmark: DataFrame,
        item_cols: Sequence[str],
        window: int,
        block_bytes: int,
    ):
        if window < 2:
            raise InvalidInputError("A window must have at least two words")
        id_col, text_col = item_cols
        items = (
            benchmark.select(column(id_col), utf8_bytes(text_col))
            .toDF("id", "text")
            .distinct()
        )
        (total_bytes,) = items.agg(F.sum(F.length("text") + BYTES_PER_ITEM)).first()
        block = F.pmod(
            F.xxhash64("id", "text"), F.lit(math.ceil((total_bytes or 1) / block_bytes))
        )

        def build_automaton(group: pa.Table) -> pa.Table:
            automaton = SuffixAutomaton(Texts(group["text"].to_pylist()), window)
            return pa.table(
                {"state": [pickle.dumps((vars(automaton), group["id"].to_pylist()))]}
            )

        # An empty placeholder item guarantees at least one block, even for an empty benchmark.
        placeholder = benchmark.sparkSession.range(1).select(F.lit(None), F.lit(b""))
        bucketed = items.union(placeholder).withColumn("block", block)
        self._stored = checkpoint(
            bucketed.groupBy("block").applyInArrow(build_automaton, "state binary")
        )
        self.n_blocks = self._stored.count()
        self.fields = f"""n_words long, n_hit long, hit_spans {SPANS_TYPE},
            item_ids array<{items.schema["id"].dataType.simpleString()}>, longest_match long"""

    def blocks(self) -> Iterator[AutomatonLoader]:
        """Broadcast each block in turn and yield its loader. The driver never deserializes it."""
        states = (
            self._stored.collect()
            if self.n_blocks == 1
            else self._stored.toLocalIterator()
        )
        for (state,) in states:
            yield cache_per_worker(
                self._stored.sparkSession, partial(_deserialize_automaton, bytes(state))
            )

    def hits(self, texts: DataFrame, *cuts: Column) -> DataFrame:
        """Return the hits from all blocks per matching text ``digest``, skipping any ``cuts``."""
        hits_per_block = []
        for block in self.blocks():
            matches = with_text_fields(
                texts, "text", self.fields, partial(_find_hits, block), *cuts
            )
            matches = matches.where("n_hit > 0").select(
                "digest", "hit_spans", "item_ids", "longest_match"
            )
            hits_per_block.append(checkpoint(matches.dropDuplicates(["digest"])))
        item_ids = F.array_distinct(F.flatten(F.collect_list("item_ids")))
        return checkpoint(
            reduce(DataFrame.union, hits_per_block)
            .groupBy("digest")
            .agg(
                F.flatten(F.collect_list("hit_spans")).alias("hit_spans"),
                F.sort_array(item_ids).alias("item_ids"),
                F.max("longest_match").alias("longest_match"),
            )
        )

    def hits_until_clean(self, texts: DataFrame) -> DataFrame:
        """Return the initial ``hit_spans``, and ``cuts`` that also cover hits caused by removal."""
        initial_hits = self.hits(texts)
        changed = cuts = initial_hits.select("digest", F.col("hit_spans").alias("cuts"))
        while not changed.isEmpty():
            texts = _join_hits(texts.select("digest", "text"), "text", changed, "hits")
            with cached(texts := texts.where(F.isnotnull("hits"))):
                new_hits = self.hits(texts, F.col("hits.cuts"))
            merged_cuts = F.concat("cuts", "hit_spans").alias("cuts")
            changed = checkpoint(
                changed.join(new_hits, "digest").select("digest", merged_cuts)
            )
            cuts = cuts.union(changed)
        final_cuts = cuts.groupBy("digest").agg(
            F.max_by("cuts", F.size("cuts")).alias("cuts")
        )
        return checkpoint(
            initial_hits.select("digest", "hit_spans").join(final_cuts, "digest")
        )


def _text_digest(text_col: str) -> Column:
    return F.unhex(F.sha2(utf8_bytes(text_col), 256))


def _key_by_digest(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(
        _text_digest(text_col).alias("digest"), column(text_col).alias("text")
    )


def _join_hits(
    docs: DataFrame, text_col: str, hits: DataFrame, output_col: str
) -> DataFrame:
    """Left-join ``hits`` as a struct column, broadcasting it if small to avoid shuffling text."""
    (digest_col,) = unique_column_names(docs, "digest")
    array_cols = [name for name, dtype in hits.dtypes if dtype.startswith("array")]
    (n_entries,) = hits.agg(F.sum(sum(map(F.size, array_cols)))).first()
    lookup = hits.select("digest", F.struct(*hits.drop("digest").columns)).toDF(
        digest_col, output_col
    )
    keyed = docs.withColumn(digest_col, _text_digest(text_col))
    if (n_entries or 0) <= MAX_BROADCAST_ROWS:
        return keyed.join(F.broadcast(lookup), digest_col, "left").drop(digest_col)
    salt_source = F.struct(*columns_except(docs, [text_col])).cast("string")
    return salted_left_join(keyed, lookup, digest_col, spread_by=salt_source).drop(
        digest_col
    )


def _is_contaminated(max_hit_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= max_hit_percent * F.col("n_words")
    )


def _deserialize_automaton(state: bytes) -> tuple[SuffixAutomaton, list]:
    automaton = object.__new__(SuffixAutomaton)
    automaton.__dict__, item_ids = pickle.loads(state)
    return automaton, item_ids


def _find_hits(
    block: AutomatonLoader, texts: Texts, cuts: pa.Array | None = None
) -> dict:
    automaton, item_ids = block()
    words = texts.lowered().words(ALPHANUMERIC)
    if cuts is not None:
        words = words.where(~_spans_to_word_mask(cuts.to_pylist(), texts, words))
    word_to_row = offsets_to_segment_ids(words.bounds)
    hit_mask = np.zeros(len(words), bool)
    longest = np.zeros(len(texts), np.int64)
    states = defaultdict(set)
    for start, end, state, length in automaton.occurrences(words):
        row = word_to_row[start]
        hit_mask[start:end] = True
        states[row].add(state)
        longest[row] = max(longest[row], length)

    matched_ids = [set() for _ in texts.each]
    for row, row_states in states.items():
        matched_ids[row] = {
            item_ids[i] for state in row_states for i in automaton.items_with(state)
        }
    match_fields = {
        "item_ids": [sorted(ids - {None}) for ids in matched_ids],
        "longest_match": longest,
    }
    return (
        _count_hits(hit_mask, words)
        | {"hit_spans": _word_mask_to_spans(hit_mask, texts, words)}
        | match_fields
    )


def _remove_overlap_until_clean(block: AutomatonLoader, texts: Texts) -> dict:
    automaton, _ = block()
    words = words_to_scan = texts.lowered().words(ALPHANUMERIC)
    word_indices = np.arange(len(words))
    removed_mask = np.zeros(len(words), bool)
    counts = None
    while True:
        hit_mask = np.zeros(len(words), bool)
        for start, end, *_ in automaton.occurrences(words_to_scan):
            hit_mask[word_indices[start:end]] = True
        counts = counts or _count_hits(hit_mask, words)
        if not hit_mask.any():
            return counts | {"cuts": _word_mask_to_spans(removed_mask, texts, words)}
        removed_mask |= hit_mask
        rescan_mask = ~removed_mask & np.repeat(
            words.count(hit_mask) > 0, words.count()
        )
        words_to_scan = words.where(rescan_mask)
        word_indices = np.flatnonzero(rescan_mask)


def _merge_hits(texts: Texts, hits: pa.StructArray) -> dict:
    words = texts.words(ALPHANUMERIC)
    spans, item_ids, longest = (field.to_pylist() for field in hits.flatten())
    hit_mask = _spans_to_word_mask(spans, texts, words)
    return _count_hits(hit_mask, words) | {
        "hit_spans": _word_mask_to_spans(hit_mask, texts, words),
        "item_ids": [ids or [] for ids in item_ids],
        "longest_match": [length or 0 for length in longest],
    }


def _merge_removed_spans(texts: Texts, hits: pa.StructArray) -> dict:
    words = texts.words(ALPHANUMERIC)
    hit_mask, removed_mask = (
        _spans_to_word_mask(spans.to_pylist(), texts, words) for spans in hits.flatten()
    )
    return _count_hits(hit_mask, words) | {
        "cuts": _word_mask_to_spans(removed_mask, texts, words)
    }


def _count_hits(hit_mask: np.ndarray, words: Words) -> dict:
    return {"n_words": words.count(), "n_hit": words.count(hit_mask)}


def _spans_to_word_mask(
    spans: list[list[dict] | None], texts: Texts, words: Words
) -> np.ndarray:
    """Return a boolean mask of the words that fall within one of their text's byte ranges."""
    flags = np.zeros(len(words), bool)
    for text_offset, row_spans in zip(texts.bounds[:-1], spans, strict=True):
        for span in row_spans or ():
            byte_range = text_offset + [span["start"], span["end"]]
            flags[slice(*np.searchsorted(words.starts, byte_range))] = True
    return flags


def _word_mask_to_spans(
    flags: np.ndarray, texts: Texts, words: Words
) -> list[list[tuple]]:
    """Convert each text's runs of flagged words to byte ranges within that text."""
    spans = [[] for _ in texts.each]
    for row in np.flatnonzero(words.count(flags)):
        row_slice = slice(words.bounds[row], words.bounds[row + 1])
        starts, ends = runs(flags[row_slice])
        byte_ranges = np.column_stack(
            [words.starts[row_slice][starts], words.ends[row_slice][ends - 1]]
        )
        spans[row] = list(map(tuple, (byte_ranges - texts.bounds[row]).tolist()))
    return spans
