"""Training and scoring for count-based language models of any size.

A model represents a text as a sequence of events, each a 64-bit code whose probability is
independent of its position. Training counts the codes. Scoring uses a map-side lookup for the most
frequent codes, which keeps nearly all events out of the shuffle; the size of the lookup table does
not affect scores. The remaining codes are counted per text and joined with the model's table. A
code that is rare in training can still appear in most scored texts, so hot join keys are salted.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, run_concurrently
from riskcard.llm.frames import (
    find_hot_keys,
    look_up_evenly,
    select_most_frequent,
    unique_column_names,
)
from riskcard.llm.texts import (
    NOT_SPACE,
    Texts,
    iter_text_blocks,
    offsets_to_segment_ids,
    utf8_bytes,
    with_text_fields,
)
from riskcard.llm.workers import cache_per_worker

# Maximum codes per model that a task holds in memory, at 16 bytes each. Also the approximate limit
# on buffered counts during training.
CODES_PER_TASK = 1 << 20

# Returns the event codes of a block and the per-text offsets. Every text has at least one event.
EventExtractor = Callable[[Texts], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """A trained count-based language model.

    ``seen`` holds each ``code`` in the training data with its count ``n`` and ``log10``
    probability. ``price_unseen`` adds a ``log10`` column to a DataFrame of distinct unseen codes.
    """

    events: EventExtractor
    n_events: int
    seen: DataFrame
    price_unseen: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ModelSpec:
    """An event extractor and a function that builds the model from (``code``, ``n``) counts."""

    events: EventExtractor
    from_counts: Callable[[DataFrame], LanguageModel]


def unigram_spec() -> ModelSpec:
    """Return the spec for a baseline unigram model with add-one smoothing.

    Words are split on whitespace, ASCII-lowercased and identified by a 64-bit hash. The end of a
    text counts as an extra token, and all unseen words share one out-of-vocabulary entry.
    """
    return ModelSpec(_extract_word_events, _build_unigram_model)


def train_unigrams(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Train a unigram model by calling ``train_models`` with only ``unigram_spec``."""
    (model,) = train_models(docs, [unigram_spec()], text_col)
    return model


def train_models(
    docs: DataFrame, kinds: Sequence[ModelSpec], text_col: str = "text"
) -> list[LanguageModel]:
    """Train one model per spec in ``kinds`` with a single scan of the texts.

    Texts are not truncated and counts are not pruned. Null texts are treated as empty, and
    duplicate rows are counted each time they occur.
    """
    count_partition = partial(
        _count_events, [spec.events for spec in kinds], CODES_PER_TASK
    )
    texts = docs.select(utf8_bytes(text_col).alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "kind long, code long, n long")
    counts = checkpoint(
        partial_counts.groupBy("kind", "code").agg(F.sum("n").alias("n"))
    )
    builders = [
        partial(spec.from_counts, counts.where(F.col("kind") == index).drop("kind"))
        for index, spec in enumerate(kinds)
    ]
    return run_concurrently(docs.sparkSession, *builders)


def score_texts(
    docs: DataFrame,
    models: Mapping[str, LanguageModel],
    text_col: str = "text",
    codes_per_task: int = CODES_PER_TASK,
) -> DataFrame:
    """Score texts in one pass, replacing the text column with a struct named after each model.

    Each struct has ``log10``, the log probability of the full text including its end-of-text event;
    ``n_events``; and ``n_seen``, the number of events seen in training. A null or empty text has
    only the end-of-text event. Every row is scored, regardless of its id and including duplicates.
    """
    row_id_col, local_prefix, rare_score_col = unique_column_names(
        docs, "row", "local", "joined"
    )
    local_cols = [f"{local_prefix}{index}" for index in range(len(models))]
    lookup_tables = {
        name: (model.events, _collect_frequent_log_probs(model, codes_per_task))
        for name, model in zip(local_cols, models.values(), strict=True)
    }
    score_type = "struct<log10: double, n_events: long, rare: array<struct<code: long, times: int>>>"
    schema = ", ".join(f"{name} {score_type}" for name in local_cols)
    get_tables = cache_per_worker(docs.sparkSession, lambda: lookup_tables)
    partial_scores = with_text_fields(
        docs,
        text_col,
        schema,
        lambda texts: _score_frequent_events(get_tables(), texts),
    )
    # Assign row ids before checkpointing so that they stay stable.
    partial_scores = checkpoint(
        partial_scores.drop(text_col).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )

    scored = partial_scores
    for (name, model), local_col in zip(models.items(), local_cols, strict=True):
        local_score = F.col(local_col)
        rare_score = F.col(rare_score_col)
        rare_events = partial_scores.select(
            F.col(row_id_col).alias("row"), F.inline(local_score["rare"])
        )
        total_score = F.struct(
            (local_score["log10"] + F.coalesce(rare_score["log10"], F.lit(0.0))).alias(
                "log10"
            ),
            local_score["n_events"].alias("n_events"),
            (
                local_score["n_events"] - F.coalesce(rare_score["n_unseen"], F.lit(0))
            ).alias("n_seen"),
        )
        scored = scored.withColumn(local_col, local_score.dropFields("rare"))
        scored = scored.join(
            _score_rare_events(rare_events, model).toDF(row_id_col, rare_score_col),
            row_id_col,
            "left",
        )
        scored = scored.withColumn(name, total_score).drop(local_col, rare_score_col)
    return scored.drop(row_id_col)


def _build_unigram_model(counts: DataFrame) -> LanguageModel:
    n_events, vocab_size = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    unseen_log_prob = -math.log10(n_events + vocab_size + 1)
    return LanguageModel(
        events=_extract_word_events,
        n_events=n_events,
        seen=counts.withColumn("log10", F.log10(F.col("n") + 1) + unseen_log_prob),
        price_unseen=lambda codes: codes.withColumn("log10", F.lit(unseen_log_prob)),
    )


def _extract_word_events(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.lowered().words(NOT_SPACE)
    encoded = words.array().dictionary_encode()
    # Words are never empty, so the empty string is safe to use as the end-of-text token.
    vocabulary = [*encoded.dictionary.to_numpy(zero_copy_only=False), b""]
    codes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, vocabulary)), "<i8")
    token_ids = np.insert(
        encoded.indices.to_numpy(), words.bounds[1:], len(vocabulary) - 1
    )
    return codes[token_ids], words.bounds + np.arange(len(words.bounds))


def _count_events(
    kinds: Sequence[EventExtractor], max_codes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate event counts within a task, flushing them when they exceed ``max_codes``."""
    buffers = [[] for _ in kinds]
    for batch in batches:
        for _, texts in iter_text_blocks(batch.column(0)):
            for kind, (extract_events, pending) in enumerate(
                zip(kinds, buffers, strict=True)
            ):
                pending.append(
                    pd.Series(extract_events(texts)[0]).value_counts(sort=False)
                )
                if sum(map(len, pending[1:])) > max_codes:
                    pending[:] = [_merge_counts(pending)]
                if len(pending[0]) > max_codes:
                    yield _counts_to_batch(kind, pending.pop(0))
    yield from (
        _counts_to_batch(kind, _merge_counts(pending))
        for kind, pending in enumerate(buffers)
        if pending
    )


def _merge_counts(counts: list[pd.Series]) -> pd.Series:
    return pd.concat(counts).groupby(level=0, sort=False).sum()


def _counts_to_batch(kind: int, counts: pd.Series) -> pa.RecordBatch:
    kinds = np.full(len(counts), kind, np.int64)
    return pa.record_batch(
        {"kind": kinds, "code": counts.index.to_numpy(), "n": counts.to_numpy()}
    )


def _collect_frequent_log_probs(model: LanguageModel, limit: int) -> pd.Series:
    table = select_most_frequent(model.seen, limit).select("code", "log10").toArrow()
    return pd.Series(table["log10"].to_numpy(), table["code"].to_numpy())


def _score_frequent_events(
    lookup_tables: Mapping[str, tuple[EventExtractor, pd.Series]], texts: Texts
) -> dict:
    scores = {}
    for name, (extract_events, log_probs) in lookup_tables.items():
        codes, offsets = extract_events(texts)
        log10 = log_probs.reindex(codes).to_numpy(copy=True)
        rare_indices = np.flatnonzero(np.isnan(log10))
        log10[rare_indices] = 0
        fields = {
            "log10": np.add.reduceat(log10, offsets[:-1]),
            "n_events": np.diff(offsets),
            "rare": _count_per_text(
                codes[rare_indices], np.searchsorted(rare_indices, offsets)
            ),
        }
        scores[name] = pa.StructArray.from_arrays(fields.values(), list(fields))
    return scores


def _count_per_text(codes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    grouped = pa.table(
        {"text": offsets_to_segment_ids(offsets), "code": codes}
    ).group_by(["text", "code"], False)
    grouped = grouped.aggregate([([], "count_all")]).sort_by("text")
    text_ids, codes, counts = (values.to_numpy() for values in grouped.columns)
    entries = pa.StructArray.from_arrays(
        [codes, counts.astype(np.int32)], ["code", "times"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(len(offsets))), entries
    )


def _score_rare_events(rare: DataFrame, model: LanguageModel) -> DataFrame:
    unseen = model.price_unseen(
        rare.select("code").distinct().join(model.seen, "code", "anti")
    )
    log_probs = model.seen.unionByName(checkpoint(unseen), allowMissingColumns=True)
    occurrences = F.col("times")
    totals = F.struct(
        F.sum(occurrences * F.col("log10")).alias("log10"),
        F.sum(F.when(F.isnull("n"), occurrences)).alias("n_unseen"),
    )
    scored_events = look_up_evenly(
        rare, log_probs, "code", find_hot_keys(rare.select("code"))
    )
    return scored_events.groupBy("row").agg(totals)
