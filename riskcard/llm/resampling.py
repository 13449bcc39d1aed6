"""Importance resampling: randomly sample documents, favouring those that resemble a target corpus.

Word n-grams are hashed into a fixed number of buckets. A bucket's gain is the log ratio of its
frequency in the target to its frequency in the corpus. The gains fit in one small array, which each
task uses to compute importance weights. Adding Gumbel noise and taking the top scores then samples
without replacement, in proportion to the exponential of the weight (Xie et al., 2023).

Gains, weights and scores are integers in thousandths of a nat, so sums are order-independent.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, run_concurrently
from riskcard.errors import InvalidInputError
from riskcard.llm.frames import column, columns_except, unique_column_names
from riskcard.llm.ranking import kth_smallest, with_row_number
from riskcard.llm.texts import (
    ALPHANUMERIC,
    Texts,
    Words,
    iter_text_blocks,
    offsets_to_segment_ids,
    utf8_bytes,
    with_text_fields,
)

SCALE = 1000
# Limits the size of the gains array, which is built on the driver and serialized with each task.
MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of up to ``max_words`` words, hashed into buckets with CRC-32."""

    max_words: int = 2
    n_buckets: int = 10_000

    def of(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the text index and bucket of every n-gram.

        Each checksum extends that of the (n-1)-gram, so n-gram strings are never materialized.
        """
        encoded = words.array().dictionary_encode()
        vocabulary = encoded.dictionary.to_pylist()
        token_ids = encoded.indices.to_numpy()
        checksums = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))[
            token_ids
        ]
        space_prefixed = np.array([b" " + word for word in vocabulary], object)[
            token_ids
        ]
        text_ids = offsets_to_segment_ids(words.bounds)
        yield text_ids, checksums % self.n_buckets
        for offset in range(1, self.max_words):
            checksums = np.fromiter(
                map(zlib.crc32, space_prefixed[offset:], checksums.tolist()), np.int64
            )
            same_text = text_ids[offset:] == text_ids[:-offset]
            yield text_ids[offset:][same_text], checksums[same_text] % self.n_buckets


UNIGRAMS_AND_BIGRAMS = HashedNgramFeatures()


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Return the documents that ``draw`` samples by ``importance_weights``, with all columns."""
    weighted_df = importance_weights(docs, target, text_col=text_col)
    return draw(weighted_df, percent, **options).where(F.isnotnull("rank"))


def importance_weights(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = UNIGRAMS_AND_BIGRAMS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the floored mean gain of a text's features.

    Words are alphanumeric sequences, compared ignoring ASCII case. Both tables are counted in full,
    including duplicate rows, and the counts use add-one smoothing, so the target may be empty.
    A null or empty text has no features and a weight of 0. Text data is never shuffled.
    """
    if features.max_words < 1 or not 1 <= features.n_buckets <= MAX_BUCKETS:
        raise InvalidInputError(
            f"Features need a word or more, and 1 to {MAX_BUCKETS:,} buckets"
        )
    count_buckets = partial(bucket_counts, features=features, text_col=text_col)
    corpus_counts, target_counts = run_concurrently(
        docs.sparkSession, partial(count_buckets, docs), partial(count_buckets, target)
    )
    corpus_counts = corpus_counts + 1
    target_counts = target_counts + 1
    ratios = (target_counts * float(corpus_counts.sum())) / (
        corpus_counts * float(target_counts.sum())
    )
    gains = np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios])
    schema_ddl = "n_words long, n_features long, weight long"
    return with_text_fields(
        docs, text_col, schema_ddl, partial(_compute_weights, features, gains)
    )


def bucket_counts(
    docs: DataFrame, features: HashedNgramFeatures, text_col: str = "text"
) -> np.ndarray:
    """Count the features in each bucket across all texts. Only per-task totals are shuffled."""
    partial_counts_df = docs.select(utf8_bytes(text_col).alias("text")).mapInArrow(
        partial(_count_features, features), "bucket long, n long"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def draw(
    weighted_df: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add a ``score`` to every row and a 1-based ``rank`` to sampled rows. No rows are dropped.

    Samples ``percent`` of the rows with at least ``min_words`` words, rounded down. Quickselect
    finds the cutoff, so only sampled rows are sorted. The noise is a hash of the seed and the id,
    with a null id treated as empty. Ties are broken by ascending id, nulls last, then by row hash.
    Duplicate rows are ranked individually, so some copies may be sampled and others not.
    """
    if not 0 <= percent <= 100:
        raise InvalidInputError("The share to draw must be 0 to 100 percent")
    (key_col,) = unique_column_names(weighted_df, "key")
    input_cols = columns_except(weighted_df, ["score", "rank"])
    score = F.col("weight") + _gumbel_noise(seed, column(id_col))
    sort_key = F.struct(
        (-F.col("score")).alias("worse"),
        column(id_col).isNull().alias("unnamed"),
        column(id_col).alias("id"),
        F.xxhash64(F.struct(*input_cols).cast("string")).alias("content"),
    )
    scored_df = checkpoint(
        weighted_df.select(*input_cols, score.alias("score")).withColumn(
            key_col, sort_key
        )
    )
    unranked_df = scored_df.withColumn("rank", F.lit(None).cast("long"))

    is_eligible = (F.col("n_words") >= min_words).eqNullSafe(True)
    sample_size = scored_df.where(is_eligible).count() * percent // 100
    if not sample_size:
        return unranked_df.drop(key_col)
    cutoff = kth_smallest(scored_df.where(is_eligible), F.col(key_col), sample_size)
    is_selected = is_eligible & (F.col(key_col) <= cutoff)
    selected_df = with_row_number(scored_df.where(is_selected), [key_col], "rank")
    selected_df = selected_df.withColumn(
        "rank", F.when(F.col("rank") < sample_size, F.col("rank") + 1)
    )
    return selected_df.unionByName(unranked_df.where(~is_selected)).drop(key_col)


def _gumbel_noise(seed: int, doc_id: Column) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def _count_features(
    features: HashedNgramFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(features.n_buckets, np.int64)
    for batch in batches:
        for _, texts in iter_text_blocks(batch.column(0)):
            for _, buckets in features.of(texts.lowered().words(ALPHANUMERIC)):
                counts += np.bincount(buckets, minlength=len(counts))
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def _compute_weights(
    features: HashedNgramFeatures, gains: np.ndarray, texts: Texts
) -> dict:
    words = texts.lowered().words(ALPHANUMERIC)
    n_features, total_gains = np.zeros((2, len(texts)), np.int64)
    for text_ids, buckets in features.of(words):
        n_features += np.bincount(text_ids, minlength=len(texts))
        np.add.at(total_gains, text_ids, gains[buckets])
    weights = total_gains // np.maximum(n_features, 1)
    return {"n_words": words.count(), "n_features": n_features, "weight": weights}
