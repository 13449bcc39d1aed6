"""Test importance resampling and its ranking helpers against pure-Python counts and a full sort."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskcard.errors import InvalidInputError
from riskcard.llm import jobs
from riskcard.llm.ranking import kth_smallest, with_row_number
from riskcard.llm.resampling import (
    HashedNgramFeatures,
    draw,
    importance_weights,
    resample,
)
from tests.llm.corpus import (
    assert_preserves_other_columns,
    to_multiset,
    normalized_words,
    generate_text,
    read_pairs,
)
from tests.support import settings


def reference_weights(
    texts, targets, max_words=2, n_buckets=10_000
) -> list[tuple[int, int]]:
    def hash_ngrams(text) -> list[int]:
        words = normalized_words(text)
        return [
            zlib.crc32(" ".join(words[start : start + size]).encode()) % n_buckets
            for size in range(1, max_words + 1)
            for start in range(len(words) - size + 1)
        ]

    features = [hash_ngrams(text) for text in texts]
    source_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    return [
        (len(buckets), sum(map(log_ratios.get, buckets)) // max(len(buckets), 1))
        for buckets in features
    ]


def test_sample_matches_full_sort_of_reference_scores(spark, any_corpus):
    docs = read_pairs(any_corpus)
    targets = [text for _, text in read_pairs(any_corpus, "benchmark")]
    eligible, ineligible = [], []
    for (doc_id, text), (n_features, weight) in zip(
        docs, reference_weights([t for _, t in docs], targets)
    ):
        digest = hashlib.sha256(
            f"7:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        row = doc_id, n_features, weight, weight + gumbel_noise
        (eligible if len(normalized_words(text)) >= 20 else ineligible).append(row)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    sample_size = len(eligible) // 4
    expected = [(*row, rank) for rank, row in enumerate(eligible[:sample_size], 1)]
    expected += [(*row, None) for row in eligible[sample_size:] + ineligible]
    assert to_multiset(jobs.importance_sample(spark, any_corpus)) == Counter(expected)


def test_ngrams_do_not_cross_document_boundaries(documents):
    texts = ["a b", "c", "", "a b c d é", None, "D, É: a"]
    targets = ["a b c", None]
    features = HashedNgramFeatures(max_words=3, n_buckets=17)
    docs, target = (
        documents(enumerate(corpus)).coalesce(1) for corpus in (texts, targets)
    )
    rows = importance_weights(docs, target, features).orderBy("doc_id").collect()
    assert [(row.n_features, row.weight) for row in rows] == reference_weights(
        texts, targets, 3, 17
    )


def test_sample_favors_documents_similar_to_target(documents):
    texts = [
        generate_text(seed, 60).replace(" ", " x" if seed % 4 else " ")
        for seed in range(200)
    ]
    target = documents((seed, generate_text(seed, 600)) for seed in range(1000, 1100))
    sample = resample(documents(enumerate(texts)), target, percent=20).collect()
    assert sorted(row.rank for row in sample) == list(range(1, 41))
    assert all(row.text == texts[row.doc_id] for row in sample)
    assert sum(row.doc_id % 4 == 0 for row in sample) > 15


@pytest.mark.parametrize(("percent", "n_drawn"), [(0, 0), (35, 3), (100, 10)])
def test_sample_size_is_exact_with_duplicates_at_threshold(spark, percent, n_drawn):
    df = spark.range(11).selectExpr(
        "5 doc_id", "if(id = 0, 19, 20) n_words", "0L weight"
    )
    ranks = to_multiset(draw(df, percent), "rank")
    assert ranks == Counter(
        [(rank,) for rank in range(1, n_drawn + 1)] + [(None,)] * (11 - n_drawn)
    )


@pytest.mark.parametrize(("k", "n_pivots"), [(1, 8), (137, 1), (200, 32), (400, 8)])
def test_kth_smallest_handles_ties(spark, k, n_pivots):
    rng = random.Random(1)
    keys = [
        (rng.choice([0, 0, rng.randint(-9, 9)]), rng.choice("aé")) for _ in range(400)
    ]
    df = spark.createDataFrame(keys, "number long, letter string").cache()
    actual = kth_smallest(df, F.struct("*"), k, n_pivots)
    assert tuple(spark.range(1).select(actual).first()[0]) == sorted(keys)[k - 1]


def test_kth_smallest_rejects_out_of_range_rank(spark):
    with pytest.raises(InvalidInputError, match="outside"):
        kth_smallest(spark.range(3), F.struct("id"), 4)


def test_row_numbering_spreads_duplicates_across_partitions(spark):
    df = spark.range(9000).select(F.least(F.col("id"), F.lit(1000)).alias("value"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = with_row_number(df, ["value"], "place").withColumn(
            "task", F.spark_partition_id()
        )
    actual = numbered.toPandas().sort_values("place")
    assert (
        actual.place.tolist() == list(range(9000))
        and actual.value.is_monotonic_increasing
    )
    assert actual.task.value_counts().max() < 2500


def test_preserves_other_columns(few_documents):
    def weight_and_sample(df):
        return draw(importance_weights(df, few_documents.limit(0)), percent=70)

    assert_preserves_other_columns(
        weight_and_sample, few_documents, "Weight", "score", "rank"
    )
