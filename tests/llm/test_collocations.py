"""Tests for collocation mining against reference n-gram counts, using synthetic texts."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskcard.llm import collocations, jobs, word_windows
from riskcard.llm.collocations import count_phrases, mine_collocations, top_collocations
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    to_multiset,
    lowered,
    get_executed_plan,
)

TEXTS_SCHEMA = "lang string, text string"


def reference_counts(docs, max_words: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in docs:
        lang_counts = counts["und" if lang is None else lang]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            lang_counts[()] += len(words)
            for size in range(1, max_words + 1):
                lang_counts.update(
                    tuple(words[i : i + size]) for i in range(len(words) - size + 1)
                )
    return counts


def reference_report(docs, max_words=4, min_count=30, top=2000) -> Counter:
    report = Counter()
    for lang, freq in reference_counts(docs, max_words).items():
        candidates = {
            words for words, n in freq.items() if len(words) >= 2 and n >= min_count
        }
        nested = {
            longer[start:end]
            for longer in candidates
            for end in range(len(longer) + 1)
            for start in range(end)
            if end - start < len(longer)
            and 100 * freq[longer] >= 80 * freq[longer[start:end]]
        }
        scored = []
        for words in candidates - nested:
            splits = [
                (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            score, _, *split_counts = min(
                (2_000_000 * freq[words] // (x + y), k, x, y) for k, x, y in splits
            )
            scored.append(
                (" ".join(words), freq[words], *split_counts, freq[()], score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        report.update((lang, rank, *row) for rank, row in enumerate(scored[:top], 1))
    return report


def generate_random_texts(n_texts: int) -> list[tuple]:
    rng = random.Random(2)
    words = [
        "of the",
        "New York City",
        "a",
        "A",
        "É",
        "é",
        "￿",
        "\U0001f600",
        "x\x00",
        "b b b",
    ]
    separators = [" "] * 9 + ["\t ", ". ", ",", "\r\n", "\x0b", "?!"]
    return [
        (
            rng.choice(["en", "en", "und", None, "", "two words"]),
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randrange(60))
            ),
        )
        for _ in range(n_texts)
    ]


def test_report_matches_reference(spark, any_corpus):
    table = pq.read_table(Path(any_corpus) / "documents.parquet").to_pydict()
    expected = reference_report(zip(table["lang"], table["text"], strict=True))
    assert to_multiset(jobs.leading_collocations(spark, any_corpus)) == expected


@pytest.mark.parametrize(("max_words", "min_count"), [(2, 1), (4, 5), (5, 3)])
def test_handles_ties_nested_phrases_and_conflicting_columns(
    spark, max_words, min_count
):
    docs = generate_random_texts(80) + generate_random_texts(5)
    wide_df = spark.createDataFrame(docs, TEXTS_SCHEMA).select(
        "*",
        *[
            F.lit(1).alias(name)
            for name in (*CONFLICTING_COLUMNS, "n", "window", "phrase")
        ],
    )
    top_df = top_collocations(mine_collocations(wide_df, max_words, min_count), top=40)
    columns = (
        "lang",
        "rank",
        "phrase",
        "n_phrase",
        "n_left",
        "n_right",
        "n_total",
        "score",
    )
    assert to_multiset(top_df, *columns) == reference_report(
        docs, max_words, min_count, top=40
    )


@pytest.mark.parametrize(
    ("sample", "max_bucket_bytes"), [(0.0, 10**6), (0.3, 10**6), (1.0, 1500)]
)
def test_hot_pairs_and_oversized_buckets_do_not_change_counts(
    spark, monkeypatch, sample, max_bucket_bytes
):
    monkeypatch.setattr(word_windows, "TEXT_BYTES_PER_BUCKET", 1000)
    monkeypatch.setattr(word_windows, "MAX_BUCKET_BYTES", max_bucket_bytes)
    monkeypatch.setattr(word_windows, "HOT_PAIR_SAMPLE", sample)
    docs = generate_random_texts(120)
    expected = [
        (lang, " ".join(words), len(words), n)
        for lang, counts in reference_counts(docs, 4).items()
        for words, n in counts.items()
        if n >= 6
    ]
    counts_df = count_phrases(spark.createDataFrame(docs, TEXTS_SCHEMA), 4, 6)
    assert to_multiset(counts_df) == Counter(expected)


def test_plan_has_one_window_shuffle_and_one_rollup(few_documents):
    plan = get_executed_plan(count_phrases(few_documents)).partition(
        "BroadcastExchange"
    )[0]
    assert plan.count("Expand") == 1 and plan.count("Exchange hashpartitioning") == 2


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    n_phrase = 3 * 10**18 - 1
    n_left = 5 * 10**18
    n_right = 7 * 10**18
    rows = [
        ("x", "p q", 2, n_phrase),
        ("x", "p", 1, n_left),
        ("x", "q", 1, n_right),
        ("x", "", 0, 2**63 - 1),
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, phrase string, n_words int, n long"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert mine_collocations(counts_df).first().score == 499_999
