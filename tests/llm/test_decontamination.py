"""Test the suffix automaton against brute-force search and the report against reference SQL."""

import hashlib
import random
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskcard.llm import decontamination, jobs, jobs_sql
from riskcard.llm.decontamination import decontaminate, find_benchmark_overlap
from riskcard.llm.suffix_automaton import SuffixAutomaton
from riskcard.llm.texts import ALPHANUMERIC, Texts
from tests.llm.corpus import (
    assert_preserves_other_columns,
    to_multiset,
    normalized_words,
    get_executed_plan,
    generate_text,
    read_pairs,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def find_matching_windows(
    words: list, item: list, window: int
) -> list[tuple[int, int]]:
    size = min(len(item), window)
    windows = [
        item[start : start + size] for start in range(len(item) - size + 1) if item
    ]
    return [(i, i + size) for i in range(len(words)) if words[i : i + size] in windows]


def test_report_matches_reference_sql(spark, any_corpus):
    with duckdb.connect() as connection:
        for name in "documents", "benchmark":
            connection.read_parquet(
                str(Path(any_corpus) / f"{name}.parquet")
            ).create_view(name)
        expected = pa.table(connection.sql(jobs_sql.CONTAMINATION_REPORT))
    assert_same_rows(jobs.contamination_report(spark, any_corpus).toArrow(), expected)


def test_report_matches_brute_force_search(spark, any_corpus):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in read_pairs(any_corpus, "benchmark"):
        item_words = normalized_words(text)
        for start in range(max(len(item_words) - 13, 0) + bool(item_words)):
            item_ids_by_ngram[tuple(item_words[start : start + 13])].add(item_id)
    expected = Counter()
    for doc_id, text in read_pairs(any_corpus):
        words = normalized_words(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids.update(map(str, matched_ids - {None}))
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            len(item_ids),
            digest,
            is_contaminated,
        ] += 1
    assert to_multiset(jobs.contamination_report(spark, any_corpus)) == expected


@pytest.mark.parametrize("bytes_per_automaton", [10**6, 20])
def test_removes_matches_created_by_earlier_removals_without_checkpointing_text(
    spark, documents, monkeypatch, bytes_per_automaton
):
    checkpointed_columns = []
    original_checkpoint = decontamination.checkpoint
    monkeypatch.setattr(
        decontamination,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or original_checkpoint(df),
    )
    benchmark_df = spark.createDataFrame(
        enumerate(["a1 a2 a3", "b1 b2 b3", "c1 c2 c3", "d1 d2"]), ITEMS_SCHEMA
    )
    texts = {
        1: f"{generate_text(1, 99)} A1 b1 c1 c2 c3 b2, b3 a2 a3!",
        2: "d1 d2",
        3: "d2 d1",
        4: None,
    }
    cleaned_df = decontaminate(
        documents(texts.items()), benchmark_df, bytes_per_automaton=bytes_per_automaton
    )
    assert to_multiset(cleaned_df, "doc_id", "text") == Counter(
        [(1, f"{generate_text(1, 99)} !"), (3, "d2 d1"), (4, None)]
    )
    assert checkpointed_columns and "text" not in checkpointed_columns


@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.lists(st.text("abcz", max_size=20), min_size=1, max_size=3),
    st.integers(2, 5),
)
def test_automaton_finds_each_window_with_its_items_and_longest_match(
    items, texts, window
):
    def to_texts(strings: list[str]) -> Texts:
        return Texts([" ".join(letters).encode() for letters in strings])

    automaton = SuffixAutomaton(to_texts(items), window)
    actual = [
        (start, end, item_index, length)
        for start, end, state, length in automaton.occurrences(
            to_texts(texts).words(ALPHANUMERIC)
        )
        for item_index in automaton.items_with(state)
    ]
    expected, offset = [], 0
    for text in texts:
        for item_index, item in enumerate(items):
            for start, end in find_matching_windows(text, item, window):
                match_start = min(
                    i
                    for i in range(end)
                    if any(text[i:end] in other for other in items)
                )
                expected.append(
                    (offset + start, offset + end, item_index, end - match_start)
                )
        offset += len(text)
    assert sorted(actual) == sorted(expected)
    assert len(automaton.depths) <= 2 * sum(map(len, items)) + 1


@pytest.mark.parametrize("bytes_per_automaton", [10**6, 150])
def test_sharded_benchmark_matches_single_automaton(
    spark, documents, bytes_per_automaton
):
    rng = random.Random(1)
    texts = [", ".join(rng.choices("abcdÉ", k=rng.randrange(30))) for _ in range(60)]
    items = [
        (i // 2, " ".join(rng.choices("ABCDÉ", k=rng.randint(3, 9)))) for i in range(12)
    ]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    options = {"window": 4, "bytes_per_automaton": bytes_per_automaton}
    for row in find_benchmark_overlap(
        documents(enumerate(texts)), benchmark_df, **options
    ).collect():
        words = normalized_words(row.text)
        matches = [
            (i, span)
            for i, text in items
            for span in find_matching_windows(words, normalized_words(text), 4)
        ]
        hit_positions = sorted(
            {position for _, span in matches for position in range(*span)}
        )
        assert (row.n_hit, row.item_ids) == (
            len(hit_positions),
            sorted({i for i, _ in matches}),
        )
        hit_bytes = b" ".join(
            row.text.encode()[start:end] for start, end in row.hit_spans
        )
        assert normalized_words(hit_bytes.decode()) == [
            words[position] for position in hit_positions
        ]


def test_drops_contaminated_rows_and_strips_matches_from_remaining_rows(
    spark, documents
):
    item = " ".join(f"q{number}" for number in range(20))
    leak = item[3:].rsplit(" ", 6)[0]
    near_miss = item.rsplit(" ", 8)[0]
    texts = {
        1: f"{generate_text(1, 247)} {leak}",
        2: f"{generate_text(2, 200)} ({leak.upper()}) {generate_text(3, 48)}",
        3: f"{near_miss} {generate_text(4, 10)}",
        4: None,
    }
    cleaned_df = decontaminate(
        documents(texts.items()), spark.createDataFrame([(1, item)], ITEMS_SCHEMA)
    )
    expected = [
        (2, f"{generate_text(2, 200)} () {generate_text(3, 48)}"),
        (3, texts[3]),
        (4, None),
    ]
    assert to_multiset(cleaned_df, "doc_id", "text") == Counter(expected)
    assert cleaned_df.columns == documents(
        []
    ).columns and "Exchange" not in get_executed_plan(cleaned_df)


def test_preserves_other_columns_with_empty_benchmark(spark, few_documents):
    empty_df = spark.createDataFrame([], ITEMS_SCHEMA)
    assert_preserves_other_columns(
        lambda df: decontaminate(df, empty_df), few_documents
    )
    assert_preserves_other_columns(
        lambda df: find_benchmark_overlap(df, empty_df),
        few_documents,
        "item_ids",
        "n_hit",
    )
