"""Test span deduplication against a brute-force search over sentence runs of varying length."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import accumulate, islice

import pytest

from riskcard.errors import InvalidInputError
from riskcard.llm import jobs
from riskcard.llm.sentence_spans import MinSpanSize, remove_repeated_spans
from riskcard.llm.texts import HASH_MULTIPLIER
from tests.llm.corpus import (
    assert_preserves_other_columns,
    to_multiset,
    lowered,
    generate_text,
    read_pairs,
    split_on_whitespace,
    write_tables,
)


def split_sentences(text: str | None) -> list[tuple[str, ...]]:
    sentences = []
    for line in (text or "").split("\n"):
        current = []
        for word in split_on_whitespace(line):
            current.append(word)
            if re.search(r"""[.!?]["')\]]?$""", word):
                sentences.append(tuple(current))
                current = []
        sentences += [tuple(current)] if current else []
    return sentences


def reference_remaining_words(
    texts: list[str | None], size: MinSpanSize
) -> list[list[str]]:
    """Return each text's remaining words after deduplicating runs of up to 25 sentences."""
    seen, results = set(), []
    for text in texts:
        sentences, removed = split_sentences(lowered(text)), set()
        for start in range(len(sentences)):
            run = ()
            for end, sentence in enumerate(sentences[start : start + 25], start + 1):
                run += sentence
                meets_min_size = (
                    end - start >= size.sentences and len(run) >= size.words
                )
                if meets_min_size or len(run) >= size.words_alone:
                    removed |= set(range(start, end)) if hash(run) in seen else set()
                    seen.add(hash(run))
        remaining = [
            sentence
            for i, sentence in enumerate(split_sentences(text))
            if i not in removed
        ]
        results.append([word for sentence in remaining for word in sentence])
    return results


@pytest.mark.parametrize("size", [MinSpanSize(), MinSpanSize(2, 3, 8)])
def test_removes_exactly_the_sentences_in_repeated_runs(spark, tiny, size):
    runs_only_size = replace(size, passage=10**6)
    result = remove_repeated_spans(
        jobs.read_table(spark, tiny, "documents"), runs_only_size
    )
    rows = result.orderBy("doc_id").collect()
    expected = reference_remaining_words(
        [text for _, text in sorted(read_pairs(tiny))], size
    )
    assert [split_on_whitespace(row.text) for row in rows] == expected
    assert any(0 < row.removed_sentences < row.n_sentences for row in rows)


def reference_spans(text: str | None) -> list[tuple[int, int]]:
    """Return the default spans as word ranges: minimal sentence runs, or windows where none fits."""
    sentences = split_sentences(text)
    words = [word.encode() for word in split_on_whitespace(text)]
    offsets = [0, *accumulate(map(len, sentences))]

    def meets_min_size(first: int, end: int) -> bool:
        return offsets[end] - offsets[first] >= (20 if end - first >= 3 else 30)

    def hash_window(start: int) -> int:
        boundary_words = words[start], words[start + 29]
        first, last = (
            len(word) << 16 | (word[0] | 32) << 8 | word[-1] | 32
            for word in boundary_words
        )
        return (first * int(HASH_MULTIPLIER) + last) * int(
            HASH_MULTIPLIER
        ) % 2**64 >> 32

    runs = set()
    for i in range(len(offsets)):
        forward = (
            (i, end) for end in range(i + 1, len(offsets)) if meets_min_size(i, end)
        )
        backward = (
            (first, i) for first in reversed(range(i)) if meets_min_size(first, i)
        )
        runs.update(
            (offsets[a], offsets[b])
            for a, b in [*islice(forward, 1), *islice(backward, 1)]
        )
    covered = {passage for start, end in runs for passage in range(end - 50, start)}
    uncovered = set(range(len(words) - 50)) - covered
    window_starts = {
        min(range(passage, passage + 22), key=hash_window) for passage in uncovered
    }
    return sorted(runs | {(start, start + 30) for start in window_starts})


def test_job_matches_reference_span_deduplication(spark, tiny, tmp_path):
    unpunctuated = [
        " ".join(re.findall(r"\w+", generate_text(seed, 90))) for seed in range(3)
    ]
    texts = [text for _, text in sorted(read_pairs(tiny))]
    texts += [
        f"{unpunctuated[0]} {unpunctuated[1]}",
        f"{unpunctuated[2]} {unpunctuated[1]} {unpunctuated[2]}",
        None,
        "",
    ]
    seen, expected = set(), []
    for text in texts:
        lower_words, removed = split_on_whitespace(lowered(text)), set()
        for start, end in reference_spans(text):
            removed.update(
                range(start, end) if tuple(lower_words[start:end]) in seen else ()
            )
            seen.add(tuple(lower_words[start:end]))
        expected.append(
            [
                word
                for i, word in enumerate(split_on_whitespace(text))
                if i not in removed
            ]
        )
    result = jobs.deduplicated_texts(
        spark, write_tables(tmp_path, list(enumerate(texts)))
    )
    assert [
        split_on_whitespace(row.text) for row in result.orderBy("doc_id").collect()
    ] == expected
    assert 90 <= len(expected[-3]) < 180


def find_repeated_windows(texts: list[str], n_words: int) -> list[list[set[int]]]:
    """Return, for each text, the word positions of every window that has occurred before."""
    first_seen, results = {}, []
    for text_index, text in enumerate(texts):
        words = split_on_whitespace(lowered(text))
        results.append([])
        for start in range(len(words) - n_words + 1):
            window_hash = hash(tuple(words[start : start + n_words]))
            if first_seen.setdefault(window_hash, (text_index, start)) != (
                text_index,
                start,
            ):
                results[-1].append(set(range(start, start + n_words)))
    return results


def get_removed_word_positions(
    documents, texts: list[str], size: MinSpanSize
) -> list[set[int]]:
    """Return, for each text, the positions of the words removed by `remove_repeated_spans`."""
    results = []
    for row in (
        remove_repeated_spans(documents(enumerate(texts)), size)
        .orderBy("doc_id")
        .collect()
    ):
        removed_offsets = {
            offset for span in row.removed_spans for offset in range(*span)
        }
        words = re.finditer(rb"\S+", texts[row.doc_id].encode())
        results.append(
            {i for i, word in enumerate(words) if word.start() in removed_offsets}
        )
    return results


@pytest.mark.parametrize(
    "size", [MinSpanSize(), MinSpanSize(2, 3, 8, 12), MinSpanSize(3, 9, 9, 9)]
)
def test_removes_part_of_every_repeated_passage_at_any_sentence_length(
    documents, tiny, size
):
    rng = random.Random(1)
    texts = [text or "" for _, text in read_pairs(tiny)]
    for seed, period_rate in enumerate([0, 0.01, 0.03, 0.05, 0.1]):
        unpunctuated = re.findall(r"\w+", generate_text(seed, 4000))
        words = [word + "." * (rng.random() < period_rate) for word in unpunctuated]
        texts.append(" ".join(words))
        for start in range(0, 3900, 130):
            excerpt = " ".join(
                words[start : start + size.passage + rng.choice([0, 0, 1, 40])]
            )
            texts.append(rng.choice(["{}", "a {}", "{} z", "a {} z"]).format(excerpt))
            texts[-1] = texts[-1].replace("k", "K")

    removals = get_removed_word_positions(documents, texts, size)
    run_removals = get_removed_word_positions(
        documents, texts, replace(size, passage=10**6)
    )
    passages, windows = (
        find_repeated_windows(texts, n) for n in (size.passage, size.words_alone)
    )
    assert removals != run_removals
    for removed, removed_by_runs, required, allowed in zip(
        removals, run_removals, passages, windows, strict=True
    ):
        assert all(removed & passage for passage in required)
        assert removed_by_runs <= removed <= removed_by_runs.union(*allowed)


def test_removes_unpunctuated_duplicate_except_near_boundaries(documents):
    passage = " ".join(re.findall(r"\w+", generate_text(0, 500)))
    first, second = get_removed_word_positions(
        documents, [f"a {passage} b", f"c {passage} d"], MinSpanSize()
    )
    assert not first and set(range(22, 480)) <= second <= set(range(1, 501))


def test_rejects_passage_size_smaller_than_span(few_documents):
    with pytest.raises(InvalidInputError, match="long enough"):
        remove_repeated_spans(few_documents, MinSpanSize(passage=29))


def test_keeps_first_occurrence_and_cleans_up_whitespace(documents):
    passage = 'One two. Three "four!" Five six?'
    texts = {
        5: f"Before it. {passage} After it.",
        2: f"The original.\n{passage}",
        6: f"A line.\n{passage}\nAnother line.",
        7: f"Ends a line. {passage}\nNext.",
        8: f"{passage.upper().replace(' ', '  ')}\nOnly this stays.",
        9: f" {passage}\n",
        10: "One two. Three four. Differs.",
        None: f"Comes last. {passage}",
    }
    result = remove_repeated_spans(documents(texts.items()), MinSpanSize(3, 6, 30))
    assert dict(result.select("doc_id", "text").collect()) == texts | {
        5: "Before it. After it.",
        6: "A line.\nAnother line.",
        7: "Ends a line.\nNext.",
        8: "Only this stays.",
        9: "",
        None: "Comes last.",
    }


def test_detects_frequent_passage_starting_mid_sentence(documents):
    passage = generate_text(0, 70)
    texts = [
        f"{generate_text(i, 30)} a{i} {passage} b{i} {generate_text(i + 500, 30)}"
        for i in range(1, 300)
    ]
    rows = (
        remove_repeated_spans(documents(enumerate(texts))).orderBy("doc_id").collect()
    )
    assert rows[0].text == texts[0] and all(
        passage[-200:] not in row.text for row in rows[1:]
    )
    assert all(row.text.startswith(generate_text(row.doc_id + 1, 30)) for row in rows)


def test_edge_case_rows_are_unchanged_unless_duplicated(
    spark, odd_corpus, empty_corpus
):
    expected = Counter(read_pairs(odd_corpus))
    expected[None, ""] = expected.pop((None, generate_text(5, 70)))
    assert (
        to_multiset(jobs.deduplicated_texts(spark, odd_corpus), "doc_id", "text")
        == expected
    )
    assert jobs.deduplicated_texts(spark, empty_corpus).collect() == []


def test_null_and_blank_texts_are_unchanged(documents):
    rows = remove_repeated_spans(documents([(1, None), (2, " ")]).coalesce(1)).collect()
    assert {(row.text, row.n_sentences) for row in rows} == {(None, 0), (" ", 0)}


def test_preserves_other_columns(few_documents):
    assert_preserves_other_columns(
        remove_repeated_spans, few_documents, "removed_spans"
    )
